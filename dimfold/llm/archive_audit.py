"""Fixity audit of web archives: find damaged records by comparing hash trees.

Records are hashed, then ordered ranges of offsets, then ranges of ranges up to one root
per archive file. Two copies of an archive are compared from the roots down, and only
below nodes that differ. DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.stored import stored

# Bytes of an archive file under one node above the records, and nodes under each further node.
RANGE_BYTES, FANOUT = 1 << 20, 16


def record_hashes(records: DataFrame) -> DataFrame:
    """Hash ``records(file, offset, record)`` into (file, node, hash), where ``node`` is the offset.

    Records at one offset are hashed together. A null record differs from an empty one; a
    null file or offset is left out.
    """
    digest = F.sha2(F.concat(F.when(F.col("record").isNull(), F.lit("-")).otherwise("+").cast("binary"), F.coalesce(F.col("record").cast("binary"), F.lit("").cast("binary"))), 256)
    return stored(records.filter("file IS NOT NULL AND offset IS NOT NULL").select("file", F.col("offset").cast("long").alias("node"), digest.alias("hash"))
                   .groupBy("file", "node").agg(F.sha2(F.array_join(F.sort_array(F.collect_list("hash")), ""), 256).alias("hash")), "record_hashes")


def hash_tree(level: DataFrame, last: int | None) -> DataFrame:
    """Hash ranges of record hashes into (file, level, node, hash), up to one root for offsets from 0 to ``last``.

    Level 0 are the records; a node of level 1 covers RANGE_BYTES of offsets, and one of each
    further level FANOUT nodes. Trees with the same ``last`` have the same height.
    """
    tree, number, width = level.withColumn("level", F.lit(0)), 0, RANGE_BYTES
    while last is not None and (number == 0 or last > 0):
        number, last = number + 1, last // width
        children = F.sort_array(F.collect_list(F.struct("node", "hash")))
        level = (level.groupBy("file", F.floor(F.col("node") / width).alias("up")).agg(children.alias("children"))
                 .select("file", F.col("up").alias("node"), F.sha2(F.array_join(F.transform("children", lambda c: F.concat_ws(":", c["node"], c["hash"])), ","), 256).alias("hash")))
        tree, width = tree.unionByName(level.withColumn("level", F.lit(number))), FANOUT
    return stored(tree.select("file", "level", "node", "hash"), "hash_tree")


def damaged_records(archive: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two copies: (file, offset, damage).

    ``damage`` is ``changed``, ``missing`` (from the replica) or ``added`` (to it).
    """
    hashes = record_hashes(archive), record_hashes(replica)
    last = hashes[0].union(hashes[1]).agg(F.max("node")).first()[0]
    ours, theirs = (hash_tree(level, last) for level in hashes)
    top = ours.union(theirs).agg(F.max("level")).first()[0] or 0
    open_nodes = None
    for number in range(top, -1, -1):
        sides = [tree.filter(F.col("level") == number).select("file", "node", F.col("hash").alias(name)) for tree, name in ((ours, "ours"), (theirs, "theirs"))]
        if open_nodes is not None:
            width = RANGE_BYTES if number == 0 else FANOUT
            sides = [s.withColumn("up", F.floor(F.col("node") / width)).join(open_nodes, ["file", "up"], "left_semi").drop("up") for s in sides]
        differing = sides[0].join(sides[1], ["file", "node"], "full").filter(~F.col("ours").eqNullSafe(F.col("theirs")))
        differing = stored(differing, "differing_nodes")
        open_nodes = differing.select("file", F.col("node").alias("up"))
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return differing.select("file", F.col("node").alias("offset"), damage.alias("damage"))
