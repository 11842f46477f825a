"""Format reply trees as training conversations, and read them back.

Messages answer each other and form trees. Every path from a root to a leaf is a possible
conversation; paths are found by self-joins that double their reach, ranked by score, and
the best ones written out with a mask of the text to learn from. DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.stored import stored

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
# Strings that this template or other common ones give a meaning: <|name|>, <s>, </s>,
# [INST], [/INST], <<SYS>> and <</SYS>>; split after their first character.
CONTROL = r"(\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """Put one more backslash behind the first character of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths of ``messages(tree, node, parent)`` as (tree, leaf, node, above).

    ``above`` counts a path's messages from the leaf up. The reach doubles with each step,
    so there are as many joins as the logarithm of the longest path. A parent that doesn't
    exist counts as none. Messages that lead into a circle of replies have no path.
    """
    nodes = messages.select("tree", "node")
    jumps = stored(messages.select("tree", "node", "parent").join(nodes.withColumnRenamed("node", "parent"), ["tree", "parent"], "left_semi").select("tree", "node", F.col("parent").alias("up")), "replies")
    leaves = nodes.join(jumps.select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    paths, reach, most = stored(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above")), "reply_paths"), 1, messages.count()
    while reach <= most and not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), (F.col("above") + reach).alias("above"))
        paths = stored(paths.union(further), "reply_paths")
        jumps = stored(jumps.join(jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("next")), ["tree", "up"]).select("tree", "node", F.col("next").alias("up")), "replies")
        reach *= 2
    circling = jumps.select("tree", F.col("node").alias("leaf"))
    return paths.join(circling, ["tree", "leaf"], "left_anti")


def format_reply_trees(messages: DataFrame, branches: int = 1, learn_role: str = "assistant") -> DataFrame:
    """Write the ``branches`` best paths of each tree as one text each.

    ``messages`` has (tree, node, parent, role, text, score) with one row per tree and node,
    both not null. A path ranks by its mean score, then by length, then by its leaf. Returns
    (tree, leaf, formatted, learn): ``learn`` lists the (start, length), in characters, of the
    texts of ``learn_role`` inside ``formatted``. Null roles and texts are empty, null
    scores 0. Control strings inside roles and texts are escaped.
    """
    messages = stored(messages.select("tree", "node", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                                      F.coalesce("score", F.lit(0.0)).alias("score")), "messages")
    paths = reply_paths(messages)
    ranked = paths.join(messages.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.count("*").alias("turns"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("turns"), "leaf")
    chosen = ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= branches).select("tree", "leaf")

    rows = paths.join(chosen, ["tree", "leaf"], "left_semi").join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    head, body = F.concat(F.lit(ROLE), escaped(F.col("role")), F.lit(TEXT)), escaped(F.col("text"))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    turns = (rows.select("tree", "leaf", "above", "role", head.alias("head"), body.alias("body"))
             .withColumn("start", F.coalesce(F.sum(F.length("head") + F.length("body") + len(END)).over(before), F.lit(0)) + F.length("head")))
    turn = F.struct((-F.col("above")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"), (F.col("role") == learn_role).alias("learn"), "start", F.length("body").cast("long").alias("length"))
    whole = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return whole.select("tree", "leaf", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), spans.alias("learn"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pattern = F.lit(r"(?s)<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>")
    return F.zip_with(F.regexp_extract_all(formatted, pattern, F.lit(1)), F.regexp_extract_all(formatted, pattern, F.lit(2)),
                      lambda role, text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of (conv_id, turn, role, text) and digest what is read back.

    Each row answers the row before it by turn; rows of one turn follow each other by role
    and text. Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars). Rows with a null conv_id are left out; other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text", F.lit(1.0).alias("score"))
    done = stored(format_reply_trees(messages.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))), "formatted")
    read = done.select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       F.array_join(F.transform("learn", lambda s: unescaped(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int")))), "").alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
