"""Find benchmark passages inside training texts by winnowed word fingerprints.

Of every window of consecutive k-gram hashes the smallest one is kept, on both sides. A
shared passage of ``span`` words then always shares a kept fingerprint, though only a
fraction of all k-grams is joined. Each hit is extended to the full windows around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.stored import stored
from dimfold.llm.words import ALPHANUMERIC, U64, hashed_words, sequences

GRAM = 5
# Bits of the filter that texts are tested against before the join: 1 MiB for any benchmark.
FILTER_BITS = 1 << 23
CANDIDATES = "array<struct<gram:bigint,size:int,at:array<int>,window:array<bigint>>>"


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of each run of ``window`` k-grams."""
    if len(grams) < window:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, window)
    return np.unique(np.arange(len(runs)) + runs.argmin(1))


def _item_windows(span: int):
    """Every window of an item with its fingerprints; a shorter item is one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, rows = batch.column(0).to_pylist(), []
            for first, hashes, bounds in hashed_words(batch.column(1), ALPHANUMERIC):
                for i in range(len(bounds) - 1):
                    words = hashes[bounds[i]:bounds[i + 1]]
                    if not len(words):
                        continue
                    size = min(span, len(words))
                    windows = sequences(words, size)
                    if size < span:
                        grams, at = windows, np.zeros(1, np.int64)
                    else:
                        grams = sequences(words, GRAM)
                        at = winnow(grams, span - GRAM + 1)
                    rows.append((items[first + i], size, np.unique(windows).view(np.int64), np.unique(grams[at]).view(np.int64)))
            cols = list(zip(*rows, strict=True)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(cols[0], pa.string()), pa.array(cols[1], pa.int32()), pa.array(cols[2], pa.list_(pa.int64())),
                                              pa.array(cols[3], pa.list_(pa.int64()))], names=["item", "size", "windows", "grams"])

    return run, "item string, size int, windows array<long>, grams array<long>"


def _text_candidates(span: int, short: list[int], known: np.ndarray):
    """Per text its word count and the fingerprints that pass the filter, each with the
    windows that hold it."""

    def passes(grams: np.ndarray) -> np.ndarray:
        bit = grams & U64(FILTER_BITS - 1)
        return (known[(bit >> U64(6)).astype(np.int64)] >> (bit & U64(63))) & U64(1) == 1

    def of(words: np.ndarray) -> list[dict]:
        found = []
        if len(words) >= span:
            grams, windows = sequences(words, GRAM), sequences(words, span)
            at = winnow(grams, span - GRAM + 1)
            for p in at[passes(grams[at])]:
                low, high = max(0, p - span + GRAM), min(p + 1, len(windows))
                found.append({"gram": int(grams[p].view(np.int64)), "size": span, "at": list(range(low, high)), "window": windows[low:high].view(np.int64)})
        for size in short:
            grams = sequences(words, size)
            for p in np.flatnonzero(passes(grams)):
                own = int(grams[p].view(np.int64))
                found.append({"gram": own, "size": size, "at": [p], "window": [own]})
        return found

    kind = pa.list_(pa.struct([("gram", pa.int64()), ("size", pa.int32()), ("at", pa.list_(pa.int32())), ("window", pa.list_(pa.int64()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in hashed_words(batch.column(1), ALPHANUMERIC):
                n = np.diff(bounds)
                found = [of(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(n)), pa.array(n.astype(np.int64)), pa.array(found, kind)], names=["row", "n_words", "found"])

    return run, f"row long, n_words long, found {CANDIDATES}"


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", span: int = 10) -> DataFrame:
    """Measure how much of each text repeats ``span`` consecutive words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. An
    item of fewer words counts as one window; null texts have no words. Returns (id_col,
    n_words, n_hit, n_items, item_ids), one row per distinct non-null id: words in the
    text, words inside any occurrence of an item's window, and the sorted ids (as strings)
    of the items concerned. Rows that repeat an id count once. Items with a null id are
    ignored. Other columns are ignored. Equality is decided on 64-bit hashes.
    """
    run, schema = _item_windows(span)
    items = stored(benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
                   .filter("item IS NOT NULL").mapInArrow(run, schema), "benchmark_windows")
    prints = items.select("size", F.explode("grams").alias("gram")).distinct()
    bit = F.col("gram").bitwiseAND(F.lit(FILTER_BITS - 1))
    filled = prints.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(gram & 63 as int))")).alias("bits")).toPandas()
    known = np.zeros(FILTER_BITS // 64, U64)
    known[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(U64)
    short = sorted(r["size"] for r in items.filter(F.col("size") < span).select("size").distinct().collect())

    run, schema = _text_candidates(span, short, known)
    texts = docs.select(F.col(id_col).cast("long").alias("row"), F.col(text_col).cast("binary").alias("text")).filter("row IS NOT NULL")
    scanned = stored(texts.mapInArrow(run, schema), "fingerprint_hits")

    hits = scanned.select("row", F.inline("found")).join(prints, ["size", "gram"], "left_semi")
    windows = hits.select("row", "size", F.explode(F.arrays_zip("at", "window")).alias("w")).select("row", "size", "w.at", "w.window").distinct()
    # Items that hold the same window stay together, so a passage many items share is joined once.
    holders = items.select("item", "size", F.explode("windows").alias("window")).groupBy("size", "window").agg(F.sort_array(F.collect_set("item")).alias("holders"))
    matched = stored(windows.join(holders, ["size", "window"]).select("row", "size", "at", "holders"), "window_hits")

    before = Window.partitionBy("row").orderBy("at", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (matched.select("row", "at", (F.col("at") + F.col("size")).alias("end")).distinct()
               .withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
               .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("at", "reached"))).cast("long").alias("n_hit")))
    involved = (matched.select("row", "holders").distinct().select("row", F.explode("holders").alias("item")).distinct()
                .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("item_ids")))
    return (scanned.groupBy("row").agg(F.max("n_words").alias("n_words")).join(covered.join(involved, "row"), "row", "left")
            .select(F.col("row").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
