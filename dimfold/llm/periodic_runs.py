"""Stretches of words that repeat a period several times over, as in looping text.

The texts of a slice form one sequence of word numbers. Numbers differ from text to text,
so no match reaches into another text. A suffix array is built by doubling; the ranks kept
at each length also give the common length of any two suffixes. Each interval of the array
whose suffixes share exactly ``depth`` words can hold squares of that period: for the
suffixes of all its children but the largest, the inverse array tells whether the suffix
``depth`` words further on or back lies in the interval too. Such a square is the last one
of its run; rotating it to the left finds where the run begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_WORDS = 200_000
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _ranks(numbers: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for k = 0, 1, ... ranks that are equal where 2 ** k words are.

    Only suffixes that are still tied are sorted again. Each ranking ends with -1 for the
    empty suffix; in the last one all ranks differ, so that it is the inverse array.
    """
    n = len(numbers)
    order, at = np.argsort(numbers, kind="stable"), np.arange(n)
    keys, rank, levels = numbers[order], np.full(n + 1, -1, np.int32), []
    while True:
        first = np.r_[True, keys[1:] != keys[:-1]]
        rank = rank.copy()
        rank[order[at]] = np.maximum.accumulate(np.where(first, at, 0))
        levels.append(rank)
        tied = ~first | ~np.r_[first[1:], True]
        at = at[tied]
        if not len(at):
            return order, levels
        suffixes = order[at]
        keys = rank[suffixes].astype(np.int64) * (n + 1) + rank[np.minimum(suffixes + (1 << len(levels) - 1), n)] + 1
        resorted = np.argsort(keys, kind="stable")
        order[at], keys = suffixes[resorted], keys[resorted]


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of words that the suffixes at ``a`` and at ``b`` (never the same) begin with alike."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        length += (levels[k][a + length] == levels[k][b + length]).astype(np.int64) << k
    return length


def _intervals(heights: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border in ``inner`` the nearest lower borders before and after it.

    Between them lie the suffixes that share as many words as those beside the border.
    """
    near = np.zeros(len(heights), bool)
    near[inner - 1] = near[inner] = near[inner + 1] = True
    borders = np.flatnonzero(near)
    low, high, height = [0] * len(borders), [0] * len(borders), heights[borders].tolist()
    open_ = [0]
    for i in range(1, len(height)):
        while height[open_[-1]] > height[i]:
            high[open_.pop()] = i
        low[i] = low[open_[-1]] if height[open_[-1]] == height[i] else open_[-1]
        open_.append(i)
    found = heights[borders] > 0
    return borders[np.array(low)[found]], borders[np.array(high)[found]]


def _last_squares(numbers: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word does not continue."""
    n, inverse = len(numbers), levels[-1]
    heights = np.zeros(n + 1, np.int64)
    inner = 1 + np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    heights[inner] = _common(levels, order[inner - 1], order[inner])
    if not len(inner):
        return inner, inner
    low, high = _intervals(heights, inner)
    # Each border inside an interval opens a child; the interval's first border also closes one.
    ranked = np.lexsort((inner, high, low))
    inner, low, high = inner[ranked], low[ranked], high[ranked]
    opening = np.r_[True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])]
    after = np.where(np.r_[opening[1:], True], high, np.r_[inner[1:], 0])
    first, end = np.r_[inner, low[opening]], np.r_[after, inner[opening]]
    border, low, high = np.r_[inner, inner[opening]], np.r_[low, low[opening]], np.r_[high, high[opening]]
    size, interval = end - first, low * (n + 1) + high
    ranked = np.lexsort((size, interval))
    smaller = ranked[np.r_[interval[ranked][1:] == interval[ranked][:-1], False]]
    size = size[smaller]
    child = np.repeat(np.arange(len(smaller)), size)
    suffix = order[np.arange(len(child)) - np.repeat(np.cumsum(size) - size, size) + first[smaller][child]]
    depth, low, high = heights[border[smaller]][child], low[smaller][child], high[smaller][child]
    starts, periods = [], []
    ends = np.r_[numbers, -1]
    for start, other in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
        inside = (other >= 0) & (other < n)
        place = inverse[np.where(inside, other, n)]
        found = np.flatnonzero(inside & (place >= low) & (place < high))
        start, period = start[found], depth[found]
        stops = ends[start + period] != ends[start + 2 * period]
        starts.append(start[stops])
        periods.append(period[stops])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(numbers: np.ndarray, min_length: int, min_exponent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs, by start and period.

    A run has at least ``min_length`` words and ``min_exponent`` (2 or more) periods.
    """
    if len(numbers) < 2:
        return (np.zeros(0, np.int64),) * 3
    order, levels = _ranks(numbers)
    start, period = _last_squares(numbers, order, levels)
    end = start + 2 * period

    def repeats_from(first: np.ndarray) -> np.ndarray:
        inside = first >= 0
        at = np.where(inside, first, 0)
        return inside & (_common(levels, at, at + period) >= end - period - first)

    # Most squares are no long run; those are gone before the rest are followed to their start.
    start = end - np.maximum(min_length, min_exponent * period)
    long = repeats_from(start)
    start, period, end = start[long], period[long], end[long]
    for k in range(len(levels) - 1, -1, -1):
        start = np.where(repeats_from(start - (1 << k)), start - (1 << k), start)
    # A run is also found with multiples of its period.
    ranked = np.lexsort((period, end, start))
    start, period, end = start[ranked], period[ranked], end[ranked]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, period, end = start[new], period[new], end[new]
    ranked = np.lexsort((period, start))
    return start[ranked], (end - start)[ranked], period[ranked]


def _slices(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """Words of the texts, in slices of about SLICE_WORDS or one longer text."""
    held, size = [], 0
    for text in texts:
        words = (text or "").encode().split()
        if held and size + len(words) > SLICE_WORDS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def _read_slice(texts: list[list[bytes]], min_length: int, min_exponent: int) -> pa.StructArray:
    numbers, known = [], 0
    for words in texts:
        number = {word: known + i for i, word in enumerate(dict.fromkeys(words))}
        known += len(number)
        numbers.extend(map(number.__getitem__, words))
    start, length, period = find_runs(np.array(numbers, np.int64), min_length, min_exponent)
    bounds = np.cumsum([0, *map(len, texts)])
    repeated = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    kept = np.cumsum(repeated) == 0
    collapsed = [b" ".join(words if kept[a:b].all() else [w for w, k in zip(words, kept[a:b], strict=True) if k]) for words, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True)]
    cuts = np.searchsorted(start, bounds)
    runs = pa.StructArray.from_arrays([pa.array(start - np.repeat(bounds[:-1], np.diff(cuts))), pa.array(length), pa.array(period)], ["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(text: Column, min_length: int = 6, min_exponent: int = 4) -> Column:
    """Periodic runs of a text, and the text with each run cut down to its first period.

    Words are split at ASCII white space and counted from 0. A run is a stretch with
    smallest period q, at least ``min_length`` words and ``min_exponent`` times q long, that
    neither neighbouring word continues. The result has ``runs`` (start, length, period),
    ordered by start and period, and ``collapsed``, the words left joined by single spaces.
    Null and empty texts have no runs and an empty ``collapsed``.
    """
    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([_read_slice(part, min_length, min_exponent) for part in _slices(batch.to_pylist())])

    return read(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its runs and collapsed text as digests, and the run of greatest exponent.

    Of runs with equal exponents the first counts, then the one of smaller period. Rows that
    repeat a doc_id give one row each; other columns are not used.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Exponents are compared as fractions: length / period by cross-multiplication.
    best = F.aggregate("runs", F.lit(None).cast(RUN), lambda a, b: F.when(a.isNull() | (b.length * a.period > a.length * b.period), b).otherwise(a))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start"), F.col("best.length"), F.col("best.period"),
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
