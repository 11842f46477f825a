"""Words of a corpus grouped with the spelling that their near words favour.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Then one of them has l or l + 1 letters where the other has l, and they agree in the first
half of l letters or in the last half. Words that share such a half meet in one tile. There
a bit-sliced index holds, per position and letter, the set of words with that letter there.
A word read against it letter by letter moves two sets of words along: those met without
an error so far, and those met with one, at the same or at a shifted position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.stored import stored

# Latin letters by their number; A-Z count as a-z, all else parts words.
_LETTERS = bytes(c + 0x20 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0xC0 else 0x20 for c in range(256))
HELD_WORDS = 100_000
# Texts turned into Python strings at a time.
HELD_TEXTS = 500
TILE_WORDS = 2_048
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def latin_words(text: str | None) -> list[bytes]:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, as Latin-1 with small a-z."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def _count_words(batches: Iterator[pa.RecordBatch], min_letters: int) -> Iterator[pa.RecordBatch]:
    """Partial counts of the words, passed on whenever many are held."""
    counts: Counter = Counter()

    def passed_on() -> pa.RecordBatch:
        long = [word for word in counts if len(word) >= min_letters]
        out = pa.RecordBatch.from_arrays([pa.array([word.decode("latin-1") for word in long], pa.string()), pa.array(map(counts.__getitem__, long), pa.int64())], names=["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for start in range(0, batch.num_rows, HELD_TEXTS):
            for text in batch.column(0).slice(start, HELD_TEXTS).to_pylist():
                counts.update(latin_words(text))
                if len(counts) > HELD_WORDS:
                    yield passed_on()
    yield passed_on()


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 5) -> DataFrame:
    """Occurrences (n) of every word of at least ``min_letters`` letters in all texts."""
    counted = docs.select(F.col(text_col)).mapInArrow(lambda batches: _count_words(batches, min_letters), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class _PositionIndex:
    """Words of one length as sets of bits: ``bits[position][letter]``, 64 words to a number."""

    def __init__(self, words: np.ndarray):
        self.letters = np.unique(words)
        count, self.width = len(words), -(-len(words) // 64)
        self.every = np.full(self.width, ALL)
        if count % 64:
            self.every[-1] = np.uint64((1 << count % 64) - 1)
        self.bits = []
        for column in words.T:
            # The last row stands for all letters that the index does not have.
            sets = np.zeros((len(self.letters) + 1, self.width * 8), np.uint8)
            packed = np.packbits(self.letters[:, None] == column, axis=1, bitorder="little")
            sets[:-1, :packed.shape[1]] = packed
            self.bits.append(sets.view(np.uint64))

    def near(self, words: np.ndarray, longer: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``words``, indexed word) with one letter replaced, or one more in the index."""
        place = np.searchsorted(self.letters, words)
        known = place < len(self.letters)
        known[known] = self.letters[place[known]] == words[known]
        place = np.where(known, place, len(self.letters))
        exact = np.tile(self.every, (len(words), 1))
        once = np.zeros_like(exact)
        for i, letter in enumerate(place.T):
            same = self.bits[i][letter]
            once = (once | exact) & self.bits[i + 1][letter] if longer else (once & same) | (exact & ~same)
            exact &= same
        if longer:
            once |= exact
        row, number = np.nonzero(once)
        found, bit = np.nonzero(once[row, number][:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1))
        return row[found], number[found] * 64 + bit


def _near_in_tile(tile: pa.Table) -> pa.Table:
    """All near words of one tile, each pair in both directions with the near word's count."""
    size, words, counts = tile["letters"][0].as_py(), np.array(tile["word"].to_pylist(), object), tile["n"].to_numpy()
    is_short = np.array([len(word) == size for word in words])
    rows = [np.flatnonzero(is_short), np.flatnonzero(~is_short)]
    short, long = (np.frombuffer("".join(words[r]).encode("utf-32-le"), np.uint32).reshape(len(r), size + k) for k, r in enumerate(rows))
    a, b = [], []
    for k, indexed in enumerate((short, long)):
        if len(short) and len(indexed):
            left, right = _PositionIndex(indexed).near(short, longer=k == 1)
            left, right = rows[0][left], rows[k][right]
            a += [left, right][:k + 1]
            b += [right, left][:k + 1]
    a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in (a, b))
    return pa.table({"word": pa.array(words[a], pa.string()), "near": pa.array(words[b], pa.string()), "near_n": pa.array(counts[b], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """Near words (word, near, near_n) of a stored table of distinct words (word, n); pairs may repeat.

    Halves are dealt out by hash to tiles of about TILE_WORDS words. A half shared by more
    is cut into blocks, every two of which meet in a tile of their own.
    """
    halves = F.expr("""flatten(transform(array(length(word), length(word) - 1), l -> array(
        struct(l AS letters, concat('<', left(word, int(l div 2))) AS half), struct(l AS letters, concat('>', right(word, int(l - l div 2))) AS half))))""")
    rows = words.select("word", "n", F.inline(halves))
    crowded = rows.groupBy("letters", "half").count().filter(F.col("count") > TILE_WORDS).select("letters", "half", F.ceil(F.col("count") / TILE_WORDS).cast("int").alias("blocks"))
    tiles = 1 + 4 * words.count() // TILE_WORDS
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.concat_ws(" ", "half", F.least(block, other), F.greatest(block, other)))
    tile = F.when(F.col("blocks").isNull(), F.array(F.pmod(F.xxhash64("half"), F.lit(tiles)).cast("string"))).otherwise(meetings)
    dealt = rows.join(crowded, ["letters", "half"], "left").select("letters", F.explode(tile).alias("tile"), "word", "n")
    return dealt.groupBy("letters", "tile").applyInArrow(_near_in_tile, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of (word, form). Each step doubles the part of a chain that is done."""
    done = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = done.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(done.join(further, "root", "left"), "roots")
        if longer.filter("next IS NOT NULL").isEmpty():
            return done
        done = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Each frequent word of a corpus with the more frequent spelling it may be a variant of.

    Words are runs of Latin letters in any text, with ``min_letters`` letters or more and
    at least ``min_count`` occurrences (n). A word's form is the near word with most
    occurrences (form_n), of equal ones the first in code-point order, if it has ``times``
    (2 or more) as many as the word itself; otherwise null. Following forms to the last gives
    the root, which is the word itself where it has no form. n_near counts the near words.
    Null and empty texts have no words; other columns are not used.
    """
    words = stored(word_counts(docs, text_col, min_letters).filter(F.col("n") >= min_count), "words")
    # A word has at most a few near words per letter and position, so each set stays small.
    near = near_words(words).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("near"))
    best = F.array_min("near")
    judged = words.join(near, "word", "left").select("word", "n", F.greatest(F.size("near"), F.lit(0)).cast("long").alias("n_near"), best["near"].alias("form"), (-best["rank"]).alias("form_n"))
    favoured = F.col("form_n") >= times * F.col("n")
    judged = stored(judged.select("word", "n", "n_near", F.when(favoured, F.col("form")).alias("form"), F.when(favoured, F.col("form_n")).alias("form_n")), "forms")
    roots = _last_forms(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
