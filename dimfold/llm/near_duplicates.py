"""Exact Jaccard similarity join of texts on word n-grams, and its connected groups.

Two texts link when the Jaccard similarity of their sets of distinct word n-grams
reaches a threshold. No link is missed, and no text is compared with all others:

1. One pass hashes every text's n-grams, identifies equal sets by one digest and packs
   each set into a bitmap whose width follows the set's size band.
2. Two sets of that similarity share one of their first ``n - ceil(t * n) + 1`` n-grams in
   any common order. Widely shared n-grams come last in that order. Sets that share such an
   n-gram form a tile.
3. In each tile every set is held against one pivot. The bitmaps' bit counts bound the
   overlap from above; pairs that could still link are decided on the full sorted arrays.
4. In tiles whose sets are not yet connected, bit counts find the sets that could link with
   another group of the tile; the arrays of that group's sets then decide. Both comparisons
   run in blocks of bounded size. Tiles of the same sets, as a shared passage makes them,
   are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.components import connected_components
from dimfold.llm.stored import stored
from dimfold.llm.words import NOT_SPACE, U64, hashed_words, mix, sequences

# An n-gram is widely shared when it occurs in more than one of this many texts. This also
# bounds the list of such n-grams to this many times the mean set size.
WIDELY_SHARED = 2000
# Sets compared with each other in one block of a tile.
BLOCK = 2048
MAX_BITS = 1 << 15
# Bitmap words that one comparison of a block's sets unfolds at a time.
CELLS = 1 << 20
# Bits of the filter by which single texts are picked from all: 4 MiB for any input.
FILTER_BITS = 1 << 25


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes); a text of fewer words is one n-gram."""
    for first, hashes, bounds in hashed_words(column, NOT_SPACE):
        for i in range(len(bounds) - 1):
            own = hashes[bounds[i]:bounds[i + 1]]
            yield first + i, np.unique(sequences(own, min(words, max(1, len(own)))))


def _digest(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams).sum(dtype=U64) + U64(len(grams))], U64)).view(np.int64)[0])


def _bitmap(grams: np.ndarray) -> bytes:
    """One bit per n-gram hash; two to four times as many bits as the set's size band."""
    width = min(MAX_BITS, max(64, 2 << len(grams).bit_length()))
    bits = np.zeros(width, bool)
    bits[(grams & U64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _folded(bitmap: bytes, width: int) -> np.ndarray:
    """A bitmap as 64-bit words, narrowed to ``width`` bytes."""
    b = np.frombuffer(bitmap, U64).reshape(-1, width // 8)
    return b[0] if len(b) == 1 else np.bitwise_or.reduce(b)


def _least_overlap(n: np.ndarray | int, m: np.ndarray | int, percent: int):
    """Smallest intersection with which sets of sizes n and m reach the threshold."""
    return -(-percent * (n + m) // (100 + percent))


def _signatures(words: int):
    schema = pa.schema([("doc", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("bits", pa.binary()),
                        ("gram", pa.int64()), ("texts", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, sets = batch.column(0).to_pylist(), [s for _, s in _sets(batch.column(1), words)]
            full = [s for s in sets if len(s)]
            grams, texts = np.unique(np.concatenate(full), return_counts=True) if full else (np.zeros(0, U64),) * 2
            often = texts >= max(3, len(sets) // WIDELY_SHARED)
            grams, texts = grams[often].view(np.int64), texts[often].astype(np.int64)
            none, no_text = [None] * len(grams), [None] * len(sets)
            yield pa.RecordBatch.from_arrays([
                pa.array(docs + none, pa.int64()), pa.array([_digest(s) if len(s) else None for s in sets] + none, pa.int64()),
                pa.array([len(s) for s in sets] + none, pa.int64()), pa.array([_bitmap(s) if len(s) else None for s in sets] + none, pa.binary()),
                pa.array(no_text + grams.tolist(), pa.int64()), pa.array(no_text + texts.tolist(), pa.int64())], schema=schema)

    return run, "doc long, node long, n long, bits binary, gram long, texts long"


def _prefixes(words: int, percent: int, shared: np.ndarray):
    """The n-grams of which similar sets share one: rarely shared ones first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, grams, nodes, sizes = set(), [], [], []
            for _, s in _sets(batch.column(0), words):
                if not len(s) or (node := _digest(s)) in seen:
                    continue
                seen.add(node)
                n = len(s)
                if len(shared):
                    wide = shared[np.minimum(np.searchsorted(shared, s), len(shared) - 1)] == s
                    s = np.concatenate([s[~wide], s[wide]])
                grams.append(s[:n - -(-percent * n // 100) + 1])
                nodes.append(node)
                sizes.append(n)
            lengths = [len(g) for g in grams]
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), lengths)),
                     pa.array(np.repeat(np.array(sizes, np.int64), lengths))], names=["gram", "node", "n"])

    return run, "gram long, node long, n long"


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by n-gram: each set of a tile with the tile's first set.

    An n-gram of one set makes no tile; repeated sets count once. Only the first set of the
    current tile is held, so a tile may have any size.
    """
    last = node_before = pivot = pivot_n = None
    opened = False
    for batch in batches:
        gram, node, n = (batch.column(i).to_numpy() for i in range(3))
        if not len(gram):
            continue
        new = np.r_[gram[0] != last, gram[1:] != gram[:-1]]
        at = np.maximum.accumulate(np.where(new, np.arange(len(gram)), -1))
        first, first_n = (np.where(at < 0, old if old is not None else 0, own[at]) for old, own in ((pivot, node), (pivot_n, n)))
        further = np.flatnonzero((first != node) & (new | np.r_[node[0] != node_before, node[1:] != node[:-1]]))
        # The first set itself is passed on as soon as its tile has a second one.
        tiles, second = np.unique(at[further], return_index=True)
        begun = further[second[(tiles >= 0) | (not opened)]]
        rows = np.r_[further, begun]
        own = np.r_[node[further], first[begun]], np.r_[n[further], first_n[begun]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (gram[rows], first[rows], first_n[rows], *own)], names=["gram", "a", "na", "b", "nb"])
        opened = bool((at[further] == at[-1]).any()) or (at[-1] < 0 and opened)
        last, node_before, pivot, pivot_n = gram[-1], node[-1], first[-1], first_n[-1]


def _could_link(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m, x, y = (batch.column(c).to_pylist() for c in ("na", "nb", "bits_a", "bits_b"))
            keep = []
            for i in range(len(n)):
                width = min(len(x[i]), len(y[i]))
                p, q = _folded(x[i], width), _folded(y[i], width)
                most = min(n[i] - int(np.bitwise_count(p & ~q).sum()), m[i] - int(np.bitwise_count(q & ~p).sum()))
                keep.append(most >= _least_overlap(n[i], m[i], percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _linked(percent: int):
    """Exact decision on the two sorted arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                p, q = (np.frombuffer(v.as_buffer(), U64) for v in (x, y))
                both = len(np.intersect1d(p, q, assume_unique=True))
                keep.append(both >= _least_overlap(len(p), len(q), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _pieces(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[bool, pa.RecordBatch, pa.RecordBatch]]:
    """Cut rows sorted by block into (whether a new block begins, waiting rows, visiting rows)."""
    last = None
    for batch in batches:
        own = np.stack([batch.column(c).to_numpy() for c in keys], 1)
        probe = batch.column("probe")
        for low, high in zip(cuts := [0, *(np.flatnonzero((own[1:] != own[:-1]).any(1)) + 1), len(own)], cuts[1:]):
            if high > low:
                piece, visiting = batch.slice(low, high - low), probe.slice(low, high - low)
                yield last is None or bool((own[low] != last).any()), piece.filter(pc.invert(visiting)), piece.filter(visiting)
                last = own[low]


def _blocks(batches: Iterator[pa.RecordBatch], keys: list[str], columns: list[str]) -> Iterator[list[list]]:
    """The columns of one whole block after the other, from rows sorted by block."""
    last, held = None, [[] for _ in columns]
    for batch in batches:
        own = np.stack([batch.column(c).to_numpy() for c in keys], 1)
        rows = [batch.column(c).to_pylist() for c in columns]
        for low, high in zip(cuts := [0, *(np.flatnonzero((own[1:] != own[:-1]).any(1)) + 1), len(own)], cuts[1:]):
            if high > low:
                if last is not None and (own[low] != last).any():
                    yield held
                    held = [[] for _ in columns]
                held = [h + r[low:high] for h, r in zip(held, rows, strict=True)]
                last = own[low]
    if last is not None:
        yield held


def _by_width(rows: Iterator[tuple]) -> dict[int, tuple[np.ndarray, ...]]:
    """(doc, n, group, bitmap) rows as arrays, by the bitmap's width in 64-bit words."""
    tables: dict[int, list] = {}
    for doc, n, group, bits in rows:
        tables.setdefault(len(bits) // 8, []).append((doc, n, group, np.frombuffer(bits, U64)))
    return {w: tuple(np.array(x) for x in zip(*held, strict=True)) for w, held in tables.items()}


def _promising(percent: int):
    """By bit counts: which sets could link with a member of which other group of their tile.

    Of two groups, the one of larger label asks; a link is found from either side.
    """

    def pairs(left: tuple, right: tuple) -> Iterator[tuple[int, int]]:
        (docs, n, groups, p), (others, m, other_groups, q) = left, right
        width = min(p.shape[1], q.shape[1])
        p, q = (np.bitwise_or.reduce(x.reshape(len(x), -1, width), axis=1) for x in (p, q))
        step = max(1, CELLS // q.size)
        for k in range(0, len(p), step):
            own, size, group = p[k:k + step, None], n[k:k + step, None], groups[k:k + step, None]
            most = np.minimum(size - np.bitwise_count(own & ~q).sum(2, dtype=np.int64), m - np.bitwise_count(q & ~own).sum(2, dtype=np.int64))
            fits = most >= _least_overlap(size, m, percent)
            x, y = np.nonzero(fits & (group > other_groups))
            yield from zip(docs[k + x].tolist(), other_groups[y].tolist(), strict=True)
            x, y = np.nonzero(fits & (group < other_groups))
            yield from zip(others[y].tolist(), groups[k + x].tolist(), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, *columns in _blocks(batches, ["gram", "i", "j"], ["own", "doc", "n", "component", "bits"]):
            rows, cut = list(zip(*columns, strict=True)), own.index(own[-1])
            right = _by_width(rows[cut:])
            left = _by_width(rows[:cut]) if cut else right
            # Sets that can link differ by at most one width; the wider one is folded.
            found = {pair for w, table in left.items() for v in (w // 2, w, 2 * w) if v in right for pair in pairs(table, right[v])}
            if found:
                docs, groups = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(groups, pa.int64())], names=["doc", "component"])

    return run, "doc long, component long"


def _joining(percent: int):
    """By the sorted arrays: one link from each visiting set to the group's sets in a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: list[int] = []
        sets: list[np.ndarray] = []
        for new, waiting, visiting in _pieces(batches, ["component", "j"]):
            if new:
                docs, sets = [], []
            docs += waiting.column("doc").to_pylist()
            sets += [np.frombuffer(v, U64) for v in waiting.column("grams").to_pylist()]
            if not len(visiting) or not sets:
                continue
            sizes, every, links = np.array([len(s) for s in sets]), np.concatenate(sets), []
            begins = np.r_[0, np.cumsum(sizes)[:-1]]
            for doc, grams in zip(visiting.column("doc").to_pylist(), visiting.column("grams").to_pylist(), strict=True):
                own = np.frombuffer(grams, U64)
                shared = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
                linked = np.flatnonzero(np.add.reduceat(shared, begins, dtype=np.int64) >= _least_overlap(len(own), sizes, percent))
                if len(linked):
                    links.append((doc, docs[linked[0]]))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of ``words``-word sequences have a similarity of ``percent`` % or more.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Returns
    (id_col, n_shingles, component_id), one row per input row with a non-null id:
    the set's size and the smallest id that links lead to, its own included. A text of
    fewer words is one sequence; a null text or one without words has size 0 and links
    with nothing. Ids are integers; repeated ids stay repeated rows, and other columns are
    ignored. Equality is decided on 64-bit hashes of sequences and of whole sets.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text")).filter("doc IS NOT NULL")
    run, schema = _signatures(words)
    signed = stored(texts.mapInArrow(run, schema), "set_signatures")
    sized = signed.filter("doc IS NOT NULL").select("doc", "node", "n", "bits")
    total = sized.count()
    shared = (signed.filter("gram IS NOT NULL").groupBy("gram").agg(F.sum("texts").alias("texts"))
              .filter(F.col("texts") > max(16, total // WIDELY_SHARED)).select("gram").toPandas()["gram"].to_numpy(np.int64))

    run, schema = _prefixes(words, percent, np.sort(shared.view(U64)))
    # A few pivots per group of copies: the order within a tile depends little on the tile.
    tiles = stored(
        texts.select("text").mapInArrow(run, schema).repartition("gram")
        .sortWithinPartitions("gram", F.xxhash64("node", F.pmod("gram", F.lit(3))), "node")
        .mapInArrow(_stars, "gram long, a long, na long, b long, nb long"), "tiles")

    nodes = stored(sized.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("bits").alias("bits")), "sets")

    def arrays_of(wanted: DataFrame) -> DataFrame:
        """The sorted hashes of the texts in ``wanted(doc)``, and of the few others that pass a filter.

        The filter of fixed size spares the other texts the shuffle; the more it is asked
        for, the more texts pass, up to all.
        """
        bit = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
        filled = (wanted.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
                  .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas())
        known = np.zeros(FILTER_BITS // 64, U64)
        known[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(U64)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column(2).to_numpy()
                batch = batch.filter(pa.array((known[at >> 6] >> (at & 63).astype(U64)) & U64(1) == 1))
                if len(batch):
                    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for _, s in _sets(batch.column(1), words)], pa.binary())], names=["doc", "grams"])

        return texts.select("doc", "text", bit.alias("bit")).mapInArrow(run, "doc long, grams binary")

    fits = 100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")
    stars = tiles.filter(fits & (F.col("a") != F.col("b"))).select("a", "na", "b", "nb").distinct()
    pairs = stored(
        stars.join(nodes.select(F.col("node").alias("a"), F.col("doc").alias("doc_a"), F.col("bits").alias("bits_a")), "a")
        .join(nodes.select(F.col("node").alias("b"), F.col("doc").alias("doc_b"), F.col("bits").alias("bits_b")), "b")
        .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "na", "nb", "bits_a", "bits_b")
        .mapInArrow(_could_link(percent), "a long, b long").distinct(), "candidates")
    arrays = stored(arrays_of(pairs.select(F.col("a").alias("doc")).union(pairs.select("b"))), "arrays").dropDuplicates(["doc"])
    links = stored(pairs.join(arrays.select(F.col("doc").alias("a"), F.col("grams").alias("set_a")), "a")
                   .join(arrays.select(F.col("doc").alias("b"), F.col("grams").alias("set_b")), "b")
                   .mapInArrow(_linked(percent), "a long, b long"), "links")
    groups = connected_components(links)

    # Tiles of three sets and more whose sets are not all in one group yet.
    grouped = nodes.join(groups, nodes["doc"] == groups["node"], "left").select(
        nodes["node"], "doc", "n", "bits", F.coalesce("component", "doc").alias("component"))
    # The filter lets both uses of this table share one shuffle.
    members = tiles.select("gram", F.col("b").alias("node")).filter("gram IS NOT NULL").join(grouped.select("node", "doc", "n", "component"), "node")
    largest = F.max(F.struct("sets", "component"))
    # Two digests tell tiles of the same sets.
    digests = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"digest_{k}") for k in (0, 1)]
    open_tiles = (members.groupBy("gram", "component").agg(F.count("*").alias("sets"), *digests)
                  .groupBy("gram").agg(F.sum("sets").alias("sets"), F.count("*").alias("groups"), largest.alias("largest"),
                                       *(F.bit_xor(f"digest_{k}").alias(f"digest_{k}") for k in (0, 1)))
                  .filter("sets > 2 AND groups > 1")
                  .groupBy("digest_0", "digest_1", "sets").agg(F.min("gram").alias("gram"), F.first("largest").alias("largest"))
                  .select("gram", F.when(F.col("largest.sets") > 2, F.col("largest.component")).alias("main"),
                          (F.col("sets") - F.when(F.col("largest.sets") > 2, F.col("largest.sets")).otherwise(0)).alias("others")))
    # Sets outside a tile's large group are held against that group if their size allows a
    # link, and by bit counts against each other; the large group itself is not sent along.
    blocks = F.ceil(F.col("others") / BLOCK).cast("int")
    outside = stored(members.join(open_tiles, "gram").filter("main IS NULL OR component <> main")
                     .select("gram", "node", "doc", "n", "main", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"), blocks.alias("blocks")), "open_tiles")
    meeting = outside.select("gram", "node", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    sizes = grouped.groupBy("component").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    near_main = (outside.filter("main IS NOT NULL").select("doc", "n", F.col("main").alias("component")).distinct().join(sizes, "component")
                 .filter((100 * F.col("n") >= percent * F.col("least")) & (percent * F.col("n") <= 100 * F.col("most"))).select("doc", "component"))
    run, schema = _promising(percent)
    asked = stored(
        meeting.join(grouped, "node").select("gram", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "doc", "n", "component", "bits")
        .repartition("gram", "i", "j").sortWithinPartitions("gram", "i", "j", "own").mapInArrow(run, schema)
        .union(near_main).distinct(), "promising")

    # Each such set is held against all sets of the other group, again in blocks.
    parts = F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")
    sized_groups = grouped.join(asked.select("component").distinct(), "component", "left_semi").groupBy("component").agg(parts)
    waiting = grouped.select("doc", "component").join(sized_groups, "component").select("component", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int").alias("j"), F.lit(False).alias("probe"), "doc")
    visiting = asked.join(sized_groups, "component").select("component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("j"), F.lit(True).alias("probe"), "doc")
    placed = stored(waiting.union(visiting), "open_groups")
    more = stored(placed.join(arrays_of(placed.select("doc")).dropDuplicates(["doc"]), "doc").select("component", "j", "probe", "doc", "grams")
                  .repartition("component", "j").sortWithinPartitions("component", "j", "probe").mapInArrow(_joining(percent), "a long, b long"), "links")

    groups = connected_components(links.union(more))
    labelled = sized.join(nodes.select("node", F.col("doc").alias("first")), "node", "left").join(
        groups.select(F.col("node").alias("first"), "component"), "first", "left")
    return labelled.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc").alias("component_id"))
