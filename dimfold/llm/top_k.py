"""Exact top-k search by inner product with MaxScore.

Each dimension is a query term with a posting column. A term's bound is the most it can
add to a score. Terms are taken in order of their bounds: the essential ones are
traversed for all vectors of a shard, the others probed only for vectors that can still
reach the k-th best score. Shard results are merged into one ranking per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.stored import stored

SHARD, QUERIES = 8192, 1024
PROBE_TERMS = 8


def _max_score(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and scores of its best k vectors of the shard."""
    high, low = vectors.max(0), vectors.min(0)
    bound, floor = np.maximum(queries * high, queries * low), np.minimum(queries * high, queries * low)
    terms = np.argsort(floor - bound, axis=1, kind="stable")
    # rest[q, t]: the most that query q's terms from the t-th on can add.
    rest = np.cumsum(np.take_along_axis(bound, terms, 1)[:, ::-1], 1)[:, ::-1]
    rest = np.hstack([rest, np.zeros((len(queries), 1), rest.dtype)])
    essential = np.empty(len(queries), np.int64)
    least = np.full(len(queries), -np.inf)
    seeds = (queries @ vectors[:16 * k].T).astype(float)
    seeds[query_ids[:, None] == ids[:16 * k]] = -np.inf
    if seeds.shape[1] > k:
        least = np.partition(seeds, -k, 1)[:, -k]
    for q in range(len(queries)):
        # The other terms can't lift a vector to the k-th best score by themselves.
        essential[q] = max(1, int(np.argmax(rest[q] <= max(least[q], 0))))
    traversed = np.zeros_like(queries)
    np.put_along_axis(traversed, terms, np.where(np.arange(queries.shape[1]) < essential[:, None], np.take_along_axis(queries, terms, 1), 0), 1)
    partial = traversed @ vectors.T
    for q, query in enumerate(queries):
        scores, at = partial[q], int(essential[q])
        if len(scores) > 4 * k:
            # The best so far, scored in full, raise the k-th best score.
            leading = np.argpartition(scores, -2 * k)[-2 * k:]
            full = (vectors[leading] @ query)[ids[leading] != query_ids[q]]
            least[q] = max(least[q], np.partition(full, -k)[-k] if len(full) >= k else -np.inf)
        alive = np.flatnonzero((scores + rest[q, at] >= least[q]) & (ids != query_ids[q]))
        scores = scores[alive]
        while at < len(query) and len(alive):
            more = terms[q, at:at + PROBE_TERMS]
            scores = scores + vectors[np.ix_(alive, more)] @ query[more]
            at = min(at + PROBE_TERMS, len(query))
            competitive = scores + rest[q, at] >= least[q]
            alive, scores = alive[competitive], scores[competitive]
        best = np.lexsort((ids[alive], -scores))[:k]
        yield alive[best], scores[best]


def _search_shard(k: int):
    def run(rows: pa.Table) -> pa.Table:
        ids, asks = rows.column("id").to_numpy(), rows.column("asks").to_numpy(zero_copy_only=False)
        values = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        # Floating-point numbers hold these sums exactly up to a limit; beyond it integers are used.
        most = float(np.abs(values.astype(float)).max(initial=0)) ** 2 * values.shape[1]
        values = values.astype(np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64)
        out = [(np.zeros(0, np.int64),) * 3]
        if asks.any() and not asks.all():
            own = ids[~asks]
            for query, (found, scores) in zip(ids[asks], _max_score(values[asks], ids[asks], values[~asks], own, k), strict=True):
                out.append((np.full(len(found), query), own[found], scores.astype(np.int64)))
        return pa.table({name: np.concatenate([x[i] for x in out]) for i, name in enumerate(("query_id", "vec_id", "score"))})

    return run


def top_k(vectors: DataFrame, asks: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` vectors of highest integer inner product with each vector that ``asks``.

    Components count as ``floor(scale * x)``. Returns (query_id, rank, vec_id, score), fewer
    than k rows where there are fewer others; ties go to the smaller id. A row is no
    candidate for a query of its own id, and an id that repeats asks once, with its least vector. Vectors that are null, empty, or hold a null or
    non-finite component take no part; only vectors of one length are compared.
    Every query meets every vector, in blocks of bounded size, so the work is their product.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.filter(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & whole).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")), "vectors")
    size = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    shards, blocks = -(-size["all"] // SHARD) or 1, -(-size["asking"] // QUERIES) or 1
    spread = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    postings = rows.select("id", F.lit(False).alias("asks"), "vector", spread(shards, 1).alias("shard"), every(blocks).alias("block"))
    asking = rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = asking.select("id", F.lit(True).alias("asks"), "vector", every(shards).alias("shard"), spread(blocks, 2).alias("block"))
    found = postings.union(queries).groupBy("shard", "block", F.size("vector")).applyInArrow(_search_shard(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
