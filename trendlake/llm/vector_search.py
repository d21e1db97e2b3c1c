"""Exact top-k search by integer inner product, by branch and bound.

Vectors lie in columns: one array per dimension. Scores grow by a block of
dimensions at a time; what the other dimensions can still add is bounded by
the product of the remaining norms, and candidates that cannot reach a query's
k-th best score any more are dropped before the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_QUERY_BLOCK = 4096
_CANDIDATE_BLOCK = 65_536
_SMALLEST_BLOCK = 1024
_MOST_SMALL_BLOCKS = 16
_DIMENSIONS_AT_ONCE = 16


def quantised(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """Rows (vec_id, v) with v = floor(scale * component), without unusable vectors."""
    v = F.col(embedding).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & v.isNotNull() & sound)
    return rows.select(F.col(vec_id).alias("vec_id"), F.transform(v, lambda x: F.floor(x * scale)).alias("v"))


def _matrix(batches: list[pa.RecordBatch], dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and vectors with one row per dimension; short vectors end in zeros."""
    ids, columns = [np.empty(0, np.int64)], [np.empty((dimensions, 0), np.int64)]
    for batch in batches:
        lists = batch.column(batch.schema.get_field_index("v"))
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        block = np.zeros((len(sizes), dimensions), np.int64)
        block[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        ids.append(batch.column(batch.schema.get_field_index("vec_id")).to_numpy(zero_copy_only=False))
        columns.append(block.T)
    return np.concatenate(ids), np.concatenate(columns, axis=1)


def _once(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and columns without repeated pairs of them."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    rows = np.unique(np.vstack([ids, vectors]), axis=1)
    return rows[0], rows[1:]


def top_scores(query_ids, queries, ids, vectors, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its k best (ids, scores) among columns of ``vectors``, ties to smaller ids."""
    most = max(int(np.abs(m).max(initial=0)) for m in (queries, vectors))
    limit = most * most * max(1, len(vectors))
    kind = np.float32 if limit < 1 << 24 else np.float64 if limit < 1 << 53 else object
    order = np.argsort(ids, kind="stable")
    ids, x, q = ids[order], np.ascontiguousarray(vectors[:, order]).astype(kind), queries.astype(kind)
    blocks = [slice(d, d + _DIMENSIONS_AT_ONCE) for d in range(0, len(x), _DIMENSIONS_AT_ONCE)]
    # Norms of the dimensions from each block on, rounded up.
    rests = [[np.sqrt((m[b.stop :].astype(float) ** 2).sum(axis=0)) * (1 + 1e-6) for b in blocks] for m in (q, x)]
    start = q.T @ x[:, : 8 * k]
    for i, own in enumerate(query_ids):
        seed = np.sort(start[i][ids[: 8 * k] != own])
        floor = seed[-k] if len(seed) >= k else -np.inf
        alive, score = np.flatnonzero(ids != own), None
        for b, block in enumerate(blocks):
            part = q[block, i] @ (x[block] if len(alive) == len(ids) else x[block][:, alive])
            score = part if score is None else score + part
            keep = score + rests[0][b][i] * rests[1][b][alive] + 1e-3 >= floor
            alive, score = alive[keep], score[keep]
        if score is None:
            score = np.zeros(len(alive), np.int64)
        best = np.lexsort((alive, -score))[:k]
        yield own, ids[alive[best]], score[best].astype(np.int64)


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    scale: int = 64,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): each query's k best among all other ids.

    Components are turned into floor(scale * x); the score is the integer inner
    product; equal scores go to the smaller id. Vectors that are null or hold
    a null, NaN or infinite component take no part; a shorter vector counts
    as if it ended in zeros. Repeated rows count once; rows with equal ids and
    different vectors are candidates of their own, while the least of them
    asks. Queries with fewer than k other vectors return all.

    Blocks of queries meet blocks of candidates, each pair in one task of
    bounded size, and only k rows a query leave it.
    """
    found, asked = (quantised(df, vec_id, embedding, scale) for df in (vectors, queries))
    asked = asked.groupBy("vec_id").agg(F.min("v").alias("v"))
    n, dimensions = found.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    blocks = max(-(-n // _CANDIDATE_BLOCK), min(_MOST_SMALL_BLOCKS, -(-n // _SMALLEST_BLOCK)), 1)
    query_blocks = max(1, -(-asked.count() // _QUERY_BLOCK))
    spread = F.xxhash64("vec_id", "v")

    def dealt(df: DataFrame, own: int, other: int, factors: tuple[int, int]) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        block = F.pmod(spread, F.lit(own)) * factors[0]
        return df.select("vec_id", "v", block.alias("own"), each.alias("other")).select(
            (F.col("own") + F.col("other") * factors[1]).alias("block"), "vec_id", "v"
        )

    def best(asked: pa.Table, found: pa.Table) -> pa.Table:
        query_ids, q = _matrix(asked.to_batches(), dimensions)
        ids, x = _once(*_matrix(found.to_batches(), dimensions))
        rows = list(top_scores(query_ids, q, ids, x, k)) if len(ids) and len(query_ids) else []
        none = np.empty(0, np.int64)
        return pa.table(
            {
                "query_id": np.concatenate([none, *(np.full(len(i), own) for own, i, _ in rows)]),
                "vec_id": np.concatenate([none, *(i for _, i, _ in rows)]),
                "score": np.concatenate([none, *(s for _, _, s in rows)]),
            }
        )

    left = dealt(asked, query_blocks, blocks, (blocks, 1)).groupBy("block")
    right = dealt(found, blocks, query_blocks, (1, blocks)).groupBy("block")
    near = left.cogroup(right).applyInArrow(best, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
