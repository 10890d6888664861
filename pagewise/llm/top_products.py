"""Exact top-k search by inner product, with vectors bucketed by length.

Vectors are dealt by length into slices of bounded size, and queries into
blocks of bounded size; each pair of a slice and a block is one group, so no
task ever holds all queries or all vectors.  In a group, buckets of similar
length are visited from the longest down.  The score that a query's current
k-th best sets becomes, for a bucket, the least cosine that can still enter.
Above 1 the bucket is skipped.  Otherwise the query uses whichever leaves fewer
vectors: the bucket's vectors that are long enough, or those whose coordinate
on the query's largest axis is possible at that cosine.  What is left is
verified by its product, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET = 1024
_SLACK = 1e-9
_EXACT = 2.0 ** 53
_LONG = 2 ** 63 - 1


def _best(query: np.ndarray, score: np.ndarray, ident: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each query, ties to smaller ids, each id once."""
    order = np.lexsort((-score, ident, query))
    query, score, ident = query[order], score[order], ident[order]
    first = np.r_[True, (query[1:] != query[:-1]) | (ident[1:] != ident[:-1])][:len(query)]
    query, score, ident = query[first], score[first], ident[first]
    order = np.lexsort((ident, -score, query))
    query, score, ident = query[order], score[order], ident[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], score[rank < k], ident[rank < k]


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Query number, score and vector id of each query's k best; own ids don't count."""
    if not len(queries) or not len(vectors):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    if largest >= _EXACT:  # products that floats can't hold: whole numbers of any size, cut to a long's range
        product = np.clip(queries.astype(object) @ vectors.astype(object).T, -_LONG, _LONG).astype(np.int64)
        q, v = np.nonzero(query_ids[:, None] != ids)
        return _best(q, product[q, v], ids[v], k)
    queries, vectors = queries.astype(float), vectors.astype(float)
    length = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-length, kind="stable")
    vectors, length, ids = vectors[order], length[order], ids[order]
    reach = np.linalg.norm(queries, axis=1)
    unit = np.divide(queries, reach[:, None], out=np.zeros_like(queries), where=reach[:, None] > 0)
    axis = np.abs(unit).argmax(1) if queries.shape[1] else np.zeros(len(queries), int)
    on_axis = unit[np.arange(len(unit)), axis] if queries.shape[1] else np.zeros(len(queries))
    best = (np.empty(0, np.int64), np.empty(0, float), np.empty(0, np.int64))
    least = np.full(len(queries), -np.inf)
    for at in range(0, len(vectors), BUCKET):
        rows, size, names = vectors[at:at + BUCKET], length[at:at + BUCKET], ids[at:at + BUCKET]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where((reach > 0) & (size[0] > 0), least / (reach * size[0]), np.where(least > 0, np.inf, -np.inf))
            needed = np.where(reach > 0, least / reach, -np.inf) * (1 - _SLACK) - _SLACK
        alive = np.flatnonzero(cosine <= 1 + _SLACK)
        long_enough = np.searchsorted(-size, -needed[alive], "right")
        found = [best]
        by_axis = np.zeros(len(alive), bool)
        if vectors.shape[1]:
            t = np.clip(cosine[alive], 0, 1)
            spread = np.sqrt((1 - t ** 2) * (1 - np.clip(on_axis[alive] ** 2, 0, 1))) + 1e-6
            low = np.where(cosine[alive] > 0, on_axis[alive] * t - spread, -np.inf)
            high = np.where(cosine[alive] > 0, on_axis[alive] * t + spread, np.inf)
            # a larger cosine than the least one moves the range towards the query's own coordinate
            low, high = np.where(on_axis[alive] < 0, -np.inf, low), np.where(on_axis[alive] < 0, high, np.inf)
            flat = rows / np.maximum(size, _SLACK)[:, None]
            by_coordinate = np.argsort(flat, axis=0)
            for n, q in enumerate(alive):
                column = flat[by_coordinate[:, axis[q]], axis[q]] if cosine[q] > 0.5 else None
                if column is None:
                    continue
                a, b = np.searchsorted(column, low[n], "left"), np.searchsorted(column, high[n], "right")
                if 4 * (b - a) < long_enough[n]:
                    by_axis[n] = True
                    some = by_coordinate[a:b, axis[q]]
                    score = rows[some] @ queries[q]
                    some, score = some[score >= least[q]], score[score >= least[q]]
                    found.append((np.full(len(some), q), score, names[some]))
        rest = alive[~by_axis]
        if len(rest):
            product = queries[rest] @ rows[:long_enough[~by_axis].max(initial=0)].T
            q, v = np.nonzero(product >= least[rest][:, None])
            found.append((rest[q], product[q, v], names[v]))
        q, score, name = (np.concatenate(x) for x in zip(*found, strict=True))
        other = query_ids[q] != name
        best = _best(q[other], score[other], name[other], k)
        full = np.bincount(best[0], minlength=len(queries)) >= k
        last = np.searchsorted(best[0], np.arange(len(queries)), "right") - 1
        least = np.where(full, best[1][last] if len(best[1]) else -np.inf, -np.inf)
    return best[0], best[1].astype(np.int64), best[2]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def top_products(vectors: DataFrame, is_query: str, k: int = 5, slice_rows: int = 16384, block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and vector (array<bigint>); ``is_query`` is a SQL
    condition on vec_id.  Ties go to the smaller vec_id.  Null ids, null vectors
    and vectors holding nulls take no part.  Repeated rows count once; where an
    id has several vectors, its best product counts.  Vectors are compared with
    those of their own dimension only.  Products outside a long's range stop there.
    """
    usable = (vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
              .select("vec_id", "vector", F.size("vector").alias("dim")).distinct())
    total, asked = vectors.agg(F.count(F.lit(1)), F.count_if(F.expr(is_query))).first()
    slices, blocks = -(-total // slice_rows) or 1, -(-asked // block_rows) or 1
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    dealt = (usable.repartitionByRange(slices, length.desc(), "vec_id")
             .withColumn("slice", F.spark_partition_id())
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asking = (usable.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
              .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        names = left["vec_id"].to_numpy()
        q, score, ident = search(_matrix(left["vector"]), names, _matrix(right["vector"]), right["vec_id"].to_numpy(), k)
        return pa.table({"query_id": names[q], "vec_id": ident, "score": score})

    keys = ("dim", "slice", "block")
    found = (asking.groupBy(*keys).cogroup(dealt.groupBy(*keys))
             .applyInArrow(best, "query_id bigint, vec_id bigint, score bigint")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
