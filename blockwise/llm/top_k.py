"""Exact nearest vectors by inner product with a uniform threshold.

A score is the sum of the inner products over a few slices of the components, so each slice is a score
list of its own. First every task resolves the leaders of its lists; the k-th best score found for a
query is a cutoff that no result can lie below. A vector that reaches it must reach an equal share of
it in some slice, so only such vectors are collected, and their scores are resolved exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwise.llm.common import read
from blockwise.session import ship_package

K = 5
SLICES = 4
#: Queries that are sent to the executors at a time; more of them take more passes over the vectors.
QUERIES_PER_PASS = 20_000
#: Vectors and queries whose scores are held at a time.
TILE = 1024


def _whole_numbers(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    return np.floor(256 * x)


def _tiles(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, slice, list[np.ndarray]]]:
    """Ids, queries and slice scores (a matrix for each slice) of one tile after another.

    Scores are exact while they stay below 2^53. A query's own rows score minus infinity.
    """
    edges = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    for batch in batches:
        vectors, own = _whole_numbers(batch["vector"]), batch["id"].to_numpy()
        for a in range(0, len(own), TILE):
            for b in range(0, len(ids), TILE):
                rows, some = own[a : a + TILE], slice(b, b + TILE)
                parts = [vectors[a : a + TILE, s:e] @ queries[some, s:e].T for s, e in zip(edges, edges[1:], strict=False)]
                mine = rows[:, None] == ids[None, some]
                if mine.any():
                    for part in parts:
                        part[mine] = -np.inf
                yield rows, some, parts


def _leaders(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """For each query, the k best scores among the leaders of this task's slice lists."""
    best = np.full((k, len(ids)), -np.inf)
    for rows, some, parts in _tiles(batches, ids, queries):
        total, leads = sum(parts), np.zeros(parts[0].shape, bool)
        top = min(k, len(rows))
        for part in parts:
            np.put_along_axis(leads, np.argpartition(-part, top - 1, axis=0)[:top], True, axis=0)
        found = np.concatenate((best[:, some], np.where(leads, total, -np.inf)))
        best[:, some] = -np.partition(-found, k - 1, axis=0)[:k]
    return best


def _reaching(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, cutoff: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """This task's k best (query, id, score) at or above each query's cutoff; equal scores to smaller ids."""
    query, own, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for rows, some, parts in _tiles(batches, ids, queries):
        least = cutoff[some] / SLICES
        v, q = np.nonzero(np.any([part >= least for part in parts], axis=0))
        total = sum(part[v, q] for part in parts)
        good = (total >= cutoff[some][q]) & (total > -np.inf)
        query, own, score = np.concatenate((query, q[good] + some.start)), np.concatenate((own, rows[v[good]])), np.concatenate((score, total[good]))
        order = np.lexsort((own, -score, query))
        query, own, score = query[order], own[order], score[order]
        first = np.searchsorted(query, query)
        kept = np.arange(len(query)) - first < k
        query, own, score = query[kept], own[kept], score[kept]
    return query, own, score


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = K) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query: query_id, rank, id, score.

    Components count as floor(256 x). Equal scores go to the smaller id. Rows with the query's id are
    no candidates for it; a query id that repeats is asked once, with its smallest vector. Rows with a
    null id, and vectors that are null, empty or hold null or non-finite components take no part, and
    vectors meet only those of equal length. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
    rows, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    result = None
    for size, count in asked.groupBy(F.size("vector")).count().collect():
        passes = -(-count // QUERIES_PER_PASS)
        for i in range(passes):
            some = asked.filter((F.size("vector") == size) & (F.pmod(F.xxhash64("id"), F.lit(passes)) == i)).toArrow()
            found = _pass(rows.filter(F.size("vector") == size), some["id"].to_numpy(), _whole_numbers(some["vector"].combine_chunks()), k)
            result = found if result is None else result.unionByName(found)
    if result is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    return result.withColumnRenamed("id", id_col)


def _pass(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    context = rows.sparkSession.sparkContext
    shared = context.broadcast((ids, queries))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _leaders(batches, *shared.value, k)
        place, query = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[place, query])], ["query", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    kth = rows.mapInArrow(lead, "query long, score double").withColumn("place", F.row_number().over(order)).filter(F.col("place") == k).toArrow()
    cutoff = np.full(len(ids), -np.inf)
    cutoff[kth["query"].to_numpy()] = kth["score"].to_numpy()
    limit = context.broadcast(cutoff)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, own, score = _reaching(batches, *shared.value, limit.value, k)
        yield pa.RecordBatch.from_arrays([pa.array(shared.value[0][query]), pa.array(own), pa.array(score.astype(np.int64))], ["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(resolve, "query_id long, id long, score long").withColumn("rank", F.row_number().over(best))
    return found.filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
