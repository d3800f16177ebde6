"""Exact top-k search by inner product over an index of pivots and distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.tables import read_table, written

SCALE = 1024.0
NEIGHBOURS = 10
PIVOTS = 32
PIVOT_SAMPLE = 2000
QUERY_BLOCK = 20_000
ANNULUS = 256
INDEXED = "vec_id long, pivot int, distance double, vector binary"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as one matrix; shorter rows end in zeros."""
    size = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return matrix


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component brings all vectors to the same length; then the nearest is the one with the largest inner product."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, longest - (vectors**2).sum(axis=1)))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T))


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of a sample that lie far apart: each is the farthest from those chosen before."""
    chosen = [0]
    nearest = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(count, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def search_annuli(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivot: np.ndarray, distance: np.ndarray,
    pivots: np.ndarray, longest: float, best: np.ndarray, named: np.ndarray,
) -> None:
    """Improve each query's best scores and ids by rows of vectors in runs sorted by pivot and distance; free places hold -inf.

    Annuli are short runs of rows around one pivot, in order of distance. Files of the
    index may follow each other in any order, so one also begins where the distance falls. By the triangle inequality no row of
    an annulus is nearer to a query than the query's distance to the pivot lies outside
    the annulus. Each query visits its annuli from the nearest bound outwards, and stops
    once the bound exceeds the distance of its k-th best row.
    """
    falls = np.diff(distance, prepend=distance[:1]) < 0
    starts = np.flatnonzero((np.arange(len(ids)) % ANNULUS == 0) | (np.diff(pivot, prepend=-1) != 0) | falls)
    ends = np.append(starts[1:], len(ids))
    reach = _distances(np.column_stack([queries, np.zeros(len(queries))]), pivots)[:, pivot[starts]]
    bound = np.maximum(0, np.maximum(reach - distance[ends - 1], distance[starts] - reach))
    order = np.argsort(bound, axis=1, kind="stable")
    length = (queries**2).sum(axis=1) + longest
    slack = 1e-7 * np.sqrt(longest)  # distances are differences of sums as large as the longest vector
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        visited = order[active, turn]
        farthest = np.sqrt(np.maximum(0, length[active] - 2 * best[active, -1]))
        active = active[bound[active, visited] <= farthest + slack]
        if not len(active):
            break
        visited = order[active, turn]
        for annulus in np.unique(visited):
            rows, span = active[visited == annulus], slice(starts[annulus], ends[annulus])
            scores = queries[rows] @ vectors[span].T
            scores[query_ids[rows][:, None] == ids[span]] = -np.inf
            scores = np.concatenate([best[rows], scores], axis=1)
            names = np.concatenate([named[rows], np.broadcast_to(ids[span], (len(rows), ends[annulus] - starts[annulus]))], axis=1)
            top = np.lexsort((names, -scores), axis=1)[:, : best.shape[1]]
            best[rows], named[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)


def nearest_vectors(vectors: DataFrame, is_query: str, neighbours: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``neighbours`` rows with the highest inner product for every row that meets ``is_query``, itself left out.

    Components are compared as ``floor(1024 * x)``, so scores are exact integers; equal
    scores go to the smaller key. Pivots come from at most ``PIVOT_SAMPLE`` vectors, but
    every vector is indexed, and range partitions of (pivot, distance, key) split even
    many equal vectors. Queries are sent to the index in blocks of ``QUERY_BLOCK``.

    Vectors that are NULL or hold a NULL or non-finite component take no part, neither
    as query nor as candidate. Shorter vectors are read as ending in zeros. Rows that
    share a query's key count as the query itself. Fewer candidates give fewer rows, an
    empty table gives none; other columns are left out.
    """
    session = vectors.sparkSession
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    sound = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(sound).select(F.col(key).cast("long").alias("vec_id"), whole.alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = usable.agg(F.max(F.size("vector")), F.max(squares)).first()
    result = session.createDataFrame([], "query_id long, vec_id long, score long")
    if width:
        sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toArrow().column("vector").combine_chunks()
        sample = sample.chunk(0) if isinstance(sample, pa.ChunkedArray) else sample
        shared = session.sparkContext.broadcast(choose_pivots(_lifted(_matrix(sample, width), longest)))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = _matrix(batch.column(1), width)
                distance = _distances(_lifted(matrix, longest), shared.value)
                nearest = distance.argmin(axis=1)
                packed = [row.tobytes() for row in matrix.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(nearest, pa.int32()), pa.array(distance[np.arange(len(matrix)), nearest]), pa.array(packed, pa.binary())],
                    names=["vec_id", "pivot", "distance", "vector"],
                )

        index = usable.mapInArrow(place, INDEXED)
        index = written(index.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id"), "vector-index")
        queries = usable.where(F.expr(is_query.replace(key, "vec_id")))
        blocks = -(-queries.count() // QUERY_BLOCK)
        for block in range(blocks):
            chosen = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
            if not chosen.num_rows:
                continue
            column = chosen.column("vector").combine_chunks()
            column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
            asked = session.sparkContext.broadcast((chosen.column("vec_id").to_numpy(), _matrix(column, width)))

            def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
                names, matrix = asked.value
                best = np.full((len(names), neighbours), -np.inf)
                found = np.full((len(names), neighbours), np.iinfo(np.int64).max)
                for batch in batches:
                    if batch.num_rows:
                        ids, pivot, distance = (batch.column(i).to_numpy() for i in range(3))
                        rows = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.int64).reshape(len(ids), width).astype(np.float64)
                        search_annuli(matrix, names, rows, ids, pivot, distance, shared.value, longest, best, found)
                real = np.isfinite(best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(names, real.sum(axis=1))), pa.array(found[real]), pa.array(best[real].astype(np.int64))], names=["query_id", "vec_id", "score"]
                )

            result = result.union(index.mapInArrow(search, "query_id long, vec_id long, score long"))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return result.withColumn("rank", ranked).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0")
