"""Whitening of embeddings by exact integer covariances, which bit planes of all rows add up."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.tables import read_table

SCALE = 64.0
COMPONENTS = 32
LARGEST = 2.0**52
_EXACT = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """What the fit learns: number of vectors, sum per dimension of their whole-number entries, and the components.

    ``axes`` has one unit eigenvector a column, ``variances`` their eigenvalues, falling;
    ``explained`` is each one's share of the total variance.
    """

    rows: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def finite_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither NULL nor has NULL or non-finite entries, and has the commonest length (of equals, the longer)."""
    kept = df.where(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    commonest = kept.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return kept.where(F.size(vector) == (commonest["width"] if commonest else 0)).where(F.size(vector) > 0)


def whole_entries(column: pa.Array) -> np.ndarray:
    """Entries as floor(64 * entry); those beyond 2**52 are held there."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64).reshape(len(column), -1)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the product of every two columns, as Python integers.

    Columns are shifted to start at zero. Each of their binary digits, taken over all
    rows, is packed into 64-bit words; the AND of two such planes counts the rows that
    have both digits, which weighs 2 to the sum of their places.
    """
    count, width = values.shape
    low = values.min(axis=0)
    shifted = values - low
    planes = max(1, int(shifted.max()).bit_length())
    bits = (shifted.T[:, None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8).reshape(width * planes, count)
    packed = np.ascontiguousarray(np.packbits(np.pad(bits, ((0, 0), (0, -count % 64))), axis=1)).view(np.uint64)
    both = np.zeros((len(packed), len(packed)), np.int64)
    for at in np.flatnonzero(packed.any(axis=1)):
        both[at, at:] = both[at:, at] = np.bitwise_count(packed[at] & packed[at:]).sum(axis=1, dtype=np.int64)
    exact = np.int64 if 2 * planes + count.bit_length() < 63 else object
    weights = np.array([1 << place for place in range(planes)], exact)
    products = (both.astype(exact).reshape(-1, planes) @ weights).reshape(width, planes, width)
    products = np.tensordot(weights, products, (0, 1)).astype(object)
    low, sums = low.astype(object), shifted.sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + count * np.outer(low, low)


def _cells(matrix: np.ndarray, first: int = 0) -> pa.RecordBatch:
    """The upper half of a matrix as rows (i, j, total)."""
    i, j = np.triu_indices(len(matrix))
    return pa.record_batch({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "total": pa.array([Decimal(int(x)) for x in matrix[i, j]], _EXACT)})


def fit_whitening(vectors: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit on every row of ``vectors``; None without rows. Components without variance are left out.

    Each task sends one number for every two dimensions, whatever its rows, and only
    their sums reach the driver.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                entries = whole_entries(batch[vector])  # a column of ones also yields sums and row count
                part = cross_products(np.column_stack([np.ones(len(entries), np.int64), entries]))
                total = part if total is None else total + part
        if total is not None:
            yield _cells(total)

    cells = vectors.select(vector).mapInArrow(totals, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not cells:
        return None
    width = max(r["i"] for r in cells) + 1
    total = np.zeros((width, width), object)
    for r in cells:
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["total"])
    rows, sums = total[0, 0], total[0, 1:]
    covariance = ((rows * total[1:, 1:] - np.outer(sums, sums)) / rows**2).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    trace = covariance.trace()
    order = np.arange(len(variances))[::-1][:components]
    order = order[variances[order] > trace * 1e-13]
    return Whitening(rows, sums.tolist(), axes[:, order], variances[order], variances[order] / trace)


def _squares(values: np.ndarray, factor: int, less: np.ndarray) -> list[Decimal]:
    """Exact sum of squares of each row of ``factor * values - less``, from 31-bit halves where these fit."""
    if factor * (int(np.abs(values).max()) + 1) >= 1 << 57:
        return [Decimal(int(x)) for x in ((values.astype(object) * factor - less) ** 2).sum(axis=1)]
    values = values * factor - less
    high, low = values >> 31, values & 0x7FFFFFFF
    parts = (high * high).sum(axis=1), (high * low).sum(axis=1), (low.astype(np.uint64) ** 2 >> np.uint64(16)).sum(axis=1), (low * low & 0xFFFF).sum(axis=1)
    return [Decimal((int(a) << 62) + (int(b) << 32) + (int(c) << 16) + int(d)) for a, b, c, d in zip(*parts, strict=True)]


def whiten(vectors: DataFrame, key: str, vector: str, fit: Whitening) -> DataFrame:
    """(key, deviation, whitened) of each row.

    ``whitened`` holds its distance from the mean along each component, in standard
    deviations. ``deviation`` is the exact sum over dimensions of (rows * entry - sum)**2.
    """
    kind = vectors.schema[key].dataType.simpleString()
    scaled = fit.axes / np.sqrt(fit.variances)
    whole, part = np.array([divmod(s, fit.rows) for s in fit.sums], object).T
    whole, part = whole.astype(np.int64), part.astype(np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entries = whole_entries(batch[vector]) - whole
                places = (entries - part / fit.rows) @ scaled
                lists = pa.FixedSizeListArray.from_arrays(places.ravel(), places.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.record_batch({key: batch[key], "deviation": pa.array(_squares(entries, fit.rows, part), _EXACT), "whitened": lists})

    return vectors.select(key, vector).mapInArrow(rows, f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            places = batch["whitened"].flatten().to_numpy().reshape(-1, components)
            places = np.column_stack([np.ones(len(places)), places])
            total += places.T @ places
        i, j = np.indices(total.shape)
        yield pa.record_batch({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})

    total = np.zeros((components + 1, components + 1))
    for r in whitened.select("whitened").mapInArrow(totals, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        total[r["i"], r["j"]] = r["total"]
    mean = total[0, 1:] / total[0, 0]
    return float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(mean, mean) - np.eye(components)).max())


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's whitened components, one a row, with the share of variance they explain.

    Vectors that are NULL, have NULL or non-finite entries, or another length than most
    take no part. Without any vector, or without variance, there are no rows.
    """
    vectors = finite_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    fit = fit_whitening(vectors, "embedding")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], schema)
    whitened = whiten(vectors, "vec_id", "embedding", fit)
    error = identity_error(whitened, len(fit.variances))
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.element_at(F.array(*map(F.lit, fit.explained.tolist())), F.col("place") + 1)
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
