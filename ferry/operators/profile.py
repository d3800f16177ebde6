"""Cheap estimates that size checks and partitions before exact jobs run.

Each estimate is one pass over the table with mergeable sketches (HyperLogLog++
for distinct counts) or a Bernoulli row sample, so it costs a scan and never a
shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators.keys import no_null_part
from ferry.sources.copytext import copy_line
from ferry.spec import TableSpec

MIB = 1048576.0


def column_profile(df: DataFrame, table: str, rsd: float = 0.015) -> DataFrame:
    """Per column: exact rows and NULLs, and an approximate count of distinct non-NULL values.

    Each row is unpivoted into one (column, NULL flag, value hash) entry per
    column and grouped by column, so every group carries a single
    HyperLogLog++ sketch and partial aggregation combines them map-side. One
    aggregate holding a sketch per column would carry a very wide buffer instead.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").isNull().alias("_null"),
                        F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("_h"))
               for c in df.columns]
    long = df.select(F.inline(F.array(*entries)))
    found = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_null").alias("nulls"),
        F.approx_count_distinct("_h", rsd).alias("approx_distinct"),
    )
    # An empty table has no entries, but still a row of zeros per column.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "approx_distinct")])


def duplicate_surplus(df: DataFrame, table: str, key: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Keyed rows (no NULL part) and an estimate of rows minus distinct keys."""
    keyed = df.filter(no_null_part(key))
    k = F.struct(*[F.col(f"`{c}`") for c in key]) if len(key) > 1 else F.col(f"`{key[0]}`")
    return keyed.agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(k, rsd).alias("_d")).select(
        F.lit(table).alias("table_name"), "rows",
        F.greatest(F.col("rows") - F.col("_d"), F.lit(0)).cast("bigint").alias("approx_surplus"))


def raw_bytes(df: DataFrame) -> Column:
    """A cheap size proxy of a row: bytes of its text and binary values plus one per column.

    It needs no escaping, hex rendering or date handling, so it costs a small
    fraction of building the COPY line, yet it tracks the line's length closely.
    """
    parts = []
    for f in df.schema.fields:
        ref = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(ref), F.lit(0)))
    return reduce(lambda a, b: a + b, parts, F.lit(len(df.columns)))


def sampled_size(df: DataFrame, spec: TableSpec, fraction: float = 0.01, min_rows: int = 1000,
                 seed: int = 17) -> DataFrame:
    """Estimated COPY text size in MiB from a uniform row sample.

    The sample fraction is ``fraction``, raised so that ``min_rows`` rows or more
    are drawn (all rows of a smaller table): it aims five standard deviations higher. Only the sampled rows are rendered
    as COPY lines. Their bytes per proxy byte (see :func:`raw_bytes`) scale the
    exact proxy total of the table: a ratio estimator, which stays accurate when
    a few rows hold very long texts that a plain mean would miss or overweight.
    """
    totals = df.agg(F.count(F.lit(1)).alias("n"), F.sum(raw_bytes(df)).alias("proxy")).first()
    n = totals["n"]
    if not n:
        return df.sparkSession.createDataFrame([(0.0,)], "est_size_mb double")
    frac = 1.0 if n <= min_rows else min(1.0, max(fraction, (min_rows + 5 * min_rows**0.5) / n))
    sample = df if frac >= 1.0 else df.sample(withReplacement=False, fraction=frac, seed=seed)
    ratio = sample.agg((F.sum(F.octet_length(copy_line(df, spec)) + 1) / F.sum(raw_bytes(df))).alias("_r"))
    return ratio.select((F.coalesce(F.col("_r"), F.lit(1.0)) * F.lit(float(totals["proxy"])) / F.lit(MIB)).alias("est_size_mb"))
