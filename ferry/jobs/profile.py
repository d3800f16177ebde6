"""Estimates over the shop tables: column profiles, duplicate keys and payload sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.jobs.common import DATA_TABLES, shop_specs, table, union_all, wide_table
from ferry.operators import profile as P


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop column: exact NULL count and approximate distinct count."""
    return union_all([P.column_profile(wide_table(spark, folder, t), t) for t in DATA_TABLES])


def approx_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated rows sharing their key in payment_lines and refunds."""
    return union_all([
        P.duplicate_surplus(table(spark, folder, "payment_lines"), "payment_lines", ["payment_id", "line_no"]),
        P.duplicate_surplus(table(spark, folder, "refunds"), "refunds", ["refund_ref"]),
    ])


def sampled_size_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated COPY text size of each shop table from a 1% sample (at least 1,000 rows)."""
    specs = shop_specs(spark, folder)
    return union_all([P.sampled_size(wide_table(spark, folder, t), specs[t]).select(
        F.lit(t).alias("table_name"), "est_size_mb") for t in DATA_TABLES])
