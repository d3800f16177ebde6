"""File layout instead of indexes: cluster a table's files on its index columns.

A B-tree index becomes range-partitioned files sorted on the key, so readers
skip whole files and row groups by their min/max statistics; a hash index
becomes bucketed files, so joins and lookups on the key find one bucket. The
work is one shuffle on the key; Spark samples the key to choose balanced ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANGE = "range_sorted"
BUCKETED = "bucketed"


def layout_for(method: str) -> str:
    return BUCKETED if method.upper() == "HASH" else RANGE


def cluster_by_index(df: DataFrame, columns: Sequence[str], method: str, folder: str,
                     partitions: int | None = None, table_name: str | None = None) -> str:
    """Write ``df`` laid out for lookups on ``columns``; returns the layout used.

    BTREE (and any other ordered method) gives ``partitions`` files, each
    holding one key range sorted within; rows of one frequent key are spread over
    several files by a hash of their other columns. HASH gives ``partitions`` buckets
    sorted on the key, registered as ``table_name`` so Spark knows the bucketing.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(f"`{c}`") for c in columns]
    layout = layout_for(method)
    if layout == BUCKETED:
        if table_name is None:
            raise ValueError("a bucketed layout needs a table name")
        (df.write.bucketBy(n, *columns).sortBy(*columns).option("path", folder)
         .format("parquet").saveAsTable(table_name))
    else:
        rest = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name not in columns and not isinstance(f.dataType, T.MapType)]
        ranges = [*cols, F.xxhash64(*rest)] if rest else cols
        df.repartitionByRange(n, *ranges).sortWithinPartitions(*cols).write.parquet(folder)
    return layout


def file_ranges(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Per written file: rows and the min and max of ``column`` (one row per file)."""
    df = spark.read.parquet(folder)
    return (df.groupBy(F.input_file_name().alias("file"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(f"`{column}`").alias("lo"), F.max(f"`{column}`").alias("hi")))


def ranges_disjoint(ranges: DataFrame) -> DataFrame:
    """One row: whether the files' key ranges overlap nowhere (a file count-sized window)."""
    w = Window.orderBy("lo", "hi")
    return (ranges.filter(F.col("lo").isNotNull()).withColumn("_prev_hi", F.lag("hi").over(w))
            .agg(F.coalesce(F.min(F.col("_prev_hi").isNull() | (F.col("_prev_hi") <= F.col("lo"))), F.lit(True))
                 .alias("disjoint")))
