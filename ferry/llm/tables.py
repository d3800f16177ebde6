"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once below the shared folder and read back, so later steps do not compute them again."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int = 5) -> Column:
    """Stable fold 0 to folds-1 of a key."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def row_bins(rows: int, rows_each: int = 50_000, least: int = 16) -> int:
    """How many bins hold about ``rows_each`` rows each."""
    return max(least, -(-rows // rows_each))
