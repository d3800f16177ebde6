"""Shared parameters of the shop migration jobs and helpers to open its tables.

The source database ``shop`` holds four data tables; its catalog (which also
describes an ``archive`` schema and many tenant schemas) and the state of an
earlier load sit beside them as Parquet snapshots in one folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ferry.sources.tables import ParquetSource
from ferry.spec import TableSpec, catalog_specs

SHOP = "shop"
DATA_TABLES = ("merchants", "payments", "payment_lines", "refunds")

# Text columns of the shop that hold JSON documents although declared as text.
JSON_TEXT_COLUMNS = {"merchants": ("settings",), "payments": ("meta",)}

# Rename rules: table rules, then column rules keyed by the original table name.
TABLE_RENAMES = (("payments", "renamed_payments"),)
COLUMN_RENAMES = {"payments": (("payment_id", "renamed_payment_id"), ("note", "renamed_note"))}

# Foreign keys declared by the user in target names:
# (schema, table, constraint, columns, referenced table, referenced columns).
DECLARED_FOREIGN_KEYS = (
    ("shop", "refunds", "refunds_payment_foreign", ("payment_id",), "payments", ("payment_id",)),
    ("shop", "payments", "payments_merchant_id_foreign", ("merchant_id",), "merchants", ("merchant_id",)),
)



def source(spark: SparkSession, folder: str) -> ParquetSource:
    return ParquetSource(spark, folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return ParquetSource(spark, folder).read(name)


def wide_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table for row-heavy work (rendering, parsing, hashing every column)."""
    return table(spark, folder, name)


def shop_specs(spark: SparkSession, folder: str, tables=DATA_TABLES) -> dict[str, TableSpec]:
    """Specs of the shop tables, with the JSON text columns marked."""
    src = ParquetSource(spark, folder)
    specs = catalog_specs(src.read("catalog_columns"), SHOP, list(tables), src.read("catalog_tables"))
    return {name: s.with_json(*JSON_TEXT_COLUMNS.get(name, ())) for name, s in specs.items()}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)
