"""Inserts into migrated tables that name few columns: the tables' own identities and defaults fill the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.keys import number_rows
from ferry.plans.migrate import IDENTITY
from ferry.plans.targets import TargetTable, quote
from ferry.session import shared_dir


def identity_columns(table: TargetTable) -> dict[str, int]:
    """Next value of each identity column, as stored with the table."""
    prefix, suffix = IDENTITY.split("{}")
    return {key.removeprefix(prefix).removesuffix(suffix): int(value) for key, value in table.properties().items()
            if key.startswith(prefix) and key.endswith(suffix)}


def reserve_ids(table: TargetTable, column: str, count: int) -> int:
    """First of ``count`` new ids. The stored mark moves before any row is written: a failed insert leaves a gap, never an id used twice."""
    first = identity_columns(table)[column]
    table.set_property(IDENTITY.format(column), str(first + count))
    return first


def insert_rows(table: TargetTable, rows: DataFrame) -> DataFrame:
    """Append rows that name some of the table's columns, and return them as inserted.

    An identity column that they leave out continues the stored numbering, in no
    particular order; ids that they supply move it on. Other columns take the
    default kept on the table, or NULL. One writer at a time may insert into a table with identities.
    """
    spark = table.spark
    shared_dir(spark)
    rows = rows.checkpoint()
    count, condition = rows.count(), F.lit(True)
    for column, next_value in identity_columns(table).items():
        if column in rows.columns:
            largest = rows.agg(F.max(f"`{column}`")).first()[0]
            if largest is not None and largest >= next_value:
                table.set_property(IDENTITY.format(column), str(largest + 1))
            continue
        first = reserve_ids(table, column, count)
        rows = number_rows(rows, column, spark.sql(f"SELECT {first - 1} AS max_value")).select(*rows.columns, column).checkpoint()
        condition = condition & F.col(f"`{column}`").between(first, first + count - 1)
    names = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"INSERT INTO {quote(table.name)} ({names}) SELECT {names} FROM {{rows}}", rows=rows)
    spark.catalog.refreshTable(table.name)
    return table.read().where(condition)
