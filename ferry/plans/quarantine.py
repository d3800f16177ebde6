"""Second chances for quarantined rows: repair what the source server itself would have changed, and load it."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import spec as S
from ferry.functions import values as V
from ferry.operators import checks as CH
from ferry.operators import conform as CF
from ferry.plans.migrate import RAW_PREFIX, Target, has_files
from ferry.plans.targets import TargetTable
from ferry.spec import ColumnSpec, TableSpec

PENDING = "replay.pending"


def repair_value(value: Column, column: ColumnSpec) -> Column:
    """A value as the source server coerces it: long text is cut to its length, an impossible date becomes the all-zero one."""
    if column.max_length is not None:
        return F.left(value, F.lit(column.max_length))
    if column.kind in (S.KIND_DATE, S.KIND_DATETIME):
        zero = V.ZERO_DATE_TEXT if column.kind == S.KIND_DATE else V.ZERO_DATETIME_TEXT
        return F.when(CH.date_broken(value, column.kind), F.lit(zero)).otherwise(value)
    return value


def repaired(quarantined: DataFrame, spec: TableSpec) -> DataFrame:
    """Quarantined rows in conformed form where a repair leaves no broken rule, else as they were; ``accepted`` tells which."""
    raw = quarantined.select("*", *[F.col(f"`{RAW_PREFIX}{c.name}`").alias(c.name) for c in spec.columns])
    stored = {f.name: f.dataType for f in raw.schema.fields}
    mended = raw.withColumns({c.name: repair_value(F.col(f"`{c.name}`"), c) for c in spec.columns if isinstance(stored[c.name], T.StringType)})
    accepted = F.size("_left") == 0
    checked = mended.withColumn("_left", CH.reasons_column(CH.table_checks(mended.select(*[f"`{n}`" for n in spec.names]), spec)))
    return checked.select(
        *[F.when(accepted, CF.conform_column(F.col(f"`{c.name}`"), c, stored[c.name])).alias(c.name) for c in spec.columns],
        *[F.when(~accepted, F.col(f"`{c}`")).alias(c) for c in quarantined.columns], accepted.alias("accepted"))


def _add_once(table: TargetTable, rows: DataFrame, files_before: DataFrame) -> None:
    """Append rows unless an earlier attempt did; what such an attempt left half done goes first."""
    own = F.col("_metadata.file_path")
    landed = table.read().select(own.alias("file")).join(files_before, "file", "left_anti").count()
    if landed and landed != rows.count():
        names = table.read().columns
        before = table.read().select("*", own.alias("file")).join(files_before, "file", "left_semi").select(*[f"`{n}`" for n in names])
        table.replace(before)
        landed = 0
    if not landed:
        table.append(rows)


def replay_quarantine(target: Target, spec: TableSpec, quarantine_name: str | None = None) -> DataFrame:
    """Move the rows that a repair mends from a table's quarantine to the table; one report row.

    All rows are repaired and checked into a staged copy first, which the quarantine
    then names as pending. A replay that stops at any point can be run again: it takes up
    the pending copy, appends it only where that has not happened, and takes the loaded
    rows out of the quarantine last. No other job may write to the table meanwhile.
    """
    spark = target.spark
    table, quarantine = target.table(spec.name), target.table(quarantine_name or f"{spec.name}__quarantine")
    schema = quarantine.read().schema
    staged = quarantine.get_property(PENDING)
    if not staged:
        staged = f"{target.folder}/{spec.name}__replay/v-{uuid.uuid4().hex[:12]}"
        repaired(quarantine.read(), spec).write.partitionBy("accepted").parquet(f"{staged}/rows")
        table.read().select(F.col("_metadata.file_path").alias("file")).distinct().write.parquet(f"{staged}/files")
        quarantine.set_property(PENDING, staged)
    loaded, left = f"{staged}/rows/accepted=true", f"{staged}/rows/accepted=false"
    counts = []
    for path, kind in ((loaded, spec.conformed_schema), (left, schema)):
        if not has_files(spark, path):
            spark.createDataFrame([], kind).write.parquet(path)
        counts.append(spark.read.schema(kind).parquet(path).count())
    if counts[0]:
        _add_once(table, spark.read.schema(spec.conformed_schema).parquet(loaded), spark.read.parquet(f"{staged}/files"))
    quarantine.point_at(left, schema)
    quarantine.set_property(PENDING, "")
    return spark.createDataFrame([(spec.name, sum(counts), *counts)], "table_name string, quarantined_rows bigint, repaired_rows bigint, remaining_rows bigint")
