"""Migrate from a SQL dump, one consistent snapshot of the source, instead of a live connection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import conform as CF
from ferry.operators import keys as KY
from ferry.plans.migrate import IDENTITY, Target, write_table
from ferry.plans.parallel import per_table
from ferry.session import fresh_dir
from ferry.sources import sqldump
from ferry.spec import TableSpec


def import_dump(spark: SparkSession, path: str, specs: dict[str, TableSpec], target: Target) -> DataFrame:
    """Load every row that a dump holds for the tables of ``specs``, typed as a live migration would; rows per table.

    The dump is read once, however many tables it has: its rows are kept by table, then each table is typed from its own part.
    No rule is checked and no row set aside. A row with another number of fields than its table has columns stops the
    import. A table that the dump has no row for is created empty. A second run replaces the tables.
    """
    target.create()
    staged = fresh_dir(spark, "dump")
    rows = sqldump.read_dump(spark, path)
    rows.where(F.col("table_name").isin(list(specs))).write.partitionBy("table_name").parquet(staged)
    parts = spark.read.schema("fields array<string>, table_name string").parquet(staged)

    def load(name: str) -> tuple[str, int]:
        spec = specs[name]
        wrong = F.raise_error(F.lit(f"a row of {name} does not have {len(spec.columns)} fields")).cast("array<string>")
        fields = F.when(F.size("fields") == len(spec.columns), F.col("fields")).otherwise(wrong)
        own = parts.where(F.col("table_name") == name).select(fields.alias("fields"))
        stored = own.select(*[sqldump.literal_value(F.col("fields")[at], c).alias(c.name) for at, c in enumerate(spec.columns)])
        table = target.table(spec.name)
        write_table(table, CF.conform_types(stored, spec), spec)
        for column in spec.columns:
            if column.is_identity:
                table.set_property(IDENTITY.format(column.name), str(KY.high_water(table.read(), column.name).first()["next_value"]))
        return name, table.read().count()

    return spark.createDataFrame(per_table(load, specs), "table_name string, loaded_rows bigint")
