"""COPY text export and import jobs over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import values as V
from ferry.operators import reconcile as RC
from ferry.plans.parallel import per_table
from ferry.jobs import duck as D
from ferry.jobs.common import DATA_TABLES, shop_specs, union_all, wide_table
from ferry.session import fresh_dir
from ferry.sources import copytext as C
from ferry.spec import TableSpec


def write_copy_text(spark: SparkSession, folder: str) -> DataFrame:
    """refunds written as COPY text into a fresh folder; returns the lines read back."""
    spec = shop_specs(spark, folder, ["refunds"])["refunds"]
    out = fresh_dir(spark, "copy-refunds")
    C.write_copy_text(wide_table(spark, folder, "refunds"), spec, out)
    return C.read_copy_lines(spark, out)


def read_copy_text(spark: SparkSession, folder: str) -> DataFrame:
    """refunds exported as COPY text and loaded back into their stored types."""
    spec = shop_specs(spark, folder, ["refunds"])["refunds"]
    src = wide_table(spark, folder, "refunds")
    out = fresh_dir(spark, "copy-refunds")
    C.write_copy_text(src, spec, out)
    return C.read_copy_text(spark, out, spec, stored=src.schema)


def export_tables(spark: SparkSession, folder: str, specs: dict[str, TableSpec], out: str,
                  tables=DATA_TABLES) -> DataFrame:
    """Write each table as COPY text into ``out/<table>``; report lines and bytes.

    The report is computed from the written files, so it describes what a bulk
    loader will actually read.
    """
    def export(name: str) -> DataFrame:
        target = f"{out}/{name}"
        C.write_copy_text(wide_table(spark, folder, name), specs[name], target)
        return C.read_copy_lines(spark, target).agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(F.octet_length(C.LINE) + 1), F.lit(0)).cast("bigint").alias("bytes"),
        ).select(F.lit(name).alias("table_name"), "lines", "bytes")

    return union_all(per_table(export, tables))


def export_copy_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every shop data table exported as COPY text, one folder per table."""
    specs = shop_specs(spark, folder)
    return export_tables(spark, folder, specs, fresh_dir(spark, "export"))


def comparable(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Source rows in the form a COPY round trip gives them back.

    Text loses its NUL characters, all-zero date-times read back in their plain
    zero form, and geometry keeps only its WKB (COPY text carries no SRID).
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in spec.columns:
        ref = F.col(f"`{c.name}`")
        dtype = stored[c.name]
        if isinstance(dtype, T.StringType):
            if c.kind == "datetime":
                ref = F.when(V.is_all_zero_date(ref), F.lit(V.ZERO_DATETIME_TEXT)).otherwise(ref)
            elif c.kind == "date":
                ref = F.when(V.is_all_zero_date(ref), F.lit(V.ZERO_DATE_TEXT)).otherwise(ref)
            elif c.kind != "wide_decimal":
                ref = F.replace(ref, F.lit("\u0000"), F.lit(""))
        elif isinstance(dtype, T.BinaryType) and c.kind == "geometry":
            ref = V.strip_srid(ref)
        cols.append(ref.alias(c.name))
    return df.select(*cols)


def copy_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop table exported as COPY text and loaded back; counts rows that differ."""
    specs = shop_specs(spark, folder)
    out = fresh_dir(spark, "round-trip")

    def round_trip(name: str) -> tuple:
        src = wide_table(spark, folder, name)
        spec = specs[name]
        target = f"{out}/{name}"
        C.write_copy_text(src, spec, target)
        lines = C.read_copy_lines(spark, target)
        back = C.parse_copy_lines(lines, spec, stored=src.schema).drop("_reason")
        rows_out = lines.count()
        left = comparable(src, spec)
        digests_src = left.select(RC.row_digest(RC.value_text(left)).alias("digest"))
        back = back.select(*left.columns)
        digests_back = back.select(RC.row_digest(RC.value_text(back)).alias("digest"))
        diff = RC.multiset_surplus(digests_src, digests_back).first()
        return (name, rows_out, diff["right_rows"], diff["surplus"])

    reports = per_table(round_trip, DATA_TABLES)
    return spark.createDataFrame(
        reports, "table_name string, rows_out bigint, rows_back bigint, differing_rows bigint")


WRITE_COPY_TEXT_SQL = f"SELECT {D.line('refunds')} AS line FROM refunds"

READ_COPY_TEXT_SQL = f"""
SELECT replace(refund_ref, chr(0), '') AS refund_ref, refund_id, payment_id, line_no, amount,
       replace(reason, chr(0), '') AS reason,
       CASE WHEN regexp_matches(requested_at, {D.ZERO_DATE_RE}) THEN '0000-00-00 00:00:00'
            ELSE replace(requested_at, chr(0), '') END AS requested_at,
       evidence
FROM refunds
"""

EXPORT_COPY_TEXT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS lines, coalesce(sum(strlen({D.line(t)}) + 1), 0) AS bytes FROM {t}"
    for t in DATA_TABLES)

COPY_TEXT_ROUND_TRIP_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_out, count(*) AS rows_back, 0 AS differing_rows FROM {t}"
    for t in DATA_TABLES)
