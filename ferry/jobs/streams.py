"""Streaming jobs for the shop: payments and COPY files loaded as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.jobs import duck as D
from ferry.jobs.common import shop_specs, table
from ferry.operators import conform as CF
from ferry.plans.targets import TargetTable
from ferry.session import fresh_dir
from ferry.streaming import changes as SC
from ferry.streaming import loads as SL


def stream_payments_into(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Load payments as a stream into ``work/rows`` (accepted and quarantined, by partition); rerunnable."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    schema = table(spark, folder, "payments").schema
    stream = SL.table_stream(spark, folder, "payments", schema)
    SL.run(SL.load_stream(stream, spec, f"{work}/rows", f"{work}/_checkpoint"))
    return SL.read_outcome(spark, f"{work}/rows", spec.conformed_schema, accepted=True)


def stream_load_payments(spark: SparkSession, folder: str) -> DataFrame:
    """payments streamed into the typed target with rule breakers quarantined."""
    out = stream_payments_into(spark, folder, fresh_dir(spark, "stream-payments"))
    return out.select("payment_id", "amount", "status", "created_at")


def stream_reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of payments rows loaded and rejected as they stream in."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    schema = table(spark, folder, "payments").schema
    work = fresh_dir(spark, "stream-counts")
    stream = SL.table_stream(spark, folder, "payments", schema)
    SL.run(SL.running_counts(stream, spec, f"{work}/counts", f"{work}/_checkpoint"))
    return SL.latest_counts(spark, f"{work}/counts").select(
        "table_name", F.col("loaded").cast("bigint"), F.col("rejected").cast("bigint"))


def import_copy_folder(spark: SparkSession, folder: str, incoming: str, work: str) -> DataFrame:
    """Ingest the COPY files of payments that have arrived in ``incoming``; rerunnable."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    stream = SL.text_stream(spark, incoming)
    SL.run(SL.import_copy_stream(stream, spec, f"{work}/rows", f"{work}/_checkpoint"))
    return SL.read_outcome(spark, f"{work}/rows", spec.conformed_schema, accepted=True)


def apply_change_log(spark: SparkSession, folder: str, log: str, payments: TargetTable, work: str, files_per_batch: int = 2) -> DataFrame:
    """Gather the changes of payments that have arrived in ``log`` and merge them into the loaded table; rerunnable."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    known = spark.read.option("recursiveFileLookup", "true").parquet(log).schema
    changes = spark.readStream.schema(known).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch).parquet(log)
    stored = {f.name: f.dataType for f in changes.schema.fields}
    typed = changes.select(SC.NUMBER, SC.OPERATION, *[CF.conform_column(F.col(c.name), c, stored[c.name]).alias(c.name) for c in spec.columns])
    SL.run(SC.gather_changes(typed, f"{work}/changes", f"{work}/_checkpoint"))
    SC.merge_changes(payments, spark.read.parquet(f"{work}/changes"), "payment_id")
    return payments.read()


STREAM_LOAD_PAYMENTS_SQL = (f"SELECT payment_id, amount, status, created_at FROM "
                            f"(SELECT {D.conformed_payments()} FROM payments WHERE NOT {D.any_violation('payments')})")

STREAM_RECONCILE_COUNTS_SQL = (f"SELECT 'payments' AS table_name, "
                               f"count(*) FILTER (WHERE NOT {D.any_violation('payments')}) AS loaded, "
                               f"count(*) FILTER (WHERE {D.any_violation('payments')}) AS rejected FROM payments")
