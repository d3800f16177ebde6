"""Streaming loads: tables and COPY files ingested as they arrive, restartable without loss.

Progress lives in the query's checkpoint, and the rows go to Structured
Streaming's Parquet file sink, whose own commit log lists the files of every
finished batch. A restart replays exactly the batches not yet committed, and
readers of the folder see only committed files, so each row lands once and
nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from ferry.operators import checks as CH
from ferry.operators import conform as CF
from ferry.sources import copytext as C
from ferry.spec import TableSpec

RAW_PREFIX = "raw_"

BATCH = "batch"


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of table ``name``, stored in ``folder`` as one Parquet file or as a folder of them.

    The braces make the path a pattern, which matches a file and a folder alike.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def text_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the lines of text files as they appear anywhere below ``folder``."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).withColumnRenamed("value", C.LINE)


ACCEPTED = "accepted"


def _to_files(rows: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    return (rows.writeStream.format("parquet").option("path", folder).partitionBy(ACCEPTED)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_outcome(spark: SparkSession, folder: str, schema: T.StructType, accepted: bool) -> DataFrame:
    """The committed accepted (or rejected) rows of a streaming load; empty before the first batch."""
    try:
        rows = spark.read.parquet(folder)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
    return rows.filter(F.col(ACCEPTED) == accepted).select(*[F.col(f"`{f.name}`") for f in schema.fields])


def load_stream(stream: DataFrame, spec: TableSpec, folder: str, checkpoint: str) -> StreamingQuery:
    """Conform each micro-batch and write accepted and rejected rows in one pass.

    Accepted rows carry their conformed values, rejected rows their values as
    read (under ``raw_``) and their reasons, split by an ``accepted`` partition
    of one file sink.
    """
    tagged = CH.with_reasons(stream, spec)
    ok = F.size(F.col(CH.REASONS)) == 0
    stored = {f.name: f.dataType for f in stream.schema.fields}
    rows = tagged.select(
        *[F.when(ok, CF.conform_column(F.col(f"`{c.name}`"), c, stored[c.name])).alias(c.name)
          for c in spec.columns],
        *[F.when(~ok, F.col(f"`{c}`")).alias(RAW_PREFIX + c) for c in stream.columns],
        F.when(~ok, F.col(CH.REASONS)).alias(CH.REASONS),
        ok.alias(ACCEPTED),
    )
    return _to_files(rows, folder, checkpoint)


def import_copy_stream(stream: DataFrame, spec: TableSpec, folder: str, checkpoint: str) -> StreamingQuery:
    """Parse COPY lines as they arrive, once; readable rows and rejected lines split by ``accepted``."""
    parsed = C.parse_copy_lines(stream, spec, keep_line=True).select(
        *spec.names, C.LINE, F.col("_reason").alias("reason"), F.col("_reason").isNull().alias(ACCEPTED))
    return _to_files(parsed, folder, checkpoint)


def rejected_schema(source: T.StructType) -> T.StructType:
    """Columns of the rejected rows of :func:`load_stream`."""
    return T.StructType([T.StructField(RAW_PREFIX + f.name, f.dataType) for f in source.fields]
                        + [T.StructField(CH.REASONS, T.ArrayType(T.StringType()))])


REJECTED_LINES = T.StructType([T.StructField(C.LINE, T.StringType()), T.StructField("reason", T.StringType())])


def running_counts(stream: DataFrame, spec: TableSpec, result: str, checkpoint: str) -> StreamingQuery:
    """Running loaded and rejected counts of a table while it streams in.

    A stateful streaming aggregate keeps the totals in the checkpointed state
    store; each batch adds the current totals under its batch id, and
    :func:`latest_counts` reads those of the last batch.
    """
    tagged = CH.with_reasons(stream, spec)
    counts = (tagged.select(F.lit(spec.name).alias("table_name"),
                            (F.size(CH.REASONS) == 0).cast("long").alias("_ok"),
                            (F.size(CH.REASONS) > 0).cast("long").alias("_bad"))
              .groupBy("table_name").agg(F.sum("_ok").alias("loaded"), F.sum("_bad").alias("rejected")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{result}/{BATCH}={batch_id}")

    return (counts.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_counts(spark: SparkSession, result: str) -> DataFrame:
    """The totals written by the last batch of :func:`running_counts`.

    A batch replayed after a restart may have added the same totals twice, so
    equal rows are counted once.
    """
    counts = spark.read.parquet(result)
    last = counts.agg(F.max(BATCH).alias(BATCH))
    return counts.join(last, BATCH).drop(BATCH).distinct()


def run(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Run available-now queries to their end, raising the first error."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
