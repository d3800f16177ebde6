"""Stable shards by jump consistent hashing, with gapless row numbers inside each shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.tables import read_table, row_bins

SHARDS = 8


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to shards-1 of a key, without a ring table.

    A key starts in shard 0 and jumps forward by its own random sequence until the
    next jump would pass the last shard. The sequence does not depend on the shard
    count, so one more shard only takes rows, 1/(shards+1) of them, into itself.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, step: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(1 << 53))
        jumped = F.struct(state["next"].alias("at"), F.floor((state["next"] + 1) / chance).cast("long").alias("next"))
        return F.when(state["next"] < shards, jumped).otherwise(state)

    steps = F.array(*[F.lit(i) for i in range(shards)]) if shards <= 64 else F.sequence(F.lit(0), F.lit(shards - 1))
    return F.aggregate(steps, start, jump, lambda state: state["at"].cast("int"))


def assign_shards(
    documents: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = (),
) -> DataFrame:
    """Shard, shard after growth by one, and slot of every document.

    The key and the shard count alone decide the shard. Slots number a shard's rows
    from 0 without gaps, in a fixed order: rows are dealt into bins by a hash of key and
    text, bins are numbered by their counts, so no task sorts a whole shard.
    Size is the text's UTF-8 bytes plus 1. A NULL text counts as empty, a NULL key is
    a key like any other, and repeated keys share a shard but not a slot. Of the other
    columns only those named in ``carry`` are returned. An empty table gives no rows.
    """
    bins = row_bins(documents.count(), rows_each=20_000 * shards)
    key_column, body = F.col(key), F.coalesce(F.col(text), F.lit(""))
    checksum = F.crc32(body.cast("binary"))
    placed = documents.select(
        key_column.alias("doc_id"),
        (F.octet_length(body).cast("long") + 1).alias("size"),
        checksum.alias("text_crc32"),
        jump_shard(key_column, shards).alias("shard"),
        jump_shard(key_column, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(key_column, checksum), F.lit(bins)).alias("bin"),
        *carry,
    )
    earlier = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        placed.groupBy("shard", "bin").count()
        .select("shard", "bin", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("shard", "bin").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("rank", F.row_number().over(within))
        .join(firsts, ["shard", "bin"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("before") + F.col("rank") - 1).cast("long").alias("slot"), "grown_shard", *carry,
        )
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards by their id."""
    return assign_shards(read_table(spark, folder, "documents"))
