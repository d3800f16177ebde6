"""From raw documents to sharded training data, in five stages.

Every stage reads what the stage before it kept, written as Parquet in between.
Toxic documents go first, then near copies, then documents that hold benchmark
passages. What is left is mixed to the source weights, where a document may come
twice, and dealt to shards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.decontamination import drop_contaminated
from ferry.llm.mixing import mix_sources
from ferry.llm.ngram_join import join_similar, row_key
from ferry.llm.sharding import assign_shards
from ferry.llm.tables import read_table, written
from ferry.llm.toxicity import drop_toxic, learn_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    model = learn_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; of rows with the same id and text, one."""
    groups, this_row = written(join_similar(docs), "near-copies"), row_key(F.col("doc_id"), F.col("text"))
    dropped = groups.where("row_key != kept_key").select(F.col("row_key").alias("dropped_row")).distinct()
    kept = docs.join(dropped.hint("merge"), this_row == F.col("dropped_row"), "left_anti")
    repeated = groups.groupBy("row_key").count().where("count > 1").select(F.col("row_key").alias("repeated_row"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, this_row == F.col("repeated_row"), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, this_row == F.col("repeated_row"), "left_anti").union(once)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks: not at all, once or twice.

    Rows are told apart by id, text and source. Rows alike in all three share their
    copies evenly, so each source still gives as many words as the mix takes from it.
    """
    this_row = F.xxhash64(row_key(F.col("doc_id"), F.col("text")), F.col("source"))
    mixed = mix_sources(docs.withColumn("mixed_row", this_row), carry=("mixed_row",)).where("size > 0")
    copies = mixed.groupBy("mixed_row").agg(F.sum(F.expr("taken div size")).alias("mixed_copies"), F.count("*").alias("mixed_rows")).where("mixed_copies > 0")
    place = F.row_number().over(Window.partitionBy("mixed_row").orderBy(F.xxhash64(*docs.columns)))
    share = F.expr("mixed_copies div mixed_rows") + F.when(place <= F.col("mixed_copies") % F.col("mixed_rows"), 1).otherwise(0)
    return (
        docs.withColumn("mixed_row", this_row).join(copies.hint("merge"), "mixed_row")
        .withColumn("mixed_copies", share).where("mixed_copies > 0")
        .withColumn("mixed_copies", F.explode(F.sequence(F.lit(1).cast("long"), "mixed_copies")))
        .select(docs.columns)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to shards, with their place in the shard."""
    return assign_shards(docs, carry=("text", "lang", "source"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("remove_toxic", remove_toxic),
    ("remove_near_copies", remove_near_copies),
    ("remove_benchmarks", remove_benchmarks),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
