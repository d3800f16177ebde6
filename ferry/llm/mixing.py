"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.tables import WORD, read_table, row_bins, written

WEIGHTS = (3, 1, 2)
SHARE = 1.5
REPEATS = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Words to take from each source: ``share`` of all words split by weight.

    Sources in code point order, NULL last, take the weights in turn. A target stops
    at ``repeats`` times its source; what is over goes to the others by weight. Going
    up by (cap / weight), sources fill up until one stays below its cap; the level
    reached there is the highest of all and serves every source that is not full.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(ordered)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank - 1, F.lit(len(weights))) + 1)
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    below = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = filling.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(below), F.lit(0.0))) / F.sum("weight").over(left))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("cap"), F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS, seed: int = 7,
    key: str = "doc_id", source: str = "source", text: str = "text", carry: tuple[str, ...] = (),
) -> DataFrame:
    """How many words of each document the mix takes (``taken``), repeats counted.

    Every source queues its documents in shuffled order, ``repeats`` times over. A
    document's virtual finish time is the queue's words up to its end, divided by the
    source's target; the queues are served in order of finish time until the total
    budget is spent. Running sums are made per bin of the shuffled order and joined
    with the sums of earlier bins, so a source with most of the rows is still spread. The
    order comes from id and text together, so rows that share an id, or have none, spread as well.

    A document without text or words has size 0 and takes nothing; a NULL source is a
    source of its own, served last among ties. Repeated rows queue one by one, ties
    fall to the smaller key. The same rows and seed always give the same mix. An empty
    table gives no rows; of the other columns, those named in ``carry`` are kept.
    """
    sized = written(
        documents.select(
            F.col(key).alias("doc_id"), F.col(source).alias("source"),
            F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64(F.col(key), F.col(text), F.lit(seed)).alias("turn"), *carry,
        ),
        "mix-sizes",
    )
    bins = row_bins(sized.count())
    sized = sized.withColumn("bin", F.floor((F.col("turn") / F.lit(float(1 << 64)) + 0.5) * bins).cast("long"))
    per_bin = sized.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bin.select(
        F.col("source").alias("of"), F.col("bin").alias("in_bin"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, repeats).withColumnRenamed("source", "owner").withColumnRenamed("source_size", "owned")
    within = Window.partitionBy("source", "bin").orderBy("turn", "doc_id", "size", *carry).rowsBetween(Window.unboundedPreceding, 0)
    queued = written(
        sized.withColumn("upto", F.sum("size").over(within))
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("in_bin")))
        .join(targets, F.col("source").eqNullSafe(F.col("owner")))
        .select("doc_id", "source", "size", "turn", F.col("owned").alias("source_size"), "target", (F.col("before") + F.col("upto")).alias("queued"), *carry),
        "mix-queues",
    )
    finishes = [F.try_divide(F.col("queued") + F.col("source_size") * n, F.col("target")) for n in range(repeats)]
    budget = queued.select("source", "target").distinct().agg(F.sum("target")).first()[0] or 0.0
    cut = _cut(queued, finishes, budget, bins)
    copies = sum((F.when(_before(finish, cut), 1).otherwise(0) for finish in finishes), F.lit(0))
    return queued.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken"), *carry)


def _order(finish):
    """Serving order: finish time, then source (NULL last) and place in the shuffled queue."""
    return F.struct(finish.alias("finish"), F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("source"), "turn", F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"))


def _before(finish, cut):
    """Whether a document is served no later than the last one that fits the budget."""
    if cut is None:
        return F.lit(False)
    last = F.struct(*[F.lit(cut[name]).alias(name) for name in ("finish", "no_source", "source", "turn", "no_id", "doc_id")])
    return finish.isNotNull() & (_order(finish) <= last)


def _cut(queued: DataFrame, finishes: list, budget: float, bins: int):
    """Serving order of the last document within the budget: bins of finish time are summed, only the bin in which the budget ends is sorted."""
    served = queued.where("size > 0").select(F.explode(F.array(*[_order(f) for f in finishes])).alias("at"), "size")
    served = served.withColumn("slot", F.floor(F.col("at.finish") * bins).cast("long"))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = served.groupBy("slot").agg(F.sum("size").alias("words")).withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    edge = slots.where(F.col("before") <= budget).orderBy(F.desc("slot")).first()
    if edge is None:
        return None
    upto = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    fits = served.where(F.col("slot") == edge["slot"]).withColumn("upto", F.sum("size").over(upto) + edge["before"]).where(F.col("upto") <= budget)
    last = fits.agg(F.max("at").alias("at")).first()["at"]
    return last or served.where(F.col("slot") < edge["slot"]).agg(F.max("at").alias("at")).first()["at"]


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source: weights 3, 1, 2 in turn, 150 % of all words, at most two copies."""
    return mix_sources(read_table(spark, folder, "documents"))
