"""Compare, checksum, de-duplicate and merge source and target tables by key.

Source and target are joined once on the key (a shuffle of both sides on the
key); every per-key result and every count is an aggregate over that one join,
which Spark runs without a second shuffle because the join output is already
partitioned by the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.sources.copytext import copy_line
from ferry.spec import TableSpec

MIB = 1048576


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def row_hash(line: Column) -> Column:
    """First 15 hex digits of the line's MD5, as an integer (fits in 60 bits)."""
    return F.conv(F.substring(F.md5(line), 1, 15), 16, 10).cast("decimal(38,0)")


def checksum(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Row count and the order-free sum of row hashes of the table's COPY lines."""
    h = row_hash(copy_line(df, spec))
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum(h), F.lit(0)).cast("decimal(38,0)").alias("checksum"))


def payload_size(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Row count and the UTF-8 bytes of the COPY lines (one line feed each), in MiB."""
    line = copy_line(df, spec)
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.coalesce(F.sum(F.octet_length(line) + 1), F.lit(0)).alias("_bytes")).select(
        "row_count", F.expr(f"CAST((_bytes * 100 + {MIB // 2}) DIV {MIB} AS DECIMAL(14,0)) / 100").cast("decimal(12,2)").alias("size_mb"))


def value_text(df: DataFrame) -> Column:
    """Every value of a row with its length, or a mark for NULL: equal only for rows equal in all columns.

    It is built from the typed values alone, so it also shows faults of the COPY text encoder.
    """
    parts = []
    for f in df.schema.fields:
        value = F.hex(_ref(f.name)) if isinstance(f.dataType, T.BinaryType) else _ref(f.name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.concat(*parts)


def value_checksum(df: DataFrame) -> DataFrame:
    """Row count and the order-free sum of row hashes of the table's typed values."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum(row_hash(value_text(df))), F.lit(0)).cast("decimal(38,0)").alias("checksum"))


def row_digest(text: Column) -> Column:
    """A 128-bit digest of a row's canonical text, for exact multiset comparison."""
    return F.unhex(F.md5(text))


def _row_hashes(df: DataFrame, names: tuple[str, str]) -> list[Column]:
    """Two independent 64-bit hashes of a row's typed values; a NULL counts by its place."""
    values = [part for c in df.columns for part in (_ref(c), _ref(c).isNull())]
    return [F.xxhash64(F.lit(salt), *values).alias(name) for salt, name in enumerate(names)]


def multiset_surplus(left: DataFrame, right: DataFrame, digest: str = "digest") -> DataFrame:
    """Rows of ``left`` without an equal row in ``right``, both given as row digests.

    Only the 16-byte digests are shuffled, not the rows; each side is first
    counted per digest (combined map-side), so a row repeated many times costs
    one entry per partition.
    """
    lc = left.groupBy(digest).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(digest).agg(F.count(F.lit(1)).alias("_r"))
    return lc.join(rc, digest, "full_outer").agg(
        F.coalesce(F.sum(F.greatest(F.coalesce(F.col("_l"), F.lit(0)) - F.coalesce(F.col("_r"), F.lit(0)),
                                    F.lit(0))), F.lit(0)).cast("bigint").alias("surplus"),
        F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("right_rows"))


def per_key(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """One row per key of either side: in source, target copies, and whether any copy differs.

    Rows are compared by two 64-bit hashes of their values, so no whole row is
    shuffled. The target is first reduced to one row per key
    (copies, smallest and largest hashes), combined map-side. The join with the
    source then yields the result directly: a target key differs when any of these
    is not the source row's hash. Target values are compared as the source's
    types. The source holds one row per key.
    """
    cols = [c for c in source.columns if c != key]
    typed = target.select(_ref(key), *[_ref(c).cast(source.schema[c].dataType).alias(c) for c in cols])
    s = source.select(_ref(key), F.lit(True).alias("_s"), *_row_hashes(source.select(*map(_ref, cols)), ("_s1", "_s2")))
    t = typed.select(_ref(key), *_row_hashes(typed.select(*map(_ref, cols)), ("_t1", "_t2"))).groupBy(_ref(key)).agg(
        F.count(F.lit(1)).alias("copies"), *[f(h).alias(f"{n}{h}") for h in ("_t1", "_t2") for f, n in ((F.min, "lo"), (F.max, "hi"))])
    joined = s.join(t, key, "full_outer")
    in_s = F.col("_s").isNotNull()
    copies = F.coalesce(F.col("copies"), F.lit(0))
    same = reduce(lambda a, b: a & b, [F.col(f"{n}_t{i}") == F.col(f"_s{i}") for i in (1, 2) for n in ("lo", "hi")])
    changed = in_s & (copies > 0) & ~F.coalesce(same, F.lit(False))
    return joined.select(key, in_s.alias("in_source"), copies.alias("copies"), changed.alias("changed"))


def key_kind(keys: DataFrame) -> Column:
    return (F.when(F.col("copies") == 0, F.lit("missing"))
            .when(~F.col("in_source"), F.lit("extra"))
            .when(F.col("changed"), F.lit("changed"))
            .when(F.col("copies") > 1, F.lit("repeated")))


def differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Each key that is missing, extra, repeated or changed in the target."""
    keys = per_key(source, target, key)
    return (keys.withColumn("kind", key_kind(keys)).filter(F.col("kind").isNotNull())
            .select(key, "kind", F.col("copies").cast("bigint").alias("target_copies")))


def reconcile(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Row counts and key-level differences between source and target, as one row."""
    keys = per_key(source, target, key)
    return keys.agg(
        F.count_if(F.col("in_source")).alias("_src_keys"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.count_if(F.col("in_source") & (F.col("copies") == 0)).alias("missing_keys"),
        (F.coalesce(F.sum(F.when(F.col("copies") > 0, F.col("copies") - 1)), F.lit(0))
         + F.coalesce(F.sum(F.when(~F.col("in_source"), F.col("copies"))), F.lit(0))).cast("bigint")
        .alias("extra_rows"),
        F.count_if(F.col("changed")).alias("changed_keys"),
    ).drop("_src_keys")


def merge_plan(source: DataFrame, target: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The target's rows after a merge by key, and the merge counts.

    Missing rows are inserted and changed ones updated; keys absent from the source and
    copies beyond the first of any key go. What is left equals the source, so the
    source's rows are written and the comparison yields the counts alone.
    """
    keys = per_key(source, target, key)
    counts = keys.agg(
        F.count_if(F.col("in_source") & (F.col("copies") == 0)).alias("inserted"),
        F.count_if(F.col("changed")).alias("updated"),
        F.coalesce(F.sum(F.when(F.col("copies") > 1, F.col("copies") - 1)), F.lit(0)).cast("bigint").alias("removed_copies"),
        F.coalesce(F.sum(F.when(~F.col("in_source"), F.col("copies"))), F.lit(0)).cast("bigint")
        .alias("deleted"),
    )
    return source.select(*[_ref(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields]), counts


def dedupe(target: DataFrame, key: str) -> DataFrame:
    """One row per key; copies written twice by a retried load are dropped.

    Copies of a retried batch are equal; should they differ, the smallest row
    is kept, so the result does not depend on partitioning.
    """
    rest = [c for c in target.columns if c != key]
    if not rest:
        return target.select(key).distinct()
    return (target.groupBy(_ref(key)).agg(F.min(F.struct(*[_ref(c) for c in rest])).alias("_row"))
            .select(key, *[F.col(f"_row.`{c}`").alias(c) for c in rest]))


def missing_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source rows whose key the target lacks."""
    return source.join(target.select(key).distinct(), key, "left_anti")


def latest_state(manifest: DataFrame, keys=("table_schema", "table_name"), order: str = "attempt") -> DataFrame:
    """The current row per table: the highest attempt wins, whatever its clock says."""
    rest = [c for c in manifest.columns if c not in keys]
    return manifest.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct(*rest), F.col(order)).alias("_cur"),
    ).select(*keys, "attempts", "_cur.*")
