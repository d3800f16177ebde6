"""Key rules as jobs: unique keys, foreign-key orphans, cascades, key remapping and identities.

Spark tables enforce no keys, so every rule is a shuffle join or aggregate on
the key columns. Parent key sets are de-duplicated before a join (a partial
aggregate, combined map-side), so a parent never multiplies child rows, and AQE
may broadcast them at run time when they turn out small. A hot child key is
split by AQE's skew-join handling, never collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ferry.functions.values import source_equality
from ferry.session import shared_dir

CASCADE = "CASCADE"
RESTRICT = "RESTRICT"
NO_ACTION = "NO ACTION"
SET_NULL = "SET NULL"


@dataclass(frozen=True)
class ForeignKey:
    """A (possibly composite) foreign key, columns paired by position."""
    name: str
    child: str
    columns: tuple[str, ...]
    parent: str
    ref_columns: tuple[str, ...]
    update_rule: str | None = None
    delete_rule: str | None = None


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def no_null_part(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [_ref(c).isNotNull() for c in cols])


def any_null_part(cols: Sequence[str]) -> Column:
    return ~no_null_part(cols)


def key_text(cols: Sequence[str]) -> Column:
    """Key parts as text joined by '|'."""
    return F.concat_ws("|", *[_ref(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, index_name: str, cols: Sequence[str]) -> DataFrame:
    """Each key (with no NULL part) held by two or more rows, with its row count."""
    keyed = df.filter(no_null_part(cols))
    return (keyed.groupBy(*[_ref(c) for c in cols]).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(index_name).alias("index_name"), key_text(cols).alias("key_text"), "rows"))


def case_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values that the source compares as equal but the target keeps apart: column_name, first_spelling, spellings, row_count.

    Rows are first counted per value, which combines map-side, so a frequent value costs one entry per partition.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), _ref(c).alias("value")) for c in columns])
    values = df.select(F.inline(entries)).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    groups = values.groupBy("column_name", source_equality(F.col("value")).alias("equal")).agg(
        F.min("value").alias("first_spelling"), F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("row_count"))
    return groups.where("spellings > 1").drop("equal")


def unique_violations(df: DataFrame, cols: Sequence[str], primary: bool) -> Column:
    """Rows beyond the first per key (no NULL part), plus NULL-keyed rows for a primary key.

    Returned as a one-row DataFrame column ``violations``.
    """
    per_key = (df.filter(no_null_part(cols)).groupBy(*[_ref(c) for c in cols])
               .agg(F.count(F.lit(1)).alias("n")))
    surplus = per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus"))
    if not primary:
        return surplus.select(F.col("surplus").alias("violations"))
    nulls = df.agg(F.count_if(any_null_part(cols)).alias("null_keys"))
    return surplus.crossJoin(nulls).select((F.col("surplus") + F.col("null_keys")).alias("violations"))


def parent_keys(parent: DataFrame, ref_columns: Sequence[str], as_columns: Sequence[str]) -> DataFrame:
    """Distinct parent key values, renamed to the child's column names."""
    return (parent.select(*[_ref(p).alias(c) for p, c in zip(ref_columns, as_columns)])
            .filter(no_null_part(as_columns)).distinct())


def orphans(child: DataFrame, cols: Sequence[str], parent: DataFrame, ref_cols: Sequence[str]) -> DataFrame:
    """Child rows whose key has no NULL part and matches no parent key on all columns."""
    keys = parent_keys(parent, ref_cols, cols)
    return child.filter(no_null_part(cols)).join(keys, on=list(cols), how="left_anti").select(*child.columns)


def matching(child: DataFrame, cols: Sequence[str], keys: DataFrame) -> DataFrame:
    """Child rows whose key (no NULL part) is among ``keys`` (columns named as ``cols``)."""
    return child.join(keys, on=list(cols), how="left_semi")


def _marked(child: DataFrame, edges: list[tuple[Sequence[str], DataFrame]]) -> tuple[DataFrame, Column]:
    """``child`` with one marker per parent key set, and the 'matches any' condition.

    Each key set is distinct, so the left joins never multiply child rows; a key
    with a NULL part never matches.
    """
    out = child
    marks = []
    for i, (cols, keys) in enumerate(edges):
        m = f"_hit{i}"
        out = out.join(keys.withColumn(m, F.lit(True)), on=list(cols), how="left")
        marks.append(F.coalesce(F.col(m), F.lit(False)))
    hit = reduce(lambda a, b: a | b, marks) if marks else F.lit(False)
    return out, hit


def clear_keys(child: DataFrame, edges: list[tuple[Sequence[str], DataFrame]]) -> tuple[DataFrame, DataFrame]:
    """``child`` with every key that matches its parent key set made NULL, and the rows that change, as they were.

    Several keys of one child are cleared together, each by its own set (columns named as the child's).
    """
    marked, hit = _marked(child, edges)
    cleared = []
    for c in child.columns:
        hits = [F.col(f"_hit{i}").isNotNull() for i, (cols, _) in enumerate(edges) if c in cols]
        cleared.append(F.when(~reduce(lambda a, b: a | b, hits), _ref(c)).alias(c) if hits else _ref(c))
    return marked.select(*cleared), marked.filter(hit).select(*child.columns)


def _order(tables: Sequence[str], keys: Sequence[ForeignKey]) -> list[str] | None:
    """Parents before children over the given keys, or None if they form a cycle."""
    parents = {t: {k.parent for k in keys if k.child == t and k.parent != t} for t in tables}
    done: list[str] = []
    left = set(tables)
    while left:
        ready = sorted(t for t in left if parents[t] <= set(done) | (parents[t] - set(tables)))
        if not ready:
            return None
        done.extend(ready)
        left -= set(ready)
    return done


@dataclass
class CascadeResult:
    reached: dict[str, DataFrame]     # rows each table would lose
    survivors: dict[str, DataFrame]   # rows each table keeps, with SET NULL keys cleared
    blockers: dict[str, DataFrame]    # child rows that refuse the delete (restrict / no action)
    nulled: dict[str, DataFrame]      # surviving child rows with a key set to NULL, as they were


def cascade_delete(tables: dict[str, DataFrame], roots: dict[str, Column], keys: Sequence[ForeignKey],
                   cascade_rules: Sequence[str] = (CASCADE,)) -> CascadeResult:
    """Follow a delete from root rows through the keys, level by level.

    ``roots`` gives, per table, the condition of the rows deleted directly. A key
    whose delete rule is in ``cascade_rules`` carries the delete to the child
    rows whose key has no NULL part and matches a reached parent. RESTRICT and NO
    ACTION keys report matching child rows as blockers; SET NULL keys report the
    rows whose key would be cleared.

    The key graph is a handful of rows of metadata. Without a cycle the tables
    are visited once, parents first; each table's reached rows are reduced to
    the distinct key values its children refer to, and only those key sets are
    checkpointed, so a level never recomputes the levels above it. With a cycle
    the reached rows are grown to a fixpoint, checkpointing every round.
    """
    shared_dir(next(iter(tables.values())).sparkSession)
    names = list(tables)
    cascading = [k for k in keys if (k.delete_rule or NO_ACTION).upper() in cascade_rules
                 and k.child in tables and k.parent in tables]
    order = _order(names, cascading)
    reached: dict[str, DataFrame] = {}
    key_sets: dict[str, DataFrame] = {}

    def reach_from(t: str, parent_keys_of) -> DataFrame:
        edges = [(k.columns, parent_keys_of(k)) for k in cascading if k.child == t]
        marked, hit = _marked(tables[t], edges)
        return marked.filter(hit | roots.get(t, F.lit(False))).select(*tables[t].columns)

    if order is not None:
        for t in order:
            reached[t] = reach_from(t, lambda k: key_sets[k.name])
            for k in keys:
                if k.parent == t and k.child in tables:
                    key_sets[k.name] = parent_keys(reached[t], k.ref_columns, k.columns).checkpoint()
    else:
        current = {t: tables[t].filter(roots.get(t, F.lit(False))).checkpoint() for t in names}
        sizes = {t: current[t].count() for t in names}
        while True:
            snapshot = dict(current)
            nxt = {t: reach_from(t, lambda k: parent_keys(snapshot[k.parent], k.ref_columns, k.columns))
                   .checkpoint() for t in names}
            new_sizes = {t: nxt[t].count() for t in names}
            current = nxt
            if new_sizes == sizes:
                break
            sizes = new_sizes
        reached = current
        for k in keys:
            if k.parent in tables and k.child in tables:
                key_sets[k.name] = parent_keys(reached[k.parent], k.ref_columns, k.columns).checkpoint()

    survivors = {}
    for t in names:
        edges = [(k.columns, key_sets[k.name]) for k in cascading if k.child == t]
        marked, hit = _marked(tables[t], edges)
        survivors[t] = marked.filter(~(hit | roots.get(t, F.lit(False)))).select(*tables[t].columns)

    blockers: dict[str, DataFrame] = {}
    nulled: dict[str, DataFrame] = {}
    clearing: dict[str, list[tuple[Sequence[str], DataFrame]]] = {}
    for k in keys:
        rule = (k.delete_rule or NO_ACTION).upper()
        if k.child not in tables or k.parent not in tables or rule in cascade_rules:
            continue
        if rule in (RESTRICT, NO_ACTION):
            rows = matching(tables[k.child], k.columns, key_sets[k.name])
            blockers[k.child] = rows if k.child not in blockers else blockers[k.child].unionByName(rows)
        elif rule == SET_NULL:
            clearing.setdefault(k.child, []).append((k.columns, key_sets[k.name]))
    for t, edges in clearing.items():
        survivors[t], nulled[t] = clear_keys(survivors[t], edges)
    return CascadeResult(reached, survivors, blockers, nulled)


def remap_keys(child: DataFrame, cols: Sequence[str], mapping: DataFrame,
               old_cols: Sequence[str], new_cols: Sequence[str]) -> DataFrame:
    """Carry an old-to-new parent key mapping to the child rows (ON UPDATE CASCADE).

    Rows whose key matches an old key take the new key; all other rows, NULL
    keys and orphans included, are unchanged. The mapping is de-duplicated on
    its old key, so no child row is repeated.
    """
    m = mapping.select(*[_ref(o).alias(f"_old_{c}") for o, c in zip(old_cols, cols)],
                       *[_ref(n).alias(f"_new_{c}") for n, c in zip(new_cols, cols)])
    m = m.dropDuplicates([f"_old_{c}" for c in cols])
    cond = reduce(lambda a, b: a & b, [_ref(c) == F.col(f"_old_{c}") for c in cols])
    joined = child.join(m, cond, "left")
    matched = F.col(f"_old_{cols[0]}").isNotNull()
    out = [F.when(matched, F.col(f"_new_{c}")).otherwise(_ref(c)).alias(c) if c in cols else _ref(c)
           for c in child.columns]
    return joined.select(*out)


def high_water(df: DataFrame, column: str) -> DataFrame:
    """Largest non-NULL value and the next identity value (max + 1, or 1 when empty)."""
    return df.agg(F.max(_ref(column)).alias("max_value")).select(
        "max_value", F.coalesce(F.col("max_value") + 1, F.lit(1)).cast("bigint").alias("next_value"))


def number_rows(rows: DataFrame, column: str, after: DataFrame) -> DataFrame:
    """Number checkpointed rows densely in their present order, from one above the ``max_value`` of ``after``.

    A row's number is the count of rows in earlier partitions plus its position in its
    own partition: a per-partition count (one row per partition) and a running sum over
    those counts, joined back as a small broadcast. No global window puts all rows in one task.
    """
    numbered = rows.withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
    numbered = numbered.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    offsets = offsets.crossJoin(after.select("max_value"))
    return numbered.join(F.broadcast(offsets), "_part").withColumn(
        column, (F.coalesce(F.col("max_value"), F.lit(0)) + F.col("_offset") + F.col("_pos") + 1).cast("bigint"))


def assign_identity(df: DataFrame, column: str, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Keep supplied ids and number the other rows densely after the high-water mark.

    Rows with a NULL id are range-partitioned and sorted on ``order`` (NULLs
    first), then on the remaining columns, then on their scan position, and
    written once as a checkpoint. Exact repeats therefore sit next to each
    other, yet a very large group of them can still be split across range
    partitions. Then :func:`number_rows` numbers them.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(order) + [c for c in df.columns if c not in order and c != column]
    sort_cols = [_ref(c).asc_nulls_first() for c in keys] + [F.col("_scan_pos")]
    supplied = df.filter(_ref(column).isNotNull())
    pending = (df.filter(_ref(column).isNull()).withColumn("_scan_pos", F.monotonically_increasing_id())
               .repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)).checkpoint()
    return supplied.unionByName(number_rows(pending, column, high_water(df, column)).select(*df.columns))


def key_ranges(df: DataFrame, key: str, rows_each: int) -> DataFrame:
    """Ranges of an integer key that hold ``rows_each`` rows each, the last one the rest: range_no, lower_id, upper_id, row_count.

    Only the keys are sorted, across partitions, and numbered by partition counts.
    """
    shared_dir(df.sparkSession)
    keys = df.select(_ref(key).cast("bigint").alias("_key")).where("_key IS NOT NULL").repartitionByRange("_key").sortWithinPartitions("_key").checkpoint()
    none = df.sparkSession.sql("SELECT 0 AS max_value")
    return number_rows(keys, "_number", none).groupBy(F.expr(f"(_number - 1) DIV {rows_each}").alias("range_no")).agg(
        F.min("_key").alias("lower_id"), F.max("_key").alias("upper_id"), F.count(F.lit(1)).alias("row_count"))


def orphan_rows(child: DataFrame, edges: Sequence[tuple[Sequence[str], DataFrame]]) -> DataFrame:
    """One row: child rows that break any of several foreign keys, each counted once.

    ``edges`` holds each key's columns and its distinct parent keys, named alike.
    """
    columns = list(dict.fromkeys(c for cols, _ in edges for c in cols))
    out, broken = child.select(*map(_ref, columns)), F.lit(False)
    for i, (cols, keys) in enumerate(edges):
        out = out.join(keys.withColumn(f"_hit{i}", F.lit(True)), on=list(cols), how="left")
        broken = broken | (no_null_part(cols) & F.col(f"_hit{i}").isNull())
    return out.agg(F.count_if(broken).alias("orphan_rows"))
