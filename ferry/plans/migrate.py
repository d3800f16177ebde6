"""Migration plans: publish, load, check and report whole tables and databases.

Each plan is a short driver-side sequence of distributed jobs per table. Only
table specs and one summary row per table reach the Spark driver; rows always
stay on the executors.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException, ParseException

from ferry.operators import checks as CH
from ferry.operators import conform as CF
from ferry.operators import keys as KY
from ferry.operators import reconcile as RC
from ferry.plans.parallel import as_finished
from ferry.plans.targets import TargetTable, ensure_namespace, quote, sql_text
from ferry.sources import copytext as C
from ferry.sources.tables import JdbcSource, ParquetSource
from ferry.spec import TableSpec

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_schema", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("row_count", T.LongType()),
    T.StructField("size_mb", T.DecimalType(12, 2)), T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

UNIQUE_KEY_REPORT_SCHEMA = "index_name string, key_text string, rows bigint, table_name string"
REPORT_SCHEMA = "table_name string, source_rows bigint, loaded_rows bigint, rejected_rows bigint, status string"


@dataclass(frozen=True)
class Target:
    """A target namespace and the folder that holds its tables' data."""
    spark: SparkSession
    namespace: str
    folder: str

    def table(self, name: str) -> TargetTable:
        return TargetTable(self.spark, f"{self.namespace}.{name}", f"{self.folder}/{name}")

    def create(self, comment: str | None = None) -> None:
        ensure_namespace(self.spark, self.namespace, f"{self.folder}/_namespace", comment)


@dataclass(frozen=True)
class Naming:
    """Names in the target: exact-match rules for tables, and for columns by their table's source name; the first match wins."""
    tables: Sequence[tuple[str, str]] = ()
    columns: dict[str, Sequence[tuple[str, str]]] = field(default_factory=dict)

    def table(self, name: str) -> str:
        return CF.rename_table(name, self.tables)

    def column_names(self, table: str, names: Sequence[str]) -> tuple[str, ...]:
        return tuple(CF.rename_table(name, self.columns.get(table, ())) for name in names)

    def spec(self, spec: TableSpec) -> TableSpec:
        names = self.column_names(spec.name, spec.names)
        return replace(spec, name=self.table(spec.name), extra_json=self.column_names(spec.name, spec.extra_json),
                       columns=tuple(replace(c, name=n) for c, n in zip(spec.columns, names, strict=True)))

    def key(self, key: KY.ForeignKey) -> KY.ForeignKey:
        return replace(key, child=self.table(key.child), columns=self.column_names(key.child, key.columns),
                       parent=self.table(key.parent), ref_columns=self.column_names(key.parent, key.ref_columns))


def column_comments(spec: TableSpec) -> dict[str, str]:
    return {c.name: c.comment for c in spec.columns if c.comment}


def column_defaults(spark: SparkSession, spec: TableSpec) -> dict[str, str]:
    """Declared defaults in Spark SQL; a column without one, or whose type cannot hold it, has none."""
    clocks = {c.name: CF.clock_sql(c.default) for c in spec.columns}
    fixed = [c for c in spec.columns if c.default is not None and not clocks[c.name]]
    as_text = [F.hex(v) if isinstance(c.spark_type, T.BinaryType) else v.cast("string") for c, v in zip(fixed, map(CF.default_value, fixed), strict=True)]
    values = spark.sql("SELECT 1").select(*as_text).first() if fixed else ()
    defaults = {name: sql for name, sql in clocks.items() if sql}
    for c, value in zip(fixed, values, strict=True):
        if value is not None:
            defaults[c.name] = f"X'{value}'" if isinstance(c.spark_type, T.BinaryType) else f"CAST({sql_text(value)} AS {c.spark_type.simpleString()})"
    return defaults


def declare(table: TargetTable, spec: TableSpec) -> None:
    """Keep a new table's comments and column defaults with it."""
    table.set_comments(spec.comment or None, column_comments(spec))
    table.set_defaults(column_defaults(table.spark, spec))


IDENTITY = "identity.{}.next_value"


def publish_table(target: Target, spec: TableSpec, rows: DataFrame | None = None,
                  name: str | None = None) -> TargetTable:
    """Create the table with its mapped types and comments unless it exists already.

    With ``rows`` the table is created holding them (conformed); an existing
    table is never altered, so a rerun creates nothing new.
    """
    target.create()
    t = target.table(name or spec.name)
    if not t.exists():
        if rows is None:
            t.create_empty(spec.conformed_schema, spec.comment or None)
        else:
            t.create(rows, spec.comment or None)
        declare(t, spec)
    return t


def write_table(t: TargetTable, rows: DataFrame, spec: TableSpec) -> None:
    """Make ``rows`` the table's content, creating it with comments when missing."""
    if t.exists():
        t.replace(rows)
    else:
        t.create(rows, spec.comment or None)
        declare(t, spec)


RAW_PREFIX = "raw_"


def migrate_table(source: DataFrame, spec: TableSpec, target: Target,
                  quarantine_name: str | None = None, kept: DataFrame | None = None) -> DataFrame:
    """Conform one table, load the rows that break no row rule, quarantine the rest.

    ``kept`` are rows already in conformed form that the table holds as well.

    The source is read once and written once: each row carries either its
    conformed values (accepted) or its values as read, under a ``raw_`` prefix,
    with its ``reasons`` (rejected), split by an ``accepted`` partition. The
    target table and the quarantine point at the two partitions. Returns one
    report row, counted from what was written. The table keeps its column defaults and
    where its identities continue, above the ids of quarantined rows as well.
    """
    target.create()
    tagged = CH.with_reasons(source, spec)
    accepted = F.size(F.col(CH.REASONS)) == 0
    stored = {f.name: f.dataType for f in tagged.schema.fields}
    rows = tagged.select(
        *[F.when(accepted, CF.conform_column(F.col(f"`{c.name}`"), c, stored[c.name])).alias(c.name)
          for c in spec.columns],
        *[F.when(~accepted, F.col(f"`{c}`")).alias(RAW_PREFIX + c) for c in source.columns],
        F.when(~accepted, F.col(CH.REASONS)).alias(CH.REASONS),
        accepted.alias("accepted"),
    )
    if kept is not None:
        rows = rows.unionByName(kept.withColumn("accepted", F.lit(True)), allowMissingColumns=True)
    staged = f"{target.folder}/{spec.name}__load/v-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy("accepted").parquet(staged)
    raw_schema = T.StructType([T.StructField(RAW_PREFIX + f.name, f.dataType) for f in source.schema.fields]
                              + [T.StructField(CH.REASONS, T.ArrayType(T.StringType()))])
    outcomes = ((target.table(spec.name), "true", spec.conformed_schema),
                (target.table(quarantine_name or f"{spec.name}__quarantine"), "false", raw_schema))
    for table, flag, schema in outcomes:
        path = f"{staged}/accepted={flag}"
        if not has_files(target.spark, path):
            target.spark.createDataFrame([], schema).write.parquet(path)
        if table.point_at(path, schema) and flag == "true":
            declare(table, spec)
    identities = [c.name for c in spec.columns if c.is_identity]
    written = target.spark.read.schema(rows.schema).parquet(staged).agg(
        F.count(F.lit(1)), F.count_if(F.col("accepted")), F.count_if(~F.col("accepted")),
        *[F.max(F.greatest(F.col(f"`{c}`"), F.col(f"`{RAW_PREFIX}{c}`"))) for c in identities]).first()
    for column, largest in zip(identities, written[3:], strict=True):
        target.table(spec.name).set_property(IDENTITY.format(column), str((largest or 0) + 1))
    return target.spark.createDataFrame([(spec.name, *written[:3], "done")], REPORT_SCHEMA)


def append_manifest(target: Target, rows: list[tuple]) -> None:
    """Add attempt rows to the target's load manifest."""
    spark = target.spark
    m = target.table("_load_manifest")
    df = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    if m.exists():
        m.append(df)
    else:
        m.create(df)


def manifest_row(key: tuple[str, str], attempts: dict[tuple[str, str], tuple[str, int]], loaded_rows: int | None, status: str) -> tuple:
    """The next attempt row of a table, given the latest ones."""
    return *key, attempts.get(key, (None, 0))[1] + 1, loaded_rows, None, status, dt.datetime.now()


def load_state(target: Target) -> dict[tuple[str, str], tuple[str, int]]:
    """Status and number of the latest attempt at each table, by schema and name."""
    m = target.table("_load_manifest")
    if not m.exists():
        return {}
    return {(r["table_schema"], r["table_name"]): (r["status"], r["attempt"])
            for r in RC.latest_state(m.read()).collect()}


def source_names(target: Target, specs: dict[str, TableSpec], naming: Naming) -> str:
    """A namespace in which all tables have the names of the source, for views written with them."""
    namespace = f"{target.namespace}_source_names"
    ensure_namespace(target.spark, namespace, f"{target.folder}/_source_names")
    for name, spec in specs.items():
        renamed = naming.spec(spec)
        columns = ", ".join(f"`{new}` AS `{old}`" for new, old in zip(renamed.names, spec.names, strict=True))
        target.spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT {columns} FROM {quote(target.table(renamed.name).name)}")
    return namespace


def views_read(spark: SparkSession, definitions: dict[str, str], namespace: str) -> dict[str, set[str]]:
    """The other views that each view reads, directly or through others; itself among them where it is part of a cycle."""
    reads = {}
    for name, sql in definitions.items():
        try:
            plan = spark.sql(f"EXPLAIN EXTENDED {sql}").first()[0].partition("== Analyzed Logical Plan ==")[0]
        except ParseException:  # creating the view reports it
            plan = ""
        found = re.findall(r"'UnresolvedRelation \[(.+?)\], \[", plan)
        reads[name] = {view for view in definitions if f"{namespace}, {view}" in found}
    while True:
        wider = {name: seen.union(*(reads[view] for view in seen)) for name, seen in reads.items()}
        if wider == reads:
            return reads
        reads = wider


def create_views(target: Target, definitions: dict[str, str], namespace: str | None = None) -> DataFrame:
    """Create views from their Spark SQL, given in any order: view_name, status and error.

    ``{ns}`` in a definition stands for ``namespace``, in which it finds tables and other
    views: that of the target, or one with the source's names (:func:`source_names`).
    Views that others read come first. A view that reads itself through others has the
    status ``cycle``, any other that can't be created ``failed``; the rest still run.
    """
    spark = target.spark
    namespace = namespace or target.namespace
    texts = {name: sql.format(ns=f"`{namespace}`") for name, sql in definitions.items()}
    reads = views_read(spark, texts, namespace)
    results = []
    for name in sorted(texts, key=lambda view: len(reads[view])):
        if name in reads[name]:
            results.append((name, "cycle", f"{name} reads itself through {', '.join(sorted(reads[name]))}"))
            continue
        try:
            spark.sql(f"CREATE OR REPLACE VIEW `{target.namespace}`.`{name}` AS {texts[name]}")
            if namespace != target.namespace:
                spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT * FROM `{target.namespace}`.`{name}`")
            results.append((name, "created", None))
        except Exception as e:  # reported, and the run goes on
            results.append((name, "failed", str(e)))
    return spark.createDataFrame(results, "view_name string, status string, error string")


def migrate_database(spark: SparkSession, source: ParquetSource | JdbcSource, specs: dict[str, TableSpec],
                     target: Target, foreign_keys: list[KY.ForeignKey], unique_keys: dict[str, list[tuple]],
                     views: dict[str, str] | None = None, naming: Naming = Naming(),
                     declared_keys: Sequence[KY.ForeignKey] = ()) -> DataFrame:
    """Move every table of ``specs`` into ``target`` and report each table's counts.

    ``specs`` and keys carry source names, which ``naming`` turns into target names;
    ``declared_keys``, which the source does not know, carry target names. Reports and
    tables use target names, the manifest and the definitions of views source names.

    Per table: conform, quarantine rule breakers, write the typed table with its
    comments, report duplicate unique keys, seed identities from the column
    maximum, and mark the manifest done last, as soon as the table is finished.
    A table that fails is marked failed; the others still run, then its error is
    raised. Then check every foreign key over the loaded tables and create the
    views. Orphans and duplicates are reported, never removed. Reruns overwrite
    the same tables and give the same report.
    """
    target.create()
    attempts = load_state(target)
    key_report = target.table("_unique_key_report")
    key_report.replace(spark.createDataFrame([], UNIQUE_KEY_REPORT_SCHEMA))

    def one_table(name: str):
        spec = naming.spec(specs[name])
        table = target.table(spec.name)
        src = source.read_if_present(name)
        if src is None:
            write_table(table, spark.createDataFrame([], spec.conformed_schema), spec)
            summary = (spec.name, 0, 0, 0, "done")
        else:
            summary = tuple(migrate_table(CF.rename_columns(src, name, naming.columns), spec, target).first())
        loaded = table.read()
        dups = [KY.duplicate_keys(loaded, index_name, list(naming.column_names(name, cols))).withColumn("table_name", F.lit(spec.name))
                for index_name, cols in unique_keys.get(name, [])]
        table_seeds = []
        for c in spec.columns:
            if c.is_identity:
                next_value = int(table.get_property(IDENTITY.format(c.name)) or 1)
                table_seeds.append((spec.name, c.name, next_value - 1 or None, next_value))
        return summary, dups, table_seeds

    reports, seeds, errors = [], [], []
    for name, call in as_finished(one_table, specs):
        spec = specs[name]
        loaded_rows, status = None, "done"
        try:
            summary, dups, table_seeds = call.result()
            if dups:
                key_report.append(reduce(DataFrame.unionByName, dups))
            reports.append(summary)
            seeds.extend(table_seeds)
            loaded_rows = summary[2]
        except Exception as e:  # raised once the other tables are finished
            errors.append(e)
            status = "failed"
        append_manifest(target, [manifest_row((spec.schema, name), attempts, loaded_rows, status)])
    if errors:
        raise errors[0]

    seed_schema = "table_name string, column_name string, max_value bigint, next_value bigint"
    target.table("_identity_seeds").replace(spark.createDataFrame(seeds, seed_schema))

    moved = {naming.table(name) for name in specs}
    all_keys = {(fk.child, fk.name): fk for fk in [*map(naming.key, foreign_keys), *declared_keys]}
    fk_counts = [
        KY.orphans(target.table(fk.child).read(), fk.columns, target.table(fk.parent).read(), fk.ref_columns)
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
        .select(F.lit(fk.child).alias("table_name"), F.lit(fk.name).alias("constraint_name"),
                F.lit(fk.parent).alias("ref_table"), "orphan_rows",
                F.lit(fk.update_rule).cast("string").alias("update_rule"),
                F.lit(fk.delete_rule).cast("string").alias("delete_rule"))
        for fk in all_keys.values() if fk.child in moved and fk.parent in moved
    ]
    if fk_counts:
        report = fk_counts[0]
        for other in fk_counts[1:]:
            report = report.unionByName(other)
        target.table("_foreign_key_report").replace(report.withColumn("created", F.col("orphan_rows") == 0))
    if views:
        names = source_names(target, specs, naming) if naming.tables or naming.columns else None
        target.table("_view_report").replace(create_views(target, views, names))
    return spark.createDataFrame(reports, REPORT_SCHEMA)


def load_by_position(source: DataFrame, spec: TableSpec, target: TargetTable,
                     identity: str | None = None) -> bool:
    """Fill an existing, empty table by column position; re-seed its identity after.

    Source column i fills target column i, after conversion to the conformed
    types; no row rule is checked and no row is set aside. A target that
    already holds a row is left untouched (returns False).
    """
    if not target.is_empty():
        return False
    rows = CF.conform_types(source, spec)
    target.append(rows)
    if identity is not None:
        seed = KY.high_water(target.read(), identity).first()
        target.set_property(IDENTITY.format(identity), str(seed["next_value"]))
    return True


def import_copy_text(spark: SparkSession, lines: DataFrame, spec: TableSpec, target: Target) -> DataFrame:
    """Load COPY lines into the typed table; set aside lines that do not parse.

    A line is rejected when its field count is wrong or a field does not read
    into its column type. Every line is parsed once: loaded rows and rejected
    lines (with their reason) are written by one job, split by an ``accepted``
    partition, and the table ``spec.name`` and its ``__rejected_lines`` table
    are pointed at the two partitions.
    """
    target.create()
    parsed = C.parse_copy_lines(lines, spec, keep_line=True).select(
        *spec.names, C.LINE, F.col("_reason").alias("reason"), F.col("_reason").isNull().alias("accepted"))
    staged = f"{target.folder}/{spec.name}__import/v-{uuid.uuid4().hex[:12]}"
    parsed.write.partitionBy("accepted").parquet(staged)
    rejects_schema = T.StructType([T.StructField(C.LINE, T.StringType()), T.StructField("reason", T.StringType())])
    outcomes = ((spec.name, "true", spec.conformed_schema),
                (f"{spec.name}__rejected_lines", "false", rejects_schema))
    for name, flag, schema in outcomes:
        path = f"{staged}/accepted={flag}"
        if not has_files(spark, path):
            spark.createDataFrame([], schema).write.parquet(path)
        target.table(name).point_at(path, schema)
    counts = spark.read.parquet(staged).agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("accepted")).alias("rows_loaded"),
        F.count_if(~F.col("accepted")).alias("rows_rejected"))
    return counts.select(F.lit(spec.name).alias("table_name"), "lines_read", "rows_loaded", "rows_rejected")


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a partition folder was written (a partition with no rows never is)."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def resume_load(spark: SparkSession, source: ParquetSource | JdbcSource, specs: dict[str, TableSpec], target: Target,
                key_of: dict[str, str], naming: Naming = Naming()) -> DataFrame:
    """Finish an interrupted load from its manifest without duplicating rows.

    The current state of a table is its manifest row with the highest attempt.
    ``done`` tables are skipped; ``loading`` tables are topped up (the target
    keeps one copy per key still in the source and gains the source rows it
    lacks); any other state is loaded whole, replacing what is there. Rows are
    loaded as :func:`migrate_table` does: conformed, with rule breakers in the
    table's quarantine. Kept rows still in source form are conformed and checked
    with them. ``rows_after`` counts the table and its quarantine. Each table gets
    a ``loading`` attempt row before and a ``done`` row after, so a rerun finds
    everything done and changes nothing. ``naming`` is that of the interrupted load.
    """
    target.create()
    state = load_state(target)
    out = []
    for name, source_spec in specs.items():
        spec = naming.spec(source_spec)
        status, attempt = state.get((spec.schema, name), (None, 0))
        if status == "done":
            out.append((name, "skipped", 0, None))
            continue
        src = CF.rename_columns(source.read(name), name, naming.columns)
        now = dt.datetime.now()
        append_manifest(target, [(spec.schema, name, attempt + 1, None, None, "loading", now)])
        t = target.table(spec.name)
        if status == "loading" and t.exists() and name in key_of:
            key = naming.column_names(name, [key_of[name]])[0]
            current = t.read()
            kept = RC.dedupe(current, key).join(src.select(key).distinct(), key, "left_semi")
            added = RC.missing_rows(src, current, key)
            rows_added = added.count()
            if [f.dataType for f in current.schema] == [f.dataType for f in spec.conformed_schema]:
                report = migrate_table(added, spec, target, kept=kept).first()
            else:
                report = migrate_table(kept.unionByName(added), spec, target).first()
            action = "topped_up"
        else:
            report = migrate_table(src, spec, target).first()
            action = "loaded"
            rows_added = report["source_rows"]
        rows_after = report["source_rows"]
        append_manifest(target, [(spec.schema, name, attempt + 2, report["loaded_rows"], None, "done", dt.datetime.now())])
        out.append((name, action, rows_added, rows_after))
    return spark.createDataFrame(out, "table_name string, action string, rows_added bigint, rows_after bigint")
