"""Load, publish, reconcile and resume jobs for the shop migration.

Each job that writes works in a fresh target (a new namespace and folder under
the session's shared folder), so two runs never see each other's tables; the
library plans they call are the ones a scheduled migration would run against a
fixed target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.jobs import duck as D
from ferry.jobs.common import (COLUMN_RENAMES, DATA_TABLES, JSON_TEXT_COLUMNS, SHOP, TABLE_RENAMES, one_row, shop_specs,
                               source, table, union_all, wide_table)
from ferry.jobs.keys import shop_foreign_keys
from ferry.operators import catalog as K
from ferry.operators import conform as CF
from ferry.operators import keys as KY
from ferry.operators import layout as LY
from ferry.operators import reconcile as RC
from ferry.plans import migrate as M
from ferry.plans import quarantine as Q
from ferry.plans.dumps import import_dump
from ferry.plans.inserts import insert_rows
from ferry.plans.targets import TargetTable
from ferry.session import fresh_dir, fresh_namespace
from ferry.sources import copytext as C
from ferry.spec import TableSpec, catalog_specs

# The source view over the migrated tables: captured amount per merchant and day.
MERCHANT_DAILY_VIEW = (
    "SELECT merchant_id, CAST(created_at AS DATE) AS day, SUM(amount) AS total "
    "FROM {ns}.payments "
    "WHERE status = 'captured' AND merchant_id IS NOT NULL AND created_at IS NOT NULL "
    "AND created_at <> TIMESTAMP_NTZ'0001-01-01 00:00:00' "
    "GROUP BY merchant_id, CAST(created_at AS DATE)"
)
SHOP_VIEWS = {"merchant_daily": MERCHANT_DAILY_VIEW}
PAYMENT_KEY = "payment_id"


ROWS_PER_READER = 30_000


def fresh_target(spark: SparkSession, label: str) -> M.Target:
    return M.Target(spark, fresh_namespace(label), fresh_dir(spark, label))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count of each shop table, repeats included."""
    return union_all([table(spark, folder, t).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(t).alias("table_name"), "row_count") for t in DATA_TABLES])


def build_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One pending work item per shop data table with row count and COPY payload size."""
    specs = shop_specs(spark, folder)
    base = (table(spark, folder, "catalog_tables")
            .filter((F.col("table_schema") == SHOP) & (F.col("table_type") == "BASE TABLE"))
            .select("table_name").distinct().collect())
    names = [r["table_name"] for r in base if r["table_name"] in DATA_TABLES]
    items = union_all([
        RC.payload_size(wide_table(spark, folder, t), specs[t]).select(
            F.lit(SHOP).alias("table_schema"), F.lit(t).alias("table_name"), "row_count", "size_mb",
            F.lit("pending").alias("status"))
        for t in names
    ])
    out = fresh_dir(spark, "manifest")
    items.write.parquet(out)
    return spark.read.parquet(out)


def plan_read_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Key ranges of equal row counts for parallel readers of merchants and payments."""
    return union_all([KY.key_ranges(table(spark, folder, t), key, ROWS_PER_READER).select(F.lit(t).alias("table_name"), "range_no", "lower_id", "upper_id", "row_count")
                      for t, key in (("merchants", "merchant_id"), ("payments", PAYMENT_KEY))])


def probe_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    """Whether target_payments and refunds hold any row (reads at most one row each)."""
    return union_all([
        table(spark, folder, t).limit(1).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(t).alias("table_name"), (F.col("n") > 0).alias("has_rows"))
        for t in ("target_payments", "refunds")
    ])


def current_load_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest attempt of every table in the load manifest."""
    state = RC.latest_state(table(spark, folder, "load_manifest"))
    return state.select("table_schema", "table_name", F.col("attempts").cast("bigint").alias("attempts"),
                        "status", "row_count", "size_mb")


def table_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Order-free content checksums of payments and target_payments."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    return union_all([RC.checksum(wide_table(spark, folder, t), spec).select(
        F.lit(t).alias("table_name"), "rows", "checksum") for t in ("payments", "target_payments")])


def diff_source_target(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of payments that are missing, extra, repeated or changed in target_payments."""
    return RC.differences(table(spark, folder, "payments"), table(spark, folder, "target_payments"), PAYMENT_KEY)


def reconcile_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows expected against rows loaded for payments, with key-level differences."""
    src = table(spark, folder, "payments")
    tgt = table(spark, folder, "target_payments")
    rec = RC.reconcile(src, tgt, PAYMENT_KEY)
    counts = src.agg(F.count(F.lit(1)).alias("source_rows"))
    return counts.crossJoin(rec).select(
        F.lit("payments").alias("table_name"), "source_rows", "target_rows", "missing_keys", "extra_rows",
        "changed_keys", F.lit(0).cast("bigint").alias("rejected_rows"),
        ((F.col("missing_keys") == 0) & (F.col("extra_rows") == 0) & (F.col("changed_keys") == 0)).alias("match"))


def _partial_target(spark: SparkSession, folder: str, label: str) -> TargetTable:
    """A fresh copy of the rows an interrupted load left in the target."""
    target = fresh_target(spark, label)
    target.create()
    t = target.table("payments")
    t.create(table(spark, folder, "target_payments"))
    return t


def dedupe_retried_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The partial target with the copies of a retried batch removed (target overwritten)."""
    t = _partial_target(spark, folder, "dedupe")
    t.replace(RC.dedupe(t.read(), PAYMENT_KEY))
    return t.read().select("payment_id", "amount", "status")


def top_up_partial_table(spark: SparkSession, folder: str) -> DataFrame:
    """The payments the partial target lacks, appended to it; returns the added rows."""
    t = _partial_target(spark, folder, "top_up")
    added_dir = fresh_dir(spark, "top-up-rows")
    RC.missing_rows(table(spark, folder, "payments"), t.read(), PAYMENT_KEY).write.parquet(added_dir)
    added = spark.read.parquet(added_dir)
    t.append(added)
    return added.select("payment_id", "merchant_id", "amount", "status", "created_at")


def resync(spark: SparkSession, source_df: DataFrame, t: TargetTable, key: str) -> DataFrame:
    """Merge the source into the target by key and report what changed."""
    new_rows, counts = RC.merge_plan(source_df, t.read(), key)
    summary = counts.first()
    if summary["inserted"] or summary["updated"] or summary["removed_copies"] or summary["deleted"]:
        t.replace(new_rows)
    after = t.read().count()
    return one_row(spark, "table_name string, inserted bigint, updated bigint, removed_copies bigint, "
                          "deleted bigint, rows_after bigint",
                   ("payments", summary["inserted"], summary["updated"], summary["removed_copies"],
                    summary["deleted"], after))


def resync_target(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the partial target back in line with payments by key."""
    t = _partial_target(spark, folder, "resync")
    return resync(spark, table(spark, folder, "payments"), t, PAYMENT_KEY)


def resume_load(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the interrupted shop load from its manifest."""
    specs = shop_specs(spark, folder)
    target = fresh_target(spark, "resume")
    target.create()
    manifest = table(spark, folder, "load_manifest").filter(F.col("table_schema") == SHOP)
    target.table("_load_manifest").create(manifest.select(*[f.name for f in M.MANIFEST_SCHEMA.fields]))
    target.table("payments").create(table(spark, folder, "target_payments"))
    ordered = {t: specs[t] for t in DATA_TABLES}
    return M.resume_load(spark, source(spark, folder), ordered, target, {"payments": PAYMENT_KEY})


def bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed merchants appended to an empty target table, read back."""
    spec = shop_specs(spark, folder, ["merchants"])["merchants"]
    target = fresh_target(spark, "bulk")
    t = M.publish_table(target, spec)
    t.append(CF.conform_types(table(spark, folder, "merchants"), spec))
    return t.read().select("merchant_id", "legal_name", "created_at", "credit_limit")


def publish_table(spark: SparkSession, folder: str) -> DataFrame:
    """shop.payments published once with mapped types and comments; its columns described."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    target = fresh_target(spark, "shop")
    rows = CF.conform_types(table(spark, folder, "payments"), spec)
    t = M.publish_table(target, spec, rows)
    return describe_columns(spark, t)


def describe_columns(spark: SparkSession, t: TargetTable) -> DataFrame:
    cols = spark.catalog.listColumns(t.name)
    comment = t.table_comment()
    return spark.createDataFrame(
        [(c.name, c.dataType, c.description or None, comment) for c in cols],
        "column_name string, data_type string, comment string, table_comment string")


def publish_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every shop base table created (when missing) with mapped types and comments."""
    cat_tables = table(spark, folder, "catalog_tables")
    base = [r["table_name"] for r in cat_tables.filter(
        (F.col("table_schema") == SHOP) & (F.col("table_type") == "BASE TABLE")).select("table_name").collect()]
    specs = catalog_specs(table(spark, folder, "catalog_columns"), SHOP, base, cat_tables)
    target = fresh_target(spark, "shop")
    rows = []
    for name, spec in specs.items():
        t = M.publish_table(target, spec)
        described = {c.name: c.description or None for c in spark.catalog.listColumns(t.name)}
        tcomment = t.table_comment()
        for c in spec.columns:
            rows.append((name, c.name, c.position, c.target_type, c.nullable, described.get(c.name), tcomment))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, "
                                       "target_type string, nullable boolean, comment string, "
                                       "table_comment string")


def materialize_views(spark: SparkSession, folder: str) -> DataFrame:
    """merchant_daily created over the loaded payments; failing views are reported."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    target = fresh_target(spark, "views")
    M.publish_table(target, spec, CF.conform_types(table(spark, folder, "payments"), spec))
    target.table("_view_report").create(M.create_views(target, SHOP_VIEWS))
    return spark.table(f"`{target.namespace}`.`merchant_daily`")


def migrate_table(spark: SparkSession, folder: str) -> DataFrame:
    """payments conformed, rule breakers quarantined, the typed target read back."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    target = fresh_target(spark, "migrate")
    M.migrate_table(wide_table(spark, folder, "payments"), spec, target).collect()
    return target.table("payments").read()


def _shop_unique_keys(spark: SparkSession, folder: str) -> dict[str, list[tuple]]:
    idx = K.group_index_columns(table(spark, folder, "catalog_indexes").filter(F.col("table_schema") == SHOP))
    out: dict[str, list[tuple]] = {}
    for r in idx.filter(F.col("is_unique")).collect():
        out.setdefault(r["table_name"], []).append((r["index_name"], tuple(r["columns"])))
    return out


def migrate_database(spark: SparkSession, folder: str, target: M.Target | None = None, *, include=(), exclude=(),
                     naming: M.Naming = M.Naming(), declared_keys=(), type_overrides=None, views=SHOP_VIEWS) -> DataFrame:
    """Every shop base table moved into a typed target namespace, with rules, keys and views.

    Tables can be picked by name, renamed, given further keys and other target types.
    """
    cat_tables = table(spark, folder, "catalog_tables")
    base = [r["table_name"] for r in K.select_relations(cat_tables.filter(F.col("table_schema") == SHOP), include, exclude)
            .filter(F.col("kind") == "table").collect()]
    specs = catalog_specs(table(spark, folder, "catalog_columns"), SHOP, base, cat_tables, type_overrides)
    specs = {n: s.with_json(*JSON_TEXT_COLUMNS.get(n, ())) for n, s in specs.items()}
    return M.migrate_database(spark, source(spark, folder), specs, target or fresh_target(spark, "shop"),
                              shop_foreign_keys(spark, folder), _shop_unique_keys(spark, folder), views, naming, declared_keys)


def import_sql_dump(spark: SparkSession, path: str, specs: dict[str, TableSpec]) -> DataFrame:
    """The shop's tables loaded from a SQL dump; payments as the target holds them."""
    target = fresh_target(spark, "dumped")
    import_dump(spark, path, specs, target)
    return target.table("payments").read().select("payment_id", "status", "created_at", "fingerprint", "risk_flags", "note", "meta")


# The source's long texts hold JSON documents; the target checks them as such.
LONG_TEXT_AS_JSON = {"longtext": ("json", "json", False)}
RENAMED_KEYS = (KY.ForeignKey("refunds_payment_foreign", "refunds", ("payment_id",), "renamed_payments", ("renamed_payment_id",)),)


def migrate_with_config(spark: SparkSession, folder: str) -> DataFrame:
    """The shop moved under settings: other names, a left-out table, a further foreign key and another target type.

    One row per table, with its keys and the loaded rows that break any of them.
    """
    target, naming = fresh_target(spark, "configured"), M.Naming(TABLE_RENAMES, COLUMN_RENAMES)
    report = migrate_database(spark, folder, target, exclude=["schema_migrations"], naming=naming, declared_keys=RENAMED_KEYS,
                              type_overrides=LONG_TEXT_AS_JSON)
    originals = {naming.table(r["table_name"]): r["table_name"] for r in
                 table(spark, folder, "catalog_tables").filter(F.col("table_schema") == SHOP).select("table_name").distinct().collect()}
    keys = {(fk.child, fk.name): fk for fk in [*map(naming.key, shop_foreign_keys(spark, folder)), *RENAMED_KEYS]}
    rows = []
    for r in report.collect():
        own = [fk for fk in keys.values() if fk.child == r["table_name"]]
        edges = [(fk.columns, KY.parent_keys(target.table(fk.parent).read(), fk.ref_columns, fk.columns)) for fk in own if target.table(fk.parent).exists()]
        orphans = KY.orphan_rows(target.table(r["table_name"]).read(), edges).first()["orphan_rows"] if edges else 0
        rows.append((r["table_name"], originals[r["table_name"]], r["source_rows"], r["loaded_rows"], r["rejected_rows"], len(own), orphans))
    return spark.createDataFrame(rows, "table_name string, original_name string, source_rows bigint, loaded_rows bigint, "
                                       "rejected_rows bigint, foreign_keys bigint, orphan_rows bigint")


def insert_payments(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Migrate payments, then insert new ones that name only some columns; returns these as the table holds them."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    target = fresh_target(spark, "inserts")
    M.migrate_table(table(spark, folder, "payments"), spec, target)
    inserted = insert_rows(target.table("payments"), rows)
    return inserted.select("merchant_id", "payment_id", "amount", "currency", "status", "risk_flags", "created_at", "note")


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the shop, then load the quarantined rows whose long texts or impossible dates can be mended."""
    target = fresh_target(spark, "replay")
    migrate_database(spark, folder, target, views=None)
    return union_all([Q.replay_quarantine(target, spec) for spec in shop_specs(spark, folder).values()])


def create_views(spark: SparkSession, folder: str, definitions: dict[str, str]) -> DataFrame:
    """Create views, which use the source's names, over payments and merchants loaded whole, payments under a new name.

    One row per view: its status and, once created, its rows and the sum of their ``total``.
    """
    specs = shop_specs(spark, folder, ["payments", "merchants"])
    target, naming = fresh_target(spark, "views"), M.Naming(TABLE_RENAMES, COLUMN_RENAMES)
    for name, spec in specs.items():
        renamed = naming.spec(spec)
        M.publish_table(target, renamed, CF.conform_types(CF.rename_columns(table(spark, folder, name), name, naming.columns), renamed))
    created = M.create_views(target, definitions, M.source_names(target, specs, naming))
    target.table("_view_report").create(created)
    rows = []
    for r in created.collect():
        totals = (None, None)
        if r["status"] == "created":
            totals = spark.table(f"`{target.namespace}`.`{r['view_name']}`").agg(
                F.count(F.lit(1)), F.coalesce(F.sum(F.col("total").cast("decimal(38,2)")), F.lit(0)).cast("decimal(38,2)")).first()
        rows.append((r["view_name"], r["status"], *totals))
    return spark.createDataFrame(rows, "view_name string, status string, row_count bigint, total decimal(38,2)")


def minimum_migration_slice(spark: SparkSession, folder: str) -> DataFrame:
    """payments end to end through COPY text, with key checks and one reconciliation row.

    Scan, conform, export as COPY text, reload into the conformed types, then
    check the primary key and the key to merchants and compare content by an
    order-free checksum of both sides.
    """
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    payments = wide_table(spark, folder, "payments")
    conformed = CF.conform_types(payments, spec)
    out = fresh_dir(spark, "slice")
    C.write_copy_text(conformed, spec, f"{out}/copy", conformed=True)
    reloaded = C.parse_copy_lines(C.read_copy_lines(spark, f"{out}/copy"), spec).drop("_reason")
    reloaded.write.parquet(f"{out}/target")
    loaded = spark.read.parquet(f"{out}/target")
    dup = KY.duplicate_keys(loaded, "PRIMARY", ["payment_id"]).agg(F.count(F.lit(1)).alias("duplicate_keys"))
    orph = KY.orphans(loaded, ["merchant_id"], table(spark, folder, "merchants"), ["merchant_id"]).agg(
        F.count(F.lit(1)).alias("orphan_rows"))
    # COPY text carries no NUL characters.
    sent = conformed.select(*[
        F.replace(F.col(f.name), F.lit("\u0000"), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in conformed.schema.fields])
    a = RC.value_checksum(sent).select(F.col("rows").alias("source_rows"), F.col("checksum").alias("_a"))
    b = RC.value_checksum(loaded.select(*sent.columns)).select(F.col("rows").alias("loaded_rows"), F.col("checksum").alias("_b"))
    return a.crossJoin(b).crossJoin(dup).crossJoin(orph).select(
        F.lit("payments").alias("table_name"), "source_rows", "loaded_rows", "duplicate_keys", "orphan_rows",
        ((F.col("_a") == F.col("_b")) & (F.col("source_rows") == F.col("loaded_rows"))).alias("checksum_match"))


def import_lines(spark: SparkSession, folder: str, lines: DataFrame) -> DataFrame:
    """COPY lines of payments loaded into the typed target with unreadable lines set aside."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    return M.import_copy_text(spark, lines, spec, fresh_target(spark, "import"))


def load_rows_by_position(spark: SparkSession, folder: str, target_name: str, target_folder: str) -> DataFrame:
    """Fill the existing target table by position from payments, then re-seed its identity."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    t = TargetTable(spark, target_name, target_folder)
    identity = t.read().columns[spec.names.index(next(c.name for c in spec.columns if c.is_identity))]
    M.load_by_position(table(spark, folder, "payments"), spec, t, identity=identity)
    return t.read()


def cluster_by_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop table laid out on its first index (primary key first), with the resulting files.

    Reports per table the index used, its method and layout, the rows and files
    written, and whether the files' key ranges are disjoint (range layouts).
    """
    idx = K.group_index_columns(table(spark, folder, "catalog_indexes").filter(F.col("table_schema") == SHOP))
    first = {r.table_name: r for r in idx.filter(F.col("ordinal") == 0).collect()}
    target = fresh_target(spark, "clustered")
    target.create()
    reports = []
    for name in DATA_TABLES:
        if name not in first:
            continue
        r = first[name]
        path = f"{target.folder}/{name}"
        layout = LY.cluster_by_index(table(spark, folder, name), list(r.columns), r.method, path,
                                     table_name=f"{target.namespace}.{name}")
        ranges = LY.file_ranges(spark, path, r.columns[0])
        disjoint = LY.ranges_disjoint(ranges).first()["disjoint"] if layout == LY.RANGE else None
        stats = ranges.agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files")).first()
        reports.append((name, r.index_name, r.method, layout, stats["rows"] or 0, stats["files"], disjoint))
    return spark.createDataFrame(reports, "table_name string, index_name string, method string, layout string, "
                                          "rows bigint, files bigint, ranges_disjoint boolean")


COUNT_ROWS_SQL = """
SELECT 'merchants' AS table_name, count(*) AS row_count FROM merchants
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'payment_lines', count(*) FROM payment_lines
UNION ALL SELECT 'refunds', count(*) FROM refunds
"""

PLAN_READ_RANGES_SQL = """
WITH n AS (
    SELECT 'merchants' AS table_name, merchant_id AS id, row_number() OVER (ORDER BY merchant_id) AS n FROM merchants
    UNION ALL SELECT 'payments', payment_id, row_number() OVER (ORDER BY payment_id) FROM payments)
SELECT table_name, (n - 1) // 30000 AS range_no, min(id) AS lower_id, max(id) AS upper_id, count(*) AS row_count FROM n GROUP BY 1, 2
"""

PROBE_NONEMPTY_SQL = """
SELECT 'target_payments' AS table_name, EXISTS (SELECT 1 FROM target_payments) AS has_rows
UNION ALL SELECT 'refunds', EXISTS (SELECT 1 FROM refunds)
"""

CURRENT_LOAD_STATE_SQL = """
SELECT table_schema, table_name, count(*) AS attempts,
       arg_max(status, attempt) AS status, arg_max(row_count, attempt) AS row_count,
       arg_max(size_mb, attempt) AS size_mb
FROM load_manifest GROUP BY table_schema, table_name
"""

DIFF_SOURCE_TARGET_SQL = """
WITH t AS (SELECT payment_id, count(*) AS copies FROM target_payments GROUP BY payment_id),
ch AS (SELECT DISTINCT s.payment_id FROM payments s JOIN target_payments x USING (payment_id)
       WHERE (s.merchant_id IS DISTINCT FROM x.merchant_id) OR (s.customer_ref IS DISTINCT FROM x.customer_ref)
          OR (s.amount IS DISTINCT FROM x.amount) OR (s.currency IS DISTINCT FROM x.currency)
          OR (s.status IS DISTINCT FROM x.status) OR (s.created_at IS DISTINCT FROM x.created_at)
          OR (s.updated_at IS DISTINCT FROM x.updated_at) OR (s.captured_on IS DISTINCT FROM x.captured_on)
          OR (s.fingerprint IS DISTINCT FROM x.fingerprint) OR (s.risk_flags IS DISTINCT FROM x.risk_flags)
          OR (s.note IS DISTINCT FROM x.note) OR (s.meta IS DISTINCT FROM x.meta))
SELECT coalesce(s.payment_id, t.payment_id) AS payment_id,
       CASE WHEN t.payment_id IS NULL THEN 'missing' WHEN s.payment_id IS NULL THEN 'extra'
            WHEN ch.payment_id IS NOT NULL THEN 'changed' ELSE 'repeated' END AS kind,
       coalesce(t.copies, 0) AS target_copies
FROM (SELECT DISTINCT payment_id FROM payments) s
FULL OUTER JOIN t ON s.payment_id = t.payment_id
LEFT JOIN ch ON ch.payment_id = coalesce(s.payment_id, t.payment_id)
WHERE t.payment_id IS NULL OR s.payment_id IS NULL OR ch.payment_id IS NOT NULL OR t.copies > 1
"""


MATERIALIZE_VIEWS_SQL = r"""
SELECT merchant_id, CAST(CAST(created_at AS TIMESTAMP) AS DATE) AS day, sum(amount) AS total
FROM payments
WHERE status = 'captured' AND merchant_id IS NOT NULL
  AND regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$')
  AND try_cast(created_at AS TIMESTAMP) IS NOT NULL
GROUP BY ALL
"""

TOP_UP_PARTIAL_TABLE_SQL = """
SELECT payment_id, merchant_id, amount, status, created_at FROM payments
WHERE payment_id NOT IN (SELECT payment_id FROM target_payments)
"""

DEDUPE_RETRIED_ROWS_SQL = """
SELECT DISTINCT ON (payment_id) payment_id, amount, status FROM target_payments
"""

TABLE_CHECKSUMS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, "
    f"CAST(coalesce(sum({D.row_hash(D.line('payments'))}), 0) AS DECIMAL(38,0)) AS checksum FROM {t}"
    for t in ("payments", "target_payments"))

BUILD_MANIFEST_SQL = "\nUNION ALL ".join(
    f"SELECT 'shop' AS table_schema, '{t}' AS table_name, count(*) AS row_count, "
    f"CAST(round(CAST(coalesce(sum(strlen({D.line(t)}) + 1), 0) AS DECIMAL(38,6)) / 1048576, 2) AS DECIMAL(12,2)) "
    f"AS size_mb, 'pending' AS status FROM {t}"
    for t in DATA_TABLES)

_KEYS = f"""
WITH tk AS (SELECT payment_id, count(*) AS copies FROM target_payments GROUP BY payment_id),
sk AS (SELECT DISTINCT payment_id FROM payments),
ch AS (SELECT DISTINCT s.payment_id FROM payments s JOIN target_payments t USING (payment_id)
       WHERE {D.rows_differ('s', 't', 'payments')})
"""

RECONCILE_LOAD_SQL = _KEYS + """,
c AS (SELECT (SELECT count(*) FROM payments) AS source_rows, (SELECT count(*) FROM target_payments) AS target_rows,
             (SELECT count(*) FROM sk WHERE payment_id NOT IN (SELECT payment_id FROM tk)) AS missing_keys,
             (SELECT count(*) FROM target_payments) - (SELECT count(*) FROM tk)
               + (SELECT coalesce(sum(copies), 0) FROM tk WHERE payment_id NOT IN (SELECT payment_id FROM sk))
               AS extra_rows,
             (SELECT count(*) FROM ch) AS changed_keys)
SELECT 'payments' AS table_name, source_rows, target_rows, missing_keys, CAST(extra_rows AS BIGINT) AS extra_rows,
       changed_keys, CAST(0 AS BIGINT) AS rejected_rows,
       missing_keys = 0 AND extra_rows = 0 AND changed_keys = 0 AS match
FROM c
"""

RESYNC_TARGET_SQL = _KEYS + """
SELECT 'payments' AS table_name,
       (SELECT count(*) FROM sk WHERE payment_id NOT IN (SELECT payment_id FROM tk)) AS inserted,
       (SELECT count(*) FROM ch) AS updated,
       (SELECT CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM tk) AS removed_copies,
       (SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) FROM tk WHERE payment_id NOT IN (SELECT payment_id FROM sk))
         AS deleted,
       (SELECT count(*) FROM payments) AS rows_after
"""

RESUME_LOAD_SQL = """
WITH st AS (SELECT table_name, arg_max(status, attempt) AS status FROM load_manifest
            WHERE table_schema = 'shop' GROUP BY table_name),
n AS (SELECT 'merchants' AS table_name, count(*) AS rows FROM merchants
      UNION ALL SELECT 'payments', count(*) FROM payments
      UNION ALL SELECT 'payment_lines', count(*) FROM payment_lines
      UNION ALL SELECT 'refunds', count(*) FROM refunds),
a AS (SELECT n.table_name, n.rows,
             CASE WHEN st.status = 'done' THEN 'skipped'
                  WHEN st.status = 'loading' AND n.table_name = 'payments' THEN 'topped_up'
                  ELSE 'loaded' END AS action
      FROM n LEFT JOIN st USING (table_name))
SELECT table_name, action,
       CASE action WHEN 'skipped' THEN 0
                   WHEN 'topped_up' THEN (SELECT count(*) FROM payments
                                          WHERE payment_id NOT IN (SELECT payment_id FROM target_payments))
                   ELSE rows END AS rows_added,
       CASE action WHEN 'skipped' THEN NULL
                   WHEN 'topped_up' THEN (SELECT count(DISTINCT payment_id) FROM payments)
                   ELSE rows END AS rows_after
FROM a
"""

MIGRATE_TABLE_SQL = f"SELECT {D.conformed_payments()} FROM payments WHERE NOT {D.any_violation('payments')}"

MIGRATE_DATABASE_SQL = "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, count(*) AS source_rows, count(*) FILTER (WHERE NOT {D.any_violation(t)}) "
     f"AS loaded_rows, count(*) FILTER (WHERE {D.any_violation(t)}) AS rejected_rows, 'done' AS status FROM {t}"
     for t in DATA_TABLES]
    + ["SELECT 'schema_migrations', 0, 0, 0, 'done'"])

_REFUSED = {t: f"({D.any_violation(t)})" for t in DATA_TABLES}
_REFUSED["payments"] = f"({_REFUSED['payments']} OR (meta IS NOT NULL AND NOT json_valid(meta)))"

MIGRATE_WITH_CONFIG_SQL = "WITH " + ", ".join(f"loaded_{t} AS (SELECT * FROM {t} WHERE NOT {bad})" for t, bad in _REFUSED.items()) + """,
orphans AS (
    SELECT 'payments' AS original_name, 1 AS foreign_keys, count(*) AS orphan_rows FROM loaded_payments
    WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM loaded_merchants)
    UNION ALL SELECT 'payment_lines', 1, count(*) FROM loaded_payment_lines WHERE payment_id NOT IN (SELECT payment_id FROM loaded_payments)
    UNION ALL SELECT 'refunds', 2, count(*) FROM loaded_refunds r
    WHERE payment_id NOT IN (SELECT payment_id FROM loaded_payments)
       OR (line_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_payment_lines l WHERE l.payment_id = r.payment_id AND l.line_no = r.line_no))
    UNION ALL SELECT 'merchants', 0, 0),
sizes AS (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS original_name, count(*) AS source_rows, count(*) FILTER (WHERE {bad}) AS rejected_rows FROM {t}" for t, bad in _REFUSED.items()) + """)
SELECT CASE original_name WHEN 'payments' THEN 'renamed_payments' ELSE original_name END AS table_name, original_name, source_rows,
       source_rows - rejected_rows AS loaded_rows, rejected_rows, foreign_keys, orphan_rows
FROM sizes JOIN orphans USING (original_name)
"""

REPLAY_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE {D.any_violation(t)}) AS quarantined_rows, "
    f"count(*) FILTER (WHERE {D.any_violation(t)}) - count(*) FILTER (WHERE {D.any_violation(t, D.LASTING_RULES)}) AS repaired_rows, "
    f"count(*) FILTER (WHERE {D.any_violation(t, D.LASTING_RULES)}) AS remaining_rows FROM {t}" for t in DATA_TABLES)

MINIMUM_MIGRATION_SLICE_SQL = """
SELECT 'payments' AS table_name, count(*) AS source_rows, count(*) AS loaded_rows,
       (SELECT count(*) FROM (SELECT payment_id FROM payments WHERE payment_id IS NOT NULL
                              GROUP BY payment_id HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM payments p WHERE p.merchant_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = p.merchant_id)) AS orphan_rows,
       true AS checksum_match
FROM payments
"""

BULK_LOAD_SQL = f"""
SELECT merchant_id, legal_name,
       CASE WHEN regexp_matches(created_at, {D.ZERO_DATE_RE}) THEN TIMESTAMP '0001-01-01 00:00:00'
            WHEN {D.valid_datetime('created_at')} THEN try_cast(created_at AS TIMESTAMP) END AS created_at,
       credit_limit
FROM merchants
"""

PUBLISH_TABLE_SQL = r"""
WITH c AS (
  SELECT column_name, comment, lower(trim(column_type)) AS decl,
         regexp_extract(lower(trim(column_type)), '^([^\s(]*)', 1) AS base,
         (contains(lower(column_type), 'unsigned') OR contains(lower(column_type), 'zerofill')) AS widened,
         regexp_extract(lower(trim(column_type)), '^\w+\((\d+)', 1) AS p,
         regexp_extract(lower(trim(column_type)), '^\w+\(\d+,\s*(\d+)', 1) AS s
  FROM catalog_columns WHERE table_schema = 'shop' AND table_name = 'payments')
SELECT column_name,
       CASE WHEN base = 'bigint' THEN CASE WHEN widened THEN 'decimal(20,0)' ELSE 'bigint' END
            WHEN base IN ('int', 'mediumint') THEN CASE WHEN widened THEN 'bigint' ELSE 'int' END
            WHEN base IN ('smallint', 'tinyint', 'year') THEN CASE WHEN widened THEN 'int' ELSE 'smallint' END
            WHEN base = 'float' THEN CASE WHEN widened THEN 'double' ELSE 'float' END
            WHEN base = 'double' THEN 'double'
            WHEN base IN ('decimal', 'numeric') THEN
              CASE WHEN coalesce(nullif(p, ''), '10')::INT <= 38
                   THEN 'decimal(' || coalesce(nullif(p, ''), '10') || ',' || coalesce(nullif(s, ''), '0') || ')'
                   ELSE 'string' END
            WHEN base = 'date' THEN 'date'
            WHEN base IN ('datetime', 'timestamp') THEN 'timestamp_ntz'
            WHEN base IN ('binary', 'varbinary', 'tinyblob', 'blob', 'mediumblob', 'longblob', 'geometry', 'point',
                          'linestring', 'polygon') THEN 'binary'
            ELSE 'string' END AS data_type,
       nullif(comment, '') AS comment,
       (SELECT nullif(table_comment, '') FROM catalog_tables WHERE table_schema = 'shop' AND table_name = 'payments')
         AS table_comment
FROM c
"""
