"""Conform and row-rule jobs over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.jobs import duck as D
from ferry.jobs.common import COLUMN_RENAMES, DATA_TABLES, SHOP, one_row, shop_specs, table, union_all
from ferry.operators import catalog as K
from ferry.operators import checks as CH
from ferry.operators import conform as CF
from ferry.operators import keys as KY
from ferry.plans import migrate as M
from ferry.session import fresh_dir, fresh_namespace
from ferry.sources.tables import scan_table as scan


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """payment_lines exactly as stored, columns in catalog order."""
    spec = shop_specs(spark, folder, ["payment_lines"])["payment_lines"]
    return scan(table(spark, folder, "payment_lines"), spec)


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """payment_lines converted to the mapped target types."""
    spec = shop_specs(spark, folder, ["payment_lines"])["payment_lines"]
    return CF.conform_types(table(spark, folder, "payment_lines"), spec)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """payments under its target name, with renamed columns."""
    renamed = CF.rename_columns(table(spark, folder, "payments"), "payments", COLUMN_RENAMES)
    return renamed.select("renamed_payment_id", "merchant_id", "amount", "renamed_note")


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """payments loaded without currency, status and risk_flags, which take their defaults."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    omitted = ["currency", "status", "risk_flags"]
    supplied = table(spark, folder, "payments").drop(*omitted)
    conformed = CF.conform_types(supplied.select(*[c for c in spec.names if c not in omitted]),
                                 _without(spec, omitted))
    filled = CF.apply_defaults(conformed, spec, omitted)
    return filled.select("payment_id", "currency", "status", "risk_flags")


def _without(spec, names):
    from ferry.spec import TableSpec
    return TableSpec(spec.schema, spec.name, tuple(c for c in spec.columns if c.name not in names),
                     spec.comment, spec.extra_json)


def _per_table(spark, folder, tables, fn) -> DataFrame:
    specs = shop_specs(spark, folder, tables)
    return union_all([fn(table(spark, folder, t), specs[t]) for t in tables])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in each column declared NOT NULL, per shop table."""
    return _per_table(spark, folder, DATA_TABLES, CH.not_null_counts)


def check_enum(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the enum labels, per shop table and column."""
    return _per_table(spark, folder, ("merchants", "payments", "payment_lines"), CH.enum_bad_values)


def check_type_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Values the target types would refuse (length, range, date, json)."""
    return _per_table(spark, folder, ("merchants", "payments"), CH.type_fit_counts)


def violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every row-rule violation of the shop tables, counted per column and rule."""
    return _per_table(spark, folder, DATA_TABLES, CH.violation_counts)


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """merchants split into loaded rows and a quarantine with reasons; returns the quarantine."""
    spec = shop_specs(spark, folder, ["merchants"])["merchants"]
    target = M.Target(spark, fresh_namespace("quarantine"), fresh_dir(spark, "quarantine"))
    M.migrate_table(table(spark, folder, "merchants"), spec, target).collect()
    return target.table("merchants__quarantine").read().select(
        F.col(M.RAW_PREFIX + "merchant_id").alias("merchant_id"), CH.REASONS)


def table_rules(df: DataFrame, spec, indexes: DataFrame) -> DataFrame:
    """Outcome of each not-null, enum, unique-index and identity rule of one table."""
    spark = df.sparkSession
    parts = []
    nn = CH.not_null_counts(df, spec).select(
        "table_name", F.lit("not_null").alias("kind"), F.col("column_name").alias("rule_name"),
        F.col("null_rows").alias("violations"))
    parts.append(nn)
    enum_cols = [c.name for c in spec.columns if c.kind == "enum"]
    if enum_cols:
        checks = CH.table_checks(df, spec, rules=(CH.ENUM,))
        parts.append(CH.count_broken(df, spec.name, checks, include_zero=True).select(
            "table_name", F.lit("enum").alias("kind"), F.col("column_name").alias("rule_name"),
            "violations"))
    uniques = (indexes.filter((F.col("table_schema") == spec.schema) & (F.col("table_name") == spec.name)
                              & F.col("is_unique")).select("index_name", "columns").collect())
    for r in uniques:
        v = KY.unique_violations(df, list(r["columns"]), r["index_name"] == "PRIMARY")
        parts.append(v.select(F.lit(spec.name).alias("table_name"), F.lit("unique").alias("kind"),
                              F.lit(r["index_name"]).alias("rule_name"), "violations"))
    for c in spec.columns:
        if c.is_identity:
            parts.append(one_row(spark, "table_name string, kind string, rule_name string, violations bigint",
                                 (spec.name, "identity", c.name, 0)))
    return union_all(parts).withColumn("created", F.col("violations") == 0)


def apply_table_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop table, the outcome of each declared rule after the load."""
    specs = shop_specs(spark, folder)
    idx = K.group_index_columns(table(spark, folder, "catalog_indexes").filter(F.col("table_schema") == SHOP))
    return union_all([table_rules(table(spark, folder, t), specs[t], idx) for t in DATA_TABLES])


CHECK_NOT_NULL_SQL = """
SELECT 'merchants' AS table_name, c AS column_name, n AS null_rows FROM (
  SELECT count(*) FILTER (merchant_id IS NULL) AS merchant_id, count(*) FILTER (legal_name IS NULL) AS legal_name,
         count(*) FILTER (tier IS NULL) AS tier, count(*) FILTER (status IS NULL) AS status,
         count(*) FILTER (created_at IS NULL) AS created_at, count(*) FILTER (flags IS NULL) AS flags,
         count(*) FILTER (credit_limit IS NULL) AS credit_limit FROM merchants)
  UNPIVOT (n FOR c IN (merchant_id, legal_name, tier, status, created_at, flags, credit_limit))
UNION ALL
SELECT 'payments', c, n FROM (
  SELECT count(*) FILTER (payment_id IS NULL) AS payment_id, count(*) FILTER (merchant_id IS NULL) AS merchant_id,
         count(*) FILTER (amount IS NULL) AS amount, count(*) FILTER (currency IS NULL) AS currency,
         count(*) FILTER (status IS NULL) AS status, count(*) FILTER (created_at IS NULL) AS created_at,
         count(*) FILTER (risk_flags IS NULL) AS risk_flags FROM payments)
  UNPIVOT (n FOR c IN (payment_id, merchant_id, amount, currency, status, created_at, risk_flags))
UNION ALL
SELECT 'payment_lines', c, n FROM (
  SELECT count(*) FILTER (payment_id IS NULL) AS payment_id, count(*) FILTER (sku IS NULL) AS sku,
         count(*) FILTER (quantity IS NULL) AS quantity, count(*) FILTER (unit_price IS NULL) AS unit_price,
         count(*) FILTER (tax_code IS NULL) AS tax_code FROM payment_lines)
  UNPIVOT (n FOR c IN (payment_id, sku, quantity, unit_price, tax_code))
UNION ALL
SELECT 'refunds', c, n FROM (
  SELECT count(*) FILTER (refund_ref IS NULL) AS refund_ref, count(*) FILTER (payment_id IS NULL) AS payment_id,
         count(*) FILTER (amount IS NULL) AS amount FROM refunds)
  UNPIVOT (n FOR c IN (refund_ref, payment_id, amount))
"""

CHECK_ENUM_SQL = """
SELECT 'merchants' AS table_name, 'tier' AS column_name, tier AS value, count(*) AS bad_rows FROM merchants
 WHERE tier IS NOT NULL AND tier NOT IN ('basic','plus','enterprise') GROUP BY tier
UNION ALL
SELECT 'merchants', 'status', status, count(*) FROM merchants
 WHERE status IS NOT NULL AND status NOT IN ('active','suspended','closed') GROUP BY status
UNION ALL
SELECT 'payments', 'status', status, count(*) FROM payments
 WHERE status IS NOT NULL AND status NOT IN ('pending','captured','failed','refunded') GROUP BY status
UNION ALL
SELECT 'payment_lines', 'tax_code', tax_code, count(*) FROM payment_lines
 WHERE tax_code IS NOT NULL AND tax_code NOT IN ('std','reduced','zero','exempt') GROUP BY tax_code
"""


def _violation_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{rule}' AS rule, "
             f"count(*) FILTER (WHERE {cond}) AS violations FROM {t}"
             for t, rules in D.SHOP_ROW_RULES.items() for c, rule, cond in rules]
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE violations > 0"


VIOLATION_REPORT_SQL = _violation_sql()


def _type_fit_sql() -> str:
    parts = []
    for t in ("merchants", "payments"):
        for c, rule, cond in D.SHOP_ROW_RULES[t]:
            if rule == "type_fit":
                kind = "length" if "length(" in cond else "date"
                parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{kind}' AS rule, "
                             f"count(*) FILTER (WHERE {cond}) AS bad_rows FROM {t}")
    for t, c in (("merchants", "settings"), ("payments", "meta")):
        parts.append(f"SELECT '{t}', '{c}', 'json', count(*) FILTER (WHERE {c} IS NOT NULL AND NOT json_valid({c})) "
                     f"FROM {t}")
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE bad_rows > 0"


CHECK_TYPE_FIT_SQL = _type_fit_sql()

QUARANTINE_REJECTS_SQL = (f"SELECT merchant_id, reasons FROM (SELECT merchant_id, {D.reasons('merchants')} AS reasons "
                          "FROM merchants) WHERE len(reasons) > 0")

SCAN_TABLE_SQL = "SELECT payment_id, line_no, sku, description, quantity, unit_price, fx_rate, tax_code FROM payment_lines"

CONFORM_TYPES_SQL = """
SELECT payment_id, CAST(line_no AS INTEGER) AS line_no, sku, description, CAST(quantity AS BIGINT) AS quantity,
       unit_price, fx_rate, tax_code
FROM payment_lines
"""

RENAME_COLUMNS_SQL = ("SELECT payment_id AS renamed_payment_id, merchant_id, amount, note AS renamed_note "
                      "FROM payments")

APPLY_DEFAULTS_SQL = "SELECT payment_id, 'EUR' AS currency, 'pending' AS status, '0' AS risk_flags FROM payments"


def _surplus(table: str, cols: list[str], primary: bool) -> str:
    keyed = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    distinct = "(" + ", ".join(cols) + ")" if len(cols) > 1 else cols[0]
    extra = f" + count(*) FILTER (WHERE {nulls})" if primary else ""
    return (f"(SELECT count(*) FILTER (WHERE {keyed}) - count(DISTINCT {distinct}) FILTER (WHERE {keyed}){extra} "
            f"FROM {table})")


def _table_rules_sql() -> str:
    parts = []
    for t, rules in D.SHOP_ROW_RULES.items():
        for c, rule, cond in rules:
            if rule in ("not_null", "enum"):
                parts.append(f"SELECT '{t}' AS table_name, '{rule}' AS kind, '{c}' AS rule_name, "
                             f"(SELECT count(*) FILTER (WHERE {cond}) FROM {t}) AS violations")
    for t, name, cols in (("merchants", "PRIMARY", ["merchant_id"]),
                          ("merchants", "merchants_legal_name_unique", ["legal_name", "country"]),
                          ("payments", "PRIMARY", ["payment_id"]),
                          ("payment_lines", "payment_lines_key", ["payment_id", "line_no"]),
                          ("refunds", "refunds_ref_unique", ["refund_ref"])):
        parts.append(f"SELECT '{t}', 'unique', '{name}', {_surplus(t, cols, name == 'PRIMARY')}")
    for t, c in (("merchants", "merchant_id"), ("payments", "payment_id")):
        parts.append(f"SELECT '{t}', 'identity', '{c}', 0")
    return ("SELECT table_name, kind, rule_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS created "
            "FROM (\n" + "\nUNION ALL ".join(parts) + "\n)")


APPLY_TABLE_RULES_SQL = _table_rules_sql()
