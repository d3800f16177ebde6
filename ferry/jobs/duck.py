"""DuckDB expressions for the reference SQL of the shop jobs.

The reference SQL restates what a job returns in another engine, so the COPY
rendering of each shop column is written out here by hand, column by column,
instead of being derived from the catalog as the Spark jobs do.
"""

from __future__ import annotations

ZERO_DATE_RE = r"'^0000-00-00( 00:00:00(\.0+)?)?$'"
DATE_RE = r"'^\d{4}-\d{2}-\d{2}$'"
DATETIME_RE = r"'^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$'"

# COPY rendering class of every column of the shop tables, in catalog order.
SHOP_COLUMNS = {
    "merchants": [("merchant_id", "num"), ("legal_name", "text"), ("country", "text"), ("tier", "text"),
                  ("status", "text"), ("created_at", "datetext"), ("flags", "bits"), ("api_secret", "bin"),
                  ("hq_location", "geom"), ("settings", "text"), ("credit_limit", "num")],
    "payments": [("payment_id", "num"), ("merchant_id", "num"), ("customer_ref", "text"), ("amount", "num"),
                 ("currency", "text"), ("status", "text"), ("created_at", "datetext"), ("updated_at", "ts"),
                 ("captured_on", "datetext"), ("fingerprint", "bin"), ("risk_flags", "bits"), ("note", "text"),
                 ("meta", "text")],
    "payment_lines": [("payment_id", "num"), ("line_no", "num"), ("sku", "text"), ("description", "text"),
                      ("quantity", "num"), ("unit_price", "num"), ("fx_rate", "raw"), ("tax_code", "text")],
    "refunds": [("refund_ref", "text"), ("refund_id", "num"), ("payment_id", "num"), ("line_no", "num"),
                ("amount", "num"), ("reason", "text"), ("requested_at", "datetext"), ("evidence", "bin")],
}


def clean(x: str) -> str:
    return (f"replace(replace(replace(replace(replace({x}, chr(0), ''), '\\', '\\\\'), "
            f"chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r')")


def field(col: str, kind: str) -> str:
    """The COPY field of one column, NULL as the two characters backslash-N."""
    expr = {
        "num": f"CAST({col} AS VARCHAR)",
        "text": clean(col),
        "raw": col,
        "datetext": f"CASE WHEN regexp_matches({col}, {ZERO_DATE_RE}) THEN '-INFINITY' ELSE {clean(col)} END",
        "ts": f"strftime({col}, '%Y-%m-%d %H:%M:%S.%f')",
        "bin": f"'\\\\x' || hex({col})",
        "bits": f"bin(('0x' || hex({col}))::UBIGINT)",
        "geom": f"'\\\\x' || substr(hex({col}), 9)",
    }[kind]
    return f"coalesce({expr}, '\\N')"


def line(table: str) -> str:
    """The COPY line of a row of a shop table (columns as in ``SHOP_COLUMNS``)."""
    return "concat_ws(chr(9), " + ", ".join(field(c, k) for c, k in SHOP_COLUMNS[table]) + ")"


def row_hash(line_expr: str) -> str:
    """First 15 hex digits of the line's MD5 as an integer."""
    return f"('0x' || substr(md5({line_expr}), 1, 15))::UBIGINT"


def valid_datetime(col: str) -> str:
    return f"(regexp_matches({col}, {DATETIME_RE}) AND try_cast({col} AS TIMESTAMP) IS NOT NULL)"


def valid_date(col: str) -> str:
    return f"(regexp_matches({col}, {DATE_RE}) AND try_cast({col} AS DATE) IS NOT NULL)"


def bad_date(col: str, date_only: bool = False) -> str:
    ok = valid_date(col) if date_only else valid_datetime(col)
    return f"({col} IS NOT NULL AND NOT regexp_matches({col}, {ZERO_DATE_RE}) AND NOT {ok})"


def too_long(col: str, n: int) -> str:
    return f"({col} IS NOT NULL AND length({col}) > {n})"


def not_in(col: str, labels: list[str]) -> str:
    quoted = ", ".join("'" + lab.replace("'", "''") + "'" for lab in labels)
    return f"({col} IS NOT NULL AND {col} NOT IN ({quoted}))"


# Row rules of the shop tables as the catalog declares them: (column, rule, condition).
SHOP_ROW_RULES = {
    "merchants": [
        *[(c, "not_null", f"{c} IS NULL") for c in
          ("merchant_id", "legal_name", "tier", "status", "created_at", "flags", "credit_limit")],
        ("tier", "enum", not_in("tier", ["basic", "plus", "enterprise"])),
        ("status", "enum", not_in("status", ["active", "suspended", "closed"])),
        ("legal_name", "type_fit", too_long("legal_name", 64)),
        ("country", "type_fit", too_long("country", 2)),
        ("created_at", "type_fit", bad_date("created_at")),
    ],
    "payments": [
        *[(c, "not_null", f"{c} IS NULL") for c in
          ("payment_id", "merchant_id", "amount", "currency", "status", "created_at", "risk_flags")],
        ("status", "enum", not_in("status", ["pending", "captured", "failed", "refunded"])),
        ("customer_ref", "type_fit", too_long("customer_ref", 40)),
        ("currency", "type_fit", too_long("currency", 3)),
        ("created_at", "type_fit", bad_date("created_at")),
        ("captured_on", "type_fit", bad_date("captured_on", date_only=True)),
    ],
    "payment_lines": [
        *[(c, "not_null", f"{c} IS NULL") for c in ("payment_id", "sku", "quantity", "unit_price", "tax_code")],
        ("tax_code", "enum", not_in("tax_code", ["std", "reduced", "zero", "exempt"])),
        ("sku", "type_fit", too_long("sku", 32)),
    ],
    "refunds": [
        *[(c, "not_null", f"{c} IS NULL") for c in ("refund_ref", "payment_id", "amount")],
        ("refund_ref", "type_fit", too_long("refund_ref", 36)),
        ("reason", "type_fit", too_long("reason", 120)),
        ("requested_at", "type_fit", bad_date("requested_at")),
    ],
}


# Rules whose breach no repair of a value mends.
LASTING_RULES = ("not_null", "enum")


def any_violation(table: str, rules: tuple[str, ...] = (*LASTING_RULES, "type_fit")) -> str:
    return "(" + " OR ".join(f"coalesce({cond}, false)" for _, rule, cond in SHOP_ROW_RULES[table] if rule in rules) + ")"


def reasons(table: str) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{rule}:{col}' END" for col, rule, cond in SHOP_ROW_RULES[table])
    return f"list_sort(list_distinct(list_filter([{items}], lambda x: x IS NOT NULL)))"


def conformed_payments() -> str:
    """payments as migrate_table types them (DuckDB)."""
    zero = ZERO_DATE_RE
    return (
        "payment_id, merchant_id, customer_ref, amount, currency, status, "
        f"CASE WHEN regexp_matches(created_at, {zero}) THEN TIMESTAMP '0001-01-01 00:00:00' "
        f"WHEN {valid_datetime('created_at')} THEN try_cast(created_at AS TIMESTAMP) END AS created_at, "
        "updated_at, "
        f"CASE WHEN regexp_matches(captured_on, {zero}) THEN DATE '0001-01-01' "
        f"WHEN {valid_date('captured_on')} THEN try_cast(captured_on AS DATE) END AS captured_on, "
        "fingerprint, bin(('0x' || hex(risk_flags))::UBIGINT) AS risk_flags, note, meta"
    )


def rows_differ(a: str, b: str, table: str) -> str:
    """True when two rows of ``table`` differ in any non-key column (NULL equals NULL)."""
    cols = [c for c, _ in SHOP_COLUMNS[table]][1:]
    return "(" + " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in cols) + ")"
