"""Value rendering jobs: how single columns of the shop look in COPY text and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions import values as V
from ferry.jobs import duck as D
from ferry.jobs.common import shop_specs, table
from ferry.sources.copytext import encode_columns as encode_table


def mark_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """payments.note as a COPY field: cleaned text, and ``\\N`` for NULL."""
    p = table(spark, folder, "payments")
    return p.select("payment_id", V.mark_null(V.clean_text(F.col("note"))).alias("note_text"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """payment_lines.description made safe for COPY (NUL removed, escapes written)."""
    pl = table(spark, folder, "payment_lines")
    return pl.select("payment_id", "line_no", V.clean_text(F.col("description")).alias("clean"))


def render_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """payment_lines numbers as text: integer digits, decimals at their scale, wide text unchanged."""
    pl = table(spark, folder, "payment_lines")
    return pl.select(
        "payment_id",
        V.render_number(F.col("quantity")).alias("quantity_text"),
        V.render_number(F.col("unit_price")).alias("unit_price_text"),
        F.col("fx_rate").alias("fx_rate_text"),
    )


def normalize_zero_dates(spark: SparkSession, folder: str) -> DataFrame:
    """payments dates: all-zero values to -INFINITY, plus created_at typed."""
    p = table(spark, folder, "payments")
    return p.select(
        "payment_id",
        V.normalize_zero_date(F.col("created_at")).alias("created_at"),
        V.normalize_zero_date(F.col("captured_on")).alias("captured_on"),
        V.timestamp_from_text(F.col("created_at")).alias("typed_created_at"),
    )


def encode_binary(spark: SparkSession, folder: str) -> DataFrame:
    """payments.fingerprint as a COPY bytea field."""
    p = table(spark, folder, "payments")
    return p.select("payment_id", V.encode_binary(F.col("fingerprint")).alias("hex_text"))


def render_bits(spark: SparkSession, folder: str) -> DataFrame:
    """Bit fields of merchants and payments as base-2 digits."""
    m = table(spark, folder, "merchants").select(
        F.lit("merchants").alias("source"), F.col("merchant_id").alias("id"),
        V.render_bits(F.col("flags")).alias("bits"))
    p = table(spark, folder, "payments").select(
        F.lit("payments").alias("source"), F.col("payment_id").alias("id"),
        V.render_bits(F.col("risk_flags")).alias("bits"))
    return m.unionByName(p)


def encode_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """merchants.hq_location as hex WKB without its SRID."""
    m = table(spark, folder, "merchants")
    return m.select("merchant_id", V.encode_geometry(F.col("hq_location")).alias("wkb_hex"))


def encode_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every payments column rendered as COPY text by its type class."""
    spec = shop_specs(spark, folder, ["payments"])["payments"]
    out = encode_table(table(spark, folder, "payments"), spec)
    return out.select("payment_id", "amount", "created_at", "updated_at", "fingerprint",
                      "risk_flags", "note")


def decode_binary(hex_text: DataFrame) -> DataFrame:
    """Prefixed hex text back to bytes; malformed hex gives NULL."""
    return hex_text.select("hex_text", V.decode_hex_text(F.col("hex_text")).alias("bytes"))


def transcode_text(raw: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Bytes in the source charset to text, with a validity flag.

    Input: ``payment_id`` and ``raw`` bytes. Rows whose bytes are not valid in
    the charset get NULL text and ``valid`` false.
    """
    text = V.decode_text(F.col("raw"), charset)
    return raw.select("payment_id", text.alias("text"), text.isNotNull().alias("valid"))


MARK_NULLS_SQL = r"""
SELECT payment_id,
       CASE WHEN note IS NULL THEN '\N'
            ELSE replace(replace(replace(replace(replace(note, chr(0), ''), '\', '\\'),
                 chr(9), '\t'), chr(10), '\n'), chr(13), '\r') END AS note_text
FROM payments
"""

CLEAN_TEXT_SQL = r"""
SELECT payment_id, line_no,
       replace(replace(replace(replace(replace(description, chr(0), ''), '\', '\\'),
               chr(9), '\t'), chr(10), '\n'), chr(13), '\r') AS clean
FROM payment_lines
"""

RENDER_NUMBERS_SQL = """
SELECT payment_id, CAST(quantity AS VARCHAR) AS quantity_text,
       CAST(unit_price AS VARCHAR) AS unit_price_text, fx_rate AS fx_rate_text
FROM payment_lines
"""

NORMALIZE_ZERO_DATES_SQL = r"""
SELECT payment_id,
       CASE WHEN regexp_matches(created_at, '^0000-00-00( 00:00:00(\.0+)?)?$') THEN '-INFINITY' ELSE created_at END AS created_at,
       CASE WHEN regexp_matches(captured_on, '^0000-00-00( 00:00:00(\.0+)?)?$') THEN '-INFINITY' ELSE captured_on END AS captured_on,
       CASE WHEN regexp_matches(created_at, '^0000-00-00( 00:00:00(\.0+)?)?$') THEN TIMESTAMP '0001-01-01 00:00:00'
            WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$')
            THEN try_cast(created_at AS TIMESTAMP) END AS typed_created_at
FROM payments
"""

ENCODE_BINARY_SQL = r"""
SELECT payment_id, CASE WHEN fingerprint IS NULL THEN NULL ELSE '\\x' || upper(hex(fingerprint)) END AS hex_text
FROM payments
"""

ENCODE_GEOMETRY_SQL = r"""
SELECT merchant_id,
       CASE WHEN hq_location IS NULL THEN NULL
            ELSE '\\x' || substr(upper(hex(hq_location)), 9) END AS wkb_hex
FROM merchants
"""

ENCODE_COLUMNS_SQL = ("SELECT " + ", ".join(f"{D.field(c, k)} AS {c}" for c, k in D.SHOP_COLUMNS["payments"]
                                            if c in ("payment_id", "amount", "created_at", "updated_at",
                                                     "fingerprint", "risk_flags", "note"))
                      + " FROM payments")

RENDER_BITS_SQL = """
SELECT 'merchants' AS source, merchant_id AS id, bin(('0x' || hex(flags))::UBIGINT) AS bits FROM merchants
UNION ALL
SELECT 'payments', payment_id, bin(('0x' || hex(risk_flags))::UBIGINT) FROM payments
"""
