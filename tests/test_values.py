"""Edge values of the value codecs: text escapes, NULL marks, dates, hex, bits, JSON, charsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ferry.functions import values as V


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


# Made-up text with every character COPY must escape, and text that looks like an escape.
EDGE_TEXT = [None, "", "\\N", "\\n", "trailing\\", "a\tb", "a\nb", "a\rb", "nul\u0000here", "emoji \U0001F600",
             "\\\\n", "\\\t", "mixed \\ \t \n \r \u0000 end"]


def test_clean_text_escapes_and_strips_nul(spark):
    rows = one_col(spark, EDGE_TEXT).select("v", V.clean_text(F.col("v")).alias("c")).collect()
    for r in rows:
        if r.v is None:
            assert r.c is None
            continue
        assert "\t" not in r.c and "\n" not in r.c and "\r" not in r.c and "\u0000" not in r.c
    got = {r.v: r.c for r in rows}
    assert got["\\N"] == "\\\\N"
    assert got["a\tb"] == "a\\tb"
    assert got[""] == ""


def test_unescape_inverts_clean_text(spark):
    rows = one_col(spark, EDGE_TEXT).select(
        "v", V.unescape_text(V.clean_text(F.col("v"))).alias("back")).collect()
    for r in rows:
        expected = None if r.v is None else r.v.replace("\u0000", "")
        assert r.back == expected


def test_mark_null_distinguishes_null_empty_and_marker_text(spark):
    rows = one_col(spark, [None, "", "\\N"]).select(V.mark_null(V.clean_text(F.col("v"))).alias("m")).collect()
    assert [r.m for r in rows] == ["\\N", "", "\\\\N"]


def test_zero_dates(spark):
    vals = ["0000-00-00", "0000-00-00 00:00:00", "0000-00-00 00:00:00.000000", "2020-00-15", "2020-01-00 10:00:00",
            "2020", "2020-02-30 00:00:00", "9999-12-31 23:59:59.999999", None, "0000-00-00\n"]
    rows = one_col(spark, vals).select(
        "v", V.normalize_zero_date(F.col("v")).alias("n"), V.timestamp_from_text(F.col("v")).alias("t"),
        V.date_from_text(F.col("v")).alias("d")).collect()
    got = {r.v: r for r in rows}
    assert got["0000-00-00\n"].n == "0000-00-00\n" and got["0000-00-00\n"].d is None
    for z in vals[:3]:
        assert got[z].n == "-INFINITY"
        assert got[z].t == dt.datetime(1, 1, 1)
    assert got["0000-00-00"].d == dt.date(1, 1, 1)
    for bad in ("2020-00-15", "2020-01-00 10:00:00", "2020", "2020-02-30 00:00:00"):
        assert got[bad].n == bad
        assert got[bad].t is None
    assert got["9999-12-31 23:59:59.999999"].t == dt.datetime(9999, 12, 31, 23, 59, 59, 999999)
    assert got[None].n is None and got[None].t is None


def test_hex_decoding_refuses_malformed_text(spark):
    vals = ["\\x", "\\x00", "\\xFF", "\\xff0a", "\\xABC", "\\xzz", "00FF", None]
    rows = one_col(spark, vals).select("v", V.decode_hex_text(F.col("v")).alias("b")).collect()
    got = {r.v: r.b for r in rows}
    assert got["\\x"] == bytearray(b"")
    assert got["\\x00"] == bytearray(b"\x00")
    assert got["\\xff0a"] == bytearray(b"\xff\x0a")
    assert got["\\xABC"] is None and got["\\xzz"] is None and got["00FF"] is None and got[None] is None


def test_binary_encoding_round_trips(spark):
    vals = [b"", b"\x00", b"\xff", bytes(range(256)), None]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in vals], "v binary")
    # The COPY field form has two backslashes; reading the field undoes one.
    text = V.unescape_text(V.encode_binary(F.col("v")))
    rows = df.select("v", V.decode_hex_text(text).alias("back"), V.encode_binary(F.col("v")).alias("e")).collect()
    for r in rows:
        assert r.back == r.v
    assert rows[0].e == "\\\\x"


def test_bits_render_without_leading_zeros(spark):
    vals = [b"\x00", b"\x05", b"\x00\x8a", b"\xff" * 8, b"\x80"]
    df = spark.createDataFrame([(bytearray(v),) for v in vals], "v binary")
    got = [r.b for r in df.select(V.render_bits(F.col("v")).alias("b")).collect()]
    assert got == ["0", "101", "10001010", "1" * 64, "10000000"]
    back = df.select(V.bits_to_bytes(V.render_bits(F.col("v")), 64).alias("b")).collect()
    assert back[3].b == bytearray(b"\xff" * 8)


def test_json_documents(spark):
    vals = ["{}", "[1, 2]", '{"a": 1}', "  {} ", "null", '"s"', "", "{", '{"a": 1', "a=b", "{} x", '{"a":1}}',
            "1 2", "{}, {}"]
    rows = one_col(spark, vals).select("v", V.is_json_document(F.col("v")).alias("ok")).collect()
    got = {r.v: r.ok for r in rows}
    assert all(got[v] for v in ["{}", "[1, 2]", '{"a": 1}', "  {} ", "null", '"s"'])
    assert not any(got[v] for v in ["", "{", '{"a": 1', "a=b", "{} x", '{"a":1}}', "1 2", "{}, {}"])


def test_transcode_flags_invalid_utf8(spark):
    vals = ["plain".encode(), "héllo".encode(), b"bad\xff", b""]
    df = spark.createDataFrame([(bytearray(v),) for v in vals], "v binary")
    rows = df.select(V.decode_text(F.col("v")).alias("t")).collect()
    assert [r.t for r in rows] == ["plain", "héllo", None, ""]


def test_json_documents_with_trailing_content_are_refused(spark):
    texts = ['{"a":1}', "[1,2]", "3", '{"a":1}]', "1],[2", '{"a":1}] garbage', '{"a":1}}', ""]
    rows = spark.createDataFrame([(t,) for t in texts], "c string").select(V.is_json_document(F.col("c")).alias("ok")).collect()
    assert [r["ok"] for r in rows] == [True, True, True, False, False, False, False, False]


def test_decode_text_in_single_byte_character_sets(spark):
    df = spark.createDataFrame([(bytearray(b"caf\xe9 \x80"),), (bytearray(b"plain"),), (bytearray(b"\x81"),), (bytearray(b""),), (None,)], "raw binary")
    got = df.select(V.decode_text(F.col("raw"), "windows-1252").alias("w"), V.decode_text(F.col("raw"), "US-ASCII").alias("a")).collect()
    assert [r.w for r in got] == ["café €", "plain", None, "", None]
    assert [r.a for r in got] == [None, "plain", None, "", None]
