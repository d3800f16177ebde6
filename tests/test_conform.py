"""Conforming values to target types, declared defaults and renames."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ferry.functions import values as V
from ferry.operators import conform as CF
from ferry.spec import catalog_specs

CATALOG = ("table_schema string, table_name string, position int, column_name string, column_type string, "
           "is_nullable string, column_default string, extra string, comment string")


def spec_of(spark, cols):
    rows = [("s", "t", i + 1, name, decl, "YES", default, "", "") for i, (name, decl, default) in enumerate(cols)]
    return catalog_specs(spark.createDataFrame(rows, CATALOG), "s")["t"]


def test_number_limits(spark):
    spec = spec_of(spark, [("u64", "bigint(20) unsigned", None), ("u32", "int(10) unsigned", None),
                           ("i8", "tinyint(4)", None), ("d", "decimal(10,8)", None), ("f", "double", None)])
    df = spark.createDataFrame([("18446744073709551615", 4294967295, 127, Decimal("0.00000001"), 1e21),
                                ("0", 0, -128, Decimal("-0.5"), 1e7)],
                               "u64 string, u32 bigint, i8 int, d decimal(10,8), f double")
    out = CF.conform_types(df, spec).collect()
    assert out[0].u64 == Decimal("18446744073709551615") and out[0].u32 == 4294967295 and out[0].i8 == 127
    assert out[0].d == Decimal("0.00000001") and out[0].f == 1e21
    assert out[1].i8 == -128


def test_dates_conform_and_zero_dates_land_on_year_one(spark):
    spec = spec_of(spark, [("d", "date", None), ("ts", "datetime(6)", None)])
    df = spark.createDataFrame([("0000-00-00", "0000-00-00 00:00:00.000000"), ("2020-00-15", "2020-01-01 00:00:00.5"),
                                ("9999-12-31", None)], "d string, ts string")
    out = CF.conform_types(df, spec).collect()
    assert out[0].d == dt.date(1, 1, 1) and out[0].ts == dt.datetime(1, 1, 1)
    assert out[1].d is None and out[1].ts == dt.datetime(2020, 1, 1, 0, 0, 0, 500000)
    assert out[2].d == dt.date(9999, 12, 31) and out[2].ts is None


def test_declared_defaults(spark):
    cols = [("id", "int(11)", None), ("n", "int(11)", "0"), ("bits", "bit(3)", "b'101'"), ("flag", "bit(1)", "b'0'"),
            ("raw", "varbinary(4)", "0x00FF"), ("made", "datetime", "CURRENT_TIMESTAMP"),
            ("zero", "datetime", "0000-00-00 00:00:00"), ("label", "varchar(8)", "n/a"), ("gone", "text", "NULL"),
            ("price", "decimal(6,2)", "1.50")]
    spec = spec_of(spark, cols)
    # An explicit NULL in a supplied column stays NULL.
    supplied = spark.createDataFrame([(1, None), (2, 7)], "id int, n int")
    out = CF.apply_defaults(supplied, spec, [c for c, _, _ in cols if c not in ("id", "n")]).orderBy("id").collect()
    r = out[0]
    assert r.n is None and out[1].n == 7
    assert (r.bits, r.flag, r.raw, r.label, r.gone) == ("101", "0", bytearray(b"\x00\xff"), "n/a", None)
    assert r.zero == dt.datetime(1, 1, 1) and r.price == Decimal("1.50")
    assert abs((r.made - dt.datetime.now()).total_seconds()) < 24 * 3600


def test_rename_swaps_two_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = CF.rename_columns(df, "t", {"t": [("a", "b"), ("b", "a"), ("a", "z")]})
    assert out.columns == ["b", "a", "c"]
    assert out.first().asDict() == {"b": 1, "a": 2, "c": 3}
    assert CF.rename_columns(df, "other", {"t": [("a", "b")]}).columns == ["a", "b", "c"]
    assert CF.rename_table("t", [("t", "t2"), ("t", "t3")]) == "t2"


def test_non_utf8_source_charset(spark):
    df = spark.createDataFrame([(bytearray("café".encode("latin-1")),)], "v binary")
    assert df.select(V.decode_text(F.col("v"), "ISO-8859-1").alias("t")).first().t == "café"
