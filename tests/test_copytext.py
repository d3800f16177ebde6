"""COPY text: reading inverts writing, and malformed lines are set aside."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ferry.sources import copytext as C
from ferry.spec import catalog_specs

SCHEMA = ("id bigint, name string, amount decimal(12,2), made string, flags binary, blob binary, "
          "updated timestamp_ntz")
DECLS = ["bigint(20)", "varchar(255)", "decimal(12,2)", "datetime", "bit(12)", "blob", "timestamp"]


def spec_for(spark):
    rows = [("s", "t", i + 1, name, d, "YES", None, "", "")
            for i, (name, d) in enumerate(zip(["id", "name", "amount", "made", "flags", "blob", "updated"], DECLS))]
    cat = spark.createDataFrame(rows, "table_schema string, table_name string, position int, column_name string, "
                                      "column_type string, is_nullable string, column_default string, "
                                      "extra string, comment string")
    return catalog_specs(cat, "s")["t"]


def write_read(spark, rows):
    spec = spec_for(spark)
    df = spark.createDataFrame(rows, SCHEMA)
    folder = os.path.join(tempfile.mkdtemp(prefix="copy-"), "out")
    C.write_copy_text(df, spec, folder)
    return spec, df, C.read_copy_text(spark, folder, spec, stored=df.schema)


text = st.text(alphabet=st.sampled_from(list("ab \\\t\n\rNx\u0000é\U0001F600")), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), text)), min_size=1, max_size=20))
def test_text_round_trips(spark, values):
    rows = [(i, v[0], None, None, None, None, None) for i, v in enumerate(values)]
    _, _, back = write_read(spark, rows)
    got = {r.id: r.name for r in back.collect()}
    for i, (v,) in enumerate(values):
        assert got[i] == (None if v is None else v.replace("\u0000", ""))


def test_edge_rows_round_trip(spark):
    rows = [
        (1, "\\N", 12.30, "0000-00-00 00:00:00", bytearray(b"\x0f\xff"), bytearray(b""), dt.datetime(2020, 1, 2, 3, 4, 5, 6)),
        (2, "", 0, "2020-00-15 10:00:00", bytearray(b"\x00\x00"), bytearray(b"\x00\x01"), None),
        (3, None, None, None, None, None, dt.datetime(1, 1, 1)),
        (4, "tab\there\\", -5.5, "2024-12-31 23:59:59", bytearray(b"\x08\x00"), bytearray(range(256)), None),
    ]
    from decimal import Decimal
    rows = [(r[0], r[1], None if r[2] is None else Decimal(str(r[2])).quantize(Decimal("0.01")), *r[3:]) for r in rows]
    _, df, back = write_read(spark, rows)
    src = sorted(df.collect())
    got = sorted(back.collect())
    assert len(got) == len(src)
    for a, b in zip(src, got):
        expected = list(a)
        if expected[3] == "0000-00-00 00:00:00":
            expected[3] = "0000-00-00 00:00:00"
        assert list(b) == expected


def test_lines_have_one_tab_per_separator(spark):
    spec = spec_for(spark)
    df = spark.createDataFrame([(1, "a\tb\nc\rd", None, None, None, None, None)], SCHEMA)
    line = C.copy_lines(df, spec).first().line
    assert line.count("\t") == len(spec.columns) - 1
    assert "\n" not in line and "\r" not in line


def test_bad_lines_are_set_aside(spark):
    spec = spec_for(spark)
    good = C.copy_lines(spark.createDataFrame([(1, "x", None, "2020-01-01 00:00:00", None, None, None)], SCHEMA),
                        spec).first().line
    fields = good.split("\t")
    # Corrupted lines made up for the test: a missing field, a non-number, an impossible month.
    lines = [good, "\t".join(fields[:-1]), "\t".join(fields[:2] + ["abc"] + fields[3:]),
             "\t".join(fields[:3] + ["-INFINITY"] + fields[4:]), "\t".join(fields[:3] + ["2020-13-01 00:00:00"] + fields[4:])]
    parsed = C.parse_copy_lines(spark.createDataFrame([(x,) for x in lines], "line string"), spec, keep_line=True)
    reasons = [r._reason for r in parsed.collect()]
    assert reasons[0] is None and reasons[3] is None
    assert reasons[1].startswith("field_count") and reasons[2] == "unreadable:amount"
    assert reasons[4] == "unreadable:made"
