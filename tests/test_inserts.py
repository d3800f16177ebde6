"""Inserts into migrated tables: defaults and numbering come from the table itself."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ferry.jobs import loads as L
from ferry.plans import inserts as I
from ferry.plans import migrate as M
from ferry.spec import specs_by_table

# Declarations and defaults made up for the test; the last default does not fit its type.
COLUMNS = [
    ("id", "bigint", "NO", None, "auto_increment"), ("name", "varchar(3)", "NO", "it's \\", ""), ("amount", "decimal(5,2)", "YES", "1.5", ""),
    ("flags", "bit(4)", "YES", "b'0101'", ""), ("raw", "varbinary(4)", "YES", "0x00FF", ""), ("day", "date", "YES", "0000-00-00", ""),
    ("at", "datetime", "YES", "CURRENT_TIMESTAMP", ""), ("none", "int", "YES", "NULL", ""), ("odd", "int", "YES", "n/a", ""),
]


def new_table(spark):
    rows = [("s", "t", i, name, kind, nullable, default, extra, "") for i, (name, kind, nullable, default, extra) in enumerate(COLUMNS, 1)]
    spec = specs_by_table(spark.createDataFrame(rows, "table_schema string, table_name string, position int, column_name string, column_type string, "
                                                      "is_nullable string, column_default string, extra string, comment string"))["s", "t"]
    target = L.fresh_target(spark, "inserts")
    source = spark.createDataFrame([(7, "ok"), (90, "too long"), (8, "x")], "id long, name string").selectExpr(
        "id", "name", "CAST(NULL AS DECIMAL(5,2)) AS amount", "CAST(NULL AS BINARY) AS flags", "CAST(NULL AS BINARY) AS raw", "CAST(NULL AS STRING) AS day",
        "CAST(NULL AS STRING) AS at", "CAST(NULL AS INT) AS none", "CAST(NULL AS INT) AS odd")
    assert M.migrate_table(source, spec, target).first().rejected_rows == 1
    return target.table("t")


def test_inserts_take_defaults_and_continue_the_numbering(spark):
    table = new_table(spark)
    before = table.read().orderBy("id").collect()
    ids = []
    for rows in (3, 2):
        added = I.insert_rows(table, spark.range(rows).selectExpr("CAST(id AS INT) AS none").repartition(2)).collect()
        assert sorted(r.none for r in added) == list(range(rows))
        for r in added:
            assert (r.name, r.amount, r.flags, r.raw, r.day, r.odd) == ("it's \\", Decimal("1.50"), "101", b"\0\xff", dt.date(1, 1, 1), None)
            assert r["at"] is not None
        ids += [r.id for r in added]
    assert sorted(ids) == [91, 92, 93, 94, 95]  # above the quarantined row's id
    assert table.read().where("id < 90").orderBy("id").collect() == before


def test_supplied_ids_move_the_numbering_on(spark):
    table = new_table(spark)
    I.insert_rows(table, spark.createDataFrame([(200,)], "id long"))
    assert I.reserve_ids(table, "id", 5) == 201 and I.reserve_ids(table, "id", 1) == 206
    assert [r.id for r in I.insert_rows(table, spark.createDataFrame([("a",)], "name string")).collect()] == [207]


def test_a_rewritten_table_keeps_defaults_and_numbering(spark):
    table = new_table(spark)
    table.replace(table.read().where("id = 7"))
    assert [(r.id, r.flags) for r in I.insert_rows(table, spark.createDataFrame([("a",)], "name string")).collect()] == [(91, "101")]
