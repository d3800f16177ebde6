"""Source/target comparison, merge, de-duplication and checksums on small tables built here."""

from __future__ import annotations

import tempfile

from ferry.operators import reconcile as RC
from ferry.plans.targets import TargetTable, ensure_namespace
from ferry.session import fresh_namespace

SCHEMA = "id int, v string, n int"


def frames(spark):
    source = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 3), (4, "d", 4)], SCHEMA)
    target = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", None), (3, "x", 3), (3, "c", 3),
                                    (5, "e", 5)], SCHEMA)
    return source, target


def test_copies_of_keys_that_the_source_lacks_are_removed_as_copies(spark):
    source, _ = frames(spark)
    target = spark.createDataFrame([(9, "z", 9)] * 3, SCHEMA)
    counts = RC.merge_plan(source, target, "id")[1].first()
    assert (counts.inserted, counts.updated, counts.removed_copies, counts.deleted) == (4, 0, 2, 3)


def test_a_null_counts_by_its_place(spark):
    schema = "id int, a string, b string"
    source = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, None, None)], schema)
    target = spark.createDataFrame([(1, "x", None), (2, None, ""), (3, None, None)], schema)
    assert [r.id for r in RC.differences(source, target, "id").orderBy("id").collect()] == [1, 2]


def test_differences(spark):
    source, target = frames(spark)
    got = sorted(tuple(r) for r in RC.differences(source, target, "id").collect())
    assert got == [(1, "repeated", 2), (3, "changed", 2), (4, "missing", 0), (5, "extra", 1)]


def test_reconcile_counts(spark):
    source, target = frames(spark)
    r = RC.reconcile(source, target, "id").first()
    assert (r.target_rows, r.missing_keys, r.changed_keys) == (6, 1, 1)
    # Surplus copies of keys 1 and 3, plus the one row of key 5 counted twice by definition.
    assert r.extra_rows == 1 + 1 + 0 + 1


def test_merge_makes_target_equal_source_and_second_run_changes_nothing(spark):
    source, target = frames(spark)
    ns = fresh_namespace("merge_test")
    folder = tempfile.mkdtemp(prefix="merge-")
    ensure_namespace(spark, ns, f"{folder}/ns")
    t = TargetTable(spark, f"{ns}.t", f"{folder}/t")
    t.create(target)
    rows, counts = RC.merge_plan(source, t.read(), "id")
    c = counts.first()
    assert (c.inserted, c.updated, c.removed_copies, c.deleted) == (1, 1, 2, 1)
    t.replace(rows)
    assert sorted(t.read().collect()) == sorted(source.collect())
    again = RC.merge_plan(source, t.read(), "id")[1].first()
    assert (again.inserted, again.updated, again.removed_copies, again.deleted) == (0, 0, 0, 0)


def test_dedupe_keeps_one_row_per_key(spark):
    _, target = frames(spark)
    got = RC.dedupe(target, "id").collect()
    assert sorted(r.id for r in got) == [1, 2, 3, 5]
    assert {r.id: r.v for r in got}[3] in ("c", "x")


def test_multiset_surplus_counts_repeats(spark):
    left = spark.createDataFrame([(b"a",), (b"a",), (b"b",), (b"c",)], "digest binary")
    right = spark.createDataFrame([(b"a",), (b"c",), (b"d",)], "digest binary")
    assert RC.multiset_surplus(left, right).first().surplus == 2


def test_latest_state_ignores_clock(spark):
    import datetime as dt
    m = spark.createDataFrame([("s", "t", 1, "done", dt.datetime(2025, 1, 2)), ("s", "t", 2, "failed", dt.datetime(2025, 1, 1))],
                              "table_schema string, table_name string, attempt int, status string, updated_at timestamp_ntz")
    r = RC.latest_state(m).first()
    assert (r.attempts, r.status) == (2, "failed")
    assert RC.latest_state(m.union(m.where("attempt = 1"))).first().attempts == 3
