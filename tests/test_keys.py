"""Key operators against brute-force answers on small tables built here."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ferry.operators import keys as KY


def test_assign_identity_is_dense_and_ordered(spark):
    # Rows with and without ids, exact repeats and NULLs in the order columns.
    rows = [("b", 5, 1), ("a", None, 2), ("a", None, 2), (None, None, 3), ("c", 9, None), ("a", None, 1),
            ("z", None, None), ("b", 7, 4)] + [(f"k{i:03d}", None, i % 5) for i in range(60)]
    df = spark.createDataFrame(rows, "ref string, id bigint, n int").repartition(4)
    out = KY.assign_identity(df, "id", ["ref", "n"], partitions=5).collect()
    assert len(out) == len(rows)
    supplied = sorted(r.id for r in out if (r.ref, r.n) in {("b", 1), ("c", None), ("b", 4)})
    assert supplied == [5, 7, 9]
    pending = sorted([r for r in rows if r[1] is None],
                     key=lambda r: ((r[0] is not None, r[0] or ""), (r[2] is not None, r[2] or 0)))
    expected = Counter((r[0], r[2], 10 + i) for i, r in enumerate(pending))
    got = Counter((r.ref, r.n, r.id) for r in out if r.id >= 10)
    assert got == expected


def test_orphans_skip_keys_with_a_null_part(spark):
    parent = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "a int, b int")
    child = spark.createDataFrame([(1, 1), (1, 3), (None, 3), (1, None), (3, 1), (3, 1)], "a int, b int")
    got = sorted(tuple(r) for r in KY.orphans(child, ["a", "b"], parent, ["a", "b"]).collect())
    assert got == [(1, 3), (3, 1), (3, 1)]


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 1), (None, 1)], "a int, b int")
    got = [tuple(r) for r in KY.duplicate_keys(df, "k", ["a", "b"]).collect()]
    assert got == [("k", "1|1", 2)]
    assert KY.unique_violations(df, ["a", "b"], primary=True).first().violations == 3
    assert KY.unique_violations(df, ["a", "b"], primary=False).first().violations == 1


def test_cascade_over_a_chain_with_restrict(spark):
    tables = {
        "p": spark.createDataFrame([(1, "x"), (2, "y"), (3, "x")], "id int, s string"),
        "c": spark.createDataFrame([(10, 1), (11, 2), (12, None), (13, 9), (14, 1)], "id int, pid int"),
        "g": spark.createDataFrame([(100, 10), (101, 11), (102, 14)], "id int, cid int"),
    }
    keys = [KY.ForeignKey("c_p", "c", ("pid",), "p", ("id",), None, "CASCADE"),
            KY.ForeignKey("g_c", "g", ("cid",), "c", ("id",), None, "RESTRICT")]
    res = KY.cascade_delete(tables, {"p": F.col("s") == "x"}, keys)
    assert sorted(r.id for r in res.reached["c"].collect()) == [10, 14]
    assert sorted(r.id for r in res.blockers["g"].collect()) == [100, 102]
    assert sorted(r.id for r in res.survivors["c"].collect()) == [11, 12, 13]


def test_cascade_over_a_cycle(spark):
    tables = {
        "a": spark.createDataFrame([(1, None), (2, 20), (3, 30)], "id int, b_id int"),
        "b": spark.createDataFrame([(20, 2), (30, 1), (40, 3)], "id int, a_id int"),
    }
    keys = [KY.ForeignKey("a_b", "a", ("b_id",), "b", ("id",), None, "CASCADE"),
            KY.ForeignKey("b_a", "b", ("a_id",), "a", ("id",), None, "CASCADE")]
    res = KY.cascade_delete(tables, {"a": F.col("id") == 1}, keys)
    # a1 -> b30 -> a3 -> b40 -> (a3 again); a2/b20 survive.
    assert sorted(r.id for r in res.reached["a"].collect()) == [1, 3]
    assert sorted(r.id for r in res.reached["b"].collect()) == [30, 40]
    assert sorted(r.id for r in res.survivors["b"].collect()) == [20]


def test_remap_keeps_unmatched_rows(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (9, "d"), (1, "e")], "pid int, v string")
    mapping = spark.createDataFrame([(1, 100), (1, 100), (2, 200)], "old int, new int")
    got = sorted((r.v, r.pid) for r in KY.remap_keys(child, ["pid"], mapping, ["old"], ["new"]).collect())
    assert got == [("a", 100), ("b", 200), ("c", None), ("d", 9), ("e", 100)]


def test_high_water_of_an_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "id bigint")
    r = KY.high_water(df, "id").first()
    assert r.max_value is None and r.next_value == 1


def test_assign_identity_splits_a_huge_group_of_copies(spark):
    # One exact row repeated many times next to a few others.
    rows = [("hot", None, 1)] * 3000 + [("a", None, 2), ("z", None, 3), ("b", 4, 4)]
    df = spark.createDataFrame(rows, "ref string, id bigint, n int")
    out = KY.assign_identity(df, "id", ["ref", "n"], partitions=6)
    ids = sorted(r.id for r in out.filter("ref = 'hot'").collect())
    assert ids == list(range(6, 3006))
    assert {r.ref: r.id for r in out.filter("ref in ('a', 'z')").collect()} == {"a": 5, "z": 3006}
    pending = (df.filter("id is null").withColumn("_s", F.monotonically_increasing_id())
               .repartitionByRange(6, "ref", "n", "_s"))
    assert pending.rdd.glom().map(len).max() < 3000


def test_set_null_clears_every_key_that_matches(spark):
    tables = {
        "p": spark.createDataFrame([(1, "x"), (2, "y")], "id int, s string"),
        "q": spark.createDataFrame([(7, "x"), (8, "y")], "id int, s string"),
        "c": spark.createDataFrame([(10, 1, 7), (11, 1, 8), (12, 2, 7), (13, 2, 8), (14, None, 9)], "id int, pid int, qid int"),
    }
    keys = [KY.ForeignKey("c_p", "c", ("pid",), "p", ("id",), None, "SET NULL"),
            KY.ForeignKey("c_q", "c", ("qid",), "q", ("id",), None, "SET NULL")]
    res = KY.cascade_delete(tables, {"p": F.col("s") == "x", "q": F.col("s") == "x"}, keys)
    got = {r.id: (r.pid, r.qid) for r in res.survivors["c"].collect()}
    assert got == {10: (None, None), 11: (None, 8), 12: (2, None), 13: (2, 8), 14: (None, 9)}
    assert sorted(tuple(r) for r in res.nulled["c"].collect()) == [(10, 1, 7), (11, 1, 8), (12, 2, 7)]


def test_key_ranges_cut_at_equal_counts(spark):
    """Keys with gaps, in any order and over several partitions; an empty table has no range."""
    keys = spark.range(0, 700, 7).union(spark.range(-3, 0)).repartition(5)
    ranges = KY.key_ranges(keys, "id", 40).orderBy("range_no").collect()
    assert [tuple(r) for r in ranges] == [(0, -3, 252, 40), (1, 259, 532, 40), (2, 539, 693, 23)]
    assert KY.key_ranges(keys.limit(0), "id", 40).collect() == []


def test_case_variants(spark):
    """Letters are lower-cased one by one, also a sigma at a word's end; accents, other blanks and inner ones keep texts apart."""
    texts = ["ABC", "abc ", "abc", "Abc  ", "abc", "abc\t", " abc", "a bc", "ÉTÉ", "été", "ete", "ΟΔΟΣ", "οδοσ", "οδος", "", "  ", None, "x", "x"]
    df = spark.createDataFrame([(t, "same") for t in texts], "t string, other string").repartition(3)
    got = {tuple(r) for r in KY.case_variants(df, ["t", "other"]).collect()}
    assert got == {("t", "ABC", 4, 5), ("t", "ÉTÉ", 2, 2), ("t", "ΟΔΟΣ", 2, 2), ("t", "", 2, 2)}


def test_a_row_that_breaks_several_keys_counts_once(spark):
    child = spark.createDataFrame([(1, 1, 9), (2, 9, 9), (3, None, 1), (4, 9, None), (4, 9, None), (5, None, None), (6, 1, 1)], "id int, a int, b int")
    parents = spark.createDataFrame([(1,), (2,)], "a int")
    edges = [(["a"], parents), (["b"], parents.withColumnRenamed("a", "b")), (["a", "b"], spark.createDataFrame([(1, 9), (1, 1)], "a int, b int"))]
    assert KY.orphan_rows(child, edges).first().orphan_rows == 4
