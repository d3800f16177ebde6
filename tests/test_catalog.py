"""Catalog folds and graph walks against answers worked out by hand."""

from __future__ import annotations

from ferry.operators import catalog as K

TABLES = "table_schema string, table_name string, table_type string, data_length bigint, table_comment string"
USAGE = ("table_schema string, table_name string, constraint_name string, position int, column_name string, "
         "ref_schema string, ref_table string, ref_column string")


def test_load_order_levels_and_cycles(spark):
    tables = spark.createDataFrame([("s", t, "BASE TABLE", 1, "") for t in ["a", "b", "c", "x", "y", "z", "self"]]
                                   + [("s", "v", "VIEW", None, ""), ("o", "a", "BASE TABLE", 1, "")], TABLES)
    usage = spark.createDataFrame([
        ("s", "b", "b_a", 1, "a_id", "s", "a", "id"),        # b -> a
        ("s", "c", "c_b", 1, "b_id", "s", "b", "id"),        # c -> b
        ("s", "c", "c_a", 1, "a_id", "s", "a", "id"),        # c -> a
        ("s", "x", "x_y", 1, "y_id", "s", "y", "id"),        # x <-> y cycle
        ("s", "y", "y_x", 1, "x_id", "s", "x", "id"),
        ("s", "z", "z_x", 1, "x_id", "s", "x", "id"),        # z reaches the cycle
        ("s", "self", "self_self", 1, "p", "s", "self", "id"),
        ("s", "a", "a_gone", 1, "g", "s", "gone", "id"),     # parent absent: no edge
        ("s", "a", "a_other", 1, "o", "o", "a", "id"),       # other schema: no edge
    ], USAGE)
    got = {(r.table_schema, r.table_name): (r.level, r.in_cycle) for r in K.load_order(tables, usage).collect()}
    assert got[("s", "a")] == (0, False)
    assert got[("s", "b")] == (1, False)
    assert got[("s", "c")] == (2, False)
    assert got[("s", "x")] == (None, True) and got[("s", "y")] == (None, True)
    assert got[("s", "z")] == (None, False)
    assert got[("s", "self")] == (0, False)
    assert got[("o", "a")] == (0, False)
    assert ("s", "v") not in got


def test_load_order_of_a_long_chain_and_of_cycles_with_a_path_between(spark):
    chain = [f"t{i}" for i in range(7)]
    pairs = list(zip(chain[1:], chain, strict=False)) + [("a", "b"), ("b", "a"), ("m", "a"), ("c", "m"), ("c", "d"), ("d", "c"), ("leaf", "c")]
    names = sorted({n for pair in pairs for n in pair})
    tables = spark.createDataFrame([("s", n, "BASE TABLE", 1, "") for n in names], TABLES)
    usage = spark.createDataFrame([("s", c, f"{c}_{p}", 1, "x", "s", p, "id") for c, p in pairs], USAGE)
    got = {r.table_name: (r.level, r.in_cycle) for r in K.load_order(tables, usage).collect()}
    assert got == {n: (i, False) for i, n in enumerate(chain)} | {n: (None, n in "abcd") for n in ("a", "b", "c", "d", "m", "leaf")}


def test_group_index_ordinals_and_names(spark):
    idx = spark.createDataFrame([
        ("s", "t", "PRIMARY", 1, "id", 0, "BTREE"), ("s", "t", "b_idx", 2, "y", 1, "HASH"),
        ("s", "t", "b_idx", 1, "x", 1, "HASH"), ("s", "t", "A_idx", 1, "z", 0, "RTREE"),
        ("s", "t", "geo", 1, "g", 1, "SPATIAL"), ("s", "t", "ft", 1, "f", 1, "FULLTEXT"),
    ], "table_schema string, table_name string, index_name string, position int, column_name string, "
       "non_unique int, index_type string")
    got = {r.index_name: r for r in K.group_index_columns(idx).collect()}
    assert got["PRIMARY"].ordinal == 0 and got["PRIMARY"].target_name is None
    assert got["A_idx"].ordinal == 1 and got["A_idx"].method == "BTREE" and got["A_idx"].is_unique
    assert got["b_idx"].columns == ["x", "y"] and got["b_idx"].target_name == "s_t_x2_idx"
    assert got["geo"].method == "GIST" and got["ft"].method == "GIN"
    plan = {r.index_name: r.unknown_method for r in K.index_plan(idx).collect()}
    assert plan["A_idx"] and not plan["b_idx"]


def test_schema_drift_tie_goes_to_smallest(spark):
    cols = spark.createDataFrame([
        ("tenant_1", "t", 1, "id", "INT(11)", "NO", None, "", ""),
        ("tenant_2", "t", 1, "id", "bigint(20) ", "NO", None, "", ""),
        ("Tenant_3", "t", 1, "id", "int(11)", "NO", None, "", ""),
        ("tenant_4", "t", 1, "id", "bigint(20)", "NO", None, "", ""),
        ("shop", "t", 1, "id", "text", "NO", None, "", ""),
    ], "table_schema string, table_name string, position int, column_name string, column_type string, "
       "is_nullable string, column_default string, extra string, comment string")
    r = K.schema_drift(cols, ("tenant_", "Tenant_")).first()
    assert (r.schemas, r.declarations, r.most_common) == (4, 2, "bigint(20)")


def test_default_literals(spark):
    decls = [
        ("a", "int(11)", "0", "NO", True), ("b", "tinyint(4)", "40000", "NO", False),
        ("c", "int(10) unsigned", "4294967295", "NO", True), ("d", "bigint(20) unsigned", "18446744073709551615", "NO", True),
        ("e", "decimal(4,2)", "12.50", "NO", True), ("f", "decimal(4,2)", "123.5", "NO", False),
        ("g", "datetime", "CURRENT_TIMESTAMP", "NO", True), ("h", "varchar(8)", "CURRENT_TIMESTAMP", "NO", False),
        ("i", "datetime", "0000-00-00 00:00:00", "NO", True), ("j", "bit(3)", "b'101'", "NO", True),
        ("k", "bit(2)", "b'101'", "NO", False), ("l", "varbinary(4)", "0x00FF", "YES", True),
        ("m", "text", "NULL", "YES", True), ("n", "int(11)", "NULL", "NO", False),
        ("o", "enum('a','b')", "b", "NO", True), ("p", "enum('a','b')", "c", "NO", False),
        ("q", "char(2)", "abc", "NO", False), ("r", "date", "2020-02-30", "NO", False),
        ("s", "vector(3)", "0", "NO", None), ("u", "varchar(32)", "0000-00-00 00:00:00", "NO", True),
        ("v", "int(11)", "0000-00-00", "NO", False), ("t", "int(11)", None, "YES", None),
    ]
    rows = [("s", "t", i + 1, name, decl, nullable, default, "", "")
            for i, (name, decl, default, nullable, _) in enumerate(decls)]
    cols = spark.createDataFrame(rows, "table_schema string, table_name string, position int, column_name string, "
                                       "column_type string, is_nullable string, column_default string, "
                                       "extra string, comment string")
    got = {r.column_name: r for r in K.default_literals(cols).collect()}
    assert "t" not in got
    for name, _, _, _, expected in decls[:-1]:
        assert got[name].readable == expected, name
    assert got["g"].kind == "clock" and got["i"].kind == "zero_date" and got["j"].kind == "bit"
    assert got["l"].kind == "hex" and got["m"].kind == "null" and got["a"].kind == "literal"
