"""Catalog jobs: the source database's own description, processed as DataFrames.

Catalog tables are keyed by ``table_schema``, so one job covers any number of
source schemas (a multi-tenant source has thousands). Nothing here collects the
catalog: grouping, ranking and graph walks are joins, aggregates and windows
partitioned by schema and table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions import types as ty
from ferry.functions import values as V
from ferry.session import shared_dir

SCHEMA, TABLE = "table_schema", "table_name"

# Index methods: access methods kept as they are, and the mapping of the others;
# anything else becomes BTREE.
INDEX_METHODS = {"BTREE": "BTREE", "HASH": "HASH", "SPATIAL": "GIST", "FULLTEXT": "GIN"}


def select_relations(tables: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Relations picked by name (empty include means all; exclude wins), tagged table or view."""
    picked = tables
    if include:
        picked = picked.filter(F.col(TABLE).isin(list(include)))
    if exclude:
        picked = picked.filter(~F.col(TABLE).isin(list(exclude)))
    kind = (F.when(F.col("table_type") == "BASE TABLE", F.lit("table"))
            .when(F.col("table_type") == "VIEW", F.lit("view")))
    return picked.select(SCHEMA, TABLE, kind.alias("kind")).dropDuplicates([SCHEMA, TABLE])


def _first_match(c: Column, rules: Sequence[tuple[str, str]]) -> Column:
    out = None
    for old, new in rules:
        out = F.when(c == F.lit(old), F.lit(new)) if out is None else out.when(c == F.lit(old), F.lit(new))
    return c if out is None else out.otherwise(c)


def renamed_table(c: Column, table_rules: Sequence[tuple[str, str]]) -> Column:
    """Table name after exact-match rules, first rule winning."""
    return _first_match(c, table_rules)


def renamed_column(table: Column, column: Column, column_rules: dict[str, Sequence[tuple[str, str]]]) -> Column:
    """Column name after rules keyed by the original table name."""
    out = None
    for tname, rules in column_rules.items():
        branch = _first_match(column, rules)
        out = F.when(table == F.lit(tname), branch) if out is None else out.when(table == F.lit(tname), branch)
    return column if out is None else out.otherwise(column)


def rename_catalog(columns: DataFrame, table_rules: Sequence[tuple[str, str]],
                   column_rules: dict[str, Sequence[tuple[str, str]]]) -> DataFrame:
    """Column catalog rows with target names beside the original ones."""
    return columns.select(
        renamed_table(F.col(TABLE), table_rules).alias(TABLE),
        "position",
        renamed_column(F.col(TABLE), F.col("column_name"), column_rules).alias("column_name"),
        F.col(TABLE).alias("original_table_name"),
        F.col("column_name").alias("original_column_name"),
    )


def map_catalog_types(columns: DataFrame) -> DataFrame:
    """Every catalog column with its base type, target type and whether the map knows it."""
    return ty.map_types(columns).select(SCHEMA, TABLE, "position", "base_type", "target_type", "known")


def unknown_types(columns: DataFrame) -> DataFrame:
    """Base types the map does not know, with how many columns and schemas use them."""
    return (ty.map_types(columns).filter(~F.col("known")).groupBy("base_type")
            .agg(F.count(F.lit(1)).alias("columns"), F.countDistinct(SCHEMA).alias("schemas")))


def discover_foreign_keys(columns: DataFrame, key_usage: DataFrame, key_rules: DataFrame) -> DataFrame:
    """One row per foreign-key column that exists in the column catalog, same schema only."""
    present = columns.select(SCHEMA, TABLE, "column_name").distinct()
    rules = key_rules.select(SCHEMA, TABLE, "constraint_name", "update_rule", "delete_rule") \
        .dropDuplicates([SCHEMA, TABLE, "constraint_name"])
    return (key_usage.filter(F.col("ref_schema") == F.col(SCHEMA))
            .join(present, [SCHEMA, TABLE, "column_name"], "left_semi")
            .join(rules, [SCHEMA, TABLE, "constraint_name"], "left")
            .select(SCHEMA, TABLE, "constraint_name", "position", "column_name", "ref_table",
                    "ref_column", "update_rule", "delete_rule"))


def fold_foreign_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-column key rows folded into one row per constraint, columns aligned by position.

    A constraint has a few columns, so the ordered ``collect_list`` per group is
    small whatever the size of the catalog.
    """
    pairs = F.sort_array(F.collect_list(F.struct("position", "column_name", "ref_column")))
    extra = [F.first(c, ignorenulls=True).alias(c) for c in ("ref_schema", "ref_table", "update_rule",
                                                             "delete_rule") if c in rows.columns]
    return (rows.groupBy(*keys).agg(pairs.alias("_pairs"), *extra)
            .withColumns({"columns": F.col("_pairs.column_name"), "ref_columns": F.col("_pairs.ref_column")})
            .drop("_pairs"))


def group_foreign_keys(key_usage: DataFrame, key_rules: DataFrame) -> DataFrame:
    """One row per constraint with aligned child and parent column lists and its rules."""
    rules = key_rules.select(SCHEMA, TABLE, "constraint_name", "update_rule", "delete_rule") \
        .dropDuplicates([SCHEMA, TABLE, "constraint_name"])
    rows = key_usage.dropDuplicates([SCHEMA, TABLE, "constraint_name", "position"])
    folded = fold_foreign_keys(rows.drop("update_rule", "delete_rule"), [SCHEMA, TABLE, "constraint_name"])
    return folded.join(rules, [SCHEMA, TABLE, "constraint_name"], "left").select(
        SCHEMA, TABLE, "constraint_name", "columns", "ref_schema", "ref_table", "ref_columns",
        "update_rule", "delete_rule")


def index_method(index_type: Column) -> Column:
    out = None
    for src, dst in INDEX_METHODS.items():
        out = F.when(index_type == src, F.lit(dst)) if out is None else out.when(index_type == src, F.lit(dst))
    return out.otherwise(F.lit("BTREE"))


def group_index_columns(indexes: DataFrame) -> DataFrame:
    """One row per index: unique flag, ordered columns, target method, ordinal and target name.

    The ordinal ranks the indexes of a table (PRIMARY first, then by name in
    byte order) with a window partitioned by table, so each window holds only
    one table's indexes.
    """
    rows = indexes.dropDuplicates([SCHEMA, TABLE, "index_name", "position"])
    folded = rows.groupBy(SCHEMA, TABLE, "index_name").agg(
        (F.min("non_unique") == 0).alias("is_unique"),
        F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_cols"),
        F.first("index_type").alias("index_type"),
    )
    is_primary = F.col("index_name") == "PRIMARY"
    w = Window.partitionBy(SCHEMA, TABLE).orderBy(is_primary.desc(), F.col("index_name"))
    out = folded.withColumns({
        "columns": F.col("_cols.column_name"),
        "method": index_method(F.col("index_type")),
        "ordinal": (F.row_number().over(w) - 1).cast("int"),
    })
    name = F.concat(F.col(SCHEMA), F.lit("_"), F.col(TABLE), F.lit("_"), F.col("columns")[0],
                    F.col("ordinal").cast("string"), F.lit("_idx"))
    return out.withColumn("target_name", F.when(~is_primary, name)).select(
        SCHEMA, TABLE, "index_name", "is_unique", "columns", "method", "ordinal", "target_name",
        "index_type")


def index_plan(indexes: DataFrame) -> DataFrame:
    """Every index with its target method, flagging index types outside the known four."""
    g = group_index_columns(indexes)
    return g.select(SCHEMA, TABLE, "index_name", "method",
                    (~F.col("index_type").isin(list(INDEX_METHODS))).alias("unknown_method"))


def schema_drift(columns: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Columns of same-named tables whose declarations differ across the chosen schemas.

    Declarations compare lower-cased and trimmed. ``most_common`` is the one held
    by most schemas, ties going to the smallest in byte order.
    """
    chosen = reduce_or([F.col(SCHEMA).startswith(p) for p in prefixes])
    decl = columns.filter(chosen).select(SCHEMA, TABLE, "column_name",
                                         F.lower(F.trim(F.col("column_type"))).alias("decl"))
    per_decl = decl.groupBy(TABLE, "column_name", "decl").agg(F.countDistinct(SCHEMA).alias("n"))
    per_col = decl.groupBy(TABLE, "column_name").agg(
        F.countDistinct(SCHEMA).alias("schemas"), F.countDistinct("decl").alias("declarations"))
    best = per_decl.groupBy(TABLE, "column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("decl"))).alias("_best"))
    return (per_col.filter((F.col("schemas") >= 2) & (F.col("declarations") > 1))
            .join(best, [TABLE, "column_name"])
            .select(TABLE, "column_name", "schemas", "declarations",
                    F.col("_best.decl").alias("most_common")))


def reduce_or(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def key_edges(tables: DataFrame, key_usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Base tables, and child-to-parent edges between base tables of one schema (no self-edges)."""
    base = tables.filter(F.col("table_type") == "BASE TABLE").select(SCHEMA, TABLE).distinct()
    parents = base.select(F.col(SCHEMA).alias("ref_schema"), F.col(TABLE).alias("ref_table"))
    edges = (key_usage.filter((F.col("ref_schema") == F.col(SCHEMA)) & (F.col("ref_table") != F.col(TABLE)))
             .join(base, [SCHEMA, TABLE], "left_semi")
             .join(parents, ["ref_schema", "ref_table"], "left_semi")
             .select(SCHEMA, F.col(TABLE).alias("child"), F.col("ref_table").alias("parent")).distinct())
    return base, edges


def load_order(tables: DataFrame, key_usage: DataFrame) -> DataFrame:
    """Parent-first load level of every base table, and whether it lies on a key cycle.

    ``level`` is assigned in rounds: a table gets 1 + its highest parent level once
    all its parents have one. Tables on a cycle, or reaching one, keep a NULL level.
    Of these, tables that no other one refers to are taken off in rounds; only what
    is left, the cycles and the paths between them, is searched for ``in_cycle``.
    Rounds are bounded by the longest key path of any schema, each is checkpointed,
    and every round runs on all schemas at once.
    """
    shared_dir(tables.sparkSession)
    base, edges = key_edges(tables, key_usage)
    edges = edges.checkpoint()
    nparents = edges.groupBy(SCHEMA, F.col("child").alias(TABLE)).agg(F.count(F.lit(1)).alias("_np"))
    levels = (base.join(nparents, [SCHEMA, TABLE], "left_anti")
              .withColumn("level", F.lit(0))).checkpoint()
    known = levels.count()
    while True:
        lv = levels.select(SCHEMA, F.col(TABLE).alias("parent"), F.col("level").alias("_pl"))
        ready = (edges.join(lv, [SCHEMA, "parent"], "left")
                 .groupBy(SCHEMA, F.col("child").alias(TABLE))
                 .agg(F.count(F.lit(1)).alias("_np"), F.count("_pl").alias("_nl"), F.max("_pl").alias("_ml"))
                 .filter(F.col("_np") == F.col("_nl"))
                 .select(SCHEMA, TABLE, (F.col("_ml") + 1).alias("level")))
        grown = levels.unionByName(ready.join(levels, [SCHEMA, TABLE], "left_anti")).checkpoint()
        n = grown.count()
        levels = grown
        if n == known:
            break
        known = n
    cyclic = _on_cycles(edges.join(levels.withColumnRenamed(TABLE, "parent"), [SCHEMA, "parent"], "left_anti"))
    return (base.join(levels, [SCHEMA, TABLE], "left")
            .join(cyclic.withColumn("in_cycle", F.lit(True)), [SCHEMA, TABLE], "left")
            .select(SCHEMA, TABLE, F.col("level").cast("int").alias("level"),
                    F.coalesce(F.col("in_cycle"), F.lit(False)).alias("in_cycle")))


def _on_cycles(edges: DataFrame) -> DataFrame:
    """Tables that reach themselves along edges from child to parent."""
    edges = edges.checkpoint()
    size = edges.count()
    while size:
        referred = edges.select(SCHEMA, F.col("parent").alias("child")).distinct()
        edges = edges.join(referred, [SCHEMA, "child"], "left_semi").checkpoint()
        left = edges.count()
        if left == size:
            break
        size = left
    # (schema, a, b): a reaches b.
    reach = edges.select(SCHEMA, F.col("child").alias("a"), F.col("parent").alias("b"))
    while size:
        step = (reach.join(edges.withColumnRenamed("child", "b"), [SCHEMA, "b"])
                .select(SCHEMA, "a", F.col("parent").alias("b")))
        reach = reach.unionByName(step).distinct().checkpoint()
        grown = reach.count()
        if grown == size:
            break
        size = grown
    return reach.filter(F.col("a") == F.col("b")).select(SCHEMA, F.col("a").alias(TABLE)).distinct()


def migration_plan(tables: DataFrame, columns: DataFrame, key_usage: DataFrame) -> DataFrame:
    """Per schema: base tables, their columns, unknown types, cyclic tables and the deepest level."""
    schemas = tables.select(SCHEMA).distinct()
    base = tables.filter(F.col("table_type") == "BASE TABLE").select(SCHEMA, TABLE).distinct()
    cols = ty.map_types(columns.join(base, [SCHEMA, TABLE], "left_semi")
                        .dropDuplicates([SCHEMA, TABLE, "position"]))
    col_stats = cols.groupBy(SCHEMA).agg(F.count(F.lit(1)).alias("columns"),
                                         F.count_if(~F.col("known")).alias("unknown_types"))
    order = load_order(tables, key_usage)
    order_stats = order.groupBy(SCHEMA).agg(
        F.count(F.lit(1)).alias("tables"), F.count_if(F.col("in_cycle")).alias("cyclic_tables"),
        F.max("level").alias("max_level"))
    out = (schemas.join(order_stats, SCHEMA, "left").join(col_stats, SCHEMA, "left")
           .select(SCHEMA,
                   F.coalesce("tables", F.lit(0)).cast("bigint").alias("tables"),
                   F.coalesce("columns", F.lit(0)).cast("bigint").alias("columns"),
                   F.coalesce("unknown_types", F.lit(0)).cast("bigint").alias("unknown_types"),
                   F.coalesce("cyclic_tables", F.lit(0)).cast("bigint").alias("cyclic_tables"),
                   F.col("max_level").cast("int").alias("max_level")))
    return out.withColumn("ready", (F.col("unknown_types") == 0) & (F.col("cyclic_tables") == 0))


# Integer target ranges, by target type name (bigint unsigned widens to 20 digits).
INTEGER_RANGES = {"smallint": (-32768, 32767), "int": (-2147483648, 2147483647),
                  "bigint": (-9223372036854775808, 9223372036854775807)}
UNSIGNED_BIGINT_MAX = 18446744073709551615

CLOCK_DEFAULT = r"^(CURRENT_TIMESTAMP|NOW|LOCALTIMESTAMP|UTC_TIMESTAMP|CURRENT_DATE|CURDATE)(\(\d*\))?$"
BIT_DEFAULT = r"^[bB]'[01]+'$"
HEX_DEFAULT = r"^0[xX][0-9A-Fa-f]+$"


def _dec(v: int) -> Column:
    return F.lit(str(v)).cast("decimal(38,0)")


def _integer_fits(text: Column, target: Column, base: Column, widened: Column) -> Column:
    value = text.try_cast("decimal(38,0)")
    unsigned_big = (base == "bigint") & widened
    fits = F.lit(False)
    for name, (lo, hi) in INTEGER_RANGES.items():
        fits = fits | ((target == name) & ~unsigned_big & value.between(_dec(lo), _dec(hi)))
    fits = fits | (unsigned_big & value.between(_dec(0), _dec(UNSIGNED_BIGINT_MAX)))
    return text.rlike(r"^-?\d+$") & fits


def default_literals(columns: DataFrame) -> DataFrame:
    """Every declared column default, what kind of literal it is, and whether it reads into the column.

    Kinds: ``null``, ``clock`` (CURRENT_TIMESTAMP and friends), ``bit`` (b'101'),
    ``hex`` (0x00FF), ``zero_date`` and ``literal``. ``readable`` is NULL for a
    column whose type the map does not know.
    """
    rows = ty.map_types(columns.filter(F.col("column_default").isNotNull())).withColumns({
        "_d": F.trim(F.col("column_default")),
        "_widened": ty.is_widened(F.col("column_type")),
        "_width": ty.width_part(F.col("column_type")),
    })
    d, base, target = F.col("_d"), F.col("base_type"), F.col("target_type")
    n = F.regexp_extract(F.col("_width"), r"^\((\d+)", 1).try_cast("int")
    scale = F.coalesce(F.regexp_extract(F.col("_width"), r"^\(\d+,\s*(\d+)", 1).try_cast("int"), F.lit(0))
    kind = (F.when(F.upper(d) == "NULL", F.lit("null"))
            .when(F.upper(d).rlike(CLOCK_DEFAULT), F.lit("clock"))
            .when(d.rlike(BIT_DEFAULT), F.lit("bit"))
            .when(d.rlike(HEX_DEFAULT), F.lit("hex"))
            .when(V.is_all_zero_date(d), F.lit("zero_date"))
            .otherwise(F.lit("literal")))
    integer = base.isin(*ty.INTEGER_TYPES)
    dates = base.isin("date", "datetime", "timestamp")
    bits = F.regexp_extract(d, r"'([01]+)'", 1)
    int_part = F.regexp_extract(d, r"^-?(\d*)", 1)
    literal_ok = (
        F.when(integer, _integer_fits(d, target, base, F.col("_widened")))
        .when(base.isin(*ty.DECIMAL_TYPES),
              d.rlike(r"^-?\d+(\.\d+)?$") & (F.length(F.ltrim(int_part, F.lit("0")))
                                             <= F.coalesce(n, F.lit(10)) - scale))
        .when(base.isin(*ty.FLOAT_TYPES), d.try_cast("double").isNotNull())
        .when(base == "date", V.valid_date_text(d))
        .when(base.isin("datetime", "timestamp"), V.valid_datetime_text(d))
        .when(base.isin("enum", "set"), F.array_contains(ty.enum_labels(F.col("column_type")), d))
        .when(base.isin(*ty.LENGTH_TYPES), F.char_length(d) <= F.greatest(F.coalesce(n, F.lit(1)), F.lit(1)))
        .when(base == "json", V.is_json_document(d))
        .when(base == "bit", F.lit(False))
        .otherwise(F.lit(True))
    )
    readable = (
        F.when(~F.col("known"), F.lit(None).cast("boolean"))
        .when(kind == "null", F.col("is_nullable") != "NO")
        .when(kind == "clock", dates)
        .when(kind == "zero_date", dates | (~integer & literal_ok))
        .when(kind == "bit", (base == "bit") & (F.length(bits) <= F.coalesce(n, F.lit(1))) | integer)
        .when(kind == "hex", base.isin(*ty.BINARY_TYPES) | (base == "bit") | integer)
        .otherwise(literal_ok)
    )
    return rows.select("table_schema", "table_name", "column_name", "column_default", "base_type",
                       kind.alias("kind"), readable.alias("readable"))
