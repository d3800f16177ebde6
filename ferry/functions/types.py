"""Source-to-target type mapping, as column expressions over catalog rows.

A declaration such as ``int(10) unsigned zerofill`` is reduced to its base type
(first blank-separated token, lower-cased, cut at the parenthesis), looked up in
a small fixed map, widened one step when it carries ``unsigned`` or ``zerofill``,
and given back its parenthesis where the target keeps a width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The type map: source base type, target type, target when unsigned or zerofill,
# and whether the target keeps the declaration's parenthesis.
TYPE_MAP: tuple[tuple[str, str, str, bool], ...] = (
    ("json", "json", "json", True),
    ("bit", "bit varying", "bit varying", True),
    ("year", "smallint", "int", False),
    ("tinyint", "smallint", "int", False),
    ("smallint", "smallint", "int", False),
    ("mediumint", "int", "bigint", False),
    ("int", "int", "bigint", False),
    ("bigint", "bigint", "bigint", False),
    ("float", "real", "double precision", False),
    ("double", "double precision", "double precision", False),
    ("numeric", "numeric", "numeric", True),
    ("decimal", "decimal", "decimal", True),
    ("char", "character", "character", True),
    ("varchar", "character varying", "character varying", True),
    ("date", "date", "date", True),
    ("time", "time", "time", True),
    ("datetime", "timestamp", "timestamp", True),
    ("timestamp", "timestamp", "timestamp", True),
    ("geometry", "geometry", "geometry", True),
    ("point", "geometry", "geometry", True),
    ("linestring", "geometry", "geometry", True),
    ("polygon", "geometry", "geometry", True),
    ("enum", "character varying(255)", "character varying(255)", False),
    ("set", "character varying(255)", "character varying(255)", False),
    ("tinytext", "text", "text", True),
    ("mediumtext", "text", "text", True),
    ("longtext", "text", "text", True),
    ("text", "text", "text", True),
    ("binary", "bytea", "bytea", False),
    ("varbinary", "bytea", "bytea", False),
    ("tinyblob", "bytea", "bytea", True),
    ("mediumblob", "bytea", "bytea", True),
    ("longblob", "bytea", "bytea", True),
    ("blob", "bytea", "bytea", True),
)

# Base types grouped by how their values are handled.
INTEGER_TYPES = ("year", "tinyint", "smallint", "mediumint", "int", "bigint")
FLOAT_TYPES = ("float", "double")
DECIMAL_TYPES = ("numeric", "decimal")
LENGTH_TYPES = ("char", "varchar")
BINARY_TYPES = ("binary", "varbinary", "tinyblob", "mediumblob", "longblob", "blob")
GEOMETRY_TYPES = (
    "geometry", "point", "linestring", "polygon",
    "multipoint", "multilinestring", "multipolygon", "geometrycollection",
)

# Widest decimal Spark holds; wider declarations stay text.
MAX_DECIMAL_PRECISION = 38

TYPE_MAP_SCHEMA = "map_base string, map_target string, map_widened string, map_keeps_width boolean"


def type_map_frame(spark: SparkSession, overrides: dict[str, tuple[str, str, bool]] | None = None) -> DataFrame:
    """The type map as a DataFrame; ``overrides`` replaces or adds entries by base type."""
    entries = {base: (target, wide, keeps) for base, target, wide, keeps in TYPE_MAP}
    entries.update(overrides or {})
    rows = [(base, t, w, k) for base, (t, w, k) in entries.items()]
    return spark.createDataFrame(rows, TYPE_MAP_SCHEMA)


def declaration(column_type: Column) -> Column:
    """The declaration, trimmed and lower-cased."""
    return F.lower(F.trim(column_type))


def base_type(column_type: Column) -> Column:
    """First blank-separated token, lower-cased, cut at '('."""
    return F.regexp_extract(declaration(column_type), r"^([^\s(]*)", 1)


def width_part(column_type: Column) -> Column:
    """The parenthesis of the first token, e.g. '(12,2)', or ''."""
    first = F.regexp_extract(declaration(column_type), r"^(\S*)", 1)
    return F.regexp_extract(first, r"(\(.*)$", 1)


def is_widened(column_type: Column) -> Column:
    decl = declaration(column_type)
    return decl.contains("unsigned") | decl.contains("zerofill")


def map_types(columns: DataFrame, type_map: DataFrame | None = None) -> DataFrame:
    """Add ``base_type``, ``target_type`` and ``known`` to catalog column rows.

    The map holds a few dozen entries, so it is broadcast; the catalog side is
    never shuffled.
    """
    spark = columns.sparkSession
    tmap = type_map if type_map is not None else type_map_frame(spark)
    with_base = columns.withColumns(
        {
            "base_type": base_type(F.col("column_type")),
            "_width": width_part(F.col("column_type")),
            "_widened": is_widened(F.col("column_type")),
        }
    )
    joined = with_base.join(F.broadcast(tmap), F.col("base_type") == F.col("map_base"), "left")
    mapped = F.when(F.col("_widened"), F.col("map_widened")).otherwise(F.col("map_target"))
    target = F.concat(mapped, F.when(F.col("map_keeps_width"), F.col("_width")).otherwise(F.lit("")))
    # A character length of 0 becomes 1.
    target = F.regexp_replace(target, r"^(character|character varying)\(0\)$", "$1(1)")
    return joined.withColumns(
        {"target_type": target, "known": F.col("map_base").isNotNull()}
    ).drop("_width", "_widened", "map_base", "map_target", "map_widened", "map_keeps_width")


def enum_labels(column_type: Column) -> Column:
    """Labels of an ``enum(...)`` or ``set(...)`` declaration as an array.

    Quotes are removed, a doubled quote reads as one, and commas or parentheses
    inside quotes are kept.
    """
    quoted = F.regexp_extract_all(column_type, F.lit(r"'((?:[^']|'')*)'"), 1)
    return F.transform(quoted, lambda s: F.replace(s, F.lit("''"), F.lit("'")))


def decimal_args(width: str) -> tuple[int, int] | None:
    """(precision, scale) of a '(p,s)' or '(p)' width, or None."""
    inner = width.strip("()").replace(" ", "")
    if not inner:
        return None
    parts = inner.split(",")
    try:
        p = int(parts[0])
        s = int(parts[1]) if len(parts) > 1 else 0
    except ValueError:
        return None
    return p, s


def width_number(width: str) -> int | None:
    """n of a '(n)' width, or None."""
    args = decimal_args(width)
    return args[0] if args else None


def spark_type_for(base: str, target: str | None, width: str, widened: bool) -> T.DataType:
    """The Spark type a conformed column takes."""
    if target is None:
        return T.StringType()
    if base in INTEGER_TYPES:
        if base == "bigint" and widened:
            return T.DecimalType(20, 0)
        return {"smallint": T.ShortType(), "int": T.IntegerType(), "bigint": T.LongType()}.get(target, T.StringType())
    if base == "float":
        return T.DoubleType() if widened else T.FloatType()
    if base == "double":
        return T.DoubleType()
    if base in DECIMAL_TYPES:
        p, s = decimal_args(width) or (10, 0)
        return T.DecimalType(p, s) if p <= MAX_DECIMAL_PRECISION else T.StringType()
    if base == "date":
        return T.DateType()
    if base in ("datetime", "timestamp"):
        return T.TimestampNTZType()
    if base in BINARY_TYPES or base in GEOMETRY_TYPES:
        return T.BinaryType()
    return T.StringType()
