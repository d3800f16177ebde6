"""Reading SQL dumps: the rows of INSERT statements as literals, and literals as values.

A dump holds each INSERT statement on a line of its own, with many rows; line breaks inside
texts are escaped. So Spark can split a dump of any size by lines. Rows and fields are
found by possessive patterns, which take whole quoted texts and never step back into one:
what looks like SQL inside a text stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry import spec as S
from ferry.spec import ColumnSpec

INSERT = r"(?s)^INSERT INTO `((?:[^`]|``)++)` VALUES (.*);\s*$"
FIELD = r"(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|NULL|0x[0-9A-Fa-f]*+|[-+.0-9eE]++)"
ROW = rf"(?s)\({FIELD}(?:,{FIELD})*+\)"
HEX_KINDS = (S.KIND_BITS, S.KIND_BINARY, S.KIND_GEOMETRY)
# What follows a backslash, and the character that both stand for; before any other character the backslash falls away.
ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a dump: ``table_name`` and its ``fields`` as SQL literals.

    Comments, declarations and other statements are passed over. An INSERT statement that is cut short or
    written in another form, such as one that lists its columns, is an error: no row is lost in silence.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where("startswith(value, 'INSERT ')")
    unread = F.raise_error(F.concat(F.lit("cannot read the statement that begins with "), F.substring("value", 1, 80)))
    name = F.regexp_extract("value", INSERT, 1)
    statements = lines.select(F.when(name == "", unread.cast("string")).otherwise(name).alias("name"), F.regexp_extract("value", INSERT, 2).alias("list"), "value")
    found = statements.withColumn("rows", F.regexp_extract_all("list", F.lit(ROW), F.lit(0)))
    length = F.aggregate("rows", F.size("rows") - 1, lambda total, row: total + F.char_length(row))
    rows = F.when((F.size("rows") > 0) & (length == F.char_length("list")), F.col("rows")).otherwise(unread.cast("array<string>"))
    return found.select(F.replace("name", F.lit("``"), F.lit("`")).alias("table_name"), F.explode(rows).alias("row")).select(
        "table_name", F.regexp_extract_all("row", F.lit(f"(?s){FIELD}"), F.lit(0)).alias("fields"))


def unescape(text: Column) -> Column:
    """The text that a quoted literal stands for, given without its quotes. Pairs of backslashes part it first, so each one left begins an escape."""
    def plain(part: Column) -> Column:
        for mark, character in ESCAPES.items():
            part = F.replace(part, F.lit(f"\\{mark}"), F.lit(character))
        return F.regexp_replace(part, r"(?s)\\(.)", "$1")

    parted = F.array_join(F.transform(F.split(text, r"\\\\", -1), plain), "\\")
    return F.when(F.contains(text, F.lit("\\")), parted).otherwise(text)


def literal_value(literal: Column, column: ColumnSpec) -> Column:
    """A literal as the source holds it: bytes for bit, binary and geometry columns, else text."""
    if column.kind in HEX_KINDS:
        return F.when(literal.startswith("0x"), F.unhex(F.substr(literal, F.lit(3)))).when(literal == "''", F.lit(b""))
    quoted = F.substr(literal, F.lit(2), F.char_length(literal) - 2)
    return F.when(literal.startswith("'"), unescape(quoted)).when(literal != "NULL", literal)
