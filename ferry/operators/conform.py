"""Conform a source table to its target: rename, retype and fill defaults.

Each function is one ``select`` over the input, so Catalyst fuses it with the
scan before it and the write after it in a single whole-stage-codegen stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import spec as S
from ferry.functions import values as V
from ferry.spec import ColumnSpec, TableSpec


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def conform_column(c: Column, col: ColumnSpec, stored: T.DataType) -> Column:
    """One column converted from its stored form to its conformed type."""
    kind = col.kind
    target = col.spark_type
    is_text = isinstance(stored, T.StringType)
    if kind in (S.KIND_INTEGER, S.KIND_FLOAT, S.KIND_DECIMAL):
        return c if stored == target else c.try_cast(target)
    if kind == S.KIND_WIDE_DECIMAL:
        return c.cast("string")
    if kind == S.KIND_DATE:
        if is_text:
            return V.date_from_text(c)
        return c.cast("date")
    if kind == S.KIND_DATETIME:
        if is_text:
            return V.timestamp_from_text(c)
        return c.cast("timestamp_ntz")
    if kind == S.KIND_BITS:
        if isinstance(stored, T.BinaryType):
            return V.render_bits(c)
        if isinstance(stored, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            return F.bin(c)
        return c
    if kind == S.KIND_GEOMETRY:
        return V.strip_srid(c) if isinstance(stored, T.BinaryType) else c
    if kind == S.KIND_BINARY:
        return c
    if not col.known:
        return c
    return c if is_text else c.cast("string")


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every column of ``spec`` converted to its target type, in catalog order.

    Integer types widen one step when declared unsigned or zerofill; decimals
    up to 38 digits keep (p,s), wider ones stay text; date and date-time text
    become DATE and TIMESTAMP_NTZ with all-zero values at 0001-01-01 and other
    invalid values NULL; bit fields become base-2 text; geometry drops its SRID.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        conform_column(_ref(c.name), c, stored[c.name]).alias(c.name) for c in spec.columns
    ])


def rename_table(name: str, table_rules: Sequence[tuple[str, str]]) -> str:
    """The new name of a table: the first rule whose source matches exactly."""
    for old, new in table_rules:
        if old == name:
            return new
    return name


def rename_columns(df: DataFrame, table: str,
                   column_rules: dict[str, Sequence[tuple[str, str]]]) -> DataFrame:
    """Rename the columns of ``table`` by exact-match rules keyed by its original name.

    All renames happen in one ``select``, so swapping two names is safe; names
    without a rule pass through and column order is kept.
    """
    rules = column_rules.get(table, ())

    def new_name(col: str) -> str:
        for old, new in rules:
            if old == col:
                return new
        return col

    return df.select(*[_ref(c).alias(new_name(c)) for c in df.columns])


def clock_sql(default: str | None) -> str | None:
    """The Spark SQL of a default that is a clock function, else None."""
    upper = (default or "").strip().upper()
    if upper.startswith(("CURRENT_TIMESTAMP", "NOW(", "LOCALTIMESTAMP")):
        return "localtimestamp()"
    if upper.startswith("UTC_TIMESTAMP"):
        return "convert_timezone('UTC', localtimestamp())"
    return "current_date()" if upper in ("CURRENT_DATE", "CURDATE()") else None


def default_value(col: ColumnSpec) -> Column:
    """The declared default of a column as a typed literal (or clock expression).

    Handles NULL, bit literals ``b'101'``, hex literals ``0x00FF``, the clock
    functions, zero dates and plain literals; the result has the conformed type, NULL
    where the type cannot hold the default.
    """
    raw = col.default
    target = col.spark_type
    if raw is None or raw.strip().upper() == "NULL":
        return F.lit(None).cast(target)
    text = raw.strip()
    upper = text.upper()
    if clock := clock_sql(raw):
        return F.expr(clock).cast(target)
    if upper.startswith("B'") and text.endswith("'"):
        digits = text[2:-1].lstrip("0") or "0"
        if col.kind == S.KIND_BITS:
            return F.lit(digits).cast(target)
        return F.lit(int(digits, 2)).cast(target)
    if upper.startswith("0X"):
        hexd = text[2:]
        if isinstance(target, T.BinaryType):
            return F.unhex(F.lit(hexd))
        if col.kind == S.KIND_BITS:
            return F.lit(bin(int(hexd, 16))[2:])
        return F.lit(int(hexd, 16)).cast(target)
    if col.kind == S.KIND_DATE:
        return V.date_from_text(F.lit(text))
    if col.kind == S.KIND_DATETIME:
        return V.timestamp_from_text(F.lit(text))
    return F.lit(text).try_cast(target)


def apply_defaults(df: DataFrame, spec: TableSpec, omitted: Iterable[str]) -> DataFrame:
    """Give the omitted columns their declared defaults; supplied columns keep values.

    An explicit NULL in a supplied column stays NULL, as in an INSERT that names
    the column.
    """
    omitted = list(omitted)
    added = {name: default_value(spec.column(name)).alias(name) for name in omitted}
    cols = []
    for c in spec.columns:
        if c.name in added:
            cols.append(added[c.name])
        elif c.name in df.columns:
            cols.append(_ref(c.name))
    return df.select(*cols)
