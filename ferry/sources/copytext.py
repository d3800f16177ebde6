"""COPY text: the bulk-load format of tab-separated, backslash-escaped lines.

A line holds the fields of one row in catalog order, joined by one tab, with no
header and no quoting. NULL is ``\\N``; backslash, tab, LF and CR inside text are
escaped; bytes are ``\\\\x`` plus upper-case hex; all-zero dates are
``-INFINITY``. Export is one ``select`` plus ``write.text``; import is
``read.text`` plus ``split`` and typed reads, with unreadable lines set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import spec as S
from ferry.functions import values as V
from ferry.spec import ColumnSpec, TableSpec

LINE = "line"


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def encode_field(c: Column, col: ColumnSpec, stored: T.DataType, conformed: bool = False) -> Column:
    """One value rendered as COPY text by its type class; NULL stays NULL here.

    With ``conformed`` the value is already in its target form (geometry is
    plain WKB), otherwise in its source form (geometry carries an SRID).
    """
    kind = col.kind
    if isinstance(stored, (T.TimestampType, T.TimestampNTZType)):
        return V.timestamp_text(c)
    if isinstance(stored, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(stored, T.BinaryType):
        if kind == S.KIND_BITS:
            return V.render_bits(c)
        if kind == S.KIND_GEOMETRY and not conformed:
            return V.encode_geometry(c)
        return V.encode_binary(c)
    if isinstance(stored, T.NumericType):
        return V.render_number(c)
    if isinstance(stored, T.StringType):
        if kind in (S.KIND_DATE, S.KIND_DATETIME):
            return V.clean_text(V.normalize_zero_date(c))
        if kind == S.KIND_WIDE_DECIMAL:
            return c
        return V.clean_text(c)
    return V.clean_text(c.cast("string"))


def encode_columns(df: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Every column of ``spec`` as COPY-ready text, NULL as ``\\N``.

    ``keep`` names columns to carry through unchanged beside the rendered ones
    (under a ``_raw_`` prefix).
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = [V.mark_null(encode_field(_ref(c.name), c, stored[c.name])).alias(c.name)
            for c in spec.columns]
    cols += [_ref(k).alias(f"_raw_{k}") for k in (keep or [])]
    return df.select(*cols)


def copy_line(df: DataFrame, spec: TableSpec, conformed: bool = False) -> Column:
    """The COPY line of a row of ``df`` (no terminating line feed)."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws("\t", *[V.mark_null(encode_field(_ref(c.name), c, stored[c.name], conformed))
                               for c in spec.columns])


def copy_lines(df: DataFrame, spec: TableSpec, conformed: bool = False) -> DataFrame:
    """One ``line`` per row, repeats included."""
    return df.select(copy_line(df, spec, conformed).alias(LINE))


def write_copy_text(df: DataFrame, spec: TableSpec, folder: str, compression: str | None = None,
                    conformed: bool = False) -> str:
    """Write the table as COPY text files into ``folder`` (which must be new).

    Each task writes its own file, so the export runs at full parallelism and a
    retried task replaces only its own output.
    """
    writer = copy_lines(df, spec, conformed).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(folder)
    return folder


def read_copy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a COPY text folder, one row each."""
    return spark.read.text(folder).withColumnRenamed("value", LINE)


def split_fields(line: Column) -> Column:
    """The fields of a line, split on every tab."""
    return F.split(line, "\t", -1)


def _read_source_form(text: Column, col: ColumnSpec, stored: T.DataType) -> Column:
    """An unescaped field read back into the stored (source) representation."""
    kind = col.kind
    if isinstance(stored, T.StringType):
        if kind == S.KIND_DATE:
            return F.when(text == V.NEG_INFINITY, F.lit(V.ZERO_DATE_TEXT)).otherwise(text)
        if kind == S.KIND_DATETIME:
            return F.when(text == V.NEG_INFINITY, F.lit(V.ZERO_DATETIME_TEXT)).otherwise(text)
        return text
    if isinstance(stored, T.BinaryType):
        if kind == S.KIND_BITS:
            return V.bits_to_bytes(text, col.bit_width)
        return V.decode_hex_text(text)
    if isinstance(stored, (T.TimestampType, T.TimestampNTZType)):
        return text.try_cast(stored)
    return text.try_cast(stored)


def _read_target_form(text: Column, col: ColumnSpec) -> Column:
    """An unescaped field read into the conformed type; NULL when it does not read."""
    kind = col.kind
    target = col.spark_type
    if kind in (S.KIND_INTEGER, S.KIND_FLOAT, S.KIND_DECIMAL):
        return text.try_cast(target)
    if kind == S.KIND_DATE:
        return F.when(text == V.NEG_INFINITY, F.lit(V.ZERO_DATE).cast("date")).otherwise(
            V.date_from_text(text))
    if kind == S.KIND_DATETIME:
        return F.when(text == V.NEG_INFINITY, F.lit(V.ZERO_TIMESTAMP).cast("timestamp_ntz")).otherwise(
            V.timestamp_from_text(text))
    if kind == S.KIND_BITS:
        return F.when(text.rlike(V.BITS_PATTERN), text)
    if kind in (S.KIND_BINARY, S.KIND_GEOMETRY):
        return V.decode_hex_text(text)
    if isinstance(target, T.StringType):
        return text
    return text.try_cast(target)


def parse_copy_lines(lines: DataFrame, spec: TableSpec, stored: T.StructType | None = None,
                     keep_line: bool = False) -> DataFrame:
    """Read COPY lines into typed columns by position.

    With ``stored`` the fields are read into that (source) schema; otherwise into
    the conformed types of ``spec``. A field that is exactly ``\\N`` is NULL;
    other fields are unescaped once, left to right. Besides the columns the
    result holds ``_reason``: NULL for a line that read, else why it did not (a
    wrong field count, or the first column whose field does not read).
    """
    n = len(spec.columns)
    fields = split_fields(F.col(LINE))
    parsed = lines.select(
        *([F.col(LINE)] if keep_line else []),
        F.size(fields).alias("_nfields"),
        *[F.try_element_at(fields, F.lit(i + 1)).alias(f"_f{i}") for i in range(n)],
    )
    stored_types = {f.name: f.dataType for f in stored.fields} if stored is not None else {}
    cols, reasons = [], []
    for i, c in enumerate(spec.columns):
        raw = F.col(f"_f{i}")
        text = V.unescape_text(raw)
        if stored is not None:
            value = _read_source_form(text, c, stored_types[c.name])
        else:
            value = _read_target_form(text, c)
        value = F.when(raw == V.NULL_MARK, F.lit(None)).otherwise(value)
        cols.append(value.alias(c.name))
        reasons.append(F.when(raw.isNotNull() & (raw != V.NULL_MARK) & value.isNull(),
                              F.lit(f"unreadable:{c.name}")))
    wrong_count = F.when(F.col("_nfields") != n, F.concat(F.lit("field_count:"), F.col("_nfields")))
    reason = F.coalesce(wrong_count, *reasons)
    out = parsed.select(*([F.col(LINE)] if keep_line else []), *cols, reason.alias("_reason"))
    if stored is not None:
        out = out.select(*([F.col(LINE)] if keep_line else []),
                         *[_ref(f.name).cast(f.dataType).alias(f.name) for f in stored.fields
                           if f.name in spec.names], "_reason")
    return out


def read_copy_text(spark: SparkSession, folder: str, spec: TableSpec,
                   stored: T.StructType | None = None) -> DataFrame:
    """Load a COPY text folder into typed columns (see :func:`parse_copy_lines`)."""
    return parse_copy_lines(read_copy_lines(spark, folder), spec, stored).drop("_reason")


def decode_hex_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Turn the hex text a COPY load leaves in binary and geometry columns back into bytes.

    Every text column whose declared type is binary or geometry is decoded once
    (``\\x`` plus an even number of hex digits; anything else gives NULL).
    Other columns pass unchanged.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        ref = _ref(name)
        c = next((x for x in spec.columns if x.name == name), None)
        if (c is not None and c.kind in (S.KIND_BINARY, S.KIND_GEOMETRY)
                and isinstance(stored[name], T.StringType)):
            ref = V.decode_hex_text(ref)
        cols.append(ref.alias(name))
    return df.select(*cols)
