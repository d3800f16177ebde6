"""Row rules: not-null, enum and type-fit checks, and the split into loaded and rejected rows.

Spark tables enforce none of these declarations, so each is a boolean column
expression over the source row. All rules of a table are evaluated in one
``select`` or one aggregate, so a table is scanned once whatever the number of
rules — never one job per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import spec as S
from ferry.functions import values as V
from ferry.spec import ColumnSpec, TableSpec

NOT_NULL = "not_null"
ENUM = "enum"
TYPE_FIT = "type_fit"

FIT_LENGTH = "length"
FIT_RANGE = "range"
FIT_DATE = "date"
FIT_JSON = "json"

ROW_RULES = (NOT_NULL, ENUM, TYPE_FIT)
CATALOG_FIT_RULES = (FIT_LENGTH, FIT_DATE)
ALL_FIT_RULES = (FIT_LENGTH, FIT_RANGE, FIT_DATE, FIT_JSON)

REASONS = "reasons"


@dataclass(frozen=True)
class Check:
    rule: str
    fit: str | None
    column: str
    broken: Column

    @property
    def label(self) -> str:
        return f"{self.rule}:{self.column}"


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def not_null_broken(c: Column) -> Column:
    return c.isNull()


def enum_broken(c: Column, labels: tuple[str, ...]) -> Column:
    """A non-NULL value that is not exactly one of the labels (case and blanks matter)."""
    return c.isNotNull() & ~c.isin(list(labels))


def length_broken(c: Column, limit: int) -> Column:
    """Text longer than ``limit`` characters (code points)."""
    return c.isNotNull() & (F.char_length(c) > limit)


def date_broken(c: Column, kind: str) -> Column:
    """Date text that is neither all-zero nor a real calendar date (and time)."""
    valid = V.valid_date_text(c) if kind == S.KIND_DATE else V.valid_datetime_text(c)
    return c.isNotNull() & ~V.is_all_zero_date(c) & ~valid


def range_broken(c: Column, target: T.DataType) -> Column:
    """An integer outside the range of its target type."""
    return c.isNotNull() & c.try_cast(target).isNull()


def json_broken(c: Column) -> Column:
    return c.isNotNull() & ~V.is_json_document(c)


def column_checks(col: ColumnSpec, stored: T.DataType, rules=ROW_RULES,
                  fit_rules=CATALOG_FIT_RULES, json_columns: tuple[str, ...] = ()) -> list[Check]:
    c = _ref(col.name)
    out: list[Check] = []
    if NOT_NULL in rules and not col.nullable:
        out.append(Check(NOT_NULL, None, col.name, not_null_broken(c)))
    if ENUM in rules and col.kind == S.KIND_ENUM:
        out.append(Check(ENUM, None, col.name, enum_broken(c, col.labels)))
    if TYPE_FIT in rules:
        is_text = isinstance(stored, T.StringType)
        if FIT_LENGTH in fit_rules and col.max_length is not None and is_text:
            out.append(Check(TYPE_FIT, FIT_LENGTH, col.name, length_broken(c, col.max_length)))
        if (FIT_RANGE in fit_rules and col.kind == S.KIND_INTEGER
                and isinstance(stored, T.IntegralType)):
            out.append(Check(TYPE_FIT, FIT_RANGE, col.name, range_broken(c, col.spark_type)))
        if FIT_DATE in fit_rules and col.kind in (S.KIND_DATE, S.KIND_DATETIME) and is_text:
            out.append(Check(TYPE_FIT, FIT_DATE, col.name, date_broken(c, col.kind)))
        if is_text and (col.kind == S.KIND_JSON or (FIT_JSON in fit_rules and col.name in json_columns)):
            out.append(Check(TYPE_FIT, FIT_JSON, col.name, json_broken(c)))
    return out


def table_checks(df: DataFrame, spec: TableSpec, rules=ROW_RULES, fit_rules=CATALOG_FIT_RULES) -> list[Check]:
    stored = {f.name: f.dataType for f in df.schema.fields}
    checks: list[Check] = []
    for col in spec.columns:
        if col.name in stored:
            checks.extend(column_checks(col, stored[col.name], rules, fit_rules, spec.extra_json))
    return checks


def count_broken(df: DataFrame, table: str, checks: list[Check], *, include_zero: bool = False,
                 by_fit: bool = False) -> DataFrame:
    """One aggregate over ``df`` counting the rows that break each check.

    Returns ``table_name, column_name, rule, violations``; ``rule`` is the fit
    rule (length, range, date, json) when ``by_fit`` is set.
    """
    spark = df.sparkSession
    schema = "table_name string, column_name string, rule string, violations bigint"
    if not checks:
        return spark.createDataFrame([], schema)
    agg = df.agg(*[F.count_if(ch.broken).alias(f"_c{i}") for i, ch in enumerate(checks)])
    entries = [
        F.struct(F.lit(table).alias("table_name"), F.lit(ch.column).alias("column_name"),
                 F.lit(ch.fit if by_fit and ch.fit else ch.rule).alias("rule"),
                 F.col(f"_c{i}").alias("violations"))
        for i, ch in enumerate(checks)
    ]
    out = agg.select(F.inline(F.array(*entries)))
    return out if include_zero else out.filter(F.col("violations") > 0)


def violation_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows breaking each row rule (not-null, enum, catalog type fit), per column."""
    return count_broken(df, spec.name, table_checks(df, spec))


def not_null_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NULL count of every column declared NOT NULL, zeros included."""
    checks = table_checks(df, spec, rules=(NOT_NULL,))
    return count_broken(df, spec.name, checks, include_zero=True).select(
        "table_name", "column_name", F.col("violations").alias("null_rows"))


def type_fit_counts(df: DataFrame, spec: TableSpec, fit_rules=ALL_FIT_RULES) -> DataFrame:
    """Rows the target type would refuse, per column and fit rule."""
    checks = table_checks(df, spec, rules=(TYPE_FIT,), fit_rules=fit_rules)
    return count_broken(df, spec.name, checks, by_fit=True).select(
        "table_name", "column_name", "rule", F.col("violations").alias("bad_rows"))


def enum_bad_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Each value outside an enum's labels, with the rows holding it.

    Every row emits only its bad (column, value) pairs, so the aggregate that
    follows sees only offending values and combines them map-side.
    """
    spark = df.sparkSession
    schema = "table_name string, column_name string, value string, bad_rows bigint"
    checks = table_checks(df, spec, rules=(ENUM,))
    if not checks:
        return spark.createDataFrame([], schema)
    pairs = F.array_compact(F.array(*[
        F.when(ch.broken, F.struct(F.lit(ch.column).alias("column_name"),
                                   _ref(ch.column).cast("string").alias("value")))
        for ch in checks
    ]))
    return (df.select(F.explode(pairs).alias("p"))
            .groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("bad_rows"))
            .select(F.lit(spec.name).alias("table_name"), "column_name", "value", "bad_rows"))


def reasons_column(checks: list[Check]) -> Column:
    """Sorted distinct ``rule:column`` labels of the checks a row breaks."""
    if not checks:
        return F.array().cast("array<string>")
    labels = F.array(*[F.when(ch.broken, F.lit(ch.label)) for ch in checks])
    return F.array_sort(F.array_distinct(F.array_compact(labels)))


def with_reasons(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` plus a ``reasons`` array (empty for a row that breaks no rule)."""
    return df.withColumn(REASONS, reasons_column(table_checks(df, spec)))


def accepted_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.size(REASONS) == 0).drop(REASONS)


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.size(REASONS) > 0)
