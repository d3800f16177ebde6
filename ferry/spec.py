"""Table specs: one table's declared columns, read from the catalog.

A spec is metadata — one entry per column — so it is the one thing collected to
the Spark driver. Every data operation is then built as column expressions from
it and runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import types as ty

# How a column's values are rendered, checked and read back.
KIND_INTEGER = "integer"
KIND_FLOAT = "float"
KIND_DECIMAL = "decimal"
KIND_WIDE_DECIMAL = "wide_decimal"
KIND_DATE = "date"
KIND_DATETIME = "datetime"
KIND_BITS = "bits"
KIND_BINARY = "binary"
KIND_GEOMETRY = "geometry"
KIND_ENUM = "enum"
KIND_JSON = "json"
KIND_TEXT = "text"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    position: int
    column_type: str
    base_type: str
    width: str
    widened: bool
    target_type: str | None
    known: bool
    nullable: bool
    default: str | None = None
    extra: str = ""
    comment: str = ""
    labels: tuple[str, ...] = ()

    @property
    def kind(self) -> str:
        b = self.base_type
        if b in ty.INTEGER_TYPES:
            return KIND_INTEGER
        if b in ty.FLOAT_TYPES:
            return KIND_FLOAT
        if b in ty.DECIMAL_TYPES:
            args = ty.decimal_args(self.width) or (10, 0)
            return KIND_DECIMAL if args[0] <= ty.MAX_DECIMAL_PRECISION else KIND_WIDE_DECIMAL
        if b == "date":
            return KIND_DATE
        if b in ("datetime", "timestamp"):
            return KIND_DATETIME
        if b == "bit":
            return KIND_BITS
        if b in ty.BINARY_TYPES:
            return KIND_BINARY
        if b in ty.GEOMETRY_TYPES:
            return KIND_GEOMETRY
        if b == "enum":
            return KIND_ENUM
        if b == "json" or self.target_type == "json":
            return KIND_JSON
        return KIND_TEXT

    @property
    def max_length(self) -> int | None:
        """Character limit of char(n) and varchar(n); char(0) holds one."""
        if self.base_type in ty.LENGTH_TYPES:
            n = ty.width_number(self.width)
            if n is None:
                return None
            return max(n, 1)
        return None

    @property
    def bit_width(self) -> int:
        return ty.width_number(self.width) or 1

    @property
    def spark_type(self) -> T.DataType:
        """The conformed Spark type."""
        if not self.known and self.kind == KIND_GEOMETRY:
            return T.BinaryType()
        return ty.spark_type_for(self.base_type, self.target_type, self.width, self.widened)

    @property
    def is_identity(self) -> bool:
        return "auto_increment" in (self.extra or "").lower()


@dataclass(frozen=True)
class TableSpec:
    schema: str
    name: str
    columns: tuple[ColumnSpec, ...]
    comment: str = ""
    extra_json: tuple[str, ...] = field(default=())

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def with_json(self, *names: str) -> TableSpec:
        """The same spec with text columns that hold JSON documents named."""
        return TableSpec(self.schema, self.name, self.columns, self.comment, tuple(names))

    @property
    def conformed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])


def catalog_specs(columns: DataFrame, schema: str, tables: list[str] | None = None,
                  table_comments: DataFrame | None = None,
                  type_overrides: dict[str, tuple[str, str, bool]] | None = None) -> dict[str, TableSpec]:
    """Specs of the tables of ``schema`` (all, or those named), from catalog rows.

    ``type_overrides`` replaces or adds entries of the type map, by base type: target
    type, target type of unsigned columns, and whether the declared width is kept.
    Only the declarations of the chosen tables reach the Spark driver: a few rows per
    column, whatever the size of the data.
    """
    rows = columns.filter(F.col("table_schema") == schema)
    if tables is not None:
        rows = rows.filter(F.col("table_name").isin(tables))
    comments: dict[str, str] = {}
    if table_comments is not None:
        chosen = table_comments.filter(F.col("table_schema") == schema)
        if tables is not None:
            chosen = chosen.filter(F.col("table_name").isin(tables))
        for r in chosen.select("table_name", "table_comment").collect():
            comments[r["table_name"]] = r["table_comment"] or ""
    return {name: replace(spec, comment=comments.get(name, "")) for (_, name), spec in specs_by_table(rows, type_overrides).items()}


def specs_by_table(columns: DataFrame, type_overrides: dict[str, tuple[str, str, bool]] | None = None) -> dict[tuple[str, str], TableSpec]:
    """Specs of all tables that ``columns`` declares, by schema and name, read in one job."""
    mapped = ty.map_types(columns, ty.type_map_frame(columns.sparkSession, type_overrides)).select(
        "table_schema", "table_name", "position", "column_name", "column_type", "base_type",
        ty.width_part(F.col("column_type")).alias("width"),
        ty.is_widened(F.col("column_type")).alias("widened"),
        "target_type", "known", "is_nullable", "column_default", "extra", "comment",
        F.when(ty.base_type(F.col("column_type")).isin("enum", "set"),
               ty.enum_labels(F.col("column_type"))).alias("labels"),
    ).dropDuplicates(["table_schema", "table_name", "position"])
    by_table: dict[tuple[str, str], list[ColumnSpec]] = {}
    for r in mapped.collect():
        by_table.setdefault((r["table_schema"], r["table_name"]), []).append(
            ColumnSpec(
                name=r["column_name"], position=r["position"], column_type=r["column_type"],
                base_type=r["base_type"], width=r["width"], widened=bool(r["widened"]),
                target_type=r["target_type"], known=bool(r["known"]),
                nullable=(r["is_nullable"] or "YES").upper() != "NO",
                default=r["column_default"], extra=r["extra"] or "", comment=r["comment"] or "",
                labels=tuple(r["labels"] or ()),
            )
        )
    return {key: TableSpec(*key, tuple(sorted(cols, key=lambda c: c.position))) for key, cols in by_table.items()}


def table_spec(columns: DataFrame, schema: str, table: str,
               table_comments: DataFrame | None = None) -> TableSpec:
    specs = catalog_specs(columns, schema, [table], table_comments)
    if table not in specs:
        raise KeyError(f"{schema}.{table} is not in the catalog")
    return specs[table]
