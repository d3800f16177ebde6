"""Target tables: catalog tables whose data lives in versioned folders.

Rewriting a table (de-duplication, merge, cascade) never overwrites the folder
it is read from: the new rows go to a fresh version folder and the table is
re-pointed at it in one catalog call. A failed rewrite leaves the old version in
place, and readers never see a half-written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None,
                     comment: str | None = None) -> None:
    """Create the namespace when it is missing; an existing one is left as it is."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`"
    if comment:
        sql += " COMMENT '" + comment.replace("'", "\\'") + "'"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TargetTable:
    """A Parquet table registered in the catalog under ``name`` with data under ``folder``."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        self.folder = folder.rstrip("/")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(quote(self.name))

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def _new_version(self) -> str:
        return f"{self.folder}/v-{uuid.uuid4().hex[:12]}"

    def create_empty(self, schema: T.StructType, comment: str | None = None) -> bool:
        """Create the table with no rows if it is missing; True when it was created."""
        if self.exists():
            return False
        path = self._new_version()
        self.spark.createDataFrame([], schema).write.parquet(path)
        self.spark.catalog.createTable(self.name, path=path, source="parquet", schema=schema,
                                       description=comment or None)
        return True

    def create(self, df: DataFrame, comment: str | None = None) -> bool:
        """Create the table holding ``df`` if it is missing; True when it was created."""
        if self.exists():
            return False
        path = self._new_version()
        df.write.parquet(path)
        self.spark.catalog.createTable(self.name, path=path, source="parquet", description=comment or None)
        return True

    def point_at(self, path: str, schema: T.StructType) -> bool:
        """Make the Parquet files under ``path`` (read with ``schema``) the table's rows; True when the table is new.

        A table with other columns or types is registered anew. Its old files stay,
        so this is refused for a managed table, which would lose them.
        """
        if self.exists():
            if [(f.name, f.dataType) for f in self.read().schema] == [(f.name, f.dataType) for f in schema]:
                self.spark.sql(f"ALTER TABLE {quote(self.name)} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(self.name)
                return False
            if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
                raise ValueError(f"{self.name} is a managed table with other column types")
            self.spark.sql(f"DROP TABLE {quote(self.name)}")
        self.spark.catalog.createTable(self.name, path=path, source="parquet", schema=schema)
        return True

    def replace(self, df: DataFrame) -> None:
        """Make ``df`` the table's rows: written to a new version, then swapped in."""
        if not self.exists():
            self.create(df)
            return
        path = self._new_version()
        df.write.parquet(path)
        self.spark.sql(f"ALTER TABLE {quote(self.name)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name)

    def append(self, df: DataFrame) -> None:
        """Add rows, matching columns by position."""
        df.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def set_comments(self, table_comment: str | None, column_comments: dict[str, str]) -> None:
        """Set the table comment and the non-empty column comments."""
        if table_comment:
            self.spark.sql(f"COMMENT ON TABLE {quote(self.name)} IS {sql_text(table_comment)}")
        for col, text in column_comments.items():
            if text:
                self.spark.sql(f"ALTER TABLE {quote(self.name)} ALTER COLUMN `{col}` COMMENT {sql_text(text)}")

    def set_defaults(self, defaults: dict[str, str]) -> None:
        """Let inserts that leave a column out give it the value of its expression, in Spark SQL."""
        for col, expression in defaults.items():
            self.spark.sql(f"ALTER TABLE {quote(self.name)} ALTER COLUMN `{col}` SET DEFAULT {expression}")

    def set_property(self, key: str, value: str) -> None:
        """Record a table property, e.g. where an identity column continues."""
        self.spark.sql(f"ALTER TABLE {quote(self.name)} SET TBLPROPERTIES ({sql_text(key)} = {sql_text(value)})")

    def properties(self) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {quote(self.name)}").collect()}

    def get_property(self, key: str) -> str | None:
        return self.properties().get(key)

    def table_comment(self) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {quote(self.name)}").collect()
        for r in rows:
            if r["col_name"] == "Comment":
                return r["data_type"] or None
        return None
