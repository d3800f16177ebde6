"""Reading source tables: Parquet snapshots or a live database over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ferry.spec import TableSpec


class ParquetSource:
    """A source database stored as one Parquet file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def read_if_present(self, table: str) -> DataFrame | None:
        """The table, or None when the source holds no data for it."""
        try:
            return self.read(table)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return None
            raise


def scan_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every stored row once, no filter, columns in catalog order and stored types."""
    return df.select(*[F.col(f"`{c}`") for c in spec.names])


def range_conditions(key: str, uppers: Sequence[int]) -> list[str]:
    """SQL conditions, one a reader, that cut a table at the upper keys of planned ranges.

    The first and the last are open, so rows that arrive after planning are read as well.
    """
    inner = list(uppers)[:-1]
    if not inner:
        return [f"{key} IS NOT NULL"]
    between = [f"{key} > {low} AND {key} <= {high}" for low, high in zip(inner, inner[1:])]
    return [f"{key} <= {inner[0]}", *between, f"{key} > {inner[-1]}"]


class JdbcSource:
    """A live source database. Tables with an integer key in ``keys`` are read by several tasks, a key range each.

    The ranges are those planned with equal row counts where ``uppers`` has a table's upper
    keys (:func:`ferry.operators.keys.key_ranges`), else ``partitions`` equal shares of the key's span.
    """

    def __init__(self, spark: SparkSession, url: str, keys: dict[str, str] | None = None, partitions: int = 64,
                 properties: dict[str, str] | None = None, uppers: dict[str, Sequence[int]] | None = None):
        self.spark, self.url, self.keys = spark, url, keys or {}
        self.partitions, self.properties, self.uppers = partitions, properties, uppers or {}

    def read(self, table: str) -> DataFrame:
        key = self.keys.get(table)
        if key and table in self.uppers:
            options = {k: v for k, v in jdbc_options(self.url, table, properties=self.properties).items() if k not in ("url", "dbtable")}
            return self.spark.read.jdbc(self.url, table, predicates=range_conditions(key, self.uppers[table]), properties=options)
        lower, upper = key_bounds(self.spark, self.url, table, key, self.properties) if key else (None, None)
        return read_jdbc(self.spark, self.url, table, key=key, lower=lower, upper=upper, partitions=self.partitions,
                         properties=self.properties)

    def read_if_present(self, table: str) -> DataFrame | None:
        """The table, or None when the source's own catalog does not list it."""
        name = table.replace("'", "''")
        query = ("(SELECT COUNT(*) AS n FROM information_schema.tables "
                 f"WHERE table_schema = DATABASE() AND table_name = '{name}') found")
        found = read_jdbc(self.spark, self.url, query, properties=self.properties).first()["n"]
        return self.read(table) if found else None


def jdbc_options(url: str, table: str, *, key: str | None = None, lower: int | None = None, upper: int | None = None,
                 partitions: int = 1, fetch_size: int = 30000, properties: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options; a read is split only when the key and its bounds are known."""
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), "preferTimestampNTZ": "true"} | (properties or {})
    if key is not None and lower is not None and upper is not None and partitions > 1:
        options |= {"partitionColumn": key, "lowerBound": str(lower), "upperBound": str(upper),
                    "numPartitions": str(partitions)}
    return options


def read_jdbc(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """Read a table over JDBC, range-split on an integer key when one is given.

    Each of ``partitions`` tasks reads one key range through its own connection;
    ``fetch_size`` bounds the rows a task holds at once. Date-times are read as
    TIMESTAMP_NTZ. Takes the arguments of :func:`jdbc_options`.
    """
    return spark.read.format("jdbc").options(**jdbc_options(url, table, **options)).load()


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key, computed by the source database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = read_jdbc(spark, url, query, properties=properties).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "append", batch_size: int = 30000,
               properties: dict[str, str] | None = None) -> None:
    """Bulk-append rows over JDBC in batches, one transaction per task."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode(mode))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
