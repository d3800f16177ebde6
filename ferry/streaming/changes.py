"""Cut over without downtime: the source's change log is gathered as a stream and merged into the loaded table.

Changes are rows of the table with a number that rises with every change of a key, and
an operation. They may arrive late, out of order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferry.plans.targets import TargetTable

NUMBER = "change_number"
OPERATION = "operation"
DELETE = "delete"
MERGED = "changes.merged"


def gather_changes(stream: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Add the changes that have arrived to ``folder``. The sink's commit log lets a restart neither lose nor repeat a file."""
    return (stream.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def merge_changes(table: TargetTable, changes: DataFrame, key: str) -> bool:
    """Bring the table up to date with all changes gathered so far; False when there are no new ones.

    The change with the highest number decides about a key: its row replaces the table's,
    or, for a deletion, removes it. Deletions stay among the changes, so an older change
    that arrives later does not bring a row back. Other rows stay as they are. The new
    rows are written aside and swapped in, so a merge that stops can be run again.
    """
    count = str(changes.count())
    if table.get_property(MERGED) == count:
        return False
    current = table.read()
    latest = changes.groupBy(F.col(f"`{key}`").alias("_key")).agg(F.max_by(F.struct(OPERATION, *[f"`{c}`" for c in current.columns]), NUMBER).alias("_last"))
    unchanged = current.join(latest.select("_key"), F.col(f"`{key}`") == F.col("_key"), "left_anti")
    changed = latest.where(F.col(f"_last.{OPERATION}") != DELETE).select(*[F.col(f"_last.`{f.name}`").cast(f.dataType).alias(f.name) for f in current.schema.fields])
    table.replace(unchanged.unionByName(changed))
    table.set_property(MERGED, count)
    return True
