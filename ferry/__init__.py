"""ferry: move relational tables between systems with Spark and prove they arrived intact.

The library reads a source database (JDBC or Parquet snapshots) together with its
catalog, maps every declared column type to a target type, normalises awkward
values (zero dates, bit fields, binary, geometry, control characters), exports and
imports COPY text, validates not-null, enum, type, unique and foreign-key rules,
numbers identities, applies cascades, and resumes or reconciles interrupted loads.

Everything is an ordinary DataFrame job: functions take DataFrames (or a folder
and a session) and return DataFrames, so Catalyst plans, prunes and partitions
the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
