"""Source helpers: missing tables and catalog column order."""

from __future__ import annotations

from ferry.jobs.common import shop_specs
from ferry.sources.tables import ParquetSource, jdbc_options, range_conditions, scan_table


def test_missing_table_reads_as_absent(spark, sf001):
    src = ParquetSource(spark, sf001)
    assert src.read_if_present("schema_migrations") is None
    assert src.read_if_present("payments") is not None


def test_scan_keeps_catalog_order_and_every_row(spark, sf001):
    spec = shop_specs(spark, sf001, ["payment_lines"])["payment_lines"]
    df = ParquetSource(spark, sf001).read("payment_lines")
    out = scan_table(df.select(*reversed(df.columns)), spec)
    assert out.columns == spec.names
    assert out.count() == df.count()


def test_jdbc_reads_are_split_only_with_known_bounds():
    split = jdbc_options("jdbc:mysql://host/shop", "payments", key="payment_id", lower=1, upper=900, partitions=8, properties={"user": "reader"})
    assert (split["partitionColumn"], split["lowerBound"], split["upperBound"], split["numPartitions"]) == ("payment_id", "1", "900", "8")
    assert split["user"] == "reader" and split["preferTimestampNTZ"] == "true"
    empty = jdbc_options("jdbc:mysql://host/shop", "payments", key="payment_id", partitions=8)
    assert "partitionColumn" not in empty and "numPartitions" not in empty


def test_range_conditions_read_every_key_once():
    for uppers in ([], [5], [5, 9], [5, 9, 20, 31]):
        conditions = range_conditions("k", uppers)
        assert len(conditions) == max(1, len(uppers))
        for k in (-1, 5, 6, 9, 10, 20, 31, 99):
            assert sum(eval(c.replace("AND", "and").replace("IS NOT NULL", "is not None"), {"k": k}) for c in conditions) == 1
