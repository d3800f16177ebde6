"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferry.jobs import profile
from ferry.jobs.common import shop_specs, table
from ferry.sources.copytext import copy_line
from tests.compare import duckdb_rows


def test_column_profile_within_five_percent(spark, sf001):
    got = profile.approx_column_profile(spark, sf001).collect()
    close = 0
    for r in got:
        _, rows = duckdb_rows(sf001, f'SELECT count(*), count(*) FILTER (WHERE "{r.column_name}" IS NULL), '
                                     f'count(DISTINCT "{r.column_name}") FROM {r.table_name}')
        n, nulls, distinct = rows[0]
        assert (r.rows, r.nulls) == (n, nulls)
        close += abs(r.approx_distinct - distinct) <= 0.05 * max(distinct, 1)
    assert close >= 0.95 * len(got)


def test_duplicate_surplus_within_five_percent_of_rows(spark, sf001):
    exact = {
        "payment_lines": duckdb_rows(sf001, "SELECT count(*), count(*) - count(DISTINCT (payment_id, line_no)) "
                                            "FROM payment_lines WHERE payment_id IS NOT NULL AND line_no IS NOT NULL")[1][0],
        "refunds": duckdb_rows(sf001, "SELECT count(*), count(*) - count(DISTINCT refund_ref) FROM refunds "
                                      "WHERE refund_ref IS NOT NULL")[1][0],
    }
    for r in profile.approx_duplicate_keys(spark, sf001).collect():
        rows, surplus = exact[r.table_name]
        assert r.rows == rows
        assert abs(r.approx_surplus - surplus) <= 0.05 * rows


def test_sampled_size_within_ten_percent(spark, sf001, tiny):
    """Small tables are rendered whole, so their size is exact and not rounded."""
    for folder in (sf001, tiny):
        specs = shop_specs(spark, folder)
        for r in profile.sampled_size_estimate(spark, folder).collect():
            rows = table(spark, folder, r.table_name)
            exact = rows.agg(F.sum(F.octet_length(copy_line(rows, specs[r.table_name])) + 1)).first()[0] / 1048576
            assert abs(r.est_size_mb - exact) <= (1e-9 if rows.count() <= 1000 else 0.1 * exact)


def test_profile_of_an_empty_table_has_a_row_per_column(spark):
    from ferry.operators.profile import column_profile
    rows = column_profile(spark.createDataFrame([], "a int, b string"), "empty").collect()
    assert sorted(tuple(r) for r in rows) == [("empty", "a", 0, 0, 0), ("empty", "b", 0, 0, 0)]
