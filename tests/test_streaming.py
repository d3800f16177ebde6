"""Streaming loads survive stops and restarts: every row lands exactly once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ferry.jobs import loads as L
from ferry.jobs.common import shop_specs, table
from ferry.sources import copytext as C
from ferry.streaming import changes as SC
from ferry.streaming import loads as SL


def test_copy_files_arriving_one_by_one(spark, sf001):
    spec = shop_specs(spark, sf001, ["payments"])["payments"]
    payments = table(spark, sf001, "payments")
    base = tempfile.mkdtemp(prefix="stream-")
    staged, incoming, work = (os.path.join(base, x) for x in ("staged", "incoming", "work"))
    C.copy_lines(payments, spec).repartition(3).write.text(staged)
    parts = sorted(r.f for r in spark.read.text(staged).select(F.input_file_name().alias("f")).distinct().collect())
    expected = payments.count()
    for i, part in enumerate(parts):
        spark.read.text(part).write.text(os.path.join(incoming, f"file-{i}"))
        SL.run(SL.import_copy_stream(SL.text_stream(spark, incoming), spec, f"{work}/rows", f"{work}/cp"))
        # A restart with nothing new changes nothing.
        SL.run(SL.import_copy_stream(SL.text_stream(spark, incoming), spec, f"{work}/rows", f"{work}/cp"))
    loaded = SL.read_outcome(spark, f"{work}/rows", spec.conformed_schema, accepted=True)
    rejected = SL.read_outcome(spark, f"{work}/rows", SL.REJECTED_LINES, accepted=False).count()
    assert loaded.count() + rejected == expected
    assert loaded.count() == loaded.select("payment_id").distinct().count()


def test_table_stream_restart_is_exactly_once(spark, sf001):
    spec = shop_specs(spark, sf001, ["payments"])["payments"]
    schema = table(spark, sf001, "payments").schema
    work = tempfile.mkdtemp(prefix="stream-")
    for _ in range(2):
        SL.run(SL.load_stream(SL.table_stream(spark, sf001, "payments", schema), spec, f"{work}/rows", f"{work}/cp"))
    loaded = SL.read_outcome(spark, f"{work}/rows", spec.conformed_schema, accepted=True)
    rejected = SL.read_outcome(spark, f"{work}/rows", SL.rejected_schema(schema), accepted=False)
    assert loaded.count() + rejected.count() == table(spark, sf001, "payments").count()
    assert rejected.filter("size(reasons) = 0").count() == 0


def test_table_stream_reads_a_file_and_a_folder(spark, tiny, tmp_path):
    rows = spark.read.parquet(f"{tiny}/payments.parquet")
    rows.repartition(3).write.parquet(f"{tmp_path}/payments.parquet")
    for number, folder in enumerate((tiny, str(tmp_path))):
        stream = SL.table_stream(spark, folder, "payments", rows.schema)
        stream.writeStream.format("memory").queryName(f"streamed_{number}").trigger(availableNow=True).start().awaitTermination()
        assert spark.table(f"streamed_{number}").count() == rows.count()


def test_changes_in_any_order_and_number(spark, tmp_path):
    """Changes made up for the test: late, repeated, after a deletion, and for keys that the table lacks."""
    target = L.fresh_target(spark, "changes")
    target.create()
    table = target.table("t")
    table.create(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "id long, v string"))
    batches = [
        ([(3, "delete", 1, "x"), (2, "update", 2, "b2"), (1, "insert", 7, "new")], {(2, "b2"), (3, "c"), (4, None), (7, "new")}),
        ([(2, "update", 1, "older"), (1, "update", 2, "older"), (2, "update", 7, None), (2, "update", 7, None)], {(2, "b2"), (3, "c"), (4, None), (7, None)}),
        ([(4, "insert", 1, "again"), (1, "delete", 9, None)], {(1, "again"), (2, "b2"), (3, "c"), (4, None), (7, None)}),
    ]
    schema = f"{SC.NUMBER} long, {SC.OPERATION} string, id long, v string"
    for number, (rows, want) in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/log/{number}")
        for fresh in (True, False):
            stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/log")
            SL.run(SC.gather_changes(stream, f"{tmp_path}/changes", f"{tmp_path}/checkpoint"))
            assert SC.merge_changes(table, spark.read.parquet(f"{tmp_path}/changes"), "id") == fresh
            assert {tuple(r) for r in table.read().collect()} == want and table.read().count() == len(want)
