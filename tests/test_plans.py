"""Migration plans: idempotent reruns, skip rules and plan shapes."""

from __future__ import annotations

from ferry.jobs import loads as L
from ferry.jobs.common import SHOP, shop_specs, source, table
from ferry.plans import migrate as M


def test_migration_with_other_names_keys_and_types(spark, sf001):
    from pyspark.sql import types as T
    from ferry.operators.keys import ForeignKey
    target = L.fresh_target(spark, "renamed")
    naming = M.Naming((("payments", "charges"),), {"payments": (("payment_id", "charge_id"),)})
    declared = [ForeignKey("refunds_charge", "refunds", ("payment_id",), "charges", ("charge_id",))]
    report = L.migrate_database(spark, sf001, target, exclude=["payment_lines"], naming=naming, declared_keys=declared,
                                type_overrides={"int": ("bigint", "bigint", False)}, views=None)
    names = {r.table_name for r in report.collect()}
    assert {"charges", "refunds", "merchants"} <= names and not names & {"payments", "payment_lines"}
    charges = target.table("charges").read()
    assert "charge_id" in charges.columns and "payment_id" not in charges.columns
    assert not any(isinstance(f.dataType, T.IntegerType) and f.name in ("merchant_id", "charge_id") for f in charges.schema)
    assert charges.count() + target.table("charges__quarantine").read().count() == table(spark, sf001, "payments").count()
    keys = {(r.table_name, r.constraint_name): r.ref_table for r in target.table("_foreign_key_report").read().collect()}
    assert keys["refunds", "refunds_charge"] == "charges" and "payment_lines" not in keys.values()
    specs = shop_specs(spark, sf001, ["payments"])
    assert M.resume_load(spark, source(spark, sf001), specs, target, {"payments": "payment_id"}, naming).first().action == "skipped"


def test_resume_twice_changes_nothing(spark, sf001):
    from pyspark.sql import functions as F
    specs = shop_specs(spark, sf001)
    target = L.fresh_target(spark, "resume_twice")
    target.create()
    manifest = table(spark, sf001, "load_manifest").filter(F.col("table_schema") == SHOP)
    target.table("_load_manifest").create(manifest.select(*[f.name for f in M.MANIFEST_SCHEMA.fields]))
    target.table("payments").create(table(spark, sf001, "target_payments"))
    first = {r.table_name: r for r in M.resume_load(spark, source(spark, sf001), specs, target, {"payments": "payment_id"}).collect()}
    assert first["payments"].action == "topped_up"
    assert first["payments"].rows_after == table(spark, sf001, "payments").select("payment_id").distinct().count()
    after = {t: target.table(t).read().count() for t in ("payments", "payment_lines", "refunds")}
    second = M.resume_load(spark, source(spark, sf001), specs, target, {"payments": "payment_id"}).collect()
    assert all(r.action == "skipped" and r.rows_added == 0 for r in second)
    assert after == {t: target.table(t).read().count() for t in ("payments", "payment_lines", "refunds")}


def test_publish_twice_creates_nothing_new(spark, sf001):
    spec = shop_specs(spark, sf001, ["payments"])["payments"]
    target = L.fresh_target(spark, "publish_twice")
    t = M.publish_table(target, spec)
    assert t.is_empty()
    M.publish_table(target, spec)
    assert t.is_empty() and t.table_comment() == "Card and wallet payments"


def test_load_by_position_skips_a_filled_target(spark, sf001):
    spec = shop_specs(spark, sf001, ["payments"])["payments"]
    target = L.fresh_target(spark, "by_position")
    t = M.publish_table(target, spec)
    src = table(spark, sf001, "payments")
    assert M.load_by_position(src, spec, t)
    n = t.read().count()
    assert not M.load_by_position(src, spec, t)
    assert t.read().count() == n == src.count()


def test_row_rules_stay_in_the_jvm(spark, sf001):
    from ferry.operators import checks as CH
    from ferry.operators import conform as CF
    spec = shop_specs(spark, sf001, ["payments"])["payments"]
    tagged = CH.with_reasons(table(spark, sf001, "payments"), spec)
    plan = CF.conform_types(CH.accepted_rows(tagged), spec)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cluster_by_index_layouts(spark, sf001):
    import tempfile
    from ferry.operators import layout as LY
    df = table(spark, sf001, "payment_lines")
    base = tempfile.mkdtemp(prefix="layout-")
    assert LY.cluster_by_index(df, ["payment_id", "line_no"], "BTREE", f"{base}/r", partitions=4) == LY.RANGE
    ranges = LY.file_ranges(spark, f"{base}/r", "payment_id")
    assert ranges.agg({"rows": "sum"}).first()[0] == df.count()
    assert LY.ranges_disjoint(ranges).first().disjoint
    ns = L.fresh_target(spark, "bucketed")
    ns.create()
    assert LY.cluster_by_index(df, ["sku"], "HASH", f"{base}/h", partitions=4,
                               table_name=f"{ns.namespace}.lines") == LY.BUCKETED
    assert spark.table(f"{ns.namespace}.lines").count() == df.count()


def test_identity_is_reseeded_after_a_load_by_position(spark, sf001):
    spec = shop_specs(spark, sf001, ["payments"])["payments"]
    target = L.fresh_target(spark, "reseed")
    t = M.publish_table(target, spec)
    src = table(spark, sf001, "payments")
    M.load_by_position(src, spec, t, identity="payment_id")
    expected = src.agg({"payment_id": "max"}).first()[0] + 1
    assert t.get_property("identity.payment_id.next_value") == str(expected)


def test_import_copy_text_writes_target_and_rejects_in_one_pass(spark, sf001):
    from pyspark.sql import functions as F
    from ferry.sources import copytext as C
    spec = shop_specs(spark, sf001, ["payments"])["payments"]
    lines = C.copy_lines(table(spark, sf001, "payments"), spec)
    # Two corrupted lines made up for the test.
    bad = spark.createDataFrame([("1\tnot enough fields",), ("x" * 5,)], "line string")
    target = L.fresh_target(spark, "import_pass")
    r = M.import_copy_text(spark, lines.unionByName(bad), spec, target).first()
    loaded = target.table("payments").read()
    rejected = target.table("payments__rejected_lines").read()
    assert loaded.columns == spec.names and rejected.columns == ["line", "reason"]
    assert (loaded.count(), rejected.count()) == (r.rows_loaded, r.rows_rejected)
    assert rejected.filter(F.col("line").startswith("1\tnot")).count() == 1
    clean = L.fresh_target(spark, "import_clean")
    good = lines.filter(~F.col("line").contains("-00 ") & ~F.col("line").rlike("-00\t|-00$"))
    r2 = M.import_copy_text(spark, good, spec, clean).first()
    assert clean.table("payments__rejected_lines").read().count() == r2.rows_rejected


def test_resume_finishes_a_real_migration(spark, sf001):
    import datetime as dt
    from pyspark.sql import functions as F
    specs = shop_specs(spark, sf001, ["merchants", "payments"])
    target = L.fresh_target(spark, "resume_real")
    M.migrate_database(spark, source(spark, sf001), specs, target, [], {})
    names = ("merchants", "payments", "merchants__quarantine", "payments__quarantine")
    before = {n: (target.table(n).read().schema.simpleString(), target.table(n).read().count()) for n in names}
    # An interruption made up for the test: half of payments is missing, merchants failed.
    payments = target.table("payments")
    payments.replace(payments.read().filter(F.col("payment_id") % 2 == 0))
    M.append_manifest(target, [(SHOP, n, 5, None, None, s, dt.datetime.now()) for n, s in (("payments", "loading"), ("merchants", "failed"))])
    report = {r.table_name: r.action for r in M.resume_load(spark, source(spark, sf001), specs, target, {"payments": "payment_id"}).collect()}
    assert report == {"payments": "topped_up", "merchants": "loaded"}
    assert before == {n: (target.table(n).read().schema.simpleString(), target.table(n).read().count()) for n in names}
    assert payments.read().agg(F.min("created_at"), F.max("amount")).first() is not None


def test_a_failing_table_leaves_the_others_marked_done(spark, tiny):
    import pytest

    class Broken:
        """A source made up for the test, with one unreadable table."""

        def read_if_present(self, name):
            if name == "refunds":
                raise OSError("unreadable")
            return source(spark, tiny).read_if_present(name)

    target = L.fresh_target(spark, "one_fails")
    specs = shop_specs(spark, tiny, ["refunds", "payments", "merchants"])
    with pytest.raises(OSError, match="unreadable"):
        M.migrate_database(spark, Broken(), specs, target, [], {})
    assert {t: status for (_, t), (status, _) in M.load_state(target).items()} == {"payments": "done", "merchants": "done", "refunds": "failed"}


def test_arrival_checks_see_a_faulty_encoder(spark, tiny, monkeypatch):
    from pyspark.sql import functions as F
    from ferry.functions import values as V
    from ferry.jobs import copy as CJ
    assert L.minimum_migration_slice(spark, tiny).first().checksum_match
    assert all(r.differing_rows == 0 for r in CJ.copy_text_round_trip(spark, tiny).collect())
    right = V.clean_text
    monkeypatch.setattr(V, "clean_text", lambda c: F.lower(right(c)))
    assert not L.minimum_migration_slice(spark, tiny).first().checksum_match
    assert any(r.differing_rows > 0 for r in CJ.copy_text_round_trip(spark, tiny).collect())


def test_a_failing_view_is_reported_whole_and_the_others_are_created(spark):
    target = L.fresh_target(spark, "views_fail")
    target.create()
    rows = {r.view_name: r for r in M.create_views(target, {"bad": "SELECT nothing FROM {ns}.absent", "good": "SELECT 1 AS one"}).collect()}
    assert rows["bad"].status == "failed" and "absent" in rows["bad"].error
    assert rows["good"].status == "created" and spark.table(f"{target.namespace}.good").first().one == 1


def test_range_layout_splits_a_frequent_key(spark):
    import tempfile
    from pyspark.sql import functions as F
    from ferry.operators import layout as LY
    df = spark.range(4000).select(F.when(F.col("id") < 3000, 5).otherwise(F.col("id")).alias("k"), "id")
    path = f"{tempfile.mkdtemp(prefix='layout-')}/hot"
    LY.cluster_by_index(df, ["k"], "BTREE", path, partitions=4)
    ranges = LY.file_ranges(spark, path, "k")
    assert ranges.agg(F.max("rows")).first()[0] < 2000 and LY.ranges_disjoint(ranges).first().disjoint


def test_views_in_any_order_under_the_source_names(spark, tiny):
    """Definitions made up for the test: views before those they read, cycles, and tables that do not exist."""
    specs = shop_specs(spark, tiny, ["payments"])
    target, naming = L.fresh_target(spark, "ordered"), M.Naming((("payments", "charges"),), {"payments": (("payment_id", "charge_id"),)})
    M.migrate_database(spark, source(spark, tiny), specs, target, [], {}, naming=naming)
    definitions = {
        "top": "WITH m AS (SELECT * FROM {ns}.middle) SELECT count(*) AS n FROM m WHERE payment_id IN (SELECT payment_id FROM {ns}.low)",
        "middle": "SELECT payment_id, '{{ns}}.loop' AS text FROM {ns}.low", "low": "SELECT payment_id FROM {ns}.payments",
        "self": "SELECT * FROM {ns}.self", "left": "SELECT * FROM {ns}.right, {ns}.nowhere", "right": "SELECT * FROM {ns}.third", "third": "SELECT * FROM {ns}.left",
        "above": "SELECT * FROM {ns}.left", "broken": "SELECT FROM (", "lost": "SELECT * FROM {ns}.nowhere",
    }
    names = M.source_names(target, specs, naming)
    for _ in range(2):
        status = {r.view_name: r.status for r in M.create_views(target, definitions, names).collect()}
        assert status == dict.fromkeys(("top", "middle", "low"), "created") | dict.fromkeys(("self", "left", "right", "third"), "cycle") | dict.fromkeys(("above", "broken", "lost"), "failed")
    assert spark.table(f"{target.namespace}.top").first().n == target.table("charges").read().count()
