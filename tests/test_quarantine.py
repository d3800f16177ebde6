"""Replays of quarantined rows: what is repaired, and that a stopped replay can be run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferry.functions import values as V
from ferry.jobs import loads as L
from ferry.jobs.common import shop_specs, table
from ferry.plans import migrate as M
from ferry.plans import quarantine as Q
from ferry.plans.targets import TargetTable


@pytest.fixture
def migrated(spark, sf001):
    spec = shop_specs(spark, sf001, ["merchants"])["merchants"]
    target = L.fresh_target(spark, "replay")
    source = table(spark, sf001, "merchants")
    # Rows made up for the test: a long name of 4-byte letters, two impossible dates, one of them with a NULL name, and an exact copy.
    extra = source.limit(1).withColumns({"merchant_id": F.lit(-1).cast("bigint"), "legal_name": F.lit("\U0001f600" * 70), "created_at": F.lit("2024-13-01 00:00:00"),
                                         "tier": F.lit("basic"), "status": F.lit("active"), "country": F.lit("DE")})
    lost = extra.withColumns({"merchant_id": F.lit(-2).cast("bigint"), "legal_name": F.lit(None).cast("string")})
    source = source.union(extra).union(extra).union(lost)
    M.migrate_table(source, spec, target)
    return target, spec, source.count()


def state(target) -> tuple[int, int]:
    return target.table("merchants").read().count(), target.table("merchants__quarantine").read().count()


def test_replay_repairs_and_keeps_the_rest(spark, migrated):
    target, spec, total = migrated
    loaded, quarantined = state(target)
    before = target.table("merchants__quarantine").read().where("raw_merchant_id = -2").collect()
    report = Q.replay_quarantine(target, spec).first()
    assert report.quarantined_rows == quarantined and report.repaired_rows >= 2
    assert state(target) == (loaded + report.repaired_rows, report.remaining_rows) and sum(state(target)) == total
    mended = target.table("merchants").read().where("merchant_id = -1").collect()
    assert [(r.legal_name, str(r.created_at)) for r in mended] == [("\U0001f600" * 64, V.ZERO_TIMESTAMP)] * 2
    left = target.table("merchants__quarantine").read()
    assert left.where("raw_merchant_id = -2").collect() == before
    assert left.where("size(reasons) = 0").isEmpty()
    again = Q.replay_quarantine(target, spec).first()
    assert (again.repaired_rows, again.remaining_rows) == (0, report.remaining_rows)


@pytest.mark.parametrize("step", ["append", "point_at", "set_property"])
@pytest.mark.parametrize("done", [False, True])
def test_a_stopped_replay_can_be_run_again(spark, migrated, monkeypatch, step, done):
    """The replay stops before or after its append, its switch of the quarantine, or its last mark."""
    target, spec, total = migrated
    real = getattr(TargetTable, step)

    def stopping(self, *args):
        if step == "set_property" and args[1]:
            return real(self, *args)
        if done:
            real(self, *args)
        raise OSError("stopped")

    monkeypatch.setattr(TargetTable, step, stopping)
    with pytest.raises(OSError, match="stopped"):
        Q.replay_quarantine(target, spec)
    monkeypatch.undo()
    report = Q.replay_quarantine(target, spec).first()
    assert sum(state(target)) == total
    assert target.table("merchants").read().where("merchant_id = -1").count() == 2
    assert state(target)[1] == report.remaining_rows


def test_a_half_written_append_is_replaced(spark, migrated, monkeypatch):
    target, spec, total = migrated
    real = TargetTable.append

    def half(self, rows):
        real(self, rows.limit(1))
        raise OSError("stopped")

    monkeypatch.setattr(TargetTable, "append", half)
    with pytest.raises(OSError, match="stopped"):
        Q.replay_quarantine(target, spec)
    monkeypatch.undo()
    Q.replay_quarantine(target, spec)
    assert sum(state(target)) == total and target.table("merchants").read().where("merchant_id = -1").count() == 2
