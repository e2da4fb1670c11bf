"""How much work the customer jobs leave to one task or to the shuffle. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from retailscope.operators.history import version_history
from retailscope.operators.snapshot import latest_per_customer, parts_for, split_crowded
from retailscope.plans.drift import export_drift
from retailscope.plans.refresh import merge_records
from retailscope.streaming.risk_alerts import start_risk_alerts
from retailscope.streaming.snapshot import start_snapshot_stream
from tests.builders import labels, records

START = dt.datetime(2026, 4, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _versions(spark):
    """Fifty customers with few versions, and one with three hundred, some of them on one day."""
    rnd = random.Random(3)
    rows = [{"customer_id": c, "exported_at": START + dt.timedelta(hours=rnd.randrange(400))} for c in [*range(50)] * 3 + [99] * 300]
    # The age follows from customer and time, so that rows equal in both are copies.
    return records(spark, [{**r, "age": 20 + (r["customer_id"] + r["exported_at"].day) % 3} for r in rows])


def _rows(df) -> list:
    return sorted(map(str, df.collect()))


def test_newest_versions_are_not_sorted_before_the_shuffle(spark):
    versions = _versions(spark)
    latest = latest_per_customer(versions)
    before_shuffle = _plan(latest).rpartition("Exchange")[2]
    assert "Sort" not in before_shuffle
    assert _rows(latest) == _rows(latest_per_customer(versions, crowded=100))
    assert latest.count() == 51


def test_parts_of_the_shuffle_keep_their_size(spark):
    versions = _versions(spark)
    few, _ = split_crowded(versions, part_records=30)
    assert few.rdd.getNumPartitions() == 15
    assert _rows(few) == _rows(versions)
    assert [parts_for(n) for n in (0, 5_000_000, 50_000_000, 300_000_000, 4_000_000_000)] == [0, 10, 100, 200, 2000]


def test_merged_records_are_not_sorted_before_the_shuffle(spark):
    usable = _versions(spark).selectExpr("*", "false as is_new", "'a' as file_name", "1L as line_no")
    assert "Sort" not in _plan(merge_records(usable)).rpartition("Exchange")[2]


def test_history_shuffles_versions_once(spark):
    versions = _versions(spark)
    history = version_history(versions)
    assert _plan(history).count("Exchange") == 1
    assert _rows(history) == _rows(version_history(versions, crowded=100))


def test_snapshot_of_one_micro_batch_is_read_as_it_is(spark, tmp_path):
    versions = _versions(spark)
    versions.write.parquet(str(tmp_path / "landing"))
    query, sink = start_snapshot_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    query.awaitTermination()
    snapshot = sink.snapshot(spark)
    assert "Exchange" not in _plan(snapshot)
    assert _rows(snapshot) == _rows(latest_per_customer(versions))


def test_risk_alerts_keep_their_state_on_disk(spark, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    _versions(spark).write.parquet(str(tmp_path / "landing"))
    query, _ = start_risk_alerts(spark, str(tmp_path / "landing"), labels(spark), str(tmp_path / "out"))
    query.awaitTermination()
    [state] = query.recentProgress[0]["stateOperators"]
    assert state["numRowsTotal"] == 51
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert spark.conf.get(key, None) == before


def test_drift_reads_columns_and_never_takes_rows_apart(spark):
    versions = _versions(spark)
    drift = export_drift(versions.where("customer_id < 50"), versions)
    assert "inline" not in _plan(drift)
    assert {r.column_name: r.distance for r in drift.collect()}["color"] == 0
