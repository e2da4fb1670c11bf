"""Streaming jobs reach the batch result, across a stop and restart and a replayed micro-batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from retailscope.operators.snapshot import latest_per_customer
from retailscope.sources.tables import read_frequency_labels, read_shopper_records
from retailscope.streaming.risk_alerts import RISK_ALERTS_SQL, start_risk_alerts
from retailscope.streaming.snapshot import start_snapshot_stream
from tests.builders import labels as make_labels
from tests.builders import records
from tests.compare import assert_rows_equal, duckdb_rows


def _land(table, landing: str, parts: list[list[int]], start: int = 0) -> None:
    """Write row subsets of ``table`` as separate Parquet files, in order."""
    for i, idx in enumerate(parts):
        pq.write_table(table.take(idx), os.path.join(landing, f"part-{start + i:03d}.parquet"))


def _same(a, b, context):
    assert_rows_equal([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], context=context)


def test_snapshot_stream_with_restart_and_replay(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(data_dir, "shopper_records.parquet"))
    n = table.num_rows
    # Later rows first, so late arrivals with older export times are exercised.
    order = list(range(n // 2, n)) + list(range(n // 2))
    parts = [order[: n // 3], order[n // 3 : 2 * n // 3], order[2 * n // 3 :]]
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="snap-")
    _land(table, landing, parts[:1])
    query, sink = start_snapshot_stream(spark, landing, out, max_files_per_trigger=1, merge_every=2)
    query.awaitTermination()
    _land(table, landing, parts[1:], start=1)
    query, sink = start_snapshot_stream(spark, landing, out, max_files_per_trigger=1, merge_every=2)
    query.awaitTermination()
    expected = latest_per_customer(read_shopper_records(spark, data_dir))
    _same(sink.snapshot(spark), expected, "snapshot")
    # Replaying the last micro-batch leaves the snapshot unchanged.
    last_batch = spark.read.parquet(os.path.join(landing, "part-002.parquet"))
    sink(last_batch, 2)
    _same(sink.snapshot(spark), expected, "snapshot after replay")
    sink(last_batch, 3)
    _same(sink.snapshot(spark), expected, "snapshot after another merge")


def test_risk_alerts_with_restart_and_late_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(data_dir, "shopper_records.parquet"))
    order = list(range(table.num_rows))[::-1]
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="alerts-")
    labels = read_frequency_labels(spark, data_dir)
    for start in range(3):
        _land(table, landing, [order[start::3]], start=start)
        query, sink = start_risk_alerts(spark, landing, labels, out, max_files_per_trigger=1)
        query.awaitTermination()
    columns, expected = duckdb_rows(data_dir, RISK_ALERTS_SQL)
    alerts = sink.alerts(spark)
    assert alerts.columns == columns
    assert_rows_equal([tuple(r) for r in alerts.collect()], expected, context="alerts")


def test_late_rows_correct_and_withdraw_alerts(spark):
    at_risk = {"customer_id": 7, "discount_applied": "Yes", "review_rating": 3.0, "frequency_of_purchases": "Annually"}
    days = [dt.datetime(2026, 4, day) for day in range(1, 6)]
    steps = [
        ([(days[2], at_risk)], {(days[2], None)}),
        ([(days[1], {"customer_id": 7})], {(days[2], days[1])}),
        ([(days[0], at_risk), (days[0], at_risk)], {(days[0], None), (days[2], days[1])}),
        ([(days[1] + dt.timedelta(hours=1), at_risk)], {(days[0], None), (days[1] + dt.timedelta(hours=1), days[1])}),
    ]
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="alerts-")
    for rows, expected in steps:
        records(spark, [{**row, "exported_at": at} for at, row in rows]).write.mode("append").parquet(landing)
        query, sink = start_risk_alerts(spark, landing, make_labels(spark), out)
        query.awaitTermination()
        assert {(r.exported_at, r.previous_exported_at) for r in sink.alerts(spark).collect()} == expected
