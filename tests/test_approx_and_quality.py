"""Approximate variants within their stated error, and data-quality queries against pandas."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from retailscope.operators import approx
from retailscope.operators.enrich import base_features
from retailscope.operators.snapshot import latest_per_customer
from retailscope.plans import runs
from retailscope.sources.tables import read_frequency_labels, read_shopper_records


def _revenues(spark, data_dir):
    base = base_features(read_shopper_records(spark, data_dir), read_frequency_labels(spark, data_dir))
    vals = np.array([r[0] for r in base.select("est_annual_revenue").dropna().collect()], dtype=float)
    return base, np.sort(vals)


def _rank_ok(sorted_vals, value, target, slack):
    lo = np.searchsorted(sorted_vals, value, side="left")
    hi = np.searchsorted(sorted_vals, value, side="right")
    return value in set(sorted_vals.tolist()) and lo - slack <= target <= hi + slack


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_quartiles_within_rank_error(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    base, vals = _revenues(spark, data_dir)
    n = len(vals)
    edges = approx.approx_revenue_quartiles(base)
    for k, e in enumerate(edges, start=1):
        assert _rank_ok(vals, e, 0.25 * k * n, 0.001 * n + 1), (k, e)
    tiers = runs.approx_value_tier(spark, data_dir)
    exact = runs.value_tier(spark, data_dir).withColumnRenamed("value_tier", "exact")
    joined = tiers.join(exact.select("customer_id", "exported_at", "exact").dropDuplicates(["customer_id", "exported_at"]), ["customer_id", "exported_at"])
    stats = runs.feature_statistics(spark, data_dir).first()
    exact_edges = [stats["revenue_q1"], stats["revenue_q2"], stats["revenue_q3"]]
    for r in joined.filter("value_tier <> exact").collect():
        rev = r["est_annual_revenue"]
        assert any(min(a, b) <= rev <= max(a, b) for a, b in zip(exact_edges, edges)), r


def test_approx_revenue_stats(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    _, vals = _revenues(spark, data_dir)
    row = runs.approx_revenue_stats(spark, data_dir).first()
    exact = runs.revenue_stats(spark, data_dir).first()
    assert row["mean_revenue"] == exact["mean_revenue"] and row["max_revenue"] == exact["max_revenue"]
    n = len(vals)
    lo = vals[max(0, int(n / 2 - 0.001 * n) - 1)]
    hi = vals[min(n - 1, int(n / 2 + 0.001 * n) + 1)]
    assert round(lo) - 1 <= row["median_revenue"] <= round(hi) + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_two_percent(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    row = runs.approx_distinct_customers(spark, data_dir).first()
    ids = pq.read_table(os.path.join(data_dir, "shopper_records.parquet"), columns=["customer_id"]).column(0)
    exact = len(set(ids.to_pylist()))
    assert abs(row["approx_distinct_customers"] - exact) <= 0.02 * exact
    assert row["row_count"] == len(ids)
    assert math.isclose(row["repeat_share"], 1 - row["approx_distinct_customers"] / row["row_count"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_latest_snapshot_against_pandas(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    pdf = pd.read_parquet(os.path.join(data_dir, "shopper_records.parquet"))
    best = pdf.sort_values(["customer_id", "exported_at"]).groupby("customer_id").tail(1)
    got = latest_per_customer(read_shopper_records(spark, data_dir))
    expected = {int(r.customer_id): pd.Timestamp(r.exported_at) for r in best.itertuples(index=False)}
    actual = {r["customer_id"]: pd.Timestamp(r["exported_at"]) for r in got.select("customer_id", "exported_at").collect()}
    assert actual == expected


def test_latest_snapshot_ignores_late_older_rows(spark):
    rows = [
        (1, "2026-01-05", "new"),
        (1, "2026-01-01", "old, arrived late"),
        (2, "2026-01-02", "only"),
        (2, "2026-01-02", "only"),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, d string, gender string").selectExpr(
        "customer_id", "gender", "cast(d as timestamp_ntz) as exported_at"
    )
    got = sorted(tuple(r) for r in latest_per_customer(df).select("customer_id", "gender").collect())
    assert got == [(1, "new"), (2, "only")]


def test_table_shape(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    shape = {r["stage"]: (r["row_count"], r["column_count"]) for r in runs.table_shape(spark, data_dir).collect()}
    n = pq.read_metadata(os.path.join(data_dir, "shopper_records.parquet")).num_rows
    assert shape == {"input": (n, 19), "output": (n, 31)}
