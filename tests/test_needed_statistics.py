"""Single features compute only the statistics that they depend on."""

from __future__ import annotations

import os

import pytest

from retailscope.operators import statistics
from retailscope.operators.enrich import base_features
from retailscope.plans import runs
from tests.builders import labels, records

# Scans of the records that the statistics of each query take.
SCANS = {
    "impute_median": 1, "satisfaction_score": 1, "retention_risk": 1, "minmax_scale": 1, "loyalty_index_a": 1,
    "value_tier": 1, "loyalty_index_b": 2, "segment": 2, "table_shape": 2, "feature_statistics": 4,
}


@pytest.mark.parametrize("name", SCANS)
def test_scans(spark, data_root, monkeypatch, name):
    plans = []
    frame = type(spark.range(1))
    first = frame.first

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return first(df)

    monkeypatch.setattr(frame, "first", noted)
    getattr(runs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert sum(plan.count("Relation [") for plan in plans) == SCANS[name]


def test_parts_equal_the_whole(spark):
    rows = [{"review_rating": r, "previous_purchases": p, "purchase_amount_usd": a} for r, p, a in [(3.0, 1, 10.0), (None, 5, None), (4.5, None, 30.0), (5.0, 9, 70.0)]]
    base = base_features(records(spark, rows), labels(spark))
    whole = statistics.compute_feature_statistics(base)
    assert (whole.rating_median, whole.previous_max, whole.revenue_edges) == (4.5, 9, [120.0, 240.0, 360.0, 600.0, 840.0])
    for part in statistics.PARTS:
        some = statistics.compute_feature_statistics(base, parts=[part])
        found = {k: v for k, v in vars(some).items() if v}
        assert found and found.items() <= vars(whole).items()
