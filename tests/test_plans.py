"""Plan shape and invariants: the properties that keep the jobs cheap at scale."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retailscope.operators.enrich import enrich
from retailscope.plans import runs
from retailscope.sources.tables import read_frequency_labels, read_shopper_records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

LAZY_QUERIES = [
    "tier_profile", "segment_repeat_profile", "ideal_customer_profile", "season_category_tenure",
    "low_tenure_entry_points", "geo_organic_index", "geo_promo_heavy", "promo_sunset_candidates",
    "category_funnel", "kpi_strip", "value_pyramid", "tier_gap", "segment_cards", "geo_leaderboard",
    "geo_standout", "category_cards", "category_extremes", "revenue_stats", "promo_distribution",
    "loyalty_correlation", "risk_rate", "organic_rate", "segment_summary", "segment_contrast",
    "season_tenure", "geo_organic_top", "null_profile", "flag_value_profile", "duplicate_customer_ids",
    "impute_median", "segment", "value_tier", "csv_rejected_lines", "approx_distinct_customers",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_in_plan(spark, sf, name):
    plan = _plan(getattr(runs, name)(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_enrichment_never_shuffles_customer_rows(spark, sf):
    plan = _plan(runs.customers(spark, sf))
    assert "Exchange" not in plan and "Window" not in plan and "Join" not in plan, plan


def test_windows_only_on_aggregated_rows(spark, sf):
    for name in ("geo_leaderboard", "value_pyramid"):
        plan = _plan(getattr(runs, name)(spark, sf))
        window_at = plan.find("Window")
        assert window_at >= 0
        below = plan[window_at:]
        assert "HashAggregate" in below or "TakeOrderedAndProject" in below, plan


def test_filters_and_columns_reach_the_scan(spark, sf):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(runs.promo_sunset_candidates(spark, sf))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters: ") :].split("]")[0]
    assert "GreaterThanOrEqual(previous_purchases,30)" in pushed, pushed
    plan = _plan(runs.kpi_strip(spark, sf))
    read_schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "item_purchased" not in read_schema and "color" not in read_schema, read_schema


def test_top_k_reports_do_not_sort_everything(spark, sf):
    plan = _plan(runs.promo_sunset_candidates(spark, sf))
    assert "TakeOrderedAndProject" in plan, plan


def test_invariants_and_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    records = read_shopper_records(spark, data_dir)
    labels = read_frequency_labels(spark, data_dir)
    enriched = enrich(records, labels)
    n = records.count()
    assert enriched.count() == n
    tiers = enriched.groupBy("value_tier").count().collect()
    segments = enriched.groupBy("segment").count().collect()
    assert sum(r["count"] for r in tiers) == n and sum(r["count"] for r in segments) == n
    assert enriched.filter((F.col("retention_risk") == 1) & (F.col("organic_buyer") == 1)).count() == 0
    shuffled = enrich(records.repartition(13, "location"), labels)
    assert shuffled.exceptAll(enriched).count() == 0 and enriched.exceptAll(shuffled).count() == 0
