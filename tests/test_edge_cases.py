"""Degenerate and dirty inputs built in the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from retailscope.errors import RepeatedQuartileEdgesError, UnmappedFrequencyError
from retailscope.functions.scoring import age_band
from retailscope.operators.enrich import base_features, check_labels, enrich, unmapped_frequency_labels
from retailscope.plans import reports
from retailscope.sources.lookup import with_annual_frequency
from tests.builders import labels, records


def _spread(n: int, **row):
    """n rows with distinct revenues so that quartile edges never repeat."""
    return [{"purchase_amount_usd": float(10 + i), **row} for i in range(n)]


def test_unknown_and_missing_labels_are_listed_and_stop_the_run(spark):
    rows = _spread(8) + [
        {"frequency_of_purchases": "Daily"},
        {"frequency_of_purchases": "weekly"},
        {"frequency_of_purchases": None},
    ]
    df = records(spark, rows)
    listed = {(r["label"], r["row_count"]) for r in unmapped_frequency_labels(base_features(df, labels(spark))).collect()}
    assert listed == {("Daily", 1), ("weekly", 1), (None, 1)}
    with pytest.raises(UnmappedFrequencyError) as err:
        enrich(df, labels(spark))
    assert {r["label"] for r in err.value.labels.collect()} == {"Daily", "weekly", None}


def test_error_holds_every_unmapped_label(spark):
    # Made-up bad labels: "Daily" on three rows, then 1,200 labels on one row each.
    rows = [{"frequency_of_purchases": "Daily"}] * 3 + [{"frequency_of_purchases": f"Label {i}"} for i in range(1200)]
    with pytest.raises(UnmappedFrequencyError) as err:
        check_labels(base_features(records(spark, rows), labels(spark)))
    assert "'Daily': 3, 'Label 0': 1" in str(err.value) and str(err.value).endswith("and others")
    assert err.value.labels.count() == 1201


@pytest.mark.parametrize("max_entries", [1, 100])
def test_repeated_label_behaves_alike_at_any_table_size(spark, max_entries):
    lookup = spark.createDataFrame([("Weekly", 52), ("Weekly", 50), ("Monthly", 12), (None, 3)], "label string, purchases_per_year int")
    rows = records(spark, [{"frequency_of_purchases": f} for f in ("Weekly", "Monthly", "Daily", None)])
    found = with_annual_frequency(rows, lookup, max_entries=max_entries).orderBy("customer_id").collect()
    assert [r["purchase_freq_annual"] for r in found] == [52, 12, None, None]


def test_low_rating_is_not_clamped(spark):
    df = records(spark, _spread(5) + [{"review_rating": 1.0, "purchase_amount_usd": 1.0}])
    row = enrich(df, labels(spark)).filter(F.col("purchase_amount_usd") == 1.0).first()
    assert row["satisfaction_score"] == pytest.approx(-0.6)


def test_constant_history_gives_null_index_and_segment(spark):
    df = records(spark, _spread(6, previous_purchases=7))
    out = enrich(df, labels(spark)).collect()
    assert all(r["loyalty_index_a"] is None and r["segment"] is None for r in out)


def test_tiers_cut_on_values_not_ranks(spark):
    revenues = [1, 2, 2, 2, 3, 4, 5, 9]
    df = records(spark, [{"purchase_amount_usd": float(v), "frequency_of_purchases": "Annually"} for v in revenues])
    counts = {r["value_tier"]: r["count"] for r in enrich(df, labels(spark)).groupBy("value_tier").count().collect()}
    assert counts == {"Low": 4, "High": 2, "Premium": 2}


def test_repeated_edges_stop_the_run(spark):
    df = records(spark, [{"purchase_amount_usd": float(v), "frequency_of_purchases": "Annually"} for v in [1, 1, 1, 1, 2]])
    with pytest.raises(RepeatedQuartileEdgesError):
        enrich(df, labels(spark))


def test_null_amount(spark):
    df = records(spark, _spread(6) + [{"purchase_amount_usd": None}])
    row = enrich(df, labels(spark)).filter(F.col("purchase_amount_usd").isNull()).first()
    assert row["est_annual_revenue"] is None and row["loyalty_index_b"] is None and row["value_tier"] is None


def test_age_bands(spark):
    df = records(spark, [{"age": a} for a in [17, 29, 30, 44, 45, 59, 60, None]])
    counts = {r["b"]: r["count"] for r in df.select(age_band("age").alias("b")).groupBy("b").count().collect()}
    assert counts == {"18-29": 2, "30-44": 2, "45-59": 2, "60+": 2}


def test_minimum_group_sizes(spark):
    rows = []
    for loc, n in [("A", 49), ("B", 50)]:
        rows += [{"location": loc, "purchase_amount_usd": float(10 + i % 40)} for i in range(n)]
    df = enrich(records(spark, rows), labels(spark))
    assert [r["location"] for r in reports.geo_organic_index(df).collect()] == ["B"]
    low = []
    for season, n in [("Fall", 29), ("Winter", 30)]:
        low += [{"season": season, "previous_purchases": 5 + i % 3, "purchase_amount_usd": float(10 + i)} for i in range(n)]
    df = enrich(records(spark, low), labels(spark))
    assert [r["season"] for r in reports.low_tenure_entry_points(df).collect()] == ["Winter"]
    ideal = []
    for pay, n in [("Cash", 9), ("Card", 10)]:
        ideal += [
            {"payment_method": pay, "previous_purchases": 50, "subscription_status": "Yes",
             "frequency_of_purchases": "Weekly", "purchase_amount_usd": float(10 + i)}
            for i in range(n)
        ]
    ideal += [
        {"previous_purchases": 1, "frequency_of_purchases": "Annually", "purchase_amount_usd": float(100 + i)}
        for i in range(19)
    ]
    df = enrich(records(spark, ideal), labels(spark))
    assert [r["payment_method"] for r in reports.ideal_customer_profile(df).collect()] == ["Card"]


def test_promo_heavy_threshold_uses_the_rounded_mean(spark):
    # 250 rows with mean dependency 1.004 (rounds to 1.0, excluded) and 50 rows with mean 2.
    rows = [{"location": "A", "discount_applied": "Yes", "promo_code_used": "No", "purchase_amount_usd": float(10 + i % 50)} for i in range(249)]
    rows += [{"location": "A", "discount_applied": "Yes", "promo_code_used": "Yes", "purchase_amount_usd": 20.0}]
    rows += [{"location": "B", "discount_applied": "Yes", "promo_code_used": "Yes", "purchase_amount_usd": float(10 + i)} for i in range(50)]
    df = enrich(records(spark, rows), labels(spark))
    assert [r["location"] for r in reports.geo_promo_heavy(df).collect()] == ["B"]


def test_sunset_ties_go_to_lowest_ids(spark):
    rows = [
        {"customer_id": 100 - i, "purchase_amount_usd": 50.0, "frequency_of_purchases": "Weekly",
         "previous_purchases": 45, "discount_applied": "Yes", "subscription_status": "Yes"}
        for i in range(21)
    ]
    rows += [
        {"customer_id": 1000 + i, "previous_purchases": 1 + i % 50, "purchase_amount_usd": float(5 + 7 * i),
         "frequency_of_purchases": "Weekly" if i % 2 else "Annually"}
        for i in range(60)
    ]
    df = enrich(records(spark, rows), labels(spark))
    ids = [r["customer_id"] for r in reports.promo_sunset_candidates(df).collect()]
    assert ids == sorted(100 - i for i in range(21))[:20]


def test_category_role_uses_the_unrounded_mean(spark):
    # Mean previous purchases 25.46: shown as 25.5 but below the 25.5 cutoff.
    prev = [25] * 27 + [26] * 23
    rows = [{"category": "Footwear", "previous_purchases": p, "purchase_amount_usd": float(10 + i)} for i, p in enumerate(prev)]
    df = enrich(records(spark, rows), labels(spark))
    row = reports.category_funnel(df).first()
    assert row["avg_prior_purchases"] == 25.5
    assert row["category_role"] == "Entry-Point Category"
    assert not math.isnan(row["avg_spend"])
