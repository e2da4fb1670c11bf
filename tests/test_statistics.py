"""Medians and quartiles from counted values equal those over the rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retailscope.operators.enrich import base_features
from retailscope.operators.statistics import compute_feature_statistics, exact_percentiles, loyalty_index_a
from tests.builders import labels, records


def test_statistics_match_percentiles_over_rows(spark):
    rnd = random.Random(7)
    kinds = ["Weekly", "Monthly", "Quarterly", "Annually"]
    rows = [
        {
            "purchase_amount_usd": float(rnd.randint(20, 60)),
            "previous_purchases": rnd.choice([None, *range(1, 40)]),
            "review_rating": rnd.choice([None, float("nan"), 2.5, 3.1, 4.4, 5.0]),
            "frequency_of_purchases": rnd.choice(kinds),
        }
        for _ in range(301)
    ]
    base = base_features(records(spark, rows), labels(spark)).cache()
    stats = compute_feature_statistics(base)
    index_a = loyalty_index_a(stats.previous_min, stats.previous_max, stats.freq_min, stats.freq_max)
    quartiles = F.percentile("est_annual_revenue", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    expected = base.agg(F.median("review_rating"), quartiles, F.median(index_a)).first()
    assert (stats.rating_median, [stats.revenue_q1, stats.revenue_q2, stats.revenue_q3], stats.loyalty_a_median) == tuple(expected)


def test_percentiles_of_no_values(spark):
    assert exact_percentiles(spark.createDataFrame([(None,)], "x double"), "x", [0.5], "m").first()["m"] is None
