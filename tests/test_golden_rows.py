"""Nine hand-checkable rows on the boundaries of every score."""

from __future__ import annotations

import pytest

from retailscope.operators.enrich import enrich_with_statistics
from retailscope.plans import reports
from tests.builders import labels, records

# id: (amount, frequency, previous, rating, subscription, discount, promo)
INPUT = {
    1: (100.0, "Weekly", 50, 5.0, "Yes", "No", "No"),
    2: (20.0, "Annually", 0, 2.5, "No", "Yes", "Yes"),
    3: (50.0, "Bi-Weekly", 30, 4.0, "No", "Yes", "No"),
    4: (50.0, "Fortnightly", 10, None, "Yes", "No", "No"),
    5: (25.0, "Monthly", 40, 3.0, "No", "No", "Yes"),
    6: (75.0, "Quarterly", 14, 3.5, "No", "Yes", "Yes"),
    7: (30.0, "Every 3 Months", 15, 3.75, "No", "Yes", "Yes"),
    8: (60.0, "Annually", 25, 4.5, None, None, "yes"),
    9: (40.0, "Weekly", 20, 4.0, "No", "Yes", "Yes"),
}

# id: (revenue, dependency, satisfaction, index A, index B, tier, risk, segment), scores to 4 decimals
EXPECTED = {
    1: (5200.0, 0, 1.0, 1.0, 1.0, "Premium", 0, "Loyal Organic"),
    2: (20.0, 2, 0.0, 0.0, 0.0, "Low", 1, "Casual Promo-Driven"),
    3: (1300.0, 1, 0.6, 0.4716, 0.4338, "High", 0, "Loyal Promo-Driven"),
    4: (1300.0, 0, 0.55, 0.4216, 0.5413, "High", 0, "Loyal Organic"),
    5: (300.0, 1, 0.2, 0.4755, 0.2166, "Medium", 0, "Loyal Promo-Driven"),
    6: (300.0, 2, 0.4, 0.1606, 0.1616, "Medium", 1, "Casual Promo-Driven"),
    7: (120.0, 2, 0.5, 0.1706, 0.1827, "Low", 0, "Casual Promo-Driven"),
    8: (60.0, 0, 0.8, 0.25, 0.5331, "Low", 0, "Casual Organic"),
    9: (2080.0, 2, 0.6, 0.55, 0.3691, "Premium", 0, "Loyal Promo-Driven"),
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        {
            "customer_id": i,
            "purchase_amount_usd": amount,
            "frequency_of_purchases": freq,
            "previous_purchases": prev,
            "review_rating": rating,
            "subscription_status": sub,
            "discount_applied": disc,
            "promo_code_used": promo,
        }
        for i, (amount, freq, prev, rating, sub, disc, promo) in INPUT.items()
    ]
    return enrich_with_statistics(records(spark, rows), labels(spark))


def test_statistics(golden):
    _, stats = golden
    assert stats.rating_median == pytest.approx(3.875)
    assert (stats.revenue_q1, stats.revenue_q2, stats.revenue_q3) == pytest.approx((120.0, 300.0, 1300.0))
    assert stats.loyalty_a_median == pytest.approx(0.4216, abs=1e-4)


def test_rows(golden):
    enriched, _ = golden
    got = {
        r["customer_id"]: r
        for r in enriched.select(
            "customer_id",
            "review_rating",
            "est_annual_revenue",
            "promo_dependency_score",
            "satisfaction_score",
            "loyalty_index_a",
            "loyalty_index_b",
            "value_tier",
            "retention_risk",
            "segment",
        ).collect()
    }
    assert got[4]["review_rating"] == pytest.approx(3.875)
    for i, (rev, dep, sat, a, b, tier, risk, seg) in EXPECTED.items():
        r = got[i]
        assert r["est_annual_revenue"] == rev
        assert r["promo_dependency_score"] == dep
        assert r["satisfaction_score"] == pytest.approx(sat, abs=1e-4)
        assert r["loyalty_index_a"] == pytest.approx(a, abs=1e-4)
        assert r["loyalty_index_b"] == pytest.approx(b, abs=1e-4)
        assert (r["value_tier"], r["retention_risk"], r["segment"]) == (tier, risk, seg), i


def test_sunset_candidates_keep_only_the_boundary_row(golden):
    enriched, _ = golden
    ids = [r["customer_id"] for r in reports.promo_sunset_candidates(enriched).collect()]
    assert ids == [3]


def test_output_columns_in_export_order(golden):
    enriched, _ = golden
    assert enriched.columns[:3] == ["customer_id", "age", "gender"]
    assert enriched.columns[18:] == [
        "discount_flag", "promo_flag", "subscriber_flag", "purchase_freq_annual", "est_annual_revenue",
        "promo_dependency_score", "satisfaction_score", "loyalty_index_a", "loyalty_index_b",
        "value_tier", "retention_risk", "organic_buyer", "segment",
    ]
