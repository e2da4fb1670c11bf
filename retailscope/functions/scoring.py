"""Scores, scalings, bands and tiers as Column expressions.

Whole-table statistics (medians, bounds, quartiles) come in as Python numbers
and are inlined as literals, so each score is a plain projection that stays
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailscope.config import DEFAULT_CONFIG, SegmentationConfig


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_double(col: Column | str) -> Column:
    """NaN becomes NULL, so that it counts as missing and is ignored by statistics."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def annual_revenue(amount: Column | str, annual_frequency: Column | str) -> Column:
    """Purchase amount times the yearly purchase count; NULL if either is NULL."""
    return _c(amount) * _c(annual_frequency)


def satisfaction(rating: Column | str, config: SegmentationConfig = DEFAULT_CONFIG) -> Column:
    """Rating rescaled from the fixed range to 0..1, not clamped."""
    span = config.rating_high - config.rating_low
    return (_c(rating) - F.lit(config.rating_low)) / F.lit(span)


def min_max_norm(col: Column | str, low, high) -> Column:
    """``(x - low) / (high - low)``; NULL when the bounds are NULL or equal.

    ``low`` and ``high`` are the observed bounds as Python numbers. Integer
    bounds keep the subtraction in integers, as the source column is.
    """
    if low is None or high is None or high == low:
        return F.lit(None).cast("double")
    return (_c(col) - F.lit(low)) / F.lit(float(high - low))


def weighted_sum(terms: Sequence[Column], weights: Sequence[float]) -> Column:
    """``w1*t1 + w2*t2 + ...`` in double precision, added left to right."""
    total = None
    for term, weight in zip(terms, weights, strict=True):
        part = F.lit(float(weight)) * term
        total = part if total is None else total + part
    return total


def value_tier(
    revenue: Column | str,
    q1: float,
    q2: float,
    q3: float,
    labels: Sequence[str] = DEFAULT_CONFIG.tier_labels,
) -> Column:
    """Quartile tier by value: ``<= q1``, ``<= q2``, ``<= q3``, ``> q3``; NULL revenue gives NULL."""
    r = _c(revenue)
    if q1 is None:
        return F.lit(None).cast("string")
    return (
        F.when(r <= F.lit(q1), F.lit(labels[0]))
        .when(r <= F.lit(q2), F.lit(labels[1]))
        .when(r <= F.lit(q3), F.lit(labels[2]))
        .when(r > F.lit(q3), F.lit(labels[3]))
    )


def age_band(age: Column | str, config: SegmentationConfig = DEFAULT_CONFIG) -> Column:
    """First-match age bands; a NULL age falls through to the last band."""
    a = _c(age)
    b1, b2, b3 = config.age_band_bounds
    l1, l2, l3, l4 = config.age_band_labels
    return F.when(a < b1, l1).when(a < b2, l2).when(a < b3, l3).otherwise(l4)


def segment(
    loyalty_index: Column | str,
    organic: Column | str,
    median: float | None,
    config: SegmentationConfig = DEFAULT_CONFIG,
) -> Column:
    """Loyal or casual by the index median, crossed with organic or promotion-driven."""
    idx = _c(loyalty_index)
    org = _c(organic)
    if median is None:
        return F.lit(None).cast("string")
    m = F.lit(float(median))
    loyal_org, loyal_promo, casual_org, casual_promo = config.segment_labels
    return (
        F.when((idx >= m) & (org == 1), loyal_org)
        .when((idx >= m) & (org == 0), loyal_promo)
        .when((idx < m) & (org == 1), casual_org)
        .when((idx < m) & (org == 0), casual_promo)
    )
