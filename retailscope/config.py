"""Weights, thresholds and labels of the segmentation model, in one frozen object.

Defaults are the model's published constants; every job takes a config so a
team can re-weight or re-threshold without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SegmentationConfig:
    # Text that counts as a yes in the three Yes/No answers; compared exactly.
    yes_value: str = "Yes"
    # Fixed rating range that the satisfaction score rescales to 0..1.
    rating_low: float = 2.5
    rating_high: float = 5.0
    # Loyalty index A: previous purchases, annual frequency, subscriber flag.
    loyalty_a_weights: tuple[float, float, float] = (0.50, 0.35, 0.15)
    # Loyalty index B: normalized revenue, satisfaction, independence from promotions.
    loyalty_b_weights: tuple[float, float, float] = (0.40, 0.35, 0.25)
    # Value tiers from the lowest to the highest revenue quartile.
    tier_labels: tuple[str, str, str, str] = ("Low", "Medium", "High", "Premium")
    # Retention risk: dependency >= min, satisfaction < below, annual frequency <= max.
    risk_min_dependency: int = 1
    risk_satisfaction_below: float = 0.5
    risk_max_frequency: int = 4
    # Segment labels: (loyal, organic), (loyal, promo), (casual, organic), (casual, promo).
    segment_labels: tuple[str, str, str, str] = (
        "Loyal Organic",
        "Loyal Promo-Driven",
        "Casual Organic",
        "Casual Promo-Driven",
    )
    # Age bands of the ideal-customer report: upper bounds (exclusive) and labels.
    age_band_bounds: tuple[int, int, int] = (30, 45, 60)
    age_band_labels: tuple[str, str, str, str] = ("18-29", "30-44", "45-59", "60+")
    # A lookup table larger than this is joined instead of inlined as a map literal.
    max_inline_labels: int = 10_000

    @property
    def tier_order(self) -> dict[str, int]:
        return {label: i for i, label in enumerate(self.tier_labels)}


DEFAULT_CONFIG = SegmentationConfig()
