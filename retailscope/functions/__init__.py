"""Column-level building blocks: every helper returns a JVM-side ``Column``."""

from retailscope.functions.flags import organic_buyer, promo_dependency, retention_risk, yes_flag
from retailscope.functions.rounding import round_half_even, round_half_up
from retailscope.functions.scoring import (
    age_band,
    annual_revenue,
    clean_double,
    min_max_norm,
    satisfaction,
    value_tier,
    weighted_sum,
)

__all__ = [
    "age_band",
    "annual_revenue",
    "clean_double",
    "min_max_norm",
    "organic_buyer",
    "promo_dependency",
    "retention_risk",
    "round_half_even",
    "round_half_up",
    "satisfaction",
    "value_tier",
    "weighted_sum",
    "yes_flag",
]
