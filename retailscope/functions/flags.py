"""0/1 flags built from the Yes/No answers and the derived scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailscope.config import DEFAULT_CONFIG, SegmentationConfig


def yes_flag(answer: Column | str, yes_value: str = DEFAULT_CONFIG.yes_value) -> Column:
    """1 when the answer is exactly ``yes_value`` (case and spaces count), else 0; never NULL."""
    col = F.col(answer) if isinstance(answer, str) else answer
    return col.eqNullSafe(F.lit(yes_value)).cast("int")


def promo_dependency(discount_flag: Column | str, promo_flag: Column | str) -> Column:
    """Number of promotion levers used: 0, 1 or 2."""
    d = F.col(discount_flag) if isinstance(discount_flag, str) else discount_flag
    p = F.col(promo_flag) if isinstance(promo_flag, str) else promo_flag
    return d + p


def organic_buyer(discount_flag: Column | str, promo_flag: Column | str) -> Column:
    """1 when neither lever was used."""
    d = F.col(discount_flag) if isinstance(discount_flag, str) else discount_flag
    p = F.col(promo_flag) if isinstance(promo_flag, str) else promo_flag
    return ((d == 0) & (p == 0)).cast("int")


def retention_risk(
    dependency: Column | str,
    satisfaction: Column | str,
    annual_frequency: Column | str,
    config: SegmentationConfig = DEFAULT_CONFIG,
) -> Column:
    """1 for promotion-reliant, dissatisfied, infrequent buyers; a NULL operand gives 0."""
    dep = F.col(dependency) if isinstance(dependency, str) else dependency
    sat = F.col(satisfaction) if isinstance(satisfaction, str) else satisfaction
    freq = F.col(annual_frequency) if isinstance(annual_frequency, str) else annual_frequency
    at_risk = (
        (dep >= config.risk_min_dependency)
        & (sat < F.lit(config.risk_satisfaction_below))
        & (freq <= config.risk_max_frequency)
    )
    return F.when(at_risk, F.lit(1)).otherwise(F.lit(0))
