"""Approximate variants for tables too large for exact quantiles or distinct counts.

``percentile_approx`` and ``approx_count_distinct`` keep fixed-size sketches
per task (a Greenwald-Khanna summary and a HyperLogLog++ register set), so
their memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.config import DEFAULT_CONFIG, SegmentationConfig
from retailscope.functions.rounding import round_half_even
from retailscope.functions.scoring import value_tier

# Rank error of percentile_approx is at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch: 2^15 registers, a
# standard error of about 0.6%, so a 2% error bound holds at 3.5 sigma.
DISTINCT_RSD = 0.0075


def approx_revenue_quartiles(base: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> list[float | None]:
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    row = base.agg(F.percentile_approx("est_annual_revenue", probs, accuracy).alias("q")).first()
    return list(row["q"]) if row["q"] is not None else [None, None, None]


def approx_value_tier(
    base: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Add ``value_tier`` by approximate revenue quartiles (observed revenues as edges)."""
    q1, q2, q3 = approx_revenue_quartiles(base, accuracy)
    return base.withColumn("value_tier", value_tier("est_annual_revenue", q1, q2, q3, config.tier_labels))


def approx_revenue_stats(customers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact mean and maximum, approximate median, all rounded half-even to whole dollars."""
    return customers.agg(
        round_half_even(F.avg("est_annual_revenue"), 0).alias("mean_revenue"),
        round_half_even(F.percentile_approx("est_annual_revenue", F.lit(0.5), accuracy), 0).alias(
            "median_revenue"
        ),
        round_half_even(F.max("est_annual_revenue"), 0).alias("max_revenue"),
    )


def approx_distinct_customers(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row count, estimated distinct customers, and the implied share of repeated rows."""
    counts = records.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_distinct_customers"),
    )
    return counts.withColumn(
        "repeat_share",
        F.lit(1.0) - F.try_divide(F.col("approx_distinct_customers"), F.col("row_count")),
    )
