"""Promotion-driven customers against organic ones who are otherwise alike.

Only groups of alike customers are compared, never pairs of customers: one
grouped sum holds both sides of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.config import DEFAULT_CONFIG, SegmentationConfig
from retailscope.functions.scoring import age_band
from retailscope.operators.enrich import base_features

ALIKE = ["location", "category", "season", "gender", "age_band"]
MEASURES = ["purchase_amount_usd", "est_annual_revenue", "previous_purchases", "review_rating"]


def promo_effect(customers: DataFrame, labels: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Means of each measure over matched promotion-driven customers and over their organic counterparts.

    ``customers`` holds one record for each customer. A promotion-driven one is
    matched if an organic one has the same location, category, season, gender and
    age band, a missing value being one of its own; its counterpart is the mean of
    all these. A customer without a value for a measure doesn't count for it.
    """
    base = base_features(customers, labels, config).withColumn("age_band", age_band("age", config))
    rows = base.select(*ALIKE, (F.col("organic_buyer") == 1).alias("organic"), *(F.col(m).cast("double").alias(m) for m in MEASURES))
    rows = rows.unpivot([*ALIKE, "organic"], MEASURES, "measure", "value")
    organic = F.col("organic")
    groups = rows.groupBy("measure", *ALIKE).agg(
        F.count(F.when(~organic, F.col("value"))).alias("n"),
        F.sum(F.when(~organic, F.col("value"))).alias("total"),
        F.avg(F.when(organic, F.col("value"))).alias("counterpart"),
    )
    matched = F.col("counterpart").isNotNull()
    count = F.sum(F.when(matched, F.col("n")).otherwise(0))
    effect = groups.groupBy("measure").agg(
        count.alias("matched_customers"),
        F.sum(F.when(matched, 0).otherwise(F.col("n"))).alias("unmatched_customers"),
        F.try_divide(F.sum(F.when(matched, F.col("total"))), count).alias("promo_mean"),
        F.try_divide(F.sum(F.col("n") * F.col("counterpart")), count).alias("organic_mean"),
    )
    return effect.withColumn("difference", F.col("promo_mean") - F.col("organic_mean"))


_MEASURE_SQL = """
SELECT '{0}' AS measure, count(counterpart) AS matched_customers, count(*) - count(counterpart) AS unmatched_customers,
  avg({0}) FILTER (counterpart IS NOT NULL) AS promo_mean, avg(counterpart) AS organic_mean,
  avg({0}) FILTER (counterpart IS NOT NULL) - avg(counterpart) AS difference
FROM (
  SELECT p.{0}, (
    SELECT avg(o.{0}) FROM customers o
    WHERE o.organic AND o.location IS NOT DISTINCT FROM p.location AND o.category IS NOT DISTINCT FROM p.category
      AND o.season IS NOT DISTINCT FROM p.season AND o.gender IS NOT DISTINCT FROM p.gender AND o.age_band = p.age_band
  ) AS counterpart
  FROM customers p WHERE NOT p.organic AND p.{0} IS NOT NULL
) pairs"""
PROMO_EFFECT_SQL = f"""
WITH newest AS (
  SELECT DISTINCT ON (customer_id) * FROM shopper_records ORDER BY customer_id, exported_at DESC
),
customers AS (
  SELECT location, category, season, gender, purchase_amount_usd, CAST(previous_purchases AS DOUBLE) AS previous_purchases,
    purchase_amount_usd * purchases_per_year AS est_annual_revenue,
    CASE WHEN NOT isnan(review_rating) THEN review_rating END AS review_rating,
    CASE WHEN age < 30 THEN 1 WHEN age < 45 THEN 2 WHEN age < 60 THEN 3 ELSE 4 END AS age_band,
    discount_applied IS DISTINCT FROM 'Yes' AND promo_code_used IS DISTINCT FROM 'Yes' AS organic
  FROM newest LEFT JOIN frequency_labels ON label = frequency_of_purchases
)
{" UNION ALL ".join(_MEASURE_SQL.format(m) for m in MEASURES)}
"""
