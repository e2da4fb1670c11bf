"""How far the loyal half of the customers depends on the weights of loyalty index A.

The index needs three values of a customer, so customers are first counted by
these; each choice of weights then ranks a few thousand counts, not customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.config import DEFAULT_CONFIG, SegmentationConfig
from retailscope.operators.enrich import base_features
from retailscope.operators.statistics import INDEX_KEYS

WEIGHTS = ["history_weight", "frequency_weight", "subscription_weight"]
# Whole numbers of any size that the bounds of two INT columns can give.
_WHOLE = "decimal(38,0)"


def _scaled(counts: DataFrame) -> DataFrame:
    """The counts with each term of the index as a whole number, all on one scale."""
    whole = Window.partitionBy()
    spans, shifted = [], []
    for key in INDEX_KEYS[:2]:
        low, high = F.min(key).over(whole).cast("decimal(11,0)"), F.max(key).over(whole).cast("decimal(11,0)")
        spans.append(F.greatest(high - low, F.lit(1)).cast("decimal(11,0)"))
        shifted.append((F.col(key) - low).cast("decimal(11,0)"))
    return counts.select(
        "*",
        (shifted[0] * spans[1]).cast("decimal(24,0)").alias("history"),
        (shifted[1] * spans[0]).cast("decimal(24,0)").alias("frequency"),
        (F.col("subscriber_flag") * spans[0] * spans[1]).cast("decimal(24,0)").alias("subscription"),
        F.sum("n").over(whole).alias("customers"),
    )


def _with_loyalty(weighted: DataFrame) -> DataFrame:
    """Adds whether each count's index is at or above the median under its row's weights."""
    parts = [F.col(w) * F.col(w.removesuffix("_weight")) for w in WEIGHTS]
    rows = weighted.withColumn("index", (parts[0] + parts[1] + parts[2]).cast(_WHOLE))
    same = Window.partitionBy(*WEIGHTS)
    rows = rows.withColumn("up_to", F.sum("n").over(same.orderBy("index")))
    # The two customers in the middle are one and the same if their number is odd.
    lower = F.min(F.when(F.col("up_to") * 2 >= F.col("customers"), F.col("index"))).over(same)
    upper = F.min(F.when(F.col("up_to") * 2 > F.col("customers"), F.col("index"))).over(same)
    return rows.withColumn("loyal", F.col("index") * 2 >= lower + upper)


def loyalty_weight_sensitivity(
    customers: DataFrame, labels: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG, step: int = 5
) -> DataFrame:
    """Loyal customers for each split of 100 percent between the index's three terms, in steps of ``step``.

    ``customers`` holds one record for each customer. Those without a purchase
    count or a known frequency label are left out. ``changed_customers`` are loyal
    under either these weights or the configured ones, but not both. All
    comparisons are between whole numbers, so no tie depends on rounding.
    """
    base = base_features(customers, labels, config).where("previous_purchases is not null and purchase_freq_annual is not null")
    counts = base.groupBy(*INDEX_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("est_annual_revenue").alias("revenue"), F.count("est_annual_revenue").alias("with_revenue")
    )
    counts = _scaled(counts)
    configured = [F.lit(round(100 * w)).alias(name) for w, name in zip(config.loyalty_a_weights, WEIGHTS, strict=True)]
    usual = _with_loyalty(counts.select("*", *configured)).select(*INDEX_KEYS, F.col("loyal").alias("usually_loyal"))
    splits = [(h, f, 100 - h - f) for h in range(0, 101, step) for f in range(0, 101 - h, step)]
    grid = customers.sparkSession.createDataFrame(splits, ", ".join(f"{w} int" for w in WEIGHTS))
    # The grid's size is fixed by the step.
    tried = _with_loyalty(counts.join(usual, INDEX_KEYS).crossJoin(F.broadcast(grid)))
    loyal = F.col("loyal")
    return tried.groupBy(*WEIGHTS).agg(
        F.sum(F.when(loyal, F.col("n")).otherwise(0)).alias("loyal_customers"),
        F.sum(F.when(loyal != F.col("usually_loyal"), F.col("n")).otherwise(0)).alias("changed_customers"),
        F.try_divide(F.sum(F.when(loyal, F.col("revenue"))), F.sum(F.when(loyal, F.col("with_revenue")))).alias("loyal_avg_revenue"),
    )


LOYALTY_WEIGHT_SENSITIVITY_SQL = """
WITH newest AS (
  SELECT DISTINCT ON (customer_id) * FROM shopper_records ORDER BY customer_id, exported_at DESC
),
customers AS (
  SELECT customer_id, previous_purchases::HUGEINT AS p, purchases_per_year::HUGEINT AS f,
    CAST(subscription_status IS NOT DISTINCT FROM 'Yes' AS INTEGER) AS s, purchase_amount_usd * purchases_per_year AS revenue
  FROM newest JOIN frequency_labels ON label = frequency_of_purchases WHERE previous_purchases IS NOT NULL
),
bounds AS (
  SELECT min(p) AS p0, greatest(max(p) - min(p), 1) AS ps, min(f) AS f0, greatest(max(f) - min(f), 1) AS fs FROM customers
),
splits AS (
  SELECT CAST(h.x AS INTEGER) AS history_weight, CAST(f.x AS INTEGER) AS frequency_weight,
    CAST(100 - h.x - f.x AS INTEGER) AS subscription_weight
  FROM range(0, 101, 5) h(x), range(0, 101, 5) f(x) WHERE h.x + f.x <= 100
),
scored AS (
  SELECT splits.*, customer_id, revenue,
    history_weight * (p - p0) * fs + frequency_weight * (f - f0) * ps + subscription_weight * s * ps * fs AS v
  FROM customers, bounds, splits
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY history_weight, frequency_weight ORDER BY v) AS r,
    count(*) OVER (PARTITION BY history_weight, frequency_weight) AS n
  FROM scored
),
medians AS (
  SELECT history_weight, frequency_weight, min(v) + max(v) AS twice FROM ranked
  WHERE r IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL
),
judged AS (
  SELECT scored.*, 2 * v >= twice AS loyal FROM scored JOIN medians USING (history_weight, frequency_weight)
)
SELECT j.history_weight, j.frequency_weight, j.subscription_weight, count_if(j.loyal) AS loyal_customers,
  count_if(j.loyal != u.loyal) AS changed_customers, avg(j.revenue) FILTER (j.loyal) AS loyal_avg_revenue
FROM judged j JOIN judged u ON u.customer_id = j.customer_id AND u.history_weight = 50 AND u.frequency_weight = 35
GROUP BY ALL
"""
