"""The dashboard's headline figures as they stood at the end of each month.

A customer's state counts from the month of its export until another month
brings a newer one. So each state is added once and taken away once, by month and
rating, and only these small totals are carried from month to month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope import schema
from retailscope.config import DEFAULT_CONFIG, SegmentationConfig
from retailscope.functions.flags import retention_risk
from retailscope.functions.rounding import round_half_up
from retailscope.functions.scoring import satisfaction
from retailscope.operators.enrich import base_features, check_labels
from retailscope.plans.dashboard import KPI_STRIP_SQL

_TOTALS = ["customers", "organic", "risk_candidates", "revenue", "revenue_count", "spend", "spend_count"]


def monthly_kpi_history(records: DataFrame, labels: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """``dashboard.kpi_strip`` for each month from the first export to the last.

    A month's customers are the newest versions exported before it ends, and a
    missing rating gets the median of that month's ratings. Months without an
    export repeat the figures before them. Raises ``UnmappedFrequencyError`` if a
    frequency label is missing or unknown.
    """
    base = base_features(records, labels, config, keep=[schema.EXPORTED_AT])
    check_labels(base)
    # Decimals, so that what is taken away later leaves no rest.
    exact = {name: F.col(column).cast("decimal(28,9)") for name, column in (("revenue", "est_annual_revenue"), ("spend", "purchase_amount_usd"))}
    # Everything but the satisfaction score, which depends on the month's median.
    candidate = retention_risk("promo_dependency_score", F.lit(float("-inf")), "purchase_freq_annual", config)
    state = F.struct(
        schema.EXPORTED_AT,
        F.col("review_rating").alias("rating"),
        F.lit(1).alias("customers"),
        F.col("organic_buyer").alias("organic"),
        candidate.alias("risk_candidates"),
        *(F.coalesce(x, F.lit(0).cast("decimal(28,9)")).alias(name) for name, x in exact.items()),
        *(x.isNotNull().cast("int").alias(f"{name}_count") for name, x in exact.items()),
    )
    month = F.trunc(F.to_date(schema.EXPORTED_AT), "month").alias("month")
    newest = base.where(F.col(schema.EXPORTED_AT).isNotNull()).groupBy("customer_id", month).agg(F.max(state).alias("s"))
    until = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    moves = newest.withColumn("until", until).select("s.*", F.posexplode(F.array("month", "until")).alias("taken_away", "month"))
    signed = [F.sum(F.when(F.col("taken_away") == 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in _TOTALS]
    moves = moves.where("month is not null").groupBy("month", "rating").agg(*signed)

    # From here on there is a row for each month and rating.
    last = F.max("month").over(Window.partitionBy())
    months = moves.withColumn("last", last).withColumn("month", F.explode(F.expr("sequence(month, last, interval 1 month)")))
    months = months.groupBy("month", "rating").agg(*(F.sum(c).alias(c) for c in _TOTALS))
    medians = months.groupBy("month").agg(F.percentile("rating", F.lit(0.5), F.col("customers")).alias("median"))
    dissatisfied = satisfaction(F.coalesce("rating", "median"), config) < config.risk_satisfaction_below
    customers = F.sum("customers")

    def mean(total: str, count: str):
        return F.try_divide(F.sum(total).cast("double"), F.sum(count))

    return (
        months.join(medians, "month")
        .groupBy("month")
        .agg(
            customers.alias("customers"),
            round_half_up(mean("revenue", "revenue_count"), 0).alias("avg_annual_revenue"),
            round_half_up(mean("organic", "customers") * 100, 0).alias("pct_organic"),
            round_half_up((customers - F.sum("organic")) / customers * 100, 0).alias("pct_promo_dependent"),
            F.sum(F.when(dissatisfied, F.col("risk_candidates")).otherwise(0)).alias("at_risk_count"),
            round_half_up(mean("spend", "spend_count"), 2).alias("avg_transaction_value"),
        )
        .orderBy("month")
    )


_FIGURES_SQL = KPI_STRIP_SQL.replace("SELECT", "SELECT month,", 1)
MONTHLY_KPI_HISTORY_SQL = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(exported_at)), date_trunc('month', max(exported_at)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM shopper_records
),
held AS (
  SELECT DISTINCT ON (m.month, r.customer_id) m.month, r.*, CASE WHEN isnan(review_rating) THEN NULL ELSE review_rating END AS rating
  FROM months m JOIN shopper_records r ON r.exported_at < m.month + INTERVAL 1 MONTH
  ORDER BY m.month, r.customer_id, r.exported_at DESC
),
customers AS (
  SELECT month, purchase_amount_usd, purchase_amount_usd * purchases_per_year AS est_annual_revenue,
    CAST(discount_applied IS DISTINCT FROM 'Yes' AND promo_code_used IS DISTINCT FROM 'Yes' AS INTEGER) AS organic_buyer,
    CAST((discount_applied IS NOT DISTINCT FROM 'Yes' OR promo_code_used IS NOT DISTINCT FROM 'Yes') AND purchases_per_year <= 4
      AND (coalesce(rating, median(rating) OVER (PARTITION BY month)) - 2.5) / 2.5 < 0.5 AS INTEGER) AS retention_risk
  FROM held JOIN frequency_labels ON label = frequency_of_purchases
)
{_FIGURES_SQL} GROUP BY month ORDER BY month
"""
