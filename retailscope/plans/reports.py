"""The nine segmentation reports over the enriched ``customers`` table.

Every report is a grouped aggregate over a handful of low-cardinality keys
(tier, segment, season, category, location, payment, gender, age band): each
task pre-aggregates its rows, so a hot key such as one large location costs
no more than any other, and only one partial row per key and task is
shuffled. Top-k reports plan as ``TakeOrderedAndProject``.

Means are rounded half-up on their decimal value (see
``retailscope.functions.rounding``); ``HAVING`` and ``ORDER BY`` see the
rounded values. Ties in top-k reports go to the group keys ascending.

Each report has its reference statement in DuckDB SQL over a relation named
``customers`` (the ``*_SQL`` constants), used by the tests.

``segment_location_mix`` adds the segment cross-tab per location.
``location_discount_profile`` sits beside them: it needs only the raw Yes/No
answers, so it runs on the shopper records without the enrichment's
statistics passes, and its statement reads ``shopper_records``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.config import DEFAULT_CONFIG, SegmentationConfig
from retailscope.functions.flags import yes_flag
from retailscope.functions.rounding import round_half_up
from retailscope.functions.scoring import age_band


def mean_rounded(col: str, digits: int) -> Column:
    """Mean of the non-NULL values, rounded half-up."""
    return round_half_up(F.avg(col), digits)


def percent_rounded(flag: str) -> Column:
    """100 times the mean of a 0/1 flag, rounded half-up to 1 decimal."""
    return round_half_up(F.avg(flag) * F.lit(100), 1)


def _rows() -> Column:
    return F.count(F.lit(1))


def tier_profile(customers: DataFrame) -> DataFrame:
    """Profile of each value tier; the NULL tier is a group of its own."""
    return (
        customers.groupBy("value_tier")
        .agg(
            _rows().alias("customer_count"),
            mean_rounded("purchase_amount_usd", 2).alias("avg_transaction_spend"),
            mean_rounded("purchase_freq_annual", 1).alias("avg_annual_frequency"),
            mean_rounded("est_annual_revenue", 0).alias("avg_annual_revenue"),
            mean_rounded("previous_purchases", 1).alias("avg_purchase_history"),
            mean_rounded("review_rating", 2).alias("avg_satisfaction"),
            percent_rounded("subscriber_flag").alias("pct_subscribed"),
            percent_rounded("organic_buyer").alias("pct_organic_buyers"),
            mean_rounded("promo_dependency_score", 2).alias("avg_promo_dependency"),
        )
        .orderBy(F.desc_nulls_last("avg_annual_revenue"), F.asc_nulls_first("value_tier"))
    )


TIER_PROFILE_SQL = """
SELECT value_tier,
  count(*) AS customer_count,
  CAST(round(CAST(avg(purchase_amount_usd) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_transaction_spend,
  CAST(round(CAST(avg(purchase_freq_annual) AS DECIMAL(28,9)), 1) AS DOUBLE) AS avg_annual_frequency,
  CAST(round(CAST(avg(est_annual_revenue) AS DECIMAL(28,9)), 0) AS DOUBLE) AS avg_annual_revenue,
  CAST(round(CAST(avg(previous_purchases) AS DECIMAL(28,9)), 1) AS DOUBLE) AS avg_purchase_history,
  CAST(round(CAST(avg(review_rating) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_satisfaction,
  CAST(round(CAST(avg(subscriber_flag) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_subscribed,
  CAST(round(CAST(avg(organic_buyer) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_organic_buyers,
  CAST(round(CAST(avg(promo_dependency_score) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_promo_dependency
FROM customers
GROUP BY value_tier
ORDER BY avg_annual_revenue DESC NULLS LAST, value_tier NULLS FIRST
"""


def segment_repeat_profile(customers: DataFrame) -> DataFrame:
    """Segments by depth of repeat purchases; the NULL segment is a group of its own."""
    return (
        customers.groupBy("segment")
        .agg(
            _rows().alias("customer_count"),
            mean_rounded("previous_purchases", 1).alias("avg_repeat_purchases"),
            mean_rounded("purchase_freq_annual", 1).alias("avg_annual_frequency"),
            mean_rounded("est_annual_revenue", 0).alias("avg_annual_revenue"),
            mean_rounded("purchase_amount_usd", 2).alias("avg_transaction_value"),
            mean_rounded("review_rating", 2).alias("avg_satisfaction"),
            percent_rounded("subscriber_flag").alias("pct_subscribed"),
        )
        .orderBy(F.desc_nulls_last("avg_repeat_purchases"), F.asc_nulls_first("segment"))
    )


SEGMENT_REPEAT_PROFILE_SQL = """
SELECT segment,
  count(*) AS customer_count,
  CAST(round(CAST(avg(previous_purchases) AS DECIMAL(28,9)), 1) AS DOUBLE) AS avg_repeat_purchases,
  CAST(round(CAST(avg(purchase_freq_annual) AS DECIMAL(28,9)), 1) AS DOUBLE) AS avg_annual_frequency,
  CAST(round(CAST(avg(est_annual_revenue) AS DECIMAL(28,9)), 0) AS DOUBLE) AS avg_annual_revenue,
  CAST(round(CAST(avg(purchase_amount_usd) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_transaction_value,
  CAST(round(CAST(avg(review_rating) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_satisfaction,
  CAST(round(CAST(avg(subscriber_flag) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_subscribed
FROM customers
GROUP BY segment
ORDER BY avg_repeat_purchases DESC NULLS LAST, segment NULLS FIRST
"""


def ideal_customer_profile(
    customers: DataFrame,
    min_count: int = 10,
    k: int = 15,
    config: SegmentationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Top payment, gender and age-band groups of Loyal Organic customers by mean revenue."""
    keys = ["payment_method", "gender", "age_band"]
    return (
        customers.filter(F.col("segment") == config.segment_labels[0])
        .withColumn("age_band", age_band("age", config))
        .groupBy(*keys)
        .agg(
            _rows().alias("customer_count"),
            mean_rounded("est_annual_revenue", 0).alias("avg_annual_revenue"),
            mean_rounded("previous_purchases", 1).alias("avg_purchase_history"),
            percent_rounded("organic_buyer").alias("pct_organic"),
        )
        .filter(F.col("customer_count") >= min_count)
        .orderBy(F.desc_nulls_last("avg_annual_revenue"), *[F.asc_nulls_first(c) for c in keys])
        .limit(k)
    )


IDEAL_CUSTOMER_PROFILE_SQL = """
SELECT payment_method, gender,
  CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59' ELSE '60+' END AS age_band,
  count(*) AS customer_count,
  CAST(round(CAST(avg(est_annual_revenue) AS DECIMAL(28,9)), 0) AS DOUBLE) AS avg_annual_revenue,
  CAST(round(CAST(avg(previous_purchases) AS DECIMAL(28,9)), 1) AS DOUBLE) AS avg_purchase_history,
  CAST(round(CAST(avg(organic_buyer) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_organic
FROM customers
WHERE segment = 'Loyal Organic'
GROUP BY ALL
HAVING count(*) >= 10
ORDER BY avg_annual_revenue DESC NULLS LAST, payment_method NULLS FIRST, gender NULLS FIRST, age_band NULLS FIRST
LIMIT 15
"""


def season_category_tenure(customers: DataFrame) -> DataFrame:
    """Season and category pairs by tenure proxy, spend, promo use and revenue."""
    return (
        customers.groupBy("season", "category")
        .agg(
            _rows().alias("customer_count"),
            mean_rounded("previous_purchases", 1).alias("avg_tenure_proxy"),
            mean_rounded("purchase_amount_usd", 2).alias("avg_spend"),
            percent_rounded("promo_flag").alias("pct_promo_used"),
            mean_rounded("est_annual_revenue", 0).alias("avg_annual_rev"),
        )
        .orderBy(F.desc_nulls_last("avg_tenure_proxy"), F.asc_nulls_first("season"), F.asc_nulls_first("category"))
    )


SEASON_CATEGORY_TENURE_SQL = """
SELECT season, category,
  count(*) AS customer_count,
  CAST(round(CAST(avg(previous_purchases) AS DECIMAL(28,9)), 1) AS DOUBLE) AS avg_tenure_proxy,
  CAST(round(CAST(avg(purchase_amount_usd) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_spend,
  CAST(round(CAST(avg(promo_flag) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_promo_used,
  CAST(round(CAST(avg(est_annual_revenue) AS DECIMAL(28,9)), 0) AS DOUBLE) AS avg_annual_rev
FROM customers
GROUP BY season, category
ORDER BY avg_tenure_proxy DESC NULLS LAST, season NULLS FIRST, category NULLS FIRST
"""


def low_tenure_entry_points(customers: DataFrame, below: int = 15, min_count: int = 30) -> DataFrame:
    """Season and category pairs where customers with short histories are most at risk."""
    return (
        customers.filter(F.col("previous_purchases") < below)
        .groupBy("season", "category")
        .agg(
            _rows().alias("customer_count"),
            mean_rounded("previous_purchases", 1).alias("avg_purchase_history"),
            mean_rounded("promo_dependency_score", 2).alias("avg_promo_dep"),
            percent_rounded("retention_risk").alias("pct_at_risk"),
        )
        .filter(F.col("customer_count") >= min_count)
        .orderBy(F.desc_nulls_last("pct_at_risk"), F.asc_nulls_first("season"), F.asc_nulls_first("category"))
    )


LOW_TENURE_ENTRY_POINTS_SQL = """
SELECT season, category,
  count(*) AS customer_count,
  CAST(round(CAST(avg(previous_purchases) AS DECIMAL(28,9)), 1) AS DOUBLE) AS avg_purchase_history,
  CAST(round(CAST(avg(promo_dependency_score) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_promo_dep,
  CAST(round(CAST(avg(retention_risk) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_at_risk
FROM customers
WHERE previous_purchases < 15
GROUP BY season, category
HAVING count(*) >= 30
ORDER BY pct_at_risk DESC NULLS LAST, season NULLS FIRST, category NULLS FIRST
"""


def organic_revenue_index() -> Column:
    """Organic share times mean revenue, both unrounded, rounded half-up to 0 decimals."""
    return round_half_up(F.avg("organic_buyer") * F.avg("est_annual_revenue"), 0)


def geo_organic_index(customers: DataFrame, min_count: int = 50, k: int = 20) -> DataFrame:
    """Top locations by organic revenue index, with spend, dependency, revenue and risk."""
    return (
        customers.groupBy("location")
        .agg(
            _rows().alias("total_customers"),
            mean_rounded("purchase_amount_usd", 2).alias("avg_spend"),
            percent_rounded("organic_buyer").alias("pct_organic_buyers"),
            mean_rounded("promo_dependency_score", 2).alias("avg_promo_dependency"),
            mean_rounded("est_annual_revenue", 0).alias("avg_annual_rev"),
            organic_revenue_index().alias("organic_rev_index"),
            percent_rounded("retention_risk").alias("pct_at_risk"),
        )
        .filter(F.col("total_customers") >= min_count)
        .orderBy(F.desc_nulls_last("organic_rev_index"), F.asc_nulls_first("location"))
        .limit(k)
    )


GEO_ORGANIC_INDEX_SQL = """
SELECT location,
  count(*) AS total_customers,
  CAST(round(CAST(avg(purchase_amount_usd) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_spend,
  CAST(round(CAST(avg(organic_buyer) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_organic_buyers,
  CAST(round(CAST(avg(promo_dependency_score) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_promo_dependency,
  CAST(round(CAST(avg(est_annual_revenue) AS DECIMAL(28,9)), 0) AS DOUBLE) AS avg_annual_rev,
  CAST(round(CAST(avg(organic_buyer) * avg(est_annual_revenue) AS DECIMAL(28,9)), 0) AS DOUBLE) AS organic_rev_index,
  CAST(round(CAST(avg(retention_risk) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_at_risk
FROM customers
GROUP BY location
HAVING count(*) >= 50
ORDER BY organic_rev_index DESC NULLS LAST, location NULLS FIRST
LIMIT 20
"""


def geo_promo_heavy(
    customers: DataFrame, min_count: int = 50, above: float = 1.0, k: int = 10
) -> DataFrame:
    """Locations that lean most on discounts and promo codes."""
    return (
        customers.groupBy("location")
        .agg(
            _rows().alias("total_customers"),
            mean_rounded("promo_dependency_score", 2).alias("avg_promo_dep"),
            percent_rounded("organic_buyer").alias("pct_organic"),
            mean_rounded("est_annual_revenue", 0).alias("avg_annual_rev"),
        )
        .filter((F.col("total_customers") >= min_count) & (F.col("avg_promo_dep") > F.lit(above)))
        .orderBy(F.desc_nulls_last("avg_promo_dep"), F.asc_nulls_first("location"))
        .limit(k)
    )


GEO_PROMO_HEAVY_SQL = """
SELECT location,
  count(*) AS total_customers,
  CAST(round(CAST(avg(promo_dependency_score) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_promo_dep,
  CAST(round(CAST(avg(organic_buyer) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_organic,
  CAST(round(CAST(avg(est_annual_revenue) AS DECIMAL(28,9)), 0) AS DOUBLE) AS avg_annual_rev
FROM customers
GROUP BY location
HAVING count(*) >= 50
  AND CAST(round(CAST(avg(promo_dependency_score) AS DECIMAL(28,9)), 2) AS DOUBLE) > 1.0
ORDER BY avg_promo_dep DESC NULLS LAST, location NULLS FIRST
LIMIT 10
"""


def location_discount_profile(records: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Discount and promo-code rates per location, and how often the two levers disagree.

    Works on any table holding the raw answers (the shopper records or the
    enriched table); a row disagrees when exactly one lever was used. Every
    location is listed, largest disagreement first.
    """
    discount = yes_flag("discount_applied", config.yes_value)
    promo = yes_flag("promo_code_used", config.yes_value)
    disagree = (discount != promo).cast("int")
    return (
        records.select("location", discount.alias("d"), promo.alias("p"), disagree.alias("x"))
        .groupBy("location")
        .agg(
            _rows().alias("total_customers"),
            percent_rounded("d").alias("pct_discount"),
            percent_rounded("p").alias("pct_promo_code"),
            F.sum("x").alias("disagreeing_rows"),
            percent_rounded("x").alias("pct_disagreeing"),
        )
        .orderBy(F.desc_nulls_last("pct_disagreeing"), F.asc_nulls_first("location"))
    )


LOCATION_DISCOUNT_PROFILE_SQL = """
SELECT location,
  count(*) AS total_customers,
  CAST(round(CAST(avg(d) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_discount,
  CAST(round(CAST(avg(p) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_promo_code,
  CAST(sum(CASE WHEN d <> p THEN 1 ELSE 0 END) AS BIGINT) AS disagreeing_rows,
  CAST(round(CAST(avg(CASE WHEN d <> p THEN 1 ELSE 0 END) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_disagreeing
FROM (
  SELECT location,
    CAST(discount_applied IS NOT DISTINCT FROM 'Yes' AS INTEGER) AS d,
    CAST(promo_code_used IS NOT DISTINCT FROM 'Yes' AS INTEGER) AS p
  FROM shopper_records
) f
GROUP BY location
ORDER BY pct_disagreeing DESC NULLS LAST, location NULLS FIRST
"""


SEGMENT_COUNT_COLUMNS = ("loyal_organic", "loyal_promo_driven", "casual_organic", "casual_promo_driven")


def segment_location_mix(customers: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers of each segment per location, and the share in the two loyal segments.

    One column per segment in the order of ``config.segment_labels``; rows
    without a segment count in the total only. The segment labels are fixed,
    so the cross-tab is one grouped aggregate of conditional counts, with no
    extra job to discover pivot values.
    """
    segment = F.col("segment")
    loyal = F.coalesce(segment.isin(*config.segment_labels[:2]).cast("int"), F.lit(0))
    counts = [
        F.count_if(segment == F.lit(label)).alias(name)
        for label, name in zip(config.segment_labels, SEGMENT_COUNT_COLUMNS, strict=True)
    ]
    return (
        customers.select("location", "segment", loyal.alias("loyal"))
        .groupBy("location")
        .agg(_rows().alias("total_customers"), *counts, percent_rounded("loyal").alias("pct_loyal"))
        .orderBy(F.asc_nulls_first("location"))
    )


SEGMENT_LOCATION_MIX_SQL = """
SELECT location,
  count(*) AS total_customers,
  count_if(segment = 'Loyal Organic') AS loyal_organic,
  count_if(segment = 'Loyal Promo-Driven') AS loyal_promo_driven,
  count_if(segment = 'Casual Organic') AS casual_organic,
  count_if(segment = 'Casual Promo-Driven') AS casual_promo_driven,
  CAST(round(CAST(avg(CASE WHEN segment IN ('Loyal Organic', 'Loyal Promo-Driven') THEN 1 ELSE 0 END) * 100
    AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_loyal
FROM customers
GROUP BY location
ORDER BY location NULLS FIRST
"""


def sunset_customers(
    customers: DataFrame, min_revenue: float = 1000, min_history: int = 30, config: SegmentationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Loyal Promo-Driven customers of high revenue and long tenure, who would probably stay without promotions."""
    return customers.filter(
        (F.col("segment") == config.segment_labels[1])
        & (F.col("est_annual_revenue") >= min_revenue)
        & (F.col("previous_purchases") >= min_history)
    )


def promo_sunset_candidates(
    customers: DataFrame,
    min_revenue: float = 1000,
    min_history: int = 30,
    k: int = 20,
    config: SegmentationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """High-revenue, long-tenure Loyal Promo-Driven customers, highest revenue first."""
    return (
        sunset_customers(customers, min_revenue, min_history, config)
        .select(
            "customer_id",
            "age",
            "gender",
            "location",
            F.col("purchase_amount_usd").alias("last_spend"),
            F.col("previous_purchases").alias("purchase_history"),
            F.col("purchase_freq_annual").alias("annual_freq"),
            F.col("est_annual_revenue").alias("annual_rev"),
            F.col("review_rating").alias("satisfaction"),
            "promo_dependency_score",
        )
        .orderBy(F.desc_nulls_last("annual_rev"), F.asc_nulls_first("customer_id"))
        .limit(k)
    )


PROMO_SUNSET_CANDIDATES_SQL = """
SELECT customer_id, age, gender, location,
  purchase_amount_usd AS last_spend, previous_purchases AS purchase_history,
  purchase_freq_annual AS annual_freq, est_annual_revenue AS annual_rev,
  review_rating AS satisfaction, promo_dependency_score
FROM customers
WHERE segment = 'Loyal Promo-Driven' AND est_annual_revenue >= 1000 AND previous_purchases >= 30
ORDER BY annual_rev DESC NULLS LAST, customer_id NULLS FIRST
LIMIT 20
"""


def category_funnel(
    customers: DataFrame,
    retention_from: float = 25.5,
    labels: tuple[str, str] = ("Retention Category", "Entry-Point Category"),
) -> DataFrame:
    """Each category as a retention or an entry-point category by its buyers' history."""
    return (
        customers.groupBy("category")
        .agg(
            _rows().alias("customer_count"),
            mean_rounded("previous_purchases", 1).alias("avg_prior_purchases"),
            mean_rounded("purchase_amount_usd", 2).alias("avg_spend"),
            percent_rounded("promo_flag").alias("pct_promo_used"),
            mean_rounded("est_annual_revenue", 0).alias("avg_annual_rev"),
            percent_rounded("organic_buyer").alias("pct_organic"),
            F.when(F.avg("previous_purchases") >= F.lit(retention_from), F.lit(labels[0]))
            .otherwise(F.lit(labels[1]))
            .alias("category_role"),
        )
        .orderBy(F.desc_nulls_last("avg_prior_purchases"), F.asc_nulls_first("category"))
    )


CATEGORY_FUNNEL_SQL = """
SELECT category,
  count(*) AS customer_count,
  CAST(round(CAST(avg(previous_purchases) AS DECIMAL(28,9)), 1) AS DOUBLE) AS avg_prior_purchases,
  CAST(round(CAST(avg(purchase_amount_usd) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_spend,
  CAST(round(CAST(avg(promo_flag) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_promo_used,
  CAST(round(CAST(avg(est_annual_revenue) AS DECIMAL(28,9)), 0) AS DOUBLE) AS avg_annual_rev,
  CAST(round(CAST(avg(organic_buyer) * 100 AS DECIMAL(28,9)), 1) AS DOUBLE) AS pct_organic,
  CASE WHEN avg(previous_purchases) >= 25.5 THEN 'Retention Category' ELSE 'Entry-Point Category' END AS category_role
FROM customers
GROUP BY category
ORDER BY avg_prior_purchases DESC NULLS LAST, category NULLS FIRST
"""

# The nine reports, in the order they are run as a batch.
REPORTS = {
    "tier_profile": tier_profile,
    "segment_repeat_profile": segment_repeat_profile,
    "ideal_customer_profile": ideal_customer_profile,
    "season_category_tenure": season_category_tenure,
    "low_tenure_entry_points": low_tenure_entry_points,
    "geo_organic_index": geo_organic_index,
    "geo_promo_heavy": geo_promo_heavy,
    "promo_sunset_candidates": promo_sunset_candidates,
    "category_funnel": category_funnel,
}

REPORTS_SQL = {
    "tier_profile": TIER_PROFILE_SQL,
    "segment_repeat_profile": SEGMENT_REPEAT_PROFILE_SQL,
    "ideal_customer_profile": IDEAL_CUSTOMER_PROFILE_SQL,
    "season_category_tenure": SEASON_CATEGORY_TENURE_SQL,
    "low_tenure_entry_points": LOW_TENURE_ENTRY_POINTS_SQL,
    "geo_organic_index": GEO_ORGANIC_INDEX_SQL,
    "geo_promo_heavy": GEO_PROMO_HEAVY_SQL,
    "promo_sunset_candidates": PROMO_SUNSET_CANDIDATES_SQL,
    "category_funnel": CATEGORY_FUNNEL_SQL,
}
