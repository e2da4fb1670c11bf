"""Stated purchase frequencies against the purchases seen between exports of the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope import schema
from retailscope.operators.history import with_previous_version
from retailscope.sources.lookup import label_counts

MICROSECONDS_PER_YEAR = 365 * 24 * 3600 * 10**6


def observed_purchase_pace(records: DataFrame, labels: DataFrame) -> DataFrame:
    """For each frequency label the purchases per year that its customers really made.

    An interval goes from one export of a customer to the next and counts for the
    label at its start. Intervals without a purchase count at either end are left
    out. Where the count falls, the interval is only counted as falling.
    """
    pairs = with_previous_version(records, ["frequency_of_purchases", "previous_purchases"]).where("previous is not null")
    made = F.col("version.previous_purchases").cast("long") - F.col("previous.previous_purchases")
    length = F.timestamp_diff("MICROSECOND", F.col(f"previous.{schema.EXPORTED_AT}"), F.col(f"version.{schema.EXPORTED_AT}"))
    intervals = pairs.select(F.col("previous.frequency_of_purchases").alias("label"), made.alias("made"), length.alias("length"))
    grows = F.col("made") >= 0
    seen = intervals.where("made is not null and label is not null").groupBy("label").agg(
        F.count_if(grows).alias("intervals"),
        F.count_if(~grows).alias("falling_intervals"),
        F.sum(F.when(grows, F.col("made"))).alias("purchases"),
        F.sum(F.when(grows, F.col("length")).cast("decimal(20,0)")).cast("double").alias("microseconds"),
    )
    years = F.coalesce(F.col("microseconds") / MICROSECONDS_PER_YEAR, F.lit(0.0))
    return label_counts(labels).join(seen, "label", "left").select(
        "label",
        F.col("purchases_per_year").alias("stated_per_year"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("intervals", "falling_intervals", "purchases")),
        years.alias("years"),
        F.try_divide(F.col("purchases"), years).alias("observed_per_year"),
    )


OBSERVED_PURCHASE_PACE_SQL = """
WITH versions AS (
  SELECT DISTINCT ON (customer_id, exported_at) * FROM shopper_records
),
intervals AS (
  SELECT frequency_of_purchases AS label, exported_at AS since, lead(exported_at) OVER w AS until,
    lead(previous_purchases) OVER w - previous_purchases AS made
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at)
)
SELECT f.label, purchases_per_year AS stated_per_year,
  count_if(made >= 0) AS intervals, count_if(made < 0) AS falling_intervals,
  CAST(coalesce(sum(made) FILTER (made >= 0), 0) AS BIGINT) AS purchases,
  coalesce(sum(epoch_us(until) - epoch_us(since)) FILTER (made >= 0), 0) / 31536000000000.0::DOUBLE AS years,
  sum(made) FILTER (made >= 0) / (sum(epoch_us(until) - epoch_us(since)) FILTER (made >= 0) / 31536000000000.0::DOUBLE)
    AS observed_per_year
FROM frequency_labels f LEFT JOIN intervals i ON i.label = f.label
GROUP BY f.label, purchases_per_year
"""
