"""Dated history of each customer, from repeated exports of the same records.

Each period holds one state of a customer, from the export that first had it
until the export that changed it.

The versions of customers with very many of them are compared day by day, each
day in a task of its own. What one day hands on to the next is one row for each
customer and day: the state it ends with, the number of its periods and when the
first of them starts. So such a customer is the work of many tasks. The versions
of all others are compared in one go, for which they are shuffled once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope import schema
from retailscope.operators.snapshot import CROWDED, split_crowded

STATE = [name for name in schema.RAW_NAMES if name != "customer_id"]


def version_history(records: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """One row for each period in which a customer's other columns stay the same.

    Adds valid_from, valid_to (the start of the customer's next period, NULL for
    the last) and version_no, from 1 in time order. Two NULLs are the same, and so
    are two NaNs. Copies of a version change nothing, nor does the order of rows.
    Rows without an id or export time have no place in a history and are left out.
    """
    time = F.col(schema.EXPORTED_AT)
    few, many = split_crowded(records.where(time.isNotNull() & F.col("customer_id").isNotNull()), crowded=crowded)
    return _periods(few) if many is None else _periods(few).unionByName(_periods_by_day(many))


def _periods(rows: DataFrame) -> DataFrame:
    """The periods of customers whose versions fit in one task."""
    rows = rows.select("customer_id", F.col(schema.EXPORTED_AT).alias("valid_from"), F.struct(*STATE).alias("state"))
    by_time = Window.partitionBy("customer_id").orderBy("valid_from")
    changes = rows.withColumn("before", F.lag("state").over(by_time)).where("before is null or not (state <=> before)")
    return changes.select(
        "customer_id",
        *(F.col(f"state.{name}").alias(name) for name in STATE),
        "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
        F.row_number().over(by_time).alias("version_no"),
    )


def _periods_by_day(rows: DataFrame) -> DataFrame:
    """The same for customers with any number of versions."""
    time = F.col(schema.EXPORTED_AT)
    rows = rows.select("customer_id", F.to_date(time).alias("day"), time.alias("valid_from"), F.struct(*STATE).alias("state"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("valid_from")
    changes = rows.withColumn("before", F.lag("state").over(in_day)).where("before is null or not (state <=> before)")
    changes = changes.withColumn("opens_day", F.col("before").isNull()).drop("before")

    days = changes.groupBy("customer_id", "day").agg(
        F.min_by("state", "valid_from").alias("first_state"),
        F.max_by("state", "valid_from").alias("last_state"),
        F.min("valid_from").alias("first_at"),
        F.min(F.when(~F.col("opens_day"), F.col("valid_from"))).alias("second_at"),
        F.count(F.lit(1)).alias("n"),
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = days.withColumn("goes_on", F.col("first_state").eqNullSafe(F.lag("last_state").over(by_day)))
    earlier = F.sum(F.col("n") - F.col("goes_on").cast("int")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts_at = F.when(F.col("goes_on"), F.col("second_at")).otherwise(F.col("first_at"))
    later = F.first(starts_at, ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    days = days.select("customer_id", "day", "goes_on", F.coalesce(earlier, F.lit(0)).alias("earlier"), later.alias("later"))

    periods = changes.join(days, ["customer_id", "day"]).where("not (opens_day and goes_on)")
    return periods.select(
        "customer_id",
        *(F.col(f"state.{name}").alias(name) for name in STATE),
        "valid_from",
        F.coalesce(F.lead("valid_from").over(in_day), "later").alias("valid_to"),
        (F.col("earlier") + F.row_number().over(in_day)).cast("int").alias("version_no"),
    )


def customers_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The customers as they were at ``moment``: the period of each that held then."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def with_previous_version(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each version of a customer once, as ``version``, with the one exported just before it as ``previous``.

    Both are structs of the export time and ``columns``; ``previous`` is NULL for
    a customer's first version. Rows equal in id and export time are copies. Rows
    without one of the two are left out. As in ``version_history``, a customer's
    days are separate tasks.
    """
    time = F.col(schema.EXPORTED_AT)
    rows = records.where(time.isNotNull() & F.col("customer_id").isNotNull())
    rows = rows.groupBy("customer_id", schema.EXPORTED_AT).agg(F.max(F.struct(*columns)).alias("state"))
    versions = rows.select("customer_id", F.to_date(time).alias("day"), F.struct(schema.EXPORTED_AT, "state.*").alias("version"))
    days = versions.groupBy("customer_id", "day").agg(F.max("version").alias("last"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = days.select("customer_id", "day", F.lag("last").over(by_day).alias("day_before"))
    in_day = Window.partitionBy("customer_id", "day").orderBy(f"version.{schema.EXPORTED_AT}")
    pairs = versions.withColumn("previous", F.lag("version").over(in_day)).join(days, ["customer_id", "day"])
    return pairs.select("customer_id", "version", F.coalesce("previous", "day_before").alias("previous"))


_STATE_SQL = ", ".join(STATE)
VERSION_HISTORY_SQL = f"""
WITH versions AS (
  SELECT *, row({_STATE_SQL}) AS state FROM (SELECT DISTINCT * FROM shopper_records)
),
compared AS (
  SELECT *, lag(state) OVER w AS before, row_number() OVER w AS n FROM versions
  WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at)
)
SELECT customer_id, {_STATE_SQL}, exported_at AS valid_from,
  lead(exported_at) OVER w AS valid_to, CAST(row_number() OVER w AS INTEGER) AS version_no
FROM compared WHERE n = 1 OR state IS DISTINCT FROM before
WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at)
"""
