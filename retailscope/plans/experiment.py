"""Two comparable groups of customers for the gradual withdrawal of promotions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.plans.reports import sunset_customers
from retailscope.sources.tables import write_table

log = logging.getLogger("retailscope")

STRATUM = ["location", "value_tier", "promo_dependency_score"]
SEED = 20_260
#: Parts in which the customers of one stratum are put in order.
PARTS = 4_096


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on equal ``keys``, where NULL equals NULL."""
    right = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    matches = [F.col(k).eqNullSafe(F.col(f"right_{k}")) for k in keys]
    return left.join(right, matches).drop(*(f"right_{k}" for k in keys))


def split_evenly(customers: DataFrame, strata: list[str], seed: int = SEED) -> DataFrame:
    """Adds ``withdraw``: true for one half of each stratum, false for the other.

    Customers take turns in an order that depends only on a hash of their id, so
    the choice is the same in every run. Strata with an odd number of customers
    take turns at having one more of either kind, which keeps the halves of all
    customers equal too. A NULL is a value of its own.
    """
    rows = customers.withColumn("draw", F.xxhash64(F.lit(seed), "customer_id"))
    rows = rows.withColumn("part", F.pmod("draw", F.lit(PARTS)))
    parts = rows.groupBy(*strata, "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*strata).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    sizes = parts.groupBy(*strata).agg((F.sum("n") % 2).alias("odd"))
    drawn = F.xxhash64(F.lit(seed), *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in strata))
    turn = F.row_number().over(Window.partitionBy("odd").orderBy(drawn, *strata))
    sizes = sizes.withColumn("first", turn % 2)

    offsets = _join_null_safe(parts.drop("n"), sizes.drop("odd"), strata)
    in_part = F.row_number().over(Window.partitionBy(*strata, "part").orderBy("draw", "customer_id"))
    placed = _join_null_safe(rows.withColumn("place", in_part), offsets, [*strata, "part"])
    withdraw = (F.col("before") + F.col("place")) % 2 == F.col("first")
    return placed.select(*customers.columns, withdraw.alias("withdraw"))


def sunset_groups_job(customers: DataFrame, out_dir: str) -> DataFrame:
    """Write the groups of all customers whose promotions could be withdrawn; log both groups' size and revenue."""
    groups = split_evenly(sunset_customers(customers).select("customer_id", *STRATUM, "est_annual_revenue"), STRATUM)
    written = write_table(groups, out_dir)
    for row in written.groupBy("withdraw").agg(F.count(F.lit(1)).alias("n"), F.avg("est_annual_revenue").alias("revenue")).collect():
        log.info("withdraw=%s: %d customers, mean annual revenue %.2f", row.withdraw, row.n, row.revenue)
    return written.drop("est_annual_revenue")
