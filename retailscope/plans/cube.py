"""Customer totals for every combination of dashboard filters.

Customers are summed once, by all filters together; the other combinations are
sums of these few groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = ["location", "category", "season", "value_tier", "segment"]
FLAGS = {
    "discount_customers": "discount_flag",
    "promo_customers": "promo_flag",
    "subscribers": "subscriber_flag",
    "organic_customers": "organic_buyer",
    "at_risk_customers": "retention_risk",
}
AMOUNTS = {
    "spend": "purchase_amount_usd",
    "revenue": "est_annual_revenue",
    "previous": "previous_purchases",
    "rating": "review_rating",
}


def _sum(column: str, name: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(name)


def dashboard_cube(customers: DataFrame, filters: list[str] | None = None) -> DataFrame:
    """Totals of enriched customers for each subset of ``filters`` and each of its combinations of values.

    ``grouped_by`` names the subset, '' being the grand total; filters outside it
    are NULL, and so is a missing value inside it. Averages are a sum divided by
    its count of present values. An empty table has no totals.
    """
    filters = FILTERS if filters is None else filters
    totals = ["customers", *FLAGS, *(f"{name}_{kind}" for name in AMOUNTS for kind in ("sum", "count"))]
    groups = customers.groupBy(*filters).agg(
        F.count(F.lit(1)).alias("customers"),
        *(F.count_if(F.col(flag) == 1).alias(name) for name, flag in FLAGS.items()),
        *(total for name, c in AMOUNTS.items() for total in (_sum(c, f"{name}_sum"), F.count(c).alias(f"{name}_count"))),
    )
    cells = groups.cube(*filters).agg(*(_sum(c, c) for c in totals), *(F.grouping(c).alias(f"{c}_open") for c in filters))
    named = F.concat_ws(",", *(F.when(F.col(f"{c}_open") == 0, c) for c in filters))
    return cells.select(named.alias("grouped_by"), *filters, *totals)


def cube_slice(cube: DataFrame, by: list[str] | None = None, **chosen: str | None) -> DataFrame:
    """The rows of a cube for chosen filter values, split by the filters in ``by``."""
    filters = [c for c in cube.columns[1 : cube.columns.index("customers")] if c in chosen or c in (by or [])]
    rows = cube.where(F.col("grouped_by") == ",".join(filters))
    for column, value in chosen.items():
        rows = rows.where(F.col(column).eqNullSafe(F.lit(value)))
    return rows


_AMOUNTS_SQL = ", ".join(f"coalesce(sum({c}), 0) AS {name}_sum, count({c}) AS {name}_count" for name, c in AMOUNTS.items())
DASHBOARD_CUBE_SQL = f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in FILTERS)}) AS grouped_by,
  {", ".join(FILTERS)}, count(*) AS customers,
  {", ".join(f"CAST(count_if({flag} = 1) AS BIGINT) AS {name}" for name, flag in FLAGS.items())},
  {_AMOUNTS_SQL}
FROM customers GROUP BY CUBE ({", ".join(FILTERS)})
"""
