"""Customers who moved between segments or value tiers from one export to the next.

Every record version is scored with the whole-table statistics, as the
enrichment scores every row. For each customer the newest version is compared
with the one exported just before it: ``segment_migration`` lists the
customers whose segment or tier differ, ``segment_transitions`` counts every
such pair by previous and latest segment.

Plan shape: one scan and no join. Copies of a version are merged first; then
every task keeps the two newest versions it has of each customer before they are
shuffled by ``customer_id``, so a customer with a large share of the rows sends
two rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope import schema


def version_pairs(scored: DataFrame) -> DataFrame:
    """Every customer with at least two export versions: the newest and the one before it.

    ``scored`` holds enriched rows that keep ``exported_at``. Copies of a
    version (same customer and export time) count once. A changed value
    includes a change to or from NULL.
    """
    key = ["customer_id", schema.EXPORTED_AT]
    versions = scored.where(F.col(schema.EXPORTED_AT).isNotNull()).groupBy(key)
    versions = versions.agg(F.max(F.struct("segment", "value_tier")).alias("state"))
    newest_first = Window.partitionBy("customer_id").orderBy(F.desc(schema.EXPORTED_AT))
    newest = versions.withColumn("version_rank", F.row_number().over(newest_first)).where("version_rank <= 2")
    version = F.struct(schema.EXPORTED_AT, "state.segment", "state.value_tier")
    pairs = newest.groupBy("customer_id").agg(F.min(version).alias("p"), F.max(version).alias("n"), F.count("*").alias("versions"))
    return pairs.where("versions = 2").select(
        "customer_id",
        F.col(f"p.{schema.EXPORTED_AT}").alias("previous_exported_at"),
        F.col(f"n.{schema.EXPORTED_AT}").alias("latest_exported_at"),
        F.col("p.segment").alias("previous_segment"),
        F.col("n.segment").alias("latest_segment"),
        F.col("p.value_tier").alias("previous_tier"),
        F.col("n.value_tier").alias("latest_tier"),
        (~F.col("p.segment").eqNullSafe(F.col("n.segment"))).cast("int").alias("segment_changed"),
        (~F.col("p.value_tier").eqNullSafe(F.col("n.value_tier"))).cast("int").alias("tier_changed"),
    )


def segment_migration(scored: DataFrame) -> DataFrame:
    """One row per customer whose segment or tier changed between their last two export versions."""
    pairs = version_pairs(scored)
    return pairs.filter((F.col("segment_changed") == 1) | (F.col("tier_changed") == 1))


def segment_transitions(scored: DataFrame) -> DataFrame:
    """Customers with two or more versions, counted by previous and latest segment.

    The diagonal holds customers who kept their segment. The groups are the
    few segment pairs, so each task pre-aggregates its version pairs before
    the small final merge.
    """
    return (
        version_pairs(scored)
        .groupBy("previous_segment", "latest_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("tier_changed").alias("tier_changed_count"),
        )
        .orderBy(F.asc_nulls_first("previous_segment"), F.asc_nulls_first("latest_segment"))
    )


def _version_pairs_ctes(enriched: str) -> str:
    return f"""
versions AS (SELECT DISTINCT customer_id, exported_at, segment, value_tier FROM {enriched}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC) AS version_rank
  FROM versions
),
pairs AS (
  SELECT n.customer_id,
    p.exported_at AS previous_exported_at, n.exported_at AS latest_exported_at,
    p.segment AS previous_segment, n.segment AS latest_segment,
    p.value_tier AS previous_tier, n.value_tier AS latest_tier,
    CAST(p.segment IS DISTINCT FROM n.segment AS INTEGER) AS segment_changed,
    CAST(p.value_tier IS DISTINCT FROM n.value_tier AS INTEGER) AS tier_changed
  FROM ranked n JOIN ranked p ON n.customer_id = p.customer_id AND n.version_rank = 1 AND p.version_rank = 2
)"""


def segment_migration_sql(enriched: str = "enriched") -> str:
    """DuckDB statement of ``segment_migration``: CTEs over ``enriched`` rows with ``exported_at``, then a SELECT."""
    return f"{_version_pairs_ctes(enriched)}\nSELECT * FROM pairs WHERE segment_changed = 1 OR tier_changed = 1\n"


def segment_transitions_sql(enriched: str = "enriched") -> str:
    """DuckDB statement of ``segment_transitions``, shaped like ``segment_migration_sql``."""
    return f"""{_version_pairs_ctes(enriched)}
SELECT previous_segment, latest_segment, count(*) AS customer_count,
  CAST(sum(tier_changed) AS BIGINT) AS tier_changed_count
FROM pairs
GROUP BY previous_segment, latest_segment
ORDER BY previous_segment NULLS FIRST, latest_segment NULLS FIRST
"""
