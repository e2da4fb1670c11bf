"""The enrichment: clean, validate and score every shopper row into 31 columns.

Plan shape: row-local features are a projection; the two statistics passes of
``retailscope.operators.statistics`` run as small global aggregates; their
results are inlined as literals into one final projection. Customer rows are
never shuffled, and the row count never changes. Statistics are always taken
over the whole input, so filter after enriching, never before.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope import schema
from retailscope.config import DEFAULT_CONFIG, SegmentationConfig
from retailscope.errors import RepeatedQuartileEdgesError, UnmappedFrequencyError
from retailscope.functions.flags import organic_buyer, promo_dependency, retention_risk, yes_flag
from retailscope.functions.scoring import (
    annual_revenue,
    clean_double,
    min_max_norm,
    satisfaction,
    segment,
    value_tier,
    weighted_sum,
)
from retailscope.operators.statistics import (
    FeatureStatistics,
    compute_feature_statistics,
    loyalty_index_a,
)
from retailscope.sources.lookup import with_annual_frequency


def base_features(
    records: DataFrame,
    labels: DataFrame,
    config: SegmentationConfig = DEFAULT_CONFIG,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Raw columns (NaN ratings made NULL) plus every feature that needs no statistic."""
    cols = list(schema.RAW_NAMES) + [c for c in keep if c not in schema.RAW_NAMES]
    df = records.select(*cols).withColumn("review_rating", clean_double("review_rating"))
    df = with_annual_frequency(df, labels, max_entries=config.max_inline_labels)
    return df.withColumns(
        {
            "discount_flag": yes_flag("discount_applied", config.yes_value),
            "promo_flag": yes_flag("promo_code_used", config.yes_value),
            "subscriber_flag": yes_flag("subscription_status", config.yes_value),
            "est_annual_revenue": annual_revenue("purchase_amount_usd", "purchase_freq_annual"),
        }
    ).withColumns(
        {
            "promo_dependency_score": promo_dependency("discount_flag", "promo_flag"),
            "organic_buyer": organic_buyer("discount_flag", "promo_flag"),
        }
    )


def unmapped_frequency_labels(base: DataFrame) -> DataFrame:
    """Labels without an annual count, NULL included, with their row counts."""
    return (
        base.filter(F.col("purchase_freq_annual").isNull())
        .groupBy(F.col("frequency_of_purchases").alias("label"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_labels(base: DataFrame) -> None:
    """Raise ``UnmappedFrequencyError`` if any row has a label without an annual count."""
    labels = unmapped_frequency_labels(base)
    if not labels.isEmpty():
        raise UnmappedFrequencyError(labels)


def check_edges(stats: FeatureStatistics) -> None:
    """Raise ``RepeatedQuartileEdgesError`` if two of min, q1, q2, q3, max are equal."""
    edges = stats.revenue_edges
    if all(e is not None for e in edges) and len(set(edges)) < len(edges):
        raise RepeatedQuartileEdgesError(edges)


def check_statistics(base: DataFrame, stats: FeatureStatistics) -> None:
    """Raise before anything is written if labels are unmapped or quartile edges repeat."""
    if stats.unmapped_rows:
        check_labels(base)
    check_edges(stats)


def scored_features(
    base: DataFrame, stats: FeatureStatistics, config: SegmentationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the imputed rating and every statistic-dependent score to ``base``."""
    rating = F.col("review_rating")
    if stats.rating_median is not None:
        rating = F.coalesce(rating, F.lit(float(stats.rating_median)))
    df = base.withColumn("review_rating", rating).withColumns(
        {
            "satisfaction_score": satisfaction("review_rating", config),
            "loyalty_index_a": loyalty_index_a(
                stats.previous_min, stats.previous_max, stats.freq_min, stats.freq_max, config
            ),
            "value_tier": value_tier(
                "est_annual_revenue", stats.revenue_q1, stats.revenue_q2, stats.revenue_q3, config.tier_labels
            ),
        }
    )
    no_promo = F.lit(1) - F.col("promo_dependency_score") / F.lit(2)
    return df.withColumns(
        {
            "loyalty_index_b": weighted_sum(
                [
                    min_max_norm("est_annual_revenue", stats.revenue_min, stats.revenue_max),
                    F.col("satisfaction_score"),
                    no_promo,
                ],
                config.loyalty_b_weights,
            ),
            "retention_risk": retention_risk(
                "promo_dependency_score", "satisfaction_score", "purchase_freq_annual", config
            ),
            "segment": segment("loyalty_index_a", "organic_buyer", stats.loyalty_a_median, config),
        }
    )


def enrich_with_statistics(
    records: DataFrame,
    labels: DataFrame,
    config: SegmentationConfig = DEFAULT_CONFIG,
    validate: bool = True,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, FeatureStatistics]:
    """Enriched rows (31 columns, then ``keep``) and the statistics they were scored with."""
    base = base_features(records, labels, config, keep)
    stats = compute_feature_statistics(base, config)
    if validate:
        check_statistics(base, stats)
    scored = scored_features(base, stats, config)
    extra = [c for c in keep if c not in schema.ENRICHED_NAMES]
    return scored.select(*schema.ENRICHED_NAMES, *extra), stats


def enrich(
    records: DataFrame,
    labels: DataFrame,
    config: SegmentationConfig = DEFAULT_CONFIG,
    validate: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The 31-column enriched table, one row per input row, in the export's column order.

    With ``validate`` (the default) it raises ``UnmappedFrequencyError`` when a
    frequency label is missing or unknown and ``RepeatedQuartileEdgesError``
    when revenue quartile edges coincide.
    """
    enriched, _ = enrich_with_statistics(records, labels, config, validate, keep)
    return enriched


ENRICHED_COLUMNS_SQL = (
    "customer_id, age, gender, item_purchased, category, purchase_amount_usd, location, size, "
    "color, season, review_rating, subscription_status, shipping_type, discount_applied, "
    "promo_code_used, previous_purchases, payment_method, frequency_of_purchases, "
    "discount_flag, promo_flag, subscriber_flag, purchase_freq_annual, est_annual_revenue, "
    "promo_dependency_score, satisfaction_score, loyalty_index_a, loyalty_index_b, value_tier, "
    "retention_risk, organic_buyer, segment"
)


def enrichment_ctes_sql(source: str = "shopper_records") -> str:
    """The DuckDB reference enrichment as a ``WITH`` clause over relation ``source``.

    It defines ``stats``, ``index_median`` and ``enriched`` (the 31 columns,
    then ``exported_at`` and the three min-max scalings); append a ``SELECT``.
    """
    text = (Path(__file__).with_name("enriched_customers.sql")).read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.replace("__SOURCE__", source)


def over_enriched_sql(query: str, source: str = "shopper_records") -> str:
    """Run ``query``, written over a relation named ``customers``, on the reference enrichment."""
    return (
        f"{enrichment_ctes_sql(source)},\ncustomers AS (SELECT {ENRICHED_COLUMNS_SQL} FROM enriched)\n"
        f"SELECT * FROM (\n{query}\n) q"
    )


ENRICHED_CUSTOMERS_SQL = f"{enrichment_ctes_sql()}\nSELECT {ENRICHED_COLUMNS_SQL} FROM enriched"
