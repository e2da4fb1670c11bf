"""Every job and report as a function of ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``
(``shopper_records``, ``shopper_csv_lines``, ``frequency_labels``). Each
function reads whole tables and returns a DataFrame; jobs that write do so
under the session's ``spark.checkpoint.dir`` and return what they wrote.

Feature-level functions return the row key (``customer_id``,
``exported_at``) with one feature, and compute only the statistics that
feature needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope import schema
from retailscope.config import DEFAULT_CONFIG
from retailscope.functions.scoring import age_band as age_band_column
from retailscope.functions.scoring import min_max_norm
from retailscope.operators import approx, history, quality
from retailscope.operators.enrich import (
    ENRICHED_COLUMNS_SQL,
    ENRICHED_CUSTOMERS_SQL,
    base_features,
    check_edges,
    check_statistics,
    enrich,
    enrichment_ctes_sql,
    over_enriched_sql,
    scored_features,
    unmapped_frequency_labels,
)
from retailscope.operators.snapshot import latest_per_customer
from retailscope.operators.statistics import compute_feature_statistics
from retailscope.plans import (
    clusters,
    cube,
    dashboard,
    drift,
    experiment,
    jobs,
    lookalikes,
    migration,
    monthly,
    pace,
    refresh,
    reports,
    sensitivity,
    summaries,
)
from retailscope.plans import promo_effect as comparison
from retailscope.sources.csv_export import read_enriched_csv, write_enriched_csv
from retailscope.sources.csv_lines import parse_export_lines, rejected_export_lines
from retailscope.sources.tables import (
    read_csv_lines,
    read_frequency_labels,
    read_shopper_records,
    work_dir,
    write_table,
)

KEY = ["customer_id", "exported_at"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shopper_records(spark, data_dir)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_frequency_labels(spark, data_dir)


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_features(_records(spark, data_dir), _labels(spark, data_dir), DEFAULT_CONFIG, keep=["exported_at"])


def _scored(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    """Scored rows of which only the columns that need no statistics but ``parts`` are filled."""
    base = _base(spark, data_dir)
    return scored_features(base, compute_feature_statistics(base, DEFAULT_CONFIG, parts), DEFAULT_CONFIG)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched shopper table, validated, as a lazy DataFrame (nothing written)."""
    return enrich(_records(spark, data_dir), _labels(spark, data_dir))


# ---- jobs -------------------------------------------------------------------


def enrich_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, enrich and write the shopper records; returns the written table."""
    run = jobs.enrichment_job(
        _records(spark, data_dir), _labels(spark, data_dir), work_dir(spark, "enriched_customers")
    )
    return run.enriched


def enrich_customer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV export, validate labels, enrich, and write the enriched CSV."""
    run = jobs.csv_export_job(
        read_csv_lines(spark, data_dir), _labels(spark, data_dir), work_dir(spark, "customer_export")
    )
    return run.enriched


def load_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records parsed from the raw export lines, written as a table."""
    parsed = parse_export_lines(read_csv_lines(spark, data_dir))
    return write_table(parsed, work_dir(spark, "parsed_customer_csv"))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines whose field count differs from their file header's."""
    return rejected_export_lines(read_csv_lines(spark, data_dir))


def write_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table as CSV with display-name headers; returns the folder read back."""
    path = write_enriched_csv(customers(spark, data_dir), work_dir(spark, "enriched_customer_csv"))
    return read_enriched_csv(spark, path)


def customers_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the enriched table as ``customers`` and scan it by name."""
    customers(spark, data_dir).createOrReplaceTempView("customers")
    return spark.table("customers")


def segmentation_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine reports over one written enriched table, as (dataset, row JSON)."""
    run = jobs.enrichment_job(
        _records(spark, data_dir), _labels(spark, data_dir), work_dir(spark, "enriched_customers")
    )
    return jobs.report_batch(run.enriched)


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight dashboard data sets over one written enriched table, as (dataset, row JSON)."""
    run = jobs.enrichment_job(
        _records(spark, data_dir), _labels(spark, data_dir), work_dir(spark, "enriched_customers")
    )
    return jobs.dashboard_batch(run.enriched)


def latest_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer, the newest export, written as a table."""
    return jobs.latest_snapshot_job(_records(spark, data_dir), work_dir(spark, "latest_customer_snapshot"))


def enrich_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table over the newest version of each customer only."""
    run = jobs.latest_enrichment_job(
        _records(spark, data_dir), _labels(spark, data_dir), work_dir(spark, "enriched_latest_customers")
    )
    return run.enriched


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose segment or tier changed between their last two export versions."""
    scored = enrich(_records(spark, data_dir), _labels(spark, data_dir), keep=[schema.EXPORTED_AT])
    return migration.segment_migration(scored)


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with two or more versions, counted by previous and latest segment."""
    scored = enrich(_records(spark, data_dir), _labels(spark, data_dir), keep=[schema.EXPORTED_AT])
    return migration.segment_transitions(scored)


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's states with the time each of them held, written as a table."""
    return write_table(history.version_history(_records(spark, data_dir)), work_dir(spark, "customer_version_history"))


def monthly_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures as they stood at the end of each month."""
    return monthly.monthly_kpi_history(_records(spark, data_dir), _labels(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer totals for every combination of dashboard filters, written as a table."""
    return write_table(cube.dashboard_cube(customers(spark, data_dir)), work_dir(spark, "dashboard_cube"))


def promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion-driven customers against organic ones of the same profile."""
    return comparison.promo_effect(latest_per_customer(_records(spark, data_dir)), _labels(spark, data_dir))


def loyal_organic_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's likeness to the Loyal Organic segment, by a model that is saved for later use."""
    latest = enrich_latest_customers(spark, data_dir)
    return lookalikes.lookalikes_job(latest, work_dir(spark, "loyal_organic_lookalikes")).ratings


def score_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly exported customers, scored by the statistics of the existing ones."""
    new = parse_export_lines(read_csv_lines(spark, data_dir))
    return jobs.base_scoring_job(new, _records(spark, data_dir), _labels(spark, data_dir), work_dir(spark, "new_customers"))


def repair_customer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export's records with misspelled answers and labels put right, written as a table."""
    parsed = parse_export_lines(read_csv_lines(spark, data_dir))
    return jobs.repair_job(parsed, _labels(spark, data_dir), work_dir(spark, "repaired_export"))[0]


def refresh_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer base with a new export merged in, and every customer scored anew."""
    new = parse_export_lines(read_csv_lines(spark, data_dir), keep=["file_name", "line_no"])
    return refresh.refresh_job(new, _records(spark, data_dir), _labels(spark, data_dir), work_dir(spark, "customer_base")).customers


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of a new export differs from the existing records."""
    # Stored first, so that its lines are parsed once and not for every column.
    new = write_table(parse_export_lines(read_csv_lines(spark, data_dir)), work_dir(spark, "compared_export"))
    return drift.export_drift(new, _records(spark, data_dir))


def observed_purchase_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated purchase frequencies against purchases seen between exports."""
    return pace.observed_purchase_pace(_records(spark, data_dir), _labels(spark, data_dir))


def loyalty_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyal customers under every split of the loyalty index's weights."""
    return sensitivity.loyalty_weight_sensitivity(latest_per_customer(_records(spark, data_dir)), _labels(spark, data_dir))


def promo_sunset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who could lose their promotions, in two comparable groups, written as a table."""
    return experiment.sunset_groups_job(enrich_latest_customers(spark, data_dir), work_dir(spark, "promo_sunset_groups"))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in four groups that the data form by themselves; the groups' means are saved."""
    latest = latest_customer_snapshot(spark, data_dir)
    return clusters.clusters_job(latest, _labels(spark, data_dir), work_dir(spark, "customer_clusters")).customers


# ---- profiling and cleaning --------------------------------------------------


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw table and of the enriched output."""
    records = _records(spark, data_dir)
    base = base_features(records, _labels(spark, data_dir))
    stats = compute_feature_statistics(base, DEFAULT_CONFIG, ["bounds", "revenue"])
    check_statistics(base, stats)
    enriched = scored_features(base, stats).select(*schema.ENRICHED_NAMES)
    return quality.table_shape(stats.row_count, len(records.columns), enriched.count(), len(enriched.columns), spark)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(_records(spark, data_dir))


def unmapped_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown or missing frequency labels among the parsed export rows, with row counts."""
    parsed = parse_export_lines(read_csv_lines(spark, data_dir))
    base = base_features(parsed, _labels(spark, data_dir))
    return unmapped_frequency_labels(base)


def flag_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_value_profile(_records(spark, data_dir))


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_customer_ids(_records(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "rating").select(*KEY, "review_rating")


def yes_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _base(spark, data_dir).select(*KEY, "discount_flag", "promo_flag", "subscriber_flag")


def annual_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _base(spark, data_dir).select(*KEY, "frequency_of_purchases", "purchase_freq_annual")


def annual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _base(spark, data_dir).select(*KEY, "est_annual_revenue")


def promo_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _base(spark, data_dir).select(*KEY, "promo_dependency_score")


def organic_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _base(spark, data_dir).select(*KEY, "organic_buyer")


def satisfaction_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "rating").select(*KEY, "satisfaction_score")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base(spark, data_dir)
    s = compute_feature_statistics(base, DEFAULT_CONFIG, ["bounds"])
    return base.select(
        *KEY,
        min_max_norm("previous_purchases", s.previous_min, s.previous_max).alias("norm_previous"),
        min_max_norm("purchase_freq_annual", s.freq_min, s.freq_max).alias("norm_freq"),
        min_max_norm("est_annual_revenue", s.revenue_min, s.revenue_max).alias("norm_revenue"),
    )


def loyalty_index_a(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "bounds").select(*KEY, "loyalty_index_a")


def loyalty_index_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "bounds", "rating").select(*KEY, "loyalty_index_b")


def value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base(spark, data_dir)
    stats = compute_feature_statistics(base, DEFAULT_CONFIG, ["revenue"])
    check_edges(stats)
    return scored_features(base, stats).select(*KEY, "est_annual_revenue", "value_tier")


def retention_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "rating").select(*KEY, "retention_risk")


def segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "loyalty").select(*KEY, "loyalty_index_a", "segment")


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir).select(*KEY, "age", age_band_column("age").alias("age_band"))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = compute_feature_statistics(_base(spark, data_dir), DEFAULT_CONFIG)
    return stats.to_frame(spark)


# ---- summaries ---------------------------------------------------------------


def revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.revenue_stats(customers(spark, data_dir))


def promo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.promo_distribution(_base(spark, data_dir))


def loyalty_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.loyalty_correlation(customers(spark, data_dir))


def risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.risk_rate(customers(spark, data_dir))


def organic_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.organic_rate(_base(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.segment_summary(customers(spark, data_dir))


def segment_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.segment_contrast(customers(spark, data_dir))


def season_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.season_tenure(customers(spark, data_dir))


def geo_organic_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.geo_organic_top(customers(spark, data_dir))


# ---- reports -------------------------------------------------------------------


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_profile(customers(spark, data_dir))


def segment_repeat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_repeat_profile(customers(spark, data_dir))


def ideal_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ideal_customer_profile(customers(spark, data_dir))


def season_category_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.season_category_tenure(customers(spark, data_dir))


def low_tenure_entry_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.low_tenure_entry_points(customers(spark, data_dir))


def geo_organic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_organic_index(customers(spark, data_dir))


def geo_promo_heavy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_promo_heavy(customers(spark, data_dir))


def location_discount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount, promo-code and disagreement rates per location, from the raw answers."""
    return reports.location_discount_profile(_records(spark, data_dir))


def segment_location_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each segment per location, and the loyal share."""
    return reports.segment_location_mix(customers(spark, data_dir))


def promo_sunset_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.promo_sunset_candidates(customers(spark, data_dir))


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_funnel(customers(spark, data_dir))


# ---- dashboard -------------------------------------------------------------------


def kpi_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_strip(customers(spark, data_dir))


def value_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.value_pyramid(customers(spark, data_dir))


def tier_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.tier_gap(customers(spark, data_dir))


def segment_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.segment_cards(customers(spark, data_dir))


def geo_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.geo_leaderboard(customers(spark, data_dir))


def geo_standout(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.geo_standout(customers(spark, data_dir))


def category_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.category_cards(customers(spark, data_dir))


def category_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.category_extremes(customers(spark, data_dir))


# ---- approximate variants ------------------------------------------------------------


def approx_value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    tiered = approx.approx_value_tier(_base(spark, data_dir))
    return tiered.select(*KEY, "est_annual_revenue", "value_tier")


def approx_revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_revenue_stats(_base(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers(_records(spark, data_dir))



# ---- reference statements (DuckDB SQL over the same tables) --------------------------
#
# Each constant states in SQL what the function of the same name returns; the
# tests run both and compare. Queries with approximate or free-form output, and
# the CSV parsers, are tested in other ways and have no statement here.

LATEST_RECORDS_SQL = (
    "(SELECT * FROM shopper_records "
    "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC) = 1)"
)


def _feature_sql(*columns: str, source: str = "shopper_records") -> str:
    return f"{enrichment_ctes_sql(source)}\nSELECT customer_id, exported_at, {', '.join(columns)} FROM enriched"


ENRICH_CUSTOMERS_SQL = ENRICHED_CUSTOMERS_SQL
CUSTOMERS_VIEW_SQL = ENRICHED_CUSTOMERS_SQL
WRITE_CUSTOMER_CSV_SQL = ENRICHED_CUSTOMERS_SQL
ENRICH_LATEST_CUSTOMERS_SQL = (
    f"{enrichment_ctes_sql(LATEST_RECORDS_SQL)}\nSELECT {ENRICHED_COLUMNS_SQL} FROM enriched"
)
LATEST_CUSTOMER_SNAPSHOT_SQL = f"SELECT * FROM {LATEST_RECORDS_SQL} s"
IMPUTE_MEDIAN_SQL = _feature_sql("review_rating")
YES_FLAGS_SQL = _feature_sql("discount_flag", "promo_flag", "subscriber_flag")
ANNUAL_FREQUENCY_SQL = _feature_sql("frequency_of_purchases", "purchase_freq_annual")
ANNUAL_REVENUE_SQL = _feature_sql("est_annual_revenue")
PROMO_DEPENDENCY_SQL = _feature_sql("promo_dependency_score")
ORGANIC_BUYER_SQL = _feature_sql("organic_buyer")
SATISFACTION_SCORE_SQL = _feature_sql("satisfaction_score")
MINMAX_SCALE_SQL = _feature_sql("norm_previous", "norm_freq", "norm_revenue")
LOYALTY_INDEX_A_SQL = _feature_sql("loyalty_index_a")
LOYALTY_INDEX_B_SQL = _feature_sql("loyalty_index_b")
VALUE_TIER_SQL = _feature_sql("est_annual_revenue", "value_tier")
RETENTION_RISK_SQL = _feature_sql("retention_risk")
SEGMENT_SQL = _feature_sql("loyalty_index_a", "segment")
AGE_BAND_SQL = """
SELECT customer_id, exported_at, age,
  CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59' ELSE '60+' END AS age_band
FROM shopper_records
"""
FEATURE_STATISTICS_SQL = f"""{enrichment_ctes_sql()}
SELECT s.rating_median, s.previous_min, s.previous_max, s.freq_min, s.freq_max,
  s.revenue_min, s.revenue_q1, s.revenue_q2, s.revenue_q3, s.revenue_max, m.m AS loyalty_a_median
FROM stats s LEFT JOIN index_median m ON TRUE
"""
TABLE_SHAPE_SQL = """
SELECT 'input' AS stage, count(*) AS row_count, 19 AS column_count FROM shopper_records
UNION ALL
SELECT 'output', count(*), 31 FROM shopper_records
"""


def _null_profile_sql() -> str:
    parts = []
    for name in (*schema.RAW_NAMES, schema.EXPORTED_AT):
        dtype = schema.TYPES[name].typeName()
        missing = f"{name} IS NULL OR isnan({name})" if dtype == "double" else f"{name} IS NULL"
        parts.append(f"SELECT 'raw' AS stage, '{name}' AS column_name, count_if({missing}) AS missing_count FROM shopper_records")
    raw = "\nUNION ALL\n".join(parts)
    imputed = (
        "SELECT 'imputed', 'review_rating', CASE WHEN count_if(NOT (review_rating IS NULL OR isnan(review_rating))) > 0 "
        "THEN 0 ELSE count(*) END FROM shopper_records"
    )
    return f"SELECT stage, column_name, CAST(missing_count AS BIGINT) AS missing_count FROM (\nSELECT * FROM ({raw}) r WHERE missing_count > 0\nUNION ALL\n{imputed}\n) t"


NULL_PROFILE_SQL = _null_profile_sql()
FLAG_VALUE_PROFILE_SQL = """
SELECT column_name, raw_value, count(*) AS row_count,
  CAST(raw_value IS NOT DISTINCT FROM 'Yes' AS INTEGER) AS counts_as_yes
FROM (
  SELECT 'discount_applied' AS column_name, discount_applied AS raw_value FROM shopper_records
  UNION ALL SELECT 'promo_code_used', promo_code_used FROM shopper_records
  UNION ALL SELECT 'subscription_status', subscription_status FROM shopper_records
) a
GROUP BY column_name, raw_value
"""
DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT customer_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
  min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM (SELECT *, count(*) AS copies FROM shopper_records GROUP BY ALL) v
GROUP BY customer_id
HAVING sum(copies) >= 2
"""
REVENUE_STATS_SQL = over_enriched_sql(summaries.REVENUE_STATS_SQL)
PROMO_DISTRIBUTION_SQL = over_enriched_sql(summaries.PROMO_DISTRIBUTION_SQL)
LOYALTY_CORRELATION_SQL = over_enriched_sql(summaries.LOYALTY_CORRELATION_SQL)
RISK_RATE_SQL = over_enriched_sql(summaries.RISK_RATE_SQL)
ORGANIC_RATE_SQL = over_enriched_sql(summaries.ORGANIC_RATE_SQL)
SEGMENT_SUMMARY_SQL = over_enriched_sql(summaries.SEGMENT_SUMMARY_SQL)
SEGMENT_CONTRAST_SQL = over_enriched_sql(summaries.SEGMENT_CONTRAST_SQL)
SEASON_TENURE_SQL = over_enriched_sql(summaries.SEASON_TENURE_SQL)
GEO_ORGANIC_TOP_SQL = over_enriched_sql(summaries.GEO_ORGANIC_TOP_SQL)
TIER_PROFILE_SQL = over_enriched_sql(reports.TIER_PROFILE_SQL)
SEGMENT_REPEAT_PROFILE_SQL = over_enriched_sql(reports.SEGMENT_REPEAT_PROFILE_SQL)
IDEAL_CUSTOMER_PROFILE_SQL = over_enriched_sql(reports.IDEAL_CUSTOMER_PROFILE_SQL)
SEASON_CATEGORY_TENURE_SQL = over_enriched_sql(reports.SEASON_CATEGORY_TENURE_SQL)
LOW_TENURE_ENTRY_POINTS_SQL = over_enriched_sql(reports.LOW_TENURE_ENTRY_POINTS_SQL)
GEO_ORGANIC_INDEX_SQL = over_enriched_sql(reports.GEO_ORGANIC_INDEX_SQL)
GEO_PROMO_HEAVY_SQL = over_enriched_sql(reports.GEO_PROMO_HEAVY_SQL)
LOCATION_DISCOUNT_PROFILE_SQL = reports.LOCATION_DISCOUNT_PROFILE_SQL
SEGMENT_LOCATION_MIX_SQL = over_enriched_sql(reports.SEGMENT_LOCATION_MIX_SQL)
SEGMENT_MIGRATION_SQL = f"{enrichment_ctes_sql()},{migration.segment_migration_sql()}"
SEGMENT_TRANSITIONS_SQL = f"{enrichment_ctes_sql()},{migration.segment_transitions_sql()}"
PROMO_SUNSET_CANDIDATES_SQL = over_enriched_sql(reports.PROMO_SUNSET_CANDIDATES_SQL)
CATEGORY_FUNNEL_SQL = over_enriched_sql(reports.CATEGORY_FUNNEL_SQL)
KPI_STRIP_SQL = over_enriched_sql(dashboard.KPI_STRIP_SQL)
VALUE_PYRAMID_SQL = over_enriched_sql(dashboard.VALUE_PYRAMID_SQL)
TIER_GAP_SQL = over_enriched_sql(dashboard.TIER_GAP_SQL)
SEGMENT_CARDS_SQL = over_enriched_sql(dashboard.SEGMENT_CARDS_SQL)
GEO_LEADERBOARD_SQL = over_enriched_sql(dashboard.GEO_LEADERBOARD_SQL)
GEO_STANDOUT_SQL = over_enriched_sql(dashboard.GEO_STANDOUT_SQL)
CATEGORY_CARDS_SQL = over_enriched_sql(dashboard.CATEGORY_CARDS_SQL)
CATEGORY_EXTREMES_SQL = over_enriched_sql(dashboard.CATEGORY_EXTREMES_SQL)
CUSTOMER_VERSION_HISTORY_SQL = history.VERSION_HISTORY_SQL
MONTHLY_KPI_HISTORY_SQL = monthly.MONTHLY_KPI_HISTORY_SQL
DASHBOARD_CUBE_SQL = over_enriched_sql(cube.DASHBOARD_CUBE_SQL)
PROMO_EFFECT_SQL = comparison.PROMO_EFFECT_SQL
OBSERVED_PURCHASE_PACE_SQL = pace.OBSERVED_PURCHASE_PACE_SQL
LOYALTY_WEIGHT_SENSITIVITY_SQL = sensitivity.LOYALTY_WEIGHT_SENSITIVITY_SQL
