"""End-to-end jobs: enrich and write, parse-enrich-export, run report batches.

Each job validates before it writes, writes a new version of its output
folder (see ``retailscope.sources.tables.write_versioned``), and reads its
written output back, so later steps start from stored data instead of
re-running the lineage. Sizes and summaries are logged; every figure logged
is a one-row or few-row aggregate.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope import schema
from retailscope.config import DEFAULT_CONFIG, SegmentationConfig
from retailscope.errors import REPORTED_LABELS
from retailscope.operators.enrich import base_features, check_edges, check_labels, enrich_with_statistics, scored_features
from retailscope.operators.quality import table_shape
from retailscope.operators.repair import repair_records
from retailscope.operators.snapshot import latest_per_customer
from retailscope.operators.statistics import FeatureStatistics, compute_feature_statistics
from retailscope.plans import dashboard, reports, summaries
from retailscope.sources.csv_export import read_enriched_csv, write_enriched_csv
from retailscope.sources.csv_lines import split_export_lines
from retailscope.sources.tables import write_table, write_versioned

log = logging.getLogger("retailscope")


@dataclass
class EnrichmentRun:
    """What an enrichment job produced."""

    enriched: DataFrame
    statistics: FeatureStatistics
    shape: DataFrame
    path: str


def _shape(records: DataFrame, stats: FeatureStatistics, written: DataFrame) -> DataFrame:
    out_rows = written.count()
    shape = table_shape(stats.row_count, len(records.columns), out_rows, len(written.columns), written.sparkSession)
    log.info(
        "input %d rows x %d columns; output %d rows x %d columns",
        stats.row_count,
        len(records.columns),
        out_rows,
        len(written.columns),
    )
    return shape


def enrichment_job(
    records: DataFrame, labels: DataFrame, out_dir: str, config: SegmentationConfig = DEFAULT_CONFIG
) -> EnrichmentRun:
    """Validate, enrich and write the 31-column table as a new Parquet version of ``out_dir``."""
    enriched, stats = enrich_with_statistics(records, labels, config, validate=True)
    path = write_versioned(enriched, out_dir, "parquet")
    written = records.sparkSession.read.parquet(path)
    return EnrichmentRun(written, stats, _shape(records, stats, written), path)


def log_summaries(customers: DataFrame) -> dict[str, list]:
    """Compute and log the enrichment summaries (each a few rows)."""
    results = {
        "revenue_stats": summaries.revenue_stats(customers),
        "promo_distribution": summaries.promo_distribution(customers),
        "loyalty_correlation": summaries.loyalty_correlation(customers),
        "risk_rate": summaries.risk_rate(customers),
        "organic_rate": summaries.organic_rate(customers),
        "segment_summary": summaries.segment_summary(customers),
    }
    collected = {}
    for name, df in results.items():
        rows = [r.asDict() for r in df.collect()]
        collected[name] = rows
        log.info("%s: %s", name, rows)
    return collected


def csv_export_job(
    lines: DataFrame,
    labels: DataFrame,
    out_dir: str,
    config: SegmentationConfig = DEFAULT_CONFIG,
    report: bool = True,
) -> EnrichmentRun:
    """Parse raw export lines, quarantine malformed ones, enrich, and write the enriched CSV.

    Raises ``UnmappedFrequencyError`` (listing each label and its count) before
    anything is written if any parsed row has a missing or unknown frequency.
    """
    records, rejects = split_export_lines(lines)
    check_labels(base_features(records, labels, config))
    write_versioned(rejects, os.path.join(out_dir, "rejected_lines"), "parquet")
    parsed = write_table(records, os.path.join(out_dir, "parsed_records"))
    enriched, stats = enrich_with_statistics(parsed, labels, config, validate=True)
    path = write_enriched_csv(enriched, os.path.join(out_dir, "enriched_csv"))
    written = read_enriched_csv(lines.sparkSession, path)
    shape = _shape(parsed, stats, written)
    if report:
        # The same rows as the CSV, recomputed from the Parquet copy of the parsed input.
        log_summaries(enriched)
    return EnrichmentRun(written, stats, shape, path)


def latest_snapshot_job(records: DataFrame, out_dir: str) -> DataFrame:
    """Write one row per customer (the newest export) as a new version of ``out_dir``."""
    latest = latest_per_customer(records).sortWithinPartitions("customer_id")
    return write_table(latest, out_dir)


def latest_enrichment_job(
    records: DataFrame, labels: DataFrame, out_dir: str, config: SegmentationConfig = DEFAULT_CONFIG
) -> EnrichmentRun:
    """Deduplicate to the newest version per customer, then enrich and write that snapshot."""
    snapshot = latest_snapshot_job(records, os.path.join(out_dir, "snapshot"))
    return enrichment_job(snapshot, labels, os.path.join(out_dir, "enriched"), config)


def base_scoring_job(new_records: DataFrame, records: DataFrame, labels: DataFrame, out_dir: str, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score new records by the statistics of the customer base ``records``, and write both outcomes.

    Scores and tiers keep their meaning from one export to the next, as a new
    record's row doesn't depend on other new ones. Records whose frequency label
    is missing or unknown are written to ``unmapped_records`` instead.
    """
    stats = compute_feature_statistics(base_features(records, labels, config), config)
    check_edges(stats)
    parsed = write_table(new_records, os.path.join(out_dir, "new_records"))
    base = base_features(parsed, labels, config)
    unmapped = base.where(F.col("purchase_freq_annual").isNull()).select(*schema.RAW_NAMES)
    write_versioned(unmapped, os.path.join(out_dir, "unmapped_records"))
    scored = scored_features(base.where(F.col("purchase_freq_annual").isNotNull()), stats, config)
    return write_table(scored.select(*schema.ENRICHED_NAMES), os.path.join(out_dir, "scored"))


def repair_job(records: DataFrame, labels: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the repaired records, and count the frequency labels that stay unknown."""
    repaired = write_table(repair_records(records, labels), out_dir)
    unmapped = repaired.where("not is_mapped").groupBy(F.col("frequency_of_purchases").alias("label"))
    unmapped = unmapped.agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.desc("row_count"), "label")
    for row in unmapped.limit(REPORTED_LABELS).collect():
        log.info("no annual count for frequency label %r: %d records", row.label, row.row_count)
    return repaired, unmapped


def _long_form(name: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    return df.select(
        F.lit(name).alias("dataset"),
        F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias("row"),
    )


def run_batch(customers: DataFrame, functions: dict) -> DataFrame:
    """Run every function over ``customers`` and stack the results as (dataset, row as JSON)."""
    out = None
    for name, fn in functions.items():
        part = _long_form(name, fn(customers))
        out = part if out is None else out.unionByName(part)
    return out


def report_batch(customers: DataFrame, view: str = "customers") -> DataFrame:
    """The nine segmentation reports over the table registered as ``view``."""
    customers.createOrReplaceTempView(view)
    return run_batch(customers.sparkSession.table(view), reports.REPORTS)


def dashboard_batch(customers: DataFrame) -> DataFrame:
    """The eight dashboard data sets."""
    return run_batch(customers, dashboard.PANELS)


__all__ = [
    "EnrichmentRun",
    "base_scoring_job",
    "csv_export_job",
    "dashboard_batch",
    "enrichment_job",
    "latest_enrichment_job",
    "latest_snapshot_job",
    "log_summaries",
    "repair_job",
    "report_batch",
    "run_batch",
]
