"""DataFrame to DataFrame operators: enrichment, statistics, data quality, snapshots."""
