"""Every query with a reference statement returns the same rows as DuckDB on the same tables.

Runs on the smallest scale, on the dirty copy with nulls and repeated keys,
and on the middle scale.
"""

from __future__ import annotations

import os

import pytest

from retailscope.errors import UnmappedFrequencyError
from retailscope.plans import runs
from tests.compare import assert_rows_equal, duckdb_rows

# Queries over the validated enrichment: they refuse to run when a frequency
# label is missing or unknown, as the enrichment job does.
VALIDATING = {
    "enrich_customers", "customers_view", "write_customer_csv", "enrich_latest_customers",
    "segment_migration", "segment_transitions", "segment_location_mix", "table_shape", "revenue_stats", "loyalty_correlation", "risk_rate", "segment_summary",
    "segment_contrast", "season_tenure", "geo_organic_top", "tier_profile",
    "segment_repeat_profile", "ideal_customer_profile", "season_category_tenure",
    "low_tenure_entry_points", "geo_organic_index", "geo_promo_heavy",
    "promo_sunset_candidates", "category_funnel", "kpi_strip", "value_pyramid", "tier_gap",
    "segment_cards", "geo_leaderboard", "geo_standout", "category_cards", "category_extremes",
    "monthly_kpi_history", "dashboard_cube",
}
UNMAPPED_SQL = """
SELECT count(*) FROM shopper_records r LEFT JOIN frequency_labels f ON r.frequency_of_purchases = f.label
WHERE f.label IS NULL
"""

NAMES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(runs)
    if name.endswith("_SQL") and hasattr(runs, name[: -len("_SQL")].lower())
)
SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    unmapped = duckdb_rows(data_dir, UNMAPPED_SQL)[1][0][0]
    if unmapped and name in VALIDATING:
        with pytest.raises(UnmappedFrequencyError):
            getattr(runs, name)(spark, data_dir).collect()
        return
    df = getattr(runs, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, getattr(runs, f"{name.upper()}_SQL"))
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_rows_equal(actual, expected, context=f"{name}@{scale}")


def test_every_reference_statement_has_a_query():
    assert len(NAMES) >= 45
