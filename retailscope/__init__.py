"""retailscope: customer segmentation analytics for retail shopper data, on Spark.

Enrich a shopper table (clean, validate, score, tier, flag and segment every
row), then run the segment, tier, season, geography and category reports and
the dashboard data sets over it. Everything is a DataFrame transformation of
built-in Spark expressions.
"""

from retailscope.config import DEFAULT_CONFIG, SegmentationConfig
from retailscope.errors import EnrichmentError, RepeatedQuartileEdgesError, UnmappedFrequencyError
from retailscope.operators.enrich import enrich, enrich_with_statistics

__all__ = [
    "DEFAULT_CONFIG",
    "EnrichmentError",
    "RepeatedQuartileEdgesError",
    "SegmentationConfig",
    "UnmappedFrequencyError",
    "enrich",
    "enrich_with_statistics",
]
