"""Errors that stop an enrichment run before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labels that a message names; all others are in a table.
REPORTED_LABELS = 100


class EnrichmentError(ValueError):
    """The input cannot be enriched as it is."""


class UnmappedFrequencyError(EnrichmentError):
    """Some frequency labels have no annual purchase count.

    ``labels`` is a DataFrame of all of them (label, row_count), a missing one
    being NULL. The message names the most frequent ones.
    """

    def __init__(self, labels: DataFrame):
        self.labels = labels
        ordered = labels.orderBy(F.desc("row_count"), F.asc_nulls_first("label"))
        rows = ordered.limit(REPORTED_LABELS + 1).collect()
        shown = [f"{r['label']!r}: {r['row_count']}" for r in rows[:REPORTED_LABELS]]
        more = ["and others"] if len(rows) > REPORTED_LABELS else []
        super().__init__(f"Unmapped frequency labels (label: rows): {', '.join(shown + more)}")


class RepeatedQuartileEdgesError(EnrichmentError):
    """Two revenue quartile edges are equal, so the tiers are not well defined."""

    def __init__(self, edges: list[float]):
        self.edges = edges
        super().__init__(f"Revenue quartile edges repeat: {edges}")
