"""Frequency label to annual purchase count, from the ``frequency_labels`` table.

A small lookup table is collected once (after its size is checked) and
inlined as a map literal, which keeps the lookup inside the scan's codegen
stage with no join. A table above the size bound is joined instead; both give
the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.config import DEFAULT_CONFIG


def label_counts(labels: DataFrame) -> DataFrame:
    """Each label once; one that is repeated with different counts has the greatest."""
    present = labels.where(F.col("label").isNotNull())
    return present.groupBy("label").agg(F.max("purchases_per_year").cast("int").alias("purchases_per_year"))


def _small_lookup(labels: DataFrame, max_entries: int) -> list | None:
    rows = label_counts(labels).limit(max_entries + 1).collect()
    return rows if len(rows) <= max_entries else None


def annual_frequency_column(
    labels: DataFrame,
    source: str = "frequency_of_purchases",
    max_entries: int = DEFAULT_CONFIG.max_inline_labels,
) -> Column | None:
    """Map literal lookup of ``source``; ``None`` if the table is too big to inline.

    Labels match exactly (case and spaces count); an unknown or NULL label gives NULL.
    """
    rows = _small_lookup(labels, max_entries)
    if rows is None:
        return None
    if not rows:
        return F.lit(None).cast("int")
    entries = []
    for r in rows:
        entries += [F.lit(r["label"]), F.lit(r["purchases_per_year"]).cast("int")]
    return F.try_element_at(F.create_map(*entries), F.col(source))


def with_annual_frequency(
    df: DataFrame,
    labels: DataFrame,
    source: str = "frequency_of_purchases",
    target: str = "purchase_freq_annual",
    max_entries: int = DEFAULT_CONFIG.max_inline_labels,
) -> DataFrame:
    """Add ``target``, the annual purchase count of the label in ``source``."""
    col = annual_frequency_column(labels, source, max_entries)
    if col is not None:
        return df.withColumn(target, col)
    lookup = label_counts(labels).select(F.col("label").alias("__freq_label"), F.col("purchases_per_year").alias(target))
    return df.join(lookup, df[source] == lookup["__freq_label"], "left").drop("__freq_label")
