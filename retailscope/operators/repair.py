"""Repair of misspelled answers and labels in shopper records."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The values that each column may have; frequency labels come from their table.
KNOWN_VALUES = {
    "gender": ["Female", "Male"],
    "category": ["Clothing", "Accessories", "Footwear", "Outerwear"],
    "season": ["Spring", "Summer", "Fall", "Winter"],
    "subscription_status": ["Yes", "No"],
    "discount_applied": ["Yes", "No"],
    "promo_code_used": ["Yes", "No"],
}


def _folded(text: Column) -> Column:
    """A text without outer spaces, A to Z in lower case; other letters stay as they are."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def repair_records(records: DataFrame, labels: DataFrame) -> DataFrame:
    """``records`` with known values in place of texts that differ from them only in case or outer spaces.

    Adds repaired_fields, the number of changed values, and is_mapped, whether
    the frequency label is now a known one. A text that is like several labels
    becomes the first of them in order, unless it is one itself. Repairing the
    result again changes nothing.
    """
    label = F.col("frequency_of_purchases")
    known = labels.where("label is not null").select("label").distinct()
    alike = known.groupBy(_folded(F.col("label")).alias("folded")).agg(F.min("label").alias("first_label"), F.collect_set("label").alias("same"))
    rows = records.withColumn("folded", _folded(label)).join(alike, "folded", "left")
    repaired = {"frequency_of_purchases": F.when(F.array_contains("same", label), label).otherwise(F.coalesce("first_label", label))}
    for column, values in KNOWN_VALUES.items():
        fixed = F.create_map(*(F.lit(x) for value in values for x in (value.lower(), value)))
        repaired[column] = F.coalesce(F.try_element_at(fixed, _folded(F.col(column))), F.col(column))
    changes = sum((~value.eqNullSafe(F.col(column))).cast("int") for column, value in repaired.items())
    return rows.select(
        *(repaired[c].alias(c) if c in repaired else F.col(c) for c in records.columns),
        changes.alias("repaired_fields"),
        F.col("first_label").isNotNull().alias("is_mapped"),
    )
