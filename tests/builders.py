"""Small shopper tables built in the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailscope import schema

# The seven frequency labels and their annual purchase counts.
FREQUENCIES = [
    ("Weekly", 52),
    ("Bi-Weekly", 26),
    ("Fortnightly", 26),
    ("Monthly", 12),
    ("Every 3 Months", 4),
    ("Quarterly", 4),
    ("Annually", 1),
]

DEFAULTS = {
    "age": 40,
    "gender": "Female",
    "item_purchased": "Scarf",
    "category": "Accessories",
    "purchase_amount_usd": 50.0,
    "location": "Northvale",
    "size": "M",
    "color": "Teal",
    "season": "Spring",
    "review_rating": 4.0,
    "subscription_status": "No",
    "shipping_type": "Standard",
    "discount_applied": "No",
    "promo_code_used": "No",
    "previous_purchases": 10,
    "payment_method": "Cash",
    "frequency_of_purchases": "Monthly",
}


def labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(FREQUENCIES, schema.FREQUENCY_LABELS_SCHEMA)


def records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Shopper records: each dict overrides the defaults; ids count up from 1 unless given."""
    out = []
    base_time = dt.datetime(2026, 3, 1, 12, 0, 0)
    for i, row in enumerate(rows, start=1):
        values = {**DEFAULTS, "customer_id": i, "exported_at": base_time + dt.timedelta(minutes=i), **row}
        out.append(tuple(values[name] for name in schema.RECORD_NAMES))
    return spark.createDataFrame(out, schema.RECORD_SCHEMA)
