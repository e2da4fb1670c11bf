"""Column names, types and display headers of the shopper tables.

The library works in lower snake-case names; the CSV export and the enriched
CSV use the display names. Both lists are in the export's column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw shopper columns: (snake-case name, Spark type, display name in the CSV export).
RAW_COLUMNS: tuple[tuple[str, T.DataType, str], ...] = (
    ("customer_id", T.LongType(), "Customer ID"),
    ("age", T.IntegerType(), "Age"),
    ("gender", T.StringType(), "Gender"),
    ("item_purchased", T.StringType(), "Item Purchased"),
    ("category", T.StringType(), "Category"),
    ("purchase_amount_usd", T.DoubleType(), "Purchase Amount (USD)"),
    ("location", T.StringType(), "Location"),
    ("size", T.StringType(), "Size"),
    ("color", T.StringType(), "Color"),
    ("season", T.StringType(), "Season"),
    ("review_rating", T.DoubleType(), "Review Rating"),
    ("subscription_status", T.StringType(), "Subscription Status"),
    ("shipping_type", T.StringType(), "Shipping Type"),
    ("discount_applied", T.StringType(), "Discount Applied"),
    ("promo_code_used", T.StringType(), "Promo Code Used"),
    ("previous_purchases", T.IntegerType(), "Previous Purchases"),
    ("payment_method", T.StringType(), "Payment Method"),
    ("frequency_of_purchases", T.StringType(), "Frequency of Purchases"),
)

# Derived columns of the enriched table: (snake-case name, Spark type, display name).
DERIVED_COLUMNS: tuple[tuple[str, T.DataType, str], ...] = (
    ("discount_flag", T.IntegerType(), "Discount_Flag"),
    ("promo_flag", T.IntegerType(), "Promo_Flag"),
    ("subscriber_flag", T.IntegerType(), "Subscriber_Flag"),
    ("purchase_freq_annual", T.IntegerType(), "Purchase_Freq_Annual"),
    ("est_annual_revenue", T.DoubleType(), "Est_Annual_Revenue"),
    ("promo_dependency_score", T.IntegerType(), "Promo_Dependency_Score"),
    ("satisfaction_score", T.DoubleType(), "Satisfaction_Score"),
    ("loyalty_index_a", T.DoubleType(), "Loyalty_Index_A"),
    ("loyalty_index_b", T.DoubleType(), "Loyalty_Index_B"),
    ("value_tier", T.StringType(), "Value_Tier"),
    ("retention_risk", T.IntegerType(), "Retention_Risk"),
    ("organic_buyer", T.IntegerType(), "Organic_Buyer"),
    ("segment", T.StringType(), "Segment"),
)

EXPORTED_AT = "exported_at"

RAW_NAMES: tuple[str, ...] = tuple(name for name, _, _ in RAW_COLUMNS)
DERIVED_NAMES: tuple[str, ...] = tuple(name for name, _, _ in DERIVED_COLUMNS)
ENRICHED_NAMES: tuple[str, ...] = RAW_NAMES + DERIVED_NAMES
RECORD_NAMES: tuple[str, ...] = RAW_NAMES + (EXPORTED_AT,)

DISPLAY_NAMES: dict[str, str] = {name: display for name, _, display in RAW_COLUMNS + DERIVED_COLUMNS}
TYPES: dict[str, T.DataType] = {name: dtype for name, dtype, _ in RAW_COLUMNS + DERIVED_COLUMNS}
TYPES[EXPORTED_AT] = T.TimestampNTZType()

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in RAW_COLUMNS])
RECORD_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField(EXPORTED_AT, T.TimestampNTZType(), True)])
ENRICHED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t, _ in RAW_COLUMNS + DERIVED_COLUMNS]
)
CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
FREQUENCY_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType(), True),
        T.StructField("purchases_per_year", T.IntegerType(), True),
    ]
)
