"""How far a new export differs from the existing records, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope import schema
from retailscope.functions.scoring import clean_double

COLUMNS = [name for name in schema.RAW_NAMES if name != "customer_id"]
NUMBERS = [name for name in COLUMNS if schema.TYPES[name].typeName() != "string"]


def _values(records: DataFrame, is_new: bool) -> DataFrame:
    """One row for each value of each record, with the column it is in.

    Every column is read on its own, which is much cheaper than taking rows apart.
    """
    cells = []
    for name in COLUMNS:
        number = clean_double(F.col(name).cast("double")) if name in NUMBERS else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if name in NUMBERS else F.col(name)
        cells.append(records.select(F.lit(name).alias("column_name"), number.alias("number"), text.alias("text"), F.lit(is_new).alias("is_new")))
    return reduce(DataFrame.unionByName, cells)


def _totals(records: DataFrame, side: str) -> DataFrame:
    """Rows and present values of each column, NULL if there are none."""
    present = [F.count(clean_double(F.col(c).cast("double")) if c in NUMBERS else F.col(c)).alias(c) for c in COLUMNS]
    totals = records.agg(F.count(F.lit(1)).alias("rows"), *present).unpivot("rows", COLUMNS, "column_name", "present")
    return totals.select("column_name", *(F.nullif(F.col(c), F.lit(0)).alias(f"{side}_{c}") for c in ("rows", "present")))


def export_drift(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Missing shares of both tables, and a distance between their present values from 0 (alike) to 1.

    For numbers the distance is the largest gap between the two distributions (as
    in a Kolmogorov-Smirnov test), for text half the sum of all differences in
    share (total variation); ``most_shifted_value`` is the text that differs most.
    What there are no values for is NULL. Values are counted before anything is
    sorted, so one task sees the distinct numbers of a column, never its rows.
    """
    values = _values(new, True).unionByName(_values(existing, False))
    counts = values.groupBy("column_name", "number", "text").agg(
        F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("existing")
    )
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = _totals(new, "new").join(_totals(existing, "existing"), "column_name")
    # A row for each column; there are as many as the schema has.
    shares = counts.where(present).join(F.broadcast(totals), "column_name")
    shares = shares.withColumn("gap", F.try_divide("new", "new_present") - F.try_divide("existing", "existing_present"))

    texts = shares.where("text is not null").groupBy("column_name").agg(
        (F.sum(F.abs("gap")) / 2).alias("distance"), F.max_by("text", F.abs("gap")).alias("most_shifted_value")
    )
    up_to = Window.partitionBy("column_name").orderBy("number")
    below = [F.try_divide(F.sum(c).over(up_to), F.col(f"{c}_present")) for c in ("new", "existing")]
    numbers = shares.where("number is not null").withColumn("gap", F.abs(below[0] - below[1]))
    numbers = numbers.groupBy("column_name").agg(F.max("gap").alias("distance"), F.lit(None).cast("string").alias("most_shifted_value"))

    names = new.sparkSession.createDataFrame([(name,) for name in COLUMNS], "column_name string")
    return names.join(totals, "column_name", "left").join(texts.unionByName(numbers), "column_name", "left").select(
        "column_name",
        *((1 - F.try_divide(F.coalesce(f"{c}_present", F.lit(0)), f"{c}_rows")).alias(f"{c}_missing") for c in ("new", "existing")),
        "distance",
        "most_shifted_value",
    )
