"""Alerts on customers who become a retention risk, kept right while records stream in late.

Spark's state store holds, for each customer, when each version was exported and
whether it was at risk. A micro-batch therefore only touches the customers in it.
Their alerts are appended to a table, in which the last micro-batch of a customer
counts: it corrects or withdraws what earlier ones said.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope import schema
from retailscope.config import DEFAULT_CONFIG, SegmentationConfig
from retailscope.functions.flags import retention_risk
from retailscope.functions.scoring import satisfaction
from retailscope.operators.enrich import base_features
from retailscope.streaming import epochs

ALERT_COLUMNS = ["customer_id", schema.EXPORTED_AT, "location", "previous_exported_at"]
TABLE_SCHEMA = (
    f"customer_id bigint, alerts array<struct<{schema.EXPORTED_AT}: timestamp_ntz, location: string, "
    "previous_exported_at: timestamp_ntz>>, epoch bigint"
)
# The state of all customers is kept on disk, as it grows with their number.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this context keep their state on disk; the session's settings stay as they were."""
    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def alerts_of(versions: Column) -> Column:
    """The alerts among one customer's versions: those at risk that follow none or one not at risk.

    ``versions`` is an array of export time, whether that version is at risk, and
    its location, in order of time.
    """
    def compared(version: Column, i: Column) -> Column:
        before = F.get(versions, i - 1)
        starts = version["at_risk"] & ~F.coalesce(before["at_risk"], F.lit(False))
        return F.struct(
            version[schema.EXPORTED_AT].alias(schema.EXPORTED_AT),
            version["location"].alias("location"),
            before[schema.EXPORTED_AT].alias("previous_exported_at"),
            starts.alias("starts"),
        )

    alerts = F.filter(F.transform(versions, compared), lambda x: x["starts"])
    return F.transform(alerts, lambda x: x.dropFields("starts"))


class AlertTable:
    """``foreachBatch`` handler that appends the alerts of the customers in each micro-batch, and reads those that stand."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        # A customer with a version at risk always has an alert, so the others never had one to withdraw.
        risky = batch.where(F.exists("versions", lambda version: version["at_risk"]))
        ordered = risky.select("customer_id", F.array_sort("versions").alias("versions"))
        alerts = ordered.select("customer_id", alerts_of(F.col("versions")).alias("alerts"), F.lit(epoch_id).cast("bigint").alias("epoch"))
        epochs.commit_epoch(alerts, self.out_dir, epoch_id)

    def alerts(self, spark: SparkSession) -> DataFrame:
        table = epochs.read_all(spark, self.out_dir, TABLE_SCHEMA)
        last = table.groupBy("customer_id").agg(F.max_by("alerts", "epoch").alias("alerts"))
        return last.select("customer_id", F.inline("alerts")).select(*ALERT_COLUMNS)


def start_risk_alerts(
    spark: SparkSession,
    records_dir: str,
    labels: DataFrame,
    out_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    config: SegmentationConfig = DEFAULT_CONFIG,
):
    """Start the alerts over Parquet shopper records landing in ``records_dir``.

    A missing rating or an unknown frequency label means not at risk. Starting
    again with the same ``out_dir`` resumes where the last run stopped.
    """
    reader = spark.readStream.schema(schema.RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = base_features(reader.parquet(records_dir), labels, config, keep=[schema.EXPORTED_AT])
    risk = retention_risk("promo_dependency_score", satisfaction("review_rating", config), "purchase_freq_annual", config)
    at_risk = F.coalesce(risk == 1, F.lit(False))
    # Only versions at risk can become alerts, so only their locations are kept.
    version = F.struct(schema.EXPORTED_AT, at_risk.alias("at_risk"), F.when(at_risk, F.col("location")).alias("location"))
    versions = base.where(F.col("customer_id").isNotNull() & F.col(schema.EXPORTED_AT).isNotNull()).select("customer_id", version.alias("version"))
    known = versions.groupBy("customer_id").agg(F.collect_set("version").alias("versions"))
    sink = AlertTable(os.path.join(out_dir, "alerts"))
    writer = known.writeStream.outputMode("update").foreachBatch(sink)
    writer = writer.option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _state_on_disk(spark):
        return writer.start(), sink


RISK_ALERTS_SQL = """
WITH versions AS (
  SELECT DISTINCT ON (customer_id, exported_at) customer_id, exported_at, location,
    coalesce((discount_applied = 'Yes' OR promo_code_used = 'Yes') AND NOT isnan(review_rating)
      AND (review_rating - 2.5::DOUBLE) / 2.5::DOUBLE < 0.5::DOUBLE AND purchases_per_year <= 4, FALSE) AS at_risk
  FROM shopper_records LEFT JOIN frequency_labels ON label = frequency_of_purchases
),
compared AS (
  SELECT *, lag(exported_at) OVER w AS previous_exported_at, lag(at_risk) OVER w AS was_at_risk
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at)
)
SELECT customer_id, exported_at, location, previous_exported_at FROM compared
WHERE at_risk AND was_at_risk IS NOT TRUE
"""
