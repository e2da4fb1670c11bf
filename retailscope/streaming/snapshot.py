"""A current-customer table kept up to date from streamed shopper records.

Each micro-batch appends the newest version of each customer in it, so its work
grows with the micro-batch and not with the table. Reading merges what was
appended; every so many micro-batches the merged table is stored, so that readers
start from there. Merging takes the newest version by export time and ignores
the order of arrival, so late rows, exact repeats and a replayed micro-batch
change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retailscope import schema
from retailscope.operators.snapshot import latest_per_customer
from retailscope.streaming import epochs

MERGE_EVERY = 50


class SnapshotMerge:
    """``foreachBatch`` handler keeping updates and merged tables under ``out_dir``."""

    def __init__(self, out_dir: str, merge_every: int = MERGE_EVERY):
        self.updates = os.path.join(out_dir, "updates")
        self.merged = os.path.join(out_dir, "merged")
        self.merge_every = merge_every

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        epochs.commit_epoch(latest_per_customer(batch.select(*schema.RECORD_NAMES)), self.updates, epoch_id)
        if (epoch_id + 1) % self.merge_every == 0:
            epochs.commit_epoch(self.snapshot(batch.sparkSession), self.merged, epoch_id)

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """One row per customer, the newest version of all micro-batches so far."""
        merged = epochs.latest_committed(spark, self.merged)
        newest = epochs.latest_committed(spark, self.updates)
        if merged is None and newest is not None and epochs.latest_committed(spark, self.updates, before=newest[0]) is None:
            merged = newest  # The only micro-batch has one row per customer already.
        if merged is None:
            return latest_per_customer(epochs.read_all(spark, self.updates, schema.RECORD_SCHEMA))
        epoch, path = merged
        table = spark.read.schema(schema.RECORD_SCHEMA).parquet(path)
        if newest is None or newest[0] <= epoch:
            return table
        later = epochs.read_all(spark, self.updates, schema.RECORD_SCHEMA, after=epoch)
        return latest_per_customer(table.unionByName(later))


def start_snapshot_stream(
    spark: SparkSession,
    records_dir: str,
    out_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    merge_every: int = MERGE_EVERY,
):
    """Start the upsert stream over Parquet shopper records landing in ``records_dir``."""
    reader = spark.readStream.schema(schema.RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sink = SnapshotMerge(os.path.join(out_dir, "snapshot"), merge_every)
    query = (
        reader.parquet(records_dir)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    )
    if available_now:
        query = query.trigger(availableNow=True)
    return query.start(), sink
