"""Streaming parse of landed CSV export lines into typed records and rejects.

Lines arrive as rows (file name, line number, text). A data line can only be
bound once its file's header line has been seen, and the two may land in
different micro-batches. Each micro-batch therefore:

1. commits the header lines it carries;
2. binds its data lines, plus the lines still waiting from the previous
   micro-batch, to every header committed so far;
3. commits typed records and rejected lines, and carries lines whose header
   has not arrived yet forward as the new waiting set.

Every output is committed per micro-batch (see ``epochs``), so a restart at
any point neither loses nor repeats a line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope import schema
from retailscope.sources.csv_lines import MAX_BROADCAST_FILES, split_fields, typed_records
from retailscope.streaming import epochs

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("field_count", T.IntegerType()),
        T.StructField("expected_count", T.IntegerType()),
    ]
)


class CsvIngest:
    """``foreachBatch`` handler writing under ``out_dir``: records, rejects, headers, waiting."""

    def __init__(self, out_dir: str, max_broadcast_files: int = MAX_BROADCAST_FILES):
        self.out_dir = out_dir
        self.max_broadcast_files = max_broadcast_files

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("file_name", "line_no", "line")
        new_headers = lines.filter(F.col("line_no") == 1).select("file_name", "line")
        epochs.commit_epoch(new_headers, self.path("headers"), epoch_id)
        headers = (
            epochs.read_all(spark, self.path("headers"), "file_name string, line string")
            .dropDuplicates(["file_name"])
            .select("file_name", split_fields(F.col("line")).alias("header"))
        )
        data = lines.filter((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
        waiting = epochs.read_latest(spark, self.path("waiting"), schema.CSV_LINES_SCHEMA, before=epoch_id)
        if waiting is not None:
            data = data.unionByName(waiting)
        n_files = headers.limit(self.max_broadcast_files + 1).count()
        joinable = F.broadcast(headers) if n_files <= self.max_broadcast_files else headers
        bound = data.join(joinable, "file_name", "left").withColumn(
            "fields", split_fields(F.col("line"))
        )
        bound = bound.withColumn("field_count", F.size("fields")).withColumn(
            "expected_count", F.size("header")
        ).persist()
        try:
            has_header = F.col("header").isNotNull()
            ok = bound.filter(has_header & (F.col("field_count") == F.col("expected_count")))
            bad = bound.filter(has_header & (F.col("field_count") != F.col("expected_count")))
            still_waiting = bound.filter(~has_header).select("file_name", "line_no", "line")
            epochs.commit_epoch(typed_records(ok), self.path("records"), epoch_id)
            epochs.commit_epoch(
                bad.select(
                    "file_name",
                    "line_no",
                    "line",
                    F.col("field_count").cast("int"),
                    F.col("expected_count").cast("int"),
                ),
                self.path("rejects"),
                epoch_id,
            )
            epochs.commit_epoch(still_waiting, self.path("waiting"), epoch_id)
        finally:
            bound.unpersist()

    def records(self, spark: SparkSession) -> DataFrame:
        return epochs.read_all(spark, self.path("records"), schema.RAW_SCHEMA)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return epochs.read_all(spark, self.path("rejects"), REJECT_SCHEMA)


def start_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingest stream over Parquet files of export lines in ``landing_dir``.

    Progress is kept in ``out_dir/checkpoint``; starting again with the same
    ``out_dir`` resumes where the last run stopped.
    """
    reader = spark.readStream.schema(schema.CSV_LINES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sink = CsvIngest(out_dir)
    writer = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), sink
