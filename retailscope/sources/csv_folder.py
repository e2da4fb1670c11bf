"""Read a folder of raw CSV export files into typed shopper records.

Files may order their columns differently, so each one's first line binds its
fields. The lines are written to a table first: a line's place in its file then
stays fixed however later steps read it, and large files can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope import schema
from retailscope.sources.csv_lines import split_fields, typed_records
from retailscope.sources.tables import work_dir, write_table


def read_export_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of all files in ``folder``, each row with its ``source_file``.

    Blank lines are skipped; lines whose field count differs from their
    header's are the rejects. A header without one of the 18 display names
    raises ValueError with the file's path.
    """
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    lines = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("source_file"),
        place.alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    lines = write_table(lines, work_dir(spark, "export_folder_lines"))

    first = lines.groupBy("path").agg(F.min(F.struct("place", "line")).alias("first"))
    headers = first.select("path", F.col("first.place").alias("start"), split_fields(F.col("first.line")).alias("header"))
    names = F.array(*(F.lit(schema.DISPLAY_NAMES[name]) for name in schema.RAW_NAMES))
    missing = headers.select("path", F.array_except(names, "header").alias("names")).where("size(names) > 0").first()
    if missing:
        raise ValueError(f"{missing.path} lacks the columns {', '.join(missing.names)}")

    data = lines.join(headers, "path").where((F.col("place") != F.col("start")) & (F.trim("line") != ""))
    data = data.withColumn("fields", split_fields(F.col("line")))
    fits = F.size("fields") == F.size("header")
    return typed_records(data.where(fits), ["source_file"]).select("source_file", *schema.RAW_NAMES), data.where(~fits).select("source_file", "line")


def import_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write the folder's records as a table, and its rejected lines as another; returns the records."""
    records, rejects = read_export_folder(spark, folder)
    write_table(rejects, work_dir(spark, "import_export_folder_rejects"))
    return write_table(records, work_dir(spark, "import_export_folder"))
