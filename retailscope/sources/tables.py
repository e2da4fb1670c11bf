"""Parquet tables in and out, and versioned output folders on shared storage."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope import schema

VERSIONS = "_versions"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_shopper_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper records with the declared schema (no inference scan)."""
    return spark.read.schema(schema.RECORD_SCHEMA).parquet(table_path(data_dir, "shopper_records"))


def read_frequency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schema.FREQUENCY_LABELS_SCHEMA).parquet(
        table_path(data_dir, "frequency_labels")
    )


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schema.CSV_LINES_SCHEMA).parquet(table_path(data_dir, "shopper_csv_lines"))


def work_dir(spark: SparkSession, job: str) -> str:
    """The output folder of ``job`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` so that written tables land
    on shared storage that survives the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job outputs")
    return os.path.join(base, "retailscope", job)


def new_version() -> str:
    """A name that sorts after those made earlier, to the nanosecond."""
    now = time.time_ns()
    seconds = time.strftime("%Y%m%d%H%M%S", time.gmtime(now // 10**9))
    return f"v{seconds}{now % 10**9:09d}-{uuid.uuid4().hex[:12]}"


def write_versioned(df: DataFrame, out_dir: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version under ``out_dir`` and make it the current one.

    Each write goes to a fresh sub-folder; once it has committed, its name is
    appended to the ``_versions`` manifest. Readers of ``out_dir`` see only the
    newest version, so a write replaces earlier output without deleting it,
    and a write that fails half-way is never seen.
    """
    version = new_version()
    path = os.path.join(out_dir, version)
    df.write.mode("errorifexists").options(**options).format(fmt).save(path)
    spark = df.sparkSession
    spark.createDataFrame([(version, fmt)], "version string, format string").coalesce(1).write.mode(
        "append"
    ).parquet(os.path.join(out_dir, VERSIONS))
    return path


def current_version(spark: SparkSession, out_dir: str) -> str:
    """Path of the newest committed version in ``out_dir``."""
    row = spark.read.parquet(os.path.join(out_dir, VERSIONS)).agg(F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        raise FileNotFoundError(f"no committed version in {out_dir}")
    return os.path.join(out_dir, row["v"])


def write_table(df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` as a new Parquet version of ``out_dir`` and read that version back."""
    path = write_versioned(df, out_dir, "parquet")
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current Parquet version of ``out_dir``."""
    return spark.read.parquet(current_version(spark, out_dir))
