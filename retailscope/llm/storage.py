"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from retailscope.sources.tables import table_path, work_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only its running tasks, and Spark knows the table's size.
    """
    spark = df.sparkSession
    path = os.path.join(work_dir(spark, "llm"), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
