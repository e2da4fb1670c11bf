"""Whole-table statistics that the enrichment feeds back into every row.

Exact medians and quartiles are taken from counts of equal values, which are
summed by value in all tasks before one task sees them: that task gets a row
for each distinct value, however many tasks read the table. The median of
loyalty index A depends on bounds that the first job finds, so it takes a
second one, over counts of the few columns that the index is made of.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.config import DEFAULT_CONFIG, SegmentationConfig
from retailscope.functions.scoring import min_max_norm, weighted_sum

APPROX_ACCURACY = 10_000
# What can be computed apart from the rest.
PARTS = ("bounds", "rating", "revenue", "loyalty")
INDEX_KEYS = ["previous_purchases", "purchase_freq_annual", "subscriber_flag"]


@dataclass(frozen=True)
class FeatureStatistics:
    rating_median: float | None = None
    previous_min: int | None = None
    previous_max: int | None = None
    freq_min: int | None = None
    freq_max: int | None = None
    revenue_min: float | None = None
    revenue_q1: float | None = None
    revenue_q2: float | None = None
    revenue_q3: float | None = None
    revenue_max: float | None = None
    loyalty_a_median: float | None = None
    unmapped_rows: int = 0
    row_count: int = 0

    @property
    def revenue_edges(self) -> list[float | None]:
        return [self.revenue_min, self.revenue_q1, self.revenue_q2, self.revenue_q3, self.revenue_max]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The statistics as one row, in the order of ``STATISTICS_SCHEMA``."""
        values = asdict(self)
        return spark.createDataFrame(
            [tuple(values[f.name] for f in STATISTICS_SCHEMA.fields)], STATISTICS_SCHEMA
        )


STATISTICS_SCHEMA = T.StructType(
    [
        T.StructField("rating_median", T.DoubleType()),
        T.StructField("previous_min", T.IntegerType()),
        T.StructField("previous_max", T.IntegerType()),
        T.StructField("freq_min", T.IntegerType()),
        T.StructField("freq_max", T.IntegerType()),
        T.StructField("revenue_min", T.DoubleType()),
        T.StructField("revenue_q1", T.DoubleType()),
        T.StructField("revenue_q2", T.DoubleType()),
        T.StructField("revenue_q3", T.DoubleType()),
        T.StructField("revenue_max", T.DoubleType()),
        T.StructField("loyalty_a_median", T.DoubleType()),
    ]
)


def exact_percentiles(df: DataFrame, column: str, shares: list[float], name: str) -> DataFrame:
    """One row with the interpolated percentiles of the present values, as an array."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.percentile(column, F.array(*map(F.lit, shares)), F.col("n")).alias(name))


def loyalty_index_a(
    previous_min, previous_max, freq_min, freq_max, config: SegmentationConfig = DEFAULT_CONFIG
):
    """Index A as a Column, given the observed bounds."""
    return weighted_sum(
        [
            min_max_norm("previous_purchases", previous_min, previous_max),
            min_max_norm("purchase_freq_annual", freq_min, freq_max),
            F.col("subscriber_flag"),
        ],
        config.loyalty_a_weights,
    )


def compute_feature_statistics(
    base: DataFrame,
    config: SegmentationConfig = DEFAULT_CONFIG,
    parts: Collection[str] = PARTS,
) -> FeatureStatistics:
    """Statistics of a frame of base features (see ``enrich.base_features``).

    Only the ``parts`` asked for are computed; the others are left as ``None``.
    Each of bounds (with the counts of rows), rating and revenue takes one scan,
    all in one job. The loyalty median takes the bounds and a second job.
    """
    queries = []
    if "bounds" in parts or "loyalty" in parts:
        queries.append(
            base.agg(
                F.min("previous_purchases").alias("previous_min"),
                F.max("previous_purchases").alias("previous_max"),
                F.min("purchase_freq_annual").alias("freq_min"),
                F.max("purchase_freq_annual").alias("freq_max"),
                F.min("est_annual_revenue").alias("revenue_min"),
                F.max("est_annual_revenue").alias("revenue_max"),
                F.count_if(F.col("purchase_freq_annual").isNull()).alias("unmapped_rows"),
                F.count(F.lit(1)).alias("row_count"),
            )
        )
    if "rating" in parts:
        queries.append(exact_percentiles(base, "review_rating", [0.5], "rating"))
    if "revenue" in parts:
        queries.append(exact_percentiles(base, "est_annual_revenue", [0.0, 0.25, 0.5, 0.75, 1.0], "edges"))
    # Each side of these joins is a single row.
    found = reduce(DataFrame.crossJoin, queries).first().asDict()
    [rating_median] = found.pop("rating", None) or [None]
    edges = found.pop("edges", None)
    if edges:
        found |= zip(["revenue_min", "revenue_q1", "revenue_q2", "revenue_q3", "revenue_max"], edges)
    stats = FeatureStatistics(rating_median=rating_median, **found)
    if "loyalty" not in parts:
        return stats
    index_a = loyalty_index_a(stats.previous_min, stats.previous_max, stats.freq_min, stats.freq_max, config)
    counts = base.groupBy(*INDEX_KEYS).agg(F.count(F.lit(1)).alias("n")).select(index_a.alias("index_a"), "n")
    counts = counts.where("index_a is not null").groupBy("index_a").agg(F.sum("n").alias("n"))
    median = counts.agg(F.percentile("index_a", F.lit(0.5), F.col("n")).alias("m")).first()["m"]
    return replace(stats, loyalty_a_median=median)
