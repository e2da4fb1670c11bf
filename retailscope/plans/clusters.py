"""Customer groups that the data form by themselves, beside the hand-made segments.

Customers are first counted by their six traits, so k-means runs over the
different combinations, weighted by their customers.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.config import DEFAULT_CONFIG, SegmentationConfig
from retailscope.operators.enrich import base_features, scored_features
from retailscope.operators.statistics import compute_feature_statistics
from retailscope.sources.tables import write_table

log = logging.getLogger("retailscope")

TRAITS = ["previous_purchases", "purchase_freq_annual", "rating", "subscriber_flag", "discount_flag", "promo_flag"]
STARTS = 6


@dataclass
class CustomerClusters:
    customers: DataFrame
    means: DataFrame
    #: Customers for each pair of cluster and segment.
    overlap: DataFrame


def _scaled_traits(counts: DataFrame) -> list[Column]:
    """Each trait with mean 0 and variance 1 over its known values; 0 where it is missing or always the same."""
    known = [F.sum(F.when(F.col(t).isNotNull(), F.col("n"))) for t in TRAITS]
    means = counts.agg(*(F.try_divide(F.sum(F.col(t) * F.col("n")), k) for t, k in zip(TRAITS, known))).first()
    squares = [F.sum((F.col(t) - F.lit(m)) ** 2 * F.col("n")) for t, m in zip(TRAITS, means)]
    variances = counts.agg(*(F.try_divide(s, k) for s, k in zip(squares, known)), *(F.min(t) < F.max(t) for t in TRAITS)).first()
    scaled = []
    for trait, mean, variance, varies in zip(TRAITS, means, variances, variances[len(TRAITS) :]):
        scaled.append(F.coalesce((F.col(trait) - mean) / variance**0.5, F.lit(0.0)) if varies else F.lit(0.0))
    return scaled


def _squared_distance(point: Sequence[Column], mean: Sequence[float]) -> Column:
    return sum(((x - F.lit(float(m))) ** 2 for x, m in zip(point, mean)), F.lit(0.0))


def _nearest(point: Sequence[Column], means: Sequence[Sequence[float]]) -> Column:
    """Number of the nearest mean, from 1; the first of equally near ones. NULL without means."""
    if not len(means):
        return F.lit(None).cast("int")
    distances = [F.struct(_squared_distance(point, m).alias("d"), F.lit(i).alias("i")) for i, m in enumerate(means, start=1)]
    return F.array_min(F.array(*distances))["i"]


def clusters_job(customers: DataFrame, labels: DataFrame, out_dir: str, k: int = 4, config: SegmentationConfig = DEFAULT_CONFIG) -> CustomerClusters:
    """Put each customer in one of ``k`` clusters, and write the customers and the clusters' means.

    ``customers`` holds one record for each customer. The best of several starts
    of k-means is taken. With fewer different customers than ``k`` there are fewer
    clusters.
    """
    base = base_features(customers, labels, config).withColumn("rating", F.col("review_rating"))
    stats = compute_feature_statistics(base, config, ["loyalty"])
    scored = scored_features(base, stats, config).select("customer_id", *TRAITS, "segment")
    counts = write_table(scored.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")), os.path.join(out_dir, "traits"))
    point = _scaled_traits(counts)
    points = counts.select("n", *(x.cast("double").alias(t) for t, x in zip(TRAITS, point)))
    # With no more different points than clusters, each point is a cluster.
    centres = points.select(*TRAITS).distinct().limit(k + 1).collect()
    if len(centres) > k:
        vectors = VectorAssembler(inputCols=TRAITS, outputCol="features").transform(points)
        runs = [KMeans(k=k, weightCol="n", seed=seed, maxIter=200, tol=1e-9).fit(vectors) for seed in range(STARTS)]
        centres = min(runs, key=lambda run: run.summary.trainingCost).clusterCenters()

    members = points.withColumn("cluster", _nearest([F.col(t) for t in TRAITS], centres)).groupBy("cluster")
    means = members.agg(*((F.sum(F.col(t) * F.col("n")) / F.sum("n")).alias(t) for t in TRAITS))
    means = write_table(means, os.path.join(out_dir, "means"))
    distance = F.lit(None).cast("double")
    for mean in means.collect():
        distance = F.when(F.col("cluster") == mean["cluster"], _squared_distance(point, mean[1:])).otherwise(distance)
    placed = scored.withColumn("cluster", _nearest(point, centres)).withColumn("squared_distance", distance)
    placed = write_table(placed.select("customer_id", "cluster", "squared_distance", "segment"), os.path.join(out_dir, "customers"))
    overlap = placed.groupBy("cluster", "segment").count().orderBy("cluster", "segment")
    for row in overlap.collect():
        log.info("cluster %s, %s: %d customers", *row)
    return CustomerClusters(placed, means, overlap)
