"""The current version of every customer: the row with the greatest export time.

Written as ``max(struct(exported_at, ...))`` per customer id, so the result is
independent of arrival order, which makes the same reduction safe to re-apply
when merging batches of a stream.

Most customers have few records, so sorting them in every task before the
shuffle would only cost memory and disk: their records are shuffled as they are.
Customers with very many records are told apart by a count first. Each task
keeps one candidate of theirs, so they never load one task. The same count tells
in how many parts the other records are shuffled, so that a task can sort its
part in memory however large the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope import schema

#: Customers are counted in this many groups, so that the counts stay small for any number of them.
GROUPS = 1 << 16
#: Records that the customers of a group may have before they count as very many.
CROWDED = 1_000_000
#: Records in one part of the shuffle, about 290 MB in memory.
PART_RECORDS = 500_000
#: With more parts than this, Spark gathers and sorts rows before it writes them for the shuffle
#: (``spark.shuffle.sort.bypassMergeThreshold``). Parts grow up to fourfold before there are more.
PLAIN_PARTS = 200


def parts_for(n_records: int, part_records: int = PART_RECORDS) -> int:
    """Parts in which to shuffle ``n_records``."""
    return max(min(PLAIN_PARTS, -(-n_records // part_records)), -(-n_records // (4 * part_records)))


def split_crowded(
    records: DataFrame, key: str = "customer_id", crowded: int = CROWDED, part_records: int = PART_RECORDS
) -> tuple[DataFrame, DataFrame | None]:
    """Records of customers who have few of them, and of those who may have more than ``crowded``, if any.

    The former are shuffled by ``key``, into more parts than usual if they are very many.
    """
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS))
    counts = records.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n"))
    # There is at most one crowded group for every ``crowded`` records.
    found = counts.agg(F.sum("n").alias("n"), F.collect_list(F.when(F.col("n") > crowded, F.col("group"))).alias("crowded")).first()
    few = records.where(~group.isin(found["crowded"])) if found["crowded"] else records
    parts = parts_for(found["n"] or 0, part_records)
    usual = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = few.repartition(parts, key) if parts > usual else few.repartition(key)
    return few, records.where(group.isin(found["crowded"])) if found["crowded"] else None


def per_customer(
    records: DataFrame, *values: Column, key: str = "customer_id", crowded: int = CROWDED, part_records: int = PART_RECORDS
) -> DataFrame:
    """``records.groupBy(key).agg(*values)``, for values about as wide as the records themselves."""
    few, many = split_crowded(records, key, crowded, part_records)
    found = few.groupBy(key).agg(*values)
    return found if many is None else found.unionByName(many.groupBy(key).agg(*values))


def latest_per_customer(
    records: DataFrame, key: str = "customer_id", order: str = schema.EXPORTED_AT, crowded: int = CROWDED
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, all columns unchanged."""
    rest = [c for c in records.columns if c not in (key, order)]
    best = per_customer(records, F.max(F.struct(order, *rest)).alias("__best"), key=key, crowded=crowded)
    return best.select(*[F.col(key) if c == key else F.col(f"__best.{c}") for c in records.columns])
