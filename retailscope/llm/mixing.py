"""Mixing of corpus sources to target weights.

Documents belong to a tree of domains, languages and sources. A budget of
tokens flows from the root to the leaves by weight. What a subtree can't use,
as it has too few tokens even when repeated, goes to its siblings first and only
then to the siblings of its parent. Each leaf's budget is met with whole epochs
of its documents and the beginning of one more, in an order seeded per epoch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.storage import stored

LEVELS = ("domain", "language", "origin")
UNKNOWN = "unknown"
_SLICES = 12  # bits of the order's hash by which tokens are summed first


@dataclass(frozen=True)
class Mix:
    """Weights among siblings by name, 1 for any other, and the size of the mixed corpus."""

    domain_of: dict[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    weights: dict[str, float] = field(default_factory=dict)
    share: float = 0.8  # of all tokens there are
    epochs: float = 4.0
    seed: int = 17


def _looked_up(column: Column, values: dict, other) -> Column:
    found = F.lit(other)
    for key, value in values.items():
        found = F.when(column == key, F.lit(value)).otherwise(found)
    return found


def _leaf(docs: DataFrame, mix: Mix) -> list[Column]:
    return [
        _looked_up(F.col("source"), mix.domain_of, mix.other_domain).alias("domain"),
        F.coalesce("lang", F.lit(UNKNOWN)).alias("language"),
        F.coalesce("source", F.lit(UNKNOWN)).alias("origin"),
    ]


def _filled(nodes: DataFrame, parents: list[str], name: str, mix: Mix) -> DataFrame:
    """Share each parent's ``budget`` among its nodes by weight, up to their ``most``."""
    nodes = nodes.withColumn("weight", _looked_up(F.col(name), mix.weights, 1.0).cast("double")).where("weight > 0")
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    rising = siblings.orderBy(F.col("most") / F.col("weight"), name)
    used = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("full", F.col("most") * left <= F.col("weight") * (F.col("budget") - used))
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(siblings)
    weights = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    own = F.when(F.col("full"), F.col("most")).otherwise(F.greatest(rest, F.lit(0.0)) * F.col("weight") / weights)
    return nodes.withColumn("budget", own).drop("weight", "full")


def leaf_budgets(leaves: DataFrame, mix: Mix) -> DataFrame:
    """Adds ``budget`` in tokens to one row a leaf with its ``tokens``."""
    most = F.sum("tokens") * F.lit(mix.epochs)
    total = leaves.agg((F.sum("tokens") * mix.share).alias("budget"))
    parents: list[str] = []
    budgets = leaves.groupBy("domain").agg(most.alias("most")).crossJoin(F.broadcast(total))  # one row
    for depth, name in enumerate(LEVELS):
        if parents:
            nodes = leaves.groupBy(*LEVELS[: depth + 1]).agg(most.alias("most"))
            budgets = nodes.join(budgets.select(*parents, "budget"), parents)
        budgets = _filled(budgets, parents, name, mix)
        parents = [*parents, name]
    return leaves.join(budgets.select(*LEVELS, "budget"), list(LEVELS))


def _place(seed: int, whole: str = "whole") -> Column:
    """Place of a document in the order of its leaf's last epoch, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), whole, "doc_id"), 1)


def _plan(sized: DataFrame, mix: Mix) -> DataFrame:
    """For each leaf its whole epochs, and the last place of the begun one that is taken."""
    leaves = stored(sized.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "leaves")
    budgets = leaf_budgets(leaves, mix).withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
    budgets = stored(budgets.withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")), "budgets")

    placed = sized.join(budgets.select(*LEVELS, "whole", "rest"), list(LEVELS)).withColumn("place", _place(mix.seed))
    placed = placed.withColumn("slice", F.shiftright("place", 63 - _SLICES))
    slices = placed.groupBy(*LEVELS, "slice", "rest").agg(F.sum("tokens").alias("tokens"))
    rising = Window.partitionBy(*LEVELS).orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = slices.withColumn("end", F.sum("tokens").over(rising)).where("end > rest")
    cut = slices.groupBy(*LEVELS).agg(F.min(F.struct("slice", (F.col("end") - F.col("tokens")).alias("before"))).alias("cut"))
    cut = cut.select(*LEVELS, "cut.*")

    inside = placed.join(cut, [*LEVELS, "slice"])
    so_far = F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place"))
    last = inside.withColumn("so_far", so_far).where("so_far <= rest").groupBy(*LEVELS).agg(F.max("place").alias("last"))
    start = F.shiftleft(F.col("slice").cast("long"), 63 - _SLICES) - 1
    plan = budgets.join(cut, list(LEVELS), "left").join(last, list(LEVELS), "left")
    return plan.select(*LEVELS, "budget", "whole", F.coalesce("last", start, F.lit(-1)).alias("last"))


def mix_sources(docs: DataFrame, mix: Mix) -> DataFrame:
    """The chosen documents, once for each ``epoch`` that has them, with their place in the tree.

    Tokens are counted as words. Documents without any, or without text, take up
    no budget and are chosen never, and neither are those below a weight of 0. A missing lang or source is a leaf of its
    own. Repeated rows have the same place in the order, so they are chosen or
    left together. Columns of ``docs`` named domain, language, origin, tokens or
    epoch are replaced.
    """
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    leaf = _leaf(docs, mix)
    plan = stored(_plan(stored(docs.select("doc_id", tokens.alias("tokens"), *leaf), "sizes"), mix), "plan")
    rows = docs.drop(*LEVELS, "tokens", "epoch").select("*", *leaf, tokens.alias("tokens")).where("tokens > 0")
    rows = rows.join(plan.select(*LEVELS, F.struct("whole", "last").alias("_plan")), list(LEVELS))
    times = F.col("_plan.whole") + F.when(_place(mix.seed, "_plan.whole") <= F.col("_plan.last"), 1).otherwise(0)
    epochs = F.when(times > 0, F.sequence(F.lit(0), (times - 1).cast("int"))).otherwise(F.array().cast("array<int>"))
    return rows.withColumn("epoch", F.explode(epochs)).drop("_plan")
