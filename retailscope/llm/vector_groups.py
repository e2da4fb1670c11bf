"""Groups of near-duplicate embeddings.

Spherical k-means, fitted to a sample, gives each vector a home cell. A vector
is compared with those at home in its own cell, and visits each cell of a lower
number whose border is near enough for a link across it, so no link is lost.
Where cells are well apart there are few visits; vectors without any clusters
visit most cells. Hosts and guests of a cell are split into blocks, and pairs of
blocks are compared as products of matrices, so a crowded cell is the work of
many tasks. Equal vectors are compared once and counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.components import connected_components
from retailscope.llm.storage import stored

#: Vectors that the cells are fitted to, on average.
SAMPLE = 10_000
CELL_ROWS = 4_096
BLOCK_ROWS = 1_024


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def spherical_means(vectors: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Directions of ``cells`` centres, or of as many as there are vectors."""
    vectors = _directions(vectors)
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centres[filled] = _directions(sums[filled])
    return centres


def cells_to_search(vector: np.ndarray, centres: np.ndarray, threshold: float) -> list[int]:
    """The home cell of a vector, then the lower ones that may be home to a vector at a cosine of ``threshold``.

    The border of two cells is the plane between their centres. A vector on its
    other side is at least as far away, as an angle, as the plane is.
    """
    near = centres @ _directions(vector[None])[0]
    home = int(near.argmax())
    reach = np.sqrt(1 - threshold**2) if threshold > 0 else 1.0
    apart = np.linalg.norm(centres[:home] - centres[home], axis=1)
    return [home, *np.flatnonzero(near[home] - near[:home] <= reach * apart + 1e-9).tolist()]


def _block_links(threshold: float):
    """For a pair of blocks of one cell: each vector's links, and one to the smallest vector it is connected to."""

    def linked(table: pa.Table) -> pa.Table:
        ids, copies, blocks = (table[c].to_numpy() for c in ("vec_id", "copies", "block"))
        first, second = (table[c][0].as_py() for c in ("low", "high"))
        vectors = _directions(np.array(table["embedding"].to_pylist(), dtype=np.float64))
        a, b = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
        i, j = np.nonzero(vectors[a] @ vectors[b].T >= threshold)
        i, j = a[i], b[j]
        if first == second:
            once = ids[i] < ids[j]
            i, j = i[once], j[once]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        lowest = ids.copy()
        while True:
            before = lowest.copy()
            np.minimum.at(lowest, i, before[j])
            np.minimum.at(lowest, j, before[i])
            if (before == lowest).all():
                break
        found = links > 0
        return pa.table({"vec_id": ids[found], "links": links[found].astype(np.int64), "lowest": lowest[found]})

    return linked


def near_vectors(vectors: DataFrame, threshold: float = 0.93, cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept of each vector of ``vectors`` (vec_id, embedding, label).

    Vectors with equal labels are linked at a cosine of ``threshold`` or more.
    Without a label or an id, and with missing, infinite or only zero
    components, a vector has no links. One vector of each component is kept.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    usable = rows.where("label is not null and vec_id is not null").where(finite)
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("size", F.size("embedding")), "vectors")

    sizes = {r["size"]: r["n"] for r in distinct.groupBy("size").agg(F.count("*").alias("n")).collect()}
    chosen = F.pmod(F.xxhash64("embedding"), F.lit(1 << 20)) < min(1.0, SAMPLE / max(1, sum(sizes.values()))) * (1 << 20)
    sample: dict[int, list] = {}
    for row in distinct.where(chosen).select("size", "embedding").collect():
        sample.setdefault(row["size"], []).append(row["embedding"])
    centres = {s: spherical_means(np.array(v), 1 + sizes[s] // cell_rows) for s, v in sample.items()}

    def homes(batches):
        for batch in batches:
            found = []
            for vector in batch.column(0).to_pylist():
                own = centres.get(len(vector))
                found.append([0] if own is None else cells_to_search(np.array(vector), own, threshold))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=[*batch.schema.names, "cells"])

    placed = distinct.select("embedding", "vec_id", "copies", "label", "size")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    placed = placed.mapInArrow(homes, f"{kinds}, cells array<bigint>")
    placed = stored(placed.select("*", F.posexplode("cells").alias("place", "cell")).withColumn("guest", F.col("place") > 0).drop("cells", "place"), "cells")
    cell = ["label", "size", "cell"]
    parts = placed.groupBy(*cell).agg(F.count_if(~F.col("guest")).alias("hosts"), F.count_if("guest").alias("guests")).where("hosts > 0")
    blocks = {c: F.ceil(F.col(c) / block_rows).cast("int").alias(f"{c[:-1]}_blocks") for c in ("hosts", "guests")}
    placed = placed.join(parts.select(*cell, *blocks.values()), cell)
    # Blocks of hosts come first. They meet all blocks, those of guests only the hosts'.
    dealt = F.xxhash64("vec_id")
    block = F.when(F.col("guest"), F.col("host_blocks") + F.pmod(dealt, F.greatest("guest_blocks", F.lit(1)))).otherwise(F.pmod(dealt, F.col("host_blocks")))
    met = F.col("host_blocks") + F.when(F.col("guest"), 0).otherwise(F.col("guest_blocks"))
    placed = placed.withColumn("block", block.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    placed = placed.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = stored(placed.groupBy(*cell, "low", "high").applyInArrow(_block_links(threshold), "vec_id long, links long, lowest long"), "vector-links")

    groups = connected_components(links.select("vec_id", "lowest")).withColumnRenamed("node", "vec_id")
    counted = distinct.join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left").join(groups, "vec_id", "left")
    counted = counted.select(
        "label",
        "embedding",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    linked = usable.join(counted, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(F.col("label").isNull() | F.col("vec_id").isNull() | ~F.coalesce(F.expr(finite), F.lit(False)))
    all_rows = linked.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return all_rows.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
