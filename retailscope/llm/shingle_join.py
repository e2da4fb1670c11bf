"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Each set of shingles is ordered by hash, one order for all documents, and its
beginning is a path in a prefix tree over all sets. The tree is a table of
nodes: two consecutive shingles of a path, with the documents that pass there.
Documents that share a node are compared unless their positions in it and the
lengths that remain rule out the wanted similarity.

Equal sets are one member of the tree. Shingles that no other member of a
shared node has can't be part of any overlap, so a count of them bounds each
member's similarity to all others. In a large group of copies, each altered in
places of its own, that leaves those close enough to the original, which is the
member whose beginning is the most common.

Comparison goes in two steps, so that such groups need few comparisons. First
each member is compared with its nodes' centres, the most common member of each.
Where that leaves a node's members unconnected, they are told apart by their
differences from the centre, the shingles that only one of the two has: if A is
similar to B, but B isn't to the centre, B shares more than about half of A's
differences. So members meet again only in the rarest of their differences, and
only if these are found in different components.
Every link is confirmed on the whole texts.

Similar documents share a node almost surely: with a similarity of 0.8, a pair
whose union has more shingles than a path is missed with a probability of
about 1e-9, and a smaller pair never.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.components import connected_components
from retailscope.llm.storage import stored
from retailscope.llm.words import chunks, window_hashes, word_hashes

PATH = 32
#: A member with a smaller share of its shingles in a centre is far from it.
FAR = 0.2
#: Percentage of shared shingles from which on one centre can stand for another.
RELATED = 30


def shingle_sets(texts: list[bytes | None], words_each: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A to Z in lower case."""
    for first, end, data, offsets in chunks(texts):
        words, places = word_hashes(data.lower())
        bounds = np.searchsorted(places, offsets)
        shingles = window_hashes(words, words_each)
        for start, stop in zip(bounds[: end - first], bounds[1:], strict=True):
            if stop - start >= words_each:
                yield np.unique(shingles[start : stop - words_each + 1])
            else:
                yield window_hashes(words[start:stop], int(stop - start))[: stop - start]


def _paths(docs: DataFrame, words_each: int) -> DataFrame:
    """Size, identity and first shingles of each document's set."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            sizes, sets, starts = [], [], []
            for found in shingle_sets(batch.column(1).to_pylist(), words_each):
                sizes.append(len(found))
                sets.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                starts.append(found[:PATH].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(starts, pa.list_(pa.int64()))],
                names=["doc_id", "size", "set", "path"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(paths, "doc_id long, size long, set binary, path array<long>")


def _possible(percent: int) -> Column:
    """Whether members a and b, which meet at places ``at`` of their paths, can be similar enough."""
    size_a, size_b, at_a, at_b = (F.col(f"{x}.{c}") for c in ("size", "at") for x in "ab")
    most = F.least(at_a, at_b) + F.least(size_a - at_a, size_b - at_b)
    return (100 + percent) * F.least(most, "a.common", "b.common") >= percent * (size_a + size_b)


def _common(texts: DataFrame, words_each: int) -> DataFrame:
    """How many of each document's shingles other documents among ``texts`` have as well."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, found in zip(batch.column(0), shingle_sets(batch.column(1).to_pylist(), words_each), strict=True):
                ids = pa.array(np.full(len(found), doc_id.as_py()), pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(found.view(np.int64))], names=["doc_id", "shingle"])

    owners = texts.mapInArrow(shingles, "doc_id long, shingle long").groupBy("shingle")
    owners = owners.agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("other"))
    return owners.where("doc_id = other").groupBy("doc_id").agg(F.count("*").alias("own"))


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    first, second = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    found = pairs.join(first, "a").join(second, "b")
    return found.select("a", "b", "size_a", "size_b", "text_a", "text_b", *(c for c in pairs.columns if c == "component"))


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, as pairs of texts take much memory once they are unpacked."""
    for batch in batches:
        yield from (batch.slice(start, 256) for start in range(0, len(batch), 256))


def _both_sets(batch: pa.RecordBatch, words_each: int) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    """The shingles of a and b for each pair; None if they aren't those meant, as a doc_id has several texts."""
    b, size_a, size_b = (batch.column(i).to_pylist() for i in (1, 2, 3))
    last, other = None, np.array([], dtype=np.uint64)
    for i, own in enumerate(shingle_sets(batch.column(4).to_pylist(), words_each)):
        if b[i] != last or len(other) != size_b[i]:
            last, other = b[i], next(shingle_sets([batch.column(5)[i].as_py()], words_each))
        yield (own, other) if len(own) == size_a[i] and len(other) == size_b[i] else None


def _similar(pairs: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Those of the pairs a, b whose whole texts are similar enough."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            keep = []
            for sets in _both_sets(batch, words_each):
                shared = len(np.intersect1d(*sets, assume_unique=True)) if sets else 0
                keep.append(sets is not None and 100 * shared >= percent * (len(sets[0]) + len(sets[1]) - shared))
            mask = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(mask) for i in (0, 1)], names=["a", "b"])

    return _with_texts(pairs, texts).mapInArrow(confirmed, "a long, b long")


def _with_references(meetings: DataFrame, texts: DataFrame, words_each: int) -> DataFrame:
    """The meetings with another centre in place of each that is itself like a more common one.

    Members of a large group then all meet the same centre, not also altered
    copies of it, from which all would have the same differences.
    """
    centres = meetings.select(F.col("b.doc_id").alias("centre")).distinct()
    between = meetings.where("b.company > a.company").join(centres, F.col("a.doc_id") == F.col("centre"), "left_semi")
    related = _similar(_pairs(between), texts, words_each, RELATED).withColumnRenamed("b", "doc_id")
    common = meetings.select("b.*").distinct().select("doc_id", F.struct("company", "doc_id").alias("rank"), F.struct("*").alias("other"))
    best = related.join(common, "doc_id").groupBy(F.col("a").alias("centre")).agg(F.max_by("other", "rank").alias("other"))
    found = meetings.join(best, F.col("b.doc_id") == F.col("centre"), "left").withColumn("b", F.coalesce("other", "b"))
    return found.where("a.doc_id != b.doc_id")


def _differences(pairs: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Each shingle that only one of member a and centre b has.

    ``alike`` tells whether the two are similar enough. ``fewest`` is how many of
    these differences a shares at least with any similar member that isn't alike.
    It follows from the triangle inequality: sets of sizes m and n are similar if
    they differ in no more than (100 - percent) / (100 + percent) * (m + n) shingles.
    ``own`` marks shingles that a has and b lacks; any similar member has
    ``least_own`` of them at least, as it has ``percent`` percent of a's shingles.

    Members that share little with the centre are told apart by all their
    shingles instead (``far``). Those at the limit have rows of both kinds, as a
    similar member may be on its other side.
    """

    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            for i, sets in enumerate(_both_sets(batch, words_each)):
                if sets is None:
                    continue
                found, (m, n) = np.setxor1d(*sets, assume_unique=True), map(len, sets)
                own = np.isin(found, sets[0], assume_unique=True)
                shared, spare = m - int(own.sum()), (100 - percent) * m // 100
                alike = (100 + percent) * len(found) <= (100 - percent) * (m + n)
                fewest = ((100 + percent) * len(found) + (100 - percent) * (n - m)) // (2 * (100 + percent)) + 1
                least_own = m - shared - spare
                if shared >= FAR * m:
                    yield rows(batch, i, False, alike, max(fewest, least_own), least_own, found, own)
                if shared < (FAR * 100 / percent + (100 - percent) / 100) * m:
                    yield rows(batch, i, True, False, m - spare, m - spare, sets[0], np.ones(m, dtype=bool))

    def rows(batch: pa.RecordBatch, i: int, *values) -> pa.RecordBatch:
        *same, found, own = values
        same = [pa.repeat(x, len(found)) for x in (batch.column(1)[i], batch.column(0)[i], batch.column(6)[i], *map(pa.scalar, same))]
        names = ["centre", "doc_id", "component", "far", "alike", "fewest", "least_own", "shingle", "own"]
        return pa.RecordBatch.from_arrays([*same, pa.array(found.view(np.int64)), pa.array(own)], names=names)

    columns = "centre long, doc_id long, component long, far boolean, alike boolean, fewest long, least_own long, shingle long, own boolean"
    return _with_texts(pairs, texts).mapInArrow(differing, columns)


def _sharing_differences(differences: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of members that may share as many differences from a centre as similar ones do.

    Only members of different components matter, so a difference counts for a
    member if one of another component has it. With each member's differences in
    one order, rare ones first, similar members share one before either has fewer
    left than it must share. ``members`` holds each one's doc_id, size and count
    of common shingles.
    """
    place = ["centre", "far", "shingle"]
    unlike = F.when(~F.col("alike"), F.col("component"))
    holders = differences.groupBy(*place).agg(
        F.count("*").alias("n"),
        *(f("component").alias(c) for f, c in ((F.min, "low"), (F.max, "high"))),
        *(f(unlike).alias(c) for f, c in ((F.min, "low_unlike"), (F.max, "high_unlike"))),
    )
    rows = differences.join(holders.where("low < high and low_unlike is not null"), place)
    # One of two similar members isn't alike. For an alike member that is the other one.
    rows = rows.where("not alike or low_unlike != component or high_unlike != component")
    member = Window.partitionBy("centre", "far", "doc_id")
    possible = F.count_if("own").over(member) >= F.col("least_own")
    rank = F.row_number().over(member.orderBy("n", "shingle"))
    rows = rows.withColumn("possible", possible).where("possible")
    rows = rows.withColumn("early", rank <= F.count("*").over(member) - F.col("fewest") + 1).where("early or not alike")
    rows = stored(rows.select(*place, "doc_id", "component", "alike", "early").join(members, "doc_id"), "rare-differences")
    # b isn't alike. It meets alike members in any place, and others only where both are early.
    a, b = (rows.select(*place, "alike", "early", F.struct(*rows.columns).alias(x)) for x in "ab")
    meets = F.explode(F.when(F.col("early"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True))))
    b = b.where("not alike").select(*place, meets.alias("alike"), "b")
    pairs = a.where("early").drop("early").join(b, [*place, "alike"])
    pairs = pairs.where("a.component != b.component and (alike or a.doc_id < b.doc_id)")
    size_a, size_b = F.col("a.size"), F.col("b.size")
    most = F.least("a.common", "b.common", size_a, size_b)
    return _pairs(pairs.where((100 + percent) * most >= percent * (size_a + size_b)))


def _pairs(meetings: DataFrame) -> DataFrame:
    ids = [F.col(f"{x}.doc_id").alias(x) for x in "ab"]
    return meetings.select(*ids, *(F.col(f"{x}.size").alias(f"size_{x}") for x in "ab")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, words_each: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Documents are linked if their sets share at least ``percent`` percent of
    their union; component_id is the smallest doc_id reachable by links. A text
    of fewer than ``words_each`` words is one shingle. Documents without words
    or without an id have no links. Other columns of ``docs`` are ignored.
    """
    paths = stored(_paths(docs, words_each), "paths")
    linked = paths.where("size > 0 and doc_id is not null")
    members = stored(linked.groupBy("set").agg(F.min(F.struct("doc_id", "size", "path")).alias("m")), "members")
    nodes = members.select(
        F.posexplode(F.expr("transform(slice(m.path, 2, size(m.path)), (x, i) -> xxhash64(x, m.path[i]))")).alias("at", "node"),
        F.col("m.doc_id").alias("doc_id"),
        F.col("m.size").alias("size"),
    )
    several = nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    company = F.sum("n").over(Window.partitionBy("doc_id"))
    shared = stored(nodes.join(several, "node").withColumn("company", company).drop("n"), "nodes")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    texts = stored(texts.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")

    common = F.col("size") - F.coalesce("own", F.lit(0))
    shared = shared.join(_common(texts, words_each), "doc_id", "left").withColumn("common", common)
    shared = shared.where(100 * F.col("common") >= percent * F.col("size"))
    shared = stored(shared.select("node", F.struct("doc_id", "size", "at", "common", "company").alias("a")), "common-nodes")
    centre = F.max_by("a", F.struct("a.company", F.col("a.common") / F.col("a.size"), -F.col("a.doc_id"))).alias("b")
    meetings = shared.join(shared.groupBy("node").agg(centre), "node").where(F.col("a.doc_id") != F.col("b.doc_id"))
    groups = connected_components(_similar(_pairs(meetings.where(_possible(percent))), texts, words_each, percent))

    own_group = groups.select(F.col("node").alias("doc_id"), "component")
    grouped = shared.select("node", F.col("a.doc_id").alias("doc_id")).join(own_group, "doc_id", "left")
    grouped = grouped.groupBy("node").agg(*(f(F.coalesce("component", "doc_id")).alias(n) for f, n in ((F.min, "low"), (F.max, "high"))))
    unconnected = meetings.join(grouped.where("low < high"), "node", "left_semi")
    unconnected = _pairs(_with_references(unconnected, texts, words_each))
    components = F.coalesce("component", "a").alias("component")
    unconnected = unconnected.join(own_group.withColumnRenamed("doc_id", "a"), "a", "left").select(*unconnected.columns, components)
    known = meetings.select("a.doc_id", "a.size", "a.common").distinct()
    differences = stored(_differences(unconnected, texts, words_each, percent), "differences")
    alike = differences.where("alike").select("doc_id", "centre").distinct()
    second = stored(_sharing_differences(differences, known, percent), "pairs")
    groups = connected_components(groups.union(alike).union(_similar(second, texts, words_each, percent)))

    smallest = members.select("set", F.col("m.doc_id").alias("node")).join(groups, "node", "left")
    smallest = smallest.select("set", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return paths.join(smallest, "set", "left").select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))
