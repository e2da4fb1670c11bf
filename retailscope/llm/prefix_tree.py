"""Prefix tree of conversations: which openings they share, and what sharing saves.

A conversation is a path of turns, each a record of 24 bytes: a digest of role
and text, then the text's length. Equal paths are one sequence with a number of
members. Sequences are dealt out by ranges of their order, so nearly all nodes of
the tree lie within one shard. There they are rows of a padded matrix of turns:
where a turn differs from the row above, or one before it does, a node starts,
and the figures of all nodes at all depths are sums over the rows between starts.

Each row only adds what the row above doesn't have yet. So the parts of a node
that lies across shards just add up; only these nodes are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.storage import stored

#: Bytes of one turn in a path.
TURN = 24
#: Bytes of paths that a task sorts, about.
SHARD_BYTES = 8 << 20
#: Cells of the largest matrix; a single conversation can have more turns.
CELLS = 1 << 20
#: Width of the first columns that paths are sorted by; ties go on to wider ones.
SORTED_TURNS = 8

_NODES = (
    "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends binary"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and path of each conversation; those only in ``conversations`` have no turns."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.char_length(role).cast("string"), role, text))
    record = F.concat(digest, F.lpad(F.hex(F.char_length(text).cast("long")), 16, "0"))
    records = turns.where("conv_id is not null").select(conv_id, F.struct("turn", role.alias("role"), record.alias("record")).alias("t"))
    if conversations is not None:
        records = records.unionByName(conversations.where("conv_id is not null").select(conv_id), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("t")), lambda t: t["record"])
    return records.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def _sequences(paths: DataFrame) -> DataFrame:
    """Each different path with its number of members, the smallest one, and a digest of all their ids.

    Ids are joined into texts by thousands, so the many members of a common
    path are sorted and joined in many tasks. Only the digest, which has to be
    taken in order, passes over these texts one after the other.
    """
    part = F.floor(F.col("conv_id") / 1000).alias("part")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = paths.groupBy("path", part).agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), ids.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, members, least, digest = None, 0, 0, hashlib.sha256()
        for batch in batches:
            found = []
            for path, n, conv_id, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if path != last:
                    if last is not None:
                        found.append((last, members, least, digest.digest()))
                    last, members, least, digest = path, 0, conv_id, hashlib.sha256()
                digest.update(f"{',' if members else ''}{ids}".encode())
                members += n
            yield _batch(found)
        if last is not None:
            yield _batch([(last, members, least, digest.digest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * 4
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["path", "n", "conv_id", "ends"])

    ordered = parts.repartition("path").sortWithinPartitions("path", "part").select("path", "n", "conv_id", "ids")
    return ordered.mapInArrow(digests, "path binary, n long, conv_id long, ends binary")


def padded_turns(paths: list[bytes], width: int, skip: int = 0) -> np.ndarray:
    """Turns ``skip`` to ``skip + width`` of each path as rows of (digest, digest, length), zeros behind its end."""
    cut = [path[skip * TURN : (skip + width) * TURN] for path in paths]
    turns = np.zeros((len(paths), width, 3), dtype=np.uint64)
    lengths = np.array([len(c) // TURN for c in cut], dtype=np.int64)
    turns[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(cut), dtype=">u8").reshape(-1, 3)
    return turns


def path_order(paths: list[bytes]) -> np.ndarray:
    """Places of different paths in ascending order, each path before its continuations."""
    order, tied, skip, width = np.arange(len(paths)), [np.arange(len(paths))], 0, SORTED_TURNS
    while tied:
        further = []
        for places in tied:
            rows = order[places]
            turns = padded_turns([paths[i] for i in rows], width, skip)[:, :, :2].reshape(len(rows), -1)
            ranks = np.lexsort(turns.T[::-1])
            order[places] = rows[ranks]
            starts = np.flatnonzero((turns[ranks[1:]] != turns[ranks[:-1]]).any(axis=1)) + 1
            further += [group for group in np.split(places, starts) if len(group) > 1]
        tied, skip, width = further, skip + width, 2 * width
    return order


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key of each node on a path, the root first."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for end in range(0, len(path) + 1, TURN):
        digest.update(path[max(0, end - TURN) : end])
        keys.append(digest.copy().digest())
    return keys


def tree_nodes(paths: list[bytes], n: np.ndarray, conv_id: np.ndarray, ends: list[bytes], above: bytes | None) -> pa.RecordBatch:
    """What a block of ordered sequences adds to its nodes, given the path ``above`` the block.

    Nodes on the first or last path may go on in other blocks, so they and
    their children carry keys.
    """
    lengths = np.array([len(path) // TURN for path in paths])
    width, rows = int(lengths.max()), len(paths)
    turns = padded_turns([(above or b"")[: width * TURN], *paths], width)
    depths = np.arange(width + 1)
    exists = depths <= lengths[:, None]

    new = np.zeros((rows, width + 1), dtype=bool)
    new[:, 1:] = np.logical_or.accumulate((turns[1:, :, :2] != turns[:-1, :, :2]).any(axis=2), axis=1)
    new[0] |= above is None
    new &= exists
    size = np.zeros((rows, width + 1), dtype=np.int64)
    size[:, 1:] = turns[1:, :, 2]
    saved = np.where(exists, n[:, None] * size, 0) - new * size
    # A path that goes on from the whole path above it takes away that one's leaf and adds its own.
    lengths_above = np.concatenate([[len(above) // TURN if above is not None else -1], lengths[:-1]])
    goes_on = lengths + 1 - new.sum(axis=1) == lengths_above + 1
    added = {
        "n_convs": exists * n[:, None],
        "n_children": np.column_stack([new[:, 1:], np.zeros(rows, dtype=bool)]).astype(np.int64),
        "n_leaves": exists.astype(np.int64) - (goes_on[:, None] & (depths <= lengths_above[:, None])),
        "saved_tokens": np.cumsum(saved[:, ::-1], axis=1)[:, ::-1],
    }

    # One depth after the other: each node is a run of rows, and starts anew at the top of the block.
    starts = new | (exists & (np.arange(rows) == 0)[:, None])
    at = np.flatnonzero(starts.T)
    node_of = (np.cumsum(starts.T) - 1).reshape(width + 1, rows)
    depth, row = np.divmod(at, rows)
    sums = {name: np.add.reduceat(values.T.ravel(), at) for name, values in added.items()}
    least = np.minimum.reduceat(np.where(exists, conv_id[:, None], np.iinfo(np.int64).max).T.ravel(), at)
    parent = node_of[np.maximum(depth - 1, 0), row]

    keys: list[bytes | None] = [None] * len(at)
    for edge in {0, rows - 1}:
        for d, key in enumerate(_prefix_keys(paths[edge])):
            keys[node_of[d, edge]] = key
    ended = [ends[r] if lengths[r] == d else None for d, r in zip(depth, row, strict=True)]
    columns = [
        pa.array(keys, pa.binary()),
        pa.array([keys[p] if d else None for p, d in zip(parent, depth, strict=True)], pa.binary()),
        pa.array(depth),
        pa.array(least),
        pa.array(least[parent], mask=depth == 0),
        *(pa.array(values) for values in sums.values()),
        pa.array(ended, pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["key", "parent_key", "depth", "conv_id", "parent_conv_id", *sums, "ends"])


def _blocks(widths: list[int]) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive rows that fit a matrix, or of one row that is wider."""
    start = widest = 0
    for i, width in enumerate(widths):
        widest = max(widest, width)
        if i > start and (i + 1 - start) * widest > CELLS:
            yield start, i
            start, widest = i, width
    yield start, len(widths)


def _shard_nodes(shard: pa.Table, before: pa.Table) -> pa.Table:
    """Nodes of one shard; ``before`` holds the last path of the shard before it, if there is one."""
    paths = shard.column("path").to_pylist()
    order = path_order(paths)
    n, conv_id = (shard.column(c).to_numpy()[order] for c in ("n", "conv_id"))
    paths, ends = [paths[i] for i in order], shard.column("ends").to_pylist()
    ends = [ends[i] for i in order]
    above = before.column("path")[0].as_py() if len(before) else None
    found = []
    for start, end in _blocks([len(path) // TURN + 1 for path in paths]):
        found.append(tree_nodes(paths[start:end], n[start:end], conv_id[start:end], ends[start:end], above))
        above = paths[end - 1]
    return pa.Table.from_batches(found)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node at depth d is a sequence of d turns that conversations start with,
    its members; the root has no turns and all conversations. Each row has the
    smallest member (conv_id) and that of the node above (parent_conv_id), depth,
    n_convs (members), n_children, n_leaves (nodes without children below or at
    it), saved_tokens (characters that a cache of openings saves in the node's
    subtree: each node's last text, for all members but one) and ends_sha256, a
    digest of the ids of the members that end there, in order.

    Turns are ordered by number, missing ones first, equal numbers by role and
    digest. A missing role or text is an empty one. ``conversations`` may name
    conversations without any turn. Rows without conv_id and other columns are
    ignored; without conversations there is no node. A task holds a whole
    conversation's path, which is 24 bytes a turn.
    """
    found = stored(_sequences(conversation_paths(turns, conversations)), "sequences")
    size = found.agg(F.coalesce(F.sum(F.octet_length("path") + TURN), F.lit(0))).first()[0]
    shards = found.repartitionByRange(size // SHARD_BYTES + 1, "path").withColumn("shard", F.spark_partition_id())
    shards = stored(shards, "shards")
    # One row for each shard, so one task can look at all of them.
    last = shards.groupBy("shard").agg(F.max("path").alias("path"))
    before = last.select("shard", F.lag("path").over(Window.orderBy("shard")).alias("path")).where("path is not null")
    nodes = shards.groupBy("shard").cogroup(before.groupBy("shard")).applyInArrow(_shard_nodes, _NODES)
    nodes = stored(nodes, "nodes")

    figures = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    edges = nodes.where("key is not null").groupBy("key", "parent_key", "depth")
    edges = edges.agg(F.min("conv_id").alias("conv_id"), *figures, F.max("ends").alias("ends"))
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("key is null and parent_key is not null").drop("key", "parent_conv_id")
    below = inner.unionByName(edges.drop("key")).join(parents, "parent_key", "left")
    tree = nodes.where("key is null and parent_key is null").unionByName(below, allowMissingColumns=True)
    nobody = F.sha2(F.lit(""), 256)
    return tree.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce(F.lower(F.hex("ends")), nobody).alias("ends_sha256"),
    )
