"""The prefix trie of conversations, built by truncation peeling.

A node of depth d stands for one sequence of d first turns and for all
conversations that start with it. Conversations of equal turns are merged
first. The rest are sorted by their turns, so each partition holds a range of
the trie, and peeled from the deepest level up: the nodes of a level are the
ones left from the level below, without their last turn, and the conversations
that end here. Regrouping them finds the nodes and sums them up at once.

Only nodes on the way to a partition's first or last conversation can go on in
another partition. They stay open, and a second peel over these few merges
them: at most two paths a partition, however many conversations there are. So
no step depends on how many conversations share a turn, and the number of
shuffles does not depend on their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG
from accesslens.operators.joins import bounded_broadcast
from accesslens.sources.materialize import materialize

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = ("depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, size long, "
          "ends array<long>, node binary, parent binary, parent_conv_id long")
_LARGEST = np.iinfo(np.int64).max
#: Leading characters by which different turns of one number are ordered before their digests decide.
_ORDERED_BY = 64


def _digest(role: Column, text: Column) -> Column:
    # The length keeps apart where the role ends and the text begins.
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))


def distinct_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(path, sizes, ends): turn digests, UTF-8 bytes of the texts, and the ids of all conversations that have them.

    Texts stay where they are; a digest and a size travel for each turn. One
    conversation's digests and one sequence's ids are held together.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(_ORDERED_BY)).alias("begin"),
                    _digest(role, text).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL")
        rows = rows.unionByName(ids, allowMissingColumns=True)
    # Nulls, which stand for conversations without turns, are not collected.
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    paths = ordered.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes"))
    return paths.groupBy("path", "sizes").agg(F.array_sort(F.collect_list("conv_id")).alias("ends"))


def _shared(path: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many first turns each sequence shares with the one before it."""
    size = np.diff(starts)
    row = np.repeat(np.arange(len(size)), size)
    depth = np.arange(len(path)) - starts[row]
    before = starts[row - 1] + depth
    same = (row > 0) & (depth < size[row - 1])
    same[same] = (path[before[same]] == path[same]).all(1)
    shared = size.copy()
    np.minimum.at(shared, row[~same], depth[~same])
    return shared


def _names(path: np.ndarray) -> list[bytes]:
    """Digests of all prefixes of a sequence of turns, the empty one first."""
    names = [b""]
    for turn in path:
        names.append(md5(names[-1] + turn.tobytes()).digest())
    return names


def _peel(path: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ends: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted distinct sequences, level by level from the deepest.

    Sequence i has the turns ``path[starts[i]:starts[i + 1]]`` and the conversations ``ends[i]``. Nodes on the way to
    the first or last sequence are open: they have a name, and sums over their finished children alone.
    """
    length, last = np.diff(starts), len(starts) - 2
    shared = _shared(path, starts)
    borders = (0, _names(path[:starts[1]])), (-1, _names(path[starts[last]:]))
    counts = ends.value_lengths().to_numpy().astype(np.int64)
    smallest = ends.flatten().to_numpy()[np.cumsum(counts) - counts]
    by_length = np.argsort(length, kind="stable")
    row, least, sums, level = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((4, 0), np.int64), {}
    for depth in range(int(length.max()), -1, -1):
        ended = by_length[slice(*np.searchsorted(length, (depth, depth + 1), sorter=by_length))]
        own = np.zeros((4, len(ended)), np.int64)
        own[0] = counts[ended]
        rows = np.concatenate([row, ended])
        order = np.argsort(rows, kind="stable")
        new = np.append(True, shared[rows[order][1:]] < depth)
        begins, node = np.flatnonzero(new), np.empty(len(rows), np.int64)
        node[order] = np.cumsum(new) - 1
        sums = np.add.reduceat(np.concatenate([sums, own], 1)[:, order], begins, axis=1)
        least = np.minimum.reduceat(np.concatenate([least, smallest[ended]])[order], begins)
        names = np.full(len(begins), None)
        for side, border in reversed(borders):
            if len(border) > depth:
                names[side] = border[depth]
        if level:
            above = node[:len(row)]
            closed = np.array([x is None for x in names])[above]
            yield _batch(level, names[above], pa.array(least[above], mask=~closed))
        finished = np.array([x is None for x in names])
        size = sizes[starts[rows[order][begins]] + depth - 1] if depth else np.zeros(1, np.int64)
        sums[2, finished] = np.maximum(sums[2, finished], 1)
        sums[3, finished] += (sums[0, finished] - 1) * size[finished]
        held = np.full(len(begins), -1)
        held[node[len(row):]] = ended
        level = {"depth": np.full(len(begins), depth), "conv_id": least, **dict(zip(_SUMS, sums)), "size": size,
                 "ends": ends.take(pa.array(held, mask=held < 0)), "node": pa.array(names, pa.binary())}
        # Stripped of its last turn, a finished node counts as one child; an open one counts in the second peel.
        row = rows[order][begins]
        least = np.where(finished, least, _LARGEST)
        sums = np.stack([sums[0], np.ones_like(least), sums[2], sums[3]]) * finished
    yield _batch(level, np.array([None]), pa.array([None], pa.int64()))


def _batch(level: dict, parents: np.ndarray, parent_conv_id: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(level | {"parent": pa.array(parents, pa.binary()), "parent_conv_id": parent_conv_id})


def _peel_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
    if not table:
        return
    paths, sizes, ends = (table[c].chunk(0) for c in ("path", "sizes", "ends"))
    starts = np.append(0, np.cumsum(paths.value_lengths().to_numpy())).astype(np.int64)
    turns = np.frombuffer(b"".join(paths.flatten().to_pylist()), np.uint64).reshape(-1, 2)
    yield from _peel(turns, starts, sizes.flatten().to_numpy(), ends)


def _peel_open(nodes: pd.DataFrame) -> pd.DataFrame:
    """Finish the open nodes of all partitions, merged by name, from the deepest up."""
    rows = nodes.sort_values("depth", ascending=False).to_dict("records")
    named = {r["node"]: r for r in rows}
    for r in rows:
        r["n_leaves"] = max(r["n_leaves"], 1)
        r["saved_tokens"] += (r["n_convs"] - 1) * r["size"]
        if above := named.get(r["parent"]):
            above["n_children"] += 1
            above["conv_id"] = min(above["conv_id"], r["conv_id"])
            for c in ("n_convs", "n_leaves", "saved_tokens"):
                above[c] += r[c]
    for r in rows:
        r["parent_conv_id"] = named[r["parent"]]["conv_id"] if r["parent"] is not None else None
    return pd.DataFrame(rows, columns=nodes.columns).astype({"parent_conv_id": "Int64"})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text).

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends). ``conv_id`` is the node's smallest conversation,
    ``n_leaves`` counts the childless nodes in its subtree and ``ends`` lists
    the conversations that end here, ascending. ``saved_tokens`` sums over the
    subtree what storing a node's last text once saves, in UTF-8 bytes.

    Turns are ordered by number, null first, then by role and text; repeated
    rows are repeated turns. Null role and text are empty. Rows without a
    conv_id are left out. ``conversations`` may name more conversations
    (conv_id); those without turns end at the root. No rows give no nodes.
    """
    found = materialize(distinct_conversations(turns, conversations), "sequences")
    nodes = materialize(found.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_peel_partition, _NODES), "nodes")
    named = (nodes.where("node IS NOT NULL").groupBy("node", "depth", "parent", "size")
             .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS], F.max("ends").alias("ends"))
             .withColumn("parent_conv_id", F.lit(None).cast("long")))
    border = materialize(named.groupBy().applyInPandas(_peel_open, named.schema), "open_nodes")
    parents = bounded_broadcast(border.select(F.col("node").alias("parent"), F.col("conv_id").alias("open_parent")),
                                DEFAULT_CONFIG.max_broadcast_rows, same_rows_as=border)
    inner = (nodes.where("node IS NULL").join(parents, "parent", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "open_parent")))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, F.coalesce("ends", F.array().cast("array<long>")).alias("ends")]
    return inner.select(*columns).unionByName(border.select(*columns))
