"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A text's fingerprint takes the majority of each bit over the XXH64 hashes of
its word shingles. Two fingerprints that differ in at most ``radius`` bits
link their texts.

The bits are cut into blocks. Fingerprints within the radius agree on all
but ``radius`` blocks, so each choice of the other blocks is one way to
shard them, and every link lies within a shard of one of the ways. Each
shard holds a BK-tree, whose children are keyed by their Hamming distance to
the parent, and a search follows only the edges within the radius. Trees
travel to their tasks by shuffle, never through the driver. A shard with
more than ``tree_size`` fingerprints is split into trees of that size, and
each pair of its parts is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.unions import merge_groups
from accesslens.llm.words import lower_ascii_words
from accesslens.sources.materialize import materialize

BITS = 64
_HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint; 0 for a text without words."""
    words = lower_ascii_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    width = min(shingle, len(words))
    firsts, pasts = starts[:len(words) - width + 1].tolist(), (starts[width:] - 1).tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(firsts), _HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(firsts[i:i + _HASHES_AT_ONCE],
                                                                    pasts[i:i + _HASHES_AT_ONCE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(firsts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The SimHash fingerprint of a text column as a long."""
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")
    return of_texts(text)


class BKForest:
    """One BK-tree per shard, all built and searched together, level by level."""

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.shards, roots = np.unique(shard, return_index=True)
        self.roots = roots
        edges, children = [], []
        rest = np.setdiff1d(np.arange(len(prints)), roots)
        at = roots[np.searchsorted(self.shards, shard[rest])]
        while len(rest):
            edge = at * (BITS + 1) + np.bitwise_count(prints[rest] ^ prints[at])
            taken, first, inverse = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(rest[first])
            at = rest[first][inverse]
            deeper = at != rest
            rest, at = rest[deeper], at[deeper]
        edge = np.concatenate(edges) if edges else np.empty(0, np.int64)
        order = np.argsort(edge)
        self.edges = edge[order]
        self.children = np.concatenate(children)[order] if children else np.empty(0, np.int64)

    def within(self, shard: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, tree member) pairs of one shard at most ``radius`` bits apart."""
        place = np.searchsorted(self.shards, shard)
        query = np.flatnonzero((place < len(self.shards))
                               & (self.shards[np.minimum(place, len(self.shards) - 1)] == shard))
        at = self.roots[place[query]]
        while len(query):
            far = np.bitwise_count(prints[query] ^ self.prints[at]).astype(np.int64)
            near = far <= radius
            yield query[near], at[near]
            low = np.searchsorted(self.edges, at * (BITS + 1) + np.maximum(far - radius, 0))
            high = np.searchsorted(self.edges, at * (BITS + 1) + np.minimum(far + radius, BITS), "right")
            width = high - low
            follow = np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())
            query, at = np.repeat(query, width), self.children[follow]


def shard_links(radius: int, queries_at_once: int = 4096):
    """Per group of shards: a link from each fingerprint's id to the smallest id it is connected with there."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        ids, first = np.unique(rows["id"].to_numpy(), return_inverse=True)
        prints, shard = rows["print"].to_numpy().view(np.uint64), pd.factorize(rows["unit"])[0].astype(np.int64)
        planted = np.flatnonzero(rows["planted"].to_numpy())
        asking = np.flatnonzero(rows["asking"].to_numpy())
        forest = BKForest(shard[planted], prints[planted])
        group = np.arange(len(ids))
        for i in range(0, len(asking), queries_at_once):
            some = asking[i:i + queries_at_once]
            for query, member in forest.within(shard[some], prints[some], radius):
                group = merge_groups(group, first[some[query]], first[planted[member]])
        linked = group != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[group[linked]]})
    return links


def _blocks_for(fingerprints: int, radius: int, tree_size: int) -> int:
    """Fewest blocks of bits for which an even shard fits one tree."""
    blocks = radius + 1
    while fingerprints > tree_size * 2 ** (BITS * (blocks - radius) // blocks) and blocks < 2 * radius + 2:
        blocks += 1
    return blocks


def near_fingerprints(prints: DataFrame, *, radius: int = 4, tree_size: int = 2000,
                      rows_per_task: int = 100_000) -> DataFrame:
    """(id, component) for distinct fingerprints ``prints(id long, print long)`` that have a link."""
    n = prints.count()
    blocks = _blocks_for(n, radius, tree_size)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [F.shiftrightunsigned("print", edges[i]).bitwiseAND((1 << (edges[i + 1] - edges[i])) - 1)
             for i in range(blocks)]
    ways = [F.xxhash64(F.lit(way), *[block[i] for i in kept])
            for way, kept in enumerate(combinations(range(blocks), blocks - radius))]
    sharded = prints.select("id", "print", F.explode(F.array(*ways)).alias("shard"))
    large = (sharded.groupBy("shard").count().where(F.col("count") > tree_size)
             .select("shard", F.ceil(F.col("count") / tree_size).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64(F.lit(1), "id"), parts).cast("int")
    placed = (sharded.join(large, "shard", "left").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("id", "print",
                      F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
                      (F.col("own") <= F.col("other")).alias("planted"),
                      (F.col("own") >= F.col("other")).alias("asking")))
    tasks = max(16, n * len(ways) // rows_per_task)
    links = (placed.groupBy(F.pmod("unit", F.lit(tasks)).alias("task"))
             .applyInPandas(shard_links(radius), "a long, b long"))
    return connected_components(links).toDF("id", "component")


def simhash_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                   radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document with an id.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``radius`` bits apart. Null, empty and blank texts
    have fingerprint 0 and link like any other. A repeated row gives a
    repeated result, rows without an id give none, and other columns are not
    read.
    """
    marked = materialize(docs.where(F.col(doc_id).isNotNull())
                         .select(F.col(doc_id).cast("long").alias("doc_id"),
                                 fingerprint(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    first = materialize(marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("id")), "prints")
    component = near_fingerprints(first, radius=radius)
    of_print = (first.join(component, "id", "left")
                .select(F.col("print").alias("fingerprint"), F.coalesce("component", "id").alias("component_id")))
    return marked.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One document of each group, the one with the smallest id, with its own columns.

    Of rows that repeat both id and text one stays. Rows that share an id but
    not the text go only if none of them stands for its group. Rows without
    an id stay.
    """
    groups = simhash_groups(docs, doc_id=doc_id, text=text, **settings)
    marks = materialize(groups.groupBy(F.col("doc_id").alias("of"))
                        .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first"), F.count(F.lit(1)).alias("n"))
                        .where(~F.col("first") | (F.col("n") > 1)), "groups")
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"))
    same = F.col("id") == F.col("of")
    repeated = (rows.join(marks.where("first"), same, "left_semi")
                .withColumn("text", F.col("doc")[text]).dropDuplicates(["id", "text"]).drop("text"))
    return rows.join(marks, same, "left_anti").union(repeated).select("doc.*")
