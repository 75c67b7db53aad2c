"""Connected components of a graph given as a table of links, by alternating star contraction.

Each round links every node's larger neighbours to its smallest one, then
links the node itself and its smaller neighbours to their smallest (Kiveris
and others, 2014). Stars remain after a number of rounds that grows with the
logarithm of the largest component. A node with very many links is one key
of ordinary joins and aggregations: partial aggregation finds its smallest
neighbour, and adaptive execution splits its share of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.sources.materialize import materialize


def _stars(links: DataFrame, *, large: bool) -> DataFrame:
    """Links (a, b), a > b, rewired to the smallest neighbour."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        both = both.union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    if large:
        least = least.select("node", F.least("node", "least").alias("least"))
        both = both.where(F.col("other") > F.col("node"))
    moved = both.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of one sortable type).

    ``component`` is the smallest node reachable. Links may repeat and run in
    either direction. A node linked only to itself, and a link with a null
    end, give no row: nodes without links are their own component.
    """
    a, b = (F.col(c) for c in links.columns)
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a.isNull() | b.isNull()).alias("open"))
             .where(~F.col("open") & (F.col("a") != F.col("b"))).drop("open").distinct())
    links = materialize(links, "links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
        links = materialize(_stars(_stars(links, large=True), large=False), "links")
