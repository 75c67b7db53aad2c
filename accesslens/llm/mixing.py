"""Mix sources to target weights with nested hash histograms, in Spark SQL only.

Every document has a fixed pseudo-random hash, and a source's share of the
mix is all documents whose hash lies at or below the source's threshold. The
threshold comes from a histogram of sizes over hash buckets: running sums
find the bucket in which the source's budget ends, and only that bucket is
counted again with finer buckets. Nothing is sorted, and the mix is a filter.

A source whose target exceeds its own size is taken several times over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.sources.materialize import materialize

_HASH_BITS = 60
_BITS_PER_LEVEL = 12


def _document_hash(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - _HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """(source, source_size, target) from the size of each source.

    Sources in code point order, null last, take the weights in turn. All
    targets sum to the total size. A target stops at ``most_repeats`` times
    its source's size, and the others share the excess by weight: sources
    stop in the order of size per weight, so running sums over that order
    show which ones do.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    most = most_repeats * F.col("source_size")
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    up_to = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.sum("most").over(up_to) + F.col("most"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(up_to) + F.col("weight")))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))
            .withColumn("most", most).withColumn("level", level)
            .withColumn("share", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.coalesce(F.col("share") * F.col("weight"), F.lit(0.0)))
                    .alias("target")))


def mix_thresholds(docs: DataFrame, size: Column, *, doc_id: str = "doc_id", source: str = "source",
                   weights: Sequence[int] = (5, 2, 1), most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """One row per source: source_size, target, whole copies taken of it, and the hash threshold of one more copy.

    ``size`` is a column of ``docs``. Documents without an id or a source
    are ordinary ones: null is a source of its own, and all documents of one
    id and source are taken or left together. No documents give no rows.
    """
    rows = materialize(docs.select(F.col(source).alias("source"), size.alias("size"),
                                   _document_hash(F.col(doc_id), seed).alias("hash")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    bounds = (source_targets(sizes, weights, most_repeats).withColumn("copies", copies.cast("int"))
              .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
              .withColumn("bucket", F.lit(0).cast("long")))
    for width in range(_HASH_BITS, 0, -_BITS_PER_LEVEL):
        bounds = _refine(rows, bounds, width)
    # The last bucket is a single hash value: take it if that brings the sum nearer to the budget.
    threshold = F.when(F.col("inside") >= 2 * F.col("budget"), F.col("bucket") - 1).otherwise(F.col("bucket"))
    # Written, the table has a known size: if small, it is broadcast and the documents are not shuffled to meet it.
    return materialize(bounds.select("source", "source_size", "target", "copies", threshold.alias("threshold")), "thresholds")


def _refine(rows: DataFrame, bounds: DataFrame, width: int) -> DataFrame:
    """Cut each source's boundary bucket, ``width`` hash bits wide, into finer ones and find the new boundary.

    The new boundary is the bucket in which the running sum reaches the
    budget, or the first one if there is no budget.
    """
    about = [c for c in bounds.columns if c not in ("source", "bucket", "inside")]
    edges = bounds.select(F.col("source").alias("of"), F.col("bucket").alias("edge"), *about)
    counts = (rows.join(edges, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", width) == F.col("edge")))
              .groupBy("source", *about, F.shiftright("hash", width - _BITS_PER_LEVEL).alias("bucket"))
              .agg(F.sum("size").alias("inside")))
    up_to = Window.partitionBy("source").orderBy("bucket")
    before = F.sum("inside").over(up_to) - F.col("inside")
    return (counts.withColumns({"before": before, "turn": F.row_number().over(up_to)})
            .where((F.col("before") + F.col("inside") >= F.col("budget"))
                   & ((F.col("before") < F.col("budget")) | (F.col("turn") == 1)))
            .withColumn("budget", F.col("budget") - F.col("before")).drop("before", "turn"))


def with_repeats(docs: DataFrame, thresholds: DataFrame, *, doc_id: str = "doc_id", source: str = "source",
                 seed: int = 7) -> DataFrame:
    """``docs`` with the columns of their source's threshold row and ``repeats``, how often the mix takes them.

    ``docs`` must not have columns named like those of ``thresholds``, its source column apart.
    """
    chosen = _document_hash(F.col(doc_id), seed) <= F.col("threshold")
    limits = thresholds.withColumnRenamed("source", "_of")
    return (docs.join(limits, F.col(source).eqNullSafe(F.col("_of")), "left").drop("_of")
            .withColumn("repeats", F.col("copies") + chosen.cast("int")))


def take_mix(docs: DataFrame, size: Column, *, doc_id: str = "doc_id", source: str = "source", **settings) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, with its own columns."""
    limits = mix_thresholds(docs, size, doc_id=doc_id, source=source, **settings)
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"))
    seed = {"seed": settings["seed"]} if "seed" in settings else {}
    taken = with_repeats(rows, limits, **seed).where(F.col("repeats") > 0)
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("doc.*")
