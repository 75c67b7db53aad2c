"""Cut a corpus into shards that all have the corpus's mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's
fractional rank says how far down its source it lies; sorting all rows by it
interleaves the sources in proportion, so any contiguous cut holds every
source in its share.

Ranks come from buckets of bounded size: rows are numbered within a bucket,
and running sums of the bucket counts say where each one starts. A source
with a large part of all rows is spread over as many buckets as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.sources.materialize import materialize

_BUCKETS_PER_BLOCK = 4096


def _starts(counts: DataFrame, group: str) -> DataFrame:
    """``counts(group, bucket, n)`` with ``start``, the sum of n over the group's earlier buckets.

    Summed in two steps, over blocks of buckets and within each block, so no
    window holds more than a few thousand buckets until there are millions.
    """
    counts = counts.withColumn("block", F.floor(F.col("bucket") / _BUCKETS_PER_BLOCK))
    within = Window.partitionBy(group, "block").orderBy("bucket")
    blocks = counts.groupBy(group, "block").agg(F.sum("n").alias("block_n"))
    before = F.sum("block_n").over(Window.partitionBy(group).orderBy("block")) - F.col("block_n")
    blocks = blocks.select(F.col(group).alias("_group"), F.col("block").alias("_block"), before.alias("block_start"))
    inner = counts.withColumn("inner", F.sum("n").over(within) - F.col("n"))
    return (inner.join(blocks, F.col(group).eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block")))
            .select(group, "bucket", (F.col("inner") + F.col("block_start")).alias("start")))


def _numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``number``: the 0-based place in the order by bucket, then ``order``, within the group."""
    starts = _starts(rows.groupBy(group, "bucket").agg(F.count(F.lit(1)).alias("n")), group)
    starts = starts.select(F.col(group).alias("_of"), F.col("bucket").alias("_in"), "start")
    place = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*order)) - 1
    return (rows.withColumn("place", place)
            .join(starts, F.col(group).eqNullSafe(F.col("_of")) & (F.col("bucket") == F.col("_in")))
            .withColumn("number", F.col("start") + F.col("place")).drop("_of", "_in", "start", "place"))


def assign_shards(docs: DataFrame, shards: int, *, doc_id: str = "doc_id", source: str = "source",
                  carry: tuple[str, ...] = (), seed: int = 11, rows_per_bucket: int = 2000) -> DataFrame:
    """(doc_id, *carry, shard, slot) for every row of ``docs``.

    Shards are numbered from 0 and their row counts differ by at most one;
    slots number a shard's rows from 0 in training order. Null is a source of
    its own. Rows without an id and repeated rows take slots like any other.
    Fewer rows than shards leave some shards empty. Only the named columns
    are read and moved, so select short ones to carry.
    """
    carried = [F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]
    keys = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), *carried)
    keys = keys.withColumn("hash", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 12))
    ties = [F.col("id"), *[F.col(f"c{i}") for i in range(len(carry))]]
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(F.count(F.lit(1)).alias("rows"))
    buckets = F.ceil(F.col("rows") / rows_per_bucket)
    spread = (keys.join(sizes, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("bucket", F.floor(F.col("hash") / F.lit(float(1 << 52)) * buckets)))
    ranked = materialize(_numbered(spread, "source", [F.col("hash"), *ties]), "ranks")
    total = ranked.count()
    rank = (F.col("number") + 0.5) / F.col("rows")
    merged = (ranked.withColumn("rank", rank).withColumn("all", F.lit(0))
              .withColumn("bucket", F.floor(F.col("rank") * max(1, -(-total // rows_per_bucket)))))
    placed = _numbered(merged, "all", [F.col("rank"), F.col("source"), F.col("hash"), *ties])
    shard = F.expr(f"cast((number * {shards}L) div {max(total, 1)}L as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return placed.withColumn("shard", shard).select(
        F.col("id").alias(doc_id), *[F.col(f"c{i}").alias(c) for i, c in enumerate(carry)],
        "shard", (F.col("number") - first).alias("slot"))


def shard_documents(docs: DataFrame, shards: int, *, doc_id: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``; existing columns of these names are replaced.

    Slots are worked out on the ids alone and joined back by a hash of the id,
    which then also numbers the rows of one id, so texts move once. Rows that
    share an id are paired with its slots one to one.
    """
    docs = docs.drop("shard", "slot")
    key = F.xxhash64(F.col(doc_id)).alias("key")
    places = (assign_shards(docs, shards, doc_id=doc_id, **settings).groupBy(key)
              .agg(F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("places")))
    rows = docs.select(F.struct("*").alias("doc"), key).join(places, "key")
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("place", F.get("places", copy - 1)).select("doc.*", "place.shard", "place.slot")
