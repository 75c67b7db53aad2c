"""Exact quantiles of a numeric column without gathering it in one place.

The search keeps a value range known to contain the wanted rank. Each round
counts the rows of that range in equal-width buckets with one grouped
aggregation, so the driver receives at most ``buckets`` rows, and the range
shrinks to the bucket holding the rank. Once the range holds at most
``final_values`` rows they are fetched and ranked exactly. Every round makes
progress: the range's minimum lands in the first bucket and its maximum in
the last.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lerp(a: float, b: float, t: float) -> float:
    # Linear interpolation in the form NumPy's percentile uses.
    diff = b - a
    return b - diff * (1.0 - t) if t >= 0.5 else a + diff * t


def order_statistic(df: DataFrame, col: str, rank: int, *, n: int | None = None,
                    lo: float | None = None, hi: float | None = None,
                    buckets: int = 1024, final_values: int = 50_000) -> float:
    """The value at 0-based ``rank`` of the non-null values of ``col`` in ascending order."""
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if n is None or lo is None or hi is None:
        row = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
        n, lo, hi = row[0], row[1], row[2]
    if not 0 <= rank < n:
        raise ValueError(f"rank {rank} outside 0..{n - 1}")
    below, size = 0, n
    while True:
        if lo == hi:
            return float(lo)
        in_range = values.filter((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        if size <= final_values:
            ordered = sorted(r[0] for r in in_range.collect())
            return float(ordered[rank - below])
        width = F.lit(float(hi) - float(lo))
        bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / width * F.lit(buckets)), F.lit(buckets - 1))
        counts = (in_range.groupBy(bucket.alias("b"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                  .collect())
        for r in sorted(counts, key=lambda r: r["b"]):
            if rank < below + r["n"]:
                lo, hi, size = r["lo"], r["hi"], r["n"]
                break
            below += r["n"]


def exact_percentile(df: DataFrame, col: str, p: float, **kw) -> float | None:
    """Linearly interpolated percentile ``p`` (0-1) of the non-null values of ``col``."""
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    row = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
    n, lo, hi = row[0], row[1], row[2]
    if n == 0:
        return None
    pos = p * (n - 1)
    k = int(math.floor(pos))
    a = order_statistic(values, "v", k, n=n, lo=lo, hi=hi, **kw)
    if pos == k:
        return a
    # The next order statistic is ``a`` again when more than k + 1 values are
    # at most ``a``, else the smallest value above it: one aggregate, not a
    # second search.
    row = values.agg(F.count_if(F.col("v") <= F.lit(a)).alias("at_most"),
                     F.min(F.when(F.col("v") > F.lit(a), F.col("v"))).alias("above")).first()
    b = a if row["at_most"] > k + 1 else float(row["above"])
    return _lerp(a, b, pos - k)
