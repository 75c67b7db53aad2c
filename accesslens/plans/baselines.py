"""Learn what is usual for a job role, and measure how unusual its people's accesses are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.sources.materialize import materialize

# A task holds the values its events use, at most four an event.
_EVENTS_PER_TASK = 500_000
DIMENSIONS = ("resource_type", "action", "location", "hour")


def value_counts(events: DataFrame, roster: DataFrame) -> DataFrame:
    """(role, employee_id, dimension, value, n): how often each employee used each value.

    Events of accounts off the roster or without a role drop out. Counting
    comes before the join, so a busy account is a few rows by then. An account's
    events of one hour of the day are brought together first, a bounded number
    to a task, since few values repeat among events as they are stored.
    """
    tasks = max(events.count() // _EVENTS_PER_TASK, events.sparkSession.sparkContext.defaultParallelism)
    used = events.where(F.col("employee_id").isNotNull()).select("employee_id", *DIMENSIONS).repartition(tasks, "employee_id", "hour")
    seen = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in DIMENSIONS]))
    counts = (used.select("employee_id", seen.alias("s"))
              .groupBy("employee_id", "s.dimension", "s.value").agg(F.count(F.lit(1)).alias("n")))
    return counts.join(roster.where(F.col("role").isNotNull()).select("employee_id", "role"), "employee_id")


def role_shares(counts: DataFrame) -> DataFrame:
    """(role, dimension, value, share): the baselines. A null value is one of its own."""
    whole = Window.partitionBy("role", "dimension")
    return (counts.groupBy("role", "dimension", "value").agg(F.sum("n").alias("n"))
            .select("role", "dimension", "value", (F.col("n") / F.sum("n").over(whole)).alias("share")))


def role_baselines(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Mean surprise of each employee's events, in bits, for each dimension and in total.

    An event's surprise is ``-log2`` of the share its value has in the role.
    ``role_bits`` is the mean over all events of the role. The baselines are
    written as a table and used from there. ``events`` are distinct log rows.
    """
    counts = materialize(value_counts(events, roster), "role_value_counts")
    shares = materialize(role_shares(counts), "role_baselines").withColumnsRenamed({"role": "of_role", "dimension": "of", "value": "known"})
    bits = counts.join(shares, (F.col("role") == F.col("of_role")) & (F.col("dimension") == F.col("of")) & F.col("value").eqNullSafe(F.col("known")))
    bits = bits.withColumn("bits", -F.log2("share") * F.col("n"))

    def of(dimension: str):
        return F.col("dimension") == dimension

    events_of = F.sum(F.when(of(DIMENSIONS[0]), F.col("n")))
    role = bits.groupBy("role").agg((F.sum("bits") / events_of + F.lit(0.0)).alias("role_bits"))
    people = bits.groupBy("employee_id", "role").agg(
        events_of.alias("events"),
        *[(F.sum(F.when(of(d), F.col("bits"))) / events_of + F.lit(0.0)).alias(f"{d.removesuffix('_type')}_bits") for d in DIMENSIONS],
        (F.sum("bits") / events_of + F.lit(0.0)).alias("total_bits"))
    return people.join(role, "role").select("employee_id", "role", "events", *[f"{d.removesuffix('_type')}_bits" for d in DIMENSIONS],
                                            "total_bits", "role_bits")
