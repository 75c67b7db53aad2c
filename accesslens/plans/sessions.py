"""Sessions: an account's accesses that overlap or touch, chained together.

Chaining needs an account's events in time order, and one account may make a
large share of all events. So events are chained within each hour first; what
is left per account is bounded by the calendar, not by the number of events,
and is chained again across hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.numeric import count_where


def _chained(spans: DataFrame, *keys: str) -> DataFrame:
    """``spans`` with ``chain``, numbering the groups of overlapping or touching spans within ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("apart", F.coalesce(F.col("session_start") > reached, F.lit(True)).cast("int"))
            .withColumn("chain", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .drop("apart"))


def access_sessions(events: DataFrame) -> DataFrame:
    """One row per session of every account in distinct scored events.

    An event lasts ``session_duration_min`` minutes; null and negative
    durations count as 0. Events without an account are left out.
    """
    minutes = F.greatest(F.coalesce("session_duration_min", F.lit(0)), F.lit(0))
    # Every event is shuffled as it is here, so its size stays a double until it is summed.
    spans = events.where(F.col("employee_id").isNotNull()).select(
        "employee_id", (F.unix_date(F.to_date("timestamp")) * 24 + F.hour("timestamp")).alias("hour"),
        F.col("timestamp").alias("session_start"), (F.col("timestamp") + F.make_dt_interval(mins=minutes)).alias("session_end"),
        "access_failed", "location", "resource_type", "download_size_mb", "rule_score")
    within_hours = (_chained(spans, "employee_id", "hour")
                    .groupBy("employee_id", "hour", "chain").agg(
                        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                        F.count(F.lit(1)).alias("events"), count_where(F.col("access_failed")).alias("failed_attempts"),
                        F.array_sort(F.collect_set("location")).alias("locations"),
                        F.array_sort(F.collect_set("resource_type")).alias("resources"),
                        F.sum(F.col("download_size_mb").cast("decimal(28,10)")).alias("mb"), F.max("rule_score").alias("max_rule_score")).drop("chain"))

    def distinct(values: str) -> F.Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(values)))).cast("bigint")

    return (_chained(within_hours, "employee_id").groupBy("employee_id", "chain").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("failed_attempts").alias("failed_attempts"),
        distinct("locations").alias("distinct_locations"), distinct("resources").alias("distinct_resources"),
        F.coalesce(F.sum("mb").cast("double"), F.lit(0.0)).alias("total_mb"), F.max("max_rule_score").alias("max_rule_score"))
        .drop("chain"))
