"""Find when an account was in use from several locations at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG, RiskConfig


# Merging takes about 600 bytes a span.
_SPANS_PER_TASK = 500_000


def merged_spans(spans: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The union of the half-open spans (begins, ends) of each key, as separate spans that don't touch.

    Spans are merged within a day first. What is left for a key after that
    depends on the time it covers, not on its number of spans, so a busy key is
    no burden for the task that merges across days. There are at most ``most``
    spans; the number of tasks follows it, which bounds the memory of each.
    """
    tasks = max(most // _SPANS_PER_TASK, spans.sparkSession.sparkContext.defaultParallelism)

    def merge(df: DataFrame, by: list) -> DataFrame:
        before = Window.partitionBy(*by).orderBy("begins", "ends").rowsBetween(Window.unboundedPreceding, -1)
        upto = Window.partitionBy(*by).orderBy("begins", "ends")
        apart = F.when(F.col("begins") <= F.max("ends").over(before), 0).otherwise(1)
        return (df.repartition(tasks, *by).withColumn("_apart", apart).withColumn("_group", F.sum("_apart").over(upto))
                .groupBy(*by, "_group").agg(F.min("begins").alias("begins"), F.max("ends").alias("ends")).drop("_group"))

    by_day = merge(spans.select(*keys, "begins", "ends", F.to_date("begins").alias("_day")), [*keys, "_day"])
    return merge(by_day.drop("_day"), keys)


def _hour(at: Column) -> Column:
    """Number of the clock hour of a wall-clock time, whatever the session's time zone."""
    return F.unix_date(F.to_date(at)) * 24 + F.hour(at)


def _hours(begins: str, ends: str) -> Column:
    """Every clock hour that a half-open span of whole seconds reaches."""
    return F.sequence(_hour(F.col(begins)), _hour(F.col(ends) - F.expr("INTERVAL 1 SECOND")))


def concurrent_locations(events: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The longest unbroken spans in which an account's events run from two or more locations at every moment.

    ``events`` are distinct log rows. An event runs for its session's minutes
    from its timestamp on. Failed events, and those without an account, a
    location or a duration of at least a minute, are left out. Locations are
    compared without case and outer blanks. Returns (employee_id,
    overlap_start, overlap_end, events, distinct_locations, suspicious).

    Each event meets only the spans of its account in the hours it reaches. It
    is counted in the first hour both have in common, so once for each span.
    """
    minutes = F.col("session_duration_min")
    runs = (events.where(F.col("employee_id").isNotNull() & F.col("location").isNotNull() & (minutes >= 1)
                         & ~F.coalesce("access_failed", F.lit(False)))
            .select("employee_id", F.lower(F.trim("location")).alias("location"), F.col("timestamp").alias("begins"),
                    (F.col("timestamp") + F.make_dt_interval(mins=minutes)).alias("ends")))
    stays = merged_spans(runs, ["employee_id", "location"], events.count())
    changes = (stays.select("employee_id", F.explode(F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("employee_id", "c.at").agg(F.sum("c.change").alias("change")))
    in_order = Window.partitionBy("employee_id").orderBy("at")
    active = changes.withColumn("shared", F.sum("change").over(in_order) >= 2)
    turns = active.withColumn("before", F.coalesce(F.lag("shared").over(in_order), F.lit(False))).where("shared != before")
    overlaps = (turns.withColumn("overlap_end", F.lead("at").over(in_order)).where("shared")
                .select("employee_id", F.col("at").alias("overlap_start"), "overlap_end"))

    hourly = overlaps.withColumn("hour", F.explode(_hours("overlap_start", "overlap_end")))
    met = (runs.withColumn("hour", F.explode(_hours("begins", "ends"))).join(hourly, ["employee_id", "hour"])
           .where((F.col("begins") < F.col("overlap_end")) & (F.col("ends") > F.col("overlap_start")))
           .where(F.col("hour") == _hour(F.greatest("begins", "overlap_start"))))
    hostile = F.col("location").isin([x.lower() for x in cfg.suspicious_locations])
    return (met.groupBy("employee_id", "overlap_start", "overlap_end", "location").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("employee_id", "overlap_start", "overlap_end")
            .agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("distinct_locations"), F.max(hostile).alias("suspicious")))
