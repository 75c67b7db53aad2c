"""Streaming versions of event scoring, alerts and the daily and department roll-ups.

Events arrive in delivery order: some hours to days after their timestamp,
and re-delivered copies a while after the first. Every job

* derives ``event_time`` (the wall-clock time as a UTC TIMESTAMP, because
  watermarks need TIMESTAMP) and sets a watermark of ``allowed_lateness``,
  which must exceed the latest arrival the source promises;
* drops re-delivered copies with ``dropDuplicatesWithinWatermark`` on
  ``(log_id, row_hash)``, where ``row_hash`` is SHA-256 of the row as JSON
  (32 bytes), so a corrected re-send with the same log_id but other values
  stays a separate event and the state holds two short keys per row, not
  the row;
* writes through a checkpointed, exactly-once sink, so a restart resumes
  from its checkpoint without losing or repeating output rows.

Append jobs write to a file sink. Roll-ups run in update mode and write
each micro-batch's changed rows into a folder of their own, replacing it if
the batch is replayed, and fold them into a snapshot every
``compact_every`` batches; :func:`latest_rows` reads the current row per key
from the latest snapshot and the changes since.
"""

from __future__ import annotations

from dataclasses import dataclass
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens import schemas
from accesslens.schemas import CSV_OPTIONS
from accesslens.config import DEFAULT_CONFIG, RiskConfig
from accesslens.functions.calendar import utc_event_time
from accesslens.functions.numeric import count_where
from accesslens.functions.rules import rule_score
from accesslens.operators.joins import bounded_broadcast
from accesslens.schemas import LOG_COLUMNS


@dataclass(frozen=True)
class StreamSettings:
    """``allowed_lateness`` must exceed the latest arrival of an event or a
    repeat after its event time. ``max_files_per_trigger`` bounds each
    micro-batch, so a first start over a large backlog proceeds in
    arrival-ordered steps whose de-duplication state the watermark keeps
    retiring, instead of one batch holding the whole backlog; ``None``
    lifts the bound."""

    allowed_lateness: str = "14 days"
    max_files_per_trigger: int | None = 1000
    max_broadcast_rows: int = DEFAULT_CONFIG.max_broadcast_rows
    # Update-mode tables fold their changes into a snapshot every this many batches.
    compact_every: int = 100


def read_event_stream(spark: SparkSession, folder: str, fmt: str = "parquet",
                      settings: StreamSettings = StreamSettings()) -> DataFrame:
    """The access log as a stream of the files in ``folder``, which may be a glob pattern."""
    reader = spark.readStream.schema(schemas.ACCESS_LOGS).format(fmt)
    if settings.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_trigger)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(folder)


def row_hash() -> Column:
    """SHA-256 of the row as JSON, as 32 raw bytes (half the state of its hex form)."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in LOG_COLUMNS])), 256))


def distinct_stream(events: DataFrame, settings: StreamSettings = StreamSettings()) -> DataFrame:
    """Watermarked events with re-delivered copies removed."""
    return (events.withColumn("event_time", utc_event_time("timestamp"))
            .withWatermark("event_time", settings.allowed_lateness)
            .withColumn("row_hash", row_hash())
            .dropDuplicatesWithinWatermark(["log_id", "row_hash"]))


def _append_to_files(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet") -> None:
    q = (df.writeStream.outputMode("append").format(fmt)
         .option("path", sink).option("checkpointLocation", checkpoint).start())
    q.processAllAvailable()
    q.stop()


def _changes_path(sink: str) -> str:
    return os.path.join(sink, "changes")


def _snapshot_path(sink: str, upto: int) -> str:
    return os.path.join(sink, "snapshots", f"upto={upto}")


def _read_if_there(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is nothing yet. Any other failure to read is an error."""
    try:
        return reader.load(path)
    except AnalysisException as ex:
        if ex.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _latest_snapshot(spark: SparkSession, sink: str) -> int:
    """The last batch folded into a snapshot, or -1 when there is none yet."""
    marker = _read_if_there(spark.read.format("text"), os.path.join(sink, "snapshots", "_latest"))
    row = marker.first() if marker is not None else None
    return int(row[0]) if row else -1


def _upsert_batches(df: DataFrame, sink: str, checkpoint: str, keys: list[str], schema: T.StructType,
                    settings: StreamSettings) -> None:
    """Run an update-mode query whose changed rows land in ``sink``.

    Batch ``n`` writes its changed rows to ``changes/batch_id=<n>`` (replacing
    that folder if the batch is replayed). Every ``compact_every`` batches the
    newest row per key is folded into ``snapshots/upto=<n>``, and then ``n`` is
    recorded as the latest snapshot, so a read opens one snapshot and the
    changes since. The setting may change between restarts.
    """
    spark = df.sparkSession
    k = max(1, settings.compact_every)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(_changes_path(sink), f"batch_id={batch_id}"))
        # A replayed batch whose snapshot was already recorded leaves it as is.
        if (batch_id + 1) % k == 0 and _latest_snapshot(spark, sink) < batch_id:
            folded = latest_rows(spark, sink, keys, schema, settings)
            folded.write.mode("overwrite").parquet(_snapshot_path(sink, batch_id))
            marker = spark.createDataFrame([(str(batch_id),)], "value string")
            marker.coalesce(1).write.mode("overwrite").text(os.path.join(sink, "snapshots", "_latest"))

    q = (df.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).start())
    q.processAllAvailable()
    q.stop()


def latest_rows(spark: SparkSession, sink: str, keys: list[str], schema: T.StructType,
                settings: StreamSettings = StreamSettings()) -> DataFrame:
    """The newest row per key of an update-mode sink: its latest snapshot
    overlaid with the changes written since."""
    upto = _latest_snapshot(spark, sink)
    parts = []
    if upto >= 0:
        parts.append(spark.read.schema(schema).parquet(_snapshot_path(sink, upto))
                     .withColumn("batch_id", F.lit(upto)))
    fields = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])
    changes = _read_if_there(spark.read.schema(fields).format("parquet"), _changes_path(sink))
    if changes is not None:
        parts.append(changes.filter(F.col("batch_id") > F.lit(upto)))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    cols = [c for c in schema.fieldNames() if c not in keys]
    newest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id")).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*schema.fieldNames())


# Jobs ------------------------------------------------------------------------

def stream_score_events(events: DataFrame, sink: str, checkpoint: str,
                        settings: StreamSettings = StreamSettings(), cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append every distinct event with its rule score to a Parquet table at ``sink``."""
    scored = distinct_stream(events, settings).withColumn("rule_score", rule_score(cfg))
    _append_to_files(scored.select(*LOG_COLUMNS, "rule_score"), sink, checkpoint)
    return events.sparkSession.read.parquet(sink)


def stream_suspicious_records(events: DataFrame, roster: DataFrame, sink: str, checkpoint: str,
                              min_score: int | None = None, settings: StreamSettings = StreamSettings(),
                              cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append an alert per distinct event of a roster employee scoring at least ``min_score``.

    Scoring and the filter run before the de-duplication, so the state only
    holds qualifying events. The roster is a static table joined per batch,
    broadcast when a bounded count proves it small, since adaptive skew
    handling does not apply to streams and one account may make a third of
    the events.
    """
    threshold = cfg.suspicious_record_score if min_score is None else min_score
    hits = (events.withColumn("rule_score", rule_score(cfg))
            .filter(F.col("rule_score") >= threshold))
    people = roster.select("employee_id", "full_name", F.col("department").alias("roster_department"))
    alerts = (distinct_stream(hits, settings)
              .join(bounded_broadcast(people, settings.max_broadcast_rows, same_rows_as=roster),
                    "employee_id", "inner")
              .select("log_id", "employee_id", "full_name", F.col("roster_department").alias("department"),
                      "timestamp", "resource_type", "action", "location", "download_size_mb", "rule_score"))
    _append_to_files(alerts, sink, checkpoint)
    return events.sparkSession.read.parquet(sink)


BRUTE_FORCE_SCHEMA = T.StructType([
    T.StructField("employee_id", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("fail_count", T.LongType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()), T.StructField("distinct_ips", T.LongType()),
    T.StructField("distinct_resources", T.LongType()),
])


def stream_brute_force_days(events: DataFrame, sink: str, checkpoint: str, min_failures: int = 3,
                            settings: StreamSettings = StreamSettings()) -> DataFrame:
    """Account-days with at least ``min_failures`` failures, kept current in one-day event-time windows.

    Grouping by the day window lets the watermark retire finished days from
    the state; the calendar date rides along as a key with one value per window.
    """
    failures = distinct_stream(events.filter(F.col("access_failed")), settings)
    days = (failures.groupBy(F.window("event_time", "1 day"), "employee_id",
                             F.to_date("timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("fail_count"),
                 F.min("timestamp").alias("window_start"),
                 F.max("timestamp").alias("window_end"),
                 F.size(F.collect_set("ip_address")).cast("bigint").alias("distinct_ips"),
                 F.size(F.collect_set("resource_type")).cast("bigint").alias("distinct_resources"))
            .drop("window"))
    keys = ["employee_id", "event_date"]
    _upsert_batches(days, sink, checkpoint, keys, BRUTE_FORCE_SCHEMA, settings)
    spark = events.sparkSession
    return (latest_rows(spark, sink, keys, BRUTE_FORCE_SCHEMA, settings)
            .filter(F.col("fail_count") >= min_failures)
            .orderBy(F.desc("fail_count"), F.asc_nulls_last("employee_id"), "event_date"))


SHARE_COPY_SCHEMA = T.StructType([
    T.StructField("employee_id", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("share_copy_events", T.LongType()), T.StructField("total_mb", T.DoubleType()),
    T.StructField("unique_resources", T.LongType()), T.StructField("max_risk_score", T.IntegerType()),
])


def stream_share_copy_cascades(events: DataFrame, roster: DataFrame, sink: str, checkpoint: str,
                               min_events: int = 3, settings: StreamSettings = StreamSettings(),
                               cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days with at least ``min_events`` shares or copies by a roster employee, in one-day windows."""
    ids = bounded_broadcast(roster.select("employee_id"), settings.max_broadcast_rows, same_rows_as=roster)
    moves = (events.filter(F.col("action").isin("SHARE", "COPY"))
             .join(ids, "employee_id", "left_semi")
             .withColumn("rule_score", rule_score(cfg)))
    days = (distinct_stream(moves, settings)
            .groupBy(F.window("event_time", "1 day"), "employee_id", F.to_date("timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("share_copy_events"),
                 F.sum("download_size_mb").alias("total_mb"),
                 F.size(F.collect_set("resource_type")).cast("bigint").alias("unique_resources"),
                 F.max("rule_score").alias("max_risk_score"))
            .drop("window"))
    keys = ["employee_id", "event_date"]
    _upsert_batches(days, sink, checkpoint, keys, SHARE_COPY_SCHEMA, settings)
    spark = events.sparkSession
    current = latest_rows(spark, sink, keys, SHARE_COPY_SCHEMA, settings) \
        .filter(F.col("share_copy_events") >= min_events)
    return (current.join(roster.select("employee_id", "full_name", "department"), "employee_id", "inner")
            .select("employee_id", "full_name", "department", "event_date", "share_copy_events", "total_mb",
                    "unique_resources", "max_risk_score")
            .orderBy(F.desc("share_copy_events"), "employee_id", "event_date"))


DEPARTMENT_STATE_SCHEMA = T.StructType([
    T.StructField("department", T.StringType()), T.StructField("total_events", T.LongType()),
    T.StructField("score_sum", T.LongType()), T.StructField("high_risk_events", T.LongType()),
    T.StructField("total_downloads", T.DoubleType()),
])


def stream_department_summary(events: DataFrame, sink: str, checkpoint: str,
                              settings: StreamSettings = StreamSettings(),
                              cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per stored department: events, mean rule score, high-risk events and volume, kept current.

    The state keeps sums and counts per department; the mean is derived
    when the table is read.
    """
    scored = distinct_stream(events.filter(F.col("department").isNotNull()), settings) \
        .withColumn("rule_score", rule_score(cfg))
    summary = scored.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.sum("rule_score").cast("bigint").alias("score_sum"),
        count_where(F.col("rule_score") >= cfg.high_risk_event_score).alias("high_risk_events"),
        F.coalesce(F.sum("download_size_mb"), F.lit(0.0)).alias("total_downloads"))
    _upsert_batches(summary, sink, checkpoint, ["department"], DEPARTMENT_STATE_SCHEMA, settings)
    current = latest_rows(events.sparkSession, sink, ["department"], DEPARTMENT_STATE_SCHEMA, settings)
    return (current.withColumn("avg_risk_score", F.col("score_sum") / F.col("total_events"))
            .select("department", "total_events", "avg_risk_score", "high_risk_events", "total_downloads")
            .orderBy("department"))
