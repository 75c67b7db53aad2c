"""Score the access log delivery by delivery, without reading earlier deliveries again.

What a delivery leaves behind, in a folder of its own:

* ``scored``: its distinct events with their rule scores; all of these
  folders together are the scored log.
* ``sums``: one row per account known by then, with the counts, sums and
  maxima of its profile over all deliveries so far. They add up, so the next
  delivery needs these and not the events behind them.
* ``scores``: every account's profile, anomaly score and final risk score as
  they stand after the delivery.

One row in ``record`` names the folder. It is written last, so a stopped run
leaves no trace in the results, and the delivery is scored when it is handed
in again. A recorded delivery is never scored twice.

The forest is fitted anew on each delivery: it needs one row per account, and
its size is fixed.
"""

from __future__ import annotations

from dataclasses import dataclass
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG, RiskConfig
from accesslens.operators.blend import blend_scores
from accesslens.operators.forest import anomaly_scores
from accesslens.operators.profiles import account_sums, merge_account_sums, profiles_of_sums, score_events
from accesslens.schemas import LOG_COLUMNS, PROFILE_COLUMNS
from accesslens.sources.readers import distinct_events

_RECORD = "delivery string, number int, run string, first timestamp_ntz, last timestamp_ntz"


@dataclass(frozen=True)
class ScoredDeliveries:
    """The deliveries scored under ``folder``, in the order in which they came."""

    spark: SparkSession
    folder: str

    def record(self) -> list:
        """One row per scored delivery; there are as many as deliveries, not events."""
        try:
            rows = self.spark.read.schema(_RECORD).parquet(os.path.join(self.folder, "record")).collect()
        except AnalysisException as ex:
            if ex.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return sorted(rows, key=lambda r: r["number"])

    def _read(self, rows: list, table: str) -> DataFrame:
        return self.spark.read.parquet(*[os.path.join(self.folder, r["run"], table) for r in rows])

    def scored_log(self) -> DataFrame:
        """The distinct events of all deliveries with their rule scores."""
        return self._read(self.record(), "scored")

    def scores(self) -> DataFrame:
        """Every account's profile and scores after each delivery, by ``delivery``."""
        return self._read(self.record(), "scores")

    def add(self, delivery: str, events: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> bool:
        """Score the events of one delivery; False, with nothing read, if it has been scored before.

        Rows that repeat within the delivery count once, and so do rows that an
        earlier delivery already brought. To find those, earlier events are read
        only where the time spans of two deliveries overlap. Events without a
        time are compared with no earlier ones. Deliveries are added one at a time.
        """
        record = self.record()
        if any(r["delivery"] == delivery for r in record):
            return False
        run = f"run-{uuid.uuid4().hex[:12]}"
        target = os.path.join(self.folder, run)
        first, last = events.agg(F.min("timestamp"), F.max("timestamp")).first()
        new = distinct_events(events.select(*LOG_COLUMNS))
        shared = [r for r in record if first is not None and r["first"] is not None and r["first"] <= last and first <= r["last"]]
        if shared:
            # As text, since a plain literal would be read in the session's time zone.
            between = F.col("timestamp").between(*[F.lit(str(t)).cast("timestamp_ntz") for t in (first, last)])
            new = new.subtract(self._read(shared, "scored").where(between).select(*LOG_COLUMNS))
        score_events(new, cfg).write.parquet(os.path.join(target, "scored"))

        scored = self.spark.read.parquet(os.path.join(target, "scored"))
        sums = account_sums(scored)
        if record:
            sums = merge_account_sums(sums.unionByName(self._read(record[-1:], "sums")))
        sums.write.parquet(os.path.join(target, "sums"))

        profiles = profiles_of_sums(self.spark.read.parquet(os.path.join(target, "sums")))
        accounts = blend_scores(anomaly_scores(profiles, cfg, keep=PROFILE_COLUMNS, materialize=False), cfg)
        accounts.withColumn("delivery", F.lit(delivery)).write.parquet(os.path.join(target, "scores"))

        row = self.spark.createDataFrame([(delivery, len(record), run, first, last)], _RECORD)
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.folder, "record"))
        return True


def score_monthly(logs: DataFrame, history: ScoredDeliveries, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score the months of a log that are not scored yet, oldest first, each as one delivery.

    Returns (month, employee_id, total_events, total_download_mb,
    avg_rule_score, max_rule_score, anomaly_score, final_risk_score,
    risk_level) for every month and every account known by then.
    """
    month = F.trunc(F.to_date("timestamp"), "month")
    months = sorted(r[0] for r in logs.where("timestamp IS NOT NULL").select(month).distinct().collect())
    for start in months:
        # A range on the stored column, so the scan can skip row groups of other months.
        first, past = F.lit(start).cast("timestamp_ntz"), F.add_months(F.lit(start), 1).cast("timestamp_ntz")
        events = logs.where((F.col("timestamp") >= first) & (F.col("timestamp") < past))
        history.add(start.strftime("%Y-%m"), events, cfg)
    columns = ["employee_id", "total_events", "total_download_mb", "avg_rule_score", "max_rule_score",
               "anomaly_score", "final_risk_score", "risk_level"]
    if not months:
        empty = blend_scores(anomaly_scores(profiles_of_sums(account_sums(score_events(logs.limit(0), cfg))), cfg, keep=PROFILE_COLUMNS), cfg)
        return empty.select(F.lit("").alias("month"), *columns)
    return history.scores().select(F.col("delivery").alias("month"), *columns)
