"""One written scoring run per version of the input, shared by every query over its results.

The investigation queries, dashboard data sets and reports read the scoring
run's tables, as an analyst would read the warehouse tables the nightly run
leaves behind. Running the whole pipeline (distinct rows, scoring, profiles,
forest, calibration) for each of them would repeat the same shuffles, so the
run is written once per input version and read back by all of them.

An input version is a fingerprint of the input files (path, length and
modification time of every file, listed by Spark without reading their
contents) together with the scoring configuration and the library version.
Changing, adding or removing an input file, or changing a rule weight, names
another folder, so stale results are never read.

Every run is written to a folder of its own and then published by one small
row that names it. A stopped run is never published, and rewriting a run
leaves the files of earlier ones alone, so results already handed out stay
readable.

Layout of ``<base>/<fingerprint>/``:

* ``published``: one row per finished run, with the number of account groups
  its events are laid out in; the latest counts.
* ``<run>/events``: the distinct scored events, laid out by month and group of
  accounts (see :mod:`accesslens.sources.event_layout`), so trends, time slices
  and audit trails open only the folders they need.
* ``<run>/account_risk``: one row per profiled account, roster or not, with its
  profile, anomaly result, final score and level.
* ``<run>/days``: one row per stored date with its number of events.
* ``<run>/outputs/``: the four output tables of the scoring run with their
  manifest, as written by :func:`accesslens.sources.outputs.write_outputs`.
"""

from __future__ import annotations

from dataclasses import dataclass
import datetime as dt
import hashlib
import os
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import __version__
from accesslens.config import DEFAULT_CONFIG, RiskConfig
from accesslens.plans.pipeline import ScoringRun, output_tables, run_scoring
from accesslens.schemas import LOG_COLUMNS
from accesslens.sources import event_layout, outputs
from accesslens.sources.readers import AccessTables

# Bumped whenever the layout of the stored tables changes; the library's own
# version covers changes in how they are computed.
STORE_VERSION = "3"

# Queries of one application may run from several threads; a lock per run
# folder lets one of them build the run while the others wait for it.
_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock(folder: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(folder, threading.Lock())


# A complete run folder never changes, so once an application has opened it
# the opened tables are reused; the fingerprint is still taken on every call.
_OPENED: dict[tuple[str, str], "StoredRun"] = {}


def input_fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """A short digest of the files under ``paths`` and of ``salt``.

    Spark lists the files as a ``binaryFile`` table and reads only their
    path, length and modification time; one aggregate row reaches the driver
    whatever the number of files.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", "length", "modificationTime").coalesce(8))
    row = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").cast("string").alias("newest"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("entries"),
    ).first()
    text = "|".join(str(v) for v in (row["files"], row["bytes"], row["newest"], row["entries"],
                                      salt, STORE_VERSION, __version__))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


@dataclass(frozen=True)
class StoredRun:
    """The tables of one written scoring run, read back from storage."""

    folder: str
    roster: DataFrame
    scored: DataFrame         # distinct events with rule_score
    accounts: DataFrame       # one row per profiled account
    risk_scores: DataFrame    # one row per roster employee
    outputs: dict[str, DataFrame]
    log: DataFrame            # the scored events with their layout columns
    account_groups: int

    def events(self) -> DataFrame:
        """The distinct events with their 19 stored columns."""
        return self.scored.select(*LOG_COLUMNS)

    def scored_between(self, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
        """The scored events with start <= timestamp < end, read from the months in that range alone."""
        return self.log.where(event_layout.in_time_range(start, end)).select(*self.scored.columns)

    def scored_of(self, employee_id: str) -> DataFrame:
        """The scored events of one account, read from its group of accounts alone."""
        return self.log.where(event_layout.of_account(employee_id, self.account_groups)).select(*self.scored.columns)

    def scored_on_latest(self, days: int) -> DataFrame:
        """The scored events on the latest ``days`` stored dates; all events if there are fewer dates."""
        dates = self.log.sparkSession.read.parquet(os.path.join(self.folder, "days")).where(F.col("date").isNotNull())
        found, first = dates.orderBy(F.desc("date")).limit(days).agg(F.count(F.lit(1)), F.min("date")).first()
        if found < days:
            return self.scored
        return self.log.where(event_layout.stored_since(first)).select(*self.scored.columns)

    def as_run(self) -> ScoringRun:
        return ScoringRun(self.roster, self.scored, self.accounts, self.risk_scores)


def published_run(spark: SparkSession, folder: str) -> str | None:
    """Folder of the latest finished run under ``folder``, or None."""
    try:
        runs = spark.read.schema("run string, at timestamp").parquet(os.path.join(folder, "published"))
    except AnalysisException as ex:
        if ex.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    latest = runs.agg(F.max_by("run", "at")).first()[0]
    return latest and os.path.join(folder, latest)


def _new_run(folder: str) -> str:
    return os.path.join(folder, f"run-{uuid.uuid4().hex[:12]}")


def publish_run(run: ScoringRun, folder: str, cfg: RiskConfig = DEFAULT_CONFIG,
                target: str | None = None) -> tuple[str, DataFrame]:
    """Write ``run`` to a new folder under ``folder`` and publish it; returns that folder and the row counts.

    ``target`` names that folder if the run's events are in it already.
    """
    groups = run.account_groups
    if target is None:
        target = _new_run(folder)
        groups = event_layout.account_groups(run.scored.count())
        event_layout.write_log(event_layout.lay_out(run.scored, groups), os.path.join(target, "events"))
    counts = write_run(run, target, cfg)
    row = run.roster.sparkSession.range(1).select(F.lit(os.path.basename(target)).alias("run"), F.current_timestamp().alias("at"),
                                                  F.lit(groups).alias("account_groups"))
    row.write.mode("append").parquet(os.path.join(folder, "published"))
    return target, counts


def _score_and_publish(tables: AccessTables, folder: str, cfg: RiskConfig) -> tuple[str, DataFrame]:
    target = _new_run(folder)
    run = run_scoring(tables.employees, tables.access_logs, cfg, materialize_events=True,
                      events_folder=os.path.join(target, "events"))
    return publish_run(run, folder, cfg, target)


def write_run(run: ScoringRun, folder: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the account table and the dates, then the four outputs; the outputs manifest completes the set.

    Returns ``(table_name, row_count)`` of the four outputs.
    """
    run.accounts.write.mode("overwrite").parquet(os.path.join(folder, "account_risk"))
    run.scored.groupBy("date").agg(F.count(F.lit(1)).alias("events")).write.mode("overwrite").parquet(os.path.join(folder, "days"))
    return outputs.write_outputs(output_tables(run, cfg), os.path.join(folder, "outputs"))


def _run_folder(tables: AccessTables, base: str, cfg: RiskConfig, input_paths: list[str] | None) -> str:
    spark = tables.employees.sparkSession
    paths = input_paths or (tables.employees.inputFiles() + tables.access_logs.inputFiles())
    return os.path.join(base, input_fingerprint(spark, paths, repr(cfg)))


def _open(tables: AccessTables, folder: str) -> "StoredRun":
    spark = tables.employees.sparkSession
    roster = tables.roster()
    written = os.path.join(folder, "outputs")
    loaded = outputs.load_outputs(spark, written, employees=roster, register=False)
    published = spark.read.schema("run string, account_groups int").parquet(os.path.join(os.path.dirname(folder), "published"))
    groups = published.where(F.col("run") == os.path.basename(folder)).first()["account_groups"]
    log = event_layout.read_log(spark, os.path.join(folder, "events"))
    scored = log.select(*LOG_COLUMNS, "rule_score")
    accounts = spark.read.parquet(os.path.join(folder, "account_risk"))
    return StoredRun(folder, roster, scored, accounts, loaded["employee_risk_scores"], loaded, log, groups)


def stored_run(tables: AccessTables, base: str, cfg: RiskConfig = DEFAULT_CONFIG,
               input_paths: list[str] | None = None) -> StoredRun:
    """The scoring run of ``tables``, written under ``base`` once per input version.

    ``input_paths`` are the files or folders the tables were read from; the
    fingerprint of their listing and of ``cfg`` names the run's folder.
    """
    spark = tables.employees.sparkSession
    folder = _run_folder(tables, base, cfg, input_paths)
    key = (spark.sparkContext.applicationId, folder)
    with _lock(folder):
        if key in _OPENED:
            return _OPENED[key]
        latest = published_run(spark, folder)
        if latest is None:
            latest, _ = _score_and_publish(tables, folder, cfg)
        run = _open(tables, latest)
        _OPENED[key] = run
        return run


def rewrite_run(tables: AccessTables, base: str, cfg: RiskConfig = DEFAULT_CONFIG,
                input_paths: list[str] | None = None) -> tuple[StoredRun, DataFrame]:
    """Score the input and publish its run under ``base`` in place of any earlier one.

    This is the scheduled scoring job: it always recomputes, and what it
    leaves behind is what :func:`stored_run` hands to the result queries.
    Returns the opened run and the written row counts.
    """
    spark = tables.employees.sparkSession
    folder = _run_folder(tables, base, cfg, input_paths)
    key = (spark.sparkContext.applicationId, folder)
    with _lock(folder):
        latest, counts = _score_and_publish(tables, folder, cfg)
        run = _open(tables, latest)
        _OPENED[key] = run
        return run, counts
