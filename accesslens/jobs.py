"""Runnable jobs: each reads one data set folder and returns a DataFrame.

A data set folder holds ``employees``, ``access_logs``, ``resource_types``
and ``access_policy`` as ``<name>.parquet``. Every job takes
``(spark, data_dir)``, reads the tables with their declared schemas, keeps
distinct log rows and one row per employee, and calls the DataFrame
operator of the same name.

Event scoring, the profiles and the writes compute from the
raw log every time. The model steps (standardising, fitting, scoring and
calibrating) take the account profiles of the written run as their feature
table, and queries over the run's results (reports, investigations,
dashboard data) read the run as written for the current version of the
input (see ``plans.store``), so the distinct-rows shuffle and the forest
run once per input version rather than once per query. Written files go
under the shared folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import __version__
from accesslens.operators import forest, prepare, profiles
from accesslens.plans import dashboards as V
from accesslens.plans import investigations as Q
from accesslens.plans import pipeline as P
from accesslens.plans import activity, baselines, locations, routing, sessions, takeovers
from accesslens.plans.deliveries import ScoredDeliveries, score_monthly
from accesslens.plans.explanations import risk_explanations as explain_scores
from accesslens.plans.library import refresh_dashboard, run_query_library
from accesslens.plans.store import StoredRun, rewrite_run, stored_run
from accesslens.schemas import PROFILE_COLUMNS
from accesslens.sources import outputs
from accesslens.sources.materialize import checkpoint_folder
from accesslens.sources.readers import AccessTables
from accesslens.streaming import jobs as S

AUDITED_EMPLOYEE = "EMP00100007"
TREND_DAYS = 30
SLICE = dict(start=dt.datetime(2024, 3, 1), end=dt.datetime(2024, 6, 1),
             departments=["Finance", "HR"], name_contains="ka")


def shared_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """``<spark.checkpoint.dir>/accesslens/<job>/<key of data_dir>``, stable across reruns."""
    base = checkpoint_folder(spark)
    key = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]
    return os.path.join(base, "accesslens", job, key)


def _tables(spark: SparkSession, data_dir: str) -> AccessTables:
    return AccessTables.from_folder(spark, data_dir)


def _scored(t: AccessTables) -> DataFrame:
    return profiles.score_events(t.events())


def _input_paths(data_dir: str) -> list[str]:
    return [os.path.join(data_dir, f"{name}.parquet") for name in ("employees", "access_logs")]


def _stored(spark: SparkSession, data_dir: str) -> StoredRun:
    """The written scoring run of this data set's current version (run first if missing)."""
    t = _tables(spark, data_dir)
    return stored_run(t, shared_folder(spark, "store", data_dir), input_paths=_input_paths(data_dir))


# Sources and preparation ------------------------------------------------------

def read_employees(spark, data_dir):
    return _tables(spark, data_dir).roster()


def prepare_access_logs(spark, data_dir):
    t = _tables(spark, data_dir)
    return prepare.prepare_access_logs(t.events(), t.roster(), t.resource_types)


def validate_inputs(spark, data_dir):
    t = _tables(spark, data_dir)
    return prepare.contract_violations(t.employees, t.access_logs, t.resource_types)


# Scoring pipeline -------------------------------------------------------------

def score_events(spark, data_dir):
    return _scored(_tables(spark, data_dir))


def employee_aggregates(spark, data_dir):
    return profiles.employee_aggregates(_scored(_tables(spark, data_dir)))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account profiles (employee_aggregates) of the written run, read as a feature table."""
    return _stored(spark, data_dir).accounts.select("employee_id", *PROFILE_COLUMNS)


def standardized_features(spark, data_dir):
    return profiles.standardized_features(_profiles(spark, data_dir))


def fit_isolation_forest(spark, data_dir):
    return forest.fit_isolation_forest(_profiles(spark, data_dir))


def anomaly_scores(spark, data_dir):
    prof = _profiles(spark, data_dir)
    return forest.anomaly_scores(prof, materialize=False).select("employee_id", "anomaly_score", "is_anomaly")


def approx_anomaly_flags(spark, data_dir):
    prof = _profiles(spark, data_dir)
    return (forest.anomaly_scores(prof, approximate=True, materialize=False)
            .select("employee_id", "isolation_score", "is_anomaly"))


def risk_scoring_run(spark, data_dir):
    """The scheduled scoring run: rewrite the run of the current input version and report on it."""
    t = _tables(spark, data_dir)
    run, counts = rewrite_run(t, shared_folder(spark, "store", data_dir), input_paths=_input_paths(data_dir))
    report = P.run_report(counts, run.risk_scores)
    print(P.report_text(report))
    return run.risk_scores


def write_outputs(spark, data_dir):
    t = _tables(spark, data_dir)
    return outputs.write_outputs(P.score_pipeline(t.employees, t.access_logs),
                                 shared_folder(spark, "outputs", data_dir))


def load_outputs(spark, data_dir):
    """Load the roster and the outputs of the current input version (written first if missing)."""
    loaded = outputs.load_outputs(spark, os.path.join(_stored(spark, data_dir).folder, "outputs"),
                                  employees=_tables(spark, data_dir).roster())
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                    F.lit(len(df.columns)).alias("column_count")) for name, df in loaded.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enrich_logs(spark, data_dir):
    """The enriched log as the scoring run wrote it."""
    return _stored(spark, data_dir).outputs["access_logs_enriched"]


def monthly_trend(spark, data_dir):
    return P.monthly_trend(_stored(spark, data_dir).scored)


def department_summary(spark, data_dir):
    return P.department_summary(_stored(spark, data_dir).scored)


def risk_level_counts(spark, data_dir):
    return P.risk_level_counts(_stored(spark, data_dir).risk_scores)


def riskiest_employees(spark, data_dir):
    return P.riskiest_employees(_stored(spark, data_dir).risk_scores)


# Investigation queries ------------------------------------------------------------

def executive_summary(spark, data_dir):
    r = _stored(spark, data_dir)
    return Q.executive_summary(r.scored, r.roster)


def risk_distribution(spark, data_dir):
    return Q.risk_distribution(_stored(spark, data_dir).risk_scores)


def daily_trend(spark, data_dir):
    return Q.daily_trend(_stored(spark, data_dir).scored_on_latest(TREND_DAYS), TREND_DAYS)


def top_risk_employees(spark, data_dir):
    return Q.top_risk_employees(_stored(spark, data_dir).risk_scores)


def anomalous_employees(spark, data_dir):
    return Q.anomalous_employees(_stored(spark, data_dir).risk_scores)


def department_deviation(spark, data_dir):
    return Q.department_deviation(_stored(spark, data_dir).risk_scores)


def departing_risk(spark, data_dir):
    return Q.departing_risk(_stored(spark, data_dir).risk_scores)


def after_hours_by_department(spark, data_dir):
    return Q.after_hours_by_department(_stored(spark, data_dir).scored)


def hourly_heatmap(spark, data_dir):
    return Q.hourly_heatmap(_stored(spark, data_dir).scored)


def suspicious_locations(spark, data_dir):
    r = _stored(spark, data_dir)
    return Q.suspicious_locations(r.scored, r.roster)


def weekend_activity(spark, data_dir):
    r = _stored(spark, data_dir)
    return Q.weekend_activity(r.scored, r.roster)


def top_downloaders(spark, data_dir):
    r = _stored(spark, data_dir)
    return Q.top_downloaders(r.scored, r.roster)


def large_downloads(spark, data_dir):
    r = _stored(spark, data_dir)
    return Q.large_downloads(r.scored, r.roster)


def share_copy_cascades(spark, data_dir):
    r = _stored(spark, data_dir)
    return Q.share_copy_cascades(r.scored, r.roster)


def confidential_access_log(spark, data_dir):
    run = _stored(spark, data_dir)
    return Q.confidential_access_log(run.scored, run.roster, run.accounts)


def cross_department_access(spark, data_dir):
    r = _stored(spark, data_dir)
    return Q.cross_department_access(r.scored, r.roster, _tables(spark, data_dir).access_policy)


def repeated_failures(spark, data_dir):
    r = _stored(spark, data_dir)
    return Q.repeated_failures(r.scored, r.roster)


def brute_force_days(spark, data_dir):
    return Q.brute_force_days(_stored(spark, data_dir).scored)


def department_leaderboard(spark, data_dir):
    return Q.department_leaderboard(_stored(spark, data_dir).scored)


def monthly_escalation(spark, data_dir):
    return Q.monthly_escalation(_stored(spark, data_dir).scored)


def weekly_change(spark, data_dir):
    return Q.weekly_change(_stored(spark, data_dir).scored)


def audit_trail(spark, data_dir):
    run = _stored(spark, data_dir)
    return Q.audit_trail(run.scored_of(AUDITED_EMPLOYEE), run.risk_scores, AUDITED_EMPLOYEE)


def peer_comparison(spark, data_dir):
    return Q.peer_comparison(_stored(spark, data_dir).risk_scores)


def exfiltration_events(spark, data_dir):
    r = _stored(spark, data_dir)
    return Q.exfiltration_events(r.scored, r.roster)


def delete_activity(spark, data_dir):
    r = _stored(spark, data_dir)
    return Q.delete_activity(r.scored, r.roster)


def department_risk_trend(spark, data_dir):
    r = _stored(spark, data_dir)
    return Q.department_risk_trend(r.scored, r.risk_scores)


def access_recertification(spark, data_dir):
    r, t = _stored(spark, data_dir), _tables(spark, data_dir)
    return Q.access_recertification(r.scored, r.roster, t.resource_types, t.access_policy)


def access_sessions(spark, data_dir):
    return sessions.access_sessions(_stored(spark, data_dir).scored)


def risk_explanations(spark, data_dir):
    """How many points each rule and each model feature contributes to every employee's score."""
    r = _stored(spark, data_dir)
    return explain_scores(r.scored, r.roster, r.accounts)


def incremental_scoring(spark, data_dir):
    """Every account's risk after each month; months scored by an earlier call are not read again."""
    folder = os.path.join(shared_folder(spark, "deliveries", data_dir), f"v{__version__}")
    return score_monthly(_tables(spark, data_dir).access_logs, ScoredDeliveries(spark, folder))


def role_baselines(spark, data_dir):
    r = _stored(spark, data_dir)
    return baselines.role_baselines(r.scored, r.roster)


def account_takeovers(spark, data_dir):
    return takeovers.account_takeovers(_stored(spark, data_dir).scored)


def concurrent_locations(spark, data_dir):
    return locations.concurrent_locations(_stored(spark, data_dir).scored)


def rolling_active_accounts(spark, data_dir):
    return activity.rolling_active_accounts(activity.daily_sketches(_stored(spark, data_dir).scored))


def alert_routing(spark, data_dir):
    r = _stored(spark, data_dir)
    return routing.alert_routing(V.active_alerts(r.scored, r.roster, r.risk_scores), r.roster)


def query_library_run(spark, data_dir):
    """Every investigation query over the written outputs; one result folder per query."""
    t = _tables(spark, data_dir)
    loaded = dict(_stored(spark, data_dir).outputs)
    loaded["employees"] = t.roster()
    return run_query_library(loaded, t.access_policy, shared_folder(spark, "query_library", data_dir))


# Dashboard -------------------------------------------------------------------

def event_measures(spark, data_dir):
    return V.event_measures(_stored(spark, data_dir).scored)


def employee_measures(spark, data_dir):
    return V.employee_measures(_stored(spark, data_dir).risk_scores)


def slice_access_logs(spark, data_dir):
    r = _stored(spark, data_dir)
    return V.slice_access_logs(r.scored_between(SLICE["start"], SLICE["end"]), r.roster, **SLICE)


def event_breakdown(spark, data_dir):
    return V.event_breakdown(_stored(spark, data_dir).events())


def suspicious_records(spark, data_dir):
    r = _stored(spark, data_dir)
    return V.suspicious_records(r.scored, r.roster)


def active_alerts(spark, data_dir):
    run = _stored(spark, data_dir)
    return V.active_alerts(run.scored, run.roster, run.risk_scores)


def after_hours_by_employee(spark, data_dir):
    r = _stored(spark, data_dir)
    return V.after_hours_by_employee(r.events(), r.roster)


def dataset_overview(spark, data_dir):
    run = _stored(spark, data_dir)
    return V.dataset_overview(run.scored, run.roster, run.risk_scores)


def volume_breaches(spark, data_dir):
    return V.volume_breaches(_stored(spark, data_dir).events())


def dashboard_refresh(spark, data_dir):
    """Every dashboard visual under the default slicers; one row per visual with its row count."""
    run = _stored(spark, data_dir).as_run()
    return refresh_dashboard(run, shared_folder(spark, "dashboard", data_dir))


# Streaming ---------------------------------------------------------------------

def _stream_paths(spark, job, data_dir):
    # A release may change the state layout or the scores, so each library
    # version keeps its own sink and checkpoint; reruns of one version resume.
    base = os.path.join(shared_folder(spark, job, data_dir), f"v{__version__}")
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def _stream_source(spark, data_dir):
    # As a pattern, the path may name a single file as well as a folder of files.
    return S.read_event_stream(spark, os.path.join(data_dir, "access_logs.parque[t]"))


def stream_score_events(spark, data_dir):
    sink, ck = _stream_paths(spark, "stream_score_events", data_dir)
    return S.stream_score_events(_stream_source(spark, data_dir), sink, ck)


def stream_suspicious_records(spark, data_dir):
    sink, ck = _stream_paths(spark, "stream_suspicious_records", data_dir)
    roster = _tables(spark, data_dir).roster()
    return S.stream_suspicious_records(_stream_source(spark, data_dir), roster, sink, ck)


def stream_brute_force_days(spark, data_dir):
    sink, ck = _stream_paths(spark, "stream_brute_force_days", data_dir)
    return S.stream_brute_force_days(_stream_source(spark, data_dir), sink, ck)


def stream_share_copy_cascades(spark, data_dir):
    sink, ck = _stream_paths(spark, "stream_share_copy_cascades", data_dir)
    roster = _tables(spark, data_dir).roster()
    return S.stream_share_copy_cascades(_stream_source(spark, data_dir), roster, sink, ck)


def stream_department_summary(spark, data_dir):
    sink, ck = _stream_paths(spark, "stream_department_summary", data_dir)
    return S.stream_department_summary(_stream_source(spark, data_dir), sink, ck)
