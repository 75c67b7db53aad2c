"""Boundaries of the investigation queries on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from accesslens.operators.profiles import score_events
from accesslens.plans import dashboards as V
from accesslens.plans import investigations as Q
from accesslens.plans import pipeline as P
from accesslens.sources.readers import distinct_events
from builders import logs, roster


def scored(spark, rows):
    return score_events(distinct_events(logs(spark, rows)))


def test_weekend_threshold_is_strict(spark):
    rows = [dict(log_id=f"A{i}", employee_id="EMP1", is_weekend=True) for i in range(5)]
    rows += [dict(log_id=f"B{i}", employee_id="EMP2", is_weekend=True) for i in range(6)]
    ros = roster(spark, [dict(employee_id="EMP1"), dict(employee_id="EMP2")])
    out = Q.weekend_activity(scored(spark, rows), ros).collect()
    assert [r["employee_id"] for r in out] == ["EMP2"]


def test_brute_force_days_split_at_midnight(spark):
    day = dt.datetime(2024, 3, 4, 12, 0)
    night = dt.datetime(2024, 3, 5, 23, 59, 50)
    rows = [dict(log_id=f"D{i}", employee_id="EMP1", access_failed=True, timestamp=day + dt.timedelta(seconds=i))
            for i in range(3)]
    rows += [dict(log_id=f"N{i}", employee_id="EMP1", access_failed=True, timestamp=night + dt.timedelta(seconds=5 * i))
             for i in range(3)]
    rows += [dict(log_id="U1", employee_id=None, access_failed=True)] * 3
    out = Q.brute_force_days(scored(spark, rows)).collect()
    assert [(r["employee_id"], r["event_date"], r["fail_count"]) for r in out] == [
        ("EMP1", dt.date(2024, 3, 4), 3)]


def test_repeats_count_once_and_resends_twice(spark):
    base = dict(log_id="R1", employee_id="EMP1", access_failed=True)
    rows = [base, base, dict(base, download_size_mb=7.0), dict(log_id="R2", employee_id="EMP1", access_failed=True)]
    out = Q.repeated_failures(scored(spark, rows), roster(spark, [{}])).first()
    assert out["failed_attempts"] == 3


def test_unknown_accounts_in_enrichment_not_in_summary(spark):
    rows = [dict(log_id="K1", employee_id="EMP1"), dict(log_id="K2", employee_id="CTR1"),
            dict(log_id="K3", employee_id=None)]
    ev = scored(spark, rows)
    ros = roster(spark, [{}, dict(employee_id="EMP2")])
    summary = Q.executive_summary(ev, ros).first()
    assert summary["total_access_events"] == 1 and summary["total_employees"] == 1
    board = {r["department"]: r["total_events"] for r in Q.department_leaderboard(ev).collect()}
    assert board == {"IT": 3}


def test_executive_summary_without_events(spark):
    ev = scored(spark, [dict(log_id="Z1", employee_id="CTR1")])
    row = Q.executive_summary(ev, roster(spark, [{}])).first()
    assert row["total_access_events"] == 0 and row["total_employees"] == 0
    assert row["avg_risk_score"] is None and row["total_data_downloaded_mb"] is None


def test_departing_threshold_is_strict(spark):
    scores = spark.createDataFrame(
        [("E1", "On_Leave", 30.0), ("E2", "Terminating", 30.01), ("E3", "Active", 90.0), ("E4", None, 80.0)],
        "employee_id string, employment_status string, final_risk_score double")
    for c in ["full_name", "department", "risk_level"]:
        scores = scores.withColumn(c, F.lit("x"))
    scores = scores.withColumns({"hire_date": F.lit(None).cast("date"), "total_download_mb": F.lit(0.0),
                                 "highly_conf_accesses": F.lit(0), "share_events": F.lit(0)})
    assert [r["employee_id"] for r in Q.departing_risk(scores).collect()] == ["E2"]


def test_slicer_parameters_only_remove_rows(spark):
    ros = roster(spark, [dict(employee_id="EMP1", full_name="Kai Ström", department="HR"),
                         dict(employee_id="EMP2", full_name="Nika Oak", department="Finance"),
                         dict(employee_id="EMP3", full_name="KAREN", department="Sales")])
    rows = [dict(log_id=f"S{i}", employee_id=e, timestamp=ts) for i, (e, ts) in enumerate([
        ("EMP1", dt.datetime(2024, 3, 1)), ("EMP2", dt.datetime(2024, 5, 31, 23, 59, 59)),
        ("EMP2", dt.datetime(2024, 6, 1)), ("EMP3", dt.datetime(2024, 4, 1))])]
    ev = distinct_events(logs(spark, rows))
    kw = dict(start=dt.datetime(2024, 3, 1), end=dt.datetime(2024, 6, 1), departments=["Finance", "HR"])
    upper = {r["log_id"] for r in V.slice_access_logs(ev, ros, name_contains="KA", **kw).collect()}
    lower = {r["log_id"] for r in V.slice_access_logs(ev, ros, name_contains="ka", **kw).collect()}
    assert upper == lower == {"S0", "S1"}
    wider = {r["log_id"] for r in V.slice_access_logs(ev, ros, name_contains="ka").collect()}
    assert lower <= wider


def test_event_breakdown_sums(spark, sf0001):
    from accesslens.sources.readers import AccessTables
    t = AccessTables.from_folder(spark, sf0001)
    ev = t.events()
    n = ev.count()
    out = V.event_breakdown(ev).groupBy("dimension").agg(F.sum("events").alias("e"), F.sum("pct").alias("p")).collect()
    for r in out:
        assert r["e"] == n and abs(r["p"] - 100.0) < 1e-9


def test_monthly_trend_totals(spark, sf0001):
    from accesslens.sources.readers import AccessTables
    t = AccessTables.from_folder(spark, sf0001)
    ev = score_events(t.events())
    assert P.monthly_trend(ev).agg(F.sum("total_events")).first()[0] == ev.count()
