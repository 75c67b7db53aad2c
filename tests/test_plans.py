"""Physical plans: filters and columns reach the scan, no Python outside the forest, no cartesian products."""

import re

from accesslens import jobs
from accesslens.plans import pipeline as P


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    # The query reads the scored events the scoring run wrote for this input.
    text = plan(jobs.large_downloads(spark, sf0001))
    scan = [line for line in text.splitlines() if "FileScan" in line and "download_size_mb" in line][0]
    assert "GreaterThan(download_size_mb,100.0)" in scan
    assert "session_duration_min" not in scan and "final_risk_score" not in scan


def test_roster_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(jobs.weekend_activity(spark, sf0001))
    roster_scans = [line for line in text.splitlines() if "employees.parquet" in line or "full_name" in line]
    assert roster_scans
    assert "email" not in "".join(line for line in text.splitlines() if "ReadSchema" in line and "full_name" in line)


def test_no_python_or_cartesian_in_queries(spark, sf0001):
    for name in ["department_leaderboard", "suspicious_locations", "cross_department_access",
                 "repeated_failures", "weekly_change", "event_measures", "validate_inputs",
                 "prepare_access_logs", "dataset_overview", "volume_breaches", "peer_comparison",
                 "department_deviation", "active_alerts", "slice_access_logs", "executive_summary"]:
        text = plan(getattr(jobs, name)(spark, sf0001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_top_n_uses_take_ordered(spark, sf0001):
    text = plan(jobs.top_downloaders(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_trend_slice_and_trail_read_only_their_folders(spark, sf0001):
    for name, column in [("daily_trend", "date_month"), ("slice_access_logs", "time_month"), ("audit_trail", "account_group")]:
        filters = re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", plan(getattr(jobs, name)(spark, sf0001)))
        assert any(column in f for f in filters), name


def test_copies_are_looked_for_after_the_shuffle_alone(spark, sf0001):
    above, below = plan(jobs.score_events(spark, sf0001)).split("Exchange ")
    assert "Aggregate" in above and "Aggregate" not in below


def test_enriched_log_is_written_without_another_shuffle_or_sort(spark, sf0001):
    t = jobs._tables(spark, sf0001)
    text = plan(P.score_pipeline(t.employees, t.access_logs)["access_logs_enriched"])
    assert "Sort" not in text and "Exchange hashpartitioning" not in text and "rangepartitioning" not in text
