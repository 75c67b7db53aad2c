"""Batch runs of the whole query library and of the dashboard refresh.

Each result is written to its own folder with its row count taken by an
``Observation`` during the write; the returned DataFrame lists the results.
Independent writes run as concurrent Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
import os
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG, RiskConfig
from accesslens.plans import dashboards as V
from accesslens.plans import investigations as Q
from accesslens.plans import pipeline as P


def _write_all(results: dict[str, DataFrame], folder: str, label: str, concurrency: int = 8) -> DataFrame:
    """Write each result to ``folder/<name>``; the writes are independent Spark jobs.

    Most results are small, so one job at a time would leave most executors
    idle; up to ``concurrency`` jobs are submitted at once from driver
    threads and the scheduler shares the executors among them.
    """
    spark = next(iter(results.values())).sparkSession
    tag = uuid.uuid4().hex

    def write(item: tuple[int, tuple[str, DataFrame]]) -> tuple[str, int]:
        i, (name, df) = item
        obs = Observation(f"{label}_{tag}_{i}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            os.path.join(folder, name.replace("/", "__")))
        return name, int(obs.get["rows"])

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        rows = list(pool.map(write, enumerate(results.items())))
    return spark.createDataFrame(rows, f"{label} string, row_count bigint")


def query_library(events: DataFrame, roster: DataFrame, risk_scores: DataFrame, policy: DataFrame,
                  audited_employee: str = "EMP00100007", cfg: RiskConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """All investigation queries with default parameters over enriched events and the risk table."""
    return {
        "executive_summary": Q.executive_summary(events, roster, cfg),
        "risk_distribution": Q.risk_distribution(risk_scores),
        "daily_trend": Q.daily_trend(events, cfg=cfg),
        "top_risk_employees": Q.top_risk_employees(risk_scores),
        "anomalous_employees": Q.anomalous_employees(risk_scores),
        "department_deviation": Q.department_deviation(risk_scores, cfg=cfg),
        "departing_risk": Q.departing_risk(risk_scores),
        "after_hours_by_department": Q.after_hours_by_department(events),
        "hourly_heatmap": Q.hourly_heatmap(events, cfg),
        "suspicious_locations": Q.suspicious_locations(events, roster, cfg=cfg),
        "weekend_activity": Q.weekend_activity(events, roster, cfg=cfg),
        "top_downloaders": Q.top_downloaders(events, roster, cfg=cfg),
        "large_downloads": Q.large_downloads(events, roster, cfg=cfg),
        "share_copy_cascades": Q.share_copy_cascades(events, roster, cfg=cfg),
        "confidential_access_log": Q.confidential_access_log(events, roster, None, cfg=cfg),
        "cross_department_access": Q.cross_department_access(events, roster, policy, cfg),
        "repeated_failures": Q.repeated_failures(events, roster, cfg=cfg),
        "brute_force_days": Q.brute_force_days(events),
        "department_leaderboard": Q.department_leaderboard(events, cfg),
        "monthly_escalation": Q.monthly_escalation(events, cfg),
        "weekly_change": Q.weekly_change(events, cfg),
        "audit_trail": Q.audit_trail(events, None, audited_employee, cfg),
        "peer_comparison": Q.peer_comparison(risk_scores, cfg),
        "exfiltration_events": Q.exfiltration_events(events, roster, cfg=cfg),
        "delete_activity": Q.delete_activity(events, roster, cfg),
    }


def run_query_library(loaded: dict[str, DataFrame], policy: DataFrame, folder: str,
                      cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write every query of the library over loaded outputs; returns ``(query, row_count)``."""
    events = loaded["access_logs_enriched"]
    results = query_library(events, loaded["employees"], loaded["employee_risk_scores"], policy, cfg=cfg)
    return _write_all(results, folder, "query")


INVESTIGATION_LEVELS = {"investigation": {"levels": ["Critical", "High"]}}


def refresh_dashboard(run: P.ScoringRun, folder: str, departments=None,
                      levels=None, name_contains: str | None = None, start=None, end=None,
                      by_page: dict[str, dict] = INVESTIGATION_LEVELS,
                      cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recompute every dashboard visual for the chosen slicers; returns ``(visual, row_count)``.

    ``run`` is a scoring run, usually as written (``plans.store``). Scores
    come from the whole population and are never recomputed for a slice;
    the slicers choose employees, and the date range narrows events.
    ``by_page`` gives a page slicers of its own that replace the common ones
    of the same name; by default the investigation page shows Critical and
    High employees.
    """
    common = dict(start=start, end=end, departments=departments, levels=levels, name_contains=name_contains)
    visuals = {}
    for page in ("overview", "departments", "investigation"):
        slicers = {**common, **by_page.get(page, {})}
        chosen, events, scores = V.apply_slicers(run.roster, run.scored, run.risk_scores, cfg=cfg, **slicers)
        accounts = run.accounts.join(chosen.select("employee_id"), "employee_id", "left_semi")
        shown = V.dashboard_pages(events, chosen, scores, accounts, P.monthly_trend(events, cfg),
                                  P.department_summary(events, cfg), cfg)
        visuals |= {name: df for name, df in shown.items() if name.startswith(f"{page}/")}
    return _write_all(visuals, folder, "visual")
