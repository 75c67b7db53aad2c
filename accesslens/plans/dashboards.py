"""Data behind the three dashboard pages: measures, slicers, breakdowns and lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG, RiskConfig
from accesslens.functions import measures as M
from accesslens.functions.calendar import month_label
from accesslens.functions.numeric import count_where
from accesslens.operators.joins import bounded_broadcast
from accesslens.plans import investigations as Q
from accesslens.plans.investigations import with_roster
from accesslens.schemas import LOG_COLUMNS


def event_measures(events: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The event measures in one row (one aggregation over all distinct events)."""
    return M.evaluate(events, [
        M.total_access_events(), M.high_risk_events(cfg), M.avg_risk_score(), M.high_risk_rate(cfg),
        M.after_hours_events(), M.after_hours_rate(), M.weekend_events(), M.failed_access_attempts(),
        M.suspicious_location_events(cfg), M.total_downloads_mb(), M.high_risk_downloads_mb(cfg),
        M.exfiltration_risk_score(cfg), M.exfiltration_risk_mb(cfg)])


def employee_measures(risk_scores: DataFrame) -> DataFrame:
    """The employee measures in one row over the employee risk table."""
    return M.evaluate(risk_scores, [M.total_employees(), M.critical_employees(), M.high_risk_employees(),
                                    M.ml_anomalies()])


def select_employees(roster: DataFrame, departments=None, levels=None, name_contains: str | None = None,
                     risk_scores: DataFrame | None = None) -> DataFrame:
    """Roster employees chosen by department, risk level and a case-blind name search."""
    chosen = roster
    if departments is not None:
        chosen = chosen.filter(F.col("department").isin(*departments))
    if name_contains:
        chosen = chosen.filter(F.lower(F.col("full_name")).contains(name_contains.lower()))
    if levels is not None:
        if risk_scores is None:
            raise ValueError("a level slicer needs the employee risk table")
        chosen = chosen.join(risk_scores.filter(F.col("risk_level").isin(*levels)).select("employee_id"),
                             "employee_id", "left_semi")
    return chosen


def apply_slicers(roster: DataFrame, events: DataFrame, risk_scores: DataFrame | None = None,
                  start: dt.datetime | None = None, end: dt.datetime | None = None, departments=None,
                  levels=None, name_contains: str | None = None,
                  cfg: RiskConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """The dashboard's slicers: ``(chosen roster rows, their events, their risk rows)``.

    Department, level and name choose employees, and the choice reaches the
    events and the risk table through semi joins on the chosen ids (broadcast
    only when a bounded count proves them small). The time range
    ``[start, end)`` narrows events only; scores are never recomputed for a
    slice. Without a choice of employees no event is left out, those of
    unknown accounts included.
    """
    chosen = select_employees(roster, departments, levels, name_contains, risk_scores)
    out = events
    if start is not None:
        out = out.filter(F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        out = out.filter(F.col("timestamp") < F.lit(end).cast("timestamp_ntz"))
    if departments is None and levels is None and not name_contains:
        return chosen, out, risk_scores
    ids = bounded_broadcast(chosen.select("employee_id"), cfg.max_broadcast_rows, same_rows_as=chosen)
    out = out.join(ids, "employee_id", "left_semi")
    scores = None if risk_scores is None else risk_scores.join(ids, "employee_id", "left_semi")
    return chosen, out, scores


def slice_access_logs(events: DataFrame, roster: DataFrame, start: dt.datetime | None = None,
                      end: dt.datetime | None = None, departments=None, name_contains: str | None = None,
                      levels=None, risk_scores: DataFrame | None = None,
                      cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Events of the chosen employees within ``[start, end)``.

    The employee choice flows to the events; the time range narrows events
    only. The chosen ids reach the events through a semi join.
    """
    _, out, _ = apply_slicers(roster, events, risk_scores, start, end, departments, levels,
                              name_contains, cfg)
    return out.select(*LOG_COLUMNS)


def event_breakdown(events: DataFrame, dimensions=("location", "action", "sensitivity_level")) -> DataFrame:
    """Count and share of events per stored value of each dimension.

    The log is read once: events are counted per combination of values, and
    the few combinations are then counted per dimension. The share divides by
    the total of the grouped rows, a window over a handful of rows.
    """
    combined = events.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("n"))
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]))
    out = (combined.select(values.alias("of"), "n").groupBy("of.dimension", "of.value")
           .agg(F.sum("n").alias("events")))
    total = F.sum("events").over(Window.partitionBy("dimension"))
    return (out.withColumn("pct", F.col("events") * 100.0 / total)
            .select("dimension", "value", "events", F.col("pct").cast("double"))
            .orderBy("dimension", F.desc("events"), F.asc_nulls_last("value")))


def suspicious_records(events: DataFrame, roster: DataFrame, min_score: int | None = None,
                       cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Events of roster employees with a rule score of at least ``min_score``."""
    threshold = cfg.suspicious_record_score if min_score is None else min_score
    hits = events.filter(F.col("rule_score") >= threshold)
    return (with_roster(hits, roster, ["full_name", "department"], cfg)
            .select("log_id", "employee_id", "full_name", "department", "timestamp", "resource_type",
                    "action", "location", "download_size_mb", "rule_score"))


def active_alerts(events: DataFrame, roster: DataFrame, accounts: DataFrame, min_score: int | None = None,
                  levels=("Critical", "High"), cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Suspicious records of employees at the given risk levels, with their level."""
    flagged = bounded_broadcast(accounts.filter(F.col("risk_level").isin(*levels))
                                .select("employee_id", "risk_level"), cfg.max_broadcast_rows)
    return suspicious_records(events, roster, min_score, cfg).join(flagged, "employee_id", "inner").select(
        "log_id", "employee_id", "full_name", "department", "timestamp", "resource_type", "action",
        "location", "download_size_mb", "rule_score", "risk_level")


def after_hours_by_employee(events: DataFrame, roster: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """After-hours share (0-100, unrounded) of each roster employee's events."""
    per_account = (events.filter(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        count_where(F.col("is_after_hours")).alias("after_hours_events")))
    return (with_roster(per_account, roster, ["full_name", "department"], cfg)
            .withColumn("after_hours_pct", F.col("after_hours_events") * 100.0 / F.col("total_events"))
            .select("employee_id", "full_name", "department", "total_events", "after_hours_events",
                    F.col("after_hours_pct").cast("double")))


def dataset_overview(events: DataFrame, roster: DataFrame, risk_scores: DataFrame,
                     cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row describing the data set and the foreign events of Critical employees.

    ``risk_scores`` is the employee risk table, so only roster employees can
    be Critical. The roster figures are two scalars from one aggregate; the
    event figures come from one aggregate over the events tagged with the
    Critical employees.
    """
    people = roster.agg(F.count(F.lit(1)).alias("employees"),
                        F.countDistinct("department").alias("departments")).first()
    critical = bounded_broadcast(risk_scores.filter(F.col("risk_level") == "Critical")
                                 .select("employee_id", F.lit(True).alias("_critical")),
                                 cfg.max_broadcast_rows)
    tagged = events.join(critical, "employee_id", "left")
    return tagged.agg(
        F.lit(people["employees"]).cast("bigint").alias("employees"),
        F.lit(people["departments"]).cast("bigint").alias("departments"),
        F.count(F.lit(1)).alias("events"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("resource_type").alias("resource_types"),
        F.coalesce(F.sum("download_size_mb"), F.lit(0.0)).alias("total_mb"),
        count_where((F.col("location") == "Foreign_IP") & F.col("_critical")).alias("critical_foreign_ip_events"))


def volume_breaches(events: DataFrame, total_mb: float = 10000.0, monthly_mb: float = 500.0,
                    cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accounts above ``total_mb`` in total or ``monthly_mb`` per month on average.

    The month count is a scalar over the whole log; the per-account sums are
    one grouped aggregation.
    """
    months = events.agg(F.countDistinct(month_label("date"))).first()[0] or 0
    per_account = (events.filter(F.col("employee_id").isNotNull()).groupBy("employee_id")
                   .agg(F.coalesce(F.sum("download_size_mb"), F.lit(0.0)).alias("moved_mb")))
    avg = F.try_divide(F.col("moved_mb"), F.lit(float(months))) if months else F.lit(None).cast("double")
    return (per_account.withColumn("avg_monthly_mb", avg)
            .withColumn("over_total", F.col("moved_mb") > F.lit(total_mb))
            .withColumn("over_monthly", F.coalesce(F.col("avg_monthly_mb") > F.lit(monthly_mb), F.lit(False)))
            .filter(F.col("over_total") | F.col("over_monthly"))
            .select("employee_id", "moved_mb", "avg_monthly_mb", "over_total", "over_monthly")
            .orderBy(F.desc("moved_mb"), "employee_id"))


def dashboard_pages(events: DataFrame, roster: DataFrame, run_scores: DataFrame, accounts: DataFrame,
                    scored_monthly: DataFrame, scored_departments: DataFrame,
                    cfg: RiskConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Every visual's data set for the current slice, keyed ``page/visual``."""
    return {
        "overview/kpi_events": event_measures(events, cfg),
        "overview/kpi_employees": employee_measures(run_scores),
        "overview/monthly_trend": scored_monthly,
        "overview/risk_levels": Q.risk_distribution(run_scores),
        "overview/breakdowns": event_breakdown(events),
        "overview/active_alerts": active_alerts(events, roster, accounts, cfg=cfg),
        "departments/summary": scored_departments,
        "departments/leaderboard": Q.department_leaderboard(events, cfg),
        "departments/top_risk_employees": Q.top_risk_employees(run_scores),
        "departments/top_downloaders": Q.top_downloaders(events, roster, cfg=cfg),
        "investigation/suspicious_records": suspicious_records(events, roster, cfg=cfg),
        "investigation/after_hours_by_employee": after_hours_by_employee(events, roster, cfg),
    }
