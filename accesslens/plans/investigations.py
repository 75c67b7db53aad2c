"""The investigation query library.

Inputs: ``events`` are distinct scored events (``score_events`` over
``distinct_events``), ``roster`` has one row per employee_id, and
``risk_scores`` is the employee risk table of the scoring run (one row per
roster employee). ``accounts`` is the per-account table of the run, unknown
accounts included.

Queries over roster employees aggregate events per account first and join
the roster afterwards, so partial aggregation absorbs busy accounts and the
join sees one row per account. Queries that return single events filter
first and join the roster to the few rows left. The roster is broadcast
only after a bounded count proves it small. Top-n queries end in
``orderBy(...).limit(n)``, which Spark runs as a per-partition top-n merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG, RiskConfig
from accesslens.functions.calendar import monday_week_label, month_label
from accesslens.functions.numeric import count_where, exact_mean, round_half_away
from accesslens.operators.joins import bounded_broadcast

HC = "Highly Confidential"


def _roster_cols(roster: DataFrame, cols, cfg: RiskConfig) -> DataFrame:
    return bounded_broadcast(roster.select("employee_id", *cols), cfg.max_broadcast_rows, same_rows_as=roster)


def with_roster(df: DataFrame, roster: DataFrame, cols, cfg: RiskConfig = DEFAULT_CONFIG,
                how: str = "inner") -> DataFrame:
    """``df`` joined to the given roster columns on employee_id (exact match).

    The roster's values replace same-named columns of ``df``.
    """
    return df.drop(*[c for c in cols if c in df.columns]).join(
        _roster_cols(roster, cols, cfg), "employee_id", how)


def _high_risk(cfg: RiskConfig) -> Column:
    return count_where(F.col("rule_score") >= cfg.high_risk_event_score)


def _r2_avg_score() -> Column:
    return round_half_away(F.avg("rule_score"), 2)


# Executive KPIs --------------------------------------------------------------

def executive_summary(events: DataFrame, roster: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row over the events of roster employees.

    Per-account partial sums first, a semi join to the roster, then a
    global aggregate; with no events the counts are 0 and the rest null.
    """
    per_account = (events.filter(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("n"),
        _high_risk(cfg).alias("hr"),
        F.sum("rule_score").cast("bigint").alias("rs"),
        F.count("rule_score").alias("rn"),
        F.sum("download_size_mb").alias("mb"),
        count_where(F.col("access_failed")).alias("failed"),
        count_where(F.col("is_after_hours")).alias("ah")))
    ids = bounded_broadcast(roster.select("employee_id"), cfg.max_broadcast_rows, same_rows_as=roster)
    joined = per_account.join(ids, "employee_id", "left_semi")
    return joined.agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_access_events"),
        F.coalesce(F.sum("hr"), F.lit(0)).cast("bigint").alias("high_risk_events"),
        round_half_away(F.try_divide(F.sum("rs").cast("double"), F.sum("rn").cast("double")), 2)
        .alias("avg_risk_score"),
        F.sum("mb").alias("total_data_downloaded_mb"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("bigint").alias("total_failed_attempts"),
        F.coalesce(F.sum("ah"), F.lit(0)).cast("bigint").alias("after_hours_events"))


def risk_distribution(risk_scores: DataFrame) -> DataFrame:
    """Share of the workforce per risk level; employees without events form the null group."""
    grouped = risk_scores.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("employee_count"),
        round_half_away(exact_mean("final_risk_score"), 2).alias("avg_score"))
    everyone = Window.partitionBy()
    return (grouped.withColumn(
        "pct_of_workforce",
        round_half_away(F.col("employee_count") * 100.0 / F.sum("employee_count").over(everyone), 1))
        .select("risk_level", "employee_count", "avg_score", F.col("pct_of_workforce").cast("double"))
        .orderBy(F.desc_nulls_last("avg_score"), "risk_level"))


def daily_trend(events: DataFrame, days: int = 30, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The latest ``days`` stored dates with events: active accounts, events, risk, volume."""
    return (events.groupBy("date").agg(
        F.countDistinct("employee_id").alias("active_users"),
        F.count(F.lit(1)).alias("total_events"),
        _high_risk(cfg).alias("high_risk_events"),
        _r2_avg_score().alias("avg_risk_score"),
        round_half_away(F.sum("download_size_mb"), 2).alias("total_mb_downloaded"))
        .orderBy(F.desc("date")).limit(days))


# Employee risk analytics -----------------------------------------------------

def top_risk_employees(risk_scores: DataFrame, n: int = 20) -> DataFrame:
    """The n highest final scores, nulls last, ties by employee_id."""
    return (risk_scores.orderBy(F.desc_nulls_last("final_risk_score"), "employee_id").limit(n)
            .select("employee_id", "full_name", "department", "role", "employment_status",
                    "final_risk_score", "risk_level", "anomaly_score", "total_events",
                    round_half_away("total_download_mb", 2).alias("total_download_mb"),
                    round_half_away(F.col("after_hours_pct") * 100.0, 1).alias("after_hours_pct"),
                    "foreign_ip_events", "is_anomaly"))


def anomalous_employees(risk_scores: DataFrame) -> DataFrame:
    """Every roster employee the model flags, most anomalous first."""
    return (risk_scores.filter(F.col("is_anomaly"))
            .select("employee_id", "full_name", "department", "role", "anomaly_score",
                    "final_risk_score", "risk_level", "total_download_mb", "foreign_ip_events",
                    "after_hours_pct", "failed_pct")
            .orderBy(F.desc("anomaly_score"), "employee_id"))


def _department_means(risk_scores: DataFrame, cfg: RiskConfig, **aggs: Column) -> DataFrame:
    means = risk_scores.filter(F.col("department").isNotNull()).groupBy("department").agg(
        *[c.alias(name) for name, c in aggs.items()])
    return bounded_broadcast(means, cfg.max_broadcast_rows)


def department_deviation(risk_scores: DataFrame, n: int = 30, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The n employees furthest above their roster department's mean final score.

    The mean is one grouped aggregate joined back on department, so each
    employee appears once and no department is gathered into one task.
    """
    means = _department_means(risk_scores, cfg, _dept_avg=exact_mean("final_risk_score"))
    return (risk_scores.join(means, "department", "inner")
            .withColumn("deviation_from_dept_avg", F.col("final_risk_score") - F.col("_dept_avg"))
            .orderBy(F.desc_nulls_last("deviation_from_dept_avg"), "employee_id").limit(n)
            .select("employee_id", "full_name", "department",
                    F.col("final_risk_score").alias("employee_risk_score"),
                    round_half_away("_dept_avg", 2).alias("dept_avg_risk"),
                    "deviation_from_dept_avg", "total_download_mb", "after_hours_pct"))


def departing_risk(risk_scores: DataFrame, min_score: float = 30.0) -> DataFrame:
    """Leaving or on-leave employees whose final score is strictly above ``min_score``."""
    return (risk_scores
            .filter(F.col("employment_status").isin("Terminating", "On_Leave")
                    & (F.col("final_risk_score") > F.lit(min_score)))
            .select("employee_id", "full_name", "department", "employment_status", "hire_date",
                    "final_risk_score", "risk_level", "total_download_mb", "highly_conf_accesses",
                    "share_events")
            .orderBy(F.desc("final_risk_score"), "employee_id"))


# Time-based patterns ---------------------------------------------------------

def after_hours_by_department(events: DataFrame) -> DataFrame:
    """After-hours share per stored department (null is its own group)."""
    return (events.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_events"),
        count_where(F.col("is_after_hours")).alias("after_hours_events"),
        _r2_avg_score().alias("avg_risk_score"))
        .withColumn("after_hours_pct",
                    round_half_away(F.col("after_hours_events") * 100.0 / F.col("total_events"), 1))
        .select("department", "total_events", "after_hours_events", "after_hours_pct", "avg_risk_score")
        .orderBy(F.desc("after_hours_pct"), F.asc_nulls_last("department")))


_WEEKDAY_ORDER = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def hourly_heatmap(events: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Events, mean score and high-risk events per stored (hour, weekday) present."""
    day_rank = F.array_position(F.array(*[F.lit(d) for d in _WEEKDAY_ORDER]), F.col("day_of_week"))
    return (events.groupBy("hour", "day_of_week").agg(
        F.count(F.lit(1)).alias("event_count"),
        _r2_avg_score().alias("avg_risk_score"),
        _high_risk(cfg).alias("high_risk_count"))
        .orderBy("hour", F.when(day_rank == 0, F.lit(99)).otherwise(day_rank), "day_of_week"))


def weekend_activity(events: DataFrame, roster: DataFrame, more_than: int = 5,
                     cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Roster employees with more than ``more_than`` weekend events."""
    per_account = (events.filter(F.col("is_weekend") & F.col("employee_id").isNotNull())
                   .groupBy("employee_id").agg(
                       F.count(F.lit(1)).alias("weekend_events"),
                       round_half_away(F.sum("download_size_mb"), 2).alias("weekend_downloads_mb"),
                       _r2_avg_score().alias("avg_risk_score"),
                       count_where(F.col("sensitivity_level") == HC).alias("highly_conf_accesses"))
                   .filter(F.col("weekend_events") > more_than))
    return (with_roster(per_account, roster, ["full_name", "department"], cfg)
            .select("employee_id", "full_name", "department", "weekend_events", "weekend_downloads_mb",
                    "avg_risk_score", "highly_conf_accesses")
            .orderBy(F.desc_nulls_last("weekend_downloads_mb"), "employee_id"))


def daily_share_copy(events: DataFrame, min_events: int = 3) -> DataFrame:
    """Per (account, calendar day of timestamp): SHARE or COPY counts, volume, resources, top score."""
    return (events.filter(F.col("action").isin("SHARE", "COPY") & F.col("employee_id").isNotNull())
            .groupBy("employee_id", F.to_date("timestamp").alias("event_date")).agg(
                F.count(F.lit(1)).alias("share_copy_events"),
                F.sum("download_size_mb").alias("total_mb"),
                F.countDistinct("resource_type").alias("unique_resources"),
                F.max("rule_score").alias("max_risk_score"))
            .filter(F.col("share_copy_events") >= min_events))


def share_copy_cascades(events: DataFrame, roster: DataFrame, min_events: int = 3,
                        cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days on which a roster employee shared or copied at least ``min_events`` times."""
    days = daily_share_copy(events, min_events)
    return (with_roster(days, roster, ["full_name", "department"], cfg)
            .select("employee_id", "full_name", "department", "event_date", "share_copy_events",
                    "total_mb", "unique_resources", "max_risk_score")
            .orderBy(F.desc("share_copy_events"), "employee_id", "event_date"))


# Data exfiltration -----------------------------------------------------------

def suspicious_locations(events: DataFrame, roster: DataFrame, n: int = 30,
                         cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The n busiest (employee, location) pairs among foreign, proxy or unknown locations."""
    pairs = (events.filter(F.col("location").isin(*cfg.suspicious_locations) & F.col("employee_id").isNotNull())
             .groupBy("employee_id", "location").agg(
                 F.count(F.lit(1)).alias("event_count"),
                 _r2_avg_score().alias("avg_risk_score"),
                 F.sum("download_size_mb").alias("total_mb"),
                 F.countDistinct("ip_address").alias("distinct_ips"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))
    return (with_roster(pairs, roster, ["full_name", "department"], cfg)
            .orderBy(F.desc("event_count"), "employee_id", "location").limit(n)
            .select("employee_id", "full_name", "department", "location", "event_count", "avg_risk_score",
                    "total_mb", "distinct_ips", "first_seen", "last_seen"))


def top_downloaders(events: DataFrame, roster: DataFrame, n: int = 20,
                    cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The n roster employees moving the most data by downloads, copies and shares."""
    per_account = (events.filter(F.col("action").isin(*cfg.transfer_actions)
                                 & (F.col("download_size_mb") > 0) & F.col("employee_id").isNotNull())
                   .groupBy("employee_id").agg(
                       F.count(F.lit(1)).alias("download_events"),
                       round_half_away(F.sum("download_size_mb"), 2).alias("total_mb"),
                       round_half_away(F.max("download_size_mb"), 2).alias("max_single_mb"),
                       round_half_away(exact_mean("download_size_mb"), 2).alias("avg_mb_per_event"),
                       count_where(F.col("sensitivity_level") == HC).alias("confidential_downloads")))
    return (with_roster(per_account, roster, ["full_name", "department", "employment_status"], cfg)
            .orderBy(F.desc("total_mb"), "employee_id").limit(n)
            .select("employee_id", "full_name", "department", "employment_status", "download_events",
                    "total_mb", "max_single_mb", "avg_mb_per_event", "confidential_downloads"))


def large_downloads(events: DataFrame, roster: DataFrame, min_mb: float = 100.0,
                    cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every event of a roster employee that moved more than ``min_mb``, largest first."""
    big = events.filter(F.col("download_size_mb") > F.lit(min_mb))
    return (with_roster(big, roster, ["full_name", "department"], cfg)
            .select("log_id", "employee_id", "full_name", "department", "timestamp", "resource_type",
                    "sensitivity_level", "action", "location",
                    round_half_away("download_size_mb", 2).alias("download_size_mb"),
                    "rule_score", "is_after_hours", "ip_address")
            .orderBy(F.desc("download_size_mb"), "log_id", "timestamp"))


def confidential_access_log(events: DataFrame, roster: DataFrame, accounts: DataFrame | None = None,
                            n: int = 50, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The n highest-scoring transfers or deletions of highly confidential resources.

    ``risk_level`` comes from ``accounts``, or from the events themselves
    when they are enriched and no account table is given.
    """
    hits = events.filter((F.col("sensitivity_level") == HC)
                         & F.col("action").isin("DOWNLOAD", "SHARE", "COPY", "DELETE"))
    top = (with_roster(hits, roster, ["full_name", "department", "role"], cfg)
           .orderBy(F.desc("rule_score"), F.desc("timestamp"), "log_id", F.desc("download_size_mb"))
           .limit(n))
    if accounts is not None:
        levels = bounded_broadcast(accounts.select("employee_id", "risk_level"), cfg.max_broadcast_rows,
                                   same_rows_as=accounts)
        top = top.join(levels, "employee_id", "left")
    return (top
            .select("log_id", "timestamp", "employee_id", "full_name", "department", "role",
                    "resource_type", "action", "location", "is_after_hours", "download_size_mb",
                    "rule_score", "risk_level")
            .orderBy(F.desc("rule_score"), F.desc("timestamp"), "log_id", F.desc("download_size_mb")))


def cross_department_access(events: DataFrame, roster: DataFrame, policy: DataFrame,
                            cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accesses by roster employees to resource types their department should not open.

    Events are cut to the policy's resource types by a broadcast semi join,
    aggregated per (account, resource type), then matched on the exact
    (roster department, resource type) pair.
    """
    pairs = policy.select("department", "resource_type").distinct()
    pairs_b = bounded_broadcast(pairs, 100_000)
    types_b = bounded_broadcast(pairs.select("resource_type").distinct(), 100_000)
    per_pair = (events.filter(F.col("employee_id").isNotNull())
                .join(types_b, "resource_type", "left_semi")
                .groupBy("employee_id", "resource_type").agg(
                    F.count(F.lit(1)).alias("access_count"),
                    _r2_avg_score().alias("avg_risk_score"),
                    F.sum("download_size_mb").alias("total_mb")))
    joined = with_roster(per_pair, roster, ["full_name", "department"], cfg)
    return (joined.join(pairs_b, ["department", "resource_type"], "left_semi")
            .select("employee_id", "full_name", F.col("department").alias("employee_dept"),
                    "resource_type", "access_count", "avg_risk_score", "total_mb")
            .orderBy(F.desc("avg_risk_score"), "employee_id", "resource_type"))


# Authentication and access failures -------------------------------------------

def repeated_failures(events: DataFrame, roster: DataFrame, min_failures: int = 3,
                      cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Roster employees with at least ``min_failures`` failed accesses."""
    per_account = (events.filter(F.col("access_failed") & F.col("employee_id").isNotNull())
                   .groupBy("employee_id").agg(
                       F.count(F.lit(1)).alias("failed_attempts"),
                       F.countDistinct(F.to_date("timestamp")).alias("days_with_failures"),
                       F.countDistinct("ip_address").alias("distinct_ips"),
                       F.countDistinct("resource_type").alias("resources_attempted"),
                       F.max("timestamp").alias("last_failure"))
                   .filter(F.col("failed_attempts") >= min_failures))
    return (with_roster(per_account, roster, ["full_name", "department"], cfg)
            .select("employee_id", "full_name", "department", "failed_attempts", "days_with_failures",
                    "distinct_ips", "resources_attempted", "last_failure")
            .orderBy(F.desc("failed_attempts"), "employee_id"))


def brute_force_days(events: DataFrame, min_failures: int = 3) -> DataFrame:
    """Account-days (calendar day of timestamp) with at least ``min_failures`` failures, any account."""
    return (events.filter(F.col("access_failed"))
            .groupBy("employee_id", F.to_date("timestamp").alias("event_date")).agg(
                F.count(F.lit(1)).alias("fail_count"),
                F.min("timestamp").alias("window_start"),
                F.max("timestamp").alias("window_end"),
                F.countDistinct("ip_address").alias("distinct_ips"),
                F.countDistinct("resource_type").alias("distinct_resources"))
            .filter(F.col("fail_count") >= min_failures)
            .orderBy(F.desc("fail_count"), F.asc_nulls_last("employee_id"), "event_date"))


# Departments -------------------------------------------------------------------

def department_leaderboard(events: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored departments ranked by mean rule score."""
    return (events.groupBy("department").agg(
        F.countDistinct("employee_id").alias("employees"),
        F.count(F.lit(1)).alias("total_events"),
        _r2_avg_score().alias("avg_risk_score"),
        _high_risk(cfg).alias("high_risk_events"),
        round_half_away(F.sum("download_size_mb"), 2).alias("total_downloads_mb"),
        count_where(F.col("is_after_hours")).alias("after_hours_events"),
        count_where(F.col("location").isin(*cfg.hostile_locations)).alias("suspicious_location_events"))
        .orderBy(F.desc_nulls_last("avg_risk_score"), F.asc_nulls_last("department")))


# Trends ------------------------------------------------------------------------

def monthly_escalation(events: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Month-by-month activity, months taken from the event timestamps."""
    return (events.groupBy(month_label("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("total_events"),
        _high_risk(cfg).alias("high_risk_events"),
        _r2_avg_score().alias("avg_risk_score"),
        round_half_away(F.sum("download_size_mb"), 2).alias("total_downloads_mb"),
        F.countDistinct("employee_id").alias("active_employees"),
        count_where(F.col("access_failed")).alias("failed_attempts"))
        .orderBy("month"))


def weekly_change(events: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly rounded mean score and its change from the previous week present.

    The window runs over the grouped weeks only, a few dozen rows a year.
    """
    weeks = events.groupBy(monday_week_label("timestamp").alias("week")).agg(
        _r2_avg_score().alias("avg_risk_score"),
        F.count(F.lit(1)).alias("total_events"),
        _high_risk(cfg).alias("high_risk_events"))
    prev = F.lag("avg_risk_score").over(Window.partitionBy().orderBy("week"))
    change = F.col("avg_risk_score") - F.col("_prev")
    return (weeks.withColumn("_prev", prev)
            .withColumn("risk_change_wow", round_half_away(change, 2))
            .withColumn("risk_pct_change",
                        round_half_away(F.try_divide(change, F.col("_prev")) * 100.0, 1))
            .select("week", "avg_risk_score", "total_events", "high_risk_events", "risk_change_wow",
                    "risk_pct_change")
            .orderBy("week"))


# Investigation -----------------------------------------------------------------

def audit_trail(events: DataFrame, accounts: DataFrame | None, employee_id: str,
                cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every event of one account, newest first, with the account's risk level.

    The level comes from ``accounts``, any table with one row per
    employee_id and a ``risk_level`` (the employee risk table, or the
    per-account table when accounts off the roster should keep theirs); its
    one row for this id is broadcast. Without it, enriched events carry the
    level themselves.
    """
    trail = events.filter(F.col("employee_id") == F.lit(employee_id))
    if accounts is not None:
        level = accounts.filter(F.col("employee_id") == F.lit(employee_id)).select("employee_id", "risk_level")
        trail = trail.join(F.broadcast(level), "employee_id", "left")
    return (trail
            .select("log_id", "timestamp", "resource_type", "sensitivity_level", "action", "location",
                    "ip_address", "device_type", "download_size_mb", "session_duration_min",
                    "access_failed", "is_after_hours", "is_weekend", "rule_score", "risk_level")
            .orderBy(F.desc("timestamp"), "log_id"))


def peer_comparison(risk_scores: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Critical and High employees against the means of their roster department."""
    means = _department_means(
        risk_scores, cfg,
        dept_avg_risk=round_half_away(exact_mean("final_risk_score"), 2),
        dept_avg_download=round_half_away(exact_mean("total_download_mb"), 2),
        dept_avg_after_hrs=round_half_away(exact_mean("after_hours_pct"), 4))
    ratio = F.try_divide(F.col("final_risk_score"),
                         F.when(F.col("dept_avg_risk") != 0, F.col("dept_avg_risk")))
    return (risk_scores.filter(F.col("risk_level").isin("Critical", "High"))
            .join(means, "department", "inner")
            .withColumn("risk_vs_dept_ratio", round_half_away(ratio, 2))
            .select("employee_id", "full_name", "department", "final_risk_score", "total_download_mb",
                    "after_hours_pct", "dept_avg_risk", "dept_avg_download", "dept_avg_after_hrs",
                    "risk_vs_dept_ratio")
            .orderBy(F.desc_nulls_last("risk_vs_dept_ratio"), "employee_id"))


def exfiltration_events(events: DataFrame, roster: DataFrame, min_mb: float = 50.0,
                        cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Single after-hours transfers of (highly) confidential data above ``min_mb``."""
    hits = events.filter(F.col("is_after_hours")
                         & F.col("sensitivity_level").isin("Confidential", HC)
                         & F.col("action").isin(*cfg.transfer_actions)
                         & (F.col("download_size_mb") > F.lit(min_mb)))
    return (with_roster(hits, roster, ["full_name", "department"], cfg)
            .select("log_id", "timestamp", "employee_id", "full_name", "department", "resource_type",
                    "action", "location", round_half_away("download_size_mb", 2).alias("download_mb"),
                    "rule_score")
            .orderBy(F.desc("rule_score"), F.desc("download_mb"), "log_id"))


def delete_activity(events: DataFrame, roster: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deletions per roster employee."""
    per_account = (events.filter((F.col("action") == "DELETE") & F.col("employee_id").isNotNull())
                   .groupBy("employee_id").agg(
                       F.count(F.lit(1)).alias("delete_count"),
                       F.countDistinct("resource_type").alias("resources_deleted"),
                       count_where(F.col("sensitivity_level") == HC).alias("confidential_deletes"),
                       count_where(F.col("is_after_hours")).alias("after_hours_deletes"),
                       F.max("timestamp").alias("last_delete_event"),
                       _r2_avg_score().alias("avg_risk_score")))
    return (with_roster(per_account, roster, ["full_name", "department"], cfg)
            .select("employee_id", "full_name", "department", "delete_count", "resources_deleted",
                    "confidential_deletes", "after_hours_deletes", "last_delete_event", "avg_risk_score")
            .orderBy(F.desc("delete_count"), F.desc("confidential_deletes"), "employee_id"))


def department_risk_trend(events: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """Per month and roster department: employees with events and their mean final score.

    An employee counts once a month, however many events they have.
    """
    active = events.select(F.date_format("date", "yyyy-MM").alias("month"), "employee_id").distinct()
    people = risk_scores.where(F.col("department").isNotNull()).select("employee_id", "department", "final_risk_score")
    return (active.join(people, "employee_id").groupBy("month", "department")
            .agg(F.count(F.lit(1)).alias("active_employees"),
                 exact_mean("final_risk_score").alias("avg_final_risk_score")))


def access_recertification(events: DataFrame, roster: DataFrame, resource_types: DataFrame,
                           policy: DataFrame) -> DataFrame:
    """Who used which highly confidential resource types each month, for the managers who recertify access.

    A failed access is no use. ``first_month`` marks an employee's first
    month with the type, ``out_of_scope`` a type the access policy lists for
    their department.
    """
    secret = resource_types.where(F.col("sensitivity_level") == HC).select("resource_type")
    uses = (events.where(~F.coalesce("access_failed", F.lit(False))).join(secret, "resource_type", "left_semi")
            .groupBy(F.date_format("date", "yyyy-MM").alias("month"), "employee_id", "resource_type")
            .agg(F.count(F.lit(1)).alias("uses"), F.max("timestamp").alias("last_use")))
    earlier = Window.partitionBy("employee_id", "resource_type")
    people = roster.select("employee_id", "manager_id", "full_name", "department")
    listed = policy.select("department", "resource_type", F.lit(True).alias("listed"))
    return (uses.withColumn("first_month", F.col("month") == F.min("month").over(earlier)).join(people, "employee_id")
            .join(listed, ["department", "resource_type"], "left")
            .select("month", "manager_id", "employee_id", "full_name", "department", "resource_type", "uses", "last_use",
                    "first_month", F.coalesce("listed", F.lit(False)).alias("out_of_scope")))
