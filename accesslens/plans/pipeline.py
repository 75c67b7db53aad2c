"""The scoring run: score events, profile accounts, find outliers, blend and write.

Stages on Spark: scan, distinct rows, rule score (one native expression;
written once as Parquet when read again), partial aggregation per account
and a shuffle by employee_id, a checkpoint of the account profiles, tree fitting in Python workers, a broadcast model,
scoring in Arrow batches, calibration from one aggregate and a bounded
quantile search, then the joins back onto the roster and the events. Only
the model and a handful of scalars reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG, RiskConfig
from accesslens.functions.calendar import month_label
from accesslens.functions.numeric import count_where, sum_or_zero
from accesslens.operators.blend import blend_scores
from accesslens.operators.forest import anomaly_scores
from accesslens.operators.joins import bounded_broadcast, row_count_at_most
from accesslens.operators.profiles import employee_aggregates, score_events
from accesslens.schemas import (ENRICHMENT_COLUMNS, LOG_COLUMNS, PROFILE_COLUMNS,
                                RISK_SCORE_COLUMNS)
from accesslens.sources import event_layout
from accesslens.sources.materialize import new_table
from accesslens.sources.outputs import load_outputs, write_outputs
from accesslens.sources.readers import distinct_events, roster


def account_risk(scored: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per profiled account: profile, anomaly result and blended score."""
    profiles = employee_aggregates(scored).checkpoint(eager=True)
    accounts = anomaly_scores(profiles, cfg, keep=PROFILE_COLUMNS, materialize=False)
    return blend_scores(accounts, cfg).select(
        "employee_id", *PROFILE_COLUMNS, "isolation_score", "anomaly_score", "is_anomaly",
        "final_risk_score", "risk_level")


def employee_risk_scores(roster_df: DataFrame, accounts: DataFrame,
                         cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The roster with each employee's profile and scores; nulls for employees without events."""
    return roster_df.join(accounts, "employee_id", "left").select(*RISK_SCORE_COLUMNS)


def enrich_logs(scored: DataFrame, accounts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every scored event with its account's final score, level and anomaly result."""
    scores = bounded_broadcast(accounts.select("employee_id", *ENRICHMENT_COLUMNS), cfg.max_broadcast_rows,
                               same_rows_as=accounts)
    return scored.join(scores, "employee_id", "left").select(*LOG_COLUMNS, "rule_score", *ENRICHMENT_COLUMNS)


def enrich_groups(log: DataFrame, accounts: DataFrame, groups: int, cfg: RiskConfig = DEFAULT_CONFIG) -> list[DataFrame]:
    """:func:`enrich_logs` for each group of accounts in a log laid out in ``groups`` groups.

    Each group opens its own folders of the log and joins its own accounts, few
    enough to broadcast, so the log is read once and not shuffled however many
    accounts there are.
    """
    path = new_table(log.sparkSession, "account_scores")
    (accounts.select("employee_id", *ENRICHMENT_COLUMNS, event_layout.group_of(F.col("employee_id"), groups).alias("account_group"))
     .repartition(groups, "account_group").write.partitionBy("account_group").parquet(path))
    scores = log.sparkSession.read.parquet(path)
    return [enrich_logs(log.where(F.col("account_group") == g), scores.where(F.col("account_group") == g), cfg) for g in range(groups)]


def monthly_trend(scored: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per ``yyyy-MM`` month of the stored date: events, high-risk events, mean score, volume."""
    return (scored.groupBy(month_label("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_events"),
                 count_where(F.col("rule_score") >= cfg.high_risk_event_score).alias("high_risk_events"),
                 F.avg("rule_score").alias("avg_risk_score"),
                 sum_or_zero("download_size_mb").alias("total_downloads"))
            .orderBy("month"))


def department_summary(scored: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per non-null stored department: events, mean score, high-risk events, volume."""
    return (scored.filter(F.col("department").isNotNull())
            .groupBy("department")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.avg("rule_score").alias("avg_risk_score"),
                 count_where(F.col("rule_score") >= cfg.high_risk_event_score).alias("high_risk_events"),
                 sum_or_zero("download_size_mb").alias("total_downloads"))
            .orderBy("department"))


def risk_level_counts(risk_scores: DataFrame) -> DataFrame:
    """Scored roster employees per level, most frequent first."""
    return (risk_scores.filter(F.col("risk_level").isNotNull())
            .groupBy("risk_level").agg(F.count(F.lit(1)).alias("employee_count"))
            .orderBy(F.desc("employee_count"), "risk_level"))


def riskiest_employees(risk_scores: DataFrame, n: int = 10) -> DataFrame:
    """The n roster employees with the highest final score, ties by employee_id."""
    return (risk_scores.filter(F.col("final_risk_score").isNotNull())
            .orderBy(F.desc("final_risk_score"), "employee_id").limit(n)
            .select("employee_id", "full_name", "department", "final_risk_score", "risk_level"))


@dataclass(frozen=True)
class ScoringRun:
    """Intermediate and final tables of one scoring run."""

    roster: DataFrame
    scored: DataFrame         # distinct events with rule_score
    accounts: DataFrame       # one row per profiled account
    risk_scores: DataFrame    # one row per roster employee
    account_groups: int = 1   # in the layout of materialised events
    log: DataFrame | None = None  # materialised events with their layout columns


def run_scoring(employees: DataFrame, logs: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG,
                materialize_events: bool = False, events_folder: str | None = None) -> ScoringRun:
    """Score, profile and model; the outputs are not written.

    ``materialize_events`` writes the distinct scored events as a Parquet
    table when later steps read them again (profiles, enrichment and the two
    summaries), so the log is shuffled once, survives lost executors, and later
    reads prune columns. The same shuffle lays the events out by month and
    account (see :mod:`accesslens.sources.event_layout`). The table goes to
    ``events_folder``, or else to the shared checkpoint folder.
    """
    roster_df = roster(employees)
    groups, log = 1, None
    if materialize_events:
        # Half the bound leaves room for uneven groups.
        laid_out, groups = event_layout.lay_out_distinct(logs, max(cfg.max_broadcast_rows // 2, 1))
        folder = events_folder or new_table(logs.sparkSession, "scored_events")
        log = event_layout.write_log(score_events(laid_out, cfg), folder)
        scored = log.drop(*event_layout.LAYOUT.fieldNames())
    else:
        scored = score_events(distinct_events(logs), cfg)
    accounts = account_risk(scored, cfg)
    return ScoringRun(roster_df, scored, accounts, employee_risk_scores(roster_df, accounts, cfg), groups, log)


def output_tables(run: ScoringRun, cfg: RiskConfig = DEFAULT_CONFIG) -> dict[str, DataFrame | list[DataFrame]]:
    """The four tables the scoring run writes.

    The enriched log keeps the order of the scored events. Materialised ones
    lie in ranges of accounts within a month, so Parquet's statistics let
    reads of one account's events skip most of the table without another sort.
    With too many accounts to broadcast at once, it comes in one piece for each
    group of accounts.
    """
    by_group = run.log is not None and run.account_groups > 1 and not row_count_at_most(run.accounts, cfg.max_broadcast_rows)
    return {
        "employee_risk_scores": run.risk_scores,
        "access_logs_enriched": enrich_groups(run.log, run.accounts, run.account_groups, cfg) if by_group
        else enrich_logs(run.scored, run.accounts, cfg),
        "monthly_trend": monthly_trend(run.scored, cfg),
        "department_summary": department_summary(run.scored, cfg),
    }


def score_pipeline(employees: DataFrame, logs: DataFrame,
                   cfg: RiskConfig = DEFAULT_CONFIG) -> dict[str, DataFrame | list[DataFrame]]:
    """The four output tables of a scoring run, not yet written.

    The distinct scored events are written once, so the tables share one
    distinct-rows shuffle however many of them are written or read.
    """
    return output_tables(run_scoring(employees, logs, cfg, materialize_events=True), cfg)


def run_report(counts: DataFrame, written_risk_scores: DataFrame) -> dict:
    """The scoring run's report: written row counts, level counts and the top 10."""
    return {
        "row_counts": {r["table_name"]: r["row_count"] for r in counts.collect()},
        "level_counts": [r.asDict() for r in risk_level_counts(written_risk_scores).collect()],
        "top_10": [r.asDict() for r in riskiest_employees(written_risk_scores, 10).collect()],
    }


def report_text(report: dict) -> str:
    """The report as lines of text for a job's output."""
    lines = [f"{name}: {rows} rows" for name, rows in report["row_counts"].items()]
    lines += ["risk levels: " + ", ".join(f"{r['risk_level']} {r['employee_count']}" for r in report["level_counts"])]
    lines += [f"{i}. {r['employee_id']} {r['final_risk_score']} {r['risk_level']}" for i, r in enumerate(report["top_10"], 1)]
    return "\n".join(lines)


def risk_scoring_run(employees: DataFrame, logs: DataFrame, output_dir: str,
                     cfg: RiskConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> tuple[DataFrame, dict]:
    """Run the whole scoring job and write its four tables to ``output_dir``.

    Returns the employee risk table as written, read back from storage, and
    a report with the written row counts, the level counts and the top 10.
    """
    run = run_scoring(employees, logs, cfg, materialize_events=True)
    counts = write_outputs(output_tables(run, cfg), output_dir, fmt)
    written = load_outputs(run.roster.sparkSession, output_dir, register=False)["employee_risk_scores"]
    return written, run_report(counts, written)
