"""Dashboard measures as named aggregate columns.

Measures requested together on one table go into a single ``agg``; pass
grouping columns to :func:`evaluate` to get them per slice. Counts over no
rows are 0 and ratios with a zero denominator fall back to ``fallback``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG, RiskConfig
from accesslens.functions.numeric import count_where, ratio_or


def total_employees() -> Column:
    return F.countDistinct("employee_id").alias("total_employees")


def total_access_events() -> Column:
    return F.count(F.lit(1)).alias("total_access_events")


def high_risk_events(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    return count_where(F.col("rule_score") >= cfg.high_risk_event_score).alias("high_risk_events")


def avg_risk_score() -> Column:
    return F.avg("rule_score").alias("avg_risk_score")


def high_risk_rate(cfg: RiskConfig = DEFAULT_CONFIG, fallback: float | None = 0.0) -> Column:
    return ratio_or(count_where(F.col("rule_score") >= cfg.high_risk_event_score),
                    F.count(F.lit(1)), fallback).alias("high_risk_rate")


def critical_employees() -> Column:
    return count_where(F.col("risk_level") == "Critical").alias("critical_employees")


def high_risk_employees() -> Column:
    return count_where(F.col("risk_level").isin("Critical", "High")).alias("high_risk_employees")


def ml_anomalies() -> Column:
    return count_where(F.col("is_anomaly")).alias("ml_anomalies")


def after_hours_events() -> Column:
    return count_where(F.col("is_after_hours")).alias("after_hours_events")


def after_hours_rate(fallback: float | None = 0.0) -> Column:
    return ratio_or(count_where(F.col("is_after_hours")), F.count(F.lit(1)), fallback).alias("after_hours_rate")


def weekend_events() -> Column:
    return count_where(F.col("is_weekend")).alias("weekend_events")


def failed_access_attempts() -> Column:
    return count_where(F.col("access_failed")).alias("failed_access_attempts")


def suspicious_location_events(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    return count_where(F.col("location").isin(*cfg.suspicious_locations)).alias("suspicious_location_events")


def _mb_sum(cond: Column | None = None) -> Column:
    mb = F.col("download_size_mb")
    return F.coalesce(F.sum(mb if cond is None else F.when(cond, mb)), F.lit(0.0))


def total_downloads_mb() -> Column:
    return _mb_sum().alias("total_downloads_mb")


def high_risk_downloads_mb(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    return _mb_sum(F.col("location").isin(*cfg.hostile_locations)).alias("high_risk_downloads_mb")


def exfiltration_risk_score(cfg: RiskConfig = DEFAULT_CONFIG, fallback: float | None = 0.0) -> Column:
    hostile = _mb_sum(F.col("location").isin(*cfg.hostile_locations))
    total = _mb_sum()
    return ratio_or(hostile, total, fallback).alias("exfiltration_risk_score")


def exfiltration_risk_mb(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    return _mb_sum(F.col("location").isin(*cfg.suspicious_locations)).alias("exfiltration_risk_mb")


def evaluate(table: DataFrame, measures: list[Column], by: tuple[str, ...] = ()) -> DataFrame:
    """All ``measures`` over ``table`` in one aggregation, per ``by`` group if given."""
    return table.groupBy(*by).agg(*measures) if by else table.agg(*measures)
