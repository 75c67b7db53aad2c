"""Blend the rule and anomaly signals into the final risk score and level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG, RiskConfig
from accesslens.functions.numeric import round_half_even


def composite_score(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """``(avg_rule_score/100 * w_rule + anomaly_score/100 * w_anomaly) * 100`` in this order."""
    return ((F.col("avg_rule_score") / 100.0 * cfg.rule_weight
             + F.col("anomaly_score") / 100.0 * cfg.anomaly_weight) * 100.0)


def risk_level(score: Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Level from the lower bounds of the bands; null score gives null."""
    expr = None
    for bound, name in cfg.level_bands:
        cond = score >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(cfg.lowest_level)))


def risk_levels(accounts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds ``risk_level`` from the unrounded composite score."""
    return accounts.withColumn("risk_level", risk_level(composite_score(cfg), cfg))


def blend_scores(accounts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds ``final_risk_score`` (composite, half-to-even to 2 decimals) and
    ``risk_level`` (from the unrounded composite, so a displayed 30.00 can be Low)."""
    return risk_levels(accounts.withColumn("final_risk_score", round_half_even(composite_score(cfg), 2)), cfg)
