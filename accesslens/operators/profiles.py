"""Event scoring and per-account behaviour profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG, RiskConfig
from accesslens.functions.numeric import count_where, ratio_or, sum_or_zero
from accesslens.functions.rules import rule_score
from accesslens.schemas import PROFILE_COLUMNS


def score_events(events: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every event with its ``rule_score`` (0-100), computed from stored values."""
    return events.withColumn("rule_score", rule_score(cfg))


def _eq(column: str, value: str) -> Column:
    return F.col(column) == F.lit(value)


def _added() -> dict[str, Column]:
    """Profile columns that add up over disjoint sets of events."""
    return {
        "total_events": F.count(F.lit(1)),
        "after_hours_events": count_where(F.col("is_after_hours")),
        "weekend_events": count_where(F.col("is_weekend")),
        "failed_attempts": count_where(F.col("access_failed")),
        "total_download_mb": sum_or_zero("download_size_mb"),
        "highly_conf_accesses": count_where(_eq("sensitivity_level", "Highly Confidential")),
        "foreign_ip_events": count_where(_eq("location", "Foreign_IP")),
        "proxy_events": count_where(_eq("location", "Proxy")),
        "delete_events": count_where(_eq("action", "DELETE")),
        "share_events": count_where(_eq("action", "SHARE")),
        "sum_rule_score": F.sum("rule_score").cast("bigint"),
    }


def _largest() -> dict[str, Column]:
    """Profile columns of which the largest counts."""
    return {"max_single_download_mb": F.max("download_size_mb"), "max_rule_score": F.max("rule_score")}


def _named(columns: dict[str, Column]) -> list[Column]:
    return [c.alias(name) for name, c in columns.items()]


def employee_aggregates(scored: DataFrame) -> DataFrame:
    """One behaviour profile per non-null employee_id in the scored log.

    A single grouped aggregation; partial aggregation before the shuffle
    keeps a busy account from landing whole in one task.
    """
    profiles = (scored.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
                .agg(*_named(_added()), *_named(_largest()), F.countDistinct("resource_type").alias("unique_resources"),
                     F.avg("rule_score").alias("avg_rule_score")))
    return behaviour_ratios(profiles).select("employee_id", *PROFILE_COLUMNS)


def account_sums(scored: DataFrame) -> DataFrame:
    """What :func:`employee_aggregates` needs of some events, in a form that adds up over deliveries."""
    return (scored.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
            .agg(*_named(_added()), *_named(_largest()), F.collect_set("resource_type").alias("resource_types")))


def merge_account_sums(sums: DataFrame) -> DataFrame:
    """One row per account from the sums of several deliveries."""
    return sums.groupBy("employee_id").agg(
        *[F.sum(c).alias(c) for c in _added()], *[F.max(c).alias(c) for c in _largest()],
        F.array_distinct(F.flatten(F.collect_list("resource_types"))).alias("resource_types"))


def profiles_of_sums(sums: DataFrame) -> DataFrame:
    """The behaviour profiles of merged sums, as :func:`employee_aggregates` gives them for all events."""
    profiles = sums.withColumns({"unique_resources": F.size("resource_types").cast("bigint"),
                                 "avg_rule_score": F.col("sum_rule_score") / F.col("total_events")})
    return behaviour_ratios(profiles).select("employee_id", *PROFILE_COLUMNS)


def behaviour_ratios(profiles: DataFrame) -> DataFrame:
    """after_hours_pct, failed_pct and high_sens_pct on a 0-1 scale."""
    events = F.greatest(F.col("total_events"), F.lit(1))
    return profiles.withColumns({
        "after_hours_pct": ratio_or(F.col("after_hours_events"), events),
        "failed_pct": ratio_or(F.col("failed_attempts"), events),
        "high_sens_pct": ratio_or(F.col("highly_conf_accesses"), events),
    })


def feature_matrix(profiles: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """employee_id and the model features as doubles, nulls set to 0."""
    return profiles.select(
        "employee_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cfg.forest_features])


def standardized_features(profiles: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """z-scores of the model features with the population deviation.

    The 13 means and deviations come from one global aggregate and return
    to the plan as literals; a feature with zero deviation is 0 for everyone.
    """
    matrix = feature_matrix(profiles, cfg)
    feats = cfg.forest_features
    stats = matrix.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(feats)],
                       *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(feats)]).first()
    cols = []
    for i, c in enumerate(feats):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or sd is None or sd == 0.0:
            cols.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}"))
    return matrix.select("employee_id", *cols)
