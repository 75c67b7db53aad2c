"""The rule-based event score as one native Spark expression."""

from __future__ import annotations

from functools import reduce
from itertools import chain
from operator import add
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG, RiskConfig


def lookup_points(points: Mapping[str, int], col: str) -> Column:
    """Points of ``col`` in a literal map; values not in the map and nulls give 0."""
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in points.items()))
    return F.coalesce(F.try_element_at(m, F.col(col)), F.lit(0))


def flag_points(col: str, points: int) -> Column:
    """``points`` when the flag is true; false and null give 0."""
    return F.when(F.col(col), F.lit(points)).otherwise(F.lit(0))


def size_points(col: str, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Points for the transfer size: the first strictly exceeded tier; null and NaN give 0."""
    size = F.col(col)
    expr = None
    for bound, pts in cfg.size_tiers:
        cond = size > F.lit(bound)
        expr = F.when(cond, F.lit(pts)) if expr is None else expr.when(cond, F.lit(pts))
    return F.when(F.isnan(size), F.lit(0)).otherwise(expr.otherwise(F.lit(0)))


def rule_points(cfg: RiskConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The points an event gets for each rule, by the rule's name."""
    return {
        "sensitivity": lookup_points(cfg.sensitivity_points, "sensitivity_level"),
        "action": lookup_points(cfg.action_points, "action"),
        "location": lookup_points(cfg.location_points, "location"),
        "after_hours": flag_points("is_after_hours", cfg.after_hours_points),
        "weekend": flag_points("is_weekend", cfg.weekend_points),
        "failed": flag_points("access_failed", cfg.failed_points),
        "size": size_points("download_size_mb", cfg),
    }


def rule_score(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """``min(cap, sum of all rule points)`` as an int."""
    return F.least(F.lit(cfg.score_cap), reduce(add, rule_points(cfg).values())).cast("int")
