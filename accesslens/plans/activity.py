"""How many accounts were active in any range of days, from one small sketch per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sketches of 2^14 registers estimate within about 2% in 95 of 100 cases; small counts are exact.
SKETCH_BITS = 14


def daily_sketches(events: DataFrame) -> DataFrame:
    """(date, department, accounts): a distinct-count sketch of the accounts with events, by stored date and department.

    Sketches of later days can be appended as they come, and no range of days
    needs the events again. Events without a date or an account are left out.
    """
    # Sketches skip empty strings, hence the hash.
    return (events.where(F.col("date").isNotNull() & F.col("employee_id").isNotNull())
            .groupBy("date", "department").agg(F.hll_sketch_agg(F.xxhash64("employee_id"), SKETCH_BITS).alias("accounts")))


def _distinct(sketches: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0).cast("long"))


def active_accounts(sketches: DataFrame, first, last) -> DataFrame:
    """(department, active) for the days from ``first`` to ``last``, both included."""
    return (sketches.where(F.col("date").between(F.lit(first), F.lit(last)))
            .groupBy("department").agg(_distinct(F.col("accounts")).alias("active")))


def rolling_active_accounts(sketches: DataFrame, windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Active accounts in the days up to each day, for every department and for the whole company.

    Returns (date, scope, department, active_1d, active_7d, active_30d), one
    column per window. ``scope`` is ``department`` or ``company``; the company's
    rows have no department. There is a row for each calendar day, up to the
    last one with events, whose longest window holds any event. Accounts seen
    in several departments count once for the company.
    """
    scopes = sketches.withColumn("scope", F.lit("department")).unionByName(
        sketches.withColumn("scope", F.lit("company")).withColumn("department", F.lit(None).cast("string")))
    end = sketches.agg(F.max("date").alias("end"))
    day = F.explode(F.sequence("date", F.least("end", F.date_add("date", max(windows) - 1))))
    age = F.datediff("day", "date")
    return (scopes.join(F.broadcast(end)).withColumn("day", day).groupBy(F.col("day").alias("date"), "scope", "department")
            .agg(*[_distinct(F.when(age < w, F.col("accounts"))).alias(f"active_{w}d") for w in windows]))
