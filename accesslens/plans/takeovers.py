"""Find accounts that someone got into after repeated failures, and what was moved next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def account_takeovers(events: DataFrame, min_failures: int = 3, hours: int = 24) -> DataFrame:
    """Successes that follow at least ``min_failures`` failures since the account's last success.

    ``events`` are distinct log rows; those not marked as failed are successes.
    Only failures of the last ``hours`` count, at most 24. Returns
    (employee_id, success_time, failures, first_failure, distinct_ips,
    same_address, moved_mb, highly_conf_accesses); the last two cover as many
    hours from the success on.

    Every failure belongs to the first success that isn't earlier. It is sought
    on the same day and then among the first successes of the days, so one
    task never needs more of an account than a day.
    """
    if not 0 < hours <= 24:
        raise ValueError("hours must be from 1 to 24")
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    known = events.where(F.col("employee_id").isNotNull()).withColumns(
        {"day": F.to_date("timestamp"), "failed": F.coalesce("access_failed", F.lit(False))})
    successes = known.where(~F.col("failed"))
    tomorrow = (successes.groupBy("employee_id", "day").agg(F.min("timestamp").alias("next_day_success"))
                .withColumn("day", F.date_sub("day", 1)))
    ahead = Window.partitionBy("employee_id", "day").orderBy("timestamp").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    failures = (known.select("employee_id", "day", "timestamp", "ip_address", "failed")
                .withColumn("same_day", F.min(F.when(~F.col("failed"), F.col("timestamp"))).over(ahead)).where("failed")
                .join(tomorrow, ["employee_id", "day"], "left")
                .withColumn("success_time", F.coalesce("same_day", "next_day_success"))
                .where(F.col("timestamp") >= F.col("success_time") - span))
    found = (failures.groupBy("employee_id", "success_time")
             .agg(F.count(F.lit(1)).alias("failures"), F.min("timestamp").alias("first_failure"),
                  F.collect_set("ip_address").alias("addresses")).where(F.col("failures") >= min_failures))

    # One row per second and address that matters, however many events an account has.
    moved = (successes.groupBy("employee_id", "day", "timestamp", "ip_address")
             .agg(F.coalesce(F.sum("download_size_mb"), F.lit(0.0)).alias("mb"),
                  F.count_if(F.coalesce(F.col("sensitivity_level") == "Highly Confidential", F.lit(False))).alias("confidential")))
    days = found.withColumn("day", F.explode(F.array(F.to_date("success_time"), F.date_add(F.to_date("success_time"), 1))))
    after = (moved.join(days, ["employee_id", "day"])
             .where((F.col("timestamp") >= F.col("success_time")) & (F.col("timestamp") < F.col("success_time") + span)))
    same = (F.col("timestamp") == F.col("success_time")) & F.coalesce(F.array_contains("addresses", F.col("ip_address")), F.lit(False))
    return (after.groupBy("employee_id", "success_time", "failures", "first_failure", F.size("addresses").cast("bigint").alias("distinct_ips"))
            .agg(F.max(same).alias("same_address"), F.sum("mb").alias("moved_mb"), F.sum("confidential").alias("highly_conf_accesses")))
