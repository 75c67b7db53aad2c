"""Event preparation: re-derive the calendar, sensitivity, VPN and department
columns of the access log from their sources, and count contract violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG, RiskConfig
from accesslens.functions import calendar
from accesslens.operators.joins import bounded_broadcast
from accesslens.schemas import LOG_COLUMNS

DERIVED_COLUMNS = ("department", "date", "hour", "day_of_week", "is_weekend",
                   "is_after_hours", "sensitivity_level", "vpn_used")

_LOOKUP_ROWS = 100_000


def add_calendar_fields(logs: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG, prefix: str = "") -> DataFrame:
    """date, hour, weekday name and the weekend and after-hours flags from ``timestamp``."""
    ts = F.col("timestamp")
    return logs.withColumns({
        f"{prefix}date": F.to_date(ts),
        f"{prefix}hour": F.hour(ts),
        f"{prefix}day_of_week": calendar.weekday_name(ts),
        f"{prefix}is_weekend": calendar.is_weekend(ts),
        f"{prefix}is_after_hours": calendar.is_after_hours(F.hour(ts), cfg),
    })


def classify_sensitivity(logs: DataFrame, resource_types: DataFrame, prefix: str = "",
                         known_flag: str | None = None) -> DataFrame:
    """The catalogue's classification of ``resource_type``; null for any other value.

    ``known_flag`` names an extra column that is true where the type is in
    the catalogue and null elsewhere, from the same lookup join.
    """
    extra = [F.lit(True).alias(known_flag)] if known_flag else []
    lookup = (resource_types.dropDuplicates(["resource_type"])
              .select("resource_type", F.col("sensitivity_level").alias(f"{prefix}sensitivity_level"), *extra))
    if not prefix:
        logs = logs.drop("sensitivity_level")
    return logs.join(bounded_broadcast(lookup, _LOOKUP_ROWS), "resource_type", "left")


def flag_vpn(logs: DataFrame, prefix: str = "") -> DataFrame:
    """``vpn_used`` is location exactly 'VPN'; false when location is null."""
    return logs.withColumn(f"{prefix}vpn_used", F.coalesce(F.col("location") == "VPN", F.lit(False)))


def attach_department(logs: DataFrame, roster: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG,
                      prefix: str = "", known_flag: str | None = None) -> DataFrame:
    """The roster department of each event's account; null for unknown or null ids.

    ``known_flag`` names an extra column that is true where the account is on
    the roster and null elsewhere, from the same lookup join.
    """
    extra = [F.lit(True).alias(known_flag)] if known_flag else []
    depts = roster.select("employee_id", F.col("department").alias(f"{prefix}department"), *extra)
    if not prefix:
        logs = logs.drop("department")
    return logs.join(bounded_broadcast(depts, cfg.max_broadcast_rows, same_rows_as=roster), "employee_id", "left")


def rederive(logs: DataFrame, roster: DataFrame, resource_types: DataFrame,
             cfg: RiskConfig = DEFAULT_CONFIG, prefix: str = "derived_",
             known_flags: bool = False) -> DataFrame:
    """Stored columns plus ``<prefix><column>`` for each re-derived column.

    With ``known_flags`` the two lookups also add ``_type_known`` and
    ``_employee_known`` (true or null), so checks need no further joins.
    """
    out = add_calendar_fields(logs, cfg, prefix)
    out = classify_sensitivity(out, resource_types, prefix, "_type_known" if known_flags else None)
    out = flag_vpn(out, prefix)
    return attach_department(out, roster, cfg, prefix, "_employee_known" if known_flags else None)


def prepare_access_logs(events: DataFrame, roster: DataFrame, resource_types: DataFrame,
                        cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct events with every derived column recomputed from its source, in stored order."""
    out = rederive(events, roster, resource_types, cfg, prefix="derived_")
    return out.select(*[F.col(f"derived_{c}").alias(c) if c in DERIVED_COLUMNS else F.col(c)
                        for c in LOG_COLUMNS])


def _any_null(cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _outside(col: str, domain) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(*domain)


def contract_violations(employees: DataFrame, logs: DataFrame, resource_types: DataFrame,
                        cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (table_name, rule) with the number of stored rows breaking it.

    Rows are taken as stored, repeats included. Each table is checked in one
    pass: row flags first, then one aggregation keyed on the primary key that
    also yields the duplicate-key count.
    """
    ids = employees.select("employee_id").distinct()
    ids_b = bounded_broadcast(ids, cfg.max_broadcast_rows)

    emp = employees.join(
        ids_b.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("_manager_known")),
        "manager_id", "left")
    emp_flags = emp.select(
        "employee_id",
        _any_null([c for c in employees.columns if c != "manager_id"]).alias("null_value"),
        (F.col("manager_id").isNotNull() & F.col("_manager_known").isNull()).alias("orphan_manager"),
        (_outside("department", cfg.departments) | _outside("employment_status", cfg.statuses))
        .alias("out_of_domain"),
    )
    emp_counts = _keyed_counts(emp_flags, "employee_id", ["null_value", "orphan_manager", "out_of_domain"])

    roster_depts = employees.dropDuplicates(["employee_id"]).select("employee_id", "department")
    # One pass over the log: the two lookups of the re-derivation also say
    # whether the resource type and the account are known.
    logs_re = rederive(logs, roster_depts, resource_types, cfg, prefix="derived_", known_flags=True)
    mismatch = F.lit(False)
    for c in DERIVED_COLUMNS:
        mismatch = mismatch | ~F.col(c).eqNullSafe(F.col(f"derived_{c}"))
    log_flags = logs_re.select(
        "log_id",
        _any_null(LOG_COLUMNS).alias("null_value"),
        (F.col("employee_id").isNotNull() & F.col("_employee_known").isNull()).alias("orphan_employee"),
        ((F.col("resource_type").isNotNull() & F.col("_type_known").isNull())
         | _outside("sensitivity_level", cfg.sensitivity_levels)
         | _outside("action", cfg.actions)
         | _outside("location", cfg.locations)
         | _outside("device_type", cfg.devices)).alias("out_of_domain"),
        mismatch.alias("derived_mismatch"),
    )
    log_counts = _keyed_counts(log_flags, "log_id",
                               ["null_value", "orphan_employee", "out_of_domain", "derived_mismatch"])

    def long(counts: DataFrame, table: str, rules) -> DataFrame:
        pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
        return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)") \
            .select(F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint"))

    return long(emp_counts, "employees", ["duplicate_key", "null_value", "orphan_manager", "out_of_domain"]) \
        .unionByName(long(log_counts, "access_logs",
                          ["duplicate_key", "null_value", "orphan_employee", "out_of_domain",
                           "derived_mismatch"]))


def _keyed_counts(flags: DataFrame, key: str, rules) -> DataFrame:
    per_key = flags.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(r)).alias(r) for r in rules])
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).alias("duplicate_key"),
        *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in rules])
