"""Declared schemas of the inputs and outputs; reads apply them instead of inferring."""

from __future__ import annotations

from pyspark.sql import types as T

EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("manager_id", T.StringType()),
    T.StructField("employment_status", T.StringType()),
])

ACCESS_LOGS = T.StructType([
    T.StructField("log_id", T.StringType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("is_after_hours", T.BooleanType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("sensitivity_level", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("download_size_mb", T.DoubleType()),
    T.StructField("session_duration_min", T.IntegerType()),
    T.StructField("access_failed", T.BooleanType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("vpn_used", T.BooleanType()),
])

RESOURCE_TYPES = T.StructType([
    T.StructField("resource_type", T.StringType()),
    T.StructField("sensitivity_level", T.StringType()),
    T.StructField("description", T.StringType()),
])

ACCESS_POLICY = T.StructType([
    T.StructField("department", T.StringType()),
    T.StructField("resource_type", T.StringType()),
])

LOG_COLUMNS = tuple(ACCESS_LOGS.fieldNames())
EMPLOYEE_COLUMNS = tuple(EMPLOYEES.fieldNames())

# Per-account profile columns, in output order.
PROFILE_COLUMNS = (
    "total_events", "after_hours_events", "weekend_events", "failed_attempts",
    "total_download_mb", "max_single_download_mb", "highly_conf_accesses",
    "foreign_ip_events", "proxy_events", "delete_events", "share_events",
    "unique_resources", "avg_rule_score", "max_rule_score", "sum_rule_score",
    "after_hours_pct", "failed_pct", "high_sens_pct",
)

# Score columns attached to every enriched event.
ENRICHMENT_COLUMNS = ("final_risk_score", "risk_level", "anomaly_score", "is_anomaly")

# Columns of the employee risk table: roster, profile, model, blend.
RISK_SCORE_COLUMNS = EMPLOYEE_COLUMNS + PROFILE_COLUMNS + (
    "anomaly_score", "is_anomaly", "final_risk_score", "risk_level",
)

# Output tables of the scoring run.
ENRICHED_LOGS = T.StructType(list(ACCESS_LOGS.fields) + [
    T.StructField("rule_score", T.IntegerType()),
    T.StructField("final_risk_score", T.DoubleType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
])

_PROFILE_TYPES = {
    "total_events": T.LongType(), "after_hours_events": T.LongType(), "weekend_events": T.LongType(),
    "failed_attempts": T.LongType(), "total_download_mb": T.DoubleType(),
    "max_single_download_mb": T.DoubleType(), "highly_conf_accesses": T.LongType(),
    "foreign_ip_events": T.LongType(), "proxy_events": T.LongType(), "delete_events": T.LongType(),
    "share_events": T.LongType(), "unique_resources": T.LongType(), "avg_rule_score": T.DoubleType(),
    "max_rule_score": T.IntegerType(), "sum_rule_score": T.LongType(), "after_hours_pct": T.DoubleType(),
    "failed_pct": T.DoubleType(), "high_sens_pct": T.DoubleType(),
}

EMPLOYEE_RISK_SCORES = T.StructType(list(EMPLOYEES.fields) + [
    T.StructField(c, _PROFILE_TYPES[c]) for c in PROFILE_COLUMNS] + [
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("final_risk_score", T.DoubleType()),
    T.StructField("risk_level", T.StringType()),
])

MONTHLY_TREND = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("high_risk_events", T.LongType()),
    T.StructField("avg_risk_score", T.DoubleType()),
    T.StructField("total_downloads", T.DoubleType()),
])

DEPARTMENT_SUMMARY = T.StructType([
    T.StructField("department", T.StringType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("avg_risk_score", T.DoubleType()),
    T.StructField("high_risk_events", T.LongType()),
    T.StructField("total_downloads", T.DoubleType()),
])

OUTPUT_SCHEMAS = {
    "employee_risk_scores": EMPLOYEE_RISK_SCORES,
    "access_logs_enriched": ENRICHED_LOGS,
    "monthly_trend": MONTHLY_TREND,
    "department_summary": DEPARTMENT_SUMMARY,
}

# CSV options that keep values exactly as stored: blanks around values are
# data, and timestamps are written and read as wall-clock text.
CSV_OPTIONS = {
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
