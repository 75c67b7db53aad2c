"""Small hand-built access-log and roster rows for boundary tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from accesslens import schemas

_DEFAULT = dict(
    log_id="LOG1", employee_id="EMP1", department="IT", timestamp=dt.datetime(2024, 1, 2, 10, 0, 0),
    date=dt.date(2024, 1, 2), hour=10, day_of_week="Tuesday", is_weekend=False, is_after_hours=False,
    resource_type="General_File", sensitivity_level="Public", action="VIEW", location="Office",
    download_size_mb=0.0, session_duration_min=5, access_failed=False, ip_address="10.0.0.1",
    device_type="Laptop", vpn_used=False,
)


def log_row(**kw):
    row = dict(_DEFAULT)
    row.update(kw)
    return tuple(row[c] for c in schemas.LOG_COLUMNS)


def logs(spark, rows):
    return spark.createDataFrame([log_row(**r) for r in rows], schemas.ACCESS_LOGS)


def roster(spark, rows):
    base = dict(employee_id="EMP1", full_name="Test Person", email="t@corp.example", department="IT",
                role="Analyst", hire_date=dt.date(2020, 1, 1), manager_id=None, employment_status="Active")
    out = []
    for r in rows:
        d = dict(base)
        d.update(r)
        out.append(tuple(d[c] for c in schemas.EMPLOYEE_COLUMNS))
    return spark.createDataFrame(out, schemas.EMPLOYEES)
