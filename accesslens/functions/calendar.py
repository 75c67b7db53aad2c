"""Calendar fields derived from a wall-clock (TIMESTAMP_NTZ) event time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG, RiskConfig


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday_name(ts: Column | str) -> Column:
    """English weekday name, Monday to Sunday."""
    return F.date_format(_c(ts), "EEEE")


def is_weekend(ts: Column | str) -> Column:
    """Saturday or Sunday (``dayofweek`` is 1 for Sunday and 7 for Saturday)."""
    return F.dayofweek(_c(ts)).isin(1, 7)


def is_after_hours(hour: Column | str, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Outside ``[business_start, business_end)``: 09:00 is business time, 18:00 is not."""
    h = _c(hour)
    return (h < cfg.business_start_hour) | (h >= cfg.business_end_hour)


def month_label(col: Column | str) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(_c(col), "yyyy-MM")


def monday_week_label(col: Column | str) -> Column:
    """``YYYY-Www`` where weeks start on Monday and days before the year's first
    Monday are week 00 (the ``%W`` convention of ``strftime``)."""
    d = F.to_date(_c(col))
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.format_string("%d-W%02d", F.year(d), week)


def utc_event_time(ts: Column | str) -> Column:
    """The wall-clock time as a TIMESTAMP at the same UTC instant.

    Streaming watermarks and windows need TIMESTAMP rather than TIMESTAMP_NTZ;
    building it field by field in UTC keeps day windows on wall-clock
    midnights whatever the session time zone is.
    """
    t = _c(ts)
    return F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                            F.second(t), F.lit("UTC"))
