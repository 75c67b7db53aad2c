"""The written log's folders: filters return exactly the rows that a plain filter would."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import types as T

from accesslens.schemas import ACCESS_LOGS
from accesslens.sources import event_layout as L
from builders import logs

# Made-up events; the third row's date contradicts its timestamp, and the last two lack values.
ROWS = [dict(log_id="1", employee_id="A", timestamp=dt.datetime(2024, 1, 31, 23, 59, 59), date=dt.date(2024, 1, 31)),
        dict(log_id="2", employee_id="B", timestamp=dt.datetime(2024, 2, 1), date=dt.date(2024, 2, 1)),
        dict(log_id="3", employee_id="A", timestamp=dt.datetime(2024, 2, 9), date=dt.date(2023, 2, 9)),
        dict(log_id="4", employee_id="C", timestamp=dt.datetime(2024, 3, 1), date=dt.date(2024, 3, 1)),
        dict(log_id="5", employee_id=None, timestamp=None, date=dt.date(2024, 3, 2)),
        dict(log_id="6", employee_id="", timestamp=dt.datetime(2024, 3, 3), date=None)]


@pytest.fixture(scope="module")
def written(spark):
    folder = tempfile.mkdtemp(prefix="accesslens-layout-") + "/log"
    L.lay_out(logs(spark, ROWS), 3).write.partitionBy(*L.LAYOUT.fieldNames()).parquet(folder)
    return spark.read.schema(T.StructType(ACCESS_LOGS.fields + L.LAYOUT.fields)).parquet(folder)


def ids(df):
    return sorted(r["log_id"] for r in df.collect())


def test_nothing_is_lost(spark, written):
    assert sorted(map(str, written.select(*ACCESS_LOGS.fieldNames()).collect())) == sorted(map(str, logs(spark, ROWS).collect()))


def test_time_range(written):
    assert ids(written.where(L.in_time_range(dt.datetime(2024, 1, 31, 23, 59, 59), dt.datetime(2024, 3, 1)))) == ["1", "2", "3"]
    assert ids(written.where(L.in_time_range(dt.datetime(2024, 2, 1, 0, 0, 1), None))) == ["3", "4", "6"]
    assert len(ids(written.where(L.in_time_range(None, None)))) == 6


def test_stored_dates_and_accounts(written):
    assert ids(written.where(L.stored_since(dt.date(2024, 2, 1)))) == ["2", "4", "5"]
    for account, found in [("A", ["1", "3"]), ("B", ["2"]), ("", ["6"]), ("none", [])]:
        assert ids(written.where(L.of_account(account, 3))) == found


def test_copies_are_dropped_in_the_one_shuffle_that_lays_events_out(spark, monkeypatch):
    monkeypatch.setattr(L, "EVENTS_PER_TASK", 1)
    twice = logs(spark, ROWS + ROWS[::-1])
    distinct, groups = L.lay_out_distinct(twice)
    assert groups == 1 and sorted(map(str, distinct.select(*ACCESS_LOGS.fieldNames()).collect())) == sorted(map(str, logs(spark, ROWS).collect()))
    steps = distinct._jdf.queryExecution().executedPlan().toString().split("Exchange rangepartitioning(")
    assert len(steps) == 2 and "Exchange" not in steps[0]
    assert "Aggregate" in steps[0] and "Aggregate" not in steps[1]
    assert int(steps[1].split(", REPARTITION")[0].rsplit(" ", 1)[1].rstrip(")")) == 2 * len(ROWS) + 1


def test_groups_follow_the_number_of_events():
    assert L.account_groups(0) == L.account_groups(10_000) == 1 < L.account_groups(10**9) < L.account_groups(10**10)
