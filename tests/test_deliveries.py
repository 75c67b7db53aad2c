"""Scoring by delivery against one run over the whole log."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F
import pytest

from accesslens.operators.profiles import score_events
from accesslens.plans.deliveries import ScoredDeliveries, score_monthly
from accesslens.plans.pipeline import account_risk
from accesslens.schemas import ACCESS_LOGS, PROFILE_COLUMNS
from accesslens.sources.readers import AccessTables, distinct_events

from builders import logs


def _close(a, b):
    return a == b or (isinstance(a, float) and a == pytest.approx(b, abs=1e-6))


@pytest.fixture
def history(spark, tmp_path):
    return ScoredDeliveries(spark, os.path.join(tmp_path, uuid.uuid4().hex))


@pytest.mark.parametrize("months", (3,))
def test_months_add_up_to_a_full_run(spark, odd, history, months):
    log = AccessTables.from_folder(spark, odd).access_logs.where(F.month("timestamp") <= months)
    found = score_monthly(log, history)
    before = found.count()
    last = {r["employee_id"]: r for r in history.scores().where(F.col("delivery") == f"2024-{months:02}").collect()}
    whole = account_risk(score_events(distinct_events(log))).collect()
    assert len(last) == len(whole) > 0
    for row in whole:
        got = last[row["employee_id"]]
        assert all(_close(row[c], got[c]) for c in (*PROFILE_COLUMNS, "anomaly_score", "final_risk_score", "risk_level")), row
    assert history.scored_log().count() == distinct_events(log).count()
    falls = (found.alias("a").join(found.alias("b"), "employee_id").where("a.month < b.month AND a.total_events > b.total_events"))
    assert falls.count() == 0
    # Handed in again, nothing changes.
    assert score_monthly(log, history).count() == before and len(history.record()) == months


def test_repeats_across_deliveries_count_once_and_a_stopped_run_leaves_nothing(spark, history):
    def at(day, n, **kw):
        return dict(log_id=f"LOG{n}", employee_id=f"EMP{n % 3}", timestamp=dt.datetime(2024, 1, day), **kw)

    first, second = [at(d, d) for d in range(1, 9)], [at(d, d) for d in range(6, 15)] + [at(7, 7, location="Proxy"), at(14, 14)]
    assert history.add("a", logs(spark, first))

    failing = logs(spark, second).withColumn("log_id", F.when(F.col("log_id") == "LOG14", F.raise_error(F.lit("stopped"))).otherwise(F.col("log_id")))
    with pytest.raises(Exception, match="stopped"):
        history.add("b", failing)
    assert [r["delivery"] for r in history.record()] == ["a"] and history.scored_log().count() == 8

    assert history.add("b", logs(spark, second)) and not history.add("b", logs(spark, second))
    whole = distinct_events(logs(spark, first + second))
    assert history.scored_log().select(*ACCESS_LOGS.fieldNames()).exceptAll(whole).count() == 0
    assert history.scored_log().count() == whole.count() == 15
    assert history.scores().where("delivery = 'b'").agg(F.sum("total_events")).first()[0] == 15


def test_empty_log(spark, history):
    assert score_monthly(spark.createDataFrame([], ACCESS_LOGS), history).count() == 0
    assert history.add("nothing", spark.createDataFrame([], ACCESS_LOGS))
    assert history.add("one", logs(spark, [{}])) and history.scores().count() == 1
