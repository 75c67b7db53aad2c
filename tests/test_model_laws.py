"""Laws of the model-dependent queries over a real data set, where no SQL can state the values."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens import jobs
from accesslens.schemas import PROFILE_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_set(request, data_root):
    """A data set at scale and the small one with nulls, repeats and repeated keys."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data set")
    return path


@pytest.fixture(scope="module")
def risk(spark, data_set):
    return jobs.risk_scoring_run(spark, data_set).toPandas()


def _half_even(x: float) -> float:
    return float(np.rint(x * 100.0) / 100.0)


def _level(c: float) -> str:
    return "Critical" if c >= 70 else "High" if c >= 50 else "Medium" if c >= 30 else "Low"


def test_risk_table_follows_from_its_inputs(spark, data_set, risk):
    roster_ids = spark.read.parquet(f"{data_set}/employees.parquet").select("employee_id").distinct().count()
    assert len(risk) == roster_ids == risk["employee_id"].nunique()
    scored = risk[risk["avg_rule_score"].notna()]
    for row in scored.itertuples():
        composite = (row.avg_rule_score / 100 * 0.6 + row.anomaly_score / 100 * 0.4) * 100
        assert row.final_risk_score == _half_even(composite)
        assert row.risk_level == _level(composite)
    unscored = risk[risk["avg_rule_score"].isna()]
    assert unscored[["final_risk_score", "risk_level", "anomaly_score", "is_anomaly"]].isna().all().all()

    aggregates = jobs.employee_aggregates(spark, data_set).toPandas().set_index("employee_id")
    mine = scored.set_index("employee_id")[list(PROFILE_COLUMNS)]
    theirs = aggregates.loc[mine.index, list(PROFILE_COLUMNS)]
    np.testing.assert_allclose(mine.to_numpy(dtype=float), theirs.to_numpy(dtype=float), rtol=1e-12)

    counts = {r["risk_level"]: r["employee_count"] for r in jobs.risk_level_counts(spark, data_set).collect()}
    assert counts == scored["risk_level"].value_counts().to_dict()


def test_anomaly_scores_laws(spark, data_set):
    res = jobs.anomaly_scores(spark, data_set).toPandas()
    n = len(res)
    assert n == jobs.employee_aggregates(spark, data_set).count()
    assert res["anomaly_score"].between(0, 100).all() and res["anomaly_score"].max() == 100.0
    flagged, rest = res[res.is_anomaly], res[~res.is_anomaly]
    assert flagged["anomaly_score"].min() >= rest["anomaly_score"].max()
    assert abs(len(flagged) - 0.08 * n) <= max(2, 0.01 * n)


def test_approximate_flags_within_rank_error(spark, data_set):
    res = jobs.approx_anomaly_flags(spark, data_set).toPandas().sort_values("isolation_score", ascending=False)
    n = len(res)
    flags = res["is_anomaly"].to_numpy()
    top = math.floor(0.075 * n)
    assert flags[:top].all()
    assert not flags[math.ceil(0.085 * n):].any()


def test_enriched_events_carry_their_accounts_values(spark, data_set):
    enriched = jobs.enrich_logs(spark, data_set)
    distinct = spark.read.parquet(f"{data_set}/access_logs.parquet").distinct().count()
    assert enriched.count() == distinct
    four = ("final_risk_score", "risk_level", "anomaly_score", "is_anomaly")
    per_account = (enriched.filter(F.col("employee_id").isNotNull()).groupBy("employee_id")
                   .agg(F.countDistinct(F.to_json(F.struct(*four))).alias("versions")))
    assert per_account.filter(F.col("versions") > 1).count() == 0
    nulls = enriched.filter(F.col("employee_id").isNull())
    assert nulls.filter(F.col("final_risk_score").isNotNull() | F.col("risk_level").isNotNull()).count() == 0


def test_ranked_lists_leave_out_no_higher_score(spark, data_set, risk):
    scored = risk[risk["final_risk_score"].notna()]
    top = jobs.top_risk_employees(spark, data_set).toPandas()
    assert len(top) == min(20, len(scored))
    assert scored[~scored.employee_id.isin(top.employee_id)]["final_risk_score"].max() <= top["final_risk_score"].min()
    ten = jobs.riskiest_employees(spark, data_set).toPandas()
    assert list(ten["employee_id"]) == list(top["employee_id"][:10])
    flagged = jobs.anomalous_employees(spark, data_set).toPandas()
    assert set(flagged["employee_id"]) == set(risk[risk["is_anomaly"].eq(True)]["employee_id"])


def test_overview_counts_foreign_events_of_critical_roster_employees(spark, data_set, risk):
    events = spark.read.parquet(f"{data_set}/access_logs.parquet").distinct()
    critical = set(risk[risk["risk_level"] == "Critical"]["employee_id"])
    foreign = events.filter(F.col("location") == "Foreign_IP").select("employee_id").toPandas()
    row = jobs.dataset_overview(spark, data_set).first()
    assert row["critical_foreign_ip_events"] == int(foreign["employee_id"].isin(critical).sum())
    assert row["events"] == events.count()
    assert row["employees"] == len(risk)


def test_audit_trail_is_one_account_newest_first(spark, data_set, risk):
    trail = jobs.audit_trail(spark, data_set).toPandas()
    events = spark.read.parquet(f"{data_set}/access_logs.parquet").distinct()
    assert len(trail) == events.filter(F.col("employee_id") == jobs.AUDITED_EMPLOYEE).count()
    assert trail["timestamp"].is_monotonic_decreasing
    level = risk.set_index("employee_id").loc[jobs.AUDITED_EMPLOYEE, "risk_level"]
    assert set(trail["risk_level"]) == {level}
