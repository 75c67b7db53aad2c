"""Queries over the employee risk table, on made-up rows with values worked out by hand."""

import datetime as dt

from accesslens.functions.numeric import exact_mean
from accesslens.plans import dashboards as V
from accesslens.plans import investigations as Q
from builders import logs, roster


def _risk(spark, rows):
    """Rows (employee_id, department, final score, level, volume, after-hours share, anomaly)."""
    names = "employee_id string, department string, final_risk_score double, risk_level string, " \
            "total_download_mb double, after_hours_pct double, is_anomaly boolean"
    out = spark.createDataFrame(rows, names)
    return out.selectExpr("*", "concat('Name ', employee_id) AS full_name")


def _rows(spark):
    return _risk(spark, [("E1", "IT", 90.0, "Critical", 400.0, 0.5, True), ("E2", "IT", 30.0, "Low", 100.0, 0.1, False),
                         ("E3", "HR", 70.0, "High", 50.0, 0.25, True), ("E4", "HR", 70.0, "High", 150.0, 0.75, False),
                         ("E5", None, None, None, None, None, None)])


def test_risk_distribution(spark):
    got = {r["risk_level"]: (r["employee_count"], r["avg_score"], r["pct_of_workforce"])
           for r in Q.risk_distribution(_rows(spark)).collect()}
    assert got == {"Critical": (1, 90.0, 20.0), "Low": (1, 30.0, 20.0), "High": (2, 70.0, 40.0), None: (1, None, 20.0)}


def test_department_deviation(spark):
    got = [(r["employee_id"], r["dept_avg_risk"], r["deviation_from_dept_avg"])
           for r in Q.department_deviation(_rows(spark)).collect()]
    assert got == [("E1", 60.0, 30.0), ("E3", 70.0, 0.0), ("E4", 70.0, 0.0), ("E2", 60.0, -30.0)]


def test_peer_comparison(spark):
    got = [(r["employee_id"], r["dept_avg_risk"], r["dept_avg_download"], r["dept_avg_after_hrs"], r["risk_vs_dept_ratio"])
           for r in Q.peer_comparison(_rows(spark)).collect()]
    assert got == [("E1", 60.0, 250.0, 0.3, 1.5), ("E3", 70.0, 100.0, 0.5, 1.0), ("E4", 70.0, 100.0, 0.5, 1.0)]


def test_employee_measures(spark):
    assert list(V.employee_measures(_rows(spark)).first()) == [5, 1, 3, 2]


def test_rounded_means_do_not_depend_on_row_order(spark):
    values = [0.1, 0.2, 0.3, 1e9, 7.77, 3.33] * 50
    means = {spark.createDataFrame([(v,) for v in order], "x double").agg(exact_mean("x")).first()[0]
             for order in (values, values[::-1], sorted(values))}
    assert len(means) == 1


def test_slicers_without_a_choice_keep_unknown_accounts(spark):
    events = logs(spark, [dict(log_id="A", employee_id="EMP1"), dict(log_id="B", employee_id="CTR7"),
                          dict(log_id="C", employee_id=None), dict(log_id="D", timestamp=dt.datetime(2024, 9, 1))])
    people = roster(spark, [{}])
    assert V.slice_access_logs(events, people).count() == 4
    assert V.slice_access_logs(events, people, end=dt.datetime(2024, 8, 1)).count() == 3
    assert [r["log_id"] for r in V.slice_access_logs(events, people, departments=["IT"]).orderBy("log_id").collect()] == ["A", "D"]


def test_confidential_access_log_and_alerts(spark):
    secret = dict(sensitivity_level="Highly Confidential", resource_type="HR_Database", action="DELETE", location="Foreign_IP")
    rows = [dict(log_id="A", **secret), dict(log_id="B", **{**secret, "action": "VIEW"}), dict(log_id="C", employee_id="CTR7", **secret),
            dict(log_id="D", **{**secret, "sensitivity_level": "Public"})]
    events = logs(spark, rows).selectExpr("*", "CASE log_id WHEN 'B' THEN 69 ELSE 80 END AS rule_score")
    risk = _risk(spark, [("EMP1", "IT", 90.0, "Critical", 1.0, 0.1, True)])
    found = Q.confidential_access_log(events, roster(spark, [{}]), risk)
    assert found.count() == 1 and found.first()["rule_score"] == 80
    assert V.active_alerts(events, roster(spark, [{}]), risk).count() == 2
    low = risk.selectExpr("* EXCEPT (risk_level)", "'Low' AS risk_level")
    assert V.active_alerts(events, roster(spark, [{}]), low).count() == 0


def test_department_risk_trend(spark):
    events = logs(spark, [dict(log_id=str(i), employee_id=e, date=dt.date(2024, m, 3), department="Legal")
                          for i, (e, m) in enumerate([("E1", 1), ("E1", 1), ("E2", 1), ("E1", 2), ("E5", 2), ("CTR", 2), (None, 2)])])
    got = sorted(map(tuple, Q.department_risk_trend(events, _rows(spark)).collect()))
    assert got == [("2024-01", "IT", 2, 60.0), ("2024-02", "IT", 1, 90.0)]


def test_access_recertification(spark):
    use = dict(resource_type="Payroll", sensitivity_level="Public")
    events = logs(spark, [dict(log_id="A", **use), dict(log_id="B", access_failed=None, **use), dict(log_id="C", access_failed=True, **use),
                          dict(log_id="D", date=dt.date(2024, 3, 1), **use), dict(log_id="E", employee_id="CTR1", **use), dict(log_id="F")])
    types = spark.createDataFrame([("Payroll", "Highly Confidential"), ("General_File", "Public")], "resource_type string, sensitivity_level string")
    policy = spark.createDataFrame([("IT", "Payroll")], "department string, resource_type string")
    got = [(r["month"], r["uses"], r["first_month"], r["out_of_scope"])
           for r in Q.access_recertification(events, roster(spark, [{}]), types, policy).orderBy("month").collect()]
    assert got == [("2024-01", 2, True, True), ("2024-03", 1, False, True)]
