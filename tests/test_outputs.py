"""Writing and loading the scoring outputs: round trips and the completeness marker."""

import tempfile

import pytest

from accesslens.config import RiskConfig
from accesslens.plans import pipeline as P
from accesslens.sources import outputs
from accesslens.sources.readers import AccessTables, read_access_logs, read_employees


@pytest.fixture(scope="module")
def run(spark, sf0001):
    t = AccessTables.from_folder(spark, sf0001)
    return P.run_scoring(t.employees, t.access_logs, materialize_events=True)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip(spark, run, fmt):
    folder = tempfile.mkdtemp(prefix=f"accesslens-out-{fmt}-")
    tables = P.output_tables(run)
    counts = {r["table_name"]: r["row_count"] for r in outputs.write_outputs(tables, folder, fmt).collect()}
    loaded = outputs.load_outputs(spark, folder)
    for name, df in tables.items():
        assert counts[name] == df.count()
        back = loaded[name]
        assert back.schema == df.schema or [f.name for f in back.schema] == df.columns
        assert sorted(back.collect()) == sorted(df.collect())
    assert spark.table("employee_risk_scores").count() == counts["employee_risk_scores"]


def test_incomplete_folder_is_refused(spark, run):
    folder = tempfile.mkdtemp(prefix="accesslens-out-partial-")
    outputs._write_manifest(spark, folder, {"run_id": "x", "complete": False})
    with pytest.raises(RuntimeError):
        outputs.load_outputs(spark, folder)


def test_rerun_replaces_tables(spark, run):
    folder = tempfile.mkdtemp(prefix="accesslens-out-rerun-")
    tables = P.output_tables(run)
    outputs.write_outputs(tables, folder)
    outputs.write_outputs(tables, folder)
    loaded = outputs.load_outputs(spark, folder, register=False)
    assert loaded["access_logs_enriched"].count() == tables["access_logs_enriched"].count()


def test_many_accounts_are_joined_by_group_without_shuffling_the_log(spark, sf0001):
    t = AccessTables.from_folder(spark, sf0001)
    cfg = RiskConfig(max_broadcast_rows=20)
    run = P.run_scoring(t.employees, t.access_logs, cfg, materialize_events=True)
    assert run.accounts.count() > 20 and run.account_groups > 1
    tables = P.output_tables(run, cfg)
    for piece in tables["access_logs_enriched"]:
        plan = piece._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    folder = tempfile.mkdtemp(prefix="accesslens-out-groups-")
    counts = {r["table_name"]: r["row_count"] for r in outputs.write_outputs(tables, folder).collect()}
    written = outputs.load_outputs(spark, folder, register=False)["access_logs_enriched"]
    assert counts["access_logs_enriched"] == written.count() == run.scored.count()
    assert sorted(map(str, written.collect())) == sorted(map(str, P.enrich_logs(run.scored, run.accounts).collect()))


def test_a_table_in_pieces_is_written_whole_and_replaced_by_a_rerun(spark):
    folder = tempfile.mkdtemp(prefix="accesslens-out-pieces-")
    pieces = [spark.range(0, 5), spark.range(5, 5), spark.range(5, 8)]
    for _ in range(2):
        assert outputs.write_outputs({"numbers": pieces}, folder).collect() == [("numbers", 8)]
        assert sorted(r.id for r in spark.read.parquet(f"{folder}/numbers").collect()) == list(range(8))


def test_declared_schema_is_applied(spark, sf0001):
    logs = read_access_logs(spark, f"{sf0001}/access_logs.parquet")
    emps = read_employees(spark, f"{sf0001}/employees.parquet")
    assert dict(logs.dtypes)["timestamp"] == "timestamp_ntz"
    assert dict(emps.dtypes)["hire_date"] == "date"


def test_employee_risk_table_shape(spark, run):
    scores = run.risk_scores
    assert len(scores.columns) == 30
    assert scores.count() == run.roster.count()
    without_events = scores.filter("total_events is null").count()
    ids_in_log = run.scored.select("employee_id").distinct()
    assert without_events == run.roster.join(ids_in_log, "employee_id", "left_anti").count()
