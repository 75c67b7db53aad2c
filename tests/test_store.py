"""The written scoring run: built once per input version, equal to a fresh run, never stale."""

import os
import shutil
import tempfile

import pytest

from accesslens import jobs
from accesslens.config import RiskConfig
from accesslens.plans import pipeline as P
from accesslens.plans import store
from accesslens.plans.store import input_fingerprint, stored_run
from accesslens.sources.readers import AccessTables


def _copy_inputs(src: str) -> str:
    folder = tempfile.mkdtemp(prefix="accesslens-store-in-")
    for name in ("employees", "access_logs", "resource_types", "access_policy"):
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_stored_run_equals_fresh_run_and_is_reused(spark, sf0001):
    data = _copy_inputs(sf0001)
    base = tempfile.mkdtemp(prefix="accesslens-store-")
    t = AccessTables.from_folder(spark, data)
    first = stored_run(t, base)
    fresh = P.run_scoring(t.employees, t.access_logs, materialize_events=True)

    assert sorted(first.scored.collect()) == sorted(fresh.scored.collect())
    cols = first.risk_scores.columns
    assert sorted(first.risk_scores.collect()) == sorted(fresh.risk_scores.select(*cols).collect())
    assert sorted(first.accounts.collect()) == sorted(fresh.accounts.select(*first.accounts.columns).collect())

    again = stored_run(AccessTables.from_folder(spark, data), base)
    assert again.folder == first.folder
    assert os.listdir(base) == [os.path.basename(os.path.dirname(first.folder))]


def test_changed_input_gets_a_new_folder(spark, sf0001):
    data = _copy_inputs(sf0001)
    paths = [os.path.join(data, "employees.parquet"), os.path.join(data, "access_logs.parquet")]
    before = input_fingerprint(spark, paths)
    assert input_fingerprint(spark, paths) == before
    assert input_fingerprint(spark, paths, salt="other settings") != before
    # Replace the log with the roster file: other length, other modification time.
    target = os.path.join(data, "access_logs.parquet")
    shutil.copyfile(os.path.join(data, "employees.parquet"), target)
    os.utime(target, (1_000_000_000, 1_000_000_000))
    assert input_fingerprint(spark, paths) != before


def test_scoring_job_publishes_the_run_that_result_queries_read(spark, sf0001, capsys):
    data = _copy_inputs(sf0001)
    held = jobs.risk_scoring_run(spark, data)
    report = capsys.readouterr().out
    assert "access_logs_enriched: " in report and "risk levels: " in report and "\n10. " in report
    folder, n = jobs._stored(spark, data).folder, held.count()
    assert jobs.risk_scoring_run(spark, data).count() == n
    assert jobs._stored(spark, data).folder != folder
    assert held.count() == n  # a result handed out before the rewrite stays readable
    assert jobs.enrich_logs(spark, data).count() == jobs._stored(spark, data).scored.count()


def test_stopped_run_leaves_the_published_one(spark, sf0001, monkeypatch):
    t = AccessTables.from_folder(spark, _copy_inputs(sf0001))
    base = tempfile.mkdtemp(prefix="accesslens-store-")
    first = stored_run(t, base)
    run = P.run_scoring(t.employees, t.access_logs)
    monkeypatch.setattr(store.outputs, "write_outputs", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.publish_run(run, os.path.dirname(first.folder))
    assert store.published_run(spark, os.path.dirname(first.folder)) == first.folder


def test_run_with_more_accounts_than_are_broadcast_holds_the_same_events(spark, sf0001):
    t = AccessTables.from_folder(spark, _copy_inputs(sf0001))
    base = tempfile.mkdtemp(prefix="accesslens-store-")
    few, many = stored_run(t, base), stored_run(t, base, RiskConfig(max_broadcast_rows=20))
    assert few.account_groups == 1 < many.account_groups
    # No account lies in two groups.
    assert many.log.select("employee_id", "account_group").distinct().count() == many.accounts.count()
    enriched = [sorted(map(str, run.outputs["access_logs_enriched"].collect())) for run in (few, many)]
    assert enriched[0] == enriched[1]
    account = many.accounts.first()["employee_id"]
    assert sorted(map(str, many.scored_of(account).collect())) == sorted(map(str, few.scored_of(account).collect()))
