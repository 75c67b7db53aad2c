"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from accesslens import jobs
from accesslens.plans.sql import reference_sql
from comparison import compare

SQL = reference_sql()
BATCH = [n for n in SQL if not n.startswith("stream_") and n != "write_outputs"]


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql(spark, sf001, name):
    problems = compare(getattr(jobs, name)(spark, sf001), sf001, SQL[name])
    assert not problems, problems


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    problems = compare(getattr(jobs, name)(spark, odd), odd, SQL[name])
    assert not problems, problems


def test_written_row_counts(spark, sf0001):
    problems = compare(jobs.write_outputs(spark, sf0001), sf0001, SQL["write_outputs"])
    assert not problems, problems
