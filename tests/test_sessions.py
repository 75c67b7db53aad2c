"""Access sessions against direct chaining, on made-up events."""

import datetime as dt
import random

from accesslens.operators.profiles import score_events
from accesslens.plans.sessions import access_sessions
from builders import logs

DAY = dt.datetime(2024, 3, 1)


def _direct(rows):
    """Sessions of one account as (start, end, events, failures, locations, resources, MB)."""
    out = []
    for r in sorted(rows, key=lambda r: r["timestamp"]):
        end = r["timestamp"] + dt.timedelta(minutes=max(r["session_duration_min"] or 0, 0))
        if not out or r["timestamp"] > out[-1][1]:
            out.append([r["timestamp"], end, []])
        out[-1][1] = max(out[-1][1], end)
        out[-1][2].append(r)
    return [(start, end, len(of), sum(r["access_failed"] is True for r in of), len({r["location"] for r in of} - {None}),
             len({r["resource_type"] for r in of} - {None}), round(sum(r["download_size_mb"] or 0 for r in of), 2))
            for start, end, of in out]


def test_sessions_equal_direct_chaining(spark):
    r = random.Random(3)
    rows = [dict(log_id=f"L{i}", employee_id=r.choice(["E1", "E1", "E2", "CTR1", None]),
                 timestamp=DAY + dt.timedelta(minutes=r.randrange(3 * 1440)),
                 session_duration_min=r.choice([None, -5, 0, 1, 10, 45, 400]), access_failed=r.choice([True, False, None]),
                 location=r.choice(["Office", "office", None]), resource_type=r.choice(["A", "B", None]),
                 download_size_mb=r.choice([None, 0.1, 0.2, 7.35])) for i in range(150)]
    got = access_sessions(score_events(logs(spark, rows))).orderBy("employee_id", "session_start").collect()
    for account in ("E1", "E2", "CTR1"):
        mine = [tuple(x)[1:7] + (x["total_mb"],) for x in got if x["employee_id"] == account]
        assert mine == _direct([x for x in rows if x["employee_id"] == account])
    assert {x["employee_id"] for x in got} == {"E1", "E2", "CTR1"}


def test_touching_events_share_a_session(spark):
    def at(minute, length):
        return dict(log_id=str(minute), timestamp=DAY + dt.timedelta(minutes=minute), session_duration_min=length)
    got = access_sessions(score_events(logs(spark, [at(1430, 20), at(1450, 0), at(1451, 5)]))).orderBy("session_start").collect()
    assert [x["events"] for x in got] == [2, 1]
    assert access_sessions(score_events(logs(spark, []))).count() == 0


def test_sizes_are_widened_after_the_shuffle(spark):
    plan = access_sessions(score_events(logs(spark, [dict(log_id="1", timestamp=DAY)])))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.rsplit("Exchange ", 1)
    assert "decimal(28,10)" in above and "decimal(28,10)" not in below
