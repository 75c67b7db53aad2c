"""Takeovers, concurrent locations, alert routes and role baselines against direct computation over whole logs."""

from collections import Counter, defaultdict
import datetime as dt
from math import log2
import random

import pytest

from accesslens import jobs
from accesslens.plans import baselines, locations, takeovers

from builders import logs, roster

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def events(spark, odd):
    """The distinct events of the odd data set and some made-up ones at midnight, in bursts and side by side."""
    r = random.Random(11)
    rows = []
    for n in range(1500):
        at = dt.datetime(2024, 3, 30) + dt.timedelta(seconds=60 * r.randrange(5000) + r.choice((0, 0, 7)))
        rows.append(dict(log_id=f"X{n}", employee_id=f"X{r.randrange(6)}", timestamp=at, access_failed=r.choice((True, True, False, None)),
                         location=r.choice(("Office", " office", "Home", "Proxy", None)), session_duration_min=r.choice((None, 0, 1, 9, 90, 1600)),
                         ip_address=r.choice(("10.0.0.1", "10.0.0.2", None)), download_size_mb=r.choice((None, 0.0, 2.5)),
                         sensitivity_level=r.choice(("Highly Confidential", "Public", None))))
    return jobs._tables(spark, odd).events().unionByName(logs(spark, rows)).cache()


def _by_account(events):
    found = defaultdict(list)
    for e in events.collect():
        if e["employee_id"] is not None:
            found[e["employee_id"]].append(e)
    return found


def test_takeovers(events):
    want = {}
    for account, own in _by_account(events).items():
        successes = [e for e in own if not e["access_failed"]]
        before = dt.datetime.min
        for t in sorted({e["timestamp"] for e in successes}):
            failed = [e for e in own if e["access_failed"] and max(before + dt.timedelta(0, 0, 1), t - DAY) <= e["timestamp"] <= t]
            before = t
            if len(failed) >= 3:
                ips = {e["ip_address"] for e in failed} - {None}
                after = [e for e in successes if t <= e["timestamp"] < t + DAY]
                want[account, t] = (len(failed), min(e["timestamp"] for e in failed), len(ips),
                                    any(e["ip_address"] in ips for e in after if e["timestamp"] == t),
                                    round(sum(e["download_size_mb"] or 0 for e in after), 6),
                                    sum(e["sensitivity_level"] == "Highly Confidential" for e in after))
    rows = takeovers.account_takeovers(events).collect()
    got = {(r[0], r[1]): (*r[2:6], round(r["moved_mb"], 6), r["highly_conf_accesses"]) for r in rows}
    assert got == want and len(rows) == len(want) > 20


def test_concurrent_locations(events):
    want = {}
    for account, own in _by_account(events).items():
        runs = [(e["timestamp"], e["timestamp"] + dt.timedelta(minutes=e["session_duration_min"]), e["location"].strip().lower())
                for e in own if e["location"] is not None and (e["session_duration_min"] or 0) >= 1 and not e["access_failed"]]
        if len({r[2] for r in runs}) < 2:
            continue
        times = sorted({t for r in runs for t in r[:2]})
        running, begins, at = Counter(), None, defaultdict(list)
        for begin, end, location in runs:
            at[begin].append((location, 1))
            at[end].append((location, -1))
        for t in times:
            for location, change in at[t]:
                running[location] += change
            shared = sum(n > 0 for n in running.values()) >= 2
            if shared and begins is None:
                begins = t
            elif not shared and begins is not None:
                met = [r[2] for r in runs if r[0] < t and r[1] > begins]
                want[account, begins] = (t, len(met), len(set(met)), bool({"foreign_ip", "proxy", "unknown"} & set(met)))
                begins = None
    rows = locations.concurrent_locations(events).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want) > 20


def _route(people, person):
    seen, at, up = {person}, person, 0
    while True:
        at, up = people[at][0], up + 1
        if at not in people or at in seen:
            return None, None
        if people[at][1] == "Active":
            return at, up
        seen.add(at)


def test_baselines(spark, odd, events):
    people = {r["employee_id"]: r["role"] for r in jobs._tables(spark, odd).roster().collect() if r["role"] is not None}
    own = {a: e for a, e in _by_account(events).items() if a in people}
    seen, total = Counter(), Counter()
    for account, rows in own.items():
        total[people[account]] += len(rows)
        seen.update((people[account], d, e[d]) for e in rows for d in baselines.DIMENSIONS)
    bits = {k: -log2(n / total[k[0]]) for k, n in seen.items()}
    rows = baselines.role_baselines(events, jobs._tables(spark, odd).roster()).collect()
    assert len(rows) == len(own) > 100
    for row in rows:
        role, mine = people[row["employee_id"]], own[row["employee_id"]]
        each = [sum(bits[role, d, e[d]] for e in mine) / len(mine) for d in baselines.DIMENSIONS]
        whole = sum(n * bits[k] for k, n in seen.items() if k[0] == role) / total[role]
        assert row["role"] == role and row["events"] == len(mine)
        assert [*row[3:]] == pytest.approx([*each, sum(each), whole])


def test_tasks_follow_the_number_of_events(spark, odd, events, monkeypatch):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    n, people = events.count(), jobs._tables(spark, odd).roster()
    monkeypatch.setattr(locations, "_SPANS_PER_TASK", 10)
    text = plan(locations.concurrent_locations(events))
    assert text.count(f", {n // 10}), REPARTITION_BY_NUM") >= 2
    monkeypatch.setattr(baselines, "_EVENTS_PER_TASK", 10)
    assert f", {n // 10}), REPARTITION_BY_NUM" in plan(baselines.value_counts(events, people))
