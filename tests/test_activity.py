"""Active accounts from daily sketches, against exact distinct counts."""

import datetime as dt

from accesslens import jobs
from accesslens.plans.activity import active_accounts, daily_sketches, rolling_active_accounts
from builders import logs

DAY = dt.date(2024, 1, 1)


def exact(rows, windows=(1, 7, 30)):
    """{(day, scope, department): counts} by looking at all rows for every day."""
    rows = [r for r in rows if r[0] is not None and r[2] is not None]
    out = {}
    for n in range((max(r[0] for r in rows) - min(r[0] for r in rows)).days + 1):
        day = min(r[0] for r in rows) + dt.timedelta(n)
        for scope, department in {("company", None)} | {("department", r[1]) for r in rows}:
            here = [((day - d).days, a) for d, dep, a in rows if d <= day and (scope == "company" or dep == department)]
            counts = tuple(len({a for age, a in here if age < w}) for w in windows)
            if counts[-1]:
                out[day, scope, department] = counts
    return out


def found(df):
    return {tuple(r[:3]): tuple(r[3:]) for r in df.collect()}


def test_small_counts_are_exact(spark):
    # Made-up events: gaps of days, accounts in two departments, and missing or empty values.
    rows = [(DAY + dt.timedelta(n), dep, acc) for n, dep, acc in [
        (0, "IT", "a"), (0, "IT", "a"), (0, "HR", "a"), (1, "IT", "b"), (6, "IT", ""), (7, None, "c"), (40, "HR", "d"), (41, "IT", None)]]
    rows.append((None, "IT", "e"))
    events = logs(spark, [dict(date=d, department=dep, employee_id=a) for d, dep, a in rows])
    assert found(rolling_active_accounts(daily_sketches(events))) == exact(rows)


def test_no_events(spark):
    assert rolling_active_accounts(daily_sketches(logs(spark, []))).collect() == []


def test_estimates_stay_within_the_bound(spark, sf001):
    events = jobs._tables(spark, sf001).events()
    rows = [tuple(r) for r in events.select("date", "department", "employee_id").distinct().collect()]
    sketches = daily_sketches(events)
    days = sorted({r[0] for r in rows if r[0]})
    first, last = days[len(days) // 4], days[len(days) // 2]
    for department, active in active_accounts(sketches, first, last).collect():
        true = len({a for d, dep, a in rows if d and first <= d <= last and dep == department and a is not None})
        assert abs(active - true) <= 0.03 * true + 1
    company = {r["date"]: r["active_30d"] for r in rolling_active_accounts(sketches).where("scope = 'company'").collect()}
    for day in days[::40]:
        true = len({a for d, _, a in rows if d and 0 <= (day - d).days < 30 and a is not None})
        assert abs(company[day] - true) <= 0.03 * true + 1
