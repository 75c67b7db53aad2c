"""Streaming jobs: late and repeated arrivals, restart from the checkpoint, parity with batch."""

import datetime as dt
import os
import tempfile

from accesslens import jobs
from accesslens.operators.profiles import score_events
from accesslens.plans import investigations as Q
from accesslens.plans import pipeline as P
from accesslens.plans.dashboards import suspicious_records
from accesslens.sources.readers import AccessTables, distinct_events
from accesslens.streaming import jobs as S
from builders import logs, roster


def _paths(tag):
    base = tempfile.mkdtemp(prefix=f"accesslens-stream-{tag}-")
    return os.path.join(base, "in"), os.path.join(base, "table"), os.path.join(base, "checkpoint")


def _deliver(spark, folder, name, rows):
    logs(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return S.read_event_stream(spark, os.path.join(folder, "*"))


T0 = dt.datetime(2024, 5, 1, 23, 59, 40)
FAIL = dict(access_failed=True, employee_id="EMP9")


def test_late_and_repeated_failures_count_once_in_their_day(spark):
    src, sink, ck = _paths("late")
    day1 = [dict(log_id=f"A{i}", timestamp=T0 + dt.timedelta(seconds=10 * i), **FAIL) for i in range(3)]
    _deliver(spark, src, "batch1", day1)
    S.stream_brute_force_days(_stream(spark, src), sink, ck)
    later = [dict(log_id="A9", timestamp=dt.datetime(2024, 5, 11, 12, 0), **FAIL),
             dict(log_id="A0", timestamp=T0, **FAIL),
             dict(log_id="L1", timestamp=dt.datetime(2024, 5, 1, 8, 0), **FAIL)]
    _deliver(spark, src, "batch2", later)
    out = S.stream_brute_force_days(_stream(spark, src), sink, ck).collect()
    by_day = {(r["employee_id"], r["event_date"]): r["fail_count"] for r in out}
    # 2024-05-01: A0 (its repeat counted once), A1 and the late L1; A2 falls after midnight.
    assert by_day == {("EMP9", dt.date(2024, 5, 1)): 3}
    everything = logs(spark, day1 + later)
    batch = {(r["employee_id"], r["event_date"]): r["fail_count"]
             for r in Q.brute_force_days(score_events(distinct_events(everything)), min_failures=1).collect()}
    assert batch == {("EMP9", dt.date(2024, 5, 1)): 3, ("EMP9", dt.date(2024, 5, 2)): 1,
                     ("EMP9", dt.date(2024, 5, 11)): 1}
    out_all = S.latest_rows(spark, sink, ["employee_id", "event_date"], S.BRUTE_FORCE_SCHEMA).collect()
    assert {(r["employee_id"], r["event_date"]): r["fail_count"] for r in out_all} == batch


def test_scored_events_append_once_and_restart_resumes(spark):
    src, sink, ck = _paths("score")
    first = [dict(log_id=f"S{i}", timestamp=T0 + dt.timedelta(minutes=i)) for i in range(5)]
    _deliver(spark, src, "b1", first)
    S.stream_score_events(_stream(spark, src), sink, ck)
    _deliver(spark, src, "b2", first[:2] + [dict(log_id="S9", timestamp=T0)])
    out = S.stream_score_events(_stream(spark, src), sink, ck)
    assert sorted(r["log_id"] for r in out.collect()) == ["S0", "S1", "S2", "S3", "S4", "S9"]
    again = S.stream_score_events(_stream(spark, src), sink, ck)
    assert again.count() == 6


def test_stream_results_equal_batch(spark, sf0001):
    t = AccessTables.from_folder(spark, sf0001)
    scored = score_events(t.events())
    stream = S.read_event_stream(spark, os.path.join(sf0001, "access_logs.parque[t]"))
    ros = t.roster()
    cases = [
        (S.stream_suspicious_records, (ros,), suspicious_records(scored, ros)),
        (S.stream_share_copy_cascades, (ros,), Q.share_copy_cascades(scored, ros)),
        (S.stream_department_summary, (), P.department_summary(scored)),
    ]
    for job, extra, batch in cases:
        _, sink, ck = _paths(job.__name__)
        got = job(stream, *extra, sink, ck)
        assert sorted(got.collect()) == sorted(batch.collect()) or _close(got, batch), job.__name__


def _close(a, b):
    ra, rb = sorted(a.collect()), sorted(b.collect())
    if len(ra) != len(rb):
        return False
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > 1e-6 * max(1.0, abs(v)):
                    return False
            elif u != v:
                return False
    return True


def test_suspicious_alerts_only_for_roster(spark):
    src, sink, ck = _paths("alerts")
    rows = [dict(log_id="X1", employee_id="EMP1", sensitivity_level="Highly Confidential", action="DELETE",
                 location="Foreign_IP"),
            dict(log_id="X2", employee_id="CTR5", sensitivity_level="Highly Confidential", action="DELETE",
                 location="Foreign_IP")]
    _deliver(spark, src, "b1", rows)
    out = S.stream_suspicious_records(_stream(spark, src), roster(spark, [{}]), sink, ck).collect()
    assert [r["log_id"] for r in out] == ["X1"]


def test_compacted_roll_up_equals_batch(spark):
    src, sink, ck = _paths("compact")
    deliveries = []
    for day in range(5):
        start = dt.datetime(2024, 6, 3 + day, 22, 0)
        rows = [dict(log_id=f"C{day}{i}", timestamp=start + dt.timedelta(minutes=i), **FAIL) for i in range(3)]
        if day:
            # A repeat of the previous delivery and one more late failure for its day.
            rows += [deliveries[-1][0], dict(log_id=f"C{day - 1}9", timestamp=start - dt.timedelta(days=1), **FAIL)]
        deliveries.append(rows)
    for i, rows in enumerate(deliveries):
        # The interval changes between restarts.
        settings = S.StreamSettings(max_files_per_trigger=1, compact_every=(100, 2, 3, 1, 100)[i])
        _deliver(spark, src, f"b{i}", rows)
        stream = S.read_event_stream(spark, os.path.join(src, "*"), settings=settings)
        got = S.stream_brute_force_days(stream, sink, ck, min_failures=1, settings=settings)
    everything = logs(spark, [r for rows in deliveries for r in rows])
    batch = Q.brute_force_days(score_events(distinct_events(everything)), min_failures=1)
    assert sorted(got.collect()) == sorted(batch.collect())
    assert os.path.isdir(os.path.join(sink, "snapshots"))


def test_replayed_epoch_end_keeps_its_snapshot(spark):
    src, sink, ck = _paths("replay")
    settings = S.StreamSettings(max_files_per_trigger=1, compact_every=1)
    rows = [dict(log_id=f"R{i}", timestamp=T0 + dt.timedelta(seconds=i), **FAIL) for i in range(3)]
    _deliver(spark, src, "b0", rows)
    stream = S.read_event_stream(spark, os.path.join(src, "*"), settings=settings)
    first = S.stream_brute_force_days(stream, sink, ck, min_failures=1, settings=settings).collect()
    # Forget the last committed batch, as after a stop between its output and its commit.
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    again = S.stream_brute_force_days(stream, sink, ck, min_failures=1, settings=settings).collect()
    assert sorted(again) == sorted(first)


def test_streams_read_a_log_that_is_a_folder_of_files(spark, sf0001):
    data = tempfile.mkdtemp(prefix="accesslens-parts-")
    for name in ("employees", "access_logs", "resource_types", "access_policy"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(data, f"{name}.parquet"))
    t = AccessTables.from_folder(spark, data)
    assert jobs.stream_score_events(spark, data).count() == distinct_events(t.access_logs).count()
