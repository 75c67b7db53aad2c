import datetime as dt

import pytest
from pyspark.sql import functions as F

from accesslens.functions.calendar import is_after_hours, monday_week_label
from accesslens.functions.numeric import round_half_away, round_half_even
from accesslens.operators.blend import blend_scores
from accesslens.operators.profiles import score_events
from builders import logs

# (sensitivity, action, location, after hours, weekend, failed, MB, expected score)
RULE_CASES = [
    ("Public", "VIEW", "Office", False, False, False, 0.0, 5),
    ("Internal", "DOWNLOAD", "VPN", False, False, False, 10.00, 30),
    ("Internal", "DOWNLOAD", "VPN", False, False, False, 10.01, 38),
    ("Internal", "DOWNLOAD", "VPN", False, False, False, 50.00, 38),
    ("Internal", "DOWNLOAD", "VPN", False, False, False, 50.01, 45),
    ("Internal", "DOWNLOAD", "VPN", False, False, False, 100.00, 45),
    ("Internal", "DOWNLOAD", "VPN", False, False, False, 100.01, 55),
    ("Public", "PRINT", "Proxy", False, False, False, 0.0, 42),
    ("Confidential", "EDIT", "Home", False, False, True, 0.0, 46),
    ("Internal", "COPY", "Unknown", False, False, False, 5.0, 50),
    ("Confidential", "DELETE", "Office", False, True, False, 0.0, 60),
    ("Highly Confidential", "SHARE", "Office", True, False, False, 0.0, 70),
    ("Highly Confidential", "DOWNLOAD", "Foreign_IP", True, True, True, 250.0, 100),
    ("secret", "download", "OFFICE", False, False, False, 0.0, 0),
    (None, None, None, None, None, None, None, 0),
    ("Public", "VIEW", "Office", False, False, False, float("nan"), 5),
]


def test_rule_score_vectors(spark):
    rows = [dict(log_id=f"L{i}", sensitivity_level=s, action=a, location=loc, is_after_hours=ah,
                 is_weekend=we, access_failed=fa, download_size_mb=mb)
            for i, (s, a, loc, ah, we, fa, mb, _) in enumerate(RULE_CASES)]
    got = {r["log_id"]: r["rule_score"] for r in score_events(logs(spark, rows)).collect()}
    for i, case in enumerate(RULE_CASES):
        assert got[f"L{i}"] == case[-1], case


def test_rule_score_never_falls_with_size(spark):
    sizes = [0.0, 5.0, 10.0, 10.01, 49.99, 50.0, 50.01, 99.99, 100.0, 100.01, 5000.0]
    rows = [dict(log_id=f"L{i:02d}", download_size_mb=s, action="DOWNLOAD") for i, s in enumerate(sizes)]
    scores = [r["rule_score"] for r in score_events(logs(spark, rows)).orderBy("log_id").collect()]
    assert scores == sorted(scores)
    assert all(0 <= s <= 100 for s in scores)


def test_after_hours_boundaries(spark):
    df = spark.createDataFrame([(8,), (9,), (17,), (18,)], "h int")
    assert [r[0] for r in df.select(is_after_hours(F.col("h"))).collect()] == [True, False, False, True]


def test_monday_week_labels(spark):
    days = [dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 12, 30), dt.date(2025, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(monday_week_label("d")).collect()] == [
        "2023-W00", "2024-W01", "2024-W53", "2025-W00"]


@pytest.mark.parametrize("x,away,even", [(0.125, 0.13, 0.12), (0.375, 0.38, 0.38), (-0.125, -0.13, -0.12), (-1.005, -1.0, -1.0),
                                         (1.5, 1.5, 1.5), (-0.001, 0.0, -0.0)])
def test_rounding(spark, x, away, even):
    row = spark.createDataFrame([(x,)], "x double").select(
        round_half_away("x", 2).alias("a"), round_half_even("x", 2).alias("e")).first()
    assert row["a"] == pytest.approx(away)
    assert row["e"] == pytest.approx(even)


BLEND_CASES = [
    (95.91160220994475, 100.0, 97.55, "Critical"),
    (57.26190476190476, 39.66, 50.22, "High"),
    (54.98095238095238, 41.22, 49.48, "Medium"),
    (48.435483870967744, 2.35, 30.0, "Medium"),
    (48.04, 0.0, 28.82, "Low"),
    (49.995, 0.0, 30.0, "Low"),
]


def test_blend_and_levels(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in BLEND_CASES], "avg_rule_score double, anomaly_score double")
    got = blend_scores(df).collect()
    for row, (_, _, final, level) in zip(got, BLEND_CASES):
        assert row["final_risk_score"] == pytest.approx(final)
        assert row["risk_level"] == level
