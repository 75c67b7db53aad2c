"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` reads the views ``employees``, ``access_logs``,
``resource_types`` and ``access_policy`` and returns the query's columns.
The test suite runs them in DuckDB and compares the Spark results.
"""

from __future__ import annotations

from importlib import resources


# Streaming jobs whose final table equals a batch query's result.
SAME_RESULT_AS = {
    "stream_score_events": "score_events",
    "stream_suspicious_records": "suspicious_records",
    "stream_brute_force_days": "brute_force_days",
    "stream_share_copy_cascades": "share_copy_cascades",
    "stream_department_summary": "department_summary",
}


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every bundled ``.sql`` file and its streaming twin.

    ``{scored_events}`` in a file stands for the common table expressions of
    the distinct events with their rule score, kept in ``scored_events.part``.
    """
    folder = resources.files(__name__)
    scored = folder.joinpath("scored_events.part").read_text(encoding="utf-8").rstrip("\n")
    out = {}
    for item in folder.iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8").replace("{scored_events}", scored)
    for stream, batch in SAME_RESULT_AS.items():
        if batch in out:
            out[stream] = out[batch]
    return dict(sorted(out.items()))
