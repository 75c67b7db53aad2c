"""Joins against account-level and lookup tables.

A side is broadcast only after a count shows it has at most ``max_rows``
rows. The count reads no columns and sends one number per task.
Beyond the bound the join shuffles on its key, and adaptive execution
splits the partitions of busy accounts.
"""

from __future__ import annotations

import threading
import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Outcomes of counts per DataFrame object and bound. A DataFrame
# reads the files listed when it was created, so its count does not change;
# queries that join the same roster object count it once.
_PROVEN: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()
_PROVEN_GUARD = threading.Lock()


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    with _PROVEN_GUARD:
        known = _PROVEN.get(df, {}).get(max_rows)
    if known is None:
        known = df.count() <= max_rows
        with _PROVEN_GUARD:
            _PROVEN.setdefault(df, {})[max_rows] = known
    return known


def bounded_broadcast(df: DataFrame, max_rows: int, same_rows_as: DataFrame | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven at most ``max_rows``.

    ``same_rows_as`` names a table with the same number of rows as ``df``
    (``df`` being a projection of it); its count is checked, once per table.
    """
    basis = df if same_rows_as is None else same_rows_as
    return F.broadcast(df) if row_count_at_most(basis, max_rows) else df
