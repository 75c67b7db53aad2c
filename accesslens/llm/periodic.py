"""Find stretches of words that repeat with a short period, and collapse them to one period.

A run is a stretch in which words ``period`` apart are equal, at least four
periods and six words long, and that no neighbouring word extends. Its period
is the smallest one.

Periods below 8 are found by comparing the words with themselves, shifted.
Longer ones come from string synchronising sets (Kempa and Kociumaka, 2019),
one for each scale t = 8, 16, 32 and so on. A position belongs to the set of t
if the smallest hash of the t-word strings that start at it or up to t words
later is that of the first or the last. So equal contexts of 2t words choose
equal positions, and every t words hold one. Strings inside a run with a period
of at most t/4 are left out; that run is known from a smaller scale. In a run
with a period from t to 2t - 1, the next chosen position with an equal context
is one period away: such pairs propose periods. Comparing words then gives the
exact stretch, so a hash collision cannot make a run.

Texts are searched many at a time, each followed by a word that occurs nowhere
else, which ends every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.llm.words import in_parts

PERIODS = 4
SHORTEST = 6
#: First scale; smaller periods are compared directly.
_SCALE = 8
_NONE = np.uint64(2 ** 64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def _equal_stretches(word: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all long enough stretches with this period."""
    equal = np.concatenate(([False], word[period:] == word[:-period], [False]))
    starts, ends = np.flatnonzero(np.diff(equal)).reshape(-1, 2).T
    length = ends - starts + period
    long_enough = length >= max(SHORTEST, PERIODS * period)
    return starts[long_enough], length[long_enough]


def _smallest_ahead(x: np.ndarray, n: int) -> np.ndarray:
    """For each place the smallest value in it and the next ``n``, a power of two; the last ``n`` places have none."""
    step = 1
    while step < n:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[:-1], x[1:])


def _reach(word: np.ndarray, at: int, period: int, step: int) -> int:
    """How many places from ``at`` in direction ``step`` hold the same word as the place one period later."""
    reach, block = 0, 64
    while True:
        if step > 0:
            near = word[at + reach:at + reach + block]
            far = word[at + reach + period:at + reach + period + block]
            near = near[:len(far)]
        else:
            end = at - reach + 1
            near = word[max(end - block, 0):end][::-1]
            far = word[max(end - block, 0) + period:end + period][::-1]
        differ = np.flatnonzero(near != far)
        if len(differ):
            return reach + int(differ[0])
        reach += len(near)
        if len(near) < block:
            return reach
        block *= 2


def find_runs(word: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers as rows (start, length, period), by start and then period."""
    found: list[np.ndarray] = []
    for period in range(1, min(_SCALE, len(word))):
        starts, length = _equal_stretches(word, period)
        found.append(np.stack([starts, length, np.full_like(starts, period)], 1))
    names = _mix(word.astype(np.uint64) + np.uint64(1))
    for half in (1, 2, 4):
        names = _mix(names[:-half] * np.uint64(3) + names[half:]) if len(names) > half else names[:0]
    scale = _SCALE
    while len(word) >= PERIODS * scale:
        found.append(_runs_of_scale(word, names, scale, np.concatenate(found)))
        names = _mix(names[:-scale] * np.uint64(3) + names[scale:])
        scale *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's smallest period has the same stretch.
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1)) if len(runs) else np.zeros(0, bool)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_scale(word: np.ndarray, names: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """Runs with a period from ``scale`` to twice that; ``names`` are hashes of all strings of ``scale`` words."""
    periodic = known[(known[:, 2] * PERIODS <= scale) & (known[:, 1] >= scale)]
    order = names
    if len(periodic):
        covered = np.zeros(len(names) + 1, np.int64)
        np.add.at(covered, periodic[:, 0], 1)
        np.add.at(covered, periodic[:, 0] + periodic[:, 1] - scale + 1, -1)
        order = np.where(np.cumsum(covered[:-1]) > 0, _NONE, names)
    least = _smallest_ahead(order, scale)
    chosen = np.flatnonzero(((order[:-scale] == least) | (order[scale:] == least)) & (least != _NONE))
    context = _mix(names[chosen] * np.uint64(3) + names[chosen + scale])
    by_context = np.argsort(context, kind="stable")
    gap = np.diff(chosen[by_context])
    near = (context[by_context[1:]] == context[by_context[:-1]]) & (gap >= scale) & (gap < 2 * scale)
    places, gaps = chosen[by_context[:-1][near]], gap[near]
    ends: dict[int, int] = {}
    runs = []
    for i in np.argsort(places, kind="stable"):
        at, period = int(places[i]), int(gaps[i])
        if at < ends.get(period, 0):
            continue
        before, after = _reach(word, at - 1, period, -1), _reach(word, at, period, 1)
        ends[period] = at + after
        if before + after + period >= PERIODS * period:
            runs.append((at - before, before + after + period, period))
    return np.array(runs, np.int64).reshape(-1, 3)


def _collapse(texts: list[str | None]) -> Iterator[dict]:
    index: dict[bytes, int] = {}
    split = [(t or "").encode("utf-8", "replace").split() for t in texts]
    flat: list[int] = []
    for k, words in enumerate(split):
        flat += [index.setdefault(w, len(index)) for w in words]
        flat.append(-1 - k)
    word = np.array(flat, np.int64)
    runs = find_runs(word)
    sizes = np.array([len(w) + 1 for w in split], np.int64)
    starts = np.cumsum(sizes) - sizes
    change = np.zeros(len(word) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(change) > 0
    cut = np.searchsorted(runs[:, 0], np.append(starts, len(word)))
    for k, words in enumerate(split):
        own = runs[cut[k]:cut[k + 1]]
        if len(own):
            keep = ~dropped[starts[k]:starts[k] + len(words)]
            words = [w for w, kept in zip(words, keep) if kept]
        yield {"runs": [{"start": int(s) - int(starts[k]), "length": int(n), "period": int(p)} for s, n, p in own],
               "collapsed": b" ".join(words).decode("utf-8")}


def _runs_and_rest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for series in texts:
        rows = [row for part in in_parts(series) if part for row in _collapse(part)]
        yield pd.DataFrame(rows, columns=["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """(runs, collapsed) of a text; words are separated by blanks.

    ``runs`` lists (start, length, period) in words, by start and then period.
    ``collapsed`` has the words, joined by single spaces, without those that
    any run holds after its first period. Null, empty and blank texts have no
    runs and an empty rest.
    """
    kind = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return F.pandas_udf(_runs_and_rest, kind)(text)


def strongest_run(runs: Column) -> Column:
    """The run with most periods in its length, or null. Ties go to the earliest start, then the shortest period."""
    def better(a: Column, b: Column) -> Column:
        # Cross-multiplied, so that equal exponents tie exactly.
        return a["length"] * b["period"] >= b["length"] * a["period"]

    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.try_element_at(runs, F.lit(1)),
                       lambda best, run: F.when(better(best, run), best).otherwise(run))
