"""Near-duplicate vectors by lattice hashing with the E8 lattice.

Each table projects the unit vectors to a few random groups of eight
dimensions and decodes every group to the nearest point of E8, the densest
packing in eight dimensions. The points together name the vector's cell.
A vector also joins neighbouring cells, those reached by moving the group
whose projection lies nearest to the border of its Voronoi cell. Vectors
that share a cell are compared by exact cosine, in blocks.

A pair that meets in several cells counts only in the first one, so links are
counted without ever listing the pairs, and a cell passes on one link per
vector to the group it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.unions import merge_groups
from accesslens.sources.materialize import materialize


@cache
def _shortest_vectors() -> np.ndarray:
    """The 240 shortest non-zero points of E8: two entries +-1, or all entries +-1/2 with an even number of minus signs."""
    out = []
    for i, j in combinations(range(8), 2):
        for a, b in product((-1, 1), repeat=2):
            point = np.zeros(8)
            point[[i, j]] = a, b
            out.append(point)
    out += [np.array(signs) / 2 for signs in product((-1, 1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(out)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, and if the sum is odd, round the worst entry the other way."""
    near = np.rint(x)
    miss = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(miss[odd]).argmax(axis=1)
    near[odd, worst] += np.where(miss[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row: integer points with an even sum, or the same shifted by one half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


@dataclass(frozen=True)
class LatticeHash:
    """Settings of the tables; ``for_rows`` chooses them by the number of vectors."""

    tables: int = 3
    groups: int = 1
    probes: int = 4
    scale: float = 0.7
    seed: int = 5

    @cache
    def _table(self, t: int, size: int) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
        """Table ``t`` for vectors of this size: projection, factor of each coordinate, first number, and what each move adds."""
        random = np.random.default_rng([self.seed, t, size])
        project = random.normal(size=(size, 8 * self.groups)) * self.scale
        salt = random.integers(1, 1 << 62, size=8 * self.groups) | 1
        moves = np.rint(2 * _shortest_vectors()).astype(np.int64)
        return project, salt, random.integers(1 << 62), np.einsum("me,ge->gm", moves, salt.reshape(self.groups, 8)).ravel()

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """(rows, tables, 1 + probes) cell numbers of unit vectors, the home cell first. Tables share no numbers."""
        moves = _shortest_vectors()
        out = np.empty((len(unit), self.tables, 1 + self.probes), np.int64)
        for t in range(self.tables):
            project, salt, first, moved = self._table(t, unit.shape[1])
            x = (unit @ project).reshape(-1, 8)
            point = nearest_e8(x)
            # Moving to the neighbour m brings the point nearer by 2 m.(x - point) - |m|^2, with |m|^2 = 2.
            gain = ((x - point) @ moves.T).reshape(len(unit), -1)
            # A few passes for the largest gain are several times faster than a partial sort.
            best, rows = np.empty((len(unit), self.probes), np.int64), np.arange(len(unit))
            for probe in range(self.probes):
                best[:, probe] = gain.argmax(axis=1)
                gain[rows, best[:, probe]] = -np.inf
            doubled = np.rint(2 * point).astype(np.int64).reshape(len(unit), -1)
            home = (doubled * salt).sum(axis=1) + first
            out[:, t, 0] = home
            out[:, t, 1:] = home[:, None] + moved[best]
        return out


#: Up to how many vectors each setting is used. The larger the table, the finer the cells, so a vector is compared with
#: about a hundred unrelated ones at most. Each setting brings 95 of 100 pairs with cosine 0.9 together, and more of the closer ones.
_BY_ROWS = [
    (8_000, LatticeHash()),
    (60_000, LatticeHash(tables=6, groups=2, scale=0.5)),
    (500_000, LatticeHash(tables=10, groups=2, scale=0.6)),
    (2_000_000, LatticeHash(tables=12, groups=3, probes=6, scale=0.5)),
]
#: Brings together 8 in a million pairs of unrelated vectors, so beyond 20 million vectors comparisons grow again.
_FINEST = LatticeHash(tables=24, groups=3, probes=8, scale=0.6)


def for_rows(rows: int) -> LatticeHash:
    """The settings for a table of this many distinct vectors."""
    return next((hashing for most, hashing in _BY_ROWS if rows <= most), _FINEST)


def unit_rows(vectors) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = np.array(list(vectors), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(hashing: LatticeHash):
    @F.pandas_udf("array<long>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            out = pd.Series([None] * len(vectors), dtype=object)
            for _, same in vectors.groupby(vectors.map(len)):
                out[same.index] = list(hashing.cells(unit_rows(same)).reshape(len(same), -1))
            yield out
    return cells


def _first_meetings(cells: np.ndarray, a: np.ndarray, b: np.ndarray, here: np.ndarray, at_once: int = 20_000) -> np.ndarray:
    """Which pairs (a, b) have ``here`` as the smallest cell number they share."""
    out = np.empty(len(a), bool)
    for i in range(0, len(a), at_once):
        x, y = cells[a[i:i + at_once]], cells[b[i:i + at_once]]
        shared = (x[:, :, :, None] == y[:, :, None, :]).any(axis=3)
        out[i:i + at_once] = np.where(shared, x, np.iinfo(np.int64).max).min(axis=(1, 2)) == here[i:i + at_once]
    return out


def _compare(hashing: LatticeHash, cosine: float, block: int = 512, pairs_held: int = 200_000):
    """Per task: the links each vector first meets in these cells, and a link to its group in each cell."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        told = [_links(same) for _, same in rows.groupby(rows["vector"].map(len))]
        return pd.concat(told) if told else pd.DataFrame({"id": [], "links": [], "other": []}, dtype=np.int64)

    def _links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["unit", "id"], ignore_index=True)
        starts = np.flatnonzero(rows["unit"].ne(rows["unit"].shift()))
        ids, copies, part, cell = (rows[c].to_numpy() for c in ("id", "copies", "part", "cell"))
        unit = unit_rows(rows["vector"])
        group, links, held = np.arange(len(rows)), np.zeros(len(rows), np.int64), []
        waiting = 0

        def count() -> None:
            # The cells of many linked vectors are found at once, since most cells link only a few.
            a, b = map(np.concatenate, zip(*held))
            held.clear()
            _, first_row, place = np.unique(ids[np.concatenate([a, b])], return_index=True, return_inverse=True)
            cells = hashing.cells(unit[np.concatenate([a, b])[first_row]])
            first = _first_meetings(cells, place[:len(a)], place[len(a):], cell[a])
            np.add.at(links, a[first], copies[b[first]])
            np.add.at(links, b[first], copies[a[first]])

        for start, past in zip(starts, [*starts[1:], len(rows)]):
            of = part[start:past]
            split = of.min() != of.max()
            for i in range(start, past - 1, block):
                near = np.triu(unit[i:min(i + block, past)] @ unit[i:past].T >= cosine, 1)
                if split:
                    near &= part[i:min(i + block, past), None] != part[i:past]
                a, b = np.nonzero(near)
                if len(a):
                    held.append((a + i, b + i))
                    group[start:past] = merge_groups(group[start:past] - start, a + i - start, b + i - start) + start
                    waiting += len(a)
                    if waiting >= pairs_held:
                        count()
                        waiting = 0
        if held:
            count()
        some = (links > 0) | (group != np.arange(len(rows)))
        return pd.DataFrame({"id": ids[some], "links": links[some], "other": ids[group[some]]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding",
                           cosine: float = 0.9, hashing: LatticeHash | None = None, cell_size: int = 2000,
                           rows_per_task: int = 20_000) -> DataFrame:
    """(vec_id, n_links, component_id) for every row with an id.

    ``n_links`` counts the other rows found with at least this cosine;
    ``component_id`` is the smallest id reachable over such links. Equal
    vectors link to one another and are compared with the others as one.
    Vectors that are null, empty or zero, or hold null or non-finite numbers,
    link with nothing, nor do vectors of different lengths. Without ``hashing``,
    the number of distinct vectors decides how fine the cells are.
    """
    rows = vectors.where(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    usable = finite & F.exists("vector", lambda v: v != 0)
    distinct = materialize(rows.where(usable).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    hashing = hashing or for_rows(distinct.count())
    placed = materialize(distinct.select("id", _cells(hashing)("vector").alias("cells"))
                         .select("id", F.explode(F.array_distinct("cells")).alias("cell")), "cells")
    # A vector alone in a cell meets nobody there, so only shared cells get their vectors.
    shared = materialize(placed.groupBy("cell").count().where("count > 1")
                         .select("cell", "count", F.ceil(F.col("count") / cell_size).cast("int").alias("parts")), "shared-cells")
    meetings = shared.agg(F.coalesce(F.sum(F.col("count") * F.col("parts")), F.lit(0))).first()[0]
    part = F.pmod(F.xxhash64(F.lit(1), "id"), "parts").cast("int")
    units = (placed.join(shared, "cell").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("id", "cell", "part", F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other")).alias("unit"))
             .join(distinct, "id"))
    tasks = max(16, meetings // rows_per_task)
    found = materialize(units.select("id", "copies", "vector", "cell", "part", "unit")
                        .groupBy(F.pmod("unit", F.lit(tasks)).alias("task"))
                        .applyInPandas(_compare(hashing, cosine), "id long, links long, other long"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(found.select("id", "other")).toDF("id", "component")
    of_vector = (distinct.join(links, "id", "left").join(component, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")))
    linked = rows.where(usable).join(of_vector, "vector").select("vec_id", "n_links", "component_id")
    return linked.union(rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id"))
