"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) trained and applied on Spark.

Sampling draws from ``H(...)``, the top 32 bits of Spark's ``xxhash64`` of
the arguments (integers as 32-bit values, strings as UTF-8), read as an
unsigned integer.
Sampling runs as Spark expressions, and the tree builder's own draws come
from a generator seeded per tree; the result depends neither on row order
nor on partitioning.

Plan:

1. Sample. Each tree takes the ``psi = min(max_samples, n)`` accounts with
   the smallest ``H(seed, tree, id)``: a uniform sample without replacement.
   Rows far beyond the expected cut never reach the shuffle, so its size is
   bounded by the forest, not by ``n``.
2. Fit. ``groupBy("tree_id").applyInPandas`` builds each tree on an
   executor from at most ``psi`` rows, sorted by employee_id. The samples
   are hash-partitioned by tree into a fixed number of partitions first, so
   the Python stage runs on many executors however small the table is.
   Nodes are numbered as a heap (root 1, children ``2k`` and ``2k + 1``) and
   built depth first, left child first. Each tree draws from its own NumPy
   generator seeded with ``(seed, tree)``: a node picks one of the features
   that vary within it uniformly and splits at ``lo + u * (hi - lo)`` with
   ``u`` uniform in [0, 1); ``x <= split`` goes left. A node becomes a leaf
   at one row, with no varying feature, or at the depth limit
   ``ceil(log2(psi))``.
3. Score. The node table (at most ``trees * (2^(depth+1) - 1)`` rows) is
   broadcast, and a pandas UDF over the features walks all trees for a batch of
   accounts at once with NumPy: ``h = depth + c(leaf size)``, ``s = 2^(-mean(h) / c(psi))``.

Splits are uniform within a feature's range inside the node, so any
per-feature affine map, z-scoring included, leaves every tree's partition of
the accounts unchanged. The model therefore trains on the null-filled
features directly.
"""

from __future__ import annotations

from dataclasses import dataclass
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.config import DEFAULT_CONFIG, RiskConfig
from accesslens.functions.numeric import round_half_even
from accesslens.operators.profiles import feature_matrix
from accesslens.operators.quantile import exact_percentile

# The tree builder and scorer run in Python workers; shipping this module's
# functions by value means executors need only NumPy and pandas installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType(), False),
    T.StructField("node_id", T.IntegerType(), False),
    T.StructField("feature", T.IntegerType(), False),
    T.StructField("threshold", T.DoubleType(), False),
    T.StructField("size", T.LongType(), False),
    T.StructField("is_leaf", T.BooleanType(), False),
])


def unit_hash_col(*parts) -> F.Column:
    """``H(parts)``, the top 32 bits of ``xxhash64(parts)``; parts are columns or literals."""
    cols = [p if isinstance(p, F.Column) else F.lit(p) for p in parts]
    return F.shiftrightunsigned(F.xxhash64(*cols), 32)


def average_path_length(m):
    """c(m): mean path length of an unsuccessful search in a binary search tree
    of m points; c(1) = 0 and c(2) = 1."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def depth_limit(psi: int) -> int:
    return int(math.ceil(math.log2(max(psi, 2))))


@dataclass(frozen=True)
class IsolationForestModel:
    """The fitted node table in heap layout: arrays of shape (trees, slots)."""

    psi: int
    max_depth: int
    feature: np.ndarray     # int, -1 at leaves and unused slots
    threshold: np.ndarray   # float
    size: np.ndarray        # training rows that reached the node
    is_leaf: np.ndarray     # bool

    @property
    def trees(self) -> int:
        return self.feature.shape[0]

    def arrays(self) -> dict:
        """Plain values for broadcasting to Python workers."""
        return {"psi": self.psi, "max_depth": self.max_depth, "feature": self.feature,
                "threshold": self.threshold, "size": self.size, "is_leaf": self.is_leaf}

    def scores(self, x: np.ndarray) -> np.ndarray:
        return forest_scores(self.arrays(), x)


def mean_path_lengths(model: dict, x: np.ndarray) -> np.ndarray:
    """Mean path length of each row of ``x`` (rows × features) over all trees."""
    feature, threshold, is_leaf = model["feature"], model["threshold"], model["is_leaf"]
    trees, b = feature.shape[0], x.shape[0]
    t_idx = np.arange(trees)[:, None]
    rows = np.arange(b)[None, :]
    node = np.ones((trees, b), dtype=np.int64)
    for _ in range(model["max_depth"]):
        leaf = is_leaf[t_idx, node]
        if leaf.all():
            break
        feat = np.where(leaf, 0, feature[t_idx, node])
        go_right = x[rows, feat] > threshold[t_idx, node]
        node = np.where(leaf, node, 2 * node + go_right.astype(np.int64))
    depth = np.floor(np.log2(node)).astype(np.float64)
    h = depth + average_path_length(model["size"][t_idx, node])
    return h.mean(axis=0)


def forest_scores(model: dict, x: np.ndarray) -> np.ndarray:
    """Isolation score ``s`` in (0, 1]; higher is easier to isolate."""
    if model["psi"] <= 1:
        return np.full(x.shape[0], 0.5)
    c = float(average_path_length(np.array([model["psi"]]))[0])
    return np.power(2.0, -mean_path_lengths(model, x) / c)


def _build_tree(x: np.ndarray, tree_id: int, seed: int, max_depth: int) -> list[tuple]:
    """Nodes ``(tree_id, node_id, feature, threshold, size, is_leaf)`` of one tree."""
    rng = np.random.default_rng([seed, tree_id])
    nodes = []
    stack = [(1, np.arange(x.shape[0]), 0)]
    while stack:
        node, idx, depth = stack.pop()
        if len(idx) <= 1 or depth >= max_depth:
            nodes.append((tree_id, node, -1, 0.0, len(idx), True))
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            nodes.append((tree_id, node, -1, 0.0, len(idx), True))
            continue
        f = int(varying[rng.integers(len(varying))])
        split = lo[f] + rng.random() * (hi[f] - lo[f])
        if not split < hi[f]:
            split = lo[f]
        left = sub[:, f] <= split
        nodes.append((tree_id, node, f, float(split), len(idx), False))
        # Pushed right first so the left child is built first.
        stack.append((2 * node + 1, idx[~left], depth + 1))
        stack.append((2 * node, idx[left], depth + 1))
    return nodes


def tree_samples(matrix: DataFrame, n: int, cfg: RiskConfig = DEFAULT_CONFIG,
                 partitions: int | None = None) -> DataFrame:
    """``(tree_id, employee_id, features...)``: each tree's sample of ``psi`` accounts.

    With ``partitions``, rows are hash-partitioned by tree into that many
    partitions before the per-tree ranking, and that one shuffle serves the
    ranking and any later grouping by tree.
    """
    psi = min(cfg.forest_max_samples, n)
    order = Window.partitionBy("tree_id").orderBy("_h", "employee_id")
    # Each tree takes the accounts with its smallest hashes. A cut far above the
    # expected place of the last one keeps the others out of the shuffle.
    expected = psi + 12 * math.sqrt(psi)
    cut = 2 ** 32 if expected >= n else int(2 ** 32 * expected / n)
    exploded = (matrix.withColumn("tree_id", F.explode(F.sequence(F.lit(0), F.lit(cfg.forest_trees - 1))))
                .withColumn("_h", unit_hash_col(cfg.forest_seed, F.col("tree_id"), F.col("employee_id")))
                .filter(F.col("_h") < F.lit(cut)))
    if partitions:
        exploded = exploded.repartition(partitions, "tree_id")
    return (exploded
            .withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") <= psi)
            .drop("_h", "_rank"))


def fit_isolation_forest(profiles: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG,
                         n: int | None = None) -> DataFrame:
    """Fit the forest on the accounts' features; returns the node table.

    One group per tree, each at most ``psi`` rows, runs the builder in a
    Python worker; the node table is small and bounded by the forest's size.
    """
    matrix = feature_matrix(profiles, cfg)
    if n is None:
        n = matrix.count()
    psi = max(min(cfg.forest_max_samples, n), 1)
    max_depth = depth_limit(psi)
    feats = list(cfg.forest_features)
    seed = cfg.forest_seed

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("employee_id", kind="mergesort")
        tree_id = int(pdf["tree_id"].iloc[0])
        x = pdf[feats].to_numpy(dtype=np.float64)
        rows = _build_tree(x, tree_id, seed, max_depth)
        return pd.DataFrame(rows, columns=NODE_SCHEMA.fieldNames())

    # An explicit partition count is kept by adaptive execution, which would
    # otherwise coalesce the small sample into one or two Python tasks.
    slots = max(1, min(cfg.forest_trees, matrix.sparkSession.sparkContext.defaultParallelism * 2))
    return tree_samples(matrix, n, cfg, slots).groupBy("tree_id").applyInPandas(fit, NODE_SCHEMA)


def collect_model(nodes: DataFrame, n: int, cfg: RiskConfig = DEFAULT_CONFIG) -> IsolationForestModel:
    """Bring the bounded node table to the driver in heap layout."""
    psi = max(min(cfg.forest_max_samples, n), 1)
    max_depth = depth_limit(psi)
    slots = 2 ** (max_depth + 1)
    trees = cfg.forest_trees
    feature = np.full((trees, slots), -1, dtype=np.int64)
    threshold = np.zeros((trees, slots))
    size = np.zeros((trees, slots))
    is_leaf = np.ones((trees, slots), dtype=bool)
    pdf = nodes.toPandas()
    if len(pdf):
        t = pdf["tree_id"].to_numpy()
        k = pdf["node_id"].to_numpy()
        feature[t, k] = pdf["feature"].to_numpy()
        threshold[t, k] = pdf["threshold"].to_numpy()
        size[t, k] = pdf["size"].to_numpy()
        is_leaf[t, k] = pdf["is_leaf"].to_numpy()
    return IsolationForestModel(psi, max_depth, feature, threshold, size, is_leaf)


def isolation_scores(profiles: DataFrame, model: IsolationForestModel,
                     cfg: RiskConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """``employee_id``, the ``keep`` columns and ``isolation_score`` for every account."""
    shared = profiles.sparkSession.sparkContext.broadcast(model.arrays())

    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest_scores(shared.value, np.stack([c.to_numpy(dtype=np.float64) for c in columns], axis=1)))

    # Only the features pass through Python; the kept columns stay in the JVM.
    features = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cfg.forest_features]
    return profiles.select("employee_id", *[c for c in keep if c != "employee_id"],
                           F.pandas_udf(score, "double")(*features).alias("isolation_score"))


def anomaly_scores(profiles: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG,
                   keep: tuple[str, ...] = (), approximate: bool = False,
                   materialize: bool = True) -> DataFrame:
    """Fit, score and calibrate: adds ``isolation_score``, ``anomaly_score`` and ``is_anomaly``.

    ``anomaly_score`` rescales ``s`` to 0-100 against the population's
    minimum and maximum (half-to-even to 2 decimals); ``is_anomaly`` is ``s``
    strictly above its 92nd percentile for contamination 0.08, exact by
    default or from ``percentile_approx`` when ``approximate``. The profiles
    are read several times, so they are checkpointed first unless
    ``materialize`` is false because the caller already did.
    """
    if materialize:
        profiles = profiles.checkpoint(eager=True)
    n = profiles.count()
    spark: SparkSession = profiles.sparkSession
    if n == 0:
        schema = profiles.select("employee_id", *[c for c in keep if c != "employee_id"]).schema
        empty = spark.createDataFrame([], schema)
        return empty.withColumns({"isolation_score": F.lit(None).cast("double"),
                                  "anomaly_score": F.lit(None).cast("double"),
                                  "is_anomaly": F.lit(None).cast("boolean")})
    model = collect_model(fit_isolation_forest(profiles, cfg, n), n, cfg)
    scored = isolation_scores(profiles, model, cfg, keep).checkpoint(eager=True)
    return flag_anomalies(rescale_anomaly(scored), cfg, approximate)


def rescale_anomaly(scored: DataFrame, col: str = "isolation_score") -> DataFrame:
    """Adds ``anomaly_score``: ``s`` rescaled to 0-100 against the population.

    ``100 * (1 - (max s - s) / (max s - min s + 1e-9))``, half-to-even to 2
    decimals; the top account gets 100, and if all tie everyone does. The
    minimum and maximum come from one global aggregate.
    """
    s = F.col(col)
    lo, hi = scored.agg(F.min(s), F.max(s)).first()
    if lo is None:
        return scored.withColumn("anomaly_score", F.lit(None).cast("double"))
    rescaled = F.lit(100.0) * (F.lit(1.0) - (F.lit(hi) - s) / (F.lit(hi - lo) + F.lit(1e-9)))
    return scored.withColumn("anomaly_score", round_half_even(rescaled, 2))


def flag_anomalies(scored: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG, approximate: bool = False,
                   col: str = "isolation_score") -> DataFrame:
    """Adds ``is_anomaly``: ``s`` strictly above its ``1 - contamination`` percentile.

    The percentile is exact and linearly interpolated (a bucketed range
    search, never one task holding every value), or from
    ``percentile_approx`` when ``approximate``.
    """
    s = F.col(col)
    q = 1.0 - cfg.contamination
    if approximate:
        threshold = scored.agg(F.percentile_approx(s, q, cfg.approx_percentile_accuracy)).first()[0]
    else:
        threshold = exact_percentile(scored, col, q, final_values=cfg.quantile_final_values)
    if threshold is None:
        return scored.withColumn("is_anomaly", F.lit(None).cast("boolean"))
    return scored.withColumn("is_anomaly", s > F.lit(threshold))
