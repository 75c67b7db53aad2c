"""The isolation forest: agreement with a single-process fit, laws and edge cases."""

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from accesslens.config import RiskConfig
from accesslens.operators import forest
from accesslens.operators.quantile import exact_percentile

FEATS = RiskConfig().forest_features


def unit_hash(*parts) -> int:
    """``H(parts)`` in Python: the top 32 bits of Spark's ``xxhash64(parts)``.

    Spark chains the parts, each hashed with the previous result as seed,
    starting from 42; integers are hashed as 4 little-endian bytes.
    """
    h = 42
    for p in parts:
        data = int(p).to_bytes(4, "little", signed=True) if isinstance(p, int) else str(p).encode("utf-8")
        h = xxhash.xxh64(data, seed=h).intdigest()
    return h >> 32


def profiles_frame(spark, x: np.ndarray, ids=None):
    ids = ids or [f"E{i:05d}" for i in range(len(x))]
    pdf = pd.DataFrame(x, columns=list(FEATS))
    pdf.insert(0, "employee_id", ids)
    return spark.createDataFrame(pdf)


def brute_force_scores(x: np.ndarray, ids, cfg: RiskConfig):
    """The same forest computed in one process: each tree's sample by the
    smallest per-tree hash, built and scored with NumPy."""
    n = len(ids)
    psi = min(cfg.forest_max_samples, n)
    depth = forest.depth_limit(psi)
    slots = 2 ** (depth + 1)
    trees = cfg.forest_trees
    feature = np.full((trees, slots), -1)
    threshold = np.zeros((trees, slots))
    size = np.zeros((trees, slots))
    leaf = np.ones((trees, slots), dtype=bool)
    for t in range(trees):
        ranked = sorted(range(n), key=lambda i: (unit_hash(cfg.forest_seed, t, ids[i]), ids[i]))[:psi]
        chosen = sorted(ranked, key=lambda i: ids[i])
        for (_, node, f, thr, sz, lf) in forest._build_tree(x[chosen], t, cfg.forest_seed, depth):
            feature[t, node], threshold[t, node], size[t, node], leaf[t, node] = f, thr, sz, lf
    model = {"psi": psi, "max_depth": depth, "feature": feature, "threshold": threshold,
             "size": size, "is_leaf": leaf}
    return forest.forest_scores(model, x)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(10.0, 1.0, size=(300, len(FEATS)))
    x[:3] += 25.0  # three planted outliers
    return x, [f"E{i:05d}" for i in range(len(x))]


def test_matches_single_process_forest(spark, planted):
    cfg = RiskConfig(forest_trees=20)
    x, ids = planted
    got = forest.anomaly_scores(profiles_frame(spark, x, ids), cfg).toPandas().set_index("employee_id")
    expected = brute_force_scores(x, ids, cfg)
    np.testing.assert_allclose(got.loc[ids, "isolation_score"].to_numpy(), expected, rtol=1e-12)


def test_planted_outliers_rank_first_and_laws(spark, planted):
    x, ids = planted
    res = forest.anomaly_scores(profiles_frame(spark, x, ids)).toPandas()
    top = res.sort_values("isolation_score", ascending=False)["employee_id"].head(3)
    assert set(top) == {"E00000", "E00001", "E00002"}
    assert res["anomaly_score"].max() == 100.0
    assert res["anomaly_score"].between(0, 100).all()
    flagged, rest = res[res.is_anomaly], res[~res.is_anomaly]
    assert flagged["isolation_score"].min() > rest["isolation_score"].max()
    threshold = np.percentile(res["isolation_score"], 92)
    assert (res["is_anomaly"] == (res["isolation_score"] > threshold)).all()


def test_independent_of_row_order_and_partitioning(spark, planted):
    x, ids = planted
    df = profiles_frame(spark, x, ids)
    a = forest.anomaly_scores(df).toPandas().sort_values("employee_id").reset_index(drop=True)
    shuffled = df.orderBy(F.rand(3)).repartition(5)
    b = forest.anomaly_scores(shuffled).toPandas().sort_values("employee_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_all_identical_accounts(spark):
    x = np.ones((40, len(FEATS)))
    res = forest.anomaly_scores(profiles_frame(spark, x)).toPandas()
    assert (res["anomaly_score"] == 100.0).all()
    assert not res["is_anomaly"].any()


def test_single_account(spark):
    res = forest.anomaly_scores(profiles_frame(spark, np.ones((1, len(FEATS))))).toPandas()
    assert res["isolation_score"].tolist() == [0.5]
    assert res["anomaly_score"].tolist() == [100.0]
    assert res["is_anomaly"].tolist() == [False]


def test_sampling_keeps_psi_per_tree(spark):
    cfg = RiskConfig(forest_trees=4, forest_max_samples=16)
    rng = np.random.default_rng(1)
    df = profiles_frame(spark, rng.normal(size=(300, len(FEATS))))
    counts = forest.tree_samples(forest.feature_matrix(df, cfg), 300, cfg).groupBy("tree_id").count().collect()
    assert sorted(r["count"] for r in counts) == [16] * 4
    nodes = forest.fit_isolation_forest(df, cfg).toPandas()
    roots = nodes[nodes.node_id == 1]
    assert sorted(roots["size"]) == [16] * 4


def test_approximate_flags_within_rank_error(spark, planted):
    x, ids = planted
    res = forest.anomaly_scores(profiles_frame(spark, x, ids), approximate=True).toPandas()
    s = res.sort_values("isolation_score", ascending=False).reset_index(drop=True)
    n = len(s)
    assert s.loc[: int(0.075 * n) - 1, "is_anomaly"].all()
    assert not s.loc[int(0.085 * n) + 1:, "is_anomaly"].any()


@pytest.mark.parametrize("final_values", [5, 50_000])
def test_exact_percentile_matches_numpy(spark, final_values):
    rng = np.random.default_rng(11)
    v = np.concatenate([rng.exponential(size=2000), np.full(300, 0.25), rng.normal(size=500) * 1e-9])
    df = spark.createDataFrame(pd.DataFrame({"v": v}))
    for p in (0.0, 0.08, 0.5, 0.92, 1.0):
        assert exact_percentile(df, "v", p, final_values=final_values) == pytest.approx(np.percentile(v, 100 * p),
                                                                                       rel=1e-15, abs=0)


def test_exact_percentile_across_tie_blocks(spark):
    v = np.array([1.0] * 10 + [2.0] * 10 + [5.0])
    df = spark.createDataFrame(pd.DataFrame({"v": v}))
    for p in (0.25, 0.475, 0.5, 0.96, 0.99):
        assert exact_percentile(df, "v", p, final_values=4) == pytest.approx(np.percentile(v, 100 * p), rel=1e-15)


def test_tree_builds_keep_their_own_partitions(spark, planted):
    x, ids = planted
    nodes = forest.fit_isolation_forest(profiles_frame(spark, x, ids), RiskConfig(forest_trees=20))
    plan = nodes._jdf.queryExecution().executedPlan().toString()
    # A partition count fixed by the operator, which adaptive execution does not coalesce.
    assert "hashpartitioning(tree_id" in plan and "REPARTITION_BY_NUM" in plan
    assert nodes.select("tree_id").distinct().count() == 20
