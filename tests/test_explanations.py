"""Score explanations: exact on small forests, and their laws on a whole scoring run."""

import numpy as np
from pyspark.sql import functions as F
import pytest

from accesslens import jobs
from accesslens.config import DEFAULT_CONFIG
from accesslens.functions.rules import rule_points
from accesslens.operators import forest


def _small_forest(trees=6, features=4, psi=12):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 5, (psi, features)).astype(float)
    x[:, 3] = 2.0
    depth = forest.depth_limit(psi)
    shape = (trees, 2 ** (depth + 1))
    model = forest.IsolationForestModel(psi, depth, np.full(shape, -1), np.zeros(shape), np.zeros(shape), np.ones(shape, bool))
    for t in range(trees):
        for _, node, feature, split, size, leaf in forest._build_tree(x, t, 1, depth):
            model.feature[t, node], model.threshold[t, node] = feature, split
            model.size[t, node], model.is_leaf[t, node] = size, leaf
    return model, x


def _known(model, tree, node, depth, x, known):
    """Expected path length below a node when only some features are known."""
    size = model.size[tree, node]
    if model.is_leaf[tree, node]:
        return depth + forest.average_path_length([size])[0]
    f = model.feature[tree, node]
    if f in known:
        return _known(model, tree, 2 * node + int(x[f] > model.threshold[tree, node]), depth + 1, x, known)
    return sum(model.size[tree, 2 * node + s] / size * _known(model, tree, 2 * node + s, depth + 1, x, known) for s in (0, 1))


def test_explanations_add_up(spark, sf0001):
    found = jobs.risk_explanations(spark, sf0001)
    assert found.columns == ["employee_id", "factor", "mean_points", "contribution"]
    scores = jobs._stored(spark, sf0001).risk_scores.where("total_events IS NOT NULL")
    assert found.count() == 22 * scores.count() > 0
    sums = found.groupBy("employee_id").agg(F.sum("mean_points").alias("points"), F.sum("contribution").alias("total"))
    both = sums.join(scores, "employee_id")
    assert both.count() == scores.count()
    assert both.where((F.abs(F.col("points") - F.col("avg_rule_score")) > 1e-9)
                      | (F.abs(F.col("total") - F.col("final_risk_score")) > 0.01)).count() == 0
    assert found.where("factor = 'model_base'").select("contribution").distinct().count() == 1
    assert {r[0] for r in found.select("factor").distinct().collect()} == {
        *rule_points(), "limit", "model_base", *DEFAULT_CONFIG.forest_features}
