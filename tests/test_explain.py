"""TreeSHAP contributions against exhaustive Shapley values on small models (synthetic rows)."""

import itertools
import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from lapsewatch.plans.explain import CompiledEnsemble, compile_ensemble, contributions, shap_values


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        a, b, c = rnd.random(), rnd.random(), float(rnd.randint(0, 3))
        label = int(a + 0.5 * b + rnd.random() * 0.3 > 0.9)
        rows.append((i, a, b, c, label))
    df = spark.createDataFrame(rows, "dealer_id BIGINT, a DOUBLE, b DOUBLE, c DOUBLE, churn_label INT")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df).cache()


def _expectation(tree_nodes, x, subset):
    """Path-dependent E[f(x) | x_S] of one compiled tree (dict of nodes) by recursion."""
    def go(n):
        node = tree_nodes[n]
        if node["leaf"]:
            return node["value"]
        f, thr = node["feature"], node["threshold"]
        if f in subset:
            return go(node["left"] if x[f] <= thr else node["right"])
        l, r = node["left"], node["right"]
        return (tree_nodes[l]["cover"] * go(l) + tree_nodes[r]["cover"] * go(r)) / node["cover"]
    return go(0)


def _trees(spark, path, model, is_gbt):
    nodes = spark.read.parquet(f"{path}/data").collect()
    weights = list(model.treeWeights) if is_gbt else [1.0 / model.getNumTrees] * model.getNumTrees
    trees = {}
    for r in nodes:
        tid = r["treeID"] if "treeID" in r.__fields__ else 0
        nd = r["nodeData"]
        stats = list(nd["impurityStats"])
        cover = stats[0] if is_gbt else sum(stats)
        value = nd["prediction"] if is_gbt else (stats[1] / sum(stats) if len(stats) > 1 and sum(stats) else 0.0)
        scale = 2 * weights[tid] if is_gbt else weights[tid]
        trees.setdefault(tid, {})[nd["id"]] = {
            "leaf": nd["leftChild"] < 0, "left": nd["leftChild"], "right": nd["rightChild"], "cover": cover,
            "value": scale * value, "feature": nd["split"]["featureIndex"],
            "threshold": list(nd["split"]["leftCategoriesOrThreshold"] or [0.0])[0]}
    return trees


def _brute_shap(trees, x, n):
    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for k in range(n):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                with_i = sum(_expectation(t, x, set(s) | {i}) for t in trees.values())
                without = sum(_expectation(t, x, set(s)) for t in trees.values())
                phi[i] += w * (with_i - without)
    return phi


@pytest.mark.parametrize("kind", ["gbt", "rf"])
def test_shapley_values_exact_and_additive(spark, data, kind, tmp_path):
    if kind == "gbt":
        model = GBTClassifier(labelCol="churn_label", maxIter=5, maxDepth=3, seed=1).fit(data)
    else:
        model = RandomForestClassifier(labelCol="churn_label", numTrees=4, maxDepth=3, seed=1).fit(data)
    path = str(tmp_path / kind)
    model.write().save(path)
    ens = compile_ensemble(spark, model, path)
    X = np.array([[r.a, r.b, r.c] for r in data.limit(12).collect()])
    phi, margin = shap_values(ens, X)
    trees = _trees(spark, path, model, kind == "gbt")
    for row, p in zip(X, phi):
        assert np.allclose(p, _brute_shap(trees, row, 3), atol=1e-9)
    probs = np.array([r.p for r in model.transform(data.limit(12)).select(vector_to_array("probability")[1].alias("p")).collect()])
    want = np.log(probs / (1 - probs)) if kind == "gbt" else probs
    assert np.allclose(margin, want, atol=1e-9)
    assert np.allclose(ens.base + phi.sum(axis=1), margin, atol=1e-9)


def test_contributions_long_table(spark, data, tmp_path):
    model = GBTClassifier(labelCol="churn_label", maxIter=3, maxDepth=2, seed=1).fit(data)
    path = str(tmp_path / "m")
    model.write().save(path)
    ens = compile_ensemble(spark, model, path)
    out = contributions(data.select("dealer_id", "a", "b", "c"), ["a", "b", "c"], ens)
    rows = out.collect()
    assert len(rows) == 300 * 3
    per = {}
    for r in rows:
        per.setdefault(r.dealer_id, []).append(r)
    for rs in per.values():
        assert abs(rs[0].base + sum(r.contribution for r in rs) - rs[0].margin) < 1e-9


def test_contributions_of_many_rows_take_little_memory():
    """Rows that share a block of leaves give what each gives alone, without arrays of rows times leaves."""
    rng = np.random.default_rng(3)
    low = rng.normal(-1, 1, (512, 6))
    leaves = {"v": rng.normal(size=512), "feat": np.array([rng.permutation(8)[:6] for _ in range(512)]), "lo": low, "hi": low + 2, "z": rng.uniform(0.2, 0.9, (512, 6))}
    ens = CompiledEnsemble({6: leaves}, 0.0, 8, "log_odds")
    X = rng.normal(size=(4000, 8))
    tracemalloc.start()
    phi, margin = shap_values(ens, X)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    few_phi, few_margin = shap_values(ens, X[:20])
    assert np.allclose(phi[:20], few_phi, atol=1e-9) and np.allclose(margin[:20], few_margin, atol=1e-9)
