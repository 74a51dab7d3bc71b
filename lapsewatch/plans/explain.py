"""Per-dealer additive explanations of tree-ensemble margins (path-dependent TreeSHAP).

The fitted trees are read from the saved model's node table -- a table whose
size is fixed by the number and depth of trees, not by the data -- and every
root-to-leaf path is compiled on the driver into per-leaf arrays:
for each distinct feature on the path, the interval the path requires and the
share of training weight that follows the path there (``z``).

Scoring runs in ``mapInPandas`` over the dealers' partitions.  For a leaf with
``m`` distinct path features and a dealer's 0/1 indicators ``o`` (does the
dealer satisfy the path's interval for that feature), the leaf adds

    phi_i += v * (o_i - z_i) * integral over t from 0 to 1 of prod_{j != i} (z_j (1 - t) + o_j t)

to feature i -- the Shapley value of the path-dependent expectation
(Lundberg et al., 2018).  The sums are vectorised over leaves with the same
``m`` and over the possible indicators, or over the dealers of a batch when
these are fewer.  ``base + sum(phi) == margin`` holds exactly up to rounding.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _node_table(spark: SparkSession, model_path: str) -> pd.DataFrame:
    rows = spark.read.parquet(f"{model_path}/data").select(
        F.col("treeID") if "treeID" in spark.read.parquet(f"{model_path}/data").columns else F.lit(0).alias("treeID"),
        "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold").collect()
    return pd.DataFrame([r.asDict() for r in rows])


class CompiledEnsemble:
    """Leaf groups by number of distinct path features, ready for vectorised TreeSHAP."""

    def __init__(self, groups: dict[int, dict[str, np.ndarray]], base: float, n_features: int, margin_scale: str):
        self.groups = groups
        self.base = base
        self.n_features = n_features
        self.margin_scale = margin_scale


def compile_ensemble(spark: SparkSession, model, model_path: str) -> CompiledEnsemble:
    """Compile a saved GBT (margin in log-odds) or random forest (margin = probability)."""
    nodes = _node_table(spark, model_path)
    is_gbt = type(model).__name__.startswith("GBT")
    weights = list(model.treeWeights) if is_gbt else [1.0 / model.getNumTrees] * model.getNumTrees
    n_features = model.numFeatures
    leaves: dict[int, list] = {}
    base = 0.0
    for tree_id, tree in nodes.groupby("treeID"):
        by_id = {int(r.id): r for r in tree.itertuples()}
        scale = (2.0 * weights[int(tree_id)]) if is_gbt else weights[int(tree_id)]

        def cover(r):
            stats = list(r.impurityStats)
            return float(stats[0]) if is_gbt else float(sum(stats))

        def value(r):
            if is_gbt:
                return float(r.prediction)
            stats = list(r.impurityStats)
            tot = float(sum(stats))
            return float(stats[1]) / tot if tot > 0 and len(stats) > 1 else 0.0

        root = by_id[0] if 0 in by_id else tree.iloc[0]
        root_cover = cover(root)
        stack = [(root, {})]
        while stack:
            node, path = stack.pop()
            if int(node.leftChild) < 0:
                v = scale * value(node)
                base += v * cover(node) / root_cover
                m = len(path)
                feats = sorted(path)
                leaves.setdefault(m, []).append((v, [(f, *path[f]) for f in feats]))
                continue
            f = int(node.featureIndex)
            thr = float(list(node.leftCategoriesOrThreshold)[0])
            c_node = cover(node)
            for child_id, is_left in ((int(node.leftChild), True), (int(node.rightChild), False)):
                child = by_id[child_id]
                lo, hi, z = path.get(f, (-math.inf, math.inf, 1.0))
                lo, hi = (lo, min(hi, thr)) if is_left else (max(lo, thr), hi)
                frac = cover(child) / c_node if c_node > 0 else 0.0
                new = dict(path)
                new[f] = (lo, hi, z * frac)
                stack.append((child, new))
    groups = {}
    for m, items in leaves.items():
        v = np.array([it[0] for it in items])
        if m == 0:
            groups[0] = {"v": v}
            continue
        feat = np.array([[p[0] for p in it[1]] for it in items], dtype=np.int64)
        lo = np.array([[p[1] for p in it[1]] for it in items])
        hi = np.array([[p[2] for p in it[1]] for it in items])
        z = np.array([[p[3] for p in it[1]] for it in items])
        groups[m] = {"v": v, "feat": feat, "lo": lo, "hi": hi, "z": z}
    return CompiledEnsemble(groups, base, n_features, "log_odds" if is_gbt else "probability")


#: Numbers that the working arrays of one block of leaves hold at most.
BLOCK_SIZE = 1 << 20


def _leaf_shares(o: np.ndarray, z: np.ndarray, v: np.ndarray) -> np.ndarray:
    """What each leaf adds to each of its ``m`` features, ``(m, L, K)``, for indicators ``o`` of shape ``(L, m, K)``."""
    m = z.shape[1]
    # Gauss-Legendre nodes on 0..1, exact for the degree m - 1 of the product
    nodes, weights = np.polynomial.legendre.leggauss((m + 1) // 2)
    shares = np.zeros((m, len(v), o.shape[2]))
    for t, weight in zip((nodes + 1) / 2, weights / 2):
        factors = z[:, :, None] * (1 - t) + o * t
        after = [np.full(shares.shape[1:], weight)]
        for j in range(m - 1, 0, -1):
            after.append(after[-1] * factors[:, j])
        before = 1.0
        for i in range(m):
            shares[i] += before * after[m - 1 - i]
            before = before * factors[:, i]
    return shares * (v[:, None, None] * (o - z[:, :, None])).transpose(1, 0, 2)


def shap_values(ens: CompiledEnsemble, X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(phi [rows x features], margin [rows]) for a dense feature matrix ``X``.

    A leaf with ``m`` features treats all rows with the same ``m`` indicators alike.  With more rows than
    the ``2^m`` possible cases, each case is worked out once and the rows look theirs up.
    """
    R = X.shape[0]
    columns = np.ascontiguousarray(X.T)
    phi = np.zeros((ens.n_features, R))
    margin = np.zeros(R)
    for m, g in ens.groups.items():
        if m == 0:
            margin += g["v"].sum()
            continue
        look_up = R > 2**m
        cases = (np.arange(2**m) >> np.arange(m)[:, None] & 1).astype(float) if look_up else None
        leaf_block = max(1, BLOCK_SIZE // ((2**m if look_up else R) * (m + 1)))
        for start in range(0, len(g["v"]), leaf_block):
            sl = slice(start, start + leaf_block)
            feat, lo, hi, z, v = g["feat"][sl], g["lo"][sl], g["hi"][sl], g["z"][sl], g["v"][sl]
            if not look_up:
                xs = columns[feat]                            # (L, m, R)
                o = ((xs > lo[:, :, None]) & (xs <= hi[:, :, None])).astype(float)
                margin += (v[:, None] * o.prod(axis=1)).sum(axis=0)
                for i, share in enumerate(_leaf_shares(o, z, v)):
                    np.add.at(phi, feat[:, i], share)
                continue
            shares = _leaf_shares(cases[None], z, v)
            for leaf in range(len(v)):
                case = np.zeros(R, dtype=np.intp)
                for i in range(m):
                    x = columns[feat[leaf, i]]
                    case += ((x > lo[leaf, i]) & (x <= hi[leaf, i])) * (1 << i)
                margin += v[leaf] * (case == 2**m - 1)
                for i in range(m):
                    phi[feat[leaf, i]] += shares[i, leaf].take(case)
    return phi.T, margin


def _ship_by_value() -> None:
    """Send this module's code with the task so Python workers need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def contributions(df: DataFrame, features: list[str], ens: CompiledEnsemble, key: str = "dealer_id") -> DataFrame:
    """Long table (key, feature, contribution, base, margin) for every row of ``df`` and every model feature."""
    names = list(features)
    _ship_by_value()

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = pdf[names].to_numpy(dtype=float)
            phi, margin = shap_values(ens, X)
            n = len(pdf)
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), len(names)),
                "feature": np.tile(np.array(names, dtype=object), n),
                "contribution": phi.reshape(-1),
                "base": np.full(n * len(names), ens.base),
                "margin": np.repeat(margin, len(names)),
            })

    schema = f"{key} BIGINT, feature STRING, contribution DOUBLE, base DOUBLE, margin DOUBLE"
    return df.select(key, *[F.col(f).cast("double") for f in names]).mapInPandas(run, schema)
