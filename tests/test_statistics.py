"""AUC, KS, ranks and quantiles against brute force on random values made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.operators.auc import binned_auc, exact_auc, ks_distance
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.operators.ranking import exact_rank, prefix_sums


def brute_auc(rows):
    pos = [v for v, l in rows if l == 1]
    neg = [v for v, l in rows if l == 0]
    s = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return s / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scored(spark):
    rnd = random.Random(7)
    rows = [("a", float(rnd.randint(0, 30)), rnd.random() < 0.3) for _ in range(400)]
    rows += [("b", rnd.gauss(0, 1) + (1.0 if i % 4 == 0 else 0.0), i % 4 == 0) for i in range(300)]
    rows += [("c", 1.0, i % 2 == 0) for i in range(30)]  # one value only: AUC 0.5
    return spark.createDataFrame([(f, v, int(l)) for f, v, l in rows], "feature STRING, value DOUBLE, label INT"), rows


def test_exact_auc_matches_pair_counting(spark, scored):
    df, rows = scored
    got = {x.feature: x.auc for x in exact_auc(df).collect()}
    for f in "abc":
        want = brute_auc([(v, int(l)) for g, v, l in rows if g == f])
        assert abs(got[f] - want) < 1e-12


@pytest.mark.parametrize("bins", [500, None])
def test_binned_auc_is_close(spark, scored, bins):
    df, rows = scored
    table = binned_auc(df, bins=bins) if bins else binned_auc(df)
    got = {x.feature: x.auc for x in table.collect()}
    for f in "abc":
        assert abs(got[f] - brute_auc([(v, int(l)) for g, v, l in rows if g == f])) < 0.005


def test_ks_distance(spark, scored):
    df, rows = scored
    got = {x.feature: x.ks for x in ks_distance(df).collect()}
    for f in "ab":
        pos = np.array([v for g, v, l in rows if g == f and l])
        neg = np.array([v for g, v, l in rows if g == f and not l])
        grid = np.unique(np.concatenate([pos, neg]))
        want = max(abs((pos <= x).mean() - (neg <= x).mean()) for x in grid)
        assert abs(got[f] - want) < 1e-12


def test_distributed_prefix_sums_and_rank(spark):
    rnd = random.Random(3)
    rows = [(g, i, rnd.randint(-5, 5)) for g in ("x", "y") for i in range(500)]
    df = spark.createDataFrame(rows, "g STRING, i INT, v INT").repartition(7)
    out = prefix_sums(df, [F.col("i")], ["g"], ["v"]).collect()
    for g in ("x", "y"):
        vals = [v for gg, i, v in sorted(rows) if gg == g]
        cum = np.cumsum(vals)
        got = sorted((r.i, r.v_cum) for r in out if r.g == g)
        assert [c for _, c in got] == list(cum)
    ranked = exact_rank(df, [F.col("v").desc(), F.col("i")], ["g"], "rk").collect()
    for g in ("x", "y"):
        want = [i for _, i in sorted((-v, i) for gg, i, v in rows if gg == g)]
        got = [r.i for r in sorted((r for r in ranked if r.g == g), key=lambda r: r.rk)]
        assert got == want


def test_exact_quantiles_interpolate(spark):
    rnd = random.Random(5)
    vals = [rnd.gauss(0, 10) for _ in range(501)] + [1.0] * 50 + [None] * 5
    df = spark.createDataFrame([("f", v) for v in vals], "k STRING, v DOUBLE")
    got = exact_quantiles(df, "k", "v", {"p25": 0.25, "median": 0.5, "p75": 0.75}).first()
    arr = np.array([v for v in vals if v is not None])
    for name, q in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
        assert abs(got[name] - np.quantile(arr, q)) < 1e-9
