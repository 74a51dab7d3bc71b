"""The iterated model search under a user's wishes: features never to use, features to add, stricter criteria."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.auc import exact_auc, safe_auc
from lapsewatch.operators.invoices import invoice_events
from lapsewatch.operators.labels import prediction_labels
from lapsewatch.operators.rfm import observation_rows
from lapsewatch.operators.screening import suspects, wide_to_long
from lapsewatch.plans.experiments import ablation
from lapsewatch.plans.matrix import invoice_matrix
from lapsewatch.plans.training import fit_models, importances
from lapsewatch.session import output_root, write_table

CRITERIA = {"auc": 0.7, "f1": 0.5, "top_importance": 0.5, "n_strong": 3}
ROUNDS = "round int, features array<string>, model string, auc double, f1 double, top_importance double, n_strong int, status string"
RECENT_SHARE = {"name": "recent_share", "operation": "ratio", "params": {
    "numerator": {"column": "net_amount", "func": "sum", "window_days": 30}, "denominator": {"column": "net_amount", "func": "sum"}}}


def accepted(result: Mapping[str, float], criteria: Mapping[str, float]) -> bool:
    """``top_importance`` is a ceiling, all other criteria are floors."""
    return all(result[k] <= limit if k == "top_importance" else result[k] >= limit for k, limit in criteria.items())


def trainable(labels: DataFrame, dealers: int = 10, each: int = 2) -> bool:
    counts = labels.agg(F.count_if(F.col("churn_label") == 1), F.count_if(F.col("churn_label") == 0)).first()
    return sum(counts) >= dealers and min(counts) >= each


def leaking_features(matrix: DataFrame, features: Sequence[str]) -> list[str]:
    """Features whose AUC is suspiciously high, less those that prove to be a leading signal when left out."""
    long = wide_to_long(matrix.fillna(0, list(features)), list(features)).join(matrix.select("dealer_id", F.col("churn_label").alias("label")), "dealer_id")
    found = {r["feature"]: r["decision"] for r in suspects(safe_auc(exact_auc(long))).collect()}
    tried = ablation(matrix, list(features), [f for f, d in found.items() if d == "needs_ablation"])
    return sorted([f for f, d in found.items() if d == "removed_by_name"] + [t[0] for t in tried if t[-1] != "kept_leading"])


def steered_search(events: DataFrame, never: Sequence[str] = (), add: Sequence[dict] = (), criteria: Mapping[str, float] = CRITERIA, rounds: int = 5) -> DataFrame:
    """One row per round of training; leaking features leave for good after a rejected round, and an accepted round is the last.

    A round that would repeat the one before it is left out.  With too few labelled dealers nothing is trained: one row
    with status ``failed``.  The best model of all rounds is saved.
    """
    spark = events.sparkSession
    labels = write_table(prediction_labels(events, 90).select("dealer_id", "churn_label"), spark, "steered_labels")
    if not trainable(labels):
        return spark.createDataFrame([(1, None, None, None, None, None, None, "failed")], ROUNDS)
    matrix = write_table(invoice_matrix(observation_rows(events, 90), add, never).join(labels, "dealer_id"), spark, "steered_matrix")
    features, rows, best = [c for c in matrix.columns if c not in ("dealer_id", "churn_label")], [], None
    for number in range(1, rounds + 1):
        ts = fit_models(matrix, features)
        name, weights = ts.champion, importances(ts.models[ts.champion], ts.features)
        result = ts.results[name] | {"top_importance": weights[0][1], "n_strong": sum(w >= 0.05 for _, w in weights)}
        status = "accepted" if accepted(result, criteria) else "rejected"
        rows.append((number, sorted(ts.features), name, result["auc"], result["f1"], result["top_importance"], result["n_strong"], status))
        if best is None or result["composite"] > best[0]:
            best = result["composite"], name, ts.models[name]
        leaks = [] if status == "accepted" else leaking_features(matrix, ts.features)
        features = [f for f in ts.features if f not in leaks]
        if not leaks or not features:
            break
    best[2].write().save(f"{output_root(spark)}/steered_models/run-{uuid.uuid4().hex[:12]}/{best[1]}")
    return spark.createDataFrame(rows, ROUNDS)


def steered_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """A search that never uses recency, adds the share of the last 30 days and asks for an AUC of 0.8."""
    return steered_search(invoice_events(spark, data_dir), never=["recency"], add=[RECENT_SHARE], criteria=CRITERIA | {"auc": 0.8})
