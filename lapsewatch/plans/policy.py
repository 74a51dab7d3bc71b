"""Which model deserves to make the call list: the one whose lists would have worked best in past periods.

Snapshots of the dealers are taken every 30 days.  A candidate learns from the snapshot 90 days before a test
date, whose outcome is known by then, and ranks the dealers of the test date.  It must beat a ranking by
recency on average, or no model is chosen.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.auc import exact_auc, safe_auc
from lapsewatch.operators.invoices import invoice_events
from lapsewatch.operators.screening import suspects, wide_to_long
from lapsewatch.plans.hindsight import latest_day
from lapsewatch.plans.matrix import INVOICE_FEATURES, invoice_matrix
from lapsewatch.plans.reports import ranker_report
from lapsewatch.plans.training import class_weights, learner, prepare, score_matrix, training_rows
from lapsewatch.session import output_root, run_concurrently, write_table

CANDIDATES = ("gradient_boosting", "random_forest", "logistic_regression")
RESULTS = "candidate string, windows int, mean_lift double, baseline_lift double, worst_auc double, brier double, passed boolean, selected boolean"


def snapshot(events: DataFrame, day: dt.date, days: int = 90) -> DataFrame:
    """Features of the dealers that bought in the ``days`` up to ``day``, without later rows; churned if none follows in as many days."""
    age = F.datediff(F.lit(day), "d")
    active = events.groupBy("dealer_id").agg(F.count_if((age >= 0) & (age < days)).alias("now"), F.count_if((age < 0) & (age >= -days)).alias("next")).where("now > 0")
    return invoice_matrix(events.where(age >= 0)).join(active.select("dealer_id", (F.col("next") == 0).cast("int").alias("churn_label")), "dealer_id")


def fitted(rows: DataFrame, name: str):
    """``(model, kept features)``: small trees, or a logistic regression, so that many periods can be tried."""
    data, kept = prepare(rows, INVOICE_FEATURES)
    train = training_rows(class_weights(VectorAssembler(inputCols=kept, outputCol="features").transform(data)))
    if name == "logistic_regression":
        return LogisticRegression(featuresCol="features", labelCol="churn_label", weightCol="w_bal", regParam=0.01).fit(train), kept
    return learner(name, 50, 4).fit(train), kept


def policy(periods: DataFrame) -> DataFrame:
    """One row per candidate from ``periods(candidate, auc, lift, baseline_lift, brier)``; at most one is selected.

    A candidate passes with three periods or more and a better mean lift than the baseline.
    """
    means = {r["candidate"]: r for r in periods.groupBy("candidate").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lift").alias("lift"), F.avg("baseline_lift").alias("base"), F.min("auc").alias("auc"), F.avg("brier").alias("brier")).collect()}
    passed = [c for c, r in means.items() if r["n"] >= 3 and r["lift"] > r["base"]]
    best = min(passed, key=lambda c: (-means[c]["lift"], -means[c]["auc"], means[c]["brier"], c), default=None)
    rows = [(c, *((means[c][k] for k in ("n", "lift", "base", "auc", "brier")) if c in means else (0, None, None, None, None)), c in passed, c == best) for c in CANDIDATES]
    return periods.sparkSession.createDataFrame(rows, RESULTS)


def drivers(model, features: list[str], rows: DataFrame, most: int = 10) -> list[tuple[str, float]]:
    """The features that weigh most: tree importances, or coefficients times the feature's spread."""
    if hasattr(model, "featureImportances"):
        weights = dict(zip(features, map(float, model.featureImportances.toArray())))
    else:
        spread = rows.agg(*[F.stddev_samp(F.coalesce(F.col(f).cast("double"), F.lit(0.0))).alias(f) for f in features]).first()
        weights = {f: abs(float(w)) * spread[f] for f, w in zip(features, model.coefficients)}
    return sorted(weights.items(), key=lambda x: (-x[1], x[0]))[:most]


def champion_selection_policy(spark: SparkSession, data_dir: str, periods: int = 6) -> DataFrame:
    """The candidate whose call lists would have worked best at six past dates, if it beats ranking by recency.

    Writes each candidate's result per test date (``policy_periods``); fits the selected one on the latest labelled
    snapshot, saves it, and writes its evidence (``policy_evidence``): features dropped, suspected leaks, top drivers.
    """
    events = invoice_events(spark, data_dir).select("dealer_id", "d", "net_amount", "sku_id", "category", "quantity", "city", "order_source")
    events = write_table(events, spark, "policy_events")
    end = latest_day(events)
    days = [end - dt.timedelta(days=90 + 30 * k) for k in range(periods + 3)]
    taken = run_concurrently(*[lambda k=k: write_table(snapshot(events, days[k]), spark, f"policy_snapshots/{k}") for k in range(len(days))])
    groups = [r.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("churn_label"), F.lit(0)).alias("churned")).first() for r in taken]
    enough = [g["n"] >= 10 and g["churned"] >= 2 and g["n"] - g["churned"] >= 2 for g in groups]
    counted = [k for k in range(periods) if enough[k] and enough[k + 3]]
    if len(counted) < 3:
        warnings.warn(f"only {len(counted)} test dates have enough dealers: no model can be selected")

    def ranked(k: int, name: str) -> DataFrame:
        model, kept = fitted(taken[k + 3], name)
        return score_matrix(taken[k], model, kept).join(taken[k].select("dealer_id", "churn_label"), "dealer_id").select(
            F.lit(f"{k} {name}").alias("ranker"), "dealer_id", F.col("churn_probability").alias("value"), F.col("churn_label").alias("label"))

    parts = run_concurrently(*[lambda k=k, c=c: ranked(k, c) for k in counted for c in CANDIDATES]) if counted else []
    parts += [taken[k].select(F.lit(f"{k} recency").alias("ranker"), "dealer_id", F.col("recency").cast("double").alias("value"), F.col("churn_label").alias("label")) for k in counted]
    scores = spark.createDataFrame([], "ranker string, dealer_id long, value double, label int")
    for part in parts:
        scores = scores.unionByName(part)
    scores = write_table(scores, spark, "policy_scores")
    brier = scores.groupBy("ranker").agg(F.avg(F.pow(F.col("value") - F.col("label"), 2)).alias("brier"))
    split = F.split("ranker", " ")
    report = ranker_report(scores).join(brier, "ranker").select(split[0].cast("int").alias("period"), split[1].alias("candidate"), "dealers", "churned", "auc", F.col("lift_at_10pct").alias("lift"), "brier")
    base = report.where("candidate = 'recency'").select("period", F.col("lift").alias("baseline_lift"))
    dates = spark.createDataFrame(list(enumerate(days[:periods])), "period int, test_date date")
    results = write_table(report.where("candidate <> 'recency'").join(base, "period").join(dates, "period"), spark, "policy_periods")
    chosen = policy(results)
    name = next((r["candidate"] for r in chosen.collect() if r["selected"]), None)
    if name:
        model, kept = fitted(taken[0], name)
        model.write().save(f"{output_root(spark)}/policy_models/run-{uuid.uuid4().hex[:12]}/{name}")
        long = wide_to_long(taken[0].fillna(0, INVOICE_FEATURES), INVOICE_FEATURES).join(taken[0].select("dealer_id", F.col("churn_label").alias("label")), "dealer_id")
        leaks = [("suspected leak", r["feature"], r["auc"]) for r in suspects(safe_auc(exact_auc(long))).collect()]
        evidence = [("dropped", f, None) for f in INVOICE_FEATURES if f not in kept] + leaks + [("driver", f, w) for f, w in drivers(model, kept, taken[0])]
        write_table(spark.createDataFrame(evidence, "kind string, feature string, value double"), spark, "policy_evidence")
    return chosen
