"""Model training on the observation-window matrix: split, two tree learners, hold-out metrics.

Learners are ``pyspark.ml`` boosted trees and random forests (distributed
histogram training).  The dealer matrix is cached once and reused by both
fits, the metrics and the importances.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.auc import exact_auc
from lapsewatch.operators.labels import stratify
from lapsewatch.plans.matrix import labelled_matrix, observed_matrix
from lapsewatch.session import output_root, run_concurrently, write_table

SEED = 42
MODEL_NAMES = ("gradient_boosting", "random_forest")


def prepare(matrix: DataFrame, features: list[str]) -> tuple[DataFrame, list[str]]:
    """Nulls to 0, drop zero-variance features (one aggregate); error when none is left."""
    filled = matrix.fillna(0, subset=features)
    for f in features:
        filled = filled.withColumn(f, F.col(f).cast("double"))
    row = filled.agg(*[F.stddev_samp(f).alias(f) for f in features]).first()
    kept = [f for f in features if row[f] is not None and row[f] == row[f] and row[f] > 0]
    if not kept:
        raise ValueError("no feature with variance left to train on")
    return filled, kept


def class_weights(df: DataFrame) -> DataFrame:
    """Adds ``w_pos`` (positives weighted negatives/positives) and ``w_bal`` (n / (2 n_class))."""
    c = df.groupBy().agg(F.count_if(F.col("churn_label") == 1).alias("_p"), F.count_if(F.col("churn_label") == 0).alias("_n"))
    x = df.crossJoin(F.broadcast(c))
    return (x.withColumn("w_pos", F.when(F.col("churn_label") == 1, F.col("_n") / F.col("_p")).otherwise(1.0))
             .withColumn("w_bal", F.when(F.col("churn_label") == 1, (F.col("_p") + F.col("_n")) / (2.0 * F.col("_p")))
                                   .otherwise((F.col("_p") + F.col("_n")) / (2.0 * F.col("_n"))))
             .drop("_p", "_n"))


def learner(name: str, trees: int | None = None, depth: int | None = None):
    if name == "gradient_boosting":
        return GBTClassifier(featuresCol="features", labelCol="churn_label", weightCol="w_pos", maxIter=trees or 100,
                             maxDepth=depth or 5, stepSize=0.1, seed=SEED)
    if name == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="churn_label", weightCol="w_bal", numTrees=trees or 100,
                                      maxDepth=depth or 8, seed=SEED)
    raise ValueError(f"unknown model {name!r}")


def score(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("probability_1", vector_to_array("probability")[1])


def metrics(scored: DataFrame) -> dict:
    """AUC, precision, recall, F1 at 0.5 (zero division -> 0) and composite of a scored hold-out."""
    auc_row = exact_auc(scored.select(F.lit("m").alias("feature"), F.col("probability_1").alias("value"),
                                      F.col("churn_label").alias("label"))).first()
    c = scored.agg(F.count_if((F.col("probability_1") >= 0.5) & (F.col("churn_label") == 1)).alias("tp"),
                   F.count_if((F.col("probability_1") >= 0.5) & (F.col("churn_label") == 0)).alias("fp"),
                   F.count_if((F.col("probability_1") < 0.5) & (F.col("churn_label") == 1)).alias("fn")).first()
    tp, fp, fn = c["tp"], c["fp"], c["fn"]
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    auc = auc_row["auc"] if auc_row and auc_row["auc"] is not None else 0.5
    return {"auc": auc, "precision": precision, "recall": recall, "f1": f1, "composite": composite(auc, f1, precision, recall)}


def composite(auc: float, f1: float, precision: float, recall: float) -> float:
    """0.3 AUC + 0.3 F1 + 0.2 precision + 0.2 recall."""
    return 0.3 * auc + 0.3 * f1 + 0.2 * precision + 0.2 * recall


def importances(model, features: list[str]) -> list[tuple[str, float]]:
    """Feature importances normalised to sum 1, largest first (ties by name)."""
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    return sorted(((f, float(v) / total) for f, v in zip(features, imp)), key=lambda t: (-t[1], t[0]))


class TrainedSet:
    """Models fitted on one split of one matrix, with their metrics and artefact paths."""

    def __init__(self, features, models, results, split, assembled, paths):
        self.features = features
        self.models = models
        self.results = results
        self.split = split
        self.assembled = assembled
        self.paths = paths

    @property
    def champion(self) -> str:
        return max(self.results, key=lambda n: (self.results[n]["composite"], n == "gradient_boosting"))


#: Dealers that one training task holds.  The number of tasks follows the data, never the cluster: fitted models depend on it.
DEALERS_PER_TASK = 20_000
#: Dealers that one task scores or explains, which takes longer per dealer.
SCORED_PER_TASK = 5_000


def dealt(rows: DataFrame, per_task: int) -> DataFrame:
    """The rows, cached, in a fixed order and spread evenly over tasks of about ``per_task`` dealers."""
    return rows.repartition(-(-rows.count() // per_task) or 1, "dealer_id").sortWithinPartitions("dealer_id").cache()


def training_rows(assembled: DataFrame) -> DataFrame:
    """The rows in fixed partitions and in a fixed order, so that seeded sampling gives the same model on any cluster."""
    return dealt(assembled, DEALERS_PER_TASK)


def fit_models(matrix: DataFrame, features: list[str], names=MODEL_NAMES, seed: int = SEED,
               trees: int | None = None, depth: int | None = None) -> TrainedSet:
    """Split 80/20 (stratified), fit each learner on the train part, evaluate on the hold-out.

    ``trees`` / ``depth`` override the learners' defaults (100 x 5 boosted, 100 x 8 forest).
    """
    data, kept = prepare(matrix, features)
    split = stratify(data.select("dealer_id", "churn_label"), seed)
    assembled = VectorAssembler(inputCols=kept, outputCol="features").transform(
        data.join(split.select("dealer_id", "split"), "dealer_id"))
    assembled = dealt(class_weights(assembled), SCORED_PER_TASK)
    train = assembled.where(F.col("split") == "train")
    test = assembled.where(F.col("split") == "test")
    counts = {r["churn_label"]: r["count"] for r in train.groupBy("churn_label").count().collect()}
    if len(counts) < 2:
        raise ValueError("training needs both classes")
    train = training_rows(train)

    def fit_one(name):
        model = learner(name, trees, depth).fit(train)
        result = metrics(score(model, test))
        result["n_features"] = len(kept)
        return model, result

    # the learners are independent: fit them as concurrent jobs
    fitted = run_concurrently(*[(lambda n=n: fit_one(n)) for n in names])
    models = {n: m for n, (m, _) in zip(names, fitted)}
    results = {n: r for n, (_, r) in zip(names, fitted)}
    return TrainedSet(kept, models, results, split, assembled, {})


def _key(data_dir: str, tag: str) -> str:
    return hashlib.sha1(f"{data_dir.rstrip('/')}|{tag}".encode()).hexdigest()[:16]


_MEMO: dict[str, TrainedSet] = {}


def trained(spark: SparkSession, data_dir: str, with_secondary=False, window_days: int = 90) -> TrainedSet:
    """Train (once per data folder and configuration) and save both models with their feature list.

    Saved models live under the output root; a later call in the same session
    reuses them instead of refitting.
    """
    sources = "none" if not with_secondary else ("all" if with_secondary is True else "-".join(sorted(with_secondary)))
    tag = f"w{window_days}-{sources}"
    key = _key(data_dir, tag)
    if key in _MEMO:
        return _MEMO[key]
    matrix, feats = labelled_matrix(spark, data_dir, window_days, with_secondary)
    # the matrix plan joins many sources; write it once so the fits never recompute it
    matrix = write_table(matrix, spark, f"feature_matrix/{tag}")
    ts = fit_models(matrix, feats)
    # each training run saves into its own folder; earlier runs' models stay untouched
    base = f"{output_root(spark)}/models/{key}/run-{uuid.uuid4().hex[:12]}"
    for name, model in ts.models.items():
        path = f"{base}/{name}"
        model.write().save(path)
        ts.paths[name] = path
    meta = {"features": ts.features, "champion": ts.champion, "window_days": window_days, "secondary": sources,
            "models": {n: ts.paths[n] for n in ts.models}}
    spark.createDataFrame([(json.dumps(meta),)], "meta STRING").coalesce(1).write.text(f"{base}/meta")
    ts.paths["meta"] = f"{base}/meta"
    _MEMO[key] = ts
    return ts


def score_matrix(matrix: DataFrame, model, features: list[str]) -> DataFrame:
    """``dealer_id, churn_probability`` of each row of a feature matrix; features that it lacks count as 0, like nulls."""
    columns = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) if f in matrix.columns else F.lit(0.0).alias(f) for f in features]
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(matrix.select("dealer_id", *columns))
    return score(model, rows).select("dealer_id", F.col("probability_1").alias("churn_probability"))


def trained_on(events: DataFrame, name: str, window_days: int = 90) -> TrainedSet:
    """Both models fitted on ``events`` alone: labels from their last ``window_days``, features from the rows before."""
    features, labels, _ = observed_matrix(events, window_days)
    matrix = write_table(features.join(labels, "dealer_id"), events.sparkSession, f"feature_matrix/{name}")
    return fit_models(matrix, [c for c in features.columns if c != "dealer_id"])


def load_model(path: str):
    """Load a saved boosted-tree or random-forest classifier."""
    try:
        return GBTClassificationModel.load(path)
    except Exception:
        return RandomForestClassificationModel.load(path)


def metrics_table(spark: SparkSession, ts: TrainedSet) -> DataFrame:
    best = ts.champion
    rows = [(n, r["n_features"], r["auc"], r["precision"], r["recall"], r["f1"], r["composite"], n == best)
            for n, r in ts.results.items()]
    return spark.createDataFrame(rows, "model STRING, n_features INT, auc DOUBLE, precision DOUBLE, recall DOUBLE, f1 DOUBLE, "
                                       "composite DOUBLE, best BOOLEAN")


def importance_table(spark: SparkSession, ts: TrainedSet, top: int = 10) -> DataFrame:
    rows = [(n, i + 1, f, v) for n, m in ts.models.items() for i, (f, v) in enumerate(importances(m, ts.features)[:top])]
    return spark.createDataFrame(rows, "model STRING, rank INT, feature STRING, importance DOUBLE")


def model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and a random forest on observation-window features; compare on a shared hold-out.

    Saves both models, writes the metrics and the top-10 importances.
    """
    ts = trained(spark, data_dir)
    write_table(importance_table(spark, ts), spark, "model_importances")
    return write_table(metrics_table(spark, ts), spark, "model_metrics")
