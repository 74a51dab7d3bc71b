"""Models held against what followed: losses by name, outcomes of a call list, and probabilities that mean what they say.

A model "as of" a day is fitted on the rows up to that day alone; its labels come from the last 90 days before it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import events as ev
from lapsewatch.operators.invoices import dated_lines, purchases
from lapsewatch.operators.labels import stratify
from lapsewatch.operators.secondary import first_records
from lapsewatch.plans.matrix import invoice_matrix, labelled_matrix
from lapsewatch.plans.scoring import risk_tier
from lapsewatch.plans.training import fit_models, score_matrix, trained_on
from lapsewatch.session import output_root, run_concurrently, write_table
from lapsewatch.sources.tables import load


def scored_as_of(events: DataFrame, day: dt.date, name: str) -> DataFrame:
    """Churn probability of every dealer with a row up to ``day``, by a model that knows no later row."""
    known = events.where(F.col("d") <= F.lit(day))
    # the features to score do not wait for the model, whose fit leaves much of a cluster idle
    ts, matrix = run_concurrently(lambda: trained_on(known, name), lambda: write_table(invoice_matrix(known), events.sparkSession, f"scored_matrix/{name}"))
    return write_table(score_matrix(matrix, ts.models[ts.champion], ts.features), events.sparkSession, f"scores/{name}")


def latest_day(events: DataFrame) -> dt.date:
    day = events.agg(F.max("d")).first()[0]
    if day is None:
        raise ValueError("no dated invoice rows")
    return day


def orders_around(events: DataFrame, day: dt.date) -> DataFrame:
    """``dealer_id, last_order`` (up to ``day``) and ``next_order`` (after it, null if none) of dealers known by then."""
    until = F.col("d") <= F.lit(day)
    return events.groupBy("dealer_id").agg(F.max(F.when(until, F.col("d"))).alias("last_order"), F.min(F.when(~until, F.col("d"))).alias("next_order")).where("last_order is not null")


def named_outcomes(scores: DataFrame, orders: DataFrame, names: DataFrame, day: dt.date, active_days: int = 90) -> DataFrame:
    """What became of each dealer that was still buying on ``day``, next to what the model said then."""
    active = orders.where(F.datediff(F.lit(day), "last_order") < active_days)
    gone = F.col("next_order").isNull()
    outcome = F.when(F.col("churn_probability") > 0.5, F.when(gone, "caught").otherwise("false_alarm")).otherwise(F.when(gone, "missed").otherwise("stayed"))
    return active.join(scores, "dealer_id").join(names.select("dealer_id", "dealer_name"), "dealer_id", "left").select(
        "dealer_id", "dealer_name", "last_order", "churn_probability", "next_order", outcome.alias("outcome"))


def named_loss_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which dealers the model would have flagged 90 days ago, by name, and what became of them.

    The number of dealers of each outcome is written as the table ``named_outcome_counts``.
    """
    events = dated_lines(load(spark, data_dir, "invoice_lines"))
    day = latest_day(events) - dt.timedelta(days=90)
    rows = named_outcomes(scored_as_of(events, day, "90_days_ago"), orders_around(events, day), first_records(load(spark, data_dir, "dealers")), day)
    rows = write_table(rows, spark, "named_losses")
    write_table(rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("dealers")), spark, "named_outcome_counts")
    return rows


def contact_outcomes(dealers: DataFrame) -> DataFrame:
    """All six pairs of risk tier and contact, from ``dealers(risk_tier, first_visit, first_order, revenue)``."""
    tiers = dealers.sparkSession.createDataFrame([(t, c) for t in ("High", "Medium", "Low") for c in (True, False)], "risk_tier string, contacted boolean")
    counts = dealers.groupBy("risk_tier", F.col("first_visit").isNotNull().alias("contacted")).agg(
        F.count(F.lit(1)).alias("dealers"), F.count("first_order").alias("ordered"), F.sum("revenue").alias("revenue"))
    whole = tiers.join(counts, ["risk_tier", "contacted"], "left").fillna(0, ["dealers", "ordered", "revenue"])
    return whole.select("risk_tier", "contacted", "dealers", "ordered", F.when(F.col("dealers") > 0, F.col("ordered") / F.col("dealers")).alias("order_rate"), "revenue")


def call_list_outcomes(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Whether dealers on the call list of ``days`` ago ordered again more often if a sales rep visited them.

    Each dealer with its tier, first visit and first order since is written as the table ``call_list_follow_up``.
    """
    events = dated_lines(load(spark, data_dir, "invoice_lines"))
    end = latest_day(events)
    day = end - dt.timedelta(days=days)
    visits = ev.dated(load(spark, data_dir, "field_visits"), "dealer_id", "visit_date").where((F.col("d") > F.lit(day)) & (F.col("d") <= F.lit(end)))
    sales = purchases(spark, data_dir, "net_amount").where(F.col("d") > F.lit(day)).groupBy("dealer_id").agg(F.sum("net_amount").alias("revenue"))
    dealers = (scored_as_of(events, day, f"{days}_days_ago").join(orders_around(events, day).select("dealer_id", F.col("next_order").alias("first_order")), "dealer_id")
               .join(visits.groupBy("dealer_id").agg(F.min("d").alias("first_visit")), "dealer_id", "left").join(sales, "dealer_id", "left"))
    followed = write_table(dealers.select("dealer_id", "churn_probability", risk_tier("churn_probability").alias("risk_tier"), "first_visit", "first_order",
                                          F.coalesce("revenue", F.lit(0.0)).alias("revenue")), spark, "call_list_follow_up")
    return contact_outcomes(followed)


class Calibration:
    """A rising curve from raw scores to churn rates; with one class alone, scores stay as they are."""

    def __init__(self, scored: DataFrame, bins: int = 10_000):
        """``scored(churn_probability, churn_label)``; dealers are combined in ``bins`` score ranges, so the fit stays small."""
        grouped = scored.groupBy(F.floor(F.col("churn_probability") * bins)).agg(
            F.avg("churn_probability").alias("churn_probability"), F.avg(F.col("churn_label").cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("n"))
        mixed = scored.agg(F.countDistinct("churn_label")).first()[0] > 1
        self.model = IsotonicRegression(featuresCol="churn_probability", labelCol="rate", weightCol="n", predictionCol="calibrated_probability").fit(grouped) if mixed else None

    def __call__(self, scored: DataFrame) -> DataFrame:
        return self.model.transform(scored) if self.model else scored.withColumn("calibrated_probability", F.col("churn_probability"))


def calibrated_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and calibrated churn probability of every dealer, and the risk tier that follows from the latter.

    Of the labelled dealers 60 % train the models, 20 % calibrate the champion and 20 % test it: the table ``brier_scores``
    has the mean squared error before and after.  Model and calibration are saved in one folder.
    """
    matrix, features = labelled_matrix(spark, data_dir, 90)
    matrix = write_table(matrix, spark, "calibration_matrix")
    groups = stratify(matrix.select("dealer_id", "churn_label"), 42).select("dealer_id", "churn_label", (F.col("split") == "test").alias("tests"))
    rest = stratify(groups.where("not tests").drop("tests"), 43, 0.25).select("dealer_id", F.when(F.col("split") == "test", "calibrate").otherwise("train").alias("part"))
    parts = write_table(groups.select("dealer_id").join(rest, "dealer_id", "left").select("dealer_id", F.coalesce("part", F.lit("test")).alias("part")), spark, "calibration_parts")
    ts = fit_models(matrix.join(parts.where("part = 'train'").select("dealer_id"), "dealer_id"), features)
    model = ts.models[ts.champion]
    scored = write_table(score_matrix(matrix, model, ts.features).join(parts, "dealer_id").join(matrix.select("dealer_id", "churn_label"), "dealer_id"), spark, "calibration_scores")
    calibration = Calibration(scored.where("part = 'calibrate'"))
    folder = f"{output_root(spark)}/calibrated_models/run-{uuid.uuid4().hex[:12]}"
    model.write().save(f"{folder}/{ts.champion}")
    if calibration.model:
        calibration.model.write().save(f"{folder}/calibration")
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("churn_label"), 2))
    write_table(calibration(scored.where("part = 'test'")).agg(error("churn_probability").alias("before"), error("calibrated_probability").alias("after")), spark, "brier_scores")
    today = calibration(score_matrix(invoice_matrix(dated_lines(load(spark, data_dir, "invoice_lines"))), model, ts.features))
    return today.select("dealer_id", F.col("churn_probability").alias("raw_probability"), "calibrated_probability", risk_tier("calibrated_probability").alias("risk_tier"))
