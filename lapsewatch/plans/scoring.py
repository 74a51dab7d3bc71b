"""Scoring with the champion model: risk tiers, explanations, call lists and hold-out reports."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import events as ev
from lapsewatch.operators.invoices import dated_lines
from lapsewatch.operators.ranking import exact_rank
from lapsewatch.operators.secondary import first_records
from lapsewatch.plans.explain import compile_ensemble, contributions
from lapsewatch.plans.matrix import BASKET_COLUMNS, SECONDARY_FEATURES, TIMING_COLUMNS, invoice_matrix
from lapsewatch.plans.training import TrainedSet, importances, load_model, output_root, score, score_matrix, trained
from lapsewatch.session import write_table
from lapsewatch.sources.schemas import ROLES
from lapsewatch.sources.tables import load

# Secondary catalogs behind the call list (loyalty, service, field force) and the importance report (plus claims).
CALL_LIST_CATALOGS = ("loyalty", "influencer", "service", "field")
IMPORTANCE_CATALOGS = ("loyalty", "influencer", "service", "field", "claims")
TIER_NAMES = {1: "transaction", 2: "product/category", 3: "secondary_data", 4: "other_fields"}
SECONDARY_NAMES = {f for cols in SECONDARY_FEATURES.values() for f in cols}
# Behaviour features derived from product, category, channel, region or quantity columns.
PRODUCT_FEATURES = set(BASKET_COLUMNS) | {"product_mix_change"}
TRANSACTION_FEATURES = {"recency", "frequency_30d", "frequency_60d", "frequency_90d", "monetary_total", "monetary_avg",
                        "frequency_trend", "monetary_trend", "gap_avg", "gap_std"} | (set(TIMING_COLUMNS) - PRODUCT_FEATURES)

# Recommended actions by driver, tried in this order; the default applies when none matches.
ACTION_LOYALTY_POINTS = "Contractors near this dealer earn fewer points: ask what they buy elsewhere and offer a points campaign."
ACTION_LOYALTY_TIER = "Members tied to this dealer are slipping in status: propose a way back to their former level."
ACTION_SERVICE = "Complaints weigh on this dealer: settle the pending tickets, then talk about the next order."
ACTION_WARRANTY = "Warranty cover drives this score: call about extending it."
ACTION_VISIT = "Visits to this dealer matter here: put the dealer on the next route plan."
ACTION_PAYMENT_TERMS = "Payment conditions stand out: check with finance whether they hold orders back."
ACTION_DEFAULT = "No single cause stands out: look through the dealer's recent history before you call."


# Column roles that make a field feature a transaction (1) or a product-side (2) feature.
TRANSACTION_ROLES = ("customer_id", "transaction_date", "amount")
PRODUCT_ROLES = ("product", "category", "channel", "region", "quantity")


def feature_tier(name: str, roles: dict[str, str] | None = None) -> int:
    """1 transaction (RFM, trends, gaps, timing), 2 product/category/channel/region/quantity, 3 secondary source, 4 other.

    Field-engine features (``<column>_<stat>``) take the tier of the role of the first mapped column,
    in column order, whose name prefixes the feature.
    """
    if name in TRANSACTION_FEATURES:
        return 1
    if name in PRODUCT_FEATURES:
        return 2
    if name in SECONDARY_NAMES or name == "gap_vs_personal_median" or "_x_" in name:
        return 3
    for column, role in (roles if roles is not None else ROLES["invoice_lines"]).items():
        if name.startswith(column + "_"):
            if role in TRANSACTION_ROLES:
                return 1
            if role in PRODUCT_ROLES:
                return 2
            return 4 if role == "other" else 3
    return 4


def tier_map(spark: SparkSession, features: list[str]) -> DataFrame:
    return spark.createDataFrame([(f, feature_tier(f)) for f in features], "feature STRING, tier INT")


def risk_tier(p: Column | str) -> Column:
    """'High' above 0.7, 'Medium' above 0.4, else 'Low' (0.70 is Medium, 0.40 is Low)."""
    c = F.col(p) if isinstance(p, str) else p
    return F.when(c > 0.7, "High").when(c > 0.4, "Medium").otherwise("Low")


def action_for(feature: Column, tier: Column) -> Column:
    """Action text for one driver, or NULL when no rule matches."""
    has = feature.contains
    secondary = tier == 3
    return (F.when(secondary & (has("points") | has("earn")), ACTION_LOYALTY_POINTS)
             .when(secondary & has("tier"), ACTION_LOYALTY_TIER)
             .when(secondary & (has("ticket") | has("csat")), ACTION_SERVICE)
             .when(secondary & has("warranty"), ACTION_WARRANTY)
             .when(secondary & has("visit"), ACTION_VISIT)
             .when((tier == 4) & has("payment_terms"), ACTION_PAYMENT_TERMS))


def champion(ts: TrainedSet):
    name = ts.champion
    return name, ts.models[name], ts.paths[name]


def scored_dealers(ts: TrainedSet) -> DataFrame:
    """Every dealer of the matrix scored by the champion (probability_1)."""
    _, model, _ = champion(ts)
    return score(model, ts.assembled)


def dealer_contributions(spark: SparkSession, ts: TrainedSet) -> DataFrame:
    name, model, path = champion(ts)
    ens = compile_ensemble(spark, model, path)
    return contributions(ts.assembled.select("dealer_id", *ts.features), ts.features, ens)


def top_drivers(contrib: DataFrame, k: int = 3) -> DataFrame:
    """Per dealer: the ``k`` features with the largest |contribution| (ties by name), as an ordered array."""
    per = contrib.groupBy("dealer_id").agg(F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.abs("contribution")).alias("o"), F.col("feature").alias("feature"), F.col("contribution").alias("contribution")))), 1, k).alias("top"))
    return per


def call_list(spark: SparkSession, ts: TrainedSet) -> DataFrame:
    scored = scored_dealers(ts).select("dealer_id", F.col("probability_1").alias("churn_probability"))
    drivers = top_drivers(dealer_contributions(spark, ts))
    tiers = tier_map(spark, ts.features)
    tier_of = {r["feature"]: r["tier"] for r in tiers.collect()}
    tier_expr = F.create_map(*[x for f, t in tier_of.items() for x in (F.lit(f), F.lit(t))])
    x = scored.join(drivers, "dealer_id", "left")
    cols = []
    actions = []
    for i in range(3):
        item = F.element_at("top", i + 1)
        cols += [item["feature"].alias(f"top_feature_{i + 1}"), item["contribution"].alias(f"contribution_{i + 1}")]
        actions.append(action_for(item["feature"], F.element_at(tier_expr, item["feature"])))
    x = x.select("dealer_id", "churn_probability", risk_tier("churn_probability").alias("risk_tier"), *cols,
                 F.coalesce(*actions, F.lit(ACTION_DEFAULT)).alias("action"))
    ranked = exact_rank(x, [F.col("churn_probability").desc(), F.col("dealer_id").asc()], None, "rank")
    return ranked.select("dealer_id", F.col("rank").cast("int"), "churn_probability", "risk_tier",
                         "top_feature_1", "contribution_1", "top_feature_2", "contribution_2", "top_feature_3", "contribution_3", "action")


def tier_counts(scored: DataFrame, prob: str = "churn_probability") -> DataFrame:
    """Dealers per risk tier (all three always present) plus a Total row."""
    spark = scored.sparkSession
    c = scored.groupBy(risk_tier(prob).alias("risk_tier")).agg(F.count(F.lit(1)).alias("dealers"))
    names = spark.createDataFrame([("High",), ("Medium",), ("Low",)], "risk_tier STRING")
    per = names.join(c, "risk_tier", "left").select("risk_tier", F.coalesce("dealers", F.lit(0)).cast("long").alias("dealers"))
    total = scored.agg(F.lit("Total").alias("risk_tier"), F.count(F.lit(1)).cast("long").alias("dealers"))
    return per.unionByName(total)


def scored_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every dealer with the champion (invoice and secondary features), explain the top three drivers,
    write the ranked call list as CSV and the tier counts."""
    ts = trained(spark, data_dir, with_secondary=CALL_LIST_CATALOGS)
    reloaded = load_model(ts.paths[ts.champion])
    if reloaded.numFeatures != len(ts.features):
        raise ValueError("saved champion does not match its feature list")
    ts = TrainedSet(ts.features, {**ts.models, ts.champion: reloaded}, ts.results, ts.split, ts.assembled, ts.paths)
    calls = write_table(call_list(spark, ts), spark, "call_list")
    out = f"{output_root(spark)}/call_list_csv/{calls.inputFiles()[0].split('/')[-2]}"
    source = F.create_map(*[x for f in ts.features for x in (F.lit(f), F.lit(TIER_NAMES[feature_tier(f)]))])
    with_source = calls.select("*", *[F.coalesce(F.element_at(source, F.col(f"top_feature_{i}")), F.lit("unknown"))
                                       .alias(f"top_feature_{i}_source") for i in (1, 2, 3)])
    with_source.orderBy("rank").write.option("header", True).csv(out)
    write_table(tier_counts(calls), spark, "call_list_tier_counts")
    return calls


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer and model feature: TreeSHAP contribution to the champion's margin, with base and margin."""
    return dealer_contributions(spark, trained(spark, data_dir))


def risk_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored dealers per risk tier and in total."""
    ts = trained(spark, data_dir)
    return tier_counts(scored_dealers(ts).select(F.col("probability_1").alias("churn_probability")))


def feature_importance_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion's top-10 importances (invoice + secondary features) and each tier's share of them."""
    ts = trained(spark, data_dir, with_secondary=IMPORTANCE_CATALOGS)
    imp = importances(ts.models[ts.champion], ts.features)[:10]
    rows = [(i + 1, f, v, feature_tier(f)) for i, (f, v) in enumerate(imp)]
    df = spark.createDataFrame(rows, "rank INT, feature STRING, importance DOUBLE, tier INT")
    from pyspark.sql import Window
    w_all = Window.partitionBy(F.lit(1))
    w_tier = Window.partitionBy("tier")
    return df.withColumn("tier_share_pct", F.lit(100.0) * F.sum("importance").over(w_tier) / F.sum("importance").over(w_all))


def quality_rules(metrics: DataFrame) -> DataFrame:
    """Issues (in rule order) and verdict from auc, f1, top_importance and n_strong."""
    issues = F.array_compact(F.array(
        F.when(F.col("auc") < 0.7, F.lit("auc below 0.7")),
        F.when(F.col("f1") < 0.5, F.lit("f1 below 0.5")),
        F.when(F.col("top_importance") > 0.50, F.lit("top importance above 0.50")),
        F.when(F.col("n_strong") < 3, F.lit("fewer than 3 features with importance >= 0.05"))))
    return metrics.withColumn("issues", issues).withColumn(
        "verdict", F.when(F.size("issues") == 0, "acceptable").otherwise("leakage"))


def quality_table(spark: SparkSession, ts: TrainedSet) -> DataFrame:
    rows = []
    for n, m in ts.models.items():
        imp = importances(m, ts.features)
        rows.append((n, ts.results[n]["auc"], ts.results[n]["f1"], imp[0][1] if imp else 0.0, sum(1 for _, v in imp if v >= 0.05)))
    return quality_rules(spark.createDataFrame(rows, "model STRING, auc DOUBLE, f1 DOUBLE, top_importance DOUBLE, n_strong INT"))


def quality_rules_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trained model judged against the AUC, F1, importance-concentration and breadth rules."""
    return quality_table(spark, trained(spark, data_dir))


def holdout_scores(ts: TrainedSet) -> DataFrame:
    return scored_dealers(ts).where(F.col("split") == "test").select(
        "dealer_id", F.col("probability_1").alias("p"), F.col("churn_label").alias("label"))


def lift_at(scored: DataFrame, shares=(0.05, 0.10, 0.20)) -> DataFrame:
    """Precision, recall and lift of the top share of dealers by probability (ties by dealer_id)."""
    spark = scored.sparkSession
    ranked = exact_rank(scored, [F.col("p").desc(), F.col("dealer_id").asc()], None, "_r")
    tot = scored.agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_pos"))
    s = spark.createDataFrame([(float(x),) for x in shares], "share DOUBLE")
    x = ev.with_bounds(ranked, tot).crossJoin(F.broadcast(s)).withColumn("top_n", F.ceil(F.col("share") * F.col("_n")))
    agg = x.groupBy("share", "top_n").agg(F.sum(F.when(F.col("_r") <= F.col("top_n"), F.col("label")).otherwise(0)).alias("_hit"),
                                          F.first("_pos").alias("_pos"), F.first("_n").alias("_n"))
    precision = F.col("_hit") / F.col("top_n")
    return agg.select("share", F.col("top_n").cast("long"), precision.alias("precision"),
                      F.when(F.col("_pos") > 0, F.col("_hit") / F.col("_pos")).alias("recall"),
                      F.when(F.col("_pos") > 0, precision / (F.col("_pos") / F.col("_n"))).alias("lift"))


def precision_lift_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and lift of the champion's hold-out call list at the top 5, 10 and 20 %."""
    return lift_at(holdout_scores(trained(spark, data_dir)))


def calibration(scored: DataFrame) -> DataFrame:
    """Ten equal-width probability bins (1.0 in bin 9) with mean prediction, observed rate, and the Brier score."""
    b = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    brier = scored.agg(F.avg(F.pow(F.col("p") - F.col("label"), 2)).alias("brier"))
    per = scored.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("dealers"), F.avg("p").alias("mean_probability"),
                                             F.avg(F.col("label").cast("double")).alias("observed_rate"))
    return ev.with_bounds(per, brier)


def calibration_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration bins and Brier score of the champion on hold-out dealers."""
    return calibration(holdout_scores(trained(spark, data_dir)))


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 hold-out dealers with the smallest dealer_id: probability, tier and actual label."""
    s = holdout_scores(trained(spark, data_dir)).orderBy("dealer_id").limit(20)
    return s.select("dealer_id", F.col("p").alias("churn_probability"), risk_tier("p").alias("risk_tier"), F.col("label").alias("actual"))


# ---------------------------------------------------------------- rescoring with a saved model
def read_model_meta(spark: SparkSession, meta_path: str) -> dict:
    try:
        text = spark.read.text(meta_path).first()
    except Exception as exc:
        raise FileNotFoundError(f"no saved champion model at {meta_path}") from exc
    if text is None:
        raise FileNotFoundError(f"no saved champion model at {meta_path}")
    return json.loads(text[0])


def rescore(spark: SparkSession, invoices: DataFrame, dealers: DataFrame, meta_path: str) -> DataFrame:
    """Score every dealer of a fresh extract with a saved champion and its feature list; no retraining."""
    meta = read_model_meta(spark, meta_path)
    model = load_model(meta["models"][meta["champion"]])
    events = dated_lines(invoices)
    scored = score_matrix(invoice_matrix(events), model, meta["features"])
    asof = events.agg(F.max("d").alias("scored_on"))
    names = first_records(dealers).select("dealer_id", "dealer_name", "territory")
    x = ev.with_bounds(scored, asof)
    return x.join(names, "dealer_id", "left").select("dealer_id", "dealer_name", "territory", "churn_probability",
                                                     risk_tier("churn_probability").alias("risk_tier"), "scored_on")


def monthly_rescoring(spark: SparkSession, data_dir: str, meta_path: str) -> DataFrame:
    """Score the current invoice extract with the champion saved under ``meta_path`` and write the dated call list,
    replacing only that date's earlier output.

    Nothing is trained here: without a saved model the job stops with ``FileNotFoundError``.
    """
    calls = rescore(spark, load(spark, data_dir, "invoice_lines"), load(spark, data_dir, "dealers"), meta_path).cache()
    target = f"{output_root(spark)}/monthly_call_list"
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        # dynamic mode: only the partition of this scored_on date is replaced; other dates stay
        calls.write.mode("overwrite").partitionBy("scored_on").parquet(target)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    day = calls.select("scored_on").first()[0]
    return spark.read.parquet(target).where(F.col("scored_on") == F.lit(day)).select(
        "dealer_id", "dealer_name", "territory", "churn_probability", "risk_tier", F.col("scored_on").cast("date"))
