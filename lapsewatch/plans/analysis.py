"""Generic analysis of every invoice column into per-dealer features and a per-field signature,
and the findings drawn from it.

The columns are planned on the driver from one type-inference table (a row per
column); the work itself is a handful of long-form plans -- one per field kind
-- that cover all columns of that kind at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_date
from lapsewatch.operators.auc import exact_auc, safe_auc
from lapsewatch.operators.behaviour import invoice_rows
from lapsewatch.operators.fields import (diversity_shift, gap_profile, numeric_dealer_profile,
                                         numeric_distribution, seasonality, top_values)
from lapsewatch.operators.invoices import invoice_events
from lapsewatch.operators.labels import last_event_labels
from lapsewatch.operators.rfm import derive_window
from lapsewatch.operators import events as ev
from lapsewatch.plans.matrix import multi_source_feature_join
from lapsewatch.plans.scoring import TIER_NAMES, feature_tier
from lapsewatch.session import run_concurrently, write_table
from lapsewatch.sources.profile import analysis_type_inference, counter_profile
from lapsewatch.sources.tables import load


def _stat_rows(df: DataFrame, field_col: str, dtype: str, stats: list[str]) -> DataFrame:
    return df.select(F.col(field_col).alias("field"), F.lit(dtype).alias("dtype"), F.explode(F.array(*[
        F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value")) for s in stats])).alias("kv")
    ).select("field", "dtype", "kv.stat", "kv.value")


def plan_fields(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Field kinds of the invoice columns (dealer key excluded, counters and 'unnamed' columns skipped)."""
    type_rows, counter_rows = run_concurrently(
        lambda: analysis_type_inference(spark, data_dir).collect(),
        lambda: counter_profile(load(spark, data_dir, "invoice_lines"), "invoice_lines").where("is_counter").collect())
    types = {r["column"]: r["dtype"] for r in type_rows}
    counters = {r["column"] for r in counter_rows}
    kinds: dict[str, list[str]] = {"numeric": [], "categorical": [], "datetime": [], "text": []}
    for col, kind in types.items():
        if col in counters or col.lower().startswith("unnamed"):
            continue
        kinds[kind].append(col)
    return kinds


def field_signature(spark: SparkSession, data_dir: str, window_days: int = 90) -> tuple[DataFrame, DataFrame]:
    """(signature long table (field, dtype, stat, value), per-dealer long features (dealer_id, feature, value)).

    AUCs use last-event labels for ``window_days``; pass the chosen window to refresh them.
    """
    kinds = plan_fields(spark, data_dir)
    inv = load(spark, data_dir, "invoice_lines")
    rows = invoice_rows(spark, data_dir)
    # dates alone are read many times; keeping whole lines would cost more than parsing their dates again
    days = write_table(rows.select("dealer_id", "d"), spark, "field_days").where(F.col("d").isNotNull())
    labels = last_event_labels(days, (window_days,)).select(
        "dealer_id", F.col("churn_label").alias("label")).cache()
    num = kinds["numeric"]

    def numeric_part():
        if not num:
            return [], []
        dist = numeric_distribution(inv, num)
        prof = numeric_dealer_profile(rows, num).cache()
        means = prof.select("dealer_id", "field", F.col("mean").alias("value"))
        auc = safe_auc(exact_auc(means.where(F.col("value").isNotNull()).join(labels, "dealer_id"), "field"), 20, 0.5)
        agg = prof.groupBy("field").agg(F.avg("mean").alias("mean_of_means"), F.stddev_samp("mean").alias("std_of_means"),
                                        F.signum(F.avg("trend")).alias("trend_direction")).join(auc.select("field", "auc"), "field", "left")
        sig = [_stat_rows(dist, "field", "numeric", ["n", "mean", "median", "std", "skew", "p25", "p75", "outlier_pct"]),
               _stat_rows(agg, "field", "numeric", ["mean_of_means", "std_of_means", "trend_direction", "auc"])]
        feats = [prof.select("dealer_id", F.concat("field", F.lit(f"_{s}")).alias("feature"), F.col(s).alias("value"))
                 for s in ("mean", "std", "trend")]
        return sig, feats

    def categorical_part():
        cat = kinds["categorical"]
        if not cat:
            return [], []
        top = top_values(inv, cat).groupBy("field").agg(F.first("n_distinct").alias("n_distinct"), F.first("long_tail_pct").alias("long_tail_pct"),
                                                        F.max("pct").alias("top1_pct"))
        ds = diversity_shift(rows, cat).cache()
        auc = safe_auc(exact_auc(ds.select("dealer_id", "field", F.col("diversity").cast("double").alias("value")).join(labels, "dealer_id"), "field"), 20, 0.5)
        agg = ds.groupBy("field").agg(F.avg("diversity").alias("mean_diversity"), F.avg("shift").alias("mean_shift")).join(
            auc.select("field", "auc"), "field", "left")
        sig = [_stat_rows(top, "field", "categorical", ["n_distinct", "long_tail_pct", "top1_pct"]),
               _stat_rows(agg, "field", "categorical", ["mean_diversity", "mean_shift", "auc"])]
        feats = [ds.select("dealer_id", F.concat("field", F.lit(f"_{s}")).alias("feature"), F.col(s).cast("double").alias("value"))
                 for s in ("diversity", "shift")]
        return sig, feats

    def datetime_part():
        dt = kinds["datetime"]
        if not dt:
            return [], []
        temporal = {f.name for f in inv.schema.fields if f.dataType.typeName() in ("date", "timestamp", "timestamp_ntz")}
        dated = None
        for c in dt:
            d = F.to_date(c) if c in temporal else parse_date(c)
            part = days if c == "invoice_date" else inv.where(F.col("dealer_id").isNotNull()).select("dealer_id", d.alias("d")).where(F.col("d").isNotNull())
            part = part.withColumn("field", F.lit(c))
            dated = part if dated is None else dated.unionByName(part)
        seas = seasonality(dated.select("field", "d")).groupBy("field").agg(F.max(F.col("seasonal").cast("int")).alias("seasonal"),
                                                                         F.max("index").alias("max_month_index"))
        gp = gap_profile(dated).groupBy("field").agg(F.median("gap_avg").alias("median_gap_avg"), F.avg("gap_cv").alias("mean_gap_cv"))
        b = dated.groupBy("field").agg(F.max("d").alias("t_max"))
        rec = dated.join(F.broadcast(b), "field").groupBy("field", "dealer_id").agg(
            F.datediff(F.first("t_max"), F.max("d")).alias("recency"), F.count_if(F.col("d") >= F.date_sub("t_max", 30)).alias("f30")).cache()
        recs = rec.groupBy("field").agg(F.median("recency").alias("median_recency"), F.median("f30").alias("median_frequency_30d"))
        sig = seas.join(gp, "field", "left").join(recs, "field", "left")
        return ([_stat_rows(sig, "field", "datetime", ["seasonal", "max_month_index", "median_gap_avg", "mean_gap_cv",
                                                      "median_recency", "median_frequency_30d"])],
                [rec.select("dealer_id", F.concat("field", F.lit("_recency")).alias("feature"), F.col("recency").cast("double").alias("value"))])

    def text_part():
        txt = kinds["text"]
        if not txt:
            return [], []
        card = inv.select(F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("v")) for c in txt])).alias("kv")) \
            .select("kv.*").where(F.col("v").isNotNull()).distinct().groupBy("field").agg(F.count(F.lit(1)).alias("n_distinct"))
        return [_stat_rows(card, "field", "text", ["n_distinct"])], []

    sig_parts, feat_parts = [], []
    for sig_list, feat_list in run_concurrently(numeric_part, categorical_part, datetime_part, text_part):
        sig_parts += sig_list
        feat_parts += feat_list
    sig = sig_parts[0]
    for p in sig_parts[1:]:
        sig = sig.unionByName(p)
    feats = feat_parts[0]
    for p in feat_parts[1:]:
        feats = feats.unionByName(p)
    return sig, feats


def field_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse every invoice column by kind; write the per-dealer field features and return the field signature."""
    sig, feats = field_signature(spark, data_dir)
    _, written = run_concurrently(lambda: write_table(feats, spark, "field_features"),
                                  lambda: write_table(sig, spark, "field_signature"))
    return written


def findings(sig: DataFrame, window: DataFrame, top: int = 5, min_auc: float = 0.55) -> DataFrame:
    """Top fields by AUC, the first seasonal date field, the purchase pattern and the churn window."""
    from pyspark.sql import Window
    auc = sig.where((F.col("stat") == "auc") & (F.col("value") > min_auc))
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("value"), "field")
    strong = auc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        F.lit("top_signal").alias("finding"), "rank", "field", "value", F.concat(F.lit("auc of "), F.col("dtype"), F.lit(" field")).alias("detail"))
    seasonal = sig.where((F.col("stat") == "seasonal") & (F.col("value") == 1)).orderBy("field").limit(1).select(
        F.lit("seasonal_field").alias("finding"), F.lit(1).alias("rank"), "field", "value", F.lit("month index outside 0.7..1.3").alias("detail"))
    pattern = sig.where((F.col("stat") == "median_gap_avg") & (F.col("field") == "invoice_date")).select(
        F.lit("purchase_pattern").alias("finding"), F.lit(1).alias("rank"), "field", "value",
        F.lit("median of dealers' mean days between purchases").alias("detail"))
    win = window.select(F.lit("churn_window").alias("finding"), F.lit(1).alias("rank"), F.lit("invoice_date").alias("field"),
                        F.col("window_days").cast("double").alias("value"), F.lit("twice the median purchase gap, 14..365 days").alias("detail"))
    return strong.unionByName(seasonal).unionByName(pattern).unionByName(win)


def field_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest churn signals in the field signature, the seasonal date field, purchase pattern and window.

    The window is derived from the data first, and the field AUCs are computed
    with labels for that window.
    """
    # both are read several times below
    window = write_table(derive_window(ev.daily(invoice_events(spark, data_dir))), spark, "field_window")
    sig, _ = field_signature(spark, data_dir, window.first()["window_days"])
    return findings(write_table(sig, spark, "field_signature"), window)


def feature_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier of every dealer feature (transaction, behaviour, secondary source, other) and each tier's share in %."""
    feats = [c for c in multi_source_feature_join(spark, data_dir).columns if c != "dealer_id"]
    rows = [(f, feature_tier(f), TIER_NAMES[feature_tier(f)]) for f in feats]
    df = spark.createDataFrame(rows, "feature STRING, tier INT, tier_name STRING")
    from pyspark.sql import Window
    return df.withColumn("tier_share_pct", F.round(F.lit(100.0) * F.count(F.lit(1)).over(Window.partitionBy("tier")) / len(feats), 1))
