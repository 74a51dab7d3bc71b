"""Recency / frequency / monetary features, purchase gaps and their summaries.

All features come from the (dealer, day) pre-aggregate, so the shuffle moves
one row per dealer and active day instead of one per invoice line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import events as ev
from lapsewatch.operators.invoices import DUCK_EVENTS, invoice_events
from lapsewatch.operators.quantiles import exact_quantiles

RFM_COLUMNS = ["recency", "frequency_30d", "frequency_60d", "frequency_90d", "monetary_total",
               "monetary_avg", "frequency_trend", "monetary_trend", "gap_avg", "gap_std"]


def since(n: int):
    """True for dates within the trailing ``n`` days of t_max (inclusive)."""
    return F.col("d") >= F.date_sub(F.col("t_max"), n)


def _half_mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total) / F.col(count)).otherwise(0.0)


def compute_rfm(events: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per-dealer RFM, trend and gap features of ``events`` (dealer_id, d, net_amount).

    Bounds (t_min, t_max, midpoint) are taken from ``events`` themselves, so
    passing observation rows gives observation-window features.  ``days`` are the
    events' :func:`~lapsewatch.operators.events.dealer_days`, if they are at hand.
    """
    day = ev.daily(events, sums={"amt": "net_amount"}) if days is None else days
    b = ev.bounds(events if days is None else days)
    dd = ev.with_bounds(day, b)
    h2 = ev.second_half()
    agg = dd.groupBy("dealer_id").agg(
        F.datediff(F.first("t_max"), F.max("d")).cast("int").alias("recency"),
        *[F.sum(F.when(since(n), F.col("n")).otherwise(0)).cast("long").alias(f"frequency_{n}d") for n in (30, 60, 90)],
        F.coalesce(F.sum("amt_sum"), F.lit(0.0)).alias("monetary_total"),
        F.try_divide(F.sum("amt_sum"), F.sum("amt_cnt").cast("double")).alias("monetary_avg"),
        (F.sum(F.when(h2, F.col("n")).otherwise(0)) - F.sum(F.when(~h2, F.col("n")).otherwise(0))).cast("long").alias("frequency_trend"),
        F.sum(F.when(h2, F.col("amt_sum"))).alias("_a2"), F.sum(F.when(h2, F.col("amt_cnt"))).alias("_c2"),
        F.sum(F.when(~h2, F.col("amt_sum"))).alias("_a1"), F.sum(F.when(~h2, F.col("amt_cnt"))).alias("_c1"),
    )
    agg = agg.withColumn("monetary_trend", _half_mean("_a2", "_c2") - _half_mean("_a1", "_c1")).drop("_a1", "_a2", "_c1", "_c2")
    gaps = ev.gap_stats(day).select(
        "dealer_id",
        F.col("gap_mean").alias("gap_avg"),
        F.when(F.col("rows") >= 3, F.col("gap_std")).alias("gap_std"),
    )
    return agg.join(gaps, "dealer_id", "left").select("dealer_id", *RFM_COLUMNS)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dealer RFM, trend and gap features over the whole invoice history."""
    return compute_rfm(invoice_events(spark, data_dir))


def observation_rows(events: DataFrame, window_days: int = 90) -> DataFrame:
    """Rows dated on or before the cutoff t_max - ``window_days`` (t_max over all rows)."""
    b = ev.bounds(events).select(F.date_sub("t_max", window_days).alias("_cutoff"))
    return ev.with_bounds(events, b).where(F.col("d") <= F.col("_cutoff")).drop("_cutoff")


def observation_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM features from observation rows only (on or before t_max - 90 days).

    Recency and windows are measured from the latest observation date, so no
    row after the cutoff can change any value.
    """
    obs = observation_rows(invoice_events(spark, data_dir), 90)
    return compute_rfm(obs).select("dealer_id", "recency", "frequency_90d", "monetary_total", "gap_avg")


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and null share of each RFM feature across dealers."""
    feats = compute_rfm(invoice_events(spark, data_dir))
    long = feats.select("dealer_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in RFM_COLUMNS
    ])).alias("kv")).select("dealer_id", "kv.feature", "kv.value")
    stats = long.groupBy("feature").agg(
        F.avg("value").alias("mean"),
        (F.lit(100.0) * F.avg(F.col("value").isNull().cast("double"))).alias("null_pct"),
    )
    med = exact_quantiles(long, "feature", "value", {"median": 0.5})
    return stats.join(med, "feature", "left").select("feature", "mean", "median", "null_pct")


def gap_vs_personal_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the last purchase divided by the dealer's own median purchase gap."""
    events = invoice_events(spark, data_dir)
    day = ev.daily(events)
    b = ev.bounds(events)
    last = ev.with_bounds(day.groupBy("dealer_id").agg(F.max("d").alias("last_d")), b).select(
        "dealer_id", F.datediff("t_max", "last_d").cast("int").alias("days_since_last"))
    med = ev.weighted_quantile(ev.gap_values(day), ["dealer_id"], "value", "weight", 0.5, "median_gap")
    return (last.join(med, "dealer_id", "left")
                .withColumn("gap_vs_personal_median",
                            F.when(F.col("median_gap") != 0, F.col("days_since_last") / F.col("median_gap")))
                .select("dealer_id", "days_since_last", "median_gap", "gap_vs_personal_median"))


def derive_window(day_rows: DataFrame) -> DataFrame:
    """One row: dealers with gaps, median of their median gaps, window = int(2 x median) in 14..365 (90 if none)."""
    med = ev.weighted_quantile(ev.gap_values(day_rows), ["dealer_id"], "value", "weight", 0.5, "m")
    overall = exact_quantiles(med.withColumn("_k", F.lit(1)), "_k", "m", {"overall_median": 0.5})
    counts = med.agg(F.count(F.lit(1)).alias("dealers_with_gaps"), F.lit(1).alias("_k"))
    out = counts.join(overall, "_k", "left")
    window = F.when(F.col("overall_median").isNull(), F.lit(90)).otherwise(
        F.least(F.greatest(F.floor(2 * F.col("overall_median")), F.lit(14)), F.lit(365)))
    return out.select("dealers_with_gaps", "overall_median", window.cast("int").alias("window_days"))


def derived_churn_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn window derived as twice the median of dealers' median gaps, clamped to 14..365."""
    return derive_window(ev.daily(invoice_events(spark, data_dir)))


def _duck_halves() -> str:
    return "(2*(d - DATE '1970-01-01') >= (b.t_min - DATE '1970-01-01') + (b.t_max - DATE '1970-01-01'))"


# Reference SQL (DuckDB) for the RFM features, one row per dealer.
RFM_FEATURES_SQL = f"""
WITH {DUCK_EVENTS},
b AS (SELECT min(d) t_min, max(d) t_max FROM e),
g AS (SELECT dealer_id, d - lag(d) OVER (PARTITION BY dealer_id ORDER BY d) AS gap FROM e),
gs AS (SELECT dealer_id, avg(gap) ga, stddev_samp(gap) gs, count(*) n FROM g GROUP BY dealer_id),
a AS (
  SELECT e.dealer_id,
    CAST(b.t_max - max(d) AS INTEGER) AS recency,
    CAST(count(*) FILTER (WHERE d >= b.t_max - 30) AS BIGINT) AS frequency_30d,
    CAST(count(*) FILTER (WHERE d >= b.t_max - 60) AS BIGINT) AS frequency_60d,
    CAST(count(*) FILTER (WHERE d >= b.t_max - 90) AS BIGINT) AS frequency_90d,
    coalesce(sum(net_amount), 0)::DOUBLE AS monetary_total,
    avg(net_amount)::DOUBLE AS monetary_avg,
    CAST(count(*) FILTER (WHERE {_duck_halves()}) - count(*) FILTER (WHERE NOT {_duck_halves()}) AS BIGINT) AS frequency_trend,
    coalesce(avg(net_amount) FILTER (WHERE {_duck_halves()}), 0) - coalesce(avg(net_amount) FILTER (WHERE NOT {_duck_halves()}), 0) AS monetary_trend
  FROM e, b GROUP BY e.dealer_id, b.t_max, b.t_min)
SELECT a.*, CASE WHEN gs.n >= 2 THEN gs.ga END AS gap_avg, CASE WHEN gs.n >= 3 THEN gs.gs END AS gap_std
FROM a JOIN gs USING (dealer_id)
"""

# Reference SQL (DuckDB) for observation-window RFM.
OBSERVATION_RFM_FEATURES_SQL = f"""
WITH {DUCK_EVENTS},
o AS (SELECT * FROM e WHERE d <= (SELECT max(d) FROM e) - 90),
b AS (SELECT max(d) t_obs FROM o),
g AS (SELECT dealer_id, d - lag(d) OVER (PARTITION BY dealer_id ORDER BY d) AS gap FROM o)
SELECT o.dealer_id,
  CAST(b.t_obs - max(d) AS INTEGER) AS recency,
  CAST(count(*) FILTER (WHERE d >= b.t_obs - 90) AS BIGINT) AS frequency_90d,
  coalesce(sum(net_amount), 0)::DOUBLE AS monetary_total,
  (SELECT avg(gap) FROM g WHERE g.dealer_id = o.dealer_id) AS gap_avg
FROM o, b GROUP BY o.dealer_id, b.t_obs
"""

# Reference SQL (DuckDB) for gap_vs_personal_median.
GAP_VS_PERSONAL_MEDIAN_SQL = f"""
WITH {DUCK_EVENTS},
b AS (SELECT max(d) t_max FROM e),
g AS (SELECT dealer_id, d - lag(d) OVER (PARTITION BY dealer_id ORDER BY d) AS gap FROM e),
m AS (SELECT dealer_id, quantile_cont(gap, 0.5) AS median_gap FROM g GROUP BY dealer_id),
l AS (SELECT dealer_id, CAST((SELECT t_max FROM b) - max(d) AS INTEGER) AS days_since_last FROM e GROUP BY dealer_id)
SELECT l.dealer_id, days_since_last, median_gap::DOUBLE AS median_gap,
  CASE WHEN median_gap <> 0 THEN days_since_last / median_gap END AS gap_vs_personal_median
FROM l LEFT JOIN m USING (dealer_id)
"""

# Reference SQL (DuckDB) for the derived churn window.
DERIVED_CHURN_WINDOW_SQL = f"""
WITH {DUCK_EVENTS},
g AS (SELECT dealer_id, d - lag(d) OVER (PARTITION BY dealer_id ORDER BY d) AS gap FROM e),
m AS (SELECT dealer_id, quantile_cont(gap, 0.5) AS med FROM g WHERE gap IS NOT NULL GROUP BY dealer_id)
SELECT count(*)::BIGINT AS dealers_with_gaps, quantile_cont(med, 0.5)::DOUBLE AS overall_median,
  CAST(CASE WHEN count(*) = 0 THEN 90 ELSE least(greatest(floor(2 * quantile_cont(med, 0.5)), 14), 365) END AS INTEGER) AS window_days
FROM m
"""

# Reference SQL (DuckDB) for the feature statistics of the RFM set.
FEATURE_STATISTICS_SQL = f"""
WITH f AS ({RFM_FEATURES_SQL}),
l AS (SELECT unnest(['recency', 'frequency_30d', 'frequency_60d', 'frequency_90d', 'monetary_total', 'monetary_avg',
                      'frequency_trend', 'monetary_trend', 'gap_avg', 'gap_std']) AS feature,
             unnest([recency::DOUBLE, frequency_30d::DOUBLE, frequency_60d::DOUBLE, frequency_90d::DOUBLE, monetary_total,
                     monetary_avg, frequency_trend::DOUBLE, monetary_trend, gap_avg, gap_std]) AS value FROM f)
SELECT feature, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
  100.0 * avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_pct
FROM l GROUP BY feature
"""
