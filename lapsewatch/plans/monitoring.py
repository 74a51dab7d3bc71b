"""Before and after a model is trained: can the history carry one, and have its features moved since?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.auc import ks_distance
from lapsewatch.operators.invoices import DUCK_EVENTS, invoice_events
from lapsewatch.operators.labels import prediction_labels
from lapsewatch.operators.rfm import compute_rfm, observation_rows
from lapsewatch.operators.screening import wide_to_long

#: Checks with their smallest value; the first ones must hold for any training.
ESSENTIAL = {"observation_rows": 1, "labelled_dealers": 10, "churned_dealers": 2, "active_dealers": 2}
ADVISED = {"dealers_for_window_choice": 50}
DRIFT_FEATURES = ("recency", "frequency_90d", "monetary_total", "gap_avg")


def readiness(labels: DataFrame, lowest_rate: float = 0.05, highest_rate: float = 0.80) -> DataFrame:
    """``check, value, passed, verdict`` from the labels of a prediction window; without labels all counts are 0."""
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("double")
    totals = labels.agg(count("rows_before_cutoff").alias("observation_rows"), F.count(F.lit(1)).cast("double").alias("labelled_dealers"),
                        count("churn_label").alias("churned_dealers"), count(1 - F.col("churn_label")).alias("active_dealers"))
    totals = totals.withColumn("dealers_for_window_choice", F.col("labelled_dealers")).withColumn(
        "churn_rate", F.try_divide("churned_dealers", "labelled_dealers"))
    passed = {c: F.col(c) >= low for c, low in (ESSENTIAL | ADVISED).items()} | {"churn_rate": F.coalesce(F.col("churn_rate").between(lowest_rate, highest_rate), F.lit(False))}
    every = lambda names: F.forall(F.array(*[passed[c] for c in names]), lambda x: x)
    verdict = F.when(~every(ESSENTIAL), "not_modelable").when(~every(passed), "usable_with_warnings").otherwise("ready")
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("value"), ok.alias("passed")) for c, ok in passed.items()]))
    return totals.select(rows.alias("r"), verdict.alias("verdict")).select("r.*", "verdict")


def data_readiness_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the invoice history can carry a churn model, and which checks fail."""
    return readiness(prediction_labels(invoice_events(spark, data_dir), 90))


def feature_drift(before: DataFrame, now: DataFrame, features: tuple[str, ...] = DRIFT_FEATURES) -> DataFrame:
    """Per feature: dealers with a value and their mean in both tables, and the greatest distance of the two distributions."""
    long = wide_to_long(before, list(features)).withColumn("label", F.lit(0)).unionByName(wide_to_long(now, list(features)).withColumn("label", F.lit(1)))
    long = long.where("value is not null")
    side = lambda f, label: f(F.when(F.col("label") == label, F.col("value")))
    means = long.groupBy("feature").agg(side(F.count, 0).alias("dealers_before"), side(F.count, 1).alias("dealers_now"),
                                        side(F.avg, 0).alias("mean_before"), side(F.avg, 1).alias("mean_now"))
    names = before.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    drift = ks_distance(long).select("feature", F.col("ks").alias("drift"))
    return names.join(means, "feature", "left").join(drift, "feature", "left").fillna(0, ["dealers_before", "dealers_now"]).select(
        "feature", "dealers_before", "dealers_now", "mean_before", "mean_now", "drift")


def feature_drift_monitor(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """How far the model's features have moved since they were taken ``days`` ago."""
    events = invoice_events(spark, data_dir)
    return feature_drift(compute_rfm(observation_rows(events, days)), compute_rfm(events))


# Reference SQL (DuckDB): readiness checks.
DATA_READINESS_GATES_SQL = f"""WITH {DUCK_EVENTS},
c AS (SELECT max(d) - 90 cut FROM e),
l AS (SELECT dealer_id, max(d) <= cut churned, count(*) FILTER (WHERE d <= cut) n FROM e, c GROUP BY dealer_id, cut HAVING min(d) <= cut),
t AS (SELECT coalesce(sum(n), 0)::DOUBLE o, count(*)::DOUBLE a, count(*) FILTER (WHERE churned)::DOUBLE x, count(*) FILTER (WHERE NOT churned)::DOUBLE y FROM l),
k AS (SELECT unnest(['observation_rows', 'labelled_dealers', 'churned_dealers', 'active_dealers', 'dealers_for_window_choice', 'churn_rate']) "check",
        unnest([o, a, x, y, a, x / nullif(a, 0)]) "value", unnest([o >= 1, a >= 10, x >= 2, y >= 2, a >= 50, coalesce(x / nullif(a, 0) BETWEEN 0.05 AND 0.8, FALSE)]) passed FROM t)
SELECT *, CASE WHEN (SELECT o < 1 OR a < 10 OR x < 2 OR y < 2 FROM t) THEN 'not_modelable' WHEN NOT (SELECT bool_and(passed) FROM k) THEN 'usable_with_warnings' ELSE 'ready' END verdict FROM k"""


def _duck_features(name: str, rows: str) -> str:
    return f"""{name} AS (SELECT dealer_id, unnest(['recency', 'frequency_90d', 'monetary_total', 'gap_avg']) feature, unnest([t - max(d), count(*) FILTER (WHERE d >= t - 90),
  coalesce(sum(net_amount), 0), CASE WHEN count(*) > 1 THEN (max(d) - min(d)) / (count(*) - 1) END]::DOUBLE[]) v FROM {rows}, (SELECT max(d) t FROM {rows}) GROUP BY dealer_id, t)"""


# Reference SQL (DuckDB): feature distributions of two dates.
FEATURE_DRIFT_MONITOR_SQL = f"""WITH {DUCK_EVENTS},
o AS (SELECT * FROM e WHERE d <= (SELECT max(d) FROM e) - 90),
{_duck_features('a', 'o')}, {_duck_features('b', 'e')},
x AS (SELECT feature, v, 1 old, 0 new FROM a WHERE v IS NOT NULL UNION ALL SELECT feature, v, 0, 1 FROM b WHERE v IS NOT NULL),
s AS (SELECT feature, v, sum(old) o, sum(new) n FROM x GROUP BY ALL),
q AS (SELECT feature, sum(o) OVER w / nullif(sum(o) OVER (PARTITION BY feature), 0) f, sum(n) OVER w / nullif(sum(n) OVER (PARTITION BY feature), 0) g FROM s WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT k.feature, count(*) FILTER (WHERE old = 1)::BIGINT dealers_before, count(*) FILTER (WHERE new = 1)::BIGINT dealers_now, avg(v) FILTER (WHERE old = 1) mean_before,
  avg(v) FILTER (WHERE new = 1) mean_now, (SELECT max(abs(f - g)) FROM q WHERE q.feature = k.feature) drift
FROM (SELECT unnest(['recency', 'frequency_90d', 'monetary_total', 'gap_avg']) feature) k LEFT JOIN x USING (feature) GROUP BY 1"""
