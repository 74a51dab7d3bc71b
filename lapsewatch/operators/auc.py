"""Exact and binned ROC AUC, and Kolmogorov-Smirnov distance, per feature.

Inputs are long tables ``(feature, value, label)``.  Rows are first combined
per distinct (feature, value) into positive and negative counts; the AUC is
then ``sum(pos * (neg_below + neg / 2)) / (P * N)`` -- ties count one half --
with ``neg_below`` from distributed running sums.  AUC is directional: a
feature that ranks churners low has AUC below 0.5 and stays there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.ranking import prefix_sums


def class_counts(long: DataFrame, key: str = "feature", value: str = "value", label: str = "label") -> DataFrame:
    return long.groupBy(key, value).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def auc_from_counts(counts: DataFrame, key: str = "feature", value: str = "value") -> DataFrame:
    """Per key: n (rows), n_pos, n_neg, auc (NULL when a class is empty) from (key, value, pos, neg)."""
    cum = prefix_sums(counts, [F.col(value)], [key], ["neg"])
    return cum.groupBy(key).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_cum") - F.col("neg") + F.col("neg") / 2.0)).alias("_num"),
    ).select(key, (F.col("n_pos") + F.col("n_neg")).alias("n"), "n_pos", "n_neg",
             F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def exact_auc(long: DataFrame, key: str = "feature", value: str = "value", label: str = "label") -> DataFrame:
    return auc_from_counts(class_counts(long, key, value, label), key, value)


def safe_auc(auc_table: DataFrame, min_rows: int = 20, neutral: float | None = 0.5) -> DataFrame:
    """Replace the AUC with ``neutral`` when fewer than ``min_rows`` rows or one class."""
    thin = (F.col("n") < min_rows) | (F.col("n_pos") == 0) | (F.col("n_neg") == 0)
    return auc_table.withColumn("auc", F.when(thin, F.lit(neutral).cast("double")).otherwise(F.col("auc")))


def binned_auc(long: DataFrame, bins: int = 1000, key: str = "feature", value: str = "value", label: str = "label",
               accuracy: int = 10000) -> DataFrame:
    """Approximate AUC with equal-frequency bins from ``percentile_approx``.

    Only distinct values that share a bin are mis-ordered (counted as ties), so
    the absolute error is at most half the share of positive-negative pairs inside
    one bin: about ``1 / (2 * bins * min class share)`` plus the quantile error
    (``1 / accuracy``), within 0.005 for 1000 bins unless a class is rarer than
    about 1 in 10.  Memory per feature is bounded by ``bins``; each row is placed
    with ``bins`` comparisons.
    """
    probs = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    edges = long.groupBy(key).agg(F.percentile_approx(value, probs, accuracy).alias("_edges"))
    x = long.join(F.broadcast(edges), key)
    binned = x.withColumn("_bin", F.size(F.filter("_edges", lambda e: e < F.col(value))))
    # rows equal to an edge form their own bin so exact ties stay exact ties
    binned = binned.withColumn("_bin", F.col("_bin") * 2 + F.array_contains("_edges", F.col(value)).cast("int"))
    return auc_from_counts(class_counts(binned, key, "_bin", label), key, "_bin")


def ks_distance(long: DataFrame, key: str = "feature", value: str = "value", label: str = "label") -> DataFrame:
    """Per key: n_churned, n_active, ks = max |F1(v) - F0(v)| over all values (NULL when a class is empty)."""
    counts = class_counts(long, key, value, label)
    cum = prefix_sums(counts, [F.col(value)], [key], ["pos", "neg"])
    tot = counts.groupBy(key).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    x = cum.join(F.broadcast(tot), key)
    return x.groupBy(key).agg(
        F.first("_P").alias("n_churned"), F.first("_N").alias("n_active"),
        F.max(F.abs(F.col("pos_cum") / F.col("_P") - F.col("neg_cum") / F.col("_N"))).alias("_ks"),
    ).select(key, F.col("n_churned").cast("long"), F.col("n_active").cast("long"),
             F.when((F.col("n_churned") > 0) & (F.col("n_active") > 0), F.col("_ks")).alias("ks"))
