"""Exact interpolated quantiles at scale.

Values are combined to (key, value, count) first, then distributed running
counts (:func:`prefix_sums`) locate the order statistics at positions
``q * (n - 1)``; no group's values are ever gathered into one buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.ranking import prefix_sums


def exact_quantiles(long: DataFrame, key: str, value: str, qs: dict[str, float]) -> DataFrame:
    """Per key: one column per entry of ``qs`` (name -> q) with the interpolated quantile of non-null values."""
    counts = long.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_w"))
    cum = prefix_sums(counts, [F.col(value)], [key], ["_w"])
    # from the running counts, which are kept: the values themselves are not counted again
    tot = cum.groupBy(key).agg(F.sum("_w").alias("_n"))
    x = cum.join(F.broadcast(tot), key)
    aggs = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        aggs += [F.min(F.when(F.col("_w_cum") > F.floor(pos), F.col(value))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_w_cum") > F.ceil(pos), F.col(value))).alias(f"_{name}_hi"),
                 F.first(pos - F.floor(pos)).alias(f"_{name}_f")]
    agg = x.groupBy(key).agg(*aggs)
    return agg.select(key, *[(F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_f")).cast("double").alias(n)
                             for n in qs])
