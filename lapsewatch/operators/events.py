"""Dated events, global bounds, the (dealer, day) pre-aggregate and day gaps.

Scale design: per-dealer gap statistics never run a window over raw lines.
Lines are first combined per (dealer, day) -- partial aggregation before the
shuffle -- so the gap window sees at most one row per dealer and calendar day.
A key account holding a third of all lines still has only as many rows there as
there are days in the history, and repeated same-day lines become zero gaps by
arithmetic instead of by rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_date


def dated(df: DataFrame, key: str, date_text: str, out_key: str = "dealer_id") -> DataFrame:
    """Rows with a non-null key and a parseable date; adds DATE column ``d``.

    Copies are kept: every row counts.
    """
    out = (df.where(F.col(key).isNotNull())
             .withColumn("d", parse_date(date_text))
             .where(F.col("d").isNotNull()))
    return out.withColumnRenamed(key, out_key) if key != out_key else out


def bounds(events: DataFrame, date_col: str = "d") -> DataFrame:
    """One-row frame: earliest and latest date and their epoch days.

    A single row, so broadcasting it is always safe.
    """
    return events.agg(
        F.min(date_col).alias("t_min"),
        F.max(date_col).alias("t_max"),
    ).withColumn("e_min", F.unix_date("t_min")).withColumn("e_max", F.unix_date("t_max"))


def with_bounds(df: DataFrame, b: DataFrame) -> DataFrame:
    return df.crossJoin(F.broadcast(b))


def second_half(date_col: str = "d") -> Column:
    """True for dates at or after the midpoint of t_min and t_max (exact integer test)."""
    return 2 * F.unix_date(date_col) >= F.col("e_min") + F.col("e_max")


def daily(events: DataFrame, key: str = "dealer_id", date_col: str = "d",
          sums: dict[str, str] | None = None) -> DataFrame:
    """Per (key, day): rows ``n`` plus ``<name>_sum`` / ``<name>_cnt`` of chosen value columns."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, col in (sums or {}).items():
        aggs += [F.sum(col).alias(f"{name}_sum"), F.count(col).alias(f"{name}_cnt")]
    return events.groupBy(key, date_col).agg(*aggs)


def dealer_days(lines: DataFrame) -> DataFrame:
    """Lines, amounts and quantities per dealer and day: all that most dealer features need of invoice lines."""
    return daily(lines, sums={"amt": "net_amount", "qty": "quantity"})


def day_gaps(day_rows: DataFrame, key: str = "dealer_id", date_col: str = "d") -> DataFrame:
    """Adds ``gap``: days from the key's previous distinct day (NULL on its first day).

    Together with ``n - 1`` zero gaps per day this is the full multiset of
    consecutive-row gaps in date order.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    return day_rows.withColumn("gap", F.datediff(F.col(date_col), F.lag(date_col).over(w)))


def gap_stats(day_rows: DataFrame, key: str = "dealer_id", date_col: str = "d") -> DataFrame:
    """Per key: ``rows``, ``n_gaps``, ``gap_sum``, ``gap_m2`` (sum of squared deviations),
    ``gap_max``, ``gap_min``, ``gap_mean`` (NULL without gaps), ``gap_std`` (sample; NULL under 2 gaps).

    Gaps are whole days, so the sums behind the deviations are exact.  ``day_rows`` that have
    their ``gap`` already (:func:`day_gaps`) are combined before they are moved.
    """
    g = day_rows if "gap" in day_rows.columns else day_gaps(day_rows, key, date_col)
    agg = g.groupBy(key).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum("gap"), F.lit(0)).alias("gap_sum"),
        F.coalesce(F.sum(F.col("gap").cast("long") * F.col("gap")), F.lit(0)).alias("_squares"),
        F.max("gap").alias("_max_day_gap"),
        F.min("gap").alias("_min_day_gap"),
        F.max("n").alias("_max_n"),
    )
    n_gaps = F.col("rows") - 1
    total = F.col("gap_sum").cast("double")
    m2 = (n_gaps.cast("double") * F.col("_squares") - total * total) / n_gaps
    return agg.select(
        key,
        "rows",
        n_gaps.alias("n_gaps"),
        "gap_sum",
        F.when(n_gaps >= 1, total / n_gaps).alias("gap_mean"),
        F.when(n_gaps >= 1, m2).alias("gap_m2"),
        F.when(n_gaps >= 1, F.greatest(F.coalesce("_max_day_gap", F.lit(0)), F.lit(0))).cast("int").alias("gap_max"),
        F.when(n_gaps >= 1,
               F.when(F.col("_max_n") > 1, F.lit(0)).otherwise(F.col("_min_day_gap"))).cast("int").alias("gap_min"),
        F.when(n_gaps >= 2, F.sqrt(m2 / (n_gaps - 1))).alias("gap_std"),
    )


def gap_values(day_rows: DataFrame, key: str = "dealer_id", date_col: str = "d") -> DataFrame:
    """Gap multiset as (key, value, weight): distinct-day gaps plus the same-day zeros."""
    g = day_gaps(day_rows, key, date_col)
    day_part = g.where(F.col("gap").isNotNull()).select(key, F.col("gap").alias("value"), F.lit(1).cast("long").alias("weight"))
    zero_part = g.where(F.col("n") > 1).select(key, F.lit(0).alias("value"), (F.col("n") - 1).cast("long").alias("weight"))
    return day_part.unionByName(zero_part).groupBy(key, "value").agg(F.sum("weight").alias("weight"))


def weighted_quantile(values: DataFrame, keys: list[str], value: str, weight: str, q: float,
                      out: str = "quantile") -> DataFrame:
    """Exact interpolated quantile (position q*(N-1)) per key from (keys, value, weight) rows.

    Rows are pre-combined to one per distinct value and key, so each key's
    window holds its distinct values only.
    """
    combined = values.groupBy(*keys, value).agg(F.sum(weight).alias("_w"))
    w_order = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    c = (combined.withColumn("_cum", F.sum("_w").over(w_order))
                 .withColumn("_n", F.sum("_w").over(w_all)))
    pos = F.lit(q) * (F.col("_n") - 1)
    c = c.withColumn("_lo", F.floor(pos)).withColumn("_hi", F.ceil(pos)).withColumn("_frac", pos - F.floor(pos))
    agg = c.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") > F.col("_lo"), F.col(value))).alias("_vlo"),
        F.min(F.when(F.col("_cum") > F.col("_hi"), F.col(value))).alias("_vhi"),
        F.first("_frac").alias("_frac"),
    )
    return agg.select(*keys, (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).cast("double").alias(out))
