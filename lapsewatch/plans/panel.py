"""A training set over all past month ends, with every feature as it was known at that time.

Invoice lines that reach the warehouse late are unknown at earlier cutoffs.  Lines are first combined per
dealer, date and first cutoff at which they are known; totals then grow from cutoff to cutoff, and only the
lines of the last 90 days are looked at again.  The work grows with dealer-days, not with lines times cutoffs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.operators import events as ev
from lapsewatch.operators.invoices import DUCK_PURCHASES, purchases
from lapsewatch.session import write_table


def training_panel(lines: DataFrame, window_days: int = 90) -> DataFrame:
    """One row per cutoff and dealer known by then, from ``lines(dealer_id, d, loaded_at, net_amount)`` with each line once."""
    days = write_table(lines.groupBy("dealer_id", "d", F.last_day(F.greatest("d", F.to_date("loaded_at"))).alias("known")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("net_amount").alias("net")), lines.sparkSession, "panel_days")
    end = F.date_sub("t_max", window_days)
    span = ev.bounds(days).select(F.last_day("t_min").alias("low"), F.when(F.last_day(end) == end, end).otherwise(F.last_day(F.add_months(end, -1))).alias("high"))
    months = span.where("low <= high").select(F.explode(F.sequence(F.trunc("low", "month"), F.trunc("high", "month"), F.expr("interval 1 month"))).alias("m"))
    cutoffs = months.select(F.last_day("m").alias("cutoff"))
    by_time = Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # one row for each month end of the data: its cutoff and the latest date known by then
    latest = cutoffs.join(days.groupBy(F.col("known").alias("cutoff")).agg(F.max("d").alias("d")), "cutoff", "left").select("cutoff", F.max("d").over(by_time).alias("t_obs"))
    marks = latest.agg(F.sort_array(F.collect_list(F.struct("cutoff", "t_obs"))).alias("marks"))

    def at_marks(rows: DataFrame, keep) -> DataFrame:
        return rows.crossJoin(F.broadcast(marks)).select(*rows.columns, F.explode(F.filter("marks", keep)).alias("at")).select(*rows.columns, "at.cutoff", "at.t_obs")

    recent = at_marks(days, lambda m: (m["cutoff"] >= F.col("known")) & (F.date_sub(m["t_obs"], 90) <= F.col("d")))
    recent = recent.groupBy("dealer_id", "cutoff").agg(F.sum("n").alias("frequency_90d"))
    dates = days.select("dealer_id", "d").distinct()
    after = at_marks(dates, lambda m: (m["cutoff"] < F.col("d")) & (F.date_add(m["cutoff"], window_days) >= F.col("d"))).select("dealer_id", "cutoff").distinct()

    parts = days.groupBy("dealer_id", F.col("known").alias("cutoff")).agg(
        F.min("d").alias("first"), F.max("d").alias("last"), F.sum("n").alias("n"), F.sum("net").alias("net"))
    starts = parts.groupBy("dealer_id").agg(F.min("cutoff").alias("start"))
    grid = at_marks(starts, lambda m: m["cutoff"] >= F.col("start")).drop("start")
    so_far = Window.partitionBy("dealer_id").orderBy("cutoff").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = grid.join(parts, ["dealer_id", "cutoff"], "left").select(
        "dealer_id", "cutoff", "t_obs", F.min("first").over(so_far).alias("first"), F.max("last").over(so_far).alias("last"),
        F.sum("n").over(so_far).alias("n"), F.coalesce(F.sum("net").over(so_far), F.lit(0.0)).alias("monetary_total"))
    # neighbouring gaps in date order add up to the time from the first line to the last
    gap = F.when(F.col("n") > 1, F.datediff("last", "first") / (F.col("n") - 1))
    whole = known.join(recent, ["dealer_id", "cutoff"], "left").join(after.withColumn("bought", F.lit(True)), ["dealer_id", "cutoff"], "left")
    return whole.select("cutoff", "dealer_id", F.datediff("t_obs", "last").alias("recency"), F.coalesce("frequency_90d", F.lit(0)).cast("long").alias("frequency_90d"),
                        "monetary_total", gap.alias("gap_avg"), F.col("bought").isNull().cast("int").alias("churn_label"))


def point_in_time_training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer features at every past month end, from lines known then, with the label of the 90 days that followed."""
    return training_panel(purchases(spark, data_dir, "loaded_at", "net_amount"))


# Reference SQL (DuckDB): every cutoff computed from its own rows.
POINT_IN_TIME_TRAINING_PANEL_SQL = f"""WITH {DUCK_PURCHASES},
b AS (SELECT min(d) lo, max(d) hi FROM p),
c AS (SELECT last_day(m)::DATE cutoff FROM (SELECT unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) m FROM b), b WHERE last_day(m) <= hi - 90),
k AS (SELECT c.cutoff, p.dealer_id, p.d, p.net_amount FROM c JOIN p ON p.d <= c.cutoff AND p.loaded_at::DATE <= c.cutoff),
o AS (SELECT cutoff, max(d) t FROM k GROUP BY 1),
f AS (SELECT k.cutoff, dealer_id, (any_value(t) - max(d))::INTEGER recency, count(*) FILTER (WHERE d >= t - 90)::BIGINT frequency_90d,
        coalesce(sum(net_amount), 0) monetary_total, CASE WHEN count(*) > 1 THEN (max(d) - min(d)) / (count(*) - 1) END gap_avg FROM k JOIN o USING (cutoff) GROUP BY ALL)
SELECT f.*, CAST(NOT EXISTS (SELECT 1 FROM p WHERE p.dealer_id = f.dealer_id AND p.d > f.cutoff AND p.d <= f.cutoff + 90) AS INTEGER) churn_label FROM f"""
