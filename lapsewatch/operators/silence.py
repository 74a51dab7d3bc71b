"""Silent spells between a dealer's purchases: how long they last and how many end in a new order.

A spell runs from one purchase date to the next, or to the end of the data.  Only distinct purchase
dates enter the window, so a dealer has at most one row for each calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.operators import events as ev
from lapsewatch.operators.invoices import DUCK_EVENTS, invoice_events

SILENT_DAYS = (30, 60, 90, 120, 180, 365)


def silent_spells(events: DataFrame) -> DataFrame:
    """``dealer_id, last_purchase, return_date, gap_days`` for each purchase date; a running spell has no ``return_date``."""
    days = events.select("dealer_id", "d").distinct()
    spells = days.withColumn("return_date", F.lead("d").over(Window.partitionBy("dealer_id").orderBy("d")))
    until = F.coalesce("return_date", "t_max")
    return ev.with_bounds(spells, ev.bounds(events)).select(
        "dealer_id", F.col("d").alias("last_purchase"), "return_date", F.datediff(until, F.col("d")).alias("gap_days"))


def dealer_reactivation(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Returns of dealers after ``days`` or more without a purchase, with the length of the gap."""
    spells = silent_spells(invoice_events(spark, data_dir)).where((F.col("gap_days") >= days) & F.col("return_date").isNotNull())
    return spells.withColumn("months_to_return", F.col("gap_days") / 30)


def recovery_curve(spells: DataFrame, lengths: tuple[int, ...] = SILENT_DAYS) -> DataFrame:
    """For each length: spells at least that long, and how many of them ended in a purchase."""
    ended = F.col("return_date").isNotNull()
    counts = spells.agg(*[F.count_if((F.col("gap_days") >= n) & (ended if back else ~ended)).alias(f"{n}_{back}") for n in lengths for back in (True, False)])
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("silent_days"), F.col(f"{n}_True").alias("returned"), F.col(f"{n}_False").alias("still_silent"))
                               for n in lengths]))
    total = F.col("returned") + F.col("still_silent")
    return counts.select(rows.alias("r")).select("r.*").select(
        "silent_days", total.alias("silences"), "returned", "still_silent", F.when(total > 0, F.col("returned") / total).alias("recovery_rate"))


def silence_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often dealers come back after 30 to 365 silent days: the evidence for a churn window."""
    return recovery_curve(silent_spells(invoice_events(spark, data_dir)))


_DUCK_SPELLS = f"""{DUCK_EVENTS},
s AS (SELECT dealer_id, d, lead(d) OVER (PARTITION BY dealer_id ORDER BY d) nxt FROM (SELECT DISTINCT dealer_id, d FROM e))"""

# Reference SQL (DuckDB): returns after 90 or more silent days.
DEALER_REACTIVATION_SQL = f"""WITH {_DUCK_SPELLS}
SELECT dealer_id, d last_purchase, nxt return_date, (nxt - d)::INTEGER gap_days, (nxt - d) / 30.0 months_to_return FROM s WHERE nxt - d >= 90"""

# Reference SQL (DuckDB): share of silences that end.
SILENCE_RECOVERY_CURVE_SQL = f"""WITH {_DUCK_SPELLS},
n AS (SELECT unnest([30, 60, 90, 120, 180, 365]) silent_days),
l AS (SELECT coalesce(nxt, (SELECT max(d) FROM e)) - d len, nxt FROM s)
SELECT silent_days::INTEGER silent_days, count(len)::BIGINT silences, count(nxt)::BIGINT returned, (count(len) - count(nxt))::BIGINT still_silent,
  CASE WHEN count(len) > 0 THEN count(nxt) / count(len) END recovery_rate
FROM n LEFT JOIN l ON len >= silent_days GROUP BY silent_days"""
