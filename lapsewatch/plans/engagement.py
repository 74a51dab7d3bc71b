"""An early warning: will a dealer's purchases fall by half?  Read from its contractors and visits alone.

Training rows are dealers at several past dates; features look back from each date, labels ahead of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import events as ev
from lapsewatch.operators.auc import exact_auc
from lapsewatch.operators.invoices import purchases
from lapsewatch.plans.hindsight import latest_day
from lapsewatch.plans.training import score, training_rows
from lapsewatch.session import write_table
from lapsewatch.sources.tables import load

FEATURES = ("contractors_now", "contractors_before", "points_now", "points_before", "redeemed_now", "visits_month", "visits_now", "visits_before", "activities_now")


def engagement(ledger: DataFrame, visits: DataFrame, day: dt.date, days: int = 90) -> DataFrame:
    """Features of each dealer with loyalty or visit rows in the 2 x ``days`` up to ``day``; all are 0 for any other dealer.

    Contractors are those with positive points earned at the dealer, each counted once.
    """
    age = F.datediff(F.lit(day), "d")
    now, before = age < days, age >= days
    recent = lambda rows: rows.where((age >= 0) & (age < 2 * days))
    members = recent(ledger).groupBy("dealer_id", "member_id").agg(
        *[F.sum(F.when(when, F.coalesce("points_earned", F.lit(0))).otherwise(0)).alias(f"points_{n}") for n, when in (("now", now), ("before", before))],
        *[F.max(F.when(when & (F.col("points_earned") > 0), 1).otherwise(0)).alias(f"earned_{n}") for n, when in (("now", now), ("before", before))],
        F.sum(F.when(now, F.coalesce("points_redeemed", F.lit(0))).otherwise(0)).alias("redeemed_now"), F.count_if(now).alias("activities_now"))
    loyalty = members.groupBy("dealer_id").agg(*[F.sum(f"earned_{n}").alias(f"contractors_{n}") for n in ("now", "before")],
                                               *[F.sum(c).alias(c) for c in ("points_now", "points_before", "redeemed_now", "activities_now")])
    called = recent(visits).groupBy("dealer_id").agg(F.count_if(age < 30).alias("visits_month"), F.count_if(now).alias("visits_now"), F.count_if(before).alias("visits_before"))
    return loyalty.join(called, "dealer_id", "full_outer").fillna(0)


def dealers_at(sales: DataFrame, ledger: DataFrame, visits: DataFrame, day: dt.date, days: int = 90) -> DataFrame:
    """Dealers with positive net purchases in the ``days`` up to ``day``: those purchases, features, and whether the next ones fell below half."""
    ahead = F.datediff("d", F.lit(day))
    net = sales.where((ahead > -days) & (ahead <= days)).groupBy("dealer_id").agg(
        F.sum(F.when(ahead <= 0, F.col("net"))).alias("net_purchases"), F.coalesce(F.sum(F.when(ahead > 0, F.col("net"))), F.lit(0.0)).alias("next"))
    known = net.where("net_purchases > 0").withColumn("declined", (F.col("next") < F.col("net_purchases") / 2).cast("int"))
    return known.join(engagement(ledger, visits, day, days), "dealer_id", "left").fillna(0, list(FEATURES)).withColumn("day", F.lit(day))


def engagement_decline_forecast(spark: SparkSession, data_dir: str, days: int = 90, past: int = 3) -> DataFrame:
    """Per buying dealer: the probability that its purchases of the next 90 days fall below half of the last 90.

    The model learns from ``past`` dates, 90 days apart, that ended at least 90 days ago.  A fifth of the dealers is held out of a
    first fit; its AUC on them is written as the table ``decline_model_auc``.
    """
    lines = purchases(spark, data_dir, "net_amount")
    sales = write_table(lines.groupBy("dealer_id", "d").agg(F.sum("net_amount").alias("net")), spark, "daily_sales")
    ledger = write_table(ev.dated(load(spark, data_dir, "loyalty_ledger"), "mapped_dealer_id", "activity_date").select(
        "dealer_id", "d", "member_id", "points_earned", "points_redeemed"), spark, "dated_ledger")
    visits = write_table(ev.dated(load(spark, data_dir, "field_visits"), "dealer_id", "visit_date").select("dealer_id", "d", "visit_id").distinct(), spark, "dated_visits")
    today = latest_day(sales)
    rows = None
    for n in range(1, past + 1):
        part = dealers_at(sales, ledger, visits, today - dt.timedelta(days=days * n), days)
        rows = part if rows is None else rows.unionByName(part)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    known = vectors.transform(write_table(rows, spark, "decline_history"))
    forest = RandomForestClassifier(featuresCol="features", labelCol="declined", numTrees=100, maxDepth=5, minInstancesPerNode=5, seed=42)
    held_out = F.crc32(F.col("dealer_id").cast("string")) % 5 == 0
    test = score(forest.fit(training_rows(known.where(~held_out))), known.where(held_out))
    auc = exact_auc(test.select(F.lit("decline").alias("feature"), F.col("probability_1").alias("value"), F.col("declined").alias("label")))
    write_table(auc.select("n", "auc"), spark, "decline_model_auc")
    now = vectors.transform(dealers_at(sales, ledger, visits, today, days))
    return score(forest.fit(training_rows(known)), now).select("dealer_id", "net_purchases", F.col("contractors_before").cast("long").alias("contractors_before"),
                                                              F.col("contractors_now").cast("long").alias("contractors_now"), F.col("probability_1").alias("decline_probability"))
