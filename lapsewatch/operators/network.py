"""Distribution networks: which top-level distributor stands above a dealer, however deep the chain is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import events as ev
from lapsewatch.operators.invoices import DUCK_PURCHASES, purchases
from lapsewatch.operators.secondary import first_records
from lapsewatch.session import checkpoint_dir, write_table
from lapsewatch.sources.tables import load


def distributors(parents: DataFrame) -> DataFrame:
    """``dealer_id, distributor_id, levels`` for each row of ``parents(dealer_id, parent_dealer_id)`` that has a parent.

    Every pass doubles the distance that a dealer sees upwards, so a chain of n levels takes about log2(n) joins.  Dealers
    below a circle of parents get its smallest id and no level.  ``dealer_id`` is unique.
    """
    checkpoint_dir(parents.sparkSession)
    # `low` is the smallest of the 2^k ids from the dealer on; `up` is 2^k steps above it
    state = parents.where("dealer_id is not null and parent_dealer_id is not null").select(
        "dealer_id", F.col("parent_dealer_id").alias("up"), F.lit(1).alias("levels"), F.col("dealer_id").alias("low"), F.lit(False).alias("top")).checkpoint()
    seen, before = 1, -1
    while True:
        above = state.select(F.col("dealer_id").alias("up"), F.col("up").alias("up2"), F.col("levels").alias("more"), F.col("low").alias("low2"), F.col("top").alias("top2"))
        open_, done = state.where("not top"), state.where("top")
        joined = open_.join(above, "up", "left")
        moved = joined.select(
            "dealer_id", F.coalesce("up2", "up").alias("up"), (F.col("levels") + F.coalesce("more", F.lit(0))).alias("levels"),
            F.least("low", "low2").alias("low"), F.coalesce("top2", F.lit(True)).alias("top"))
        state, seen = moved.unionByName(done).checkpoint(), 2 * seen
        left = state.where("not top").count()
        # a pass that finds no top leaves only circles; they are done when every dealer has seen all of its own
        if not left or (left == before and left <= seen):
            break
        before = left
    ends = state.select(F.col("dealer_id").alias("up"), F.col("low").alias("circle"))
    circles = state.where("not top").join(ends, "up").select("dealer_id", F.col("circle").alias("distributor_id"), F.lit(None).cast("int").alias("levels"))
    return state.where("top").select("dealer_id", F.col("up").alias("distributor_id"), "levels").unionByName(circles)


def distributor_recovery_list(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Dealers below a distributor, at any depth, that have been silent for over ``days``, with the value of their last year."""
    day = write_table(purchases(spark, data_dir, "net_amount").groupBy("dealer_id", "d").agg(F.sum("net_amount").alias("net")), spark, "daily_sales")
    last = ev.with_bounds(day.groupBy("dealer_id").agg(F.max("d").alias("last_purchase")), day.agg(F.max("d").alias("t_max")))
    silent = last.withColumn("silent_days", F.datediff("t_max", "last_purchase")).where(F.col("silent_days") > days)
    net = day.join(silent, "dealer_id").groupBy("dealer_id", "last_purchase", "silent_days").agg(
        F.coalesce(F.sum(F.when(F.datediff("last_purchase", "d") < 365, F.col("net"))), F.lit(0.0)).alias("net_last_year"))
    master = first_records(load(spark, data_dir, "dealers"))
    return distributors(master).join(net, "dealer_id").select("distributor_id", "dealer_id", "levels", "last_purchase", "silent_days", "net_last_year")


# Reference SQL (DuckDB): chains of parents followed one step at a time.
DISTRIBUTOR_RECOVERY_LIST_SQL = f"""WITH RECURSIVE {DUCK_PURCHASES},
f AS (SELECT dealer_id, parent_dealer_id par FROM dealers QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY updated_at) = 1),
w AS (SELECT dealer_id, par cur, [dealer_id] path FROM f WHERE par IS NOT NULL
      UNION ALL SELECT w.dealer_id, f.par, list_append(path, cur) FROM w JOIN f ON f.dealer_id = w.cur WHERE f.par IS NOT NULL AND NOT list_contains(path, cur)),
z AS (SELECT dealer_id, arg_max(cur, len(path)) cur, arg_max(path, len(path)) path FROM w GROUP BY 1),
u AS (SELECT dealer_id, CASE WHEN list_contains(path, cur) THEN list_min(path[list_position(path, cur):]) ELSE cur END distributor_id,
        CASE WHEN NOT list_contains(path, cur) THEN len(path) END levels FROM z),
l AS (SELECT dealer_id, max(d) last_purchase FROM p GROUP BY 1 HAVING max(d) < (SELECT max(d) FROM p) - 90)
SELECT distributor_id, dealer_id, levels::INTEGER levels, last_purchase, ((SELECT max(d) FROM p) - last_purchase)::INTEGER silent_days,
  coalesce((SELECT sum(net_amount) FROM p WHERE p.dealer_id = l.dealer_id AND d > last_purchase - 365), 0) net_last_year FROM u JOIN l USING (dealer_id)"""
