"""The weekly call sheet: each territory's dealers most worth a call, and what changed at them."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.operators import events as ev
from lapsewatch.operators.invoices import purchases
from lapsewatch.operators.secondary import first_records
from lapsewatch.operators.signals import in_periods
from lapsewatch.plans.reports import current_scores, yearly_revenue
from lapsewatch.plans.training import trained
from lapsewatch.session import new_table_path, run_concurrently, write_table
from lapsewatch.sources.tables import load

COLUMNS = ("territory", "rank", "dealer_id", "dealer_name", "sales_rep_id", "last_order", "churn_probability", "revenue_at_risk", "reasons")


def most_worth_a_call(scores: DataFrame, revenue: DataFrame, master: DataFrame, most: int = 20, risk: float = 0.4) -> DataFrame:
    """The ``most`` dealers of each territory with the highest positive revenue at risk, among those above ``risk``."""
    worth = scores.where(F.col("churn_probability") > risk).join(revenue, "dealer_id").withColumn("revenue_at_risk", F.col("churn_probability") * F.col("revenue"))
    named = worth.where("revenue_at_risk > 0").join(master.select("dealer_id", "dealer_name", "sales_rep_id", "territory"), "dealer_id", "left")
    place = Window.partitionBy("territory").orderBy(F.desc("revenue_at_risk"), "dealer_id")
    return named.withColumn("territory", F.coalesce("territory", F.lit("UNKNOWN"))).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)


def reasons(chosen: DataFrame, lines: DataFrame, points: DataFrame, tickets: DataFrame, visits: DataFrame, credit: DataFrame, days: int = 90) -> DataFrame:
    """``dealer_id, reasons`` of the ``chosen`` dealers: what got worse in the latest ``days`` against those before.

    All but ``credit`` are dated rows (dealer_id, d); ``lines`` have sku_id, ``points`` points_earned.
    """
    latest, ids = lines.agg(F.max("d").alias("t_max")), chosen.select("dealer_id")
    periods = lambda rows: in_periods(rows.join(ids, "dealer_id", "left_semi"), latest, days)
    bought = periods(lines)

    def fewer(column: str, name: str) -> DataFrame:
        counts = bought.where(F.col(column).isNotNull()).select("dealer_id", "now", column).distinct().groupBy("dealer_id")
        return counts.agg((F.count_if("now") < F.count_if(~F.col("now"))).alias("holds")).withColumn("reason", F.lit(name))

    earned = lambda now: F.coalesce(F.sum(F.when(F.col("now") == now, F.col("points_earned"))), F.lit(0))
    found = [
        fewer("d", "orders"), fewer("sku_id", "products"),
        periods(points).groupBy("dealer_id").agg((earned(True) < earned(False)).alias("holds")).withColumn("reason", F.lit("loyalty")),
        periods(tickets).where("now").select("dealer_id").distinct().select("dealer_id", F.lit(True).alias("holds"), F.lit("service").alias("reason")),
        ids.join(periods(visits).where("now"), "dealer_id", "left_anti").select("dealer_id", F.lit(True).alias("holds"), F.lit("visits").alias("reason")),
        credit.join(ids, "dealer_id", "left_semi").groupBy("dealer_id").agg(
            F.coalesce(F.upper(F.trim(F.max_by(F.struct("block_flag"), "as_of_date")["block_flag"])) == "Y", F.lit(False)).alias("holds")).withColumn("reason", F.lit("credit")),
    ]
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    held = every.where("holds").groupBy("dealer_id").agg(F.collect_set("reason").alias("held"))
    ordered = F.filter(F.array(*map(F.lit, ("orders", "products", "loyalty", "service", "visits", "credit"))), lambda r: F.array_contains("held", r))
    return ids.join(held, "dealer_id", "left").select("dealer_id", F.coalesce(ordered, F.array().cast("array<string>")).alias("reasons"))


def territory_call_sheet(spark: SparkSession, data_dir: str, least_auc: float = 0.7, least_f1: float = 0.5) -> DataFrame:
    """The 20 dealers of each territory most worth a call, written as CSV with a header.

    A model that ranked its hold-out dealers too badly gives no sheet: the result is empty, no CSV is written, and a
    warning and the table ``call_sheet_refusals`` say why.
    """
    # revenue, last orders and reasons all start from each dealer's products per day
    daily = purchases(spark, data_dir, "sku_id", "net_amount").groupBy("dealer_id", "d", "sku_id").agg(F.sum("net_amount").alias("net_amount"))
    scores, lines = run_concurrently(lambda: current_scores(spark, data_dir), lambda: write_table(daily, spark, "daily_products"))
    ts = trained(spark, data_dir)
    result = ts.results[ts.champion]
    revenue = yearly_revenue(lines).join(lines.groupBy("dealer_id").agg(F.max("d").alias("last_order")), "dealer_id")
    chosen = most_worth_a_call(scores, revenue, first_records(load(spark, data_dir, "dealers")))
    if result["auc"] < least_auc or result["f1"] < least_f1:
        why = f"no call sheet: the model's hold-out auc is {result['auc']:.3f} (needed: {least_auc}), its f1 {result['f1']:.3f} (needed: {least_f1})"
        warnings.warn(why)
        write_table(spark.createDataFrame([(why,)], "reason string"), spark, "call_sheet_refusals")
        return chosen.withColumn("reasons", F.array().cast("array<string>")).select(*COLUMNS).limit(0)
    chosen = write_table(chosen, spark, "call_sheet_dealers")
    why = reasons(chosen, lines, ev.dated(load(spark, data_dir, "loyalty_ledger"), "mapped_dealer_id", "activity_date"),
                  ev.dated(load(spark, data_dir, "service_tickets"), "mapped_dealer_id", "ticket_date"),
                  ev.dated(load(spark, data_dir, "field_visits"), "dealer_id", "visit_date"), load(spark, data_dir, "credit_snapshots"))
    sheet = write_table(chosen.join(why, "dealer_id").select(*COLUMNS), spark, "call_sheet")
    sheet.withColumn("reasons", F.array_join("reasons", ", ")).orderBy("territory", "rank").write.option("header", True).csv(new_table_path(spark, "call_sheet_csv"))
    return sheet
