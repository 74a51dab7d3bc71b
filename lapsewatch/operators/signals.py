"""What changed at each dealer: the latest period against the one before, signal by signal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import duck_date
from lapsewatch.functions.text import clean_label, duck_blank
from lapsewatch.operators import events as ev
from lapsewatch.operators.invoices import DUCK_PURCHASES, invoice_events
from lapsewatch.session import write_table
from lapsewatch.sources.tables import load

SIGNALS = ("order_gap", "categories", "discount_rate", "credit_use", "claims", "tickets", "visits")
COUNTED = ("claims", "tickets", "visits")


def in_periods(rows: DataFrame, latest: DataFrame, days: int) -> DataFrame:
    """Rows of the two periods, with ``now`` true for the ``days`` ending on ``latest.t_max``, false for those before."""
    age = F.datediff("t_max", "d")
    return ev.with_bounds(rows, latest).where((age >= 0) & (age < 2 * days)).withColumn("now", age < days).drop("t_max")


def _counts(rows: DataFrame, name: str, key: str) -> DataFrame:
    """Distinct ids in each period, counted after one row is left of each, so a busy dealer needs no large set."""
    return rows.select("dealer_id", "now", key).distinct().groupBy("dealer_id", "now").agg(F.count(key).cast("double").alias("value")).withColumn("signal", F.lit(name))


def signal_changes(lines: DataFrame, credit: DataFrame, counted: dict[str, tuple[DataFrame, str]], days: int = 90) -> DataFrame:
    """``dealer_id, signal, previous, current, change`` for dealers that bought in either period.

    ``lines`` holds the dated invoice lines (invoice_id, line_no, dealer_id, d, category, discount_amount,
    gross_amount), ``credit`` the month-end snapshots (dealer_id, d, outstanding_amount, credit_limit) and ``counted``
    the rows (dealer_id, d) of each counted signal with their id column.  Copies of a line share its date, so only the
    lines of the two periods are looked through for copies; their sums per day and category are written once.
    """
    latest = lines.agg(F.max("d").alias("t_max"))
    positive = F.col("gross_amount") > 0
    recent = in_periods(lines, latest, days).dropDuplicates(["invoice_id", "line_no"])
    bought = write_table(recent.groupBy("dealer_id", "now", "d", "category").agg(
        F.sum(F.when(positive, F.col("discount_amount"))).alias("discount"), F.sum(F.when(positive, F.col("gross_amount"))).alias("gross")), lines.sparkSession, "signal_purchases")
    daily = bought.groupBy("dealer_id", "now", "d").agg(F.sum("discount").alias("discount"), F.sum("gross").alias("gross"))
    gap = F.when(F.count("d") > 1, F.datediff(F.max("d"), F.min("d")) / (F.count("d") - 1))
    orders = daily.groupBy("dealer_id", "now").agg(gap.alias("order_gap"), F.try_divide(F.sum("discount"), F.sum("gross")).alias("discount_rate"))
    orders = orders.select("dealer_id", "now", F.explode(F.create_map(F.lit("order_gap"), "order_gap", F.lit("discount_rate"), "discount_rate")).alias("signal", "value"))
    kinds = bought.select("dealer_id", "now", F.lower(clean_label("category")).alias("category")).where("category is not null")
    kinds = kinds.groupBy("dealer_id", "category").agg(F.bool_or(~F.col("now")).alias("before"), F.bool_or("now").alias("after")).where("before")
    again = kinds.groupBy("dealer_id").agg(F.count(F.lit(1)).alias("before"), F.count_if("after").alias("after"))
    again = again.select("dealer_id", F.explode(F.create_map(F.lit(False), "before", F.lit(True), "after")).alias("now", "value")).withColumn("signal", F.lit("categories"))
    use = F.when(F.col("last.credit_limit") != 0, F.col("last.outstanding_amount") / F.col("last.credit_limit"))
    snapshots = in_periods(credit, latest, days).groupBy("dealer_id", "now").agg(F.max_by(F.struct("outstanding_amount", "credit_limit"), "d").alias("last"))
    parts = [again, snapshots.select("dealer_id", "now", use.alias("value")).withColumn("signal", F.lit("credit_use")),
             *[_counts(in_periods(rows, latest, days), name, key) for name, (rows, key) in counted.items()]]
    values = orders
    for part in parts:
        values = values.unionByName(part.withColumn("value", F.col("value").cast("double")))
    side = lambda now: F.max(F.when(F.col("now") == now, F.col("value")))
    found = values.groupBy("dealer_id", "signal").agg(side(False).alias("previous"), side(True).alias("current"))
    every = daily.select("dealer_id").distinct().select("dealer_id", F.explode(F.array(*map(F.lit, SIGNALS))).alias("signal"))
    zero: Column = F.when(F.col("signal").isin("categories", *counted), 0.0)
    both = every.join(found, ["dealer_id", "signal"], "left").withColumns({c: F.coalesce(c, zero) for c in ("previous", "current")})
    return both.select("dealer_id", "signal", "previous", "current", (F.col("current") - F.col("previous")).alias("change"))


def dealer_signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order gap, categories bought again, discount, credit use, claims, tickets and visits of the latest 90 days
    against the 90 days before."""
    credit = load(spark, data_dir, "credit_snapshots").where("dealer_id is not null").withColumn("d", F.col("as_of_date"))
    lines = invoice_events(spark, data_dir).select("invoice_id", "line_no", "dealer_id", "d", "category", "discount_amount", "gross_amount")
    return signal_changes(lines, credit, {
        "claims": (ev.dated(load(spark, data_dir, "claims"), "dealer_id", "claim_date"), "claim_id"),
        "tickets": (ev.dated(load(spark, data_dir, "service_tickets"), "mapped_dealer_id", "ticket_date"), "ticket_id"),
        "visits": (ev.dated(load(spark, data_dir, "field_visits"), "dealer_id", "visit_date"), "visit_id"),
    })


def _duck_count(name: str, table: str, key: str, dealer: str, date: str) -> str:
    return f"""SELECT {dealer} dealer_id, '{name}' signal, count(DISTINCT {key}) FILTER (WHERE t - d BETWEEN 90 AND 179)::DOUBLE previous,
  count(DISTINCT {key}) FILTER (WHERE t - d BETWEEN 0 AND 89)::DOUBLE "current" FROM (SELECT *, {duck_date(date)} d FROM {table}), tt GROUP BY 1"""


# Reference SQL (DuckDB): signals of two periods.
DEALER_SIGNAL_CHANGES_SQL = f"""WITH {DUCK_PURCHASES},
tt AS (SELECT max(d) t FROM p),
x AS (SELECT p.*, t - d < 90 AS cur, CASE WHEN NOT {duck_blank('category')} THEN lower(trim(category)) END cat FROM p, tt WHERE t - d < 180),
g AS (SELECT dealer_id, cur, CASE WHEN count(DISTINCT d) > 1 THEN (max(d) - min(d)) / (count(DISTINCT d) - 1) END order_gap,
        sum(discount_amount) FILTER (WHERE gross_amount > 0) / sum(gross_amount) FILTER (WHERE gross_amount > 0) discount_rate FROM x GROUP BY ALL),
c AS (SELECT dealer_id, cat, bool_or(NOT cur) a, bool_or(cur) b FROM x WHERE cat IS NOT NULL GROUP BY ALL),
cr AS (SELECT dealer_id, t - as_of_date < 90 cur, arg_max(CASE WHEN credit_limit <> 0 THEN {{'v': outstanding_amount / credit_limit}} ELSE {{'v': NULL}} END, as_of_date).v v
       FROM credit_snapshots, tt WHERE t - as_of_date BETWEEN 0 AND 179 GROUP BY ALL),
s AS (SELECT dealer_id, 'order_gap' signal, max(order_gap) FILTER (WHERE NOT cur) previous, max(order_gap) FILTER (WHERE cur) "current" FROM g GROUP BY 1
  UNION ALL SELECT dealer_id, 'discount_rate', max(discount_rate) FILTER (WHERE NOT cur), max(discount_rate) FILTER (WHERE cur) FROM g GROUP BY 1
  UNION ALL SELECT dealer_id, 'categories', count(*) FILTER (WHERE a), count(*) FILTER (WHERE a AND b) FROM c GROUP BY 1
  UNION ALL SELECT dealer_id, 'credit_use', max(v) FILTER (WHERE NOT cur), max(v) FILTER (WHERE cur) FROM cr GROUP BY 1
  UNION ALL {_duck_count('claims', 'claims', 'claim_id', 'dealer_id', 'claim_date')}
  UNION ALL {_duck_count('tickets', 'service_tickets', 'ticket_id', 'mapped_dealer_id', 'ticket_date')}
  UNION ALL {_duck_count('visits', 'field_visits', 'visit_id', 'dealer_id', 'visit_date')}),
k AS (SELECT DISTINCT dealer_id, unnest(['order_gap', 'categories', 'discount_rate', 'credit_use', 'claims', 'tickets', 'visits']) signal FROM x),
r AS (SELECT k.dealer_id, k.signal, CASE WHEN k.signal IN ('categories', 'claims', 'tickets', 'visits') THEN coalesce(previous, 0) ELSE previous END previous,
        CASE WHEN k.signal IN ('categories', 'claims', 'tickets', 'visits') THEN coalesce("current", 0) ELSE "current" END "current"
      FROM k LEFT JOIN s ON k.dealer_id = s.dealer_id AND k.signal = s.signal)
SELECT *, "current" - previous change FROM r"""
