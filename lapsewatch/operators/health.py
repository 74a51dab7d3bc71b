"""Account-health signals: how much a dealer claims back, and when its buying rhythm first breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.operators import events as ev
from lapsewatch.operators.invoices import DUCK_EVENTS, invoice_events
from lapsewatch.sources.tables import load


def latest_claims(claims: DataFrame) -> DataFrame:
    """One row per claim_id: its latest submission (resubmissions repeat the claim with a new status)."""
    cols = [c for c in claims.columns if c != "claim_id"]
    return (claims.groupBy("claim_id").agg(F.max_by(F.struct(*cols), "submitted_at").alias("r"))
                  .select("claim_id", "r.*"))


def claims_value_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer: claimed and approved value of its (latest) claims, the approval rate, and claimed value
    as a share of its net purchase value -- a cost-to-serve signal next to the churn features."""
    claims = latest_claims(load(spark, data_dir, "claims")).where(F.col("dealer_id").isNotNull())
    per = claims.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("claims"), F.coalesce(F.sum("claim_amount"), F.lit(0.0)).alias("claimed_value"),
        F.coalesce(F.sum("approved_amount"), F.lit(0.0)).alias("approved_value"))
    revenue = load(spark, data_dir, "invoice_lines").dropDuplicates(["invoice_id", "line_no"]).where(F.col("dealer_id").isNotNull()).groupBy("dealer_id").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0.0)).alias("net_revenue"))
    x = per.join(revenue, "dealer_id", "left")
    return x.select("dealer_id", "claims", "claimed_value", "approved_value",
                    F.when(F.col("claimed_value") != 0, F.col("approved_value") / F.col("claimed_value")).alias("approval_rate"),
                    "net_revenue",
                    F.when(F.col("net_revenue") > 0, F.col("claimed_value") / F.col("net_revenue")).alias("claim_value_rate"))


def cadence_breaks(events: DataFrame, trailing: int = 6, drop_share: float = 0.5) -> DataFrame:
    """Per dealer: the first month (after ``trailing`` months of history) whose purchase lines fall below
    ``drop_share`` of the trailing monthly mean; NULL when the rhythm never breaks.

    Months without purchases count as 0 up to the latest complete month of the data; a month that
    the data end in the middle of is left out.  The
    month grid is per dealer and bounded by the calendar, so the window is small.
    """
    monthly = events.groupBy("dealer_id", F.trunc("d", "month").alias("month")).agg(F.count(F.lit(1)).alias("lines"))
    last = events.agg(F.trunc(F.date_sub(F.trunc(F.date_add(F.max("d"), 1), "month"), 1), "month").alias("_last"))
    monthly = monthly.join(F.broadcast(last), F.col("month") <= F.col("_last")).drop("_last")
    spans = monthly.groupBy("dealer_id").agg(F.min("month").alias("_first")).crossJoin(F.broadcast(last))
    grid = spans.select("dealer_id", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = grid.join(monthly, ["dealer_id", "month"], "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    w = Window.partitionBy("dealer_id").orderBy("month")
    prior = w.rowsBetween(-trailing, -1)
    full = (full.withColumn("_idx", F.row_number().over(w))
                .withColumn("trailing_mean", F.avg("lines").over(prior)))
    brk = full.where((F.col("_idx") > trailing) & (F.col("trailing_mean") > 0) & (F.col("lines") < drop_share * F.col("trailing_mean")))
    first = brk.groupBy("dealer_id").agg(F.min_by(F.struct("month", "lines", "trailing_mean"), "month").alias("b"))
    months = full.groupBy("dealer_id").agg(F.count(F.lit(1)).alias("months_observed"))
    return months.join(first, "dealer_id", "left").select(
        "dealer_id", "months_observed", F.col("b.month").alias("break_month"), F.col("b.lines").alias("break_month_lines"),
        F.col("b.trailing_mean").alias("trailing_mean"))


def dealer_purchase_cadence_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """First month each dealer's invoice lines drop below half of its trailing six-month mean."""
    return cadence_breaks(invoice_events(spark, data_dir))


def rep_coverage_gaps(purchases: DataFrame, visits: DataFrame, reps: DataFrame, days: int = 90) -> DataFrame:
    """Per sales rep (and 'ALL'): dealers buying in the last ``days`` of the invoice data, and how many of
    them had no field visit in the last ``days`` of the visit data (coverage holes)."""
    t_inv = purchases.agg(F.max("d").alias("_ti"))
    t_vis = visits.agg(F.max("d").alias("_tv"))
    active = (purchases.groupBy("dealer_id").agg(F.max("d").alias("_last_buy")).crossJoin(F.broadcast(t_inv))
                       .where(F.col("_last_buy") >= F.date_sub("_ti", days)).select("dealer_id"))
    seen = (visits.groupBy("dealer_id").agg(F.max("d").alias("_last_visit")).crossJoin(F.broadcast(t_vis))
                  .where(F.col("_last_visit") >= F.date_sub("_tv", days)).select("dealer_id", F.lit(1).alias("_seen")))
    x = active.join(seen, "dealer_id", "left").join(reps, "dealer_id", "left").withColumn(
        "sales_rep_id", F.coalesce("sales_rep_id", F.lit("UNKNOWN")))
    scoped = x.select("sales_rep_id", "_seen").unionByName(x.select(F.lit("ALL").alias("sales_rep_id"), "_seen"))
    agg = scoped.groupBy("sales_rep_id").agg(F.count(F.lit(1)).alias("active_dealers"),
                                             F.count_if(F.col("_seen").isNull()).alias("uncovered_dealers"))
    return agg.withColumn("uncovered_share", F.col("uncovered_dealers") / F.col("active_dealers"))


def territory_rep_coverage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales rep of the dealer's current master record: recently buying dealers without a recent visit."""
    visits = ev.dated(load(spark, data_dir, "field_visits"), "dealer_id", "visit_date")
    dealers = load(spark, data_dir, "dealers").where(F.col("dealer_id").isNotNull())
    reps = dealers.groupBy("dealer_id").agg(F.max_by("sales_rep_id", "updated_at").alias("sales_rep_id"))
    return rep_coverage_gaps(invoice_events(spark, data_dir), visits, reps)


def credit_block_churn_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer ever blocked in the month-end credit snapshots: first block date, last invoice date, the
    days from block to last purchase (negative when buying stopped before the block) and its 90-day
    last-event churn label -- whether credit blocks precede churn."""
    snaps = load(spark, data_dir, "credit_snapshots").where(F.col("dealer_id").isNotNull())
    blocks = snaps.where(F.upper(F.trim("block_flag")) == "Y").groupBy("dealer_id").agg(F.min("as_of_date").alias("first_block_date"))
    events = invoice_events(spark, data_dir)
    t = events.agg(F.max("d").alias("_t"))
    last = ev.with_bounds(events.groupBy("dealer_id").agg(F.max("d").alias("last_invoice_date")), t).select(
        "dealer_id", "last_invoice_date", (F.col("last_invoice_date") < F.date_sub("_t", 90)).cast("int").alias("churn_label"))
    x = blocks.join(last, "dealer_id", "left")
    return x.select("dealer_id", "first_block_date", "last_invoice_date",
                    F.datediff("last_invoice_date", "first_block_date").alias("days_block_to_last_invoice"), "churn_label")


# Reference SQL (DuckDB): claim value against purchase value.
CLAIMS_VALUE_RATE_SQL = """
WITH c AS (SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC) = 1),
p AS (SELECT dealer_id, count(*)::BIGINT claims, coalesce(sum(claim_amount), 0) claimed_value,
             coalesce(sum(approved_amount), 0) approved_value FROM c WHERE dealer_id IS NOT NULL GROUP BY 1),
r AS (SELECT dealer_id, coalesce(sum(net_amount), 0) net_revenue
      FROM (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines) WHERE dealer_id IS NOT NULL GROUP BY 1)
SELECT p.*, CASE WHEN claimed_value <> 0 THEN approved_value / claimed_value END approval_rate, r.net_revenue,
  CASE WHEN r.net_revenue > 0 THEN claimed_value / r.net_revenue END claim_value_rate
FROM p LEFT JOIN r USING (dealer_id)
"""

def _coverage_sql() -> str:
    from lapsewatch.functions.dates import duck_date
    return f"""
WITH {DUCK_EVENTS},
v AS (SELECT dealer_id, {duck_date('visit_date')} d FROM field_visits WHERE dealer_id IS NOT NULL),
vv AS (SELECT * FROM v WHERE d IS NOT NULL),
a AS (SELECT dealer_id FROM e GROUP BY 1 HAVING max(d) >= (SELECT max(d) FROM e) - 90),
s AS (SELECT dealer_id FROM vv GROUP BY 1 HAVING max(d) >= (SELECT max(d) FROM vv) - 90),
r AS (SELECT dealer_id, sales_rep_id FROM dealers WHERE dealer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY updated_at DESC) = 1),
x AS (SELECT coalesce(r.sales_rep_id, 'UNKNOWN') rep, s.dealer_id IS NOT NULL seen FROM a LEFT JOIN s USING (dealer_id) LEFT JOIN r USING (dealer_id)),
y AS (SELECT rep, seen FROM x UNION ALL SELECT 'ALL', seen FROM x)
SELECT rep sales_rep_id, count(*)::BIGINT active_dealers, count(*) FILTER (WHERE NOT seen)::BIGINT uncovered_dealers,
  count(*) FILTER (WHERE NOT seen) / count(*) uncovered_share FROM y GROUP BY rep
"""


# Reference SQL (DuckDB): credit blocks against the last purchase.
CREDIT_BLOCK_CHURN_LAG_SQL = f"""
WITH {DUCK_EVENTS},
b AS (SELECT dealer_id, min(as_of_date) first_block_date FROM credit_snapshots
      WHERE dealer_id IS NOT NULL AND upper(trim(block_flag)) = 'Y' GROUP BY 1),
l AS (SELECT dealer_id, max(d) last_invoice_date, CAST(max(d) < (SELECT max(d) FROM e) - 90 AS INTEGER) churn_label FROM e GROUP BY 1)
SELECT b.dealer_id, first_block_date, last_invoice_date, (last_invoice_date - first_block_date)::INTEGER days_block_to_last_invoice,
  churn_label FROM b LEFT JOIN l USING (dealer_id)
"""

# Reference SQL (DuckDB): coverage holes per sales rep.
TERRITORY_REP_COVERAGE_GAP_SQL = _coverage_sql()

# Reference SQL (DuckDB): first cadence break per dealer.
DEALER_PURCHASE_CADENCE_BREAKS_SQL = f"""
WITH {DUCK_EVENTS},
z AS (SELECT date_trunc('month', date_trunc('month', max(d) + 1) - INTERVAL 1 DAY) last_month FROM e),
m AS (SELECT dealer_id, date_trunc('month', d) AS month, count(*) lines FROM e, z WHERE date_trunc('month', d) <= last_month GROUP BY ALL),
g AS (SELECT s.dealer_id, unnest(generate_series(s.f, (SELECT last_month FROM z), INTERVAL 1 MONTH))::DATE AS month
      FROM (SELECT dealer_id, min(month) f FROM m GROUP BY 1) s),
f AS (SELECT g.dealer_id, g.month, coalesce(m.lines, 0) lines FROM g LEFT JOIN m ON g.dealer_id = m.dealer_id AND g.month = m.month),
w AS (SELECT *, row_number() OVER (PARTITION BY dealer_id ORDER BY month) idx,
             avg(lines) OVER (PARTITION BY dealer_id ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) tm FROM f),
b AS (SELECT dealer_id, arg_min(month, month) bm, arg_min(lines, month) bl, arg_min(tm, month) btm FROM w
      WHERE idx > 6 AND tm > 0 AND lines < 0.5 * tm GROUP BY 1),
n AS (SELECT dealer_id, count(*)::BIGINT months_observed FROM f GROUP BY 1)
SELECT n.dealer_id, months_observed, bm break_month, bl::BIGINT break_month_lines, btm trailing_mean FROM n LEFT JOIN b USING (dealer_id)
"""
