"""Per-dealer feature catalogs of the secondary sources.

Each catalog is one ``groupBy(dealer).agg`` over its source plus, where a
trend is needed, a least-squares slope over row positions.  Positions come
from :func:`exact_rank`, so a dealer with very many rows is ranked across many
tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import duck_date, parse_date
from lapsewatch.functions.text import (ACTIVE_STATUS_WORDS, ACTIVE_WARRANTY_WORDS, duck_number, in_words,
                                       parse_number)
from lapsewatch.operators import events as ev
from lapsewatch.operators.ranking import exact_rank
from lapsewatch.sources.tables import load


def position_trend(rows: DataFrame, key: str, value: str, order: list[Column], out: str) -> DataFrame:
    """Per key: slope of non-null ``value`` over positions 0..n-1 in ``order``, divided by |mean|
    when the mean is not 0; 0 under 3 values."""
    r = rows.where(F.col(value).isNotNull()).select(key, value, *[c for c in rows.columns if c not in (key, value)])
    ranked = exact_rank(r, order, [key], "_pos")
    agg = ranked.groupBy(key).agg(F.count(value).alias("_n"),
                                  F.regr_slope(F.col(value).cast("double"), (F.col("_pos") - 1).cast("double")).alias("_s"),
                                  F.avg(value).alias("_m"))
    trend = (F.when(F.col("_n") < 3, F.lit(0.0))
              .when(F.col("_m") != 0, F.col("_s") / F.abs(F.col("_m")))
              .otherwise(F.col("_s")))
    return agg.select(key, trend.alias(out))


def _months(d: str = "d") -> Column:
    return F.greatest(F.datediff(F.max(d), F.min(d)) / 30.0, F.lit(1.0))


def _file_bounds(df: DataFrame, date_col: str = "d") -> DataFrame:
    return df.agg(F.max(date_col).alias("f_max"), _months(date_col).alias("f_months"))


def _order_dated(*ties: str) -> list[Column]:
    return [F.col("d").asc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties]]


# ---------------------------------------------------------------- service tickets
def compute_service(tickets: DataFrame) -> DataFrame:
    t = tickets.withColumn("d", parse_date("ticket_date")).withColumn("rd", parse_date("resolved_date"))
    fb = _file_bounds(t)
    rows = t.where(F.col("mapped_dealer_id").isNotNull()).withColumnRenamed("mapped_dealer_id", "dealer_id")
    res = F.datediff("rd", "d")
    agg = ev.with_bounds(rows, fb).groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.first("f_months").alias("_months"), F.first("f_max").alias("_fmax"),
        F.avg(res).alias("resolution_mean"), F.max(res).cast("int").alias("resolution_max"),
        F.coalesce(F.stddev_samp(res), F.lit(0.0)).alias("resolution_std"),
        F.avg("tat_hours").alias("tat_mean"), F.max("tat_hours").alias("tat_max"),
        F.avg("csat_score").alias("csat_mean"), F.min("csat_score").alias("csat_min"),
        F.coalesce(F.stddev_samp("csat_score"), F.lit(0.0)).alias("csat_std"),
        F.count_distinct("complaint_category").alias("complaint_diversity"),
        F.sum(in_words("warranty_status", ACTIVE_WARRANTY_WORDS)).cast("long").alias("warranty_active_count"),
        F.max("d").alias("_last"),
    )
    trend = position_trend(rows.select("dealer_id", "csat_score", "d", "ticket_id"), "dealer_id", "csat_score",
                           _order_dated("ticket_id"), "csat_trend")
    x = agg.join(trend, "dealer_id", "left")
    return x.select(
        "dealer_id", "ticket_count", (F.col("ticket_count") / F.col("_months")).alias("tickets_per_month"),
        "resolution_mean", "resolution_max", "resolution_std", "tat_mean", "tat_max", "csat_mean", "csat_min", "csat_std",
        F.coalesce("csat_trend", F.lit(0.0)).alias("csat_trend"), "complaint_diversity", "warranty_active_count",
        F.datediff("_fmax", "_last").cast("int").alias("days_since_last_ticket"))


def service_ticket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dealer ticket volume, resolution time, turnaround, satisfaction level and trend, variety, warranty, recency."""
    return compute_service(load(spark, data_dir, "service_tickets"))


# ---------------------------------------------------------------- loyalty ledger
def compute_loyalty(ledger: DataFrame) -> DataFrame:
    led = ledger.withColumn("d", parse_date("activity_date")).withColumn("enr", parse_date("enrolled_on"))
    fb = led.agg(F.max("enr").alias("enr_max"))
    rows = led.where(F.col("mapped_dealer_id").isNotNull()).withColumnRenamed("mapped_dealer_id", "dealer_id")
    tier_key = F.when(F.col("d").isNotNull() & F.col("member_tier").isNotNull(), F.struct("d", "ledger_id"))
    agg = ev.with_bounds(rows, fb).groupBy("dealer_id").agg(
        F.coalesce(F.sum("points_earned"), F.lit(0)).cast("long").alias("points_earned_total"),
        F.avg("points_earned").alias("points_earned_mean"),
        F.coalesce(F.stddev_samp("points_earned"), F.lit(0.0)).alias("points_earned_std"),
        F.max("points_earned").alias("points_earned_max"),
        F.coalesce(F.sum("points_redeemed"), F.lit(0)).cast("long").alias("points_redeemed_total"),
        F.avg("points_redeemed").alias("points_redeemed_mean"),
        F.count_distinct("member_tier").alias("tier_diversity"),
        F.max_by(F.when(tier_key.isNotNull(), F.col("member_tier")), tier_key).alias("tier_latest"),
        F.datediff(F.first("enr_max"), F.min("enr")).cast("int").alias("enrollment_tenure_days"),
        F.count_distinct("activity_type").alias("txn_type_diversity"),
        F.count("activity_type").alias("txn_type_count"),
        F.count(F.lit(1)).alias("loyalty_txn_count"),
    )
    trend = position_trend(rows.select("dealer_id", "points_earned", "d", "ledger_id"), "dealer_id", "points_earned",
                           _order_dated("ledger_id"), "points_earned_trend")
    x = agg.join(trend, "dealer_id", "left")
    return x.select(
        "dealer_id", "points_earned_total", "points_earned_mean", "points_earned_std", "points_earned_max",
        F.coalesce("points_earned_trend", F.lit(0.0)).alias("points_earned_trend"),
        "points_redeemed_total", "points_redeemed_mean",
        F.when(F.col("points_earned_total") != 0, F.col("points_redeemed_total") / F.col("points_earned_total")).alias("redemption_ratio"),
        "tier_diversity", "tier_latest", "enrollment_tenure_days", "txn_type_diversity", "txn_type_count", "loyalty_txn_count")


def loyalty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dealer contractor loyalty: points earned/redeemed, redemption ratio, tiers, tenure, activity counts."""
    return compute_loyalty(load(spark, data_dir, "loyalty_ledger"))


# ---------------------------------------------------------------- claims
def mode_value(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Most frequent non-null value per key, ties to the smallest (two-level, skew-safe)."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(F.min_by(F.col(value), F.struct((-F.col("_n")).alias("a"), F.col(value).alias("b"))).alias(out))


def compute_claims(claims: DataFrame) -> DataFrame:
    c = claims.withColumn("d", parse_date("claim_date"))
    fb = _file_bounds(c)
    rows = c.where(F.col("dealer_id").isNotNull())
    agg = ev.with_bounds(rows, fb).groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("return_count"),
        F.first("f_months").alias("_months"), F.first("f_max").alias("_fmax"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("return_qty_total"),
        F.avg("quantity").alias("return_qty_mean"), F.max("quantity").alias("return_qty_max"),
        F.count_distinct("reason_text").alias("return_reason_diversity"),
        F.max("d").alias("_last"),
    )
    mode = mode_value(rows, "dealer_id", "reason_text", "return_reason_mode")
    gaps = ev.gap_stats(ev.daily(rows.where(F.col("d").isNotNull()))).select("dealer_id", "gap_mean")
    trend = position_trend(rows.select("dealer_id", "quantity", "d", "claim_id", "submitted_at"), "dealer_id", "quantity",
                           _order_dated("claim_id", "submitted_at"), "return_qty_trend")
    x = agg.join(mode, "dealer_id", "left").join(gaps, "dealer_id", "left").join(trend, "dealer_id", "left")
    return x.select(
        "dealer_id", "return_count", (F.col("return_count") / F.col("_months")).alias("returns_per_month"),
        "return_qty_total", "return_qty_mean", "return_qty_max", "return_reason_diversity",
        F.coalesce("return_reason_mode", F.lit("unknown")).alias("return_reason_mode"),
        F.datediff("_fmax", "_last").cast("int").alias("days_since_last_return"),
        F.coalesce("gap_mean", F.lit(0.0)).alias("return_gap_mean"),
        F.coalesce("return_qty_trend", F.lit(0.0)).alias("return_qty_trend"))


def claims_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dealer returns and claims: counts, quantities, reasons, monthly rate, recency, gaps, quantity trend."""
    return compute_claims(load(spark, data_dir, "claims"))


# ---------------------------------------------------------------- field visits
def compute_visits(visits: DataFrame) -> DataFrame:
    v = (visits.withColumn("d", parse_date("visit_date"))
               .withColumn("minutes", parse_number("minutes_spent"))
               .withColumn("booked", F.coalesce(parse_number("order_booked"), F.lit(0.0))))
    fb = _file_bounds(v)
    rows = v.where(F.col("dealer_id").isNotNull())

    def recent(n):
        return F.count_if(F.col("d") > F.date_sub(F.col("f_max"), n))

    agg = ev.with_bounds(rows, fb).groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.first("f_months").alias("_months"), F.first("f_max").alias("_fmax"), F.max("d").alias("_last"),
        *[recent(n).alias(f"visit_frequency_{n}d") for n in (30, 60, 90)],
        F.avg("minutes").alias("duration_mean"), F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("duration_total"),
        F.sum("booked").alias("order_booked_total"), F.avg("booked").alias("order_booked_mean"),
        F.count_distinct("visit_outcome").alias("objective_diversity"),
        F.count_distinct("activity_type").alias("entity_type_diversity"),
    )
    gaps = ev.gap_stats(ev.daily(rows.where(F.col("d").isNotNull()))).select("dealer_id", "gap_mean", "gap_std")
    trend = position_trend(rows.select("dealer_id", "minutes", "d", "visit_id"), "dealer_id", "minutes",
                           _order_dated("visit_id"), "duration_trend")
    x = agg.join(gaps, "dealer_id", "left").join(trend, "dealer_id", "left")
    return x.select(
        "dealer_id", "visit_count", (F.col("visit_count") / F.col("_months")).alias("visits_per_month"),
        F.datediff("_fmax", "_last").cast("int").alias("days_since_last_visit"),
        F.coalesce("gap_mean", F.lit(0.0)).alias("visit_gap_mean"), F.coalesce("gap_std", F.lit(0.0)).alias("visit_gap_std"),
        "visit_frequency_30d", "visit_frequency_60d", "visit_frequency_90d",
        "duration_mean", "duration_total", F.coalesce("duration_trend", F.lit(0.0)).alias("duration_trend"),
        "order_booked_total", "order_booked_mean",
        (F.col("order_booked_total") / F.col("visit_count")).alias("visit_to_order_ratio"),
        "objective_diversity", "entity_type_diversity")


def field_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dealer field-force activity: visits, rate, recency, gaps, recent visits, duration, booked orders, variety."""
    return compute_visits(load(spark, data_dir, "field_visits"))


# ---------------------------------------------------------------- dealer master
def first_records(dealers: DataFrame) -> DataFrame:
    """The earliest record (smallest updated_at) of each dealer_id, with the record count."""
    cols = [c for c in dealers.columns if c != "dealer_id"]
    return (dealers.where(F.col("dealer_id").isNotNull()).groupBy("dealer_id")
                   .agg(F.min_by(F.struct(*cols), "updated_at").alias("r"), F.count(F.lit(1)).alias("n_records"))
                   .select("dealer_id", "r.*", "n_records"))


def compute_master(dealers: DataFrame) -> DataFrame:
    chosen = first_records(dealers).withColumn("onb", parse_date("onboarded_date"))
    latest = chosen.agg(F.max("onb").alias("onb_max"))
    sizes = dealers.where(F.col("territory").isNotNull()).groupBy("territory").agg(F.count(F.lit(1)).alias("territory_size"))
    x = ev.with_bounds(chosen, latest).join(sizes, "territory", "left")
    return x.select("dealer_id", F.datediff("onb_max", "onb").cast("int").alias("tenure_days"),
                    in_words("current_status", ACTIVE_STATUS_WORDS).alias("status_active"),
                    parse_number("credit_limit").alias("credit_limit"),
                    F.col("territory_size").cast("long").alias("territory_size"))


def dealer_master_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dealer tenure, active status, credit limit and territory size from the master."""
    return compute_master(load(spark, data_dir, "dealers"))


# ---------------------------------------------------------------- credit snapshots
def compute_credit(snaps: DataFrame) -> DataFrame:
    s = snaps.where(F.col("dealer_id").isNotNull()).withColumn(
        "util", F.when(F.col("credit_limit") != 0, F.col("outstanding_amount") / F.col("credit_limit")))
    latest = s.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.max_by(F.struct("as_of_date", "util", "outstanding_amount", "days_31_60", "days_61_90", "days_90_plus"), "as_of_date").alias("l"),
        F.count_if(F.upper(F.trim("block_flag")) == "Y").alias("months_blocked"))
    prior = s.join(latest.select("dealer_id", F.col("l.as_of_date").alias("_latest")), "dealer_id") \
        .where((F.col("as_of_date") < F.col("_latest")) & (F.col("as_of_date") >= F.date_sub("_latest", 180))) \
        .groupBy("dealer_id").agg(F.avg("util").alias("_prior"))
    overdue = F.col("l.days_31_60") + F.col("l.days_61_90") + F.col("l.days_90_plus")
    x = latest.join(prior, "dealer_id", "left")
    return x.select("dealer_id", "snapshots", F.col("l.util").alias("latest_utilisation"),
                    F.when(F.col("l.outstanding_amount") != 0, overdue / F.col("l.outstanding_amount")).alias("latest_overdue_share"),
                    "months_blocked", (F.col("l.util") - F.col("_prior")).alias("utilisation_change"))


def credit_utilisation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dealer latest utilisation, overdue share, months blocked and utilisation change."""
    return compute_credit(load(spark, data_dir, "credit_snapshots"))


# ---------------------------------------------------------------- influencers
def compute_influencers(ledger: DataFrame) -> DataFrame:
    led = ledger.withColumn("d", parse_date("activity_date"))
    t = led.agg(F.max("d").alias("t_max"))
    rows = ev.with_bounds(led.where(F.col("mapped_dealer_id").isNotNull()), t)
    members = rows.groupBy("mapped_dealer_id", "member_id").agg(
        F.sum(F.coalesce("points_earned", F.lit(0))).alias("_pts"),
        F.max((F.col("d") >= F.date_sub("t_max", 90)).cast("int")).alias("_active"))
    agg = members.groupBy(F.col("mapped_dealer_id").alias("dealer_id")).agg(
        F.count(F.lit(1)).alias("influencers"),
        F.count_if(F.col("_active") == 1).alias("active_influencers_90d"),
        F.max("_pts").alias("_top"), F.sum("_pts").alias("_tot"))
    return agg.select("dealer_id", "influencers", "active_influencers_90d",
                      F.when(F.col("_tot") != 0, F.col("_top") / F.col("_tot")).alias("top_influencer_share"),
                      (F.col("_tot") / F.col("influencers")).alias("points_per_influencer"))


def influencers_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer: contractors buying through it, how many are active, how concentrated their points are."""
    return compute_influencers(load(spark, data_dir, "loyalty_ledger"))


def _duck_trend(table: str, key: str, value: str, order: str, where: str = "") -> str:
    return f"""(SELECT {key} AS dealer_id, CASE WHEN count(*) < 3 THEN 0.0 WHEN avg(v) <> 0 THEN regr_slope(v, p) / abs(avg(v))
              ELSE regr_slope(v, p) END AS tr
       FROM (SELECT {key}, {value}::DOUBLE AS v, (row_number() OVER (PARTITION BY {key} ORDER BY {order}) - 1)::DOUBLE AS p
             FROM {table} WHERE {key} IS NOT NULL AND {value} IS NOT NULL {where}) GROUP BY {key})"""


# Reference SQL (DuckDB): service ticket features.
SERVICE_TICKET_FEATURES_SQL = f"""
WITH t AS (SELECT *, {duck_date('ticket_date')} AS d, {duck_date('resolved_date')} AS rd FROM service_tickets),
f AS (SELECT max(d) f_max, greatest((max(d) - min(d)) / 30.0, 1.0) f_months FROM t),
tr AS {_duck_trend('t', 'mapped_dealer_id', 'csat_score', 'd NULLS LAST, ticket_id')},
a AS (SELECT mapped_dealer_id AS dealer_id, count(*)::BIGINT ticket_count, count(*) / any_value(f.f_months) tickets_per_month,
        avg(rd - d) resolution_mean, max(rd - d)::INTEGER resolution_max, coalesce(stddev_samp(rd - d), 0.0) resolution_std,
        avg(tat_hours) tat_mean, max(tat_hours) tat_max, avg(csat_score) csat_mean, min(csat_score) csat_min,
        coalesce(stddev_samp(csat_score), 0.0) csat_std, count(DISTINCT complaint_category)::BIGINT complaint_diversity,
        count(*) FILTER (WHERE lower(trim(warranty_status)) IN ('active', 'valid', 'yes', '1'))::BIGINT warranty_active_count,
        (any_value(f.f_max) - max(d))::INTEGER days_since_last_ticket
      FROM t, f WHERE mapped_dealer_id IS NOT NULL GROUP BY mapped_dealer_id)
SELECT a.*, coalesce(tr.tr, 0.0) AS csat_trend FROM a LEFT JOIN tr USING (dealer_id)
"""

# Reference SQL (DuckDB): loyalty features.
LOYALTY_FEATURES_SQL = f"""
WITH l AS (SELECT *, {duck_date('activity_date')} AS d, {duck_date('enrolled_on')} AS enr FROM loyalty_ledger),
f AS (SELECT max(enr) enr_max FROM l),
tr AS {_duck_trend('l', 'mapped_dealer_id', 'points_earned', 'd NULLS LAST, ledger_id')},
tl AS (SELECT mapped_dealer_id AS dealer_id, arg_max(member_tier, (d, ledger_id)) tier_latest FROM l
       WHERE mapped_dealer_id IS NOT NULL AND d IS NOT NULL AND member_tier IS NOT NULL GROUP BY 1),
a AS (SELECT mapped_dealer_id AS dealer_id, coalesce(sum(points_earned), 0)::BIGINT points_earned_total,
        avg(points_earned) points_earned_mean, coalesce(stddev_samp(points_earned), 0.0) points_earned_std,
        max(points_earned)::BIGINT points_earned_max, coalesce(sum(points_redeemed), 0)::BIGINT points_redeemed_total,
        avg(points_redeemed) points_redeemed_mean, count(DISTINCT member_tier)::BIGINT tier_diversity,
        (any_value(f.enr_max) - min(enr))::INTEGER enrollment_tenure_days,
        count(DISTINCT activity_type)::BIGINT txn_type_diversity, count(activity_type)::BIGINT txn_type_count,
        count(*)::BIGINT loyalty_txn_count
      FROM l, f WHERE mapped_dealer_id IS NOT NULL GROUP BY 1)
SELECT a.*, coalesce(tr.tr, 0.0) points_earned_trend,
  CASE WHEN points_earned_total <> 0 THEN points_redeemed_total / points_earned_total END AS redemption_ratio, tl.tier_latest
FROM a LEFT JOIN tr USING (dealer_id) LEFT JOIN tl USING (dealer_id)
"""

# Reference SQL (DuckDB): claims features.
CLAIMS_FEATURES_SQL = f"""
WITH c AS (SELECT *, {duck_date('claim_date')} AS d FROM claims),
f AS (SELECT max(d) f_max, greatest((max(d) - min(d)) / 30.0, 1.0) f_months FROM c),
tr AS {_duck_trend('c', 'dealer_id', 'quantity', 'd NULLS LAST, claim_id, submitted_at')},
md AS (SELECT dealer_id, arg_min(reason_text, (-n, reason_text)) m FROM
        (SELECT dealer_id, reason_text, count(*) n FROM c WHERE dealer_id IS NOT NULL AND reason_text IS NOT NULL GROUP BY ALL) GROUP BY 1),
g AS (SELECT dealer_id, avg(gap) gm FROM (SELECT dealer_id, d - lag(d) OVER (PARTITION BY dealer_id ORDER BY d) gap
        FROM c WHERE dealer_id IS NOT NULL AND d IS NOT NULL) GROUP BY 1),
a AS (SELECT dealer_id, count(*)::BIGINT return_count, count(*) / any_value(f.f_months) returns_per_month,
        coalesce(sum(quantity), 0)::BIGINT return_qty_total, avg(quantity) return_qty_mean, max(quantity)::BIGINT return_qty_max,
        count(DISTINCT reason_text)::BIGINT return_reason_diversity, (any_value(f.f_max) - max(d))::INTEGER days_since_last_return
      FROM c, f WHERE dealer_id IS NOT NULL GROUP BY 1)
SELECT a.*, coalesce(md.m, 'unknown') return_reason_mode, coalesce(g.gm, 0.0) return_gap_mean, coalesce(tr.tr, 0.0) return_qty_trend
FROM a LEFT JOIN md USING (dealer_id) LEFT JOIN g USING (dealer_id) LEFT JOIN tr USING (dealer_id)
"""

# Reference SQL (DuckDB): field visit features.
FIELD_VISIT_FEATURES_SQL = f"""
WITH v AS (SELECT *, {duck_date('visit_date')} AS d, {duck_number('minutes_spent')} AS minutes,
             coalesce({duck_number('order_booked')}, 0.0) AS booked FROM field_visits),
f AS (SELECT max(d) f_max, greatest((max(d) - min(d)) / 30.0, 1.0) f_months FROM v),
tr AS {_duck_trend('v', 'dealer_id', 'minutes', 'd NULLS LAST, visit_id')},
g AS (SELECT dealer_id, avg(gap) gm, stddev_samp(gap) gs FROM (SELECT dealer_id, d - lag(d) OVER (PARTITION BY dealer_id ORDER BY d) gap
        FROM v WHERE dealer_id IS NOT NULL AND d IS NOT NULL) GROUP BY 1),
a AS (SELECT dealer_id, count(*)::BIGINT visit_count, count(*) / any_value(f.f_months) visits_per_month,
        (any_value(f.f_max) - max(d))::INTEGER days_since_last_visit,
        count(*) FILTER (WHERE d > f.f_max - 30)::BIGINT visit_frequency_30d,
        count(*) FILTER (WHERE d > f.f_max - 60)::BIGINT visit_frequency_60d,
        count(*) FILTER (WHERE d > f.f_max - 90)::BIGINT visit_frequency_90d,
        avg(minutes) duration_mean, coalesce(sum(minutes), 0.0) duration_total, sum(booked) order_booked_total,
        avg(booked) order_booked_mean, sum(booked) / count(*) visit_to_order_ratio,
        count(DISTINCT visit_outcome)::BIGINT objective_diversity, count(DISTINCT activity_type)::BIGINT entity_type_diversity
      FROM v, f WHERE dealer_id IS NOT NULL GROUP BY dealer_id, f.f_max)
SELECT a.*, coalesce(g.gm, 0.0) visit_gap_mean, coalesce(g.gs, 0.0) visit_gap_std, coalesce(tr.tr, 0.0) duration_trend
FROM a LEFT JOIN g USING (dealer_id) LEFT JOIN tr USING (dealer_id)
"""

# Reference SQL (DuckDB): dealer master features.
DEALER_MASTER_FEATURES_SQL = f"""
WITH c AS (SELECT dealer_id, onboarded_date ob, current_status st, credit_limit cl, territory te FROM (SELECT * FROM dealers WHERE dealer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY updated_at) = 1)),
p AS (SELECT *, {duck_date('ob')} AS onb FROM c),
s AS (SELECT territory, count(*) n FROM dealers WHERE territory IS NOT NULL GROUP BY 1)
SELECT dealer_id, ((SELECT max(onb) FROM p) - onb)::INTEGER tenure_days,
  CAST(coalesce(lower(trim(st)) IN ('active', 'valid', 'approved', 'yes', '1'), false) AS INTEGER) status_active,
  {duck_number('cl')} credit_limit, s.n::BIGINT territory_size
FROM p LEFT JOIN s ON p.te = s.territory
"""

# Reference SQL (DuckDB): credit utilisation features.
CREDIT_UTILISATION_FEATURES_SQL = """
WITH s AS (SELECT *, CASE WHEN credit_limit <> 0 THEN outstanding_amount / credit_limit END AS util FROM credit_snapshots WHERE dealer_id IS NOT NULL),
l AS (SELECT dealer_id, count(*)::BIGINT snapshots, max(as_of_date) la,
        count(*) FILTER (WHERE upper(trim(block_flag)) = 'Y')::BIGINT months_blocked FROM s GROUP BY 1),
x AS (SELECT l.*, s.util lu, CASE WHEN s.outstanding_amount <> 0 THEN (s.days_31_60 + s.days_61_90 + s.days_90_plus) / s.outstanding_amount END los
      FROM l JOIN s ON s.dealer_id = l.dealer_id AND s.as_of_date = l.la),
p AS (SELECT s.dealer_id, avg(s.util) pu FROM s JOIN l USING (dealer_id) WHERE s.as_of_date < l.la AND s.as_of_date >= l.la - 180 GROUP BY 1)
SELECT x.dealer_id, snapshots, lu latest_utilisation, los latest_overdue_share, months_blocked, lu - p.pu utilisation_change
FROM x LEFT JOIN p USING (dealer_id)
"""

# Reference SQL (DuckDB): influencers per dealer.
INFLUENCERS_PER_DEALER_SQL = f"""
WITH l AS (SELECT *, {duck_date('activity_date')} AS d FROM loyalty_ledger),
t AS (SELECT max(d) t_max FROM l),
m AS (SELECT mapped_dealer_id, member_id, sum(coalesce(points_earned, 0)) pts, max(CASE WHEN d >= t.t_max - 90 THEN 1 ELSE 0 END) act
      FROM l, t WHERE mapped_dealer_id IS NOT NULL GROUP BY 1, 2)
SELECT mapped_dealer_id dealer_id, count(*)::BIGINT influencers, count(*) FILTER (WHERE act = 1)::BIGINT active_influencers_90d,
  CASE WHEN sum(pts) <> 0 THEN max(pts) / sum(pts) END top_influencer_share, sum(pts) / count(*) points_per_influencer
FROM m GROUP BY 1
"""
