"""Generic field analysis: every mapped column becomes per-dealer features and a
per-field signature (distribution, concentration, churn signal, seasonality).

Fields are processed together in long form ``(field, dealer, value)`` so one
plan covers all columns of a kind instead of one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import duck_date, parse_date
from lapsewatch.operators import events as ev
from lapsewatch.operators.auc import exact_auc, ks_distance, safe_auc
from lapsewatch.operators.behaviour import invoice_rows
from lapsewatch.operators.invoices import DUCK_EVENTS, invoice_events
from lapsewatch.operators.labels import last_event_labels
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.operators.secondary import mode_value
from lapsewatch.sources.tables import load

NUMERIC_FIELDS = ["quantity", "gross_amount", "discount_amount", "net_amount"]
CATEGORICAL_FIELDS = ["category", "order_source", "scheme_name", "payment_status", "city", "territory"]
SECONDARY_DATE_FIELDS = [("field_visits", "visit_date", "dealer_id"), ("claims", "claim_date", "dealer_id"),
                         ("service_tickets", "ticket_date", "mapped_dealer_id"),
                         ("loyalty_ledger", "activity_date", "mapped_dealer_id")]


def to_long(df: DataFrame, fields: list[str], keep: list[str], cast: str = "double") -> DataFrame:
    """(keep..., field, value) rows, one per input row and field."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast(cast).alias("value")) for f in fields])).alias("kv")
    ).select(*keep, "kv.field", "kv.value")


# ---------------------------------------------------------------- numeric fields
def numeric_distribution(df: DataFrame, fields: list[str]) -> DataFrame:
    long = to_long(df, fields, [])
    mom = long.groupBy("field").agg(
        F.count("value").alias("n"), F.count(F.lit(1)).alias("_rows"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.skewness("value").alias("_g1"))
    n = F.col("n")
    mom = mom.withColumn("skew", F.when(n > 2, F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    q = exact_quantiles(long, "field", "value", {"median": 0.5, "p25": 0.25, "p75": 0.75})
    out = long.join(F.broadcast(mom.select("field", "mean", "std", "_rows")), "field").groupBy("field").agg(
        (F.lit(100.0) * F.count_if(F.abs(F.col("value") - F.col("mean")) > 3 * F.col("std")) / F.first("_rows")).alias("outlier_pct"))
    return mom.join(q, "field", "left").join(out, "field", "left").select(
        "field", "n", "mean", "median", "std", "skew", "p25", "p75", "outlier_pct")


def numeric_field_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, std, bias-corrected skew, quartiles and 3-sigma outlier share of each numeric invoice field."""
    return numeric_distribution(load(spark, data_dir, "invoice_lines"), NUMERIC_FIELDS)


def median_day(rows: DataFrame) -> DataFrame:
    """One row: t_med (interpolated median epoch day of non-null ``d``) and n_dates."""
    # distinct days are bounded by the calendar, so the per-day counts are tiny
    days = rows.where(F.col("d").isNotNull()).groupBy(F.lit(1).alias("_k"), F.unix_date("d").alias("_e")).agg(
        F.count(F.lit(1)).alias("_w"))
    med = ev.weighted_quantile(days, ["_k"], "_e", "_w", 0.5, "t_med")
    n = days.groupBy("_k").agg(F.sum("_w").alias("n_dates"))
    one = rows.sparkSession.createDataFrame([(1,)], "_k INT")
    return one.join(med, "_k", "left").join(n, "_k", "left").select("t_med", F.coalesce("n_dates", F.lit(0)).alias("n_dates"))


def _after_median():
    return F.unix_date("d") > F.col("t_med")


def numeric_dealer_profile(rows: DataFrame, fields: list[str]) -> DataFrame:
    x = ev.with_bounds(to_long(rows, fields, ["dealer_id", "d"]), median_day(rows))
    late = F.col("d").isNotNull() & _after_median()
    early = F.col("d").isNotNull() & ~_after_median()
    agg = x.groupBy("dealer_id", "field").agg(
        F.avg("value").alias("mean"), F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std"),
        F.coalesce(F.avg(F.when(late, F.col("value"))), F.lit(0.0)).alias("_m2"),
        F.coalesce(F.avg(F.when(early, F.col("value"))), F.lit(0.0)).alias("_m1"),
        F.first("n_dates").alias("_nd"))
    return agg.select("dealer_id", "field", "mean", "std",
                      F.when(F.col("_nd") >= 10, F.col("_m2") - F.col("_m1")).alias("trend"))


def numeric_field_dealer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer and numeric field: mean, std and the change of the mean around the median invoice date."""
    return numeric_dealer_profile(invoice_rows(spark, data_dir), ["quantity", "net_amount"])


def dealer_means(rows: DataFrame, fields: list[str]) -> DataFrame:
    return to_long(rows, fields, ["dealer_id"]).groupBy("dealer_id", "field").agg(F.avg("value").alias("value"))


def labels_90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-event labels with a 90-day window (dealer_id, label)."""
    return last_event_labels(invoice_events(spark, data_dir), (90,)).select("dealer_id", F.col("churn_label").alias("label"))


def numeric_field_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn AUC of each numeric field's per-dealer mean (NULL under 20 dealers or one class)."""
    means = dealer_means(invoice_rows(spark, data_dir), NUMERIC_FIELDS).where(F.col("value").isNotNull())
    long = means.join(labels_90(spark, data_dir), "dealer_id")
    auc = safe_auc(exact_auc(long, "field"), 20, None)
    return auc.select("field", F.col("n").cast("long"), "auc")


def ks_statistic_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS distance between churned and active dealers' means of each numeric field."""
    means = dealer_means(invoice_rows(spark, data_dir), NUMERIC_FIELDS).where(F.col("value").isNotNull())
    return ks_distance(means.join(labels_90(spark, data_dir), "dealer_id"), "field")


# ---------------------------------------------------------------- categorical fields
def top_values(df: DataFrame, fields: list[str], k: int = 5) -> DataFrame:
    long = to_long(df, fields, [], "string").where(F.col("value").isNotNull())
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("count"))
    tot = counts.groupBy("field").agg(F.sum("count").alias("_tot"), F.count(F.lit(1)).alias("n_distinct"))
    from pyspark.sql import Window
    w = Window.partitionBy("field").orderBy(F.desc("count"), F.asc("value"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).join(F.broadcast(tot), "field")
    top = top.withColumn("pct", F.lit(100.0) * F.col("count") / F.col("_tot"))
    w2 = Window.partitionBy("field")
    return top.withColumn("long_tail_pct", F.lit(100.0) - F.sum("pct").over(w2)).select(
        "field", F.col("rank").cast("int"), "value", "count", "pct", "n_distinct", "long_tail_pct")


def categorical_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five values, their shares and the long-tail share of each categorical invoice field."""
    return top_values(load(spark, data_dir, "invoice_lines"), CATEGORICAL_FIELDS)


def diversity_shift(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Per dealer and field: distinct values, and the change of the value set around the median date.

    Both come from one row per dealer, field and value, so the lines are moved once.
    """
    x = ev.with_bounds(to_long(rows, fields, ["dealer_id", "d"], "string"), median_day(rows)).where(F.col("value").isNotNull())
    early = F.col("d").isNotNull() & ~_after_median()
    late = F.col("d").isNotNull() & _after_median()
    # with too few dates for a median the flags stay null
    flag = lambda half: F.max(F.when(F.col("n_dates") >= 10, half.cast("int")))
    flags = x.groupBy("dealer_id", "field", "value").agg(flag(early).alias("_a"), flag(late).alias("_b"))
    out = flags.groupBy("dealer_id", "field").agg(
        F.count(F.lit(1)).alias("diversity"), F.count("_a").alias("_known"),
        F.count_if((F.col("_a") == 1) & (F.col("_b") == 1)).alias("_i"),
        F.count_if((F.col("_a") == 1) | (F.col("_b") == 1)).alias("_u"))
    shift = F.when(F.col("_known") == 0, F.lit(None).cast("double")).when(F.col("_u") == 0, F.lit(0.0)).otherwise(1 - F.col("_i") / F.col("_u"))
    return out.select("dealer_id", "field", "diversity", shift.alias("shift"))


def categorical_diversity_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer and categorical field: distinct values and the change of the value set around the median date."""
    return diversity_shift(invoice_rows(spark, data_dir), ["category", "order_source", "sku_id"])


def churn_rate_by_mode(rows: DataFrame, labels: DataFrame, field: str, min_dealers: int = 5) -> DataFrame:
    dealers = rows.select("dealer_id").distinct()
    mode = mode_value(rows, "dealer_id", field, f"{field}_mode")
    rates = (mode.join(labels, "dealer_id").groupBy(f"{field}_mode")
                 .agg(F.count(F.lit(1)).alias("_n"), F.avg("label").alias("_rate"))
                 .where(F.col("_n") >= min_dealers))
    x = dealers.join(mode, "dealer_id", "left").join(rates, f"{field}_mode", "left")
    return x.select("dealer_id", f"{field}_mode", F.coalesce("_rate", F.lit(0.0)).alias(f"{field}_churn_rate"))


def categorical_churn_rate_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample churn rate of each dealer's most frequent category (target encoding, leaks by design)."""
    return churn_rate_by_mode(invoice_rows(spark, data_dir), labels_90(spark, data_dir), "category")


# ---------------------------------------------------------------- date fields
def _dated_source(spark: SparkSession, data_dir: str, source: str, date_col: str, key: str) -> DataFrame:
    return ev.dated(load(spark, data_dir, source), key, date_col).select("dealer_id", "d").withColumn(
        "field", F.lit(f"{source}.{date_col}"))


def date_recency_frequency(events: DataFrame) -> DataFrame:
    """(field, dealer_id, d) rows to recency and 30/60/90-day counts per field and dealer.

    A field's latest date is that of all its rows, also of those without a dealer.
    """
    b = events.groupBy("field").agg(F.max("d").alias("t_max"), F.count(F.lit(1)).alias("_n"))
    x = events.where("dealer_id is not null").join(F.broadcast(b.where(F.col("_n") >= 2)), "field")
    return x.groupBy("field", "dealer_id").agg(
        F.datediff(F.first("t_max"), F.max("d")).cast("int").alias("recency"),
        *[F.count_if(F.col("d") >= F.date_sub("t_max", n)).alias(f"frequency_{n}d") for n in (30, 60, 90)])


def date_field_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency and 30/60/90-day activity per dealer for every secondary-source date field."""
    parts = [load(spark, data_dir, s).select(F.lit(f"{s}.{c}").alias("field"), F.col(k).alias("dealer_id"), parse_date(c).alias("d")) for s, c, k in SECONDARY_DATE_FIELDS]
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    return date_recency_frequency(events.where("d is not null"))


def gap_profile(events: DataFrame) -> DataFrame:
    """(field, dealer_id, d) rows to gap mean/std/max/cv per field and dealer."""
    day = events.groupBy("field", "dealer_id", "d").agg(F.count(F.lit(1)).alias("n"))
    keyed = day.withColumn("_k", F.struct("field", "dealer_id"))
    gs = ev.gap_stats(keyed.drop("field", "dealer_id"), key="_k").select("_k.field", "_k.dealer_id", "n_gaps", "gap_mean", "gap_std", "gap_max")
    one = F.col("n_gaps") == 1
    return gs.select(
        "field", "dealer_id", F.col("gap_mean").alias("gap_avg"),
        F.when(one, F.lit(0.0)).otherwise(F.col("gap_std")).alias("gap_std"),
        F.col("gap_max").cast("int").alias("gap_max"),
        F.when(F.col("n_gaps") < 1, F.lit(None).cast("double")).when(one | (F.col("gap_mean") == 0), F.lit(0.0))
         .otherwise(F.col("gap_std") / F.col("gap_mean")).alias("gap_cv"))


def date_field_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer and date field (invoices, field visits): gap mean, std, max and coefficient of variation."""
    events = _dated_source(spark, data_dir, "invoice_lines", "invoice_date", "dealer_id").unionByName(
        _dated_source(spark, data_dir, "field_visits", "visit_date", "dealer_id"))
    return gap_profile(events)


def seasonality(dates: DataFrame) -> DataFrame:
    """(field, d) rows to month-of-year counts, index against the mean of months present, and a seasonal flag."""
    from pyspark.sql import Window
    m = dates.groupBy("field", F.month("d").alias("month")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("field")
    m = m.withColumn("index", F.col("rows") / F.avg("rows").over(w))
    return m.withColumn("seasonal", F.max(((F.col("index") > 1.3) | (F.col("index") < 0.7)).cast("int")).over(w) == 1) \
            .select("field", F.col("month").cast("int"), "rows", "index", "seasonal")


def date_seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-of-year activity index of invoice, visit, claim and ticket dates, and whether each is seasonal."""
    specs = [("invoice_lines", "invoice_date"), ("field_visits", "visit_date"), ("claims", "claim_date"), ("service_tickets", "ticket_date")]
    parts = [load(spark, data_dir, s).select(F.lit(f"{s}.{c}").alias("field"), parse_date(c).alias("d")) for s, c in specs]
    dates = parts[0]
    for p in parts[1:]:
        dates = dates.unionByName(p)
    return seasonality(dates.where(F.col("d").isNotNull()))


# Reference SQL (DuckDB): numeric field distribution.
NUMERIC_FIELD_DISTRIBUTION_SQL = """
WITH l AS (SELECT unnest(['quantity', 'gross_amount', 'discount_amount', 'net_amount']) field,
                  unnest([quantity::DOUBLE, gross_amount, discount_amount, net_amount]) v FROM invoice_lines),
s AS (SELECT field, count(v)::BIGINT n, count(*) r, avg(v) mean, quantile_cont(v, 0.5) median, stddev_samp(v) std,
             skewness(v) skew, quantile_cont(v, 0.25) p25, quantile_cont(v, 0.75) p75 FROM l GROUP BY field)
SELECT s.field, n, mean, median, std, skew, p25, p75,
  100.0 * (SELECT count(*) FROM l WHERE l.field = s.field AND abs(l.v - s.mean) > 3 * s.std) / r AS outlier_pct FROM s
"""

_DUCK_MED = f"""r AS (SELECT *, {duck_date('invoice_date')} AS d FROM invoice_lines WHERE dealer_id IS NOT NULL),
med AS (SELECT quantile_cont(d - DATE '1970-01-01', 0.5) t_med, count(d) nd FROM r)"""

# Reference SQL (DuckDB): per-dealer numeric profile.
NUMERIC_FIELD_DEALER_PROFILE_SQL = f"""
WITH {_DUCK_MED},
l AS (SELECT dealer_id, d, unnest(['quantity', 'net_amount']) field, unnest([quantity::DOUBLE, net_amount]) v FROM r)
SELECT dealer_id, field, avg(v) mean, coalesce(stddev_samp(v), 0.0) std,
  CASE WHEN any_value(med.nd) >= 10 THEN coalesce(avg(v) FILTER (WHERE d - DATE '1970-01-01' > med.t_med), 0)
       - coalesce(avg(v) FILTER (WHERE d - DATE '1970-01-01' <= med.t_med), 0) END AS trend
FROM l, med GROUP BY dealer_id, field, med.t_med
"""

_DUCK_LAB90 = f"""{DUCK_EVENTS},
lab AS (SELECT dealer_id, CAST(max(d) < (SELECT max(d) FROM e) - 90 AS INTEGER) label FROM e GROUP BY dealer_id),
mn AS (SELECT dealer_id, unnest(['quantity', 'gross_amount', 'discount_amount', 'net_amount']) field,
              unnest([avg(quantity), avg(gross_amount), avg(discount_amount), avg(net_amount)]) v
       FROM invoice_lines WHERE dealer_id IS NOT NULL GROUP BY dealer_id),
x AS (SELECT mn.field, mn.v, lab.label FROM mn JOIN lab USING (dealer_id) WHERE mn.v IS NOT NULL)"""

# Reference SQL (DuckDB): per-field AUC by pair counting.
NUMERIC_FIELD_AUC_SQL = f"""
WITH {_DUCK_LAB90},
c AS (SELECT field, count(*) n, sum(label) p, count(*) - sum(label) q FROM x GROUP BY field),
pairs AS (SELECT a.field, sum(CASE WHEN a.v > b.v THEN 1.0 WHEN a.v = b.v THEN 0.5 ELSE 0 END) s
          FROM x a JOIN x b ON a.field = b.field AND a.label = 1 AND b.label = 0 GROUP BY a.field)
SELECT c.field, c.n::BIGINT n, CASE WHEN c.n < 20 OR c.p = 0 OR c.q = 0 THEN NULL ELSE coalesce(pairs.s, 0) / (c.p * c.q) END auc
FROM c LEFT JOIN pairs USING (field)
"""

# Reference SQL (DuckDB): KS distance per field.
KS_STATISTIC_PER_FIELD_SQL = f"""
WITH {_DUCK_LAB90},
c AS (SELECT field, sum(label) p, count(*) - sum(label) q FROM x GROUP BY field),
pts AS (SELECT DISTINCT field, v FROM x),
cdf AS (SELECT pts.field, pts.v, (SELECT count(*) FROM x WHERE x.field = pts.field AND x.label = 1 AND x.v <= pts.v) a,
               (SELECT count(*) FROM x WHERE x.field = pts.field AND x.label = 0 AND x.v <= pts.v) b FROM pts)
SELECT c.field, c.p::BIGINT n_churned, c.q::BIGINT n_active,
  CASE WHEN c.p > 0 AND c.q > 0 THEN (SELECT max(abs(a / c.p - b / c.q)) FROM cdf WHERE cdf.field = c.field) END ks FROM c
"""

# Reference SQL (DuckDB): top values of categorical fields.
CATEGORICAL_CONCENTRATION_SQL = """
WITH l AS (SELECT unnest(['category', 'order_source', 'scheme_name', 'payment_status', 'city', 'territory']) field,
                  unnest([category, order_source, scheme_name, payment_status, city, territory]) value FROM invoice_lines),
c AS (SELECT field, value, count(*)::BIGINT count FROM l WHERE value IS NOT NULL GROUP BY ALL),
t AS (SELECT field, sum(count) tot, count(*)::BIGINT n_distinct FROM c GROUP BY field),
r AS (SELECT c.*, row_number() OVER (PARTITION BY field ORDER BY count DESC, value) rank, 100.0 * count / tot pct, n_distinct
      FROM c JOIN t USING (field) QUALIFY rank <= 5)
SELECT field, rank::INTEGER rank, value, count, pct, n_distinct, 100.0 - sum(pct) OVER (PARTITION BY field) long_tail_pct FROM r
"""

# Reference SQL (DuckDB): categorical diversity and shift.
CATEGORICAL_DIVERSITY_SHIFT_SQL = f"""
WITH {_DUCK_MED},
l AS (SELECT dealer_id, d, unnest(['category', 'order_source', 'sku_id']) field, unnest([category, order_source, sku_id]) value FROM r),
f AS (SELECT dealer_id, field, value, max(CASE WHEN d IS NOT NULL AND d - DATE '1970-01-01' <= med.t_med THEN 1 ELSE 0 END) a,
             max(CASE WHEN d IS NOT NULL AND d - DATE '1970-01-01' > med.t_med THEN 1 ELSE 0 END) b
      FROM l, med WHERE value IS NOT NULL GROUP BY ALL)
SELECT dealer_id, field, count(*)::BIGINT diversity,
  CASE WHEN (SELECT nd FROM med) < 10 THEN NULL WHEN sum(CASE WHEN a = 1 OR b = 1 THEN 1 ELSE 0 END) = 0 THEN 0.0
       ELSE 1 - sum(CASE WHEN a = 1 AND b = 1 THEN 1 ELSE 0 END) / sum(CASE WHEN a = 1 OR b = 1 THEN 1 ELSE 0 END) END shift
FROM f GROUP BY dealer_id, field
"""

# Reference SQL (DuckDB): churn rate by modal category.
CATEGORICAL_CHURN_RATE_BY_MODE_SQL = f"""
WITH {DUCK_EVENTS},
lab AS (SELECT dealer_id, CAST(max(d) < (SELECT max(d) FROM e) - 90 AS INTEGER) label FROM e GROUP BY dealer_id),
dl AS (SELECT DISTINCT dealer_id FROM invoice_lines WHERE dealer_id IS NOT NULL),
m AS (SELECT dealer_id, arg_min(category, (-n, category)) category_mode FROM
        (SELECT dealer_id, category, count(*) n FROM invoice_lines WHERE dealer_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL) GROUP BY 1),
rt AS (SELECT category_mode, avg(label) rate FROM m JOIN lab USING (dealer_id) GROUP BY 1 HAVING count(*) >= 5)
SELECT dl.dealer_id, m.category_mode, coalesce(rt.rate, 0.0) category_churn_rate
FROM dl LEFT JOIN m USING (dealer_id) LEFT JOIN rt USING (category_mode)
"""

# Reference SQL (DuckDB): recency and frequency of secondary date fields.
DATE_FIELD_RECENCY_FREQUENCY_SQL = f"""
WITH ev AS (
  SELECT 'field_visits.visit_date' field, dealer_id, {duck_date('visit_date')} d FROM field_visits
  UNION ALL SELECT 'claims.claim_date', dealer_id, {duck_date('claim_date')} FROM claims
  UNION ALL SELECT 'service_tickets.ticket_date', mapped_dealer_id, {duck_date('ticket_date')} FROM service_tickets
  UNION ALL SELECT 'loyalty_ledger.activity_date', mapped_dealer_id, {duck_date('activity_date')} FROM loyalty_ledger),
e AS (SELECT * FROM ev WHERE d IS NOT NULL),
b AS (SELECT field, max(d) t_max FROM e GROUP BY field HAVING count(*) >= 2)
SELECT e.field, dealer_id, (b.t_max - max(d))::INTEGER recency,
  count(*) FILTER (WHERE d >= b.t_max - 30)::BIGINT frequency_30d, count(*) FILTER (WHERE d >= b.t_max - 60)::BIGINT frequency_60d,
  count(*) FILTER (WHERE d >= b.t_max - 90)::BIGINT frequency_90d
FROM e JOIN b USING (field) WHERE dealer_id IS NOT NULL GROUP BY e.field, dealer_id, b.t_max
"""

# Reference SQL (DuckDB): gap profile of date fields.
DATE_FIELD_GAP_PROFILE_SQL = f"""
WITH ev AS (
  SELECT 'invoice_lines.invoice_date' field, dealer_id, {duck_date('invoice_date')} d FROM invoice_lines WHERE dealer_id IS NOT NULL
  UNION ALL SELECT 'field_visits.visit_date', dealer_id, {duck_date('visit_date')} FROM field_visits WHERE dealer_id IS NOT NULL),
g AS (SELECT field, dealer_id, d - lag(d) OVER (PARTITION BY field, dealer_id ORDER BY d) gap FROM ev WHERE d IS NOT NULL),
s AS (SELECT field, dealer_id, count(gap) k, avg(gap) a, stddev_samp(gap) sd, max(gap) mx FROM g GROUP BY ALL)
SELECT field, dealer_id, a gap_avg, CASE WHEN k = 1 THEN 0.0 ELSE sd END gap_std, mx::INTEGER gap_max,
  CASE WHEN k = 0 THEN NULL WHEN k = 1 OR a = 0 THEN 0.0 ELSE sd / a END gap_cv FROM s
"""

# Reference SQL (DuckDB): month-of-year seasonality.
DATE_SEASONALITY_INDEX_SQL = f"""
WITH d AS (
  SELECT 'invoice_lines.invoice_date' field, {duck_date('invoice_date')} d FROM invoice_lines
  UNION ALL SELECT 'field_visits.visit_date', {duck_date('visit_date')} FROM field_visits
  UNION ALL SELECT 'claims.claim_date', {duck_date('claim_date')} FROM claims
  UNION ALL SELECT 'service_tickets.ticket_date', {duck_date('ticket_date')} FROM service_tickets),
m AS (SELECT field, month(d)::INTEGER "month", count(*)::BIGINT "rows" FROM d WHERE d IS NOT NULL GROUP BY ALL),
i AS (SELECT *, "rows" / avg("rows") OVER (PARTITION BY field) "index" FROM m)
SELECT *, max(CASE WHEN "index" > 1.3 OR "index" < 0.7 THEN 1 ELSE 0 END) OVER (PARTITION BY field) = 1 seasonal FROM i
"""
