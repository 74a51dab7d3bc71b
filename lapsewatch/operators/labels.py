"""Churn labels, label summaries, window candidates and label-based diagnostics.

Two label rules are provided:

* prediction window (default for training): dealers with a purchase on or before
  ``cutoff = t_max - W`` are labelled; churned when no purchase follows the cutoff.
* last event: every dealer; churned when its last purchase is strictly before
  ``t_max - W``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import duck_date
from lapsewatch.operators import events as ev
from lapsewatch.operators.invoices import DUCK_EVENTS, invoice_events
from lapsewatch.operators.ranking import exact_rank
from lapsewatch.session import write_table
from lapsewatch.sources.tables import load

STANDARD_WINDOWS = (30, 60, 90, 120, 180, 365)


def dealer_spans(events: DataFrame) -> DataFrame:
    """Per dealer: first and last date and row count (one partial-aggregated shuffle)."""
    return events.groupBy("dealer_id").agg(F.min("d").alias("first_d"), F.max("d").alias("last_d"),
                                           F.count(F.lit(1)).alias("rows"))


def prediction_labels(events: DataFrame, window_days: int = 90) -> DataFrame:
    """Prediction-window labels: dealer_id, churn_label, cutoff_date, last_date_before_cutoff, rows_before_cutoff."""
    b = ev.bounds(events).select(F.date_sub("t_max", window_days).alias("cutoff_date"))
    x = ev.with_bounds(events, b)
    per = x.groupBy("dealer_id").agg(
        F.first("cutoff_date").alias("cutoff_date"),
        F.min("d").alias("_first"),
        F.max("d").alias("_last"),
        F.max(F.when(F.col("d") <= F.col("cutoff_date"), F.col("d"))).alias("last_date_before_cutoff"),
        F.count_if(F.col("d") <= F.col("cutoff_date")).alias("rows_before_cutoff"),
    )
    return (per.where(F.col("_first") <= F.col("cutoff_date"))
               .select("dealer_id",
                       (F.col("_last") <= F.col("cutoff_date")).cast("int").alias("churn_label"),
                       "cutoff_date", "last_date_before_cutoff", "rows_before_cutoff"))


def cutoff_or_fail(events: DataFrame, window_days: int) -> tuple:
    """(t_min, t_max, cutoff) as Python dates; raises when no row lies on or before the cutoff."""
    row = ev.bounds(events).select("t_min", "t_max", F.date_sub("t_max", window_days).alias("cutoff")).first()
    if row is None or row["t_max"] is None:
        raise ValueError("no dated invoice rows: cannot place a churn cutoff")
    if row["t_min"] > row["cutoff"]:
        raise ValueError(f"no invoice row on or before the cutoff {row['cutoff']} (window {window_days} days)")
    return row["t_min"], row["t_max"], row["cutoff"]


def churn_labels(spark: SparkSession, data_dir: str, window_days: int = 90) -> DataFrame:
    """Label dealers for a prediction window after the cutoff and write the labels
    plus the observation rows (date <= cutoff) that features may use."""
    events = invoice_events(spark, data_dir)
    _, _, cutoff = cutoff_or_fail(events, window_days)
    labels = write_table(prediction_labels(events, window_days), spark, "churn_labels")
    write_table(events.where(F.col("d") <= F.lit(cutoff)), spark, "observation_invoice_lines")
    return labels


def last_event_labels(events: DataFrame, windows=STANDARD_WINDOWS) -> DataFrame:
    """One row per (dealer, W): last_date and label (last_date < t_max - W)."""
    spans = ev.with_bounds(dealer_spans(events), ev.bounds(events))
    w = spark_windows(events.sparkSession, windows)
    x = spans.crossJoin(F.broadcast(w))
    return x.select("dealer_id", "window_days", F.col("last_d").alias("last_date"),
                    (F.col("last_d") < F.date_sub(F.col("t_max"), F.col("window_days"))).cast("int").alias("churn_label"))


def spark_windows(spark: SparkSession, windows) -> DataFrame:
    return spark.createDataFrame([(int(w),) for w in windows], "window_days INT")


def churn_labels_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-event labels of every dealer for the six standard windows."""
    return last_event_labels(invoice_events(spark, data_dir))


def window_rates(events: DataFrame, windows=STANDARD_WINDOWS, ok_status: str = "candidate") -> DataFrame:
    """Per window: dealers, churned (last < t_max - W), rate and candidate status."""
    lab = last_event_labels(events, windows)
    agg = lab.groupBy("window_days").agg(F.count(F.lit(1)).alias("n_dealers"), F.sum("churn_label").cast("long").alias("churned"))
    rate = F.col("churned") / F.col("n_dealers")
    status = (F.when(F.col("n_dealers") < 50, "too_few")
               .when((rate < 0.05) | (rate > 0.80), "unbalanced").otherwise(ok_status))
    return agg.select("window_days", "n_dealers", "churned", rate.alias("churn_rate"), status.alias("status"))


def churn_window_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and candidate status for each standard window."""
    return window_rates(invoice_events(spark, data_dir))


def summarize_labels(labels: DataFrame, window_days: int = 90) -> DataFrame:
    """One row: churned, active, total, rate (4 decimals, half up), window, cutoff."""
    agg = labels.agg(F.sum("churn_label").cast("long").alias("churned"),
                     F.sum(1 - F.col("churn_label")).cast("long").alias("active"),
                     F.first("cutoff_date").alias("cutoff_date"))
    return agg.select("churned", "active", (F.col("churned") + F.col("active")).alias("total"),
                      F.round(F.col("churned") / (F.col("churned") + F.col("active")), 4).alias("churn_rate"),
                      F.lit(window_days).alias("window_days"), "cutoff_date")


def label_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the 90-day prediction-window labels."""
    return summarize_labels(prediction_labels(invoice_events(spark, data_dir), 90), 90)


def compound_churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned only when the dealer stopped buying AND its contractors stopped earning points."""
    labels = prediction_labels(invoice_events(spark, data_dir), 90)
    led = load(spark, data_dir, "loyalty_ledger")
    cut = labels.select("cutoff_date").limit(1)
    earning = (ev.dated(led, "mapped_dealer_id", "activity_date")
                 .where(F.col("points_earned") > 0)
                 .crossJoin(F.broadcast(cut))
                 .where(F.col("d") > F.col("cutoff_date"))
                 .select("dealer_id").distinct())
    out = labels.join(earning.withColumn("_earned", F.lit(1)), "dealer_id", "left")
    return out.select("dealer_id", F.col("churn_label").alias("no_purchase"),
                      F.when(F.col("_earned").isNull(), 1).otherwise(0).alias("no_points"),
                      ((F.col("churn_label") == 1) & F.col("_earned").isNull()).cast("int").alias("compound_label"))


def stratify(labels: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Stratified split: per class, the round(share x n) dealers first in hash order go to test.

    The order is md5(dealer_id#seed): reproducible, engine-independent, and
    ranked without gathering a class into one task.
    """
    h = F.md5(F.concat_ws("#", F.col("dealer_id").cast("string"), F.lit(str(seed))))
    ranked = exact_rank(labels.withColumn("_h", h), [F.col("_h"), F.col("dealer_id")], ["churn_label"], "_r")
    sizes = labels.groupBy("churn_label").agg(F.count(F.lit(1)).alias("_n"))
    x = ranked.join(F.broadcast(sizes), "churn_label")
    n_test = F.floor(F.col("_n") * test_share + 0.5)
    return x.withColumn("split", F.when(F.col("_r") <= n_test, "test").otherwise("train")).drop("_h", "_r", "_n")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 80/20 assignment of labelled dealers, seed 42."""
    labels = prediction_labels(invoice_events(spark, data_dir), 90)
    return stratify(labels.select("dealer_id", "churn_label"), 42).select("dealer_id", "churn_label", "split")


def _first_records(dealers: DataFrame) -> DataFrame:
    """The earliest record per dealer_id (smallest updated_at)."""
    return (dealers.where(F.col("dealer_id").isNotNull())
                   .groupBy("dealer_id")
                   .agg(F.min_by(F.struct(*[c for c in dealers.columns if c != "dealer_id"]), "updated_at").alias("r"))
                   .select("dealer_id", "r.*"))


def segment_churn_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by state, territory, role and channel of the dealer's first master record."""
    labels = prediction_labels(invoice_events(spark, data_dir), 90)
    master = _first_records(load(spark, data_dir, "dealers")).select("dealer_id", "state_clean", "territory", "role", "channel")
    x = labels.join(master, "dealer_id", "left")
    dims = ["state_clean", "territory", "role", "channel"]
    long = x.select("churn_label", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d), F.lit("UNKNOWN")).alias("value")) for d in dims
    ])).alias("s")).select("s.dimension", "s.value", "churn_label")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("dealers"), F.sum("churn_label").cast("long").alias("churned")) \
               .withColumn("churn_rate", F.col("churned") / F.col("dealers"))


def service_churn_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of dealers without tickets, with tickets, and with low satisfaction (< 3) before the cutoff."""
    labels = prediction_labels(invoice_events(spark, data_dir), 90)
    cut = labels.select("cutoff_date").limit(1)
    tickets = (ev.dated(load(spark, data_dir, "service_tickets"), "mapped_dealer_id", "ticket_date")
                 .crossJoin(F.broadcast(cut)).where(F.col("d") <= F.col("cutoff_date"))
                 .groupBy("dealer_id").agg(F.count(F.lit(1)).alias("_t"), F.avg("csat_score").alias("_csat")))
    x = labels.join(tickets, "dealer_id", "left")
    groups = F.array(
        F.when(F.col("_t").isNull(), F.lit("no_tickets")),
        F.when(F.col("_t").isNotNull(), F.lit("tickets")),
        F.when(F.col("_csat") < 3, F.lit("low_csat")),
    )
    long = x.select("churn_label", F.explode(F.array_compact(groups)).alias("group"))
    agg = long.groupBy("group").agg(F.count(F.lit(1)).alias("dealers"), F.sum("churn_label").cast("long").alias("churned"))
    all_groups = spark.createDataFrame([("no_tickets",), ("tickets",), ("low_csat",)], "group STRING")
    return all_groups.join(agg, "group", "left").select(
        "group", F.coalesce("dealers", F.lit(0)).alias("dealers"), F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
        F.when(F.col("dealers") > 0, F.col("churned") / F.col("dealers")).alias("churn_rate"))


_DUCK_LABELS = f"""{DUCK_EVENTS},
b AS (SELECT max(d) - 90 AS cutoff FROM e),
lab AS (SELECT dealer_id, CAST(max(d) <= any_value(b.cutoff) AS INTEGER) AS churn_label, any_value(b.cutoff) AS cutoff_date,
               max(d) FILTER (WHERE d <= b.cutoff) AS last_date_before_cutoff,
               count(*) FILTER (WHERE d <= b.cutoff)::BIGINT AS rows_before_cutoff
        FROM e, b GROUP BY dealer_id, b.cutoff HAVING min(d) <= b.cutoff)"""

# Reference SQL (DuckDB): 90-day prediction-window labels.
CHURN_LABELS_SQL = f"WITH {_DUCK_LABELS} SELECT * FROM lab"

# Reference SQL (DuckDB): label summary.
LABEL_STATISTICS_SQL = f"""WITH {_DUCK_LABELS}
SELECT sum(churn_label)::BIGINT AS churned, sum(1 - churn_label)::BIGINT AS active, count(*)::BIGINT AS total,
  round(sum(churn_label) / count(*), 4) AS churn_rate, 90 AS window_days, any_value(cutoff_date) AS cutoff_date FROM lab"""

# Reference SQL (DuckDB): last-event labels for six windows.
CHURN_LABELS_LAST_EVENT_SQL = f"""WITH {DUCK_EVENTS},
w AS (SELECT unnest([30, 60, 90, 120, 180, 365]) AS window_days),
s AS (SELECT dealer_id, max(d) AS last_date FROM e GROUP BY dealer_id)
SELECT dealer_id, window_days::INTEGER AS window_days, last_date,
  CAST(last_date < (SELECT max(d) FROM e) - window_days AS INTEGER) AS churn_label FROM s, w"""

# Reference SQL (DuckDB): churn rate per standard window.
CHURN_WINDOW_RATES_SQL = f"""WITH l AS ({CHURN_LABELS_LAST_EVENT_SQL})
SELECT window_days, count(*)::BIGINT AS n_dealers, sum(churn_label)::BIGINT AS churned, sum(churn_label) / count(*) AS churn_rate,
  CASE WHEN count(*) < 50 THEN 'too_few' WHEN sum(churn_label) / count(*) < 0.05 OR sum(churn_label) / count(*) > 0.80 THEN 'unbalanced'
       ELSE 'candidate' END AS status FROM l GROUP BY window_days"""

# Reference SQL (DuckDB): compound label of purchases and loyalty points.
COMPOUND_CHURN_LABEL_SQL = f"""WITH {_DUCK_LABELS},
p AS (SELECT DISTINCT mapped_dealer_id AS dealer_id FROM loyalty_ledger, b
      WHERE mapped_dealer_id IS NOT NULL AND points_earned > 0 AND {duck_date('activity_date')} > b.cutoff)
SELECT lab.dealer_id, churn_label AS no_purchase, CAST(p.dealer_id IS NULL AS INTEGER) AS no_points,
  CAST(churn_label = 1 AND p.dealer_id IS NULL AS INTEGER) AS compound_label
FROM lab LEFT JOIN p USING (dealer_id)"""

# Reference SQL (DuckDB): churn by dealer segment.
SEGMENT_CHURN_DIAGNOSTICS_SQL = f"""WITH {_DUCK_LABELS},
m AS (SELECT dealer_id, state_clean st, territory te, role ro, channel ch FROM (SELECT * FROM dealers WHERE dealer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY updated_at) = 1)),
x AS (SELECT lab.churn_label, coalesce(st, 'UNKNOWN') st, coalesce(te, 'UNKNOWN') te, coalesce(ro, 'UNKNOWN') ro,
             coalesce(ch, 'UNKNOWN') ch FROM lab LEFT JOIN m USING (dealer_id)),
l AS (SELECT 'state_clean' dimension, st value, churn_label FROM x UNION ALL SELECT 'territory', te, churn_label FROM x
      UNION ALL SELECT 'role', ro, churn_label FROM x UNION ALL SELECT 'channel', ch, churn_label FROM x)
SELECT dimension, value, count(*)::BIGINT dealers, sum(churn_label)::BIGINT churned, sum(churn_label) / count(*) churn_rate
FROM l GROUP BY dimension, value"""

# Reference SQL (DuckDB): service trouble against churn.
SERVICE_CHURN_OVERLAP_SQL = f"""WITH {_DUCK_LABELS},
t AS (SELECT mapped_dealer_id AS dealer_id, count(*) n, avg(csat_score) c FROM service_tickets, b
      WHERE mapped_dealer_id IS NOT NULL AND {duck_date('ticket_date')} <= b.cutoff GROUP BY 1),
x AS (SELECT lab.churn_label, t.n, t.c FROM lab LEFT JOIN t USING (dealer_id)),
g AS (SELECT 'no_tickets' AS "group", churn_label FROM x WHERE n IS NULL
      UNION ALL SELECT 'tickets', churn_label FROM x WHERE n IS NOT NULL
      UNION ALL SELECT 'low_csat', churn_label FROM x WHERE c < 3),
names AS (SELECT unnest(['no_tickets', 'tickets', 'low_csat']) AS "group")
SELECT names."group", count(g.churn_label)::BIGINT AS dealers, coalesce(sum(g.churn_label), 0)::BIGINT AS churned,
  CASE WHEN count(g.churn_label) > 0 THEN sum(g.churn_label) / count(g.churn_label) END AS churn_rate
FROM names LEFT JOIN g USING ("group") GROUP BY names."group"
"""
