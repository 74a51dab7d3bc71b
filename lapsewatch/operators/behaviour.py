"""Behaviour features of dealers: product, category, channel and city mix; timing and regularity.

Distinct counts and concentrations come from one aggregation per field: lines
are combined per (dealer, value) before the shuffle; per-dealer figures then
fall out of a second, much smaller aggregation.  No line is copied, and a hot
dealer is down to one row per distinct value.  All other figures come from the
lines of each dealer and day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_date
from lapsewatch.operators import events as ev
from lapsewatch.operators.invoices import DUCK_EVENTS
from lapsewatch.sources.tables import load


def value_profile(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per (key, field): ``distinct`` non-null values, ``top`` count of the most frequent,
    ``total`` non-null rows and ``repeated`` values seen on more than one row."""
    def profile(field: str) -> DataFrame:
        per_value = rows.where(F.col(field).isNotNull()).groupBy(key, F.col(field).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return per_value.groupBy(key).agg(
            F.count(F.lit(1)).alias("distinct"), F.max("n").alias("top"), F.sum("n").alias("total"),
            F.count_if(F.col("n") > 1).alias("repeated")).withColumn("field", F.lit(field))

    return reduce(DataFrame.unionByName, map(profile, fields))


def _pivot(profile: DataFrame, key: str, fields: list[str], metrics: list[str]) -> DataFrame:
    aggs = [F.first(F.when(F.col("field") == f, F.col(m)), ignorenulls=True).alias(f"{f}__{m}") for f in fields for m in metrics]
    return profile.groupBy(key).agg(*aggs)


def invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with a dealer; ``d`` is the parsed date or NULL."""
    inv = load(spark, data_dir, "invoice_lines")
    return inv.where(F.col("dealer_id").isNotNull()).withColumn("d", parse_date("invoice_date"))


def product_use(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Per dealer of dated ``rows``: ``sku_id__distinct`` products, those ``sku_id__repeated`` on more than one line, and
    ``product_mix_change`` between the halves of the history.

    Dealers have nearly as many products as lines, so this is the dearest grouping; basket and timing features share it.
    """
    half = ev.second_half()
    products = ev.with_bounds(rows, ev.bounds(days)).groupBy("dealer_id", "sku_id").agg(
        F.count(F.lit(1)).alias("n"), F.max((~half).cast("int")).alias("_a"), F.max(half.cast("int")).alias("_b"))
    return products.groupBy("dealer_id").agg(
        F.count("sku_id").alias("sku_id__distinct"), F.count_if(F.col("sku_id").isNotNull() & (F.col("n") > 1)).alias("sku_id__repeated"),
        (1 - F.count_if((F.col("_a") == 1) & (F.col("_b") == 1)) / F.count(F.lit(1))).alias("product_mix_change"))


def compute_basket(rows: DataFrame, days: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """Product, category, channel and city mix; ``days`` and ``products`` are the rows' ``dealer_days`` and ``product_use``, if they are at hand."""
    fields = ["category", "order_source", "city"] + (["sku_id"] if products is None else [])
    prof = _pivot(value_profile(rows, "dealer_id", fields), "dealer_id", fields, ["distinct", "top", "total", "repeated"])
    if products is not None:
        prof = products.drop("product_mix_change").join(prof, "dealer_id", "left")
    if days is None:
        base = rows.groupBy("dealer_id").agg(F.avg("quantity").alias("avg_basket_size"))
    else:
        base = days.groupBy("dealer_id").agg(F.try_divide(F.sum("qty_sum").cast("double"), F.sum("qty_cnt").cast("double")).alias("avg_basket_size"))
    x = base.join(prof, "dealer_id", "left")

    def conc(f):
        return F.coalesce(F.col(f"{f}__top") / F.col(f"{f}__total"), F.lit(1.0))

    return x.select(
        "dealer_id",
        F.coalesce(F.col("sku_id__distinct"), F.lit(0)).alias("basket_diversity"),
        conc("category").alias("category_concentration"),
        F.coalesce(F.col("order_source__distinct"), F.lit(0)).alias("channel_diversity"),
        "avg_basket_size",
        conc("city").alias("region_loyalty"),
        F.coalesce(F.try_divide("sku_id__repeated", "sku_id__distinct"), F.lit(0.0)).alias("repeat_product_rate"),
    )


def basket_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dealer product diversity, category/city concentration, channel diversity, basket size, repeat rate."""
    return compute_basket(invoice_rows(spark, data_dir))


def jaccard_change(rows: DataFrame, key: str, value: str, first_half, second_half, keep_null: bool) -> DataFrame:
    """Per key: 1 - |A∩B|/|A∪B| of the value sets of two row subsets (0 when both empty).

    Two-level: (key, value) flags first, so no set is ever materialised.
    """
    r = rows if keep_null else rows.where(F.col(value).isNotNull())
    flags = r.groupBy(key, value).agg(F.max(first_half.cast("int")).alias("_a"), F.max(second_half.cast("int")).alias("_b"))
    agg = flags.groupBy(key).agg(F.count_if((F.col("_a") == 1) & (F.col("_b") == 1)).alias("_i"),
                                 F.count_if((F.col("_a") == 1) | (F.col("_b") == 1)).alias("_u"))
    return agg.select(key, F.when(F.col("_u") == 0, F.lit(0.0)).otherwise(1 - F.col("_i") / F.col("_u")).alias("jaccard_change"))


def compute_timing(rows: DataFrame, days: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """Season, weekend, trend and regularity; ``days`` and ``products`` are the rows' ``dealer_days`` and ``product_use``, if they are at hand."""
    b = ev.bounds(rows if days is None else days)
    # rows without a date are one more day of their dealer
    days = ev.daily(rows, sums={"amt": "net_amount"}) if days is None else days
    h2 = F.col("d").isNotNull() & ev.second_half()
    h1 = F.col("d").isNotNull() & ~ev.second_half()
    peak = F.month("d").isin(11, 12, 1)
    weekend = F.dayofweek("d").isin(1, 7)
    agg = ev.with_bounds(days, b).groupBy("dealer_id").agg(
        F.sum("n").alias("_rows"),
        F.sum(F.when(peak, F.col("n")).otherwise(0)).alias("_peak"),
        F.sum(F.when(weekend, F.col("n")).otherwise(0)).alias("_wkend"),
        F.sum(F.when(h2, F.col("amt_sum"))).alias("_a2"), F.sum(F.when(h2, F.col("amt_cnt"))).alias("_c2"),
        F.sum(F.when(h1, F.col("amt_sum"))).alias("_a1"), F.sum(F.when(h1, F.col("amt_cnt"))).alias("_c1"),
    )

    def half_mean(a, c):
        return F.when(F.col(c) > 0, F.col(a) / F.col(c)).otherwise(0.0)

    agg = agg.select(
        "dealer_id",
        (F.col("_peak") / F.greatest(F.col("_rows") - F.col("_peak"), F.lit(1))).alias("peak_vs_offpeak_ratio"),
        (F.col("_wkend") / F.greatest(F.col("_rows") - F.col("_wkend"), F.lit(1))).alias("weekend_vs_weekday"),
        (half_mean("_a2", "_c2") - half_mean("_a1", "_c1")).alias("order_size_trend"),
    )
    if products is None:
        mix = jaccard_change(ev.with_bounds(rows.where(F.col("d").isNotNull()), b), "dealer_id", "sku_id", h1, h2, keep_null=True) \
            .withColumnRenamed("jaccard_change", "product_mix_change")
    else:
        mix = products.select("dealer_id", "product_mix_change")
    gaps = ev.gap_stats(days.where(F.col("d").isNotNull())).select(
        "dealer_id", "gap_max",
        F.when(F.col("rows") < 3, F.lit(None).cast("double"))
         .when(F.col("gap_mean") == 0, F.lit(1.0))
         .otherwise(F.greatest(F.lit(0.0), 1 - F.col("gap_std") / F.col("gap_mean"))).alias("purchase_regularity"))
    out = agg.join(mix, "dealer_id", "left").join(gaps, "dealer_id", "left")
    return out.select("dealer_id", "peak_vs_offpeak_ratio", "weekend_vs_weekday", "order_size_trend",
                      F.coalesce("product_mix_change", F.lit(0.0)).alias("product_mix_change"),
                      F.col("gap_max").alias("max_gap"), "purchase_regularity")


def timing_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dealer peak-season and weekend ratios, order-size trend, product-mix change, longest gap, regularity."""
    return compute_timing(invoice_rows(spark, data_dir))


# Reference SQL (DuckDB): basket behaviour features.
BASKET_BEHAVIOUR_FEATURES_SQL = """
WITH r AS (SELECT * FROM invoice_lines WHERE dealer_id IS NOT NULL),
cat AS (SELECT dealer_id, max(n) / sum(n) c FROM (SELECT dealer_id, category, count(*) n FROM r WHERE category IS NOT NULL GROUP BY ALL) GROUP BY 1),
cty AS (SELECT dealer_id, max(n) / sum(n) c FROM (SELECT dealer_id, city, count(*) n FROM r WHERE city IS NOT NULL GROUP BY ALL) GROUP BY 1),
sku AS (SELECT dealer_id, avg(CASE WHEN n > 1 THEN 1.0 ELSE 0.0 END) rp FROM (SELECT dealer_id, sku_id, count(*) n FROM r WHERE sku_id IS NOT NULL GROUP BY ALL) GROUP BY 1),
base AS (SELECT dealer_id, count(DISTINCT sku_id)::BIGINT basket_diversity, count(DISTINCT order_source)::BIGINT channel_diversity,
                avg(quantity) avg_basket_size FROM r GROUP BY 1)
SELECT base.dealer_id, basket_diversity, coalesce(cat.c, 1.0) category_concentration, channel_diversity, avg_basket_size,
  coalesce(cty.c, 1.0) region_loyalty, coalesce(sku.rp, 0.0) repeat_product_rate
FROM base LEFT JOIN cat USING (dealer_id) LEFT JOIN cty USING (dealer_id) LEFT JOIN sku USING (dealer_id)
"""

# Reference SQL (DuckDB): timing behaviour features.
TIMING_BEHAVIOUR_FEATURES_SQL = f"""
WITH {DUCK_EVENTS},
r AS (SELECT * FROM ev),
b AS (SELECT min(d) t_min, max(d) t_max FROM e),
h AS (SELECT r.*, CASE WHEN d IS NULL THEN NULL
        WHEN 2*(d - DATE '1970-01-01') >= (b.t_min - DATE '1970-01-01') + (b.t_max - DATE '1970-01-01') THEN 2 ELSE 1 END AS half FROM r, b),
base AS (SELECT dealer_id,
   count(*) FILTER (WHERE month(d) IN (11, 12, 1)) / greatest(count(*) - count(*) FILTER (WHERE month(d) IN (11, 12, 1)), 1) AS peak_vs_offpeak_ratio,
   count(*) FILTER (WHERE dayofweek(d) IN (0, 6)) / greatest(count(*) - count(*) FILTER (WHERE dayofweek(d) IN (0, 6)), 1) AS weekend_vs_weekday,
   coalesce(avg(net_amount) FILTER (WHERE half = 2), 0) - coalesce(avg(net_amount) FILTER (WHERE half = 1), 0) AS order_size_trend
  FROM h GROUP BY dealer_id),
sets AS (SELECT dealer_id, sku_id, max(CASE WHEN half = 1 THEN 1 ELSE 0 END) a, max(CASE WHEN half = 2 THEN 1 ELSE 0 END) bb
         FROM h WHERE half IS NOT NULL GROUP BY dealer_id, sku_id),
mix AS (SELECT dealer_id, CASE WHEN sum(CASE WHEN a = 1 OR bb = 1 THEN 1 ELSE 0 END) = 0 THEN 0.0
          ELSE 1 - sum(CASE WHEN a = 1 AND bb = 1 THEN 1 ELSE 0 END) / sum(CASE WHEN a = 1 OR bb = 1 THEN 1 ELSE 0 END) END AS pm
        FROM sets GROUP BY dealer_id),
g AS (SELECT dealer_id, d - lag(d) OVER (PARTITION BY dealer_id ORDER BY d) AS gap FROM e),
gs AS (SELECT dealer_id, count(*) n, max(gap) mx, avg(gap) mean, stddev_samp(gap) sd FROM g GROUP BY dealer_id)
SELECT base.*, coalesce(mix.pm, 0.0) AS product_mix_change,
  CASE WHEN gs.n >= 2 THEN gs.mx END::INTEGER AS max_gap,
  CASE WHEN gs.n IS NULL OR gs.n < 3 THEN NULL WHEN gs.mean = 0 THEN 1.0 ELSE greatest(0.0, 1 - gs.sd / gs.mean) END AS purchase_regularity
FROM base LEFT JOIN mix USING (dealer_id) LEFT JOIN gs USING (dealer_id)
"""
