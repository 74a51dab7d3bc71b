"""Sales schemes: do dealers buy more in months in which a scheme applies?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.functions.text import NULL_WORDS
from lapsewatch.sources.tables import load


def scheme_uplift(lines: DataFrame) -> DataFrame:
    """Per scheme: mean month with it and without it, over dealers that have both, from
    ``lines(dealer_id, posting_month, scheme_name, net_amount)``.

    A dealer's months without a scheme are its total less its months with it, so months are never
    paired with the schemes that they lack.
    """
    name = F.lower(F.trim(F.translate("scheme_name", "\u00a0", " ")))
    scheme = F.when(~name.isin(*NULL_WORDS, "none"), name)
    parts = lines.groupBy("dealer_id", "posting_month", scheme.alias("scheme_name")).agg(F.coalesce(F.sum("net_amount"), F.lit(0.0)).alias("net"))
    # the parts of a month are few, however many lines it has, so they can meet in one place
    month = Window.partitionBy("dealer_id", "posting_month").orderBy("scheme_name")
    whole = month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    months = parts.select("*", F.sum("net").over(whole).alias("month_net"), (F.row_number().over(month) == 1).alias("first"))
    # rows without a month count in a dealer's total, but as no scheme's month
    known = F.col("dealer_id").isNotNull() & F.col("posting_month").isNotNull()
    each = months.groupBy("dealer_id", "scheme_name").agg(
        F.count_if(known).alias("some"), F.sum(F.when(known, F.col("month_net"))).alias("part"),
        F.count_if("first").alias("begun"), F.sum(F.when(F.col("first"), F.col("month_net"))).alias("begun_net"))
    dealer = Window.partitionBy("dealer_id")
    each = each.select("*", F.sum("begun").over(dealer).alias("months"), F.sum("begun_net").over(dealer).alias("total")).where("scheme_name is not null and some > 0")
    both = F.col("months") > F.col("some")
    means = each.groupBy("scheme_name").agg(
        F.count_if(both).alias("dealers"), F.avg(F.when(both, F.col("part") / F.col("some"))).alias("mean_with"),
        F.avg(F.when(both, (F.col("total") - F.col("part")) / (F.col("months") - F.col("some")))).alias("mean_without"))
    return means.withColumn("uplift", F.col("mean_with") - F.col("mean_without"))


def scheme_purchase_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealers' mean monthly purchases in months with a scheme against months without it."""
    lines = load(spark, data_dir, "invoice_lines").where("dealer_id is not null")
    return scheme_uplift(lines.select("invoice_id", "line_no", "dealer_id", "posting_month", "scheme_name", "net_amount").dropDuplicates(["invoice_id", "line_no"]))


# Reference SQL (DuckDB): months with and without each scheme.
SCHEME_PURCHASE_UPLIFT_SQL = """
WITH p AS (SELECT DISTINCT ON (invoice_id, line_no) *, lower(trim(replace(scheme_name, chr(160), ' '))) s FROM invoice_lines WHERE dealer_id IS NOT NULL),
m AS (SELECT dealer_id, posting_month, coalesce(sum(net_amount), 0) net, list(DISTINCT s) ss FROM p GROUP BY ALL),
k AS (SELECT DISTINCT s FROM p WHERE s NOT IN ('', 'na', 'n/a', '-', 'null', 'none')),
d AS (SELECT k.s, dealer_id, avg(net) FILTER (WHERE coalesce(list_contains(ss, k.s), FALSE)) a, avg(net) FILTER (WHERE NOT coalesce(list_contains(ss, k.s), FALSE)) b
      FROM k, m GROUP BY ALL HAVING a IS NOT NULL AND b IS NOT NULL)
SELECT k.s scheme_name, count(dealer_id)::BIGINT dealers, avg(a) mean_with, avg(b) mean_without, avg(a) - avg(b) uplift FROM k LEFT JOIN d USING (s) GROUP BY 1"""
