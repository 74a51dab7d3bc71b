"""Cleaning of the raw exports: re-exported copies, unusable rows, repeated master records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import duck_date, parse_date
from lapsewatch.functions.text import ACTIVE_STATUS_WORDS, clean_label, duck_number, in_words, parse_number
from lapsewatch.operators.secondary import first_records
from lapsewatch.session import write_table
from lapsewatch.sources.tables import load

CLEAN_INVOICE_COLUMNS = ["invoice_id", "line_no", "dealer_id", "invoice_day", "sku_id", "category", "quantity", "net_amount",
                         "order_source", "city", "loaded_at"]


def checked_lines(inv: DataFrame) -> DataFrame:
    """Lines with ``invoice_day``, ``quarantine_reason`` (no_dealer, bad_date or null) and a ``row_hash`` of all they hold.

    What only quarantined lines keep is null in usable ones, so the search for copies does not move it.
    """
    row_hash = F.xxhash64(*[c for c in inv.columns if c not in ("invoice_id", "line_no")])
    reason = F.when(F.col("dealer_id").isNull(), "no_dealer").when(F.col("invoice_day").isNull(), "bad_date")
    x = inv.withColumns({"row_hash": row_hash, "invoice_day": parse_date("invoice_date")}).withColumn("quarantine_reason", reason)
    return x.withColumns({c: F.when(F.col("quarantine_reason").isNotNull(), F.col(c)) for c in inv.columns if c not in CLEAN_INVOICE_COLUMNS})


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per (invoice_id, line_no) of ``checked_lines``: the earliest-loaded copy (copies are identical)."""
    # earliest load wins; a hash of the whole row breaks ties, so reruns pick the same copy
    order = ["loaded_at", "row_hash"]
    others = [c for c in lines.columns if c not in ("invoice_id", "line_no", *order)]
    return (lines.groupBy("invoice_id", "line_no")
                 .agg(F.min(F.struct(*order, *others)).alias("r"))
                 .select("invoice_id", "line_no", "r.*").select(*lines.columns).drop("row_hash"))


def split_usable(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of ``checked_lines``: usable lines typed; the rest with its reason."""
    clean = (lines.where(F.col("quarantine_reason").isNull())
                  .withColumn("category", clean_label("category")).withColumn("order_source", clean_label("order_source"))
                  .select(*CLEAN_INVOICE_COLUMNS))
    quarantine = lines.where(F.col("quarantine_reason").isNotNull()).drop("invoice_day")
    return clean, quarantine


def invoice_clean_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop re-exported copies, quarantine lines without dealer or date, write the clean typed table."""
    # written once: both tables come from it, and each would search for copies again
    lines = write_table(dedup_lines(checked_lines(load(spark, data_dir, "invoice_lines"))), spark, "invoice_lines_once")
    clean, quarantine = split_usable(lines)
    write_table(quarantine, spark, "invoice_quarantine")
    return write_table(clean, spark, "invoice_clean")


def dealer_master(dealers: DataFrame) -> DataFrame:
    chosen = first_records(dealers)
    return chosen.select("dealer_id", parse_date("onboarded_date").alias("onboarded_day"),
                         parse_number("credit_limit").alias("credit_limit_value"),
                         in_words("current_status", ACTIVE_STATUS_WORDS).alias("status_active"),
                         "territory", "state_clean", "role", F.col("n_records").cast("long"))


def dealer_master_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per dealer (the first recorded version) with parsed onboarding date, credit limit, active flag."""
    return write_table(dealer_master(load(spark, data_dir, "dealers")), spark, "dealer_master")


# Reference SQL (DuckDB): clean invoice lines.
INVOICE_CLEAN_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (invoice_id, line_no) * FROM invoice_lines ORDER BY invoice_id, line_no, loaded_at),
x AS (SELECT *, {duck_date('invoice_date')} invoice_day FROM d)
SELECT invoice_id, line_no, dealer_id, invoice_day, sku_id,
  CASE WHEN category IS NULL OR lower(trim(category)) IN ('', 'na', 'n/a', '-', 'null') THEN NULL ELSE trim(category) END category,
  quantity, net_amount,
  CASE WHEN order_source IS NULL OR lower(trim(order_source)) IN ('', 'na', 'n/a', '-', 'null') THEN NULL ELSE trim(order_source) END order_source,
  city, loaded_at
FROM x WHERE dealer_id IS NOT NULL AND invoice_day IS NOT NULL
"""

# Reference SQL (DuckDB): deduplicated dealer master.
DEALER_MASTER_DEDUP_SQL = f"""
WITH n AS (SELECT dealer_id, count(*)::BIGINT n_records FROM dealers WHERE dealer_id IS NOT NULL GROUP BY dealer_id),
c AS (SELECT f.dealer_id, onboarded_date ob, credit_limit cl, current_status st, territory, state_clean, "role", n_records
      FROM (SELECT * FROM dealers WHERE dealer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY updated_at) = 1) f JOIN n USING (dealer_id))
SELECT dealer_id, {duck_date('ob')} onboarded_day, {duck_number('cl')} credit_limit_value,
  CAST(coalesce(lower(trim(st)) IN ('active', 'valid', 'approved', 'yes', '1'), false) AS INTEGER) status_active,
  territory, state_clean, "role", n_records FROM c
"""
