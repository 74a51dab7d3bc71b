"""Dated invoice lines: the event stream most dealer features and all labels come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import duck_date, parse_date
from lapsewatch.operators.events import dated
from lapsewatch.session import write_table
from lapsewatch.sources.tables import load


def invoice_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with a dealer and a parsed ``invoice_date`` (as ``d``); copies count."""
    return dated(load(spark, data_dir, "invoice_lines"), "dealer_id", "invoice_date")


#: What dealer features are computed from, besides the dealer and the date.
FEATURE_COLUMNS = ("quantity", "net_amount", "sku_id", "category", "order_source", "city")


def dated_lines(lines: DataFrame, every_column: bool = False) -> DataFrame:
    """Invoice lines with a dealer and a parsed date ``d``, written once: a feature matrix reads them many times,
    and parsing the date text costs more than all its sums.

    Only ``FEATURE_COLUMNS`` are kept, or all columns for features that a caller defines.
    """
    # lines without a date are left out on reading: a filter before writing would parse every date text twice
    parsed = lines.where(F.col("dealer_id").isNotNull()).withColumn("d", parse_date("invoice_date"))
    kept = parsed if every_column else parsed.select("dealer_id", "d", *FEATURE_COLUMNS)
    return write_table(kept, lines.sparkSession, "dated_lines").where(F.col("d").isNotNull())


def purchases(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Dealer, date ``d`` and ``columns`` of each invoice line; a re-exported copy of a line counts once."""
    lines = invoice_events(spark, data_dir).select("invoice_id", "line_no", "dealer_id", "d", *columns)
    return lines.dropDuplicates(["invoice_id", "line_no"]).drop("invoice_id", "line_no")


# DuckDB CTE text for the same rows, shared by the SQL checks.
DUCK_EVENTS = (
    "ev AS (SELECT *, " + duck_date("invoice_date") + " AS d FROM invoice_lines WHERE dealer_id IS NOT NULL),"
    " e AS (SELECT * FROM ev WHERE d IS NOT NULL)"
)

# The same with every line once.
DUCK_PURCHASES = DUCK_EVENTS + ", p AS (SELECT DISTINCT ON (invoice_id, line_no) * FROM e)"
