"""Typed ingest of the raw exports and a parse report per text column.

Each source is read with its declared schema and written as a typed table
with ``<column>_value`` (DATE or DOUBLE) next to every date or number text
column; the report counts blank, parsed and failed values per column from
the written tables in one aggregate per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import duck_date, parse_date
from lapsewatch.functions.text import duck_blank, duck_number, is_blank, parse_number
from lapsewatch.session import write_table
from lapsewatch.sources.schemas import DATE_TEXT_COLUMNS, NUMBER_TEXT_COLUMNS, SCHEMAS
from lapsewatch.sources.tables import load

# (source, column, kind) of every parsed text column, in report order.
PARSED_COLUMNS = [
    ("invoice_lines", "invoice_date", "date"), ("dealers", "onboarded_date", "date"), ("dealers", "credit_limit", "number"),
    ("field_visits", "visit_date", "date"), ("field_visits", "minutes_spent", "number"), ("field_visits", "order_booked", "number"),
    ("claims", "claim_date", "date"), ("loyalty_ledger", "activity_date", "date"), ("loyalty_ledger", "enrolled_on", "date"),
    ("service_tickets", "ticket_date", "date"), ("service_tickets", "resolved_date", "date"),
    ("credit_snapshots", "last_payment_date", "date"),
]


def typed(df: DataFrame, source: str) -> DataFrame:
    """Adds parsed ``<col>_value`` columns next to the raw text of ``source``."""
    out = df
    for c in DATE_TEXT_COLUMNS.get(source, ()):
        out = out.withColumn(f"{c}_value", parse_date(c))
    for c in NUMBER_TEXT_COLUMNS.get(source, ()):
        out = out.withColumn(f"{c}_value", parse_number(c))
    return out


def parse_report(df: DataFrame, source: str, columns: list[str]) -> DataFrame:
    aggs = []
    for c in columns:
        blank = is_blank(c)
        aggs += [F.count_if(blank).alias(f"b__{c}"), F.count_if(~blank & F.col(f"{c}_value").isNotNull()).alias(f"p__{c}")]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(source).alias("source"), F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                 F.col(f"b__{c}").alias("blank"), F.col(f"p__{c}").alias("parsed")) for c in columns])).alias("r")
    ).select("r.*").withColumn("failed", F.col("rows") - F.col("blank") - F.col("parsed"))


def source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eight exports with declared schemas, write typed tables, and write the parse report."""
    reports = []
    for source in SCHEMAS:
        written = write_table(typed(load(spark, data_dir, source), source), spark, f"typed/{source}")
        cols = [c for s, c, _ in PARSED_COLUMNS if s == source]
        if cols:
            reports.append(parse_report(written, source, cols))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return write_table(report, spark, "parse_report")


# Reference SQL (DuckDB): parse report.
SOURCE_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}' source, '{c}' \"column\", count(*)::BIGINT \"rows\", count(*) FILTER (WHERE {duck_blank(c)})::BIGINT blank, "
    f"count(*) FILTER (WHERE NOT {duck_blank(c)} AND {duck_date(c) if k == 'date' else duck_number(c)} IS NOT NULL)::BIGINT parsed, "
    f"(count(*) - count(*) FILTER (WHERE {duck_blank(c)}) - count(*) FILTER (WHERE NOT {duck_blank(c)} AND "
    f"{duck_date(c) if k == 'date' else duck_number(c)} IS NOT NULL))::BIGINT failed FROM {s}"
    for s, c, k in PARSED_COLUMNS)
