"""Small frames built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F


def events(spark, rows, amount_type="DOUBLE"):
    """(dealer_id, date text, amount) rows -> dated events (dealer_id, d, net_amount)."""
    df = spark.createDataFrame(rows, f"dealer_id BIGINT, day STRING, net_amount {amount_type}")
    return df.withColumn("d", F.to_date("day")).drop("day")


def by_key(df, key="dealer_id"):
    return {r[key]: r for r in df.collect()}


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
