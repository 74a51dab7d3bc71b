"""Loading source tables from a data folder with their declared schemas (parquet or CSV exports)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.schemas import SCHEMAS, SOURCE_KINDS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def _format_of(data_dir: str, name: str) -> str:
    """Parquet unless only a CSV export of ``name`` is present on a local path."""
    if "://" in data_dir:
        return "parquet"
    if not os.path.exists(table_path(data_dir, name)) and os.path.exists(table_path(data_dir, name, "csv")):
        return "csv"
    return "parquet"


def load(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read source ``name`` from ``data_dir`` with its declared schema.

    CSV exports are read with a header and the same declared schema (never
    inferred); values that do not fit a declared numeric or time type become NULL.
    """
    fmt = fmt or _format_of(data_dir, name)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(table_path(data_dir, name, "csv"))
    return reader.parquet(table_path(data_dir, name))


def load_sources(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> dict[str, tuple[str, DataFrame]]:
    """Several sources at once: name -> (declared kind, DataFrame)."""
    return {n: (SOURCE_KINDS.get(n, "other"), load(spark, data_dir, n)) for n in (names or list(SCHEMAS))}
