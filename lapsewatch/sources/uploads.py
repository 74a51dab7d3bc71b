"""Uploaded CSV extracts: read as text, profiled, typed by their values and kept as typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_date
from lapsewatch.session import write_table
from lapsewatch.sources.profile import PREFIX_ROWS, date_evidence, semantic_type, value_counts

#: Fields that mean "no value"; an empty field does as well.
NULL_FIELDS = ("", "NA", "N/A", "null")
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: A date may be followed by a time of day.
TIME = r"[T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file, or a folder of parts, with a header; all columns are text and fields without a value null.

    Fields in quotes may hold commas, quotes (doubled) and line breaks, so a single file is read by one task:
    large extracts should come in parts.
    """
    if not path.rstrip("/").endswith(".csv"):
        raise ValueError(f"not a .csv file: {path}")
    rows = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows.select(*[F.when(~F.col(f"`{c}`").isin(*NULL_FIELDS), F.col(f"`{c}`")).alias(c) for c in rows.columns])


def is_moment(text: Column) -> Column:
    """Whether trimmed text is a date, with or without a time."""
    return parse_date(F.regexp_replace(F.trim(text), TIME, "")).isNotNull()


def extract_values(rows: DataFrame, source: str) -> DataFrame:
    """``value_counts`` of the extract, written once: nearly all that is asked of it follows from them."""
    return write_table(value_counts(rows, rows.columns), rows.sparkSession, f"upload_values/{source}")


def first_rows(rows: DataFrame) -> DataFrame:
    """The first rows of the extract's first part in their order; none if that part is empty."""
    # only that part is opened, by one task, which stops at the limit
    first = min(rows.inputFiles()).replace("file:///", "file:/")
    return rows.where(F.col("_metadata.file_path") == first).limit(PREFIX_ROWS)


def column_facts(values: DataFrame) -> list[Row]:
    """Counts of each column, and whether it is ``numeric`` or ``timed`` (some value ends in a time of day), from its ``value_counts``."""
    text = F.col("value")
    return values.groupBy("column").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(text.isNull(), F.col("n"))), F.lit(0)).alias("null_count"), F.count("value").alias("as_written"),
        F.coalesce(F.bool_and(text.rlike(NUMBER)), F.lit(False)).alias("numeric"), F.coalesce(F.bool_or(F.trim(text).rlike(TIME)), F.lit(False)).alias("timed")).collect()


def profile_extract(rows: DataFrame, source: str, values: DataFrame | None = None, facts: list[Row] | None = None) -> DataFrame:
    """``source, column, n_rows, null_count, n_distinct, semantic`` for each column of ``read_extract``.

    ``values`` and ``facts`` are its ``extract_values`` and their ``column_facts``, if at hand.
    """
    # all but the order of a few columns follows from the distinct values
    values = extract_values(rows, source) if values is None else values
    facts = column_facts(values) if facts is None else facts
    counts = rows.sparkSession.createDataFrame(facts, "column string, n_rows long, null_count long, as_written long, numeric boolean, timed boolean")
    numeric = [r["column"] for r in facts if r["numeric"]]
    others = [c for c in rows.columns if c not in numeric]
    numbers = values.where(F.col("value").isNotNull() & F.col("column").isin(numeric))
    different = numbers.select("column", (F.col("value").cast("double") + 0.0).alias("number")).distinct().groupBy("column").agg(F.count("number").alias("_numbers"))
    # parts are numbered in their order, and one task reads all of a part
    order = F.struct(F.col("_file"), F.col("_row"))
    placed = rows.withColumn("_file", F.input_file_name()).withColumn("_row", F.monotonically_increasing_id())
    evidence = date_evidence(placed, others, order, lambda c: c.isNotNull(), is_moment, values.where(F.col("column").isin(others)), first_rows(rows))
    x = counts.join(different, "column", "left").join(evidence, "column", "left").withColumn(
        "n_distinct", F.coalesce("_numbers", "as_written"))
    kind = semantic_type(F.col("numeric"), F.lit(False), F.col("n_rows"), F.col("n_distinct"))
    return x.select(F.lit(source).alias("source"), "column", "n_rows", "null_count", "n_distinct", kind.alias("semantic"))


def typed_extract(rows: DataFrame, types: Mapping[str, str], facts: list[Row] | None = None) -> DataFrame:
    """The extract with numbers as DOUBLE, dates as DATE (or TIMESTAMP_NTZ where any has a time) and all else as text.

    ``facts`` are its ``column_facts``, if at hand.
    """
    moments = [c for c, kind in types.items() if kind == "datetime"]
    if moments and facts is None:
        facts = column_facts(value_counts(rows, moments))
    timed = {r["column"] for r in facts or () if r["timed"]}
    def typed(c: str) -> Column:
        text = F.col(f"`{c}`")
        if types.get(c) == "numeric":
            return text.cast("double")
        if c not in moments:
            return text
        day = parse_date(F.regexp_replace(F.trim(text), TIME, ""))
        clock = F.coalesce(F.regexp_extract(F.trim(text), r"[T ]([0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)", 1), F.lit(""))
        return F.concat_ws(" ", day.cast("string"), F.when(clock != "", clock)).try_cast("timestamp_ntz") if c in timed else day
    return rows.select(*[typed(c).alias(c) for c in rows.columns])


def profile_uploads(spark: SparkSession, extracts: Mapping[str, str]) -> DataFrame:
    """Profile and type the CSV extracts given as name to path, and write each as a typed table."""
    profiles = []
    for source, path in extracts.items():
        rows = read_extract(spark, path)
        values = extract_values(rows, source)
        facts = column_facts(values)
        profile = write_table(profile_extract(rows, source, values, facts), spark, f"upload_profiles/{source}")
        write_table(typed_extract(rows, {r["column"]: r["semantic"] for r in profile.collect()}, facts), spark, f"uploads/{source}")
        profiles.append(profile)
    out = profiles[0]
    for profile in profiles[1:]:
        out = out.unionByName(profile)
    return out
