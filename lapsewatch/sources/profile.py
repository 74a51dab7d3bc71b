"""Column profiles, semantic type inference, counters, date ranges and previews of the sources.

Profiles are ONE aggregate per source (all columns at once).  Checks that
need "the first values in file order" read a small prefix of the file (by
``_metadata.row_index``); only columns too sparse to show their first values
in that prefix are ranked exactly, and then only their non-null values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.functions.dates import duck_date, parse_date
from lapsewatch.functions.text import NULL_WORDS
from lapsewatch.operators.ranking import exact_rank
from lapsewatch.session import write_table
from lapsewatch.sources.schemas import EVENT_DATES, SOURCE_KINDS
from lapsewatch.sources.tables import load

ALL_SOURCES = ["invoice_lines", "dealers", "sku_catalog", "field_visits", "claims", "loyalty_ledger", "service_tickets",
               "credit_snapshots"]
UPLOAD_SOURCES = ["invoice_lines", "dealers", "field_visits", "claims", "loyalty_ledger", "service_tickets"]
# Null words of the upload rules ('-' is an ordinary value there).
UPLOAD_NULL_WORDS = ("", "na", "n/a", "null")
FIRST_VALUES = 20
PREFIX_ROWS = 2000


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType))


def _is_integer(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def _is_temporal(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType))


def with_file_order(df: DataFrame) -> DataFrame:
    """Adds ``_file`` and ``_row`` (row index in the file): file order, stable across runs."""
    return df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))


def first_values(df: DataFrame, columns: list[str], keep=None, k: int = FIRST_VALUES) -> DataFrame:
    """(column, value) for the first ``k`` values of each column in file order that pass ``keep``
    (default: non-null).  Values are cast to string."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column STRING, value STRING, _file STRING, _row LONG")
    keep = keep or (lambda c: c.isNotNull())
    ordered = with_file_order(df)

    def explode(frame):
        return frame.select("_file", "_row", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"), keep(F.col(c)).alias("ok")) for c in columns
        ])).alias("kv")).select("_file", "_row", "kv.column", "kv.value", "kv.ok").where(F.col("ok"))

    long = explode(ordered)
    first_file = ordered.agg(F.min("_file").alias("_f0"))
    # the prefix is cut before exploding, so only PREFIX_ROWS rows per column are expanded
    in_prefix = explode(ordered.where(F.col("_row") < PREFIX_ROWS).crossJoin(F.broadcast(first_file))
                        .where(F.col("_file") == F.col("_f0")).drop("_f0"))
    dense = {r["column"] for r in in_prefix.groupBy("column").count().where(F.col("count") >= k).collect()}
    from pyspark.sql import Window
    w = Window.partitionBy("column").orderBy("_row")
    parts = [in_prefix.where(F.col("column").isin(*dense)).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
             .select("column", "value", "_file", "_row")] if dense else []
    sparse = [c for c in columns if c not in dense]
    if sparse:
        ranked = exact_rank(long.where(F.col("column").isin(*sparse)), [F.col("_file"), F.col("_row")], ["column"], "_r")
        parts.append(ranked.where(F.col("_r") <= k).select("column", "value", "_file", "_row"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_like_columns(df: DataFrame, keep=None, month_first: bool = False) -> DataFrame:
    """Per text column: ``first_ok`` = its first 20 kept values exist and all parse as dates."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    fv = first_values(df, text_cols, keep)
    return fv.groupBy("column").agg(
        (F.count(F.lit(1)) > 0).alias("_any"),
        F.min(parse_date("value", month_first).isNotNull().cast("int")).alias("_all")).select(
        "column", (F.col("_any") & (F.col("_all") == 1)).alias("first_ok"))


def basic_profile(df: DataFrame, source: str) -> DataFrame:
    """Per column: dtype, rows, null_count, distinct_count (exact) from one long-form aggregation."""
    cols = df.columns

    def as_text(c):
        # +0.0 folds -0.0 into 0.0 so equal numbers give equal text
        dt = df.schema[c].dataType
        col = F.col(c) + F.lit(0.0) if isinstance(dt, (T.FloatType, T.DoubleType)) else F.col(c)
        return col.cast("string")

    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), as_text(c).alias("value")) for c in cols])).alias("kv")).select("kv.*")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    prof = per_value.groupBy("column").agg(
        F.sum("_n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))
    types = df.sparkSession.createDataFrame([(c, df.schema[c].dataType.simpleString(), i) for i, c in enumerate(cols)],
                                            "column STRING, dtype STRING, _pos INT")
    return types.join(prof, "column").withColumn("source", F.lit(source))


def _temporal_names(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if _is_temporal(f.dataType)]


def semantic_rule(dtype_numeric: Column, temporal: Column, date_text: Column, rows: Column, nulls: Column, distinct: Column) -> Column:
    return (F.when(dtype_numeric, "numeric").when(temporal | date_text, "datetime").when(nulls == rows, "text")
             .when((distinct / rows < 0.05) & (distinct < 50), "categorical").otherwise("text"))


def profile_source(spark: SparkSession, df: DataFrame, source: str) -> DataFrame:
    prof = basic_profile(df, source)
    dl = date_like_columns(df)
    x = prof.join(dl, "column", "left")
    numeric = {f.name for f in df.schema.fields if _is_numeric(f.dataType)}
    temporal = set(_temporal_names(df))
    num_col = F.col("column").isin(*numeric) if numeric else F.lit(False)
    tmp_col = F.col("column").isin(*temporal) if temporal else F.lit(False)
    sem = semantic_rule(num_col, tmp_col, F.coalesce("first_ok", F.lit(False)) & (F.col("null_count") < F.col("rows")),
                        F.col("rows"), F.col("null_count"), F.col("distinct_count"))
    x = x.withColumn("semantic", sem)
    dcols = [c for c in df.columns if c in temporal or isinstance(df.schema[c].dataType, T.StringType)]
    rng = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 (F.to_date(F.col(c)) if c in temporal else parse_date(c, month_first=False)).alias("d")) for c in dcols
    ])).alias("kv")).select("kv.*").groupBy("column").agg(F.min("d").alias("min_date"), F.max("d").alias("max_date")) if dcols else None
    if rng is not None:
        x = x.join(rng, "column", "left")
    else:
        x = x.withColumn("min_date", F.lit(None).cast("date")).withColumn("max_date", F.lit(None).cast("date"))
    is_dt = F.col("semantic") == "datetime"
    return x.select("source", "column", "dtype", F.col("rows").cast("long"), F.col("null_count").cast("long"),
                    F.col("distinct_count").cast("long"), "semantic",
                    F.when(is_dt, F.col("min_date")).alias("min_date"), F.when(is_dt, F.col("max_date")).alias("max_date"), "_pos")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage type, nulls, exact distinct values, semantic type and date range of every column of every source."""
    parts = [profile_source(spark, load(spark, data_dir, s), s) for s in ALL_SOURCES]
    return write_table(_union(parts).drop("_pos"), spark, "column_profile")


def _cells(rows: DataFrame, columns: list[str], *others: Column) -> DataFrame:
    """``column, value`` of each cell, with ``others`` of its row."""
    kinds = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in columns]))
    return rows.select(*others, kinds.alias("kv")).select("*", "kv.*").drop("kv")


def value_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``column, value, n``: how often each text column has each value, null included."""
    return _cells(rows, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def date_evidence(rows: DataFrame, columns: list[str], order: Column, is_value, is_date, values: DataFrame | None = None,
                  beginning: DataFrame | None = None) -> DataFrame:
    """Per text column: ``_values`` that count, ``_bad`` ones that are no date, and ``_led`` values before the first of these.

    ``order`` gives the order of the rows, ``values`` their ``value_counts`` if at hand.  Each distinct value is parsed once;
    only columns with dates and other values need the order.  ``beginning`` are the first rows in their order, if at hand:
    they settle most of these columns.  With it, ``_led`` may end at any number from ``FIRST_VALUES`` on.
    """
    schema = "column string, _values long, _bad long, _led long"
    if not columns:
        return rows.sparkSession.createDataFrame([], schema)
    known = (value_counts(rows, columns) if values is None else values).where(is_value(F.col("value"))).withColumn("_date", is_date(F.col("value")))
    found = known.groupBy("column").agg(F.sum("n").alias("_values"), F.sum(F.when(~F.col("_date"), F.col("n")).otherwise(0)).alias("_bad")).collect()
    mixed = [r["column"] for r in found if 0 < r["_bad"] < r["_values"]]
    settled = _leading_dates(beginning, mixed, is_value, is_date) if mixed and beginning is not None else {}
    evidence = rows.sparkSession.createDataFrame([(*r, settled.get(r["column"], 0)) for r in found], schema)
    open_columns = [c for c in mixed if c not in settled]
    if not open_columns:
        return evidence
    placed = _cells(rows, open_columns, order.alias("_order")).where(is_value(F.col("value")))
    firsts = placed.where(~is_date(F.col("value"))).groupBy("column").agg(F.min("_order").alias("_first"))
    led = placed.join(F.broadcast(firsts), "column").groupBy("column").agg(F.count_if(F.col("_order") < F.col("_first")).alias("_counted"))
    return evidence.join(led, "column", "left").withColumn("_led", F.coalesce("_counted", "_led")).drop("_counted")


def _leading_dates(beginning: DataFrame, columns: list[str], is_value, is_date) -> dict[str, int]:
    """Dates before the first other value, for the columns that show it, or ``FIRST_VALUES`` dates, in these few rows."""
    rows = beginning.select(*[F.when(is_value(F.col(f"`{c}`")), is_date(F.col(f"`{c}`"))) for c in columns]).collect()
    settled = {}
    for i, c in enumerate(columns):
        dates = [r[i] for r in rows if r[i] is not None]
        if False in dates or len(dates) >= FIRST_VALUES:
            settled[c] = dates.index(False) if False in dates else len(dates)
    return settled


def semantic_type(numeric: Column, temporal: Column, rows: Column, distinct: Column) -> Column:
    """Type of a column with ``date_evidence``: text that starts with dates but is not all dates stays text."""
    few = (distinct / rows < 0.05) & (distinct < 50)
    return (F.when(numeric, "numeric").when(temporal, "datetime").when(F.coalesce("_values", F.lit(0)) == 0, "text").when(F.col("_bad") == 0, "datetime")
             .when(F.col("_led") >= FIRST_VALUES, "text").when(few, "categorical").otherwise("text"))


def upload_types(df: DataFrame, source: str) -> DataFrame:
    """Rows, distinct values and semantic type of each column of one uploaded table."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    numeric, temporal = [f.name for f in df.schema.fields if _is_numeric(f.dataType)], _temporal_names(df)
    evidence = date_evidence(with_file_order(df), text, F.struct("_file", "_row"),
                             lambda c: c.isNotNull() & ~F.lower(F.trim(c)).isin(*UPLOAD_NULL_WORDS), lambda c: parse_date(c).isNotNull())
    x = basic_profile(df, source).join(evidence, "column", "left")
    kind = semantic_type(F.col("column").isin(numeric), F.col("column").isin(temporal), F.col("rows"), F.col("distinct_count"))
    return x.select("source", "column", F.col("rows").cast("long").alias("n_rows"), F.col("distinct_count").cast("long").alias("n_distinct"), kind.alias("semantic"))


def upload_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semantic type of each column by the upload rules (numeric, datetime, categorical or text)."""
    return _union([upload_types(load(spark, data_dir, s), s) for s in UPLOAD_SOURCES])


def analysis_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis type of each invoice column by the field-engine thresholds."""
    df = load(spark, data_dir, "invoice_lines").drop("dealer_id")
    prof = basic_profile(df, "invoice_lines")
    x = prof.join(date_like_columns(df), "column", "left")
    numeric = {f.name for f in df.schema.fields if _is_numeric(f.dataType)}
    temporal = set(_temporal_names(df))
    num_col = F.col("column").isin(*numeric) if numeric else F.lit(False)
    tmp_col = F.col("column").isin(*temporal) if temporal else F.lit(False)
    n, d = F.col("rows"), F.col("distinct_count")
    dtype = (F.when(num_col & (d < 10) & (d / n < 0.001), "categorical").when(num_col, "numeric")
              .when(tmp_col | F.coalesce("first_ok", F.lit(False)), "datetime")
              .when((d / n > 0.5) & (d > 100), "text").otherwise("categorical"))
    return x.select("column", n.cast("long").alias("n_rows"), d.cast("long").alias("n_distinct"), dtype.alias("dtype"))


COUNTER_SOURCES = ["invoice_lines", "field_visits", "claims", "loyalty_ledger", "service_tickets"]


def first_rows(cells: DataFrame) -> DataFrame:
    """``column, value, _first``: the file and row where each value comes first."""
    # the least row of each file is a plain number, which needs no sort of all cells as the least pair would
    per_file = cells.groupBy("column", "value", "_file").agg(F.min("_row").alias("_row"))
    return per_file.groupBy("column", "value").agg(F.min(F.struct("_file", "_row")).alias("_first"))


def counter_profile(df: DataFrame, source: str) -> DataFrame:
    """Per integer column: distinct values in first-occurrence order and the share of increasing steps."""
    ints = [f.name for f in df.schema.fields if _is_integer(f.dataType)]
    ordered = with_file_order(df)
    long = ordered.select("_file", "_row", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("value")) for c in ints])).alias("kv")
    ).select("_file", "_row", "kv.column", "kv.value").where(F.col("value").isNotNull())
    nonnull = long.groupBy("column").agg(F.count(F.lit(1)).alias("_nn"))
    ranked = exact_rank(first_rows(long), [F.col("_first")], ["column"], "_r")
    nxt = ranked.select("column", (F.col("_r") - 1).alias("_r"), F.col("value").alias("_next"))
    steps = ranked.join(nxt, ["column", "_r"]).groupBy("column").agg(F.avg((F.col("_next") > F.col("value")).cast("double")).alias("positive_share"))
    counts = ranked.groupBy("column").agg(F.count(F.lit(1)).alias("n_values"))
    x = counts.join(nonnull, "column").join(steps, "column", "left")
    is_counter = (F.col("_nn") >= 10) & (F.col("n_values") >= 10) & F.coalesce(F.col("positive_share") > 0.9, F.lit(False))
    return x.select(F.lit(source).alias("source"), "column", F.col("n_values").cast("long"),
                    F.when(F.col("n_values") >= 2, F.col("positive_share")).alias("positive_share"), is_counter.alias("is_counter"))


def auto_increment_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag integer columns that behave like row counters (skipped by the field engine)."""
    return _union([counter_profile(load(spark, data_dir, s), s) for s in COUNTER_SOURCES])


DATE_RANGE_SOURCES = ["invoice_lines", "field_visits", "claims", "loyalty_ledger", "service_tickets", "credit_snapshots"]


def source_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest parsed date of each source's first date column."""
    parts = []
    for s in DATE_RANGE_SOURCES:
        df = load(spark, data_dir, s)
        col = EVENT_DATES[s]
        d = F.to_date(F.col(col)) if _is_temporal(df.schema[col].dataType) else parse_date(col)
        parts.append(df.select(d.alias("d")).agg(
            F.lit(s).alias("source"), F.lit(col).alias("date_column"), F.min("d").alias("min_date"), F.max("d").alias("max_date"),
            F.count("d").alias("parsed_rows")))
    return _union(parts)


def sample_rows(df: DataFrame, source: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest first column (ties by the other columns, nulls last) as text."""
    cols = df.columns
    top = df.orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n)
    pos = top.withColumn("_k", F.lit(1)).select("*")
    from pyspark.sql import Window
    w = Window.partitionBy("_k").orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    pos = pos.withColumn("position", F.row_number().over(w))
    return pos.select(F.lit(source).alias("source"), F.col("position").cast("int"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit("")).alias("value")) for c in cols
    ])).alias("kv")).select("source", "position", "kv.column", "kv.value")


def source_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five preview rows per source as text."""
    return _union([sample_rows(load(spark, data_dir, s), s) for s in UPLOAD_SOURCES])


KIND_SOURCES = ["invoice_lines", "service_tickets", "loyalty_ledger", "claims", "field_visits", "dealers"]
KIND_WARNINGS = {
    "transaction": "transaction needs datetime and numeric columns",
    "service": "service needs a datetime column",
    "returns": "returns needs a datetime column",
    "field": "field needs a datetime column",
    "loyalty": "loyalty needs a numeric column",
}


def declared_kind_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn when a source lacks the column kinds its declared kind needs; never stops the job."""
    rows = []
    for s in KIND_SOURCES:
        df = load(spark, data_dir, s)
        has_num = any(_is_numeric(f.dataType) for f in df.schema.fields)
        has_dt = any(_is_temporal(f.dataType) for f in df.schema.fields)
        if not has_dt:
            keep = (lambda c: c.isNotNull() & ~F.lower(F.trim(c)).isin(*NULL_WORDS))
            has_dt = date_like_columns(df, keep).where(F.col("first_ok")).limit(1).count() > 0
        kind = SOURCE_KINDS[s]
        need_dt = kind in ("transaction", "service", "returns", "field")
        need_num = kind in ("transaction", "loyalty")
        ok = (has_dt or not need_dt) and (has_num or not need_num)
        rows.append((s, kind, bool(has_dt), bool(has_num), None if ok else KIND_WARNINGS[kind]))
    return spark.createDataFrame(rows, "source STRING, kind STRING, has_datetime BOOLEAN, has_numeric BOOLEAN, warning STRING")


def approx_column_profile(spark: SparkSession, data_dir: str, rsd: float = 0.02, exact_below: int = 1000) -> DataFrame:
    """Exact rows and nulls, approximate distinct counts (HyperLogLog++) of every invoice column.

    Columns whose estimate is below ``exact_below`` are recounted exactly, so
    small cardinalities carry no estimation error.
    """
    df = load(spark, data_dir, "invoice_lines")
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in cols],
                 *[F.approx_count_distinct(c, rsd).alias(f"a__{c}") for c in cols]).first()
    small = [c for c in cols if row[f"a__{c}"] < exact_below]
    exact = {}
    if small:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in small])).alias("kv")).select("kv.*")
        exact = {r["column"]: r["n"] for r in long.where(F.col("value").isNotNull()).distinct()
                 .groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = [(c, row["_rows"], row[f"n__{c}"], exact.get(c, row[f"a__{c}"] if c not in small else 0)) for c in cols]
    return spark.createDataFrame(out, "column STRING, rows LONG, null_count LONG, approx_distinct LONG")


def approx_numeric_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles and deciles of numeric invoice fields by ``percentile_approx`` (rank error about 1/accuracy)."""
    fields = ["quantity", "gross_amount", "discount_amount", "net_amount"]
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    df = load(spark, data_dir, "invoice_lines")
    long = df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("v")) for f in fields])).alias("kv")).select("kv.*")
    agg = long.groupBy("field").agg(F.count("v").alias("n"), F.percentile_approx("v", qs, accuracy).alias("_q"))
    return agg.select("field", F.posexplode("_q").alias("_i", "value"), "n").select(
        "field", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "n", "value")


# Reference SQL (DuckDB): date range of each source.
SOURCE_DATE_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}' source, '{c}' date_column, min(x) min_date, max(x) max_date, count(x)::BIGINT parsed_rows "
    f"FROM (SELECT {('CAST(' + c + ' AS DATE)') if s == 'credit_snapshots' else duck_date(c)} x FROM {s})"
    for s, c in [("invoice_lines", "invoice_date"), ("field_visits", "visit_date"), ("claims", "claim_date"),
                 ("loyalty_ledger", "activity_date"), ("service_tickets", "ticket_date"), ("credit_snapshots", "as_of_date")])
