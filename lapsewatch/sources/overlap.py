"""How the sources relate: dealer key overlap, a stepwise enrichment join, and a source summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.session import write_table
from lapsewatch.sources.schemas import DEALER_KEYS, ROLES, SOURCE_KINDS
from lapsewatch.sources.tables import load

OVERLAP_SOURCES = ["field_visits", "claims", "loyalty_ledger", "service_tickets", "credit_snapshots", "dealers"]


def key_overlap(primary: DataFrame, secondary: dict[str, DataFrame]) -> DataFrame:
    """Per secondary source: distinct primary keys, secondary keys, shared keys and coverage (% of primary, 1 decimal).

    All key sets are tagged and combined in one aggregation per key.
    """
    parts = [primary.select(F.col("k"), F.lit("__primary__").alias("src"))]
    parts += [df.select(F.col("k"), F.lit(name).alias("src")) for name, df in secondary.items()]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    per_key = tagged.where(F.col("k").isNotNull()).groupBy("k").agg(
        F.max((F.col("src") == "__primary__").cast("int")).alias("_p"),
        *[F.max((F.col("src") == n).cast("int")).alias(f"s__{n}") for n in secondary])
    row = per_key.agg(F.sum("_p").alias("_prim"),
                      *[F.sum(f"s__{n}").alias(f"n__{n}") for n in secondary],
                      *[F.sum(F.col(f"s__{n}") * F.col("_p")).alias(f"i__{n}") for n in secondary])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("source"), F.col("_prim").cast("long").alias("primary_keys"),
                 F.col(f"n__{n}").cast("long").alias("secondary_keys"), F.col(f"i__{n}").cast("long").alias("shared"))
        for n in secondary])).alias("r")).select("r.*").withColumn(
        "coverage_pct", F.round(F.lit(100.0) * F.col("shared") / F.col("primary_keys"), 1))


def source_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer key coverage of each secondary source against the invoice dealers."""
    primary = load(spark, data_dir, "invoice_lines").select(F.col("dealer_id").alias("k"))
    secondary = {s: load(spark, data_dir, s).select(F.col(DEALER_KEYS[s]).alias("k")) for s in OVERLAP_SOURCES}
    return key_overlap(primary, secondary)


def join_step(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left",
              strategy: str | None = None) -> DataFrame:
    """Equi-join keeping both keys; clashing names get ``_x`` (left) / ``_y`` (right). Null keys never match.

    ``strategy`` is a join hint for the right side, such as ``broadcast`` or ``shuffle_hash``.
    """
    clash = set(left.columns) & set(right.columns)
    lsel = [F.col(c).alias(f"{c}_x" if c in clash else c) for c in left.columns]
    rsel = [F.col(c).alias(f"{c}_y" if c in clash else c) for c in right.columns]
    lk = f"{left_key}_x" if left_key in clash else left_key
    rk = f"{right_key}_y" if right_key in clash else right_key
    l2, r2 = left.select(*lsel), right.select(*rsel)
    r2 = r2.hint(strategy) if strategy else r2
    return l2.join(r2, l2[lk] == r2[rk], how)


def join_steps(frames: dict[str, DataFrame], steps: list[dict]) -> DataFrame:
    """Fold caller-given join steps ``{left_file, right_file, left_key, right_key, how}``.

    After the first step the running result replaces the left file; ``how`` is
    inner, left or outer.
    """
    result = None
    for i, st in enumerate(steps):
        left = frames[st["left_file"]] if i == 0 else result
        how = {"outer": "full_outer"}.get(st.get("how", "inner"), st.get("how", "inner"))
        if how not in ("inner", "left", "full_outer"):
            raise ValueError(f"unsupported join kind {st.get('how')!r}")
        left_key = st["left_key"] if i == 0 or st["left_key"] in left.columns else f"{st['left_key']}_x"
        result = join_step(left, frames[st["right_file"]], left_key, st["right_key"], how)
    if result is None:
        raise ValueError("no join steps given")
    return result


def join_summary(joined: DataFrame) -> DataFrame:
    """One row: joined_rows, joined_columns, mean null % over columns (2 decimals)."""
    cols = joined.columns
    row = joined.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
    mean_null = sum((F.col(f"_{i}") / F.col("_n") for i in range(len(cols))), F.lit(0.0)) * 100.0 / len(cols)
    return row.select(F.col("_n").cast("long").alias("joined_rows"), F.lit(len(cols)).cast("int").alias("joined_columns"),
                      F.round(mean_null, 2).alias("mean_null_pct"))


def enriched_lines(lines: DataFrame, dealers: DataFrame, products: DataFrame) -> DataFrame:
    """Invoice lines left-joined to the dealer master, then to the product master.

    The product master is a fixed 180-row table and is broadcast.  The dealer
    master grows with the business: each task hashes its dealers and streams the
    lines past them, so that a dealer with very many lines takes no more memory.
    """
    named = join_step(lines, dealers, "dealer_id", "dealer_id", "left", "shuffle_hash")
    return join_step(named, products, "sku_id", "sku_id", "left", "broadcast")


def invoice_enrichment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with the columns of dealer and product master; writes the joined table."""
    joined = write_table(enriched_lines(*(load(spark, data_dir, s) for s in ("invoice_lines", "dealers", "sku_catalog"))), spark, "invoice_enriched")
    return join_summary(joined)


def cross_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared kind, column count and the first five mapped (non-other) roles of each uploaded source."""
    rows = []
    for s in ["invoice_lines", "dealers", "field_visits", "claims", "loyalty_ledger", "service_tickets"]:
        cols = load(spark, data_dir, s).columns
        roles = [ROLES.get(s, {}).get(c, "other") for c in cols]
        mapped = [f"{c}:{r}" for c, r in zip(cols, roles) if r != "other"][:5]
        rows.append((s, SOURCE_KINDS[s], len(cols), mapped))
    return spark.createDataFrame(rows, "source STRING, kind STRING, n_columns INT, roles ARRAY<STRING>")


# Reference SQL (DuckDB): dealer key overlap.
SOURCE_KEY_OVERLAP_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' source, (SELECT count(DISTINCT dealer_id) FROM invoice_lines)::BIGINT primary_keys,
  (SELECT count(DISTINCT {k}) FROM {s})::BIGINT secondary_keys,
  (SELECT count(*) FROM (SELECT DISTINCT dealer_id FROM invoice_lines WHERE dealer_id IS NOT NULL
     INTERSECT SELECT DISTINCT {k} FROM {s} WHERE {k} IS NOT NULL))::BIGINT shared,
  round(100.0 * (SELECT count(*) FROM (SELECT DISTINCT dealer_id FROM invoice_lines WHERE dealer_id IS NOT NULL
     INTERSECT SELECT DISTINCT {k} FROM {s} WHERE {k} IS NOT NULL)) / (SELECT count(DISTINCT dealer_id) FROM invoice_lines), 1) coverage_pct"""
    for s, k in [("field_visits", "dealer_id"), ("claims", "dealer_id"), ("loyalty_ledger", "mapped_dealer_id"),
                 ("service_tickets", "mapped_dealer_id"), ("credit_snapshots", "dealer_id"), ("dealers", "dealer_id")])


def _enrichment_sql() -> str:
    from lapsewatch.sources.schemas import SCHEMAS
    cols = [f"i.{c}" for c in SCHEMAS["invoice_lines"].fieldNames()] + [f"d.{c}" for c in SCHEMAS["dealers"].fieldNames()] \
        + [f"s.{c}" for c in SCHEMAS["sku_catalog"].fieldNames()]
    nulls = " + ".join(f"(count(*) - count({c}))" for c in cols)
    return (f"SELECT count(*)::BIGINT joined_rows, {len(cols)}::INTEGER joined_columns, "
            f"round(100.0 * ({nulls}) / (count(*) * {len(cols)}), 2) mean_null_pct "
            "FROM invoice_lines i LEFT JOIN dealers d ON i.dealer_id = d.dealer_id LEFT JOIN sku_catalog s ON i.sku_id = s.sku_id")


# Reference SQL (DuckDB): summary of the two-step enrichment join.
INVOICE_ENRICHMENT_JOIN_SQL = _enrichment_sql()
