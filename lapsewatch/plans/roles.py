"""Features and churn labels for any table of transactions, whatever its columns are called.

The caller says which column plays which role; nothing else is read.  Times keep their precision: an event
counts to the microsecond, not to the day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Roles that a table must have exactly once, and those it may have.
NEEDED, OPTIONAL = ("customer_id", "transaction_date"), ("amount", "category", "channel")


def columns_by_role(df: DataFrame, roles: Mapping[str, str]) -> dict[str, str]:
    """Column of each role from ``roles`` (column to role); a column with another role is not read.

    Raises ``ValueError`` for a column that ``df`` lacks and for a missing customer or time.  The first column
    of an optional role counts; customer and time allow no second one.
    """
    missing = [c for c in roles if c not in df.columns]
    if missing:
        raise ValueError(f"no such column: {', '.join(missing)}")
    found: dict[str, str] = {}
    for column, role in roles.items():
        if role in NEEDED and role in found:
            raise ValueError(f"two columns for {role}: {found[role]} and {column}")
        found.setdefault(role, column)
    absent = [r for r in NEEDED if r not in found]
    if absent:
        raise ValueError(f"no column for {', '.join(absent)}")
    return found


def _whole_days(later: Column, earlier: Column) -> Column:
    return F.extract(F.lit("DAY"), later - earlier).cast("int")


def role_features(df: DataFrame, roles: Mapping[str, str], window_days: int) -> DataFrame:
    """Per customer seen up to the cutoff (latest time less ``window_days``): recency, frequency, money, variety and churn label.

    Rows without customer or time are left out, repeated rows count.  Features see no row after the cutoff;
    ``churn_label`` is 1 if none follows it.
    """
    column = columns_by_role(df, roles)
    rows = df.select(*[F.col(column[r]).alias(r) if r in column else F.lit(None).alias(r) for r in NEEDED + OPTIONAL])
    rows = rows.withColumn("t", F.col("transaction_date").cast("timestamp_ntz")).where("customer_id is not null and t is not null")
    cutoff = rows.agg(F.max("t").alias("end")).select((F.col("end") - F.make_dt_interval(F.lit(window_days))).alias("cutoff"))
    split = rows.crossJoin(F.broadcast(cutoff)).withColumn("seen", F.col("t") <= F.col("cutoff")).drop("cutoff", "transaction_date")
    latest = split.where("seen").agg(F.max("t").alias("t_obs"))
    amount = F.when(F.col("seen"), F.col("amount").cast("double"))
    totals = split.crossJoin(F.broadcast(latest)).groupBy("customer_id", "t_obs").agg(
        F.max(F.when(F.col("seen"), F.col("t"))).alias("last"), F.count_if(F.col("seen") & (F.col("t") >= F.col("t_obs") - F.make_dt_interval(F.lit(30)))).alias("frequency_30d"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("monetary_total"), F.avg(amount).alias("monetary_avg"), F.bool_and("seen").cast("int").alias("churn_label"),
    ).where("last is not null")
    out = totals.select("customer_id", _whole_days(F.col("t_obs"), F.col("last")).alias("recency"), "frequency_30d", "monetary_total", "monetary_avg", "churn_label")
    for role in ("category", "channel"):
        if role in column:
            variety = split.where("seen").select("customer_id", role).distinct().groupBy("customer_id").agg(F.count(role).alias(f"{role}_diversity"))
            out = out.join(variety, "customer_id")
        else:
            out = out.withColumn(f"{role}_diversity", F.lit(None).cast("long"))
    if "amount" not in column:
        out = out.withColumns({c: F.lit(None).cast("double") for c in ("monetary_total", "monetary_avg")})
    return out.select("customer_id", "recency", "frequency_30d", "monetary_total", "monetary_avg", "category_diversity", "channel_diversity", "churn_label")


def role_feature_matrix(tables: Mapping[str, tuple[DataFrame, Mapping[str, str], int]]) -> DataFrame:
    """``role_features`` of several tables, given as name to (table, roles, window in days), with their name as ``source``."""
    parts = [role_features(*table).withColumn("customer_id", F.col("customer_id").cast("long")).select(F.lit(name).alias("source"), "*")
             for name, table in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def role_mapped_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two tables of different shape, orders and web events, through the same job by their roles alone."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return role_feature_matrix({
        "orders": (read("orders"), {"o_custkey": "customer_id", "o_orderdate": "transaction_date", "o_totalprice": "amount", "o_orderpriority": "channel"}, 90),
        "events": (read("events"), {"user_id": "customer_id", "ts": "transaction_date", "value": "amount", "event_type": "category"}, 7),
    })


def _duck_roles(source: str, who: str, when: str, amount: str, category: str, channel: str, days: int) -> str:
    variety = lambda c: f"count(DISTINCT {c}) FILTER (WHERE t <= cut)" if c else "NULL"
    return f"""SELECT '{source}' source, {who}::BIGINT customer_id, floor(epoch_us(o.t_obs - max(t) FILTER (WHERE t <= cut)) / 86400e6)::INTEGER recency,
  count(*) FILTER (WHERE t <= cut AND t >= o.t_obs - INTERVAL 30 DAY)::BIGINT frequency_30d, coalesce(sum({amount}) FILTER (WHERE t <= cut), 0)::DOUBLE monetary_total,
  avg({amount}) FILTER (WHERE t <= cut) monetary_avg, {variety(category)}::BIGINT category_diversity, {variety(channel)}::BIGINT channel_diversity, CAST(max(t) <= cut AS INTEGER) churn_label
FROM (SELECT *, {when}::TIMESTAMP t FROM {source} WHERE {who} IS NOT NULL AND {when} IS NOT NULL) x,
  (SELECT max({when}::TIMESTAMP) - INTERVAL {days} DAY cut FROM {source} WHERE {who} IS NOT NULL) c,
  (SELECT max({when}::TIMESTAMP) t_obs FROM {source} WHERE {who} IS NOT NULL AND {when}::TIMESTAMP <= (SELECT max({when}::TIMESTAMP) - INTERVAL {days} DAY FROM {source} WHERE {who} IS NOT NULL)) o
GROUP BY {who}, cut, o.t_obs HAVING min(t) <= cut"""


# Reference SQL (DuckDB): the same features with the column names written out.
ROLE_MAPPED_FEATURE_MATRIX_SQL = (_duck_roles("orders", "o_custkey", "o_orderdate", "o_totalprice", "", "o_orderpriority", 90) + "\nUNION ALL\n"
                                  + _duck_roles("events", "user_id", "ts", "value", "event_type", "", 7))
