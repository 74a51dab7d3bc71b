"""A small declarative feature language compiled to Spark aggregate expressions.

A spec is ``{"name", "operation", "params"}`` (params may be a JSON string).
Operations:

* ``aggregate``         {column, func}
* ``aggregate_window``  {column, func, window_days}: rows dated >= t_max - n; 0 when the dealer has none
* ``ratio``             {numerator: {column, func[, window_days]}, denominator: {...}}; missing -> 0, /0 -> NULL
* ``trend``             {column, func}: func over the second half minus the first (midpoint of t_min/t_max); missing half -> 0
* ``conditional_count`` {condition}: text ``column op value`` with op in >=, <=, >, <, ==, !=
* ``nunique``           {column}
* ``gap_stat``          {stat}: max, min, mean, std or median of day gaps; NULL under 2 rows

Functions: sum, mean, count, max, min, std (sample), median (exact), nunique.
Every spec becomes Column expressions of ONE ``groupBy(dealer_id).agg``;
gap statistics come from the (dealer, day) pre-aggregate, and plain medians from
the distributed exact-quantile plan (no per-dealer value buffer).  Specs are checked
against the schema while compiling: an invalid spec is skipped with a warning
(the job never fails half-way), an unknown operation raises.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import events as ev
from lapsewatch.operators.behaviour import invoice_rows
from lapsewatch.operators.invoices import DUCK_EVENTS, invoice_events
from lapsewatch.operators.quantiles import exact_quantiles

OPERATIONS = ("aggregate", "aggregate_window", "ratio", "trend", "conditional_count", "nunique", "gap_stat")
FUNCS = ("sum", "mean", "count", "max", "min", "std", "median", "nunique")
GAP_STATS = ("max", "min", "mean", "std", "median")
_COMPARISON = re.compile(r"^\s*([A-Za-z_][A-Za-z0-9_]*)\s*(>=|<=|==|!=|>|<)\s*(.+?)\s*$")


@dataclass(frozen=True)
class FeatureSpec:
    name: str
    operation: str
    params: dict = field(default_factory=dict)

    @staticmethod
    def of(obj) -> "FeatureSpec":
        if isinstance(obj, FeatureSpec):
            return obj
        params = obj.get("params", obj.get("params_json", {}))
        if isinstance(params, str):
            params = json.loads(params)
        return FeatureSpec(obj["name"], obj["operation"], dict(params))


class SpecError(ValueError):
    """A spec that cannot be compiled against the data."""


def _apply(func: str, col: Column) -> Column:
    if func == "sum":
        return F.coalesce(F.sum(col), F.lit(0))
    if func == "mean":
        return F.avg(col)
    if func == "count":
        return F.count(col)
    if func == "max":
        return F.max(col)
    if func == "min":
        return F.min(col)
    if func == "std":
        return F.stddev_samp(col)
    if func == "median":
        return F.median(col)
    if func == "nunique":
        return F.count_distinct(col)
    raise SpecError(f"unknown function {func!r}")


def parse_condition(text: str, columns: dict[str, str]) -> Column:
    """Comparison text to a boolean Column; numbers for ordering operators, text or number for (in)equality."""
    m = _COMPARISON.match(text or "")
    if not m:
        raise SpecError(f"malformed condition {text!r}")
    name, op, raw = m.groups()
    if name not in columns:
        raise SpecError(f"unknown column {name!r} in condition")
    col = F.col(name)
    quoted = len(raw) >= 2 and raw[0] == raw[-1] and raw[0] in "'\""
    value: object
    if op in (">=", "<=", ">", "<"):
        try:
            value = float(raw)
        except ValueError as exc:
            raise SpecError(f"{op} needs a number, got {raw!r}") from exc
    elif quoted:
        value = raw[1:-1]
    else:
        try:
            value = float(raw)
        except ValueError:
            value = raw
    if isinstance(value, float) and columns[name] == "string":
        col = col.try_cast("double")
    lit = F.lit(value)
    return {">=": col >= lit, "<=": col <= lit, ">": col > lit, "<": col < lit, "==": col == lit, "!=": col != lit}[op]


def _in_window(n) -> Column:
    return F.col("d").isNotNull() & (F.col("d") >= F.date_sub(F.col("t_max"), int(n)))


def _operand(p: dict, columns: dict[str, str]) -> Column:
    col, func = p.get("column"), p.get("func")
    if col not in columns:
        raise SpecError(f"unknown column {col!r}")
    if func not in FUNCS:
        raise SpecError(f"unknown function {func!r}")
    if p.get("window_days") is not None:
        inside = _in_window(p["window_days"])
        return F.when(F.count_if(inside) == 0, F.lit(0)).otherwise(F.coalesce(_apply(func, F.when(inside, F.col(col))), F.lit(0)))
    return F.coalesce(_apply(func, F.col(col)), F.lit(0))


def compile_spec(spec: FeatureSpec, columns: dict[str, str]) -> Column | tuple[str, str]:
    """One aggregate Column, ("gap", stat) for gap statistics, or ("median", column) for an exact
    per-dealer median computed by the distributed quantile plan."""
    op, p = spec.operation, spec.params
    if op not in OPERATIONS:
        raise ValueError(f"unknown operation {op!r}")
    if op in ("aggregate", "aggregate_window", "trend", "nunique"):
        if p.get("column") not in columns:
            raise SpecError(f"unknown column {p.get('column')!r}")
    if op == "aggregate":
        if p.get("func") not in FUNCS:
            raise SpecError(f"unknown function {p.get('func')!r}")
        if p["func"] == "median":
            return ("median", p["column"])
        return _apply(p["func"], F.col(p["column"]))
    if op == "aggregate_window":
        if p.get("func") not in FUNCS or p.get("window_days") is None:
            raise SpecError("aggregate_window needs func and window_days")
        inside = _in_window(p["window_days"])
        value = _apply(p["func"], F.when(inside, F.col(p["column"])))
        return F.when(F.count_if(inside) == 0, F.lit(0)).otherwise(value)
    if op == "ratio":
        num, den = _operand(p.get("numerator") or {}, columns), _operand(p.get("denominator") or {}, columns)
        return F.when(den != 0, num / den)
    if op == "trend":
        if p.get("func") not in FUNCS:
            raise SpecError(f"unknown function {p.get('func')!r}")
        h2 = F.col("d").isNotNull() & ev.second_half()
        h1 = F.col("d").isNotNull() & ~ev.second_half()
        c = F.col(p["column"])
        return F.coalesce(_apply(p["func"], F.when(h2, c)), F.lit(0)) - F.coalesce(_apply(p["func"], F.when(h1, c)), F.lit(0))
    if op == "conditional_count":
        return F.count_if(F.coalesce(parse_condition(p.get("condition"), columns), F.lit(False)))
    if op == "nunique":
        return F.count_distinct(F.col(p["column"]))
    if p.get("stat") not in GAP_STATS:
        raise SpecError(f"unknown gap statistic {p.get('stat')!r}")
    return ("gap", p["stat"])


def run_specs(rows: DataFrame, specs, exclude=()) -> tuple[DataFrame, list[str]]:
    """Compile ``specs`` over ``rows`` (dealer_id, d nullable, value columns) into one per-dealer table.

    Returns (table, warnings).  Excluded names and invalid specs are skipped.
    """
    columns = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    aggs, gap_needs, medians, warnings = [], [], [], []
    for raw in specs:
        spec = FeatureSpec.of(raw)
        if spec.name in exclude:
            continue
        try:
            compiled = compile_spec(spec, columns)
        except SpecError as exc:
            warnings.append(f"skipped {spec.name}: {exc}")
            continue
        if isinstance(compiled, tuple) and compiled[0] == "median":
            medians.append((spec.name, compiled[1]))
        elif isinstance(compiled, tuple):
            gap_needs.append((spec.name, compiled[1]))
        else:
            aggs.append(compiled.alias(spec.name))
    dated_rows = rows.where(F.col("d").isNotNull())
    x = ev.with_bounds(rows, ev.bounds(dated_rows))
    out = x.groupBy("dealer_id").agg(F.count(F.lit(1)).alias("_rows"), *aggs).drop("_rows")
    for name, column in medians:
        # exact and skew-safe: values are ranked across many tasks, never buffered per dealer
        med = exact_quantiles(rows.select("dealer_id", F.col(column).cast("double").alias("_v")), "dealer_id", "_v", {name: 0.5})
        out = out.join(med, "dealer_id", "left")
    if gap_needs:
        day = ev.daily(dated_rows)
        gs = ev.gap_stats(day)
        med = ev.weighted_quantile(ev.gap_values(day), ["dealer_id"], "value", "weight", 0.5, "gap_median")
        gs = gs.join(med, "dealer_id", "left")
        source = {"max": "gap_max", "min": "gap_min", "mean": "gap_mean", "std": "gap_std", "median": "gap_median"}
        gcols = [F.when(F.col("n_gaps") >= 1, F.col(source[s])).alias(name) for name, s in gap_needs]
        out = out.join(gs.select("dealer_id", *gcols), "dealer_id", "left")
    return out, warnings


def _dsl(rows: DataFrame, specs) -> DataFrame:
    table, _ = run_specs(rows, specs)
    return table


def dsl_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dealer sum, mean, count, max, min, std, median of net_amount and distinct sku_id."""
    specs = [{"name": f"amount_{f}", "operation": "aggregate", "params": {"column": "net_amount", "func": f}}
             for f in ("sum", "mean", "count", "max", "min", "std", "median")]
    specs.append({"name": "sku_nunique", "operation": "nunique", "params": {"column": "sku_id"}})
    out = _dsl(invoice_rows(spark, data_dir), specs)
    return out.select("dealer_id", F.col("amount_sum").cast("double").alias("amount_sum"), "amount_mean",
                      "amount_count", "amount_max", "amount_min", "amount_std", "amount_median", "sku_nunique")


def dsl_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dealer amount sum over the last 30 days and count of amounts over the last 90 days."""
    specs = [
        {"name": "sum_amount_30d", "operation": "aggregate_window", "params": {"column": "net_amount", "func": "sum", "window_days": 30}},
        {"name": "count_rows_90d", "operation": "aggregate_window", "params": {"column": "net_amount", "func": "count", "window_days": 90}},
    ]
    out = _dsl(invoice_events(spark, data_dir), specs)
    return out.select("dealer_id", F.col("sum_amount_30d").cast("double").alias("sum_amount_30d"),
                      F.col("count_rows_90d").cast("long").alias("count_rows_90d"))


def dsl_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a dealer's net amount earned in the last 30 days."""
    specs = [{"name": "recent_amount_share", "operation": "ratio", "params": {
        "numerator": {"column": "net_amount", "func": "sum", "window_days": 30},
        "denominator": {"column": "net_amount", "func": "sum"}}}]
    out = _dsl(invoice_events(spark, data_dir), specs)
    return out.select("dealer_id", F.col("recent_amount_share").cast("double").alias("recent_amount_share"))


def dsl_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of a dealer's mean quantity between the first and second half of the history."""
    specs = [{"name": "quantity_mean_trend", "operation": "trend", "params": {"column": "quantity", "func": "mean"}}]
    out = _dsl(invoice_events(spark, data_dir), specs)
    return out.select("dealer_id", F.col("quantity_mean_trend").cast("double").alias("quantity_mean_trend"))


def dsl_conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with net_amount > 10000 and lines of category 'Primer' per dealer."""
    specs = [
        {"name": "large_lines", "operation": "conditional_count", "params": {"condition": "net_amount > 10000"}},
        {"name": "primer_lines", "operation": "conditional_count", "params": {"condition": "category == 'Primer'"}},
    ]
    return _dsl(invoice_rows(spark, data_dir), specs).select("dealer_id", "large_lines", "primer_lines")


def dsl_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, min, mean, sample std and median of day gaps between a dealer's purchases."""
    specs = [{"name": f"gap_{s}", "operation": "gap_stat", "params": {"stat": s}} for s in GAP_STATS]
    return _dsl(invoice_events(spark, data_dir), specs).select("dealer_id", "gap_max", "gap_min", "gap_mean", "gap_std", "gap_median")


# Example spec list of a caller, including an excluded and an invalid spec.
EXAMPLE_SPECS = [
    {"name": "amount_sum", "operation": "aggregate", "params": {"column": "net_amount", "func": "sum"}},
    {"name": "qty_mean_90d", "operation": "aggregate_window", "params": {"column": "quantity", "func": "mean", "window_days": 90}},
    {"name": "recent_share", "operation": "ratio", "params": {"numerator": {"column": "net_amount", "func": "sum", "window_days": 30},
                                                                "denominator": {"column": "net_amount", "func": "sum"}}},
    {"name": "amount_trend", "operation": "trend", "params": {"column": "net_amount", "func": "mean"}},
    {"name": "credit_notes", "operation": "conditional_count", "params": {"condition": "net_amount < 0"}},
    {"name": "sku_count", "operation": "nunique", "params": {"column": "sku_id"}},
    {"name": "gap_median", "operation": "gap_stat", "params": {"stat": "median"}},
    {"name": "excluded_example", "operation": "aggregate", "params": {"column": "quantity", "func": "max"}},
    {"name": "invalid_example", "operation": "aggregate", "params": {"column": "no_such_column", "func": "sum"}},
]


def dsl_feature_batch(spark: SparkSession, data_dir: str, specs=None, exclude=("excluded_example",)) -> DataFrame:
    """Compile a caller's spec list into one per-dealer table; excluded and invalid specs are skipped."""
    table, warnings = run_specs(invoice_rows(spark, data_dir), specs or EXAMPLE_SPECS, exclude)
    for w in warnings:
        print(f"dsl_feature_batch: {w}")
    return table


# Reference SQL (DuckDB): one-column aggregates.
DSL_AGGREGATE_SQL = """
SELECT dealer_id, coalesce(sum(net_amount), 0)::DOUBLE amount_sum, avg(net_amount) amount_mean, count(net_amount)::BIGINT amount_count,
  max(net_amount) amount_max, min(net_amount) amount_min, stddev_samp(net_amount) amount_std,
  quantile_cont(net_amount, 0.5)::DOUBLE amount_median, count(DISTINCT sku_id)::BIGINT sku_nunique
FROM invoice_lines WHERE dealer_id IS NOT NULL GROUP BY dealer_id
"""

# Reference SQL (DuckDB): windowed aggregates.
DSL_WINDOW_AGGREGATE_SQL = f"""
WITH {DUCK_EVENTS}, b AS (SELECT max(d) t_max FROM e)
SELECT dealer_id, coalesce(sum(net_amount) FILTER (WHERE d >= b.t_max - 30), 0)::DOUBLE sum_amount_30d,
  count(net_amount) FILTER (WHERE d >= b.t_max - 90)::BIGINT count_rows_90d
FROM e, b GROUP BY dealer_id, b.t_max
"""

# Reference SQL (DuckDB): recent amount share.
DSL_RATIO_SQL = f"""
WITH {DUCK_EVENTS}, b AS (SELECT max(d) t_max FROM e),
a AS (SELECT dealer_id, coalesce(sum(net_amount) FILTER (WHERE d >= b.t_max - 30), 0) num, coalesce(sum(net_amount), 0) den
      FROM e, b GROUP BY dealer_id, b.t_max)
SELECT dealer_id, CASE WHEN den <> 0 THEN num / den END::DOUBLE recent_amount_share FROM a
"""

# Reference SQL (DuckDB): quantity mean trend.
DSL_TREND_SQL = f"""
WITH {DUCK_EVENTS}, b AS (SELECT min(d) t_min, max(d) t_max FROM e)
SELECT dealer_id,
  coalesce(avg(quantity) FILTER (WHERE 2*(d - DATE '1970-01-01') >= (b.t_min - DATE '1970-01-01') + (b.t_max - DATE '1970-01-01')), 0)
  - coalesce(avg(quantity) FILTER (WHERE 2*(d - DATE '1970-01-01') < (b.t_min - DATE '1970-01-01') + (b.t_max - DATE '1970-01-01')), 0)
  AS quantity_mean_trend
FROM e, b GROUP BY dealer_id, b.t_min, b.t_max
"""

# Reference SQL (DuckDB): conditional counts.
DSL_CONDITIONAL_COUNT_SQL = """
SELECT dealer_id, count(*) FILTER (WHERE net_amount > 10000)::BIGINT large_lines,
  count(*) FILTER (WHERE category = 'Primer')::BIGINT primer_lines
FROM invoice_lines WHERE dealer_id IS NOT NULL GROUP BY dealer_id
"""

# Reference SQL (DuckDB): gap statistics.
DSL_GAP_STATS_SQL = f"""
WITH {DUCK_EVENTS},
g AS (SELECT dealer_id, d - lag(d) OVER (PARTITION BY dealer_id ORDER BY d) AS gap FROM e)
SELECT dealer_id, max(gap)::INTEGER gap_max, min(gap)::INTEGER gap_min, avg(gap) gap_mean, stddev_samp(gap) gap_std,
  quantile_cont(gap, 0.5)::DOUBLE gap_median
FROM g GROUP BY dealer_id
"""
