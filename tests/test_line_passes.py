"""How often the jobs go through the lines, and which fits run side by side.  All rows are made up for the tests."""

import datetime as dt
import re
import threading

from lapsewatch.operators.behaviour import compute_basket, compute_timing
from lapsewatch.operators.fields import diversity_shift
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.plans import hindsight, matrix, training
from lapsewatch.sources.profile import first_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_diversity_and_shift_come_from_one_pass(spark):
    days = [dt.date(2024, 1, 1 + i) for i in range(12)]
    rows = [(1, d, "a" if i < 6 else "b", None) for i, d in enumerate(days)] + [(2, days[0], "a", "x"), (2, days[11], "a", None), (3, None, "c", None)]
    lines = spark.createDataFrame(rows, "dealer_id LONG, d DATE, kind STRING, note STRING")
    shift = diversity_shift(lines, ["kind", "note"])
    assert plan_of(shift).count("Generate explode") == 1
    assert {(r["dealer_id"], r["field"]): (r["diversity"], r["shift"]) for r in shift.collect()} == {
        (1, "kind"): (2, 1.0), (2, "kind"): (1, 0.0), (2, "note"): (1, 1.0), (3, "kind"): (1, 0.0)}
    few = diversity_shift(lines.where("dealer_id = 2"), ["kind"]).first()
    assert (few["diversity"], few["shift"]) == (1, None)


def test_quantiles_count_the_values_once(spark, tmp_path):
    spark.createDataFrame([("a", float(v)) for v in (1, 2, 2, 5)] + [("b", None)], "k STRING, v DOUBLE").write.parquet(f"{tmp_path}/values")
    median = exact_quantiles(spark.read.parquet(f"{tmp_path}/values"), "k", "v", {"median": 0.5})
    assert "FileScan" not in plan_of(median)
    assert [tuple(r) for r in median.collect()] == [("a", 2.0)]


def test_first_rows_are_found_without_sorting_all_cells(spark):
    cells = spark.createDataFrame([("n", 7, "b", 0), ("n", 7, "a", 5), ("n", 7, "a", 3), ("n", 8, "b", 1)], "column STRING, value LONG, _file STRING, _row LONG")
    first = first_rows(cells)
    assert re.search(r"HashAggregate\(keys=\[column#\d+, value#\d+L, _file#\d+\]", plan_of(first))
    assert {(r["value"], *r["_first"]) for r in first.collect()} == {(7, "a", 3), (8, "b", 1)}


def test_features_to_score_do_not_wait_for_the_model(spark, monkeypatch):
    together = threading.Barrier(2, timeout=30)

    class Fitted:
        models, champion, features = {"m": None}, "m", []

    monkeypatch.setattr(hindsight, "trained_on", lambda *_: together.wait() >= 0 and Fitted)
    monkeypatch.setattr(hindsight, "invoice_matrix", lambda rows: together.wait() >= 0 and rows.select("dealer_id").distinct())
    monkeypatch.setattr(hindsight, "score_matrix", lambda matrix, *_: matrix)
    lines = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 3, 1))], "dealer_id LONG, d DATE")
    assert [r[0] for r in hindsight.scored_as_of(lines, dt.date(2024, 2, 1), "test").collect()] == [1]


def test_lines_are_grouped_by_product_once(spark, monkeypatch):
    days = [dt.date(2024, 1, 1 + i) for i in range(20)]
    rows = [(1, d, 5.0, 2, "S1" if i < 10 else "S2", "Paint", "rep", "Pune") for i, d in enumerate(days)] + [
        (2, days[0], 1.0, 1, "S1", "Paint", "rep", "Pune"), (2, days[19], 1.0, None, None, None, "app", None), (3, days[3], None, 1, None, "Paint", None, "Pune")]
    lines = spark.createDataFrame(rows, "dealer_id LONG, d DATE, net_amount DOUBLE, quantity LONG, sku_id STRING, category STRING, order_source STRING, city STRING")
    apart = compute_basket(lines).join(compute_timing(lines), "dealer_id")
    grouped = []
    monkeypatch.setattr(matrix, "write_table", lambda df, _, name: grouped.append(name) or df.localCheckpoint())
    together = matrix.invoice_matrix(lines)
    # of the lines themselves, only the small fields are left to group
    assert grouped == ["dealer_days", "dealer_products"] and not re.search(r"keys=\[[^\]]*sku_id#", plan_of(together))
    assert sorted(together.select(apart.columns).collect()) == sorted(apart.collect())


def test_past_labels_come_from_the_sums_per_day(spark, monkeypatch):
    labelled, labels = [], matrix.prediction_labels
    monkeypatch.setattr(matrix, "prediction_labels", lambda rows, days: labelled.append(rows.columns) or labels(rows, days))
    monkeypatch.setattr(training, "fit_models", lambda data, _: data)
    rows = [(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 1)), (1, dt.date(2024, 6, 1)), (2, dt.date(2024, 2, 1)), (3, dt.date(2024, 5, 1))]
    lines = spark.createDataFrame([(*r, 5.0, 1, "S1", "Paint", "rep", "Pune") for r in rows],
                                  "dealer_id LONG, d DATE, net_amount DOUBLE, quantity LONG, sku_id STRING, category STRING, order_source STRING, city STRING")
    data = training.trained_on(lines, "test").collect()
    assert "gap" in labelled[0]
    assert {(r["dealer_id"], r["churn_label"], r["monetary_total"]) for r in data} == {(1, 0, 10.0), (2, 1, 5.0)}
