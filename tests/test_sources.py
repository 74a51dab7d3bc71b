import math

from pyspark.sql import functions as F

from lapsewatch.functions.text import safe_float
from lapsewatch.sources import cleaning
from lapsewatch.sources.overlap import enriched_lines, join_step, join_steps, join_summary
from lapsewatch.sources.tables import load


def test_csv_export_reads_with_declared_schema(spark, tmp_path):
    # made-up claim rows for the test, one with a bad number
    (tmp_path / "claims.csv").write_text(
        "claim_id,claim_date,dealer_id,sku_id,claim_type,quantity,claim_amount,approved_amount,status,reason_text,document_status,submitted_at\n"
        "1,2024-01-05,7,S1,damage,3,120.5,,open,Leak,ok,2024-01-06 10:00:00\n"
        "2,05/01/2024,,S2,damage,x,10,,open,,ok,2024-01-07 10:00:00\n")
    df = load(spark, str(tmp_path), "claims")
    assert dict(df.dtypes)["quantity"] == "bigint" and dict(df.dtypes)["submitted_at"] == "timestamp_ntz"
    rows = df.orderBy("claim_id").collect()
    assert rows[0].quantity == 3 and rows[1].quantity is None and rows[1].dealer_id is None


def test_join_steps_keep_both_keys_and_suffix_clashes(spark):
    left = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "c", "z")], "k BIGINT, v STRING, city STRING")
    right = spark.createDataFrame([(1, "P", "q"), (1, "P2", "q2"), (None, "N", "n")], "k BIGINT, city STRING, w STRING")
    j = join_step(left, right, "k", "k", "left")
    assert j.columns == ["k_x", "v", "city_x", "k_y", "city_y", "w"]
    assert j.count() == 4
    s = join_summary(j).first()
    assert s.joined_rows == 4 and s.joined_columns == 6
    nulls = 1 + 0 + 0 + 2 + 2 + 2
    assert abs(s.mean_null_pct - round(100 * nulls / 24, 2)) < 1e-9


def test_safe_float(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,), (1.234567,)], "x DOUBLE")
    assert [r[0] for r in df.select(safe_float("x")).collect()] == [0.0, 0.0, 0.0, 1.2346]
    assert not math.isnan(df.select(safe_float("x")).first()[0])


def test_join_steps_fold_over_the_running_result(spark):
    a = spark.createDataFrame([(1, 10), (2, 20)], "k BIGINT, s BIGINT")
    b = spark.createDataFrame([(1, "x")], "k BIGINT, name STRING")
    c = spark.createDataFrame([(10, "ten"), (30, "thirty")], "s BIGINT, label STRING")
    out = join_steps({"a": a, "b": b, "c": c}, [
        {"left_file": "a", "right_file": "b", "left_key": "k", "right_key": "k", "how": "left"},
        {"left_file": "a", "right_file": "c", "left_key": "s", "right_key": "s", "how": "outer"}])
    def order(t):
        return tuple((v is None, str(v)) for v in t)

    rows = sorted(((r.k_x, r.name, r.label) for r in out.collect()), key=order)
    assert rows == sorted([(1, "x", "ten"), (2, None, None), (None, None, "thirty")], key=order)


def test_lines_of_a_large_dealer_are_not_sorted_for_the_join(spark):
    lines = spark.range(2000).selectExpr("if(id % 10 = 0, id, 7) dealer_id", "'S1' sku_id")
    dealers = spark.createDataFrame([(7, "A"), (7, "B"), (20, "C")], "dealer_id BIGINT, dealer_name STRING")
    joined = enriched_lines(lines, dealers, spark.createDataFrame([("S1", 5.0)], "sku_id STRING, mrp DOUBLE"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = joined.select("*")._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan
        assert joined.count() == 2 * 1800 + 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_copies_of_lines_are_found_without_the_texts_of_usable_ones(spark):
    # made-up lines: the first copy of A is unusable, that of B usable; C has no number and no dealer
    lines = spark.createDataFrame([
        ("A", 1, "soon", 7, "note a", 1), ("A", 1, "2024-01-05", 7, "note b", 2), ("B", 1, "5/1/2024", 7, "note c", 1), ("B", 1, "-", 7, "note d", 2),
        ("C", None, "2024-01-05", None, "note e", 1), ("C", None, "2024-01-05", None, "note e", 1)],
        "invoice_id string, line_no int, invoice_date string, dealer_id long, free_text_note string, loaded_at long")
    rest = [c for c in cleaning.CLEAN_INVOICE_COLUMNS if c not in (*lines.columns, "invoice_day")]
    lines = lines.select("*", *[F.lit(" NA ").alias(c) for c in rest])
    checked = cleaning.checked_lines(lines)
    assert {(r.invoice_id, r.free_text_note) for r in checked.where("quarantine_reason is null").collect()} == {("A", None), ("B", None)}
    clean, quarantine = cleaning.split_usable(cleaning.dedup_lines(checked))
    assert [(r.invoice_id, str(r.invoice_day), r.category) for r in clean.collect()] == [("B", "2024-01-05", None)]
    assert quarantine.columns == [*lines.columns, "quarantine_reason"]
    assert sorted((r.invoice_id, r.invoice_date, r.free_text_note, r.quarantine_reason) for r in quarantine.collect()) == [
        ("A", "soon", "note a", "bad_date"), ("C", "2024-01-05", "note e", "no_dealer")]


def test_clean_and_quarantined_lines_come_from_one_search_for_copies(spark, sf0001, monkeypatch):
    written = {}
    write = cleaning.write_table
    monkeypatch.setattr(cleaning, "write_table", lambda df, spark, name: written.setdefault(name, (df, write(df, spark, name)))[1])
    cleaning.invoice_clean_quarantine(spark, sf0001)
    assert all("Exchange" not in written[t][0]._jdf.queryExecution().executedPlan().toString() for t in ("invoice_clean", "invoice_quarantine"))
    lines = load(spark, sf0001, "invoice_lines").select("invoice_id", "line_no").distinct().count()
    assert written["invoice_clean"][1].count() + written["invoice_quarantine"][1].count() == lines
