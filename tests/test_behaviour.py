"""Behaviour features on small invoice rows made up for the test."""

from pyspark.sql import functions as F

from lapsewatch.operators.behaviour import compute_basket, compute_timing

from helpers import by_key


def _rows(spark, rows):
    df = spark.createDataFrame(rows, "dealer_id BIGINT, day STRING, net_amount DOUBLE, sku_id STRING, quantity BIGINT, "
                                     "category STRING, order_source STRING, city STRING")
    return df.withColumn("d", F.to_date("day"))


def test_basket_concentration_diversity_repeat(spark):
    rows = [(1, "2024-01-0%d" % i, 10.0, sku, 2, cat, ch, "Pune") for i, (sku, cat, ch) in enumerate(
        [("X", "paint", "web"), ("X", "paint", "phone"), ("Y", "paint", "rep"), ("Z", "paint", "web"), ("W", "tools", "web")], start=1)]
    rows.append((2, "2024-01-02", 5.0, None, None, None, None, None))
    f = by_key(compute_basket(_rows(spark, rows)))
    assert f[1].category_concentration == 0.8 and f[1].channel_diversity == 3
    assert f[1].basket_diversity == 4 and f[1].repeat_product_rate == 0.25 and f[1].avg_basket_size == 2.0
    assert f[2].category_concentration == 1.0 and f[2].basket_diversity == 0 and f[2].repeat_product_rate == 0.0
    assert f[2].avg_basket_size is None


def test_product_mix_change_and_peak_weekend(spark):
    same = [(1, "2024-01-01", 1.0, "X", 1, "c", "w", "p"), (1, "2024-12-31", 1.0, "X", 1, "c", "w", "p")]
    changed = [(2, "2024-01-01", 1.0, "X", 1, "c", "w", "p"), (2, "2024-12-31", 1.0, "Y", 1, "c", "w", "p")]
    f = by_key(compute_timing(_rows(spark, same + changed)))
    assert f[1].product_mix_change == 0.0 and f[2].product_mix_change == 1.0
    # Jan 1 2024 is a Monday, Dec 31 2024 a Tuesday; both are peak months
    assert f[1].peak_vs_offpeak_ratio == 2.0 and f[1].weekend_vs_weekday == 0.0


def test_regularity_and_max_gap(spark):
    regular = [(1, f"2024-{m:02d}-01", 1.0, "X", 1, "c", "w", "p") for m in range(1, 7)]
    f = by_key(compute_timing(_rows(spark, regular)))
    assert f[1].max_gap == 31 and f[1].purchase_regularity > 0.95
    irregular = [(2, d, 1.0, "X", 1, "c", "w", "p") for d in ("2024-01-01", "2024-01-02", "2024-01-03", "2024-06-01")]
    f = by_key(compute_timing(_rows(spark, irregular)))
    assert f[2].purchase_regularity <= 0.3
    same_day = [(3, "2024-01-01", 1.0, "X", 1, "c", "w", "p")] * 3
    assert by_key(compute_timing(_rows(spark, same_day)))[3].purchase_regularity == 1.0
