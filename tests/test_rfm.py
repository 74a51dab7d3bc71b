"""RFM and gap features on small dealer rows made up for the test."""

from lapsewatch.operators import events as ev
from lapsewatch.operators.rfm import compute_rfm, derive_window

from helpers import by_key, events


def test_recency_is_days_to_global_latest(spark):
    f = by_key(compute_rfm(events(spark, [(1, "2024-06-05", 100.0), (1, "2024-06-01", 50.0), (2, "2024-06-15", 200.0)])))
    assert f[1].recency == 10 and f[2].recency == 0


def test_trailing_window_counts_are_inclusive(spark):
    rows = [(1, "2024-06-05", 10.0), (1, "2024-06-15", 20.0), (1, "2024-06-25", 30.0), (1, "2024-05-01", 40.0), (2, "2024-06-30", 50.0)]
    f = by_key(compute_rfm(events(spark, rows)))
    assert f[1].frequency_30d == 3 and f[2].frequency_30d == 1
    rows = [(1, "2024-06-30", 10.0), (1, "2024-06-01", 20.0), (1, "2024-05-01", 30.0), (1, "2024-04-01", 40.0), (1, "2024-01-01", 50.0)]
    f = by_key(compute_rfm(events(spark, rows)))
    assert f[1].frequency_60d == 3 and f[1].frequency_90d == 4


def test_monetary_with_nulls_and_credit_notes(spark):
    rows = [(1, "2024-01-01", 100.0), (1, "2024-01-02", -40.0), (1, "2024-01-03", None), (2, "2024-01-05", None)]
    f = by_key(compute_rfm(events(spark, rows)))
    assert f[1].monetary_total == 60.0 and f[1].monetary_avg == 30.0
    assert f[2].monetary_total == 0.0 and f[2].monetary_avg is None


def test_gaps_same_day_and_short_history(spark):
    rows = [(1, "2024-01-01", 1.0), (1, "2024-01-01", 1.0), (1, "2024-01-11", 1.0), (1, "2024-01-31", 1.0),
            (2, "2024-01-05", 1.0), (3, "2024-01-01", 1.0), (3, "2024-01-04", 1.0)]
    f = by_key(compute_rfm(events(spark, rows)))
    # gaps of dealer 1: 0, 10, 20
    assert f[1].gap_avg == 10.0 and abs(f[1].gap_std - 10.0) < 1e-12
    assert f[2].gap_avg is None and f[2].gap_std is None
    assert f[3].gap_avg == 3.0 and f[3].gap_std is None


def test_halves_split_at_midpoint(spark):
    # t_min 2024-01-01, t_max 2024-01-04: midpoint at noon of 01-02, so 01-02 is first half
    rows = [(1, "2024-01-01", 10.0), (1, "2024-01-02", 20.0), (1, "2024-01-03", 50.0), (1, "2024-01-04", None)]
    f = by_key(compute_rfm(events(spark, rows)))
    assert f[1].frequency_trend == 0
    assert f[1].monetary_trend == 50.0 - 15.0


def test_gap_stats_match_row_by_row_gaps(spark):
    rows = [(1, "2024-01-01", 1.0)] * 3 + [(1, "2024-01-04", 1.0), (1, "2024-02-01", 1.0), (1, "2024-02-01", 1.0)]
    gs = by_key(ev.gap_stats(ev.daily(events(spark, rows))))
    gaps = [0, 0, 3, 28, 0]
    mean = sum(gaps) / 5
    std = (sum((g - mean) ** 2 for g in gaps) / 4) ** 0.5
    assert gs[1].rows == 6 and gs[1].gap_max == 28 and gs[1].gap_min == 0
    assert abs(gs[1].gap_mean - mean) < 1e-12 and abs(gs[1].gap_std - std) < 1e-12


def test_derived_window_clamps_and_fallback(spark):
    slow = [(1, "2023-01-01", 1.0), (1, "2024-01-01", 1.0), (2, "2023-01-01", 1.0), (2, "2024-06-01", 1.0)]
    assert derive_window(ev.daily(events(spark, slow))).first().window_days == 365
    fast = [(1, "2024-01-01", 1.0), (1, "2024-01-02", 1.0), (1, "2024-01-03", 1.0)]
    assert derive_window(ev.daily(events(spark, fast))).first().window_days == 14
    single = [(1, "2024-01-01", 1.0), (2, "2024-02-01", 1.0)]
    row = derive_window(ev.daily(events(spark, single))).first()
    assert row.window_days == 90 and row.dealers_with_gaps == 0
