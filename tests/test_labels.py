"""Churn labels and splits on dealer rows made up for the test."""

import pytest

from lapsewatch.operators.labels import cutoff_or_fail, last_event_labels, prediction_labels, stratify

from helpers import by_key, day, events


def test_last_event_label_window_30(spark):
    ev = events(spark, [(1, "2024-01-01", 1.0), (1, "2024-02-01", 1.0), (2, "2024-03-01", 1.0), (2, "2024-06-30", 1.0)])
    lab = by_key(last_event_labels(ev, (30,)))
    assert lab[1].churn_label == 1 and lab[2].churn_label == 0


def test_last_event_label_never_returns_as_window_shrinks(spark):
    ev = events(spark, [(k, f"2024-{1 + k % 6:02d}-{1 + k % 27:02d}", 1.0) for k in range(40)])
    rows = last_event_labels(ev).collect()
    by_dealer = {}
    for r in rows:
        by_dealer.setdefault(r.dealer_id, {})[r.window_days] = r.churn_label
    for labels in by_dealer.values():
        seq = [labels[w] for w in sorted(labels)]
        assert seq == sorted(seq, reverse=True)


def test_prediction_labels_edges(spark):
    # t_max 2024-06-30, cutoff 2024-04-01
    ev = events(spark, [(1, "2024-04-01", 1.0), (2, "2024-03-01", 1.0), (2, "2024-05-01", 1.0), (3, "2024-05-01", 1.0),
                        (4, "2024-06-30", 1.0)])
    lab = by_key(prediction_labels(ev, 90))
    assert set(lab) == {1, 2}
    assert lab[1].churn_label == 1 and lab[1].last_date_before_cutoff == day("2024-04-01")
    assert lab[2].churn_label == 0 and lab[2].rows_before_cutoff == 1 and lab[2].cutoff_date == day("2024-04-01")


def test_no_row_before_cutoff_fails_clearly(spark):
    ev = events(spark, [(1, "2024-06-01", 1.0), (2, "2024-06-30", 1.0)])
    with pytest.raises(ValueError, match="cutoff"):
        cutoff_or_fail(ev, 90)


def test_stratified_split_sizes_and_reproducibility(spark):
    labels = spark.createDataFrame([(i, 1 if i % 3 == 0 else 0) for i in range(1, 101)], "dealer_id BIGINT, churn_label INT")
    a = {r.dealer_id: r.split for r in stratify(labels, 42).collect()}
    b = {r.dealer_id: r.split for r in stratify(labels, 42).collect()}
    assert a == b and len(a) == 100
    pos = [i for i in range(1, 101) if i % 3 == 0]
    neg = [i for i in range(1, 101) if i % 3 != 0]
    assert sum(a[i] == "test" for i in pos) == round(0.2 * len(pos))
    assert sum(a[i] == "test" for i in neg) == round(0.2 * len(neg))
