"""Per-dealer feature matrices on the observation window, with optional secondary-source features.

Every feature is computed only from rows dated on or before the cutoff
(t_max - window), so nothing after the cutoff -- where labels live -- can leak
into the matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_date
from lapsewatch.operators.behaviour import compute_basket, compute_timing, product_use
from lapsewatch.operators.dsl import run_specs
from lapsewatch.operators.events import day_gaps, dealer_days
from lapsewatch.operators.invoices import dated_lines
from lapsewatch.operators.labels import cutoff_or_fail, prediction_labels
from lapsewatch.operators.rfm import RFM_COLUMNS, compute_rfm
from lapsewatch.operators.secondary import (compute_claims, compute_credit, compute_influencers, compute_loyalty,
                                            compute_master, compute_service, compute_visits)
from lapsewatch.session import write_table
from lapsewatch.sources.tables import load

BASKET_COLUMNS = ["basket_diversity", "category_concentration", "channel_diversity", "avg_basket_size", "region_loyalty",
                  "repeat_product_rate"]
TIMING_COLUMNS = ["peak_vs_offpeak_ratio", "weekend_vs_weekday", "order_size_trend", "product_mix_change", "max_gap",
                  "purchase_regularity"]
INVOICE_FEATURES = RFM_COLUMNS + BASKET_COLUMNS + TIMING_COLUMNS

# Feature columns of each secondary catalog that enter models (text features stay out).
SECONDARY_FEATURES = {
    "service": ["ticket_count", "tickets_per_month", "resolution_mean", "resolution_max", "resolution_std", "tat_mean", "tat_max",
                "csat_mean", "csat_min", "csat_std", "csat_trend", "complaint_diversity", "warranty_active_count",
                "days_since_last_ticket"],
    "loyalty": ["points_earned_total", "points_earned_mean", "points_earned_std", "points_earned_max", "points_earned_trend",
                "points_redeemed_total", "points_redeemed_mean", "redemption_ratio", "tier_diversity", "enrollment_tenure_days",
                "txn_type_diversity", "txn_type_count", "loyalty_txn_count"],
    "claims": ["return_count", "returns_per_month", "return_qty_total", "return_qty_mean", "return_qty_max",
               "return_reason_diversity", "days_since_last_return", "return_gap_mean", "return_qty_trend"],
    "field": ["visit_count", "visits_per_month", "days_since_last_visit", "visit_gap_mean", "visit_gap_std", "visit_frequency_30d",
              "visit_frequency_60d", "visit_frequency_90d", "duration_mean", "duration_total", "duration_trend",
              "order_booked_total", "order_booked_mean", "visit_to_order_ratio", "objective_diversity", "entity_type_diversity"],
    "master": ["tenure_days", "status_active", "credit_limit", "territory_size"],
    "credit": ["snapshots", "latest_utilisation", "latest_overdue_share", "months_blocked", "utilisation_change"],
    "influencer": ["influencers", "active_influencers_90d", "top_influencer_share", "points_per_influencer"],
}


def summed_days(events: DataFrame) -> DataFrame:
    """The lines summed per dealer and day, with the gaps between the days, written once.

    Those up to a day are the same as if only the lines up to it had been summed, so that labels and the features
    before a cutoff can start from one table.
    """
    return write_table(day_gaps(dealer_days(events)), events.sparkSession, "dealer_days")


def invoice_matrix(obs_events: DataFrame, specs=(), exclude=(), days: DataFrame | None = None) -> DataFrame:
    """RFM + basket + timing (+ DSL) features of observation rows, minus ``exclude``.

    Most features start from the rows' :func:`summed_days`, which are ``days`` if they are at hand.
    """
    days = summed_days(obs_events) if days is None else days
    products = write_table(product_use(obs_events, days), obs_events.sparkSession, "dealer_products")
    rfm = compute_rfm(obs_events, days)
    basket = compute_basket(obs_events, days, products)
    timing = compute_timing(obs_events, days, products)
    m = rfm.join(basket, "dealer_id", "left").join(timing, "dealer_id", "left")
    if specs:
        dsl, _ = run_specs(obs_events, specs, exclude)
        m = m.join(dsl, "dealer_id", "left")
    drop = [c for c in exclude if c in m.columns and c != "dealer_id"]
    return m.drop(*drop)


def _before(df: DataFrame, date_col: str, cutoff) -> DataFrame:
    return df.where(parse_date(date_col) <= F.lit(cutoff))


ALL_CATALOGS = ("service", "loyalty", "claims", "field", "master", "credit", "influencer")


def secondary_matrix(spark: SparkSession, data_dir: str, cutoff, catalogs=ALL_CATALOGS) -> DataFrame:
    """The chosen secondary catalogs from rows dated on or before ``cutoff``, outer-aligned on dealer_id."""
    builders = {
        "service": lambda: compute_service(_before(load(spark, data_dir, "service_tickets"), "ticket_date", cutoff)),
        "loyalty": lambda: compute_loyalty(_before(load(spark, data_dir, "loyalty_ledger"), "activity_date", cutoff)),
        "claims": lambda: compute_claims(_before(load(spark, data_dir, "claims"), "claim_date", cutoff)),
        "field": lambda: compute_visits(_before(load(spark, data_dir, "field_visits"), "visit_date", cutoff)),
        "master": lambda: compute_master(load(spark, data_dir, "dealers").where(F.to_date("updated_at") <= F.lit(cutoff))),
        "credit": lambda: compute_credit(load(spark, data_dir, "credit_snapshots").where(F.col("as_of_date") <= F.lit(cutoff))),
        "influencer": lambda: compute_influencers(_before(load(spark, data_dir, "loyalty_ledger"), "activity_date", cutoff)),
    }
    parts = {name: builders[name]() for name in catalogs}
    out = None
    for name, df in parts.items():
        sel = df.select("dealer_id", *SECONDARY_FEATURES[name])
        out = sel if out is None else out.join(sel, "dealer_id", "full_outer")
    return out


def observation_setup(spark: SparkSession, data_dir: str, window_days: int = 90, every_column: bool = False):
    """(observation rows, labels, cutoff) for a prediction window after ``t_max - window_days``.

    The rows have the columns that dealer features need, or all of them for features that a caller defines.
    """
    events = dated_lines(load(spark, data_dir, "invoice_lines"), every_column)
    _, _, cutoff = cutoff_or_fail(events, window_days)
    labels = prediction_labels(events, window_days).select("dealer_id", "churn_label")
    return events.where(F.col("d") <= F.lit(cutoff)), labels, cutoff


def observed_matrix(events: DataFrame, window_days: int = 90, specs=(), exclude=()):
    """(features, labels, cutoff) of ``events`` for a prediction window after their latest date minus ``window_days``.

    Cutoff and labels come from the sums per day, without another look at the lines.
    """
    days = summed_days(events)
    _, _, cutoff = cutoff_or_fail(days, window_days)
    observed = F.col("d") <= F.lit(cutoff)
    return (invoice_matrix(events.where(observed), specs, exclude, days.where(observed)),
            prediction_labels(days, window_days).select("dealer_id", "churn_label"), cutoff)


def labelled_matrix(spark: SparkSession, data_dir: str, window_days: int = 90, with_secondary=False,
                    specs=(), exclude=()) -> tuple[DataFrame, list[str]]:
    """(dealer_id, features..., churn_label) for labelled dealers, and the feature names.

    ``with_secondary`` is False, True (all catalogs) or a tuple of catalog names.
    """
    events = dated_lines(load(spark, data_dir, "invoice_lines"), every_column=bool(specs))
    m, labels, cutoff = observed_matrix(events, window_days, specs, exclude)
    if with_secondary:
        catalogs = ALL_CATALOGS if with_secondary is True else tuple(with_secondary)
        sec = secondary_matrix(spark, data_dir, cutoff, catalogs)
        sec = sec.drop(*[c for c in exclude if c in sec.columns and c != "dealer_id"])
        m = m.join(sec, "dealer_id", "left")
    feats = [c for c in m.columns if c != "dealer_id"]
    return m.join(labels, "dealer_id", "inner"), feats


def dealer_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation-window matrix: RFM, behaviour and example DSL features, minus an excluded feature."""
    from lapsewatch.operators.dsl import EXAMPLE_SPECS
    obs, _, _ = observation_setup(spark, data_dir, 90, every_column=True)
    specs = [s for s in EXAMPLE_SPECS if s["name"] not in ("invalid_example",)]
    return invoice_matrix(obs, specs, exclude=("excluded_example", "weekend_vs_weekday"))


def multi_source_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice dealers' observation-window matrix with every secondary catalog left-joined."""
    obs, _, cutoff = observation_setup(spark, data_dir, 90)
    return invoice_matrix(obs).join(secondary_matrix(spark, data_dir, cutoff), "dealer_id", "left")
