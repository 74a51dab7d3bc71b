"""Declared schemas of the eight raw exports and the role each source plays.

Reading with a declared schema (never inference) keeps types stable across
extracts and lets the scan skip schema discovery on large folders.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {"STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
          "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType()}


def _schema(spec: str) -> T.StructType:
    """Flat "name TYPE, ..." list to a StructType (no session needed at import time)."""
    fields = [item.strip().split() for item in spec.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": _schema(
        "invoice_id STRING, line_no INT, invoice_date STRING, posting_month STRING, dealer_id BIGINT, "
        "customer_name_at_invoice STRING, sku_id STRING, sku_name_at_invoice STRING, category STRING, "
        "quantity BIGINT, uom STRING, gross_amount DOUBLE, discount_amount DOUBLE, net_amount DOUBLE, "
        "scheme_name STRING, sales_rep_id STRING, territory STRING, state STRING, city STRING, "
        "order_source STRING, payment_status STRING, free_text_note STRING, loaded_at TIMESTAMP_NTZ"
    ),
    "dealers": _schema(
        "dealer_id BIGINT, legacy_code STRING, dealer_name STRING, owner_name STRING, role STRING, "
        "channel STRING, parent_dealer_id BIGINT, state STRING, state_clean STRING, city STRING, "
        "pincode STRING, route_type STRING, sales_rep_id STRING, territory STRING, tax_code STRING, "
        "mobile STRING, onboarded_date STRING, credit_limit STRING, payment_terms_days INT, "
        "current_status STRING, data_quality_note STRING, updated_at TIMESTAMP_NTZ"
    ),
    "sku_catalog": _schema(
        "sku_id STRING, legacy_sku_code STRING, category STRING, sku_name STRING, pack_size STRING, "
        "uom STRING, mrp DOUBLE, active_flag STRING"
    ),
    "field_visits": _schema(
        "visit_id BIGINT, visit_date STRING, dealer_id BIGINT, customer_name STRING, activity_type STRING, "
        "sales_rep_id STRING, territory STRING, visit_outcome STRING, next_action_date STRING, "
        "minutes_spent STRING, order_booked STRING, lat_long_quality STRING, free_text_note STRING, "
        "logged_at TIMESTAMP_NTZ"
    ),
    "claims": _schema(
        "claim_id BIGINT, claim_date STRING, dealer_id BIGINT, sku_id STRING, claim_type STRING, "
        "quantity BIGINT, claim_amount DOUBLE, approved_amount DOUBLE, status STRING, reason_text STRING, "
        "document_status STRING, submitted_at TIMESTAMP_NTZ"
    ),
    "loyalty_ledger": _schema(
        "ledger_id BIGINT, activity_date STRING, member_id BIGINT, mapped_dealer_id BIGINT, "
        "activity_type STRING, points_earned BIGINT, points_redeemed BIGINT, bill_value DOUBLE, "
        "member_tier STRING, enrolled_on STRING, approval_status STRING"
    ),
    "service_tickets": _schema(
        "ticket_id BIGINT, ticket_date STRING, mapped_dealer_id BIGINT, fleet_id STRING, "
        "complaint_category STRING, resolved_date STRING, tat_hours DOUBLE, csat_score DOUBLE, "
        "warranty_status STRING, issue_count INT, note STRING"
    ),
    "credit_snapshots": _schema(
        "dealer_id BIGINT, as_of_date DATE, credit_limit DOUBLE, outstanding_amount DOUBLE, "
        "not_due_amount DOUBLE, days_1_30 DOUBLE, days_31_60 DOUBLE, days_61_90 DOUBLE, "
        "days_90_plus DOUBLE, last_payment_date STRING, block_flag STRING, collector_note STRING"
    ),
}

# Declared kind of each source (what its rows describe).
SOURCE_KINDS: dict[str, str] = {
    "invoice_lines": "transaction",
    "service_tickets": "service",
    "loyalty_ledger": "loyalty",
    "claims": "returns",
    "field_visits": "field",
    "dealers": "master",
    "credit_snapshots": "credit",
    "sku_catalog": "product",
}

# Dealer key column of each source.
DEALER_KEYS: dict[str, str] = {
    "invoice_lines": "dealer_id",
    "field_visits": "dealer_id",
    "claims": "dealer_id",
    "loyalty_ledger": "mapped_dealer_id",
    "service_tickets": "mapped_dealer_id",
    "credit_snapshots": "dealer_id",
    "dealers": "dealer_id",
}

# Date text and number text columns of each source that the ingest job parses.
DATE_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "invoice_lines": ("invoice_date",),
    "dealers": ("onboarded_date",),
    "field_visits": ("visit_date",),
    "claims": ("claim_date",),
    "loyalty_ledger": ("activity_date", "enrolled_on"),
    "service_tickets": ("ticket_date", "resolved_date"),
    "credit_snapshots": ("last_payment_date",),
}
NUMBER_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "dealers": ("credit_limit",),
    "field_visits": ("minutes_spent", "order_booked"),
}

# Main event date of each source.
EVENT_DATES: dict[str, str] = {
    "invoice_lines": "invoice_date",
    "field_visits": "visit_date",
    "claims": "claim_date",
    "loyalty_ledger": "activity_date",
    "service_tickets": "ticket_date",
    "credit_snapshots": "as_of_date",
}

# Column roles of each source, in column order ("other" for unmapped columns).
ROLES: dict[str, dict[str, str]] = {
    "invoice_lines": {
        "invoice_id": "other", "line_no": "other", "invoice_date": "transaction_date", "posting_month": "other",
        "dealer_id": "customer_id", "customer_name_at_invoice": "other", "sku_id": "product", "sku_name_at_invoice": "other",
        "category": "category", "quantity": "quantity", "uom": "other", "gross_amount": "other", "discount_amount": "other",
        "net_amount": "amount", "scheme_name": "other", "sales_rep_id": "other", "territory": "other", "state": "other",
        "city": "region", "order_source": "channel", "payment_status": "other", "free_text_note": "other", "loaded_at": "other",
    },
    "dealers": {
        "dealer_id": "customer_id", "territory": "territory", "current_status": "status", "credit_limit": "credit_limit",
        "onboarded_date": "registration_date", "payment_terms_days": "payment_terms",
    },
    "field_visits": {
        "visit_date": "visit_date", "dealer_id": "customer_id", "activity_type": "entity_type", "visit_outcome": "objective",
        "minutes_spent": "visit_duration", "order_booked": "order_booked", "sales_rep_id": "rep_id",
    },
    "claims": {
        "claim_date": "return_date", "dealer_id": "customer_id", "quantity": "return_quantity", "reason_text": "return_reason",
        "sku_id": "product",
    },
    "loyalty_ledger": {
        "activity_date": "date", "mapped_dealer_id": "customer_id", "member_id": "influencer_id", "activity_type": "txn_type",
        "points_earned": "points_earned", "points_redeemed": "points_redeemed", "member_tier": "tier", "enrolled_on": "enrollment_date",
    },
    "service_tickets": {
        "ticket_date": "ticket_date", "mapped_dealer_id": "customer_id", "complaint_category": "complaint_category",
        "resolved_date": "resolution_date", "tat_hours": "tat", "csat_score": "csat_score", "warranty_status": "warranty_status",
    },
    "credit_snapshots": {
        "dealer_id": "customer_id", "as_of_date": "date", "credit_limit": "credit_limit", "outstanding_amount": "outstanding",
    },
}
