"""Schemas of the input tables."""

from collections.abc import Mapping

# Raw booking fields as delivered by source systems. Both timestamps are unparsed strings.
BOOKING_FIELDS = {
    "booking_id": "string",
    "booking_ts": "string",
    "departure_ts": "string",
    "lead_time_days": "double",
    "mode": "string",
    "channel": "string",
    "customer_id": "string",
    "customer_type": "string",
    "origin_hub": "string",
    "origin_country": "string",
    "destination_hub": "string",
    "destination_country": "string",
    "is_international": "boolean",
    "service_code": "string",
    "weight_kg": "double",
    "volume_m3": "double",
    "teu": "double",
    "ldm": "double",
    "chargeable_kg": "double",
    "booked_capacity": "double",
    "available_capacity": "double",
    "first_time_right": "boolean",
    "missing_address": "boolean",
    "missing_customs_doc": "boolean",
    "wrong_weight": "boolean",
    "missing_service_code": "boolean",
    "amendment_count": "bigint",
    "cancelled": "boolean",
    "no_show": "boolean",
    "defect_reason": "string",
}

# Risk model features, limited to what is known when a booking is submitted.
RISK_FEATURES = {
    "mode": "string",
    "channel": "string",
    "customer_type": "string",
    "origin_hub": "string",
    "destination_hub": "string",
    "service_code": "string",
    "lead_time_days": "double",
    "weight_kg": "double",
    "volume_m3": "double",
    "capacity_utilization": "double",
    "is_international": "int",
}

# Booking fields served to the operational application.
SERVING_FIELDS = {
    "booking_id": "string",
    "booking_ts": "timestamp",
    "mode": "string",
    "channel": "string",
    "is_electronic": "boolean",
    "customer_type": "string",
    "lane": "string",
    "is_international": "boolean",
    "weight_kg": "double",
    "capacity_utilization": "double",
    "lead_time_days": "double",
    "first_time_right": "boolean",
    "amendment_count": "int",
    "no_show": "boolean",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


INPUT_TABLES = {
    "raw_bookings": {
        "record_id": "bigint",
        **BOOKING_FIELDS,
        "source_file": "string",
        "ingest_ts": "timestamp",
    },
    "landing_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "line_text": "string",
    },
    "defect_replies": {
        "reply_id": "bigint",
        "booking_id": "string",
        "channel": "string",
        "mode": "string",
        "lane": "string",
        "defect_reason": "string",
        "classification": "string",
        "replied_at": "timestamp",
    },
    "score_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "records": f"array<struct<{to_ddl(RISK_FEATURES)}>>",
    },
    "prediction_log": {
        "prediction_id": "bigint",
        "model_version": "string",
        "scored_at": "timestamp",
        "channel": "string",
        "logged_risk": "double",
        "needs_correction": "int",
    },
    "booking_store": SERVING_FIELDS,
    "kpi_store": {"metric": "string", "value": "double", "updated_at": "timestamp"},
    "hubs": {"hub_code": "string", "country": "string"},
    "analyst_questions": {"question_id": "bigint", "question_text": "string"},
}
