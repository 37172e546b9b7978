"""Data dictionary for the clean table, stored with the table as column metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.columns import explode_records
from freightlens.operators.aggregate import summarise

CLEAN_TABLE_COMMENT = "One typed row per delivered booking record, with lane, capacity, defect and calendar columns."

COLUMN_COMMENTS = {
    "record_id": "The delivered record. Resends and amendments of a booking each have their own.",
    "booking_id": "The booking's number, as the sender wrote it.",
    "booking_ts": "Time of submission; null if it could not be read.",
    "departure_ts": "Planned departure; null if it could not be read.",
    "lead_time_days": "How many days before departure the booking came in.",
    "mode": "How the goods travel: AIR, OCEAN or ROAD.",
    "channel": "How the booking reached us: API, EDI, PORTAL, EMAIL or FAX_OCR.",
    "customer_id": "Who ships the goods.",
    "customer_type": "The customer's line of business.",
    "origin_hub": "The hub where the lane starts.",
    "origin_country": "The country in which the lane starts.",
    "destination_hub": "The hub where the lane ends.",
    "destination_country": "The country in which the lane ends.",
    "is_international": "Whether the two countries differ.",
    "service_code": "The service level asked for.",
    "weight_kg": "Weight with packaging, in kilograms.",
    "volume_m3": "Size in cubic metres.",
    "teu": "Size in twenty-foot containers, the unit of ocean freight.",
    "ldm": "Size in loading metres, the unit of road freight.",
    "chargeable_kg": "Billable kilograms, the unit of air freight.",
    "booked_capacity": "Space taken, in the mode's unit.",
    "available_capacity": "The service's allotment, in the mode's unit.",
    "first_time_right": "Whether nobody had to correct the booking by hand.",
    "missing_address": "Whether the address was incomplete.",
    "missing_customs_doc": "Whether a customs document was missing.",
    "wrong_weight": "Whether the declared weight or size was wrong.",
    "missing_service_code": "Whether the service level was missing or unclear.",
    "amendment_count": "How often the booking was changed after submission.",
    "cancelled": "Whether the customer withdrew the booking.",
    "no_show": "Whether the cargo never came.",
    "defect_reason": "What was wrong, in a clerk's words; usually empty for a faultless booking.",
    "is_electronic": "Whether the channel is API or EDI.",
    "lane": "Origin and destination hub, joined by a hyphen.",
    "capacity_utilization": "Booked over available capacity; above 1 means overbooked.",
    "defect_count": "How many of the four completeness flags are set; null if any is unknown.",
    "booking_date": "UTC date of submission.",
    "booking_week": "Monday 00:00 UTC of the week of submission.",
    "booking_month": "First day, 00:00 UTC, of the month of submission.",
}

# Tags that analysts use to search for columns.
COLUMN_TAGS = {
    "first_time_right": {"kpi_family": "quality"},
    "amendment_count": {"kpi_family": "quality"},
    "no_show": {"kpi_family": "quality"},
    "channel": {"kpi_family": "quality", "topic": "automation_share"},
    "defect_reason": {"kpi_family": "quality", "genai_input": "true"},
    "booked_capacity": {"kpi_family": "volume"},
    "lead_time_days": {"kpi_family": "volume", "topic": "booking_velocity"},
    "origin_hub": {"kpi_family": "volume", "topic": "lane"},
    "destination_hub": {"kpi_family": "volume", "topic": "lane"},
}


def with_column_metadata(clean_df: DataFrame) -> DataFrame:
    """Attach comments and tags as column metadata. This is idempotent and leaves the data unchanged."""
    annotated_columns = []
    for field in clean_df.schema:
        entry = {
            "comment": COLUMN_COMMENTS.get(field.name),
            "tags": COLUMN_TAGS.get(field.name),
        }
        metadata = field.metadata | {
            key: value for key, value in entry.items() if value
        }
        annotated_columns.append(F.col(field.name).alias(field.name, metadata=metadata))
    return clean_df.select(*annotated_columns)


def get_column_tags(df: DataFrame) -> list[tuple[str, str, str]]:
    """Return the tags in the schema metadata as (column, key, value) tuples."""
    return [
        (field.name, *tag)
        for field in df.schema
        for tag in sorted(field.metadata.get("tags", {}).items())
    ]


def find_columns_by_tag(df: DataFrame, key: str, value: str | None = None) -> list[str]:
    """Return the columns tagged with ``key``, optionally filtered by tag ``value``."""
    return [
        column
        for column, tag_key, tag_value in get_column_tags(df)
        if tag_key == key and value in (None, tag_value)
    ]


def compute_tag_coverage(df: DataFrame) -> DataFrame:
    """Return one row per column tag, with the non-null count of that column."""
    tags = get_column_tags(df)
    non_null_counts_df = summarise(
        df, [], **{column: F.count(column) for column, _, _ in tags}
    )
    entries = (
        {
            "column_name": F.lit(column),
            "tag_key": F.lit(key),
            "tag_value": F.lit(value),
            "filled_rows": F.col(column),
        }
        for column, key, value in tags
    )
    return non_null_counts_df.select(explode_records(entries))
