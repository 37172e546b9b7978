"""Profile landing files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.columns import evaluate_once, first_matching_label
from freightlens.functions.json_objects import parse_object
from freightlens.operators.aggregate import summarise
from freightlens.schemas import BOOKING_FIELDS
from freightlens.sources.inputs import read_input
from freightlens.sources.landing import is_blank_line, prepare_landing_dir, read_lines
from freightlens.sources.warehouse import Warehouse

# Matches a key with its colon, or a string value, in valid JSON. Substituting the capture groups empties string values.
_KEY_OR_STRING = r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")'

# Also matches numbers (capturing nothing) and booleans (capturing only the trailing "e").
_KEY_OR_VALUE = _KEY_OR_STRING + r"|[-\d][-+.\deE]*+|(?:tru|fals)(e)"


def compute_landing_file_counts(lines: DataFrame) -> DataFrame:
    """Count rows, blank and malformed lines, rows without an id, and distinct bookings per ``source_file``."""
    is_blank = is_blank_line()
    record = F.col("record")
    return summarise(
        _with_parsed_record(lines),
        [F.col("source_file").alias("file_name")],
        raw_rows=F.count_if(~is_blank),
        blank_lines=F.count_if(is_blank),
        corrupt_rows=F.count_if(record.isNull() & ~is_blank),
        rows_without_id=F.count_if(record.isNotNull() & record["booking_id"].isNull()),
        distinct_bookings=F.count_distinct(record["booking_id"]),
    )


def detect_landing_schema_drift(lines: DataFrame) -> DataFrame:
    """Return every top-level key in the landed JSON, with each observed type and when it was first seen.

    With values stripped, most lines in a file have the same structure. Lines are therefore counted by that
    structural signature (``outline``), and only one example per signature is exploded into keys.
    """
    signatures = summarise(
        _with_parsed_record(lines).filter("record IS NOT NULL"),
        [
            "file_name",
            F.regexp_replace("line_text", _KEY_OR_VALUE, "$1$2$3$4").alias("outline"),
        ],
        lines=F.count("*"),
        landed_at=F.min("landed_at"),
        example=F.min("line_text"),
    )
    return summarise(
        _explode_json_fields(signatures),
        ["field", "json_type"],
        line_count=F.sum("lines"),
        file_count=F.count_distinct("file_name"),
        first_landed_at=F.min("landed_at"),
        expected=F.col("field").isin(*BOOKING_FIELDS),
    )


def _with_parsed_record(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "record",
        evaluate_once(parse_object(F.col("line_text"), "struct<booking_id string>")),
    )


def _explode_json_fields(signatures: DataFrame) -> DataFrame:
    """Explode each ``example`` into one row per top-level ``field``, with the ``json_type`` of its last occurrence.

    ``"12"`` and ``12`` are identical when parsed as strings, so string values are emptied before inferring types.
    """
    entries = F.from_json(
        F.regexp_replace("example", _KEY_OR_STRING, "$1$2$3"), "map<string, string>"
    )
    later_keys = F.slice(
        F.map_keys("entries"), F.col("position") + 2, F.size("entries")
    )
    value = F.col("value")
    type_conditions = {
        "null": value.isNull(),
        "string": value == "",
        "boolean": value.isin("true", "false"),
        "object": value.startswith("{"),
        "array": value.startswith("["),
    }
    return (
        signatures.withColumn("entries", evaluate_once(entries))
        .select("*", F.posexplode("entries").alias("position", "field", "value"))
        .filter(~F.array_contains(later_keys, F.col("field")))
        .withColumn(
            "json_type", first_matching_label(type_conditions, otherwise="number")
        )
    )


def run_landing_file_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the pending files and compute record counts for each file."""
    return compute_landing_file_counts(
        read_lines(spark, prepare_landing_dir(data_dir, Warehouse(spark, output_dir)))
    )


def run_landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of all landed JSON to detect new keys and keys with inconsistent types."""
    return detect_landing_schema_drift(read_input(spark, data_dir, "landing_lines"))
