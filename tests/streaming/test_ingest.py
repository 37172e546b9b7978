"""Tests for bronze ingestion. The deliberately corrupt lines are synthetic test data."""

import json
import os
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from freightlens.schemas import BOOKING_FIELDS
from freightlens.sources.landing import stream_lines
from freightlens.streaming.ingest import (
    BRONZE_TABLE,
    bronze_to_raw_bookings,
    to_bronze_rows,
    ingest_landing,
    run_ingest_landing_stream,
)
from freightlens.streaming.runner import write_stream_to_files
from tests.support import (
    add_input_file,
    assert_same_rows,
    booking_line,
    column,
    collect_dicts,
    write_landing_file,
    read_rows,
    utc,
)


def parse_value(value, dtype):
    text = (
        value
        if isinstance(value, str) or value is None
        else json.dumps(value, separators=(",", ":"))
    )
    if dtype == "string" or text is None:
        return text
    if dtype == "boolean":
        return {"true": True, "false": False}.get(text)
    pattern, cast = (
        (r"-?\d+", int) if dtype == "bigint" else (r"-?\d+(\.\d+)?(e[-+]?\d+)?", float)
    )
    return cast(text) if re.fullmatch(pattern, text) else None


def read_line(line):
    """Parse a landing line into the expected bronze row using Python's JSON parser."""
    try:
        parsed = json.loads(line["line_text"])
    except ValueError:
        parsed = None
    fields = parsed if isinstance(parsed, dict) else {}
    row = {
        name: parse_value(fields.get(name), dtype)
        for name, dtype in BOOKING_FIELDS.items()
    }
    corrupt_record = None if isinstance(parsed, dict) else line["line_text"]
    return row | {"corrupt_record": corrupt_record, "source_file": line["file_name"]}


def assert_all_lines_ingested(bronze_df, data_dir):
    lines = [
        line
        for line in read_rows(data_dir, "landing_lines")
        if line["line_text"].strip(" \t")
    ]
    assert_same_rows(
        collect_dicts(bronze_df.filter("ingest_ts IS NOT NULL").drop("ingest_ts")),
        list(map(read_line, lines)),
    )


@pytest.mark.parametrize(
    ("tables", "files_per_batch"),
    [("data_dir", None), ("odd_dir", 4), ("empty_dir", None)],
)
def test_ingests_every_non_blank_line_into_bronze(
    spark, request, tables, files_per_batch
):
    data_dir = request.getfixturevalue(tables)
    assert_all_lines_ingested(
        run_ingest_landing_stream(spark, data_dir, files_per_batch=files_per_batch),
        data_dir,
    )


def test_double_overflow_is_parsed_as_null(warehouse, tmp_path):
    write_landing_file(
        tmp_path / "in",
        "a.jsonl",
        '{"booking_id": "BK-1", "weight_kg": 1e999, "teu": 1e99}',
    )
    assert ingest_landing(str(tmp_path / "in"), warehouse).select(
        "weight_kg", "teu"
    ).collect() == [(None, 1e99)]


def test_incremental_run_loads_only_new_files_regardless_of_mtime(warehouse, tmp_path):
    landing_dir = tmp_path / "in"
    write_landing_file(landing_dir, "a.jsonl", booking_line(), booking_line())
    initial_rows = collect_dicts(ingest_landing(str(landing_dir), warehouse))
    write_landing_file(landing_dir, "late & süd+1%.jsonl", booking_line())
    os.utime(landing_dir / "late & süd+1%.jsonl", (86_400, 86_400))
    bronze_df = ingest_landing(str(landing_dir), warehouse)
    assert column(bronze_df, "source_file", order_by="ingest_ts") == [
        "a.jsonl",
        "a.jsonl",
        "late & süd+1%.jsonl",
    ]
    assert collect_dicts(bronze_df.filter("source_file = 'a.jsonl'")) == initial_rows


def test_pending_lines_are_ingested_exactly_once(spark, warehouse, tmp_path):
    for line_id, file_name in enumerate(["first 100%", "second"], 1):
        line = {
            "line_id": line_id,
            "file_name": file_name,
            "landed_at": utc(2025, 1, 1),
            "line_text": booking_line(),
        }
        add_input_file(tmp_path, "landing_lines", [line])
        assert (
            run_ingest_landing_stream(spark, str(tmp_path), warehouse.root).count()
            == line_id
        )


def test_interrupted_landing_write_leaves_no_partial_delivery(
    spark, odd_dir, warehouse, monkeypatch
):
    def write_one_line_and_fail(_, path):
        write_landing_file(
            Path(path) / "delivery=plain.jsonl.parts", "part-0.txt", booking_line()
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "text", write_one_line_and_fail)
        run_ingest_landing_stream(spark, odd_dir, warehouse.root)
    assert_all_lines_ingested(
        run_ingest_landing_stream(spark, odd_dir, warehouse.root), odd_dir
    )


def test_mid_batch_failure_does_not_lose_or_duplicate_lines(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "in")
    for i in range(4):
        write_landing_file(
            landing_dir, f"{i}.jsonl", booking_line(booking_id=f"BK-{i}")
        )
    stream_df = to_bronze_rows(stream_lines(spark, landing_dir, files_per_batch=2))
    failing_df = stream_df.filter(
        F.assert_true(F.col("booking_id") != "BK-3", "stopped by the test").isNull()
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        write_stream_to_files(failing_df, warehouse, "bronze", BRONZE_TABLE)
    bronze_df = ingest_landing(landing_dir, warehouse)
    assert column(bronze_df, "booking_id", order_by="booking_id") == [
        "BK-0",
        "BK-1",
        "BK-2",
        "BK-3",
    ]


def test_record_ids_are_stable_across_incremental_runs(warehouse, tmp_path):
    landing_dir = str(tmp_path / "in")
    write_landing_file(
        landing_dir,
        "b.jsonl",
        booking_line(booking_id="first"),
        "{cut",
        booking_line(booking_id="second"),
    )
    before = collect_dicts(
        bronze_to_raw_bookings(ingest_landing(landing_dir, warehouse)).orderBy(
            "record_id"
        )
    )
    write_landing_file(landing_dir, "a.jsonl", booking_line(booking_id="third"))
    after = collect_dicts(
        bronze_to_raw_bookings(ingest_landing(landing_dir, warehouse)).orderBy(
            "record_id"
        )
    )
    assert [row["booking_id"] for row in after] == ["first", "second", "third"]
    assert after[:2] == before
