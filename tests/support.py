"""Helpers for building small test inputs and comparing results."""

import datetime
import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from freightlens.jobs import build_reference_sql
from freightlens.plans.layers.clean import conform_bookings
from freightlens.schemas import INPUT_TABLES, RISK_FEATURES

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_RECORDS = pa.list_(
    pa.struct([(name, _ARROW_TYPES[dtype]) for name, dtype in RISK_FEATURES.items()])
)

# Disable partition coalescing and automatic broadcast joins so that small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

VALID_BOOKING = {
    "booking_id": "BK-1",
    "booking_ts": "2025-03-05 10:00:00",
    "departure_ts": "2025-03-07 10:00:00",
    "lead_time_days": 2.0,
    "mode": "ROAD",
    "channel": "API",
    "customer_id": "CUST-1",
    "customer_type": "SAMPLES",
    "origin_hub": "AAA",
    "origin_country": "XA",
    "destination_hub": "BBB",
    "destination_country": "XB",
    "is_international": True,
    "service_code": "EXP-12",
    "weight_kg": 10.0,
    "volume_m3": 0.5,
    "teu": 0.0,
    "ldm": 1.0,
    "chargeable_kg": 0.0,
    "booked_capacity": 1.0,
    "available_capacity": 10.0,
    "first_time_right": True,
    "missing_address": False,
    "missing_customs_doc": False,
    "wrong_weight": False,
    "missing_service_code": False,
    "amendment_count": 0,
    "cancelled": False,
    "no_show": False,
    "defect_reason": "",
}


def utc(*parts):
    return datetime.datetime(*parts, tzinfo=datetime.UTC)


def records(*overrides, first_id=1):
    """Build one raw record per dict of overrides to VALID_BOOKING. IDs are unique unless overridden."""
    ingest_metadata = {"source_file": "a.jsonl", "ingest_ts": utc(2025, 3, 6)}
    return [
        VALID_BOOKING
        | ingest_metadata
        | {"record_id": record_id, "booking_id": f"BK-{record_id}"}
        | override
        for record_id, override in enumerate(overrides, first_id)
    ]


def booking_line(**overrides):
    """Return VALID_BOOKING as a JSON line with the given overrides applied."""
    return json.dumps(VALID_BOOKING | overrides)


def write_landing_file(landing_dir, file_name, *lines):
    """Write the lines to a file in the landing directory."""
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    (Path(landing_dir) / file_name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        [
            (name, _ARROW_TYPES.get(dtype, _RECORDS))
            for name, dtype in INPUT_TABLES[table_name].items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_raw_df(spark, *overrides):
    return make_input_df(spark, "raw_bookings", records(*overrides))


def make_clean_df(spark, *overrides):
    return conform_bookings(make_raw_df(spark, *overrides))


def add_input_file(data_dir, table_name, rows):
    """Add one Parquet file to an input table, creating the table if needed."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def sql_rows(data_dir, query_name):
    """Run the named reference SQL query and return its rows with timestamps in UTC."""
    return _rows_in_utc(query_duckdb(data_dir, build_reference_sql(query_name)))


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts with timestamps in UTC."""
    return _rows_in_utc(df.toArrow())


def column(df, col_name, order_by="record_id"):
    return [row[col_name] for row in collect_dicts(df.orderBy(order_by))]


def _rows_in_utc(table):
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _to_utc(value):
    if not isinstance(value, datetime.datetime):
        return value
    return (
        value.astimezone(datetime.UTC)
        if value.tzinfo
        else value.replace(tzinfo=datetime.UTC)
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    assert len(actual) == len(expected)

    def sort_key(row):
        values = [_to_utc(row[name]) for name in sorted(row)]
        non_floats = [repr(value) for value in values if not isinstance(value, float)]
        rounded_floats = [
            round(value, 6) for value in values if isinstance(value, float)
        ]
        return non_floats, rounded_floats, [value is None for value in values]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-10, abs_tol=1e-12
                ), (name, actual_row, expected_row)
            else:
                assert _to_utc(actual_row[name]) == _to_utc(value), (
                    name,
                    actual_row,
                    expected_row,
                )


def assert_matches_sql(df, data_dir, query_name):
    expected = query_duckdb(data_dir, build_reference_sql(query_name))
    assert df.columns == expected.column_names
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def pairwise_auc(scores, labels):
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    return (
        float(
            np.mean(
                [
                    np.mean(np.sign(score - scores[labels == 0]))
                    for score in scores[labels == 1]
                ]
            )
            + 1
        )
        / 2
    )


def channel_baseline_auc(train_pdf, test_pdf):
    """Compute the ROC AUC of scoring each test row by its channel's failure rate in the training set."""
    failure_rates = train_pdf.groupby("channel").needs_correction.mean()
    return pairwise_auc(
        test_pdf.channel.map(failure_rates).fillna(train_pdf.needs_correction.mean()),
        test_pdf.needs_correction,
    )


def measure_shuffle_bytes(spark, action):
    """Run the action and return the number of shuffle bytes it writes."""

    def get_total_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
