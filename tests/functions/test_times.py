import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freightlens.functions.times import (
    format_utc,
    month_label,
    month_start,
    parse_utc,
    utc_date,
    week_start,
)
from tests.support import collect_dicts

VALID_TIMESTAMPS = [
    "2024-02-29 23:59:59",
    "2025-03-09 02:30:00",
    "2024-12-30 00:00:00",
    "1969-12-31 23:59:59",
    "1582-10-10 12:00:00",
]

INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-29 10:00:00",
    "2025-13-01 10:00:00",
    "2025-01-01 24:00:00",
    "2025-01-01 23:60:00",
    "2025-01-01 23:59:60",
    "0000-01-01 00:00:00",
    "2025-01-01",
    "2025-1-1 1:00:00",
    "2025-01-01T10:00:00",
    "2025-01-01 10:00:00Z",
    "2025-01-01 10:00:00.5",
    " 2025-01-01 10:00:00",
    "2025-01-01 10:00:00\n",
    "２０２５-01-01 10:00:00",
]


def parse_timestamps(spark, texts):
    return spark.createDataFrame(pa.table({"text": texts})).withColumn(
        "instant", parse_utc(F.col("text"))
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_calendar_grains_use_utc_in_any_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    instant = F.col("instant")
    date = utc_date(F.col("instant"))
    grains = {
        "date": date,
        "week": week_start(date),
        "month": month_start(date),
        "label": month_label(instant),
    }
    for row in collect_dicts(
        parse_timestamps(spark, VALID_TIMESTAMPS).withColumns(
            grains | {"printed": format_utc(instant)}
        )
    ):
        timestamp = datetime.datetime.fromisoformat(row["text"] + "Z")
        midnight = timestamp.replace(hour=0, minute=0, second=0)
        assert row == {
            "text": row["printed"],
            "instant": timestamp,
            "date": timestamp.date(),
            "week": midnight - datetime.timedelta(timestamp.weekday()),
            "month": midnight.replace(day=1),
            "label": row["text"][:7],
            "printed": row["text"],
        }


def test_invalid_or_malformed_timestamps_parse_to_null(spark):
    assert (
        parse_timestamps(spark, INVALID_TIMESTAMPS)
        .filter("instant IS NOT NULL")
        .collect()
        == []
    )
