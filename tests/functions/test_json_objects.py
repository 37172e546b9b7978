"""Test JSON object parsing. The deliberately malformed JSON is synthetic test data."""

import pyarrow as pa
from pyspark.sql import functions as F

from freightlens.functions.json_objects import parse_record
from tests.support import collect_dicts

FIELDS = {"text": "string", "number": "double", "count": "bigint", "flag": "boolean"}

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"text": "a"}]',
    '{"text": "a"',
    '{"text": "a"}}',
    '{"text": "a"}]',
    '{"text": "a"},',
    '{"text": "a"} thanks',
    '{"text": "a"}{"text": "b"}',
    '{"text": "a"}, {"text": "b"}',
    '{"number": "x"} thanks',
    'Here: {"text": "a"}',
    "{'text': 'a'}",
    '{text: "a"}',
    '{"text": "a",}',
    '{"number": NaN}',
    '{"count": 007}',
    '{"text": "bad \\x escape"}',
    '{"ignored": "bad \\x escape"}',
    '{"ignored": [1, 2}',
    '{"text": "a"},{}],"z":[1',
    '{"text": "a"}],"items":[{"text": "b"}',
    '{"text": "a"},null],"closed":true}',
]

PARSE_CASES = {
    "{}": {},
    ' {\t"text" : "a\\n\\u00e9\\ud83d\\ude00" } ': {"text": "a\né😀"},
    '{"text": "", "number": 1, "count": 2, "flag": false}': {
        "text": "",
        "number": 1.0,
        "count": 2,
        "flag": False,
    },
    '{"number": "-1.5e2", "count": "3", "flag": "true"}': {
        "number": -150.0,
        "count": 3,
        "flag": True,
    },
    '{"number": "12 kg", "count": 1.5, "flag": 1, "text": "kept"}': {"text": "kept"},
    '{"number": "", "count": "", "flag": "", "text": "kept"}': {"text": "kept"},
    '{"number": [1], "count": {"count": 2}, "flag": "yes", "text": "kept"}': {
        "text": "kept"
    },
    '{"number": "NaN", "count": 99999999999999999999, "flag": "TRUE"}': {},
    '{"number": "1d", "count": true}': {},
    '{"text": 12}': {"text": "12"},
    '{"text": true}': {"text": "true"},
    '{"text": {"a":[1,"b"]}}': {"text": '{"a":[1,"b"]}'},
    '{"text": null, "Text": "other", "nested": {"number": 1}}': {},
    '{"count": 1, "count": 2}': {"count": 2},
    '{"broken": "only a key", "closed": false, "items": 1, "count": 4}': {"count": 4},
}


def read(spark, texts):
    lines_df = spark.createDataFrame(pa.table({"line": list(texts)}))
    parsed_df = lines_df.withColumn("record", parse_record(F.col("line"), FIELDS))
    return {row["line"]: row["record"] for row in collect_dicts(parsed_df)}


def test_invalid_json_objects_parse_to_null(spark):
    assert read(spark, INVALID_JSON_OBJECTS) == dict.fromkeys(INVALID_JSON_OBJECTS)


def test_truncated_objects_parse_to_null(spark):
    valid_json = '{"text": "a}\\"]", "extra": {"b": [1, {"c": null}]}, "number": "1", "flag": true}'
    truncated = [valid_json[:length] for length in range(len(valid_json))]
    assert read(spark, truncated) == dict.fromkeys(truncated)


def test_invalid_value_nulls_only_its_own_field(spark):
    assert read(spark, PARSE_CASES) == {
        line: dict.fromkeys(FIELDS) | fields for line, fields in PARSE_CASES.items()
    }
