"""Small input tables sampled from pools of edge-case values.

All data is synthetic, including the model responses and the deliberately malformed JSON.
"""

import datetime
import json
import random

from freightlens.schemas import BOOKING_FIELDS, RISK_FEATURES, SERVING_FIELDS
from tests.support import add_input_file, utc

_TIMES = [
    *(
        f"2024-12-31 {time_of_day}"
        for time_of_day in ("21:30:00", "22:30:00", "23:30:01", "23:59:59")
    ),
    "2025-01-01 00:00:00",
    "2025-01-05 23:59:59",
    "2025-01-06 00:00:00",
    "2025-01-28 12:00:00",
    "2025-02-25 12:00:00",
    "2025-03-09 02:30:00",
    "2024-01-15 08:00:00",
    "2024-02-29 08:00:00",
    "1969-12-31 23:00:00",
]
_INVALID_TIMES = [
    "",
    "n/a",
    "2025-02-30 10:00:00",
    "2025-1-1 1:00:00",
    "2025-01-01T10:00:00",
    "2025-01-01 24:00:00",
]
_HUBS = ["AAA"] * 6 + ["BBB"] * 4 + ["CCC", "aaa", "", "A-B", "A", "B-A", "ZZZ", "FRA"]
_AMOUNTS = [
    0.0,
    -0.0,
    0.0001,
    0.005,
    0.01,
    0.05,
    0.15,
    0.25,
    1.0,
    1.005,
    1.01,
    2.675,
    -0.05,
    -1.0,
    8.0,
    99999.0,
]

DEFECT_TEXTS = [
    " ",
    "\t\n",
    "HAZMAT duplicate",
    "No INVOICE at this address",
    "Streetwise weight",
    "picKup window, by service",
    'He said "cut-off", twice\r\nand left \\',
    "Größe fehlt 📦",
    "nothing to see " * 2_000 + "eori",
]

_VALUE_POOLS = {
    "booking_id": [f"BK-{i}" for i in range(260)] + ["", " BK-1", "bk-1"] * 3,
    "booking_ts": _TIMES * 3 + _INVALID_TIMES,
    "departure_ts": _TIMES + _INVALID_TIMES,
    "lead_time_days": [
        -1.0,
        0.0,
        0.01,
        0.05,
        0.99,
        1.0,
        2.99,
        3.0,
        7.0,
        13.99,
        14.0,
        28.01,
    ],
    "mode": ["AIR", "OCEAN", "ROAD", "ROAD", "air", ""],
    "channel": [
        "API",
        "EDI",
        "EMAIL",
        "FAX_OCR",
        "api",
        "EDI ",
        "",
        "Ｚ",
        "😀",
        "it's",
    ],
    "customer_id": ["CUST-1"] * 5 + ["CUST-2", "CUST-3", "cust-1", "", "Ärzte"],
    "customer_type": ["SAMPLES", "HEALTHCARE", "Samples", "${env:HOME}"],
    "origin_hub": _HUBS,
    "destination_hub": _HUBS,
    "origin_country": ["XA", "XB", "xa"],
    "destination_country": ["XA", "XB", ""],
    "service_code": ["EXP-12", "", "back\\slash", "__THIS__"],
    "lane": ["AAA-BBB", "BBB-AAA", ""],
    "amendment_count": [0, 0, 1, 5, -1],
    "defect_reason": [""] * 5 + DEFECT_TEXTS,
}

_MODEL_RESPONSES = [
    '{"category": "CUSTOMS", "remediation": "Ask."}',
    '{"remediation": "Call \\u00e9\\n", "category": "ADDRESS", "extra": [1]}',
    '{"result": {"category": "HAZMAT", "remediation": "Hold."}}',
    '{\n "result": {"category": null, "remediation": "Inner."},\n "category": "OTHER", "remediation": "Outer."\n}',
    '{"result": "fine", "category": "DUPLICATE"}',
    '{"category": "customs ", "remediation": "Ask."}',
    '{"Category": "CUSTOMS"}',
    '{"category": "CUSTOMS", "remediation": "cut o',
    'Sure! {"category": "CUSTOMS"}',
    '{"category": "CUSTOMS"} Hope that helps.',
    '[{"category": "CUSTOMS"}]',
    '{"error": {"status": 429}}',
    "",
    None,
]

_MALFORMED_LINES = [
    "",
    " \t ",
    "id;mode",
    "{}",
    "[]",
    "7",
    '{"booking_id": "BK-cut',
    '{"booking_id": "BK-1"} and more',
    '{"Booking_ID": 1}',
]
_EDGE_CASE_OVERRIDES = [
    {},
    {},
    {"weight_kg": "12 kg"},
    {"lead_time_days": "2.5", "cancelled": "true"},
    {"extra": {"mode": "x"}, "a:b": [""]},
]
_FILE_NAMES = [
    "plain.jsonl",
    "with space+plus%20.jsonl",
    "_hidden",
    ".dot",
    "süd/a=b*:.json",
    "",
]
_UTC_DATETIMES = [
    utc(2024, 12, 31, 23, 59, 59),
    utc(2025, 1, 1),
    utc(2025, 1, 2),
    utc(2025, 2, 2),
    utc(2025, 7, 1),
]


class FieldSampler(random.Random):
    """Sample field values from the value pools, with a null rate of about 8%."""

    def value(self, name, data_type):
        if self.random() < 0.08:
            return None
        pools_by_type = {
            "double": _AMOUNTS,
            "boolean": [True, False],
            "int": [0, 1],
            "timestamp": _UTC_DATETIMES,
        }
        return self.choice(
            _VALUE_POOLS[name]
            if name in _VALUE_POOLS and data_type != "timestamp"
            else pools_by_type[data_type]
        )

    def row(self, fields):
        return {name: self.value(name, data_type) for name, data_type in fields.items()}

    def moment(self):
        return self.choice(_UTC_DATETIMES)

    def with_copies(self, rows):
        return rows + self.sample(rows, len(rows) // 5)


def write_edge_case_tables(output_dir):
    """Write each input table as three files, with rows in random order."""
    sampler = FieldSampler(5)
    history_builders = (
        raw_bookings,
        landing_lines,
        defect_replies,
        score_requests,
        prediction_log,
    )
    for build_rows in (*history_builders, booking_store, kpi_store, hubs):
        rows = build_rows(sampler)
        rows = sampler.sample(rows, len(rows))
        for part in range(3):
            add_input_file(output_dir, build_rows.__name__, rows[part::3])
    return str(output_dir)


def raw_bookings(pick):
    bookings = pick.with_copies([pick.row(BOOKING_FIELDS) for _ in range(500)])
    source_files = ["a.jsonl", "b.jsonl", ""]
    return [
        booking
        | {
            "record_id": record_id,
            "source_file": pick.choice(source_files),
            "ingest_ts": pick.moment(),
        }
        for record_id, booking in enumerate(bookings, -50)
    ]


def landing_lines(pick):
    json_lines = [
        json.dumps(pick.row(BOOKING_FIELDS) | pick.choice(_EDGE_CASE_OVERRIDES))
        for _ in range(120)
    ]
    return [
        {
            "line_id": line_id,
            "file_name": pick.choice(_FILE_NAMES),
            "landed_at": pick.moment(),
            "line_text": line,
        }
        for line_id, line in enumerate(
            pick.with_copies(json_lines + _MALFORMED_LINES * 2)
        )
    ]


def defect_replies(pick):
    text_reply_pairs = [
        (text, reply)
        for text in DEFECT_TEXTS[:4] + ["only asked"]
        for reply in _MODEL_RESPONSES
    ]
    text_reply_pairs += [(DEFECT_TEXTS[4], reply) for reply in _MODEL_RESPONSES[5:]]
    replies = [
        pick.row(dict.fromkeys(["channel", "mode", "lane"], "string"))
        | {
            "reply_id": reply_id,
            "booking_id": f"BK-{pick.randrange(300)}",
            "replied_at": pick.moment(),
        }
        | {"defect_reason": text, "classification": reply}
        for reply_id, (text, reply) in enumerate(text_reply_pairs)
    ]
    return pick.with_copies(replies)


def score_requests(pick):
    payloads = [None, [], [None], [{}]]
    payloads += [
        [pick.row(RISK_FEATURES) for _ in range(pick.randint(1, 4))] for _ in range(40)
    ]
    payloads.append([{"mode": "RAIL", "channel": "PIGEON", "weight_kg": 1e6}])
    return pick.with_copies(
        [
            {
                "request_id": request_id,
                "requested_at": pick.moment(),
                "records": payload,
            }
            for request_id, payload in enumerate(payloads)
        ]
    )


def prediction_log(pick):
    risk_scores = [
        None,
        0.0,
        0.07,
        0.1,
        0.29,
        0.3,
        0.4999,
        0.5,
        0.57,
        0.58,
        0.7,
        0.9,
        1.0,
    ]
    labels_by_version = {
        "1": [0, 0, 1, None],
        "2": [0, 1],
        "10": [0],
        "11": [1],
        "12": [None],
    }
    predictions = [
        {
            "prediction_id": index,
            "model_version": version,
            "scored_at": utc(2025, 1, 1) + datetime.timedelta(index),
            "channel": pick.value("channel", "string"),
            "logged_risk": pick.choice(risk_scores),
            "needs_correction": pick.choice(labels_by_version[version]),
        }
        for index, version in enumerate(pick.choices(list(labels_by_version), k=300))
    ]
    return pick.with_copies(predictions)


def booking_store(pick):
    booking_ids = ["", *(f"BK-{i}" for i in range(230, 290))]
    return [
        pick.row(SERVING_FIELDS) | {"booking_id": booking_id}
        for booking_id in booking_ids
    ]


def kpi_store(pick):
    metrics = {
        "ftr_rate": 0.12345,
        "FTR_RATE": -2.00005,
        "retired": None,
        "no_show_rate": 0.5,
    }
    return [
        {"metric": name, "value": value, "updated_at": pick.moment()}
        for name, value in metrics.items()
    ]


def hubs(_):
    country_by_hub = {"AAA": "XA", "BBB": "XB", "CCC": "XA", "A-B": "XB", "IDLE": "XC"}
    return [
        {"hub_code": code, "country": country}
        for code, country in country_by_hub.items()
    ]
