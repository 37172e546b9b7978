"""Tests that compare answers to natural-language questions with equivalent reference SQL."""

import pytest

from freightlens.jobs import build_reference_sql
from freightlens.plans.defects.replies import read_flat_replies
from freightlens.plans.layers.clean import read_clean
from freightlens.plans.layers.marts import MARTS
from freightlens.plans.reporting.glossary import UnsupportedQuestionError
from freightlens.plans.reporting.questions import (
    QuestionAnswerer,
    run_answer_analyst_question,
    run_drill_down_bookings,
)
from freightlens.plans.reporting.requests import parse_question
from tests.support import (
    make_clean_df,
    collect_dicts,
    query_duckdb,
    make_input_df,
    read_rows,
)

# Question -> (expected source table, base query name, SQL returning the expected (item, value) rows in order).
REFERENCE_QUERIES = {
    "What is the overall FTR rate?": (
        "bookings_clean",
        "clean_bookings",
        "SELECT 'all', avg(first_time_right::INT) FROM given",
    ),
    "Show the first-time-right rate for each booking channel.": (
        "quality_by_channel",
        "quality_by_channel",
        "SELECT channel, ftr_rate FROM given WHERE channel IS NOT NULL ORDER BY 2 DESC, 1",
    ),
    "Monthly share of bookings via automated channels (EDI/API)": (
        "quality_monthly_trend",
        "quality_monthly_trend",
        "SELECT strftime(booking_month, '%Y-%m') AS m, electronic_share FROM given WHERE m IS NOT NULL ORDER BY 1",
    ),
    "Top 3 trade lanes by volume": (
        "lane_concentration",
        "clean_bookings",
        "SELECT lane, count(*) FROM given WHERE lane IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3",
    ),
    "Average lead time by mode": (
        "bookings_clean",
        "clean_bookings",
        "SELECT mode, avg(lead_time_days) FROM given WHERE mode IS NOT NULL GROUP BY 1 ORDER BY 2 DESC",
    ),
    "For FAX_OCR, which completeness defect is most common?": (
        "bookings_clean",
        "clean_bookings",
        """SELECT defect, avg(found::INT) FROM given
        UNPIVOT (found FOR defect IN (missing_address, missing_customs_doc, wrong_weight, missing_service_code))
        WHERE channel = 'FAX_OCR' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1""",
    ),
    "Top defect categories and their remediations": (
        "classified_defects",
        "top_defect_remediations",
        "SELECT defect_category, defect_count FROM given ORDER BY place",
    ),
    "How many air or ocean bookings were there in 2025?": (
        "volume_daily_by_mode",
        "clean_bookings",
        "SELECT 'all', count(*) FROM given WHERE mode IN ('AIR', 'OCEAN') AND year(booking_date) = 2025",
    ),
    "What is the no-show rate of API and EMAIL bookings?": (
        "bookings_clean",
        "clean_bookings",
        "SELECT 'all', avg(no_show::INT) FROM given WHERE channel IN ('API', 'EMAIL')",
    ),
    "What is the total TEU on AAA-BBB?": (
        "bookings_clean",
        "clean_bookings",
        "SELECT 'all', sum(teu) FROM given WHERE lane = 'AAA-BBB'",
    ),
    "Which 2 customers have the lowest cancellation rate?": (
        "bookings_clean",
        "clean_bookings",
        "SELECT customer_id AS c, avg(cancelled::INT) FROM given WHERE c IS NOT NULL GROUP BY 1 ORDER BY 2, 1 LIMIT 2",
    ),
}

BOOKINGS = [
    {"mode": "AIR", "weight_kg": 10.0, "cancelled": True},
    {"mode": "AIR", "weight_kg": 30.0, "cancelled": True, "first_time_right": False},
    {"weight_kg": 30.0, "booked_capacity": 11.0},
    {
        "weight_kg": None,
        "origin_hub": "CCC",
        "origin_country": "XC",
        "booking_ts": "2025-04-01 00:00:00",
    },
    {
        "weight_kg": 70.0,
        "origin_hub": "CCC",
        "is_international": False,
        "first_time_right": None,
    },
    {
        "weight_kg": 50.0,
        "origin_hub": "DDD",
        "channel": "EMAIL",
        "cancelled": True,
        "booking_ts": None,
    },
]

# Question -> ordered (item, measures) pairs, computed by hand from BOOKINGS.
AGGREGATE_CASES = {
    "Top 2 lanes by volume with their FTR rate": [
        ("AAA-BBB", {"bookings": 3, "ftr_rate": 2 / 3}),
        ("CCC-BBB", {"bookings": 2, "ftr_rate": 1}),
    ],
    "Show the volume of the top lane by average weight": [
        ("CCC-BBB", {"avg_weight_kg": 70, "bookings": 2})
    ],
    "What is the average booking weight by mode?": [
        ("ROAD", {"avg_weight_kg": 50}),
        ("AIR", {"avg_weight_kg": 20}),
    ],
    "How many bookings were cancelled?": [("all", {"bookings": 3})],
    "What share of volume is AIR?": [("all", {"share": 1 / 3})],
    "What share of ROAD bookings is overbooked?": [("all", {"share": 1 / 4})],
    "What is the average daily volume?": [("all", {"avg_daily_bookings": 2.5})],
    "Which channel has the most cancellations?": [("API", {"cancellations": 2})],
    "Which channel has the highest cancellation rate?": [("EMAIL", {"cancel_rate": 1})],
    "Which origin hub has the fewest cancelled bookings?": [("CCC", {"bookings": 0})],
    "What is the total weight of manual channels?": [("all", {"total_weight_kg": 50})],
    "Volume of international bookings by origin country": [
        ("XA", {"bookings": 4}),
        ("XC", {"bookings": 1}),
    ],
    " HOW  MANY bookings were made in March 2025?\n": [("all", {"bookings": 4})],
    "How many lanes were there in 2025?": [("all", {"distinct_lane": 2})],
    "What was the average lead time in 2016?": [("all", {"avg_lead_time_days": None})],
    "Show the volume by day in 2016.": [(None, {None: None})],
    "List the 2 heaviest ROAD bookings.": [("all", {"bookings": 4})],
}

# Question -> (match count, ordered record IDs).
LIST_CASES = {
    "List the bookings.": (6, [4, 1, 2, 3, 5, 6]),
    "LIST THE 3 HEAVIEST BOOKINGS": (6, [5, 6, 2]),
    "List the 5000 heaviest ROAD bookings.": (4, [5, 6, 3, 4]),
    "List the bookings over 30 kg from origin country XA.": (2, [5, 6]),
    "List the bookings that were not first-time-right.": (1, [2]),
    "list all records of booking bk-3": (1, [3]),
    "List the bookings made in 2015.": (0, []),
    "List the insured bookings.": (0, []),
    "How many bookings were cancelled?": (0, []),
    None: (0, []),
}


def make_questions_df(spark, questions):
    rows = [
        {"question_id": question_id, "question_text": text}
        for question_id, text in enumerate(questions)
    ]
    return make_input_df(spark, "analyst_questions", rows)


@pytest.fixture(scope="module")
def answers(spark, odd_dir):
    clean_df = read_clean(spark, odd_dir)
    answerer = QuestionAnswerer(
        clean_df,
        {mart.name: mart.build(clean_df) for mart in MARTS},
        read_flat_replies(spark, odd_dir),
    )
    return collect_dicts(
        answerer.answer(make_questions_df(spark, REFERENCE_QUERIES)).orderBy("place")
    )


@pytest.fixture(scope="module")
def small_answers(spark):
    return collect_dicts(
        QuestionAnswerer(make_clean_df(spark, *BOOKINGS))
        .answer(make_questions_df(spark, AGGREGATE_CASES))
        .orderBy("place")
    )


@pytest.mark.parametrize("question", AGGREGATE_CASES)
def test_answer_matches_hand_computed_values(small_answers, question):
    measures_by_item = {}
    for row in small_answers:
        if row["question_text"] == question and row["refusal"] is None:
            measures_by_item.setdefault(row["item"], {})[row["measure"]] = row["value"]
    assert list(measures_by_item.items()) == AGGREGATE_CASES[question]


def test_drill_down_returns_requested_order_for_each_duplicate_question(spark):
    questions = [*LIST_CASES, *LIST_CASES]
    results = collect_dicts(
        QuestionAnswerer(make_clean_df(spark, *BOOKINGS))
        .drill_down(make_questions_df(spark, questions))
        .orderBy("place")
    )
    for question_id, (match_count, record_ids) in enumerate(
        map(LIST_CASES.get, questions)
    ):
        rows = [
            (row["place"], row["matches"], row["record_id"])
            for row in results
            if row["question_id"] == question_id
        ]
        assert rows == [
            (rank, match_count, record_id)
            for rank, record_id in enumerate(record_ids, 1)
        ]


@pytest.mark.parametrize("question", REFERENCE_QUERIES)
def test_answer_matches_reference_sql(odd_dir, answers, question):
    source_table, base_query_name, sql = REFERENCE_QUERIES[question]
    items, values = (
        query_duckdb(
            odd_dir, f"WITH given AS ({build_reference_sql(base_query_name)}) {sql}"
        )
        .to_pydict()
        .values()
    )
    answer_rows = [row for row in answers if row["question_text"] == question]
    assert [row["item"] for row in answer_rows] == items
    assert [row["value"] for row in answer_rows] == pytest.approx(values)
    assert {row["source"] for row in answer_rows} == {source_table}


def test_every_question_is_answered_or_rejected_and_drill_down_counts_match(
    spark, data_dir
):
    answer_rows = run_answer_analyst_question(spark, data_dir).collect()
    question_ids = {
        row["question_id"] for row in read_rows(data_dir, "analyst_questions")
    }
    assert {row.question_id for row in answer_rows} == question_ids
    assert sum(row.refusal is not None for row in answer_rows) < len(question_ids) / 4
    assert {row.source for row in answer_rows if row.remediation} == {
        "classified_defects"
    }
    match_counts = {
        (row.question_id, row.matches)
        for row in run_drill_down_bookings(spark, data_dir).collect()
    }
    assert set() < match_counts <= {(row.question_id, row.value) for row in answer_rows}


@pytest.mark.parametrize("job", [run_answer_analyst_question, run_drill_down_bookings])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("question", "complaint"),
    [
        ("What is the FTR rate of bookings that are not AIR?", "not"),
        ("How many bookings last month?", "last"),
        ("What is the total lead time by mode?", "no such aggregate"),
        ("What is the average volume by mode?", "no such aggregate"),
        ("What is the highest weight by mode?", "one kind of item"),
        ("How many bookings were AIR or cancelled?", "one kind"),
        ("Show the volume and the number of cancelled bookings.", "same bookings"),
        ("What share of weight is AIR?", "share of bookings"),
        ("And by month?", "no measure"),
        (None, "no measure"),
        ("What is the rate by channel?", "no measure"),
        ("What is the no-show rate per defect category?", "only be counted"),
        ("bookings by mode; DROP TABLE bookings", "drop, table"),
    ],
)
def test_rejects_question_that_cannot_be_fully_parsed(question, complaint):
    with pytest.raises(UnsupportedQuestionError, match=complaint):
        parse_question(question)
