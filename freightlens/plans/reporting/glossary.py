"""Glossary and tokenizer that map analysts' phrases to measures, dimensions and filter conditions."""

import re
from collections.abc import Callable, Iterator
from functools import cache
from typing import Any, NamedTuple

from freightlens.functions import measures as m
from freightlens.functions.bookings import DEFECT_FLAGS


class UnsupportedQuestionError(ValueError):
    """Raised when a question cannot be answered as phrased."""


class Term(NamedTuple):
    """A token from a question, with its kind, parsed value and matched text."""

    kind: str
    meaning: Any
    words: str


class Condition(NamedTuple):
    """A SQL predicate on one column. ``alternative`` conditions on the same column, such as codes, are ORed."""

    column: str
    sql: str
    alternative: bool = False


DEFECT_CATEGORY = "defect_category"
COMPLETENESS_DEFECT = "completeness_defect"
DAY = "booking_date"
TIME_DIMENSIONS = {"booking_month", "booking_week", DAY}

# Phrases are regexes matched against lowercase text. A space also matches a hyphen or an underscore.
_FTR_PATTERN = "first time right|right first time|ftr"
_AMENDED = "amendment_count > 0"
_OVERBOOKED = "capacity_utilization > 1"

_FLAGS = {
    _FTR_PATTERN: "first_time_right",
    r"(automated|electronic)( channels?( (api|edi)( or| and)? (api|edi))?)?|electronically": "is_electronic",
    r"manual( channels?)?|manually": "is_electronic = false",
    "international": "is_international",
    "domestic": "is_international = false",
    "cancell?ed": "cancelled",
    "no show": "no_show",
    "amended": _AMENDED,
    "overbooked": _OVERBOOKED,
    "missing address(es)?": "missing_address",
    "missing customs (documents?|docs?|papers)": "missing_customs_doc",
    "wrong weights?": "wrong_weight",
    "missing service codes?": "missing_service_code",
}

_MEASURES = {
    "(booking )?volume": ("bookings", m.BOOKINGS),
    "(average|mean) (daily (booking )?(volume|bookings)|(number of )?(volume|bookings) per day)": (
        "avg_daily_bookings",
        m.DAILY_BOOKINGS,
    ),
    f"({_FTR_PATTERN}) rates?|ftr(?! bookings)": ("ftr_rate", m.FTR_RATE),
    "automation( share| rate)?|electronic share": (
        "automation_share",
        m.AUTOMATION_SHARE,
    ),
    "amendment rates?": ("amendment_rate", m.AMENDMENT_RATE),
    "(cancellation|cancel) rates?": ("cancel_rate", m.CANCEL_RATE),
    "no show rates?": ("no_show_rate", m.NO_SHOW_RATE),
    "overbooking rates?": ("overbooking_rate", m.Share(_OVERBOOKED)),
    "cancellations": ("cancellations", m.Count("cancelled")),
    "no shows": ("no_shows", m.Count("no_show")),
    "amendments": ("amendments", m.Total("amendment_count")),
    "defects per booking": ("avg_defects_per_booking", m.DEFECTS_PER_BOOKING),
}

# Numeric booking columns and their supported aggregations. The first aggregation is the default.
_QUANTITIES = {
    "weight": ("weight_kg", ("total", "avg")),
    "cubic (volume|metres|meters)": ("volume_m3", ("total", "avg")),
    "teu": ("teu", ("total", "avg")),
    "ldm|loading (metres|meters)": ("ldm", ("total", "avg")),
    "chargeable (kg|weight)": ("chargeable_kg", ("total", "avg")),
    "lead times?|velocity": ("lead_time_days", ("avg",)),
    "(capacity )?utili[sz]ation|capacity use": ("capacity_utilization", ("avg",)),
}

_DIMENSIONS = {
    "(genai )?defect categor(y|ies)": DEFECT_CATEGORY,
    "completeness( defects?)?": COMPLETENESS_DEFECT,
    "lead time buckets?": "lead_bucket",
    "customer types?": "customer_type",
    "customers?|shippers?": "customer_id",
    "origins?( hubs?)?": "origin_hub",
    "destinations?( hubs?)?": "destination_hub",
    "origin countr(y|ies)": "origin_country",
    "destination countr(y|ies)": "destination_country",
    "service (codes?|levels?)": "service_code",
    "(trade )?lanes?": "lane",
    "channels?": "channel",
    "(transport )?modes?": "mode",
    "months?|monthly|over time": "booking_month",
    "weeks?|weekly": "booking_week",
    "days?|daily": DAY,
}

_CODES = {
    "channel": ("API", "EDI", "PORTAL", "EMAIL", "FAX_OCR"),
    "mode": ("AIR", "OCEAN", "ROAD"),
    "customer_type": ("SPARE_PARTS", "SAMPLES", "PRODUCTION", "HEALTHCARE"),
}

# Identifiers matched by their format and surrounding words.
_IDENTIFIERS = {
    r"(customer )?(?P<code>cust-\d+)": "customer_id",
    r"(?P<code>bk-\d+)": "booking_id",
    r"(lane )?(?P<code>[a-z]{3}-[a-z]{3})": "lane",
    r"service code (?P<code>[a-z]+-[a-z\d]+)": "service_code",
    r"from (origin )?hub (?P<code>[a-z]{3})": "origin_hub",
    r"to (destination )?hub (?P<code>[a-z]{3})": "destination_hub",
    r"from (origin )?country (?P<code>[a-z]{2})": "origin_country",
    r"to (destination )?country (?P<code>[a-z]{2})": "destination_country",
}

_MONTHS = "january february march april may june july august september october november december".split()
_PERIOD_PATTERN = rf"((?P<month>{'|'.join(_MONTHS)}) )?(?<!top )(?<!bottom )(?<!the )(?P<year>(19|20)\d\d)"
_THRESHOLD_PATTERN = r"((?P<over>over|above|more than)|under|below|less than) (?P<bound>\d{1,12}(\.\d{1,12})?)"

_KEYWORDS = {
    "aggregate": {
        "total|sum of": "total",
        "average|mean": "avg",
        "how many|number of|count|distinct": "count",
        "(share|percentage|proportion)( of (the |our |total |booking )*volume)?": "share",
    },
    "ranking": {
        "top|highest|most( common| frequent)?|busiest|largest|longest|high value": "greatest",
        "bottom|lowest|least( common| frequent)?|fewest|smallest|shortest": "least",
        "rank": "all",
    },
    # Ascending sort expressions for booking listings.
    "order": {
        "heaviest": "-weight_kg",
        "lightest": "weight_kg",
        "latest|newest|most recent": "-unix_seconds(booking_ts)",
        "earliest|oldest": "unix_seconds(booking_ts)",
    },
    "measure": _MEASURES,
    "quantity": _QUANTITIES,
    "dimension": _DIMENSIONS,
    "list": {"list": None},
    "bookings": {"bookings?|records?": None},
    "remediation": {"(top )?remediations?": None},
    "rate": {"rates?": None},
    "verb": {"is|are|was|were|came|comes?|arrived?|has|have|had": None},
    "by": {"by|per|each|every": None},
    "or": {"or": None},
    "filler": {
        "a|across|all|an|and|booked|did|do|does|for|freight|give|in|its|made|me|of|on|our|overall|s|show": None,
        "the|that|their|there|through|trend|via|we|what|which|with|over days with bookings": None,
    },
}

COMPLETENESS_RATES = {flag: m.Share(flag) for flag in DEFECT_FLAGS}
LATEST_FIRST = _KEYWORDS["order"]["latest|newest|most recent"]


def terms_of(question: str) -> list[Term]:
    """Tokenize a question by longest match, ignoring case, extra whitespace and punctuation.

    Unknown words raise an error because skipping one, such as "last" or "except", could change the meaning.
    """
    text = " ".join(
        re.sub(r"""[?!:;()/'"]|[.,](?!\d)""", " ", question.lower()).split()
    )
    terms, unknown_words, position = [], [], 0
    while position < len(text):
        candidates = [
            (found, *entry)
            for pattern, *entry in _compile_glossary()
            if (found := pattern.match(text, position))
        ]
        if candidates:
            found, kind, parse_value = max(
                candidates, key=lambda candidate: candidate[0].end()
            )
            terms.append(Term(kind, parse_value(found), found[0]))
        else:
            unknown_words.append(text[position:].partition(" ")[0])
        position += len(terms[-1].words if candidates else unknown_words[-1]) + 1
    if unknown_words:
        raise UnsupportedQuestionError(
            f"The glossary does not cover: {', '.join(unknown_words)}."
        )
    return [term for term in terms if term.kind != "filler"]


@cache
def _compile_glossary() -> list[tuple[re.Pattern, str, Callable[[re.Match], Any]]]:
    return [
        (re.compile(f"(?:{pattern.replace(' ', '[-_ ]')})(?= |$)"), *entry)
        for pattern, *entry in _iter_glossary_entries()
    ]


def _iter_glossary_entries() -> Iterator[tuple[str, str, Callable[[re.Match], Any]]]:
    for kind, phrases in _KEYWORDS.items():
        for pattern, value in phrases.items():
            yield pattern, kind, lambda _, value=value: value
    for pattern, sql in _FLAGS.items():
        yield f"(?P<negated>not )?({pattern})", "condition", lambda found, sql=sql: _build_flag_condition(
            sql, found["negated"]
        )
    for column, codes in _CODES.items():
        label = column.replace("_", " ")
        code_pattern = "|".join(codes).lower().replace("_", " ")
        yield f"({label} )?(?P<code>{code_pattern})( {label})?", "condition", lambda found, column=column: _build_code_condition(
            column, found
        )
    for pattern, column in _IDENTIFIERS.items():
        yield pattern, "condition", lambda found, column=column: _build_code_condition(
            column, found
        )
    yield f"(weight (of )?)?{_THRESHOLD_PATTERN} kg", "condition", lambda found: _build_threshold_condition(
        "weight_kg", found
    )
    yield f"lead time (of )?{_THRESHOLD_PATTERN} days?", "condition", lambda found: _build_threshold_condition(
        "lead_time_days", found
    )
    yield _PERIOD_PATTERN, "condition", _build_period_condition
    yield r"\d{1,9}", "number", lambda found: int(found[0])


def _build_flag_condition(sql: str, negated: str | None) -> Condition:
    return Condition(sql.split()[0], f"NOT ({sql})" if negated else sql)


def _build_code_condition(column: str, found: re.Match) -> Condition:
    code = found["code"].upper()
    return Condition(
        column,
        f"{column} = '{re.sub('[- ]', '_', code) if column in _CODES else code}'",
        True,
    )


def _build_threshold_condition(column: str, found: re.Match) -> Condition:
    return Condition(
        column, f"{column} {'>' if found['over'] else '<'} {float(found['bound'])}D"
    )


def _build_period_condition(found: re.Match) -> Condition:
    month_clause = (
        f" AND month({DAY}) = {_MONTHS.index(found['month']) + 1}"
        if found["month"]
        else ""
    )
    return Condition(DAY, f"year({DAY}) = {int(found['year'])}{month_clause}", True)
