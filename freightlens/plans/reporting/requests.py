"""Parse questions into structured requests using the glossary, rejecting any that cannot be fully parsed."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from freightlens.functions import measures as m
from freightlens.plans.reporting.glossary import (
    COMPLETENESS_DEFECT,
    COMPLETENESS_RATES,
    DAY,
    DEFECT_CATEGORY,
    LATEST_FIRST,
    Condition,
    UnsupportedQuestionError,
    Term,
    terms_of,
)

_DEFAULT_MEASURES = {"bookings": m.BOOKINGS}

# Measure types for which a preceding aggregate keyword is redundant, as in "total volume".
_MEASURE_TYPES_BY_AGGREGATE = {
    "total": (m.Count, m.Total),
    "count": (m.Count, m.Total),
    "avg": (m.Share, m.Mean),
    "share": (m.Share,),
}


@dataclass(frozen=True)
class Request:
    """A parsed question: measures over bookings, filtered by ``conditions`` and grouped by ``dimensions``.

    If ``descending`` is not None, items are ranked by the first measure, and ``limit`` caps the number of items.
    Listing requests set ``order`` to a SQL sort expression, and their ``limit`` caps the number of bookings.
    """

    measures: dict[str, m.Measure]
    conditions: list[Condition]
    dimensions: list[str] = field(default_factory=list)
    descending: bool | None = None
    limit: int | None = None
    order: str | None = None
    with_remediation: bool = False


def build_predicate_sql(conditions: Sequence[Condition]) -> str:
    """Build a SQL predicate that combines alternatives on the same column with OR, and everything else with AND."""
    groups = {}
    for condition in conditions:
        groups.setdefault(
            condition.column if condition.alternative else condition, []
        ).append(condition.sql)
    return (
        " AND ".join(f"({' OR '.join(predicates)})" for predicates in groups.values())
        or "true"
    )


def parse_question(question: str | None) -> Request:
    """Parse a question, raising ``UnsupportedQuestionError`` with the reason if it is ambiguous or unsupported."""
    terms = terms_of(question or "")
    _validate_or_conditions(terms)
    terms = _resolve_measure_terms(_resolve_share_terms(terms))
    dimensions = list(dict.fromkeys(_get_term_values(terms, "dimension")))
    if (
        not dimensions
        and not _get_term_values(terms, "measure")
        and (_get_term_values(terms, "list") or _get_term_values(terms, "order"))
    ):
        return _build_listing_request(terms)
    if _get_term_values(terms, "order"):
        raise UnsupportedQuestionError("Only single bookings can be put in that order.")
    with_remediation = bool(_get_term_values(terms, "remediation"))
    if with_remediation and DEFECT_CATEGORY not in dimensions:
        raise UnsupportedQuestionError("Only defect categories have a remediation.")
    request = Request(
        _get_requested_measures(terms, dimensions),
        _get_term_values(terms, "condition"),
        dimensions,
    )
    return _apply_ranking(replace(request, with_remediation=with_remediation), terms)


def _get_term_values(terms: Sequence[Term], kind: str) -> list:
    return [term.meaning for term in terms if term.kind == kind]


def _find_term_indices(terms: Sequence[Term], kind: str) -> list[int]:
    return [index for index, term in enumerate(terms) if term.kind == kind]


def _validate_or_conditions(terms: list[Term]) -> None:
    for index in _find_term_indices(terms, "or"):
        operands = _get_term_values(terms[max(index - 1, 0) : index + 2], "condition")
        if (
            len(operands) < 2
            or operands[0].column != operands[1].column
            or not operands[0].alternative
        ):
            raise UnsupportedQuestionError(
                '"Or" can only stand between two codes or periods of one kind.'
            )


def _resolve_share_terms(terms: list[Term]) -> list[Term]:
    """Rewrite "share of A bookings that are B" as a share measure on B, keeping only A and any period as filters."""
    share_index = next(
        (
            index
            for index, term in enumerate(terms)
            if term[:2] == ("aggregate", "share")
        ),
        None,
    )
    if share_index is None:
        return terms
    condition_indices = [
        index
        for index in _find_term_indices(terms, "condition")
        if index > share_index and terms[index].meaning.column != DAY
    ]
    verb_index = next(
        (index for index in _find_term_indices(terms, "verb") if index > share_index),
        None,
    )
    numerator_indices = [
        index for index in condition_indices if verb_index is None or index > verb_index
    ]
    if (
        verb_index is None
        and len({terms[index].meaning.column for index in numerator_indices}) > 1
    ):
        raise UnsupportedQuestionError(
            'Ask for a share as in "what share of AIR bookings is international".'
        )
    if not numerator_indices:
        return terms
    if terms[share_index + 1].kind not in ("bookings", "condition", "verb"):
        raise UnsupportedQuestionError("Only a share of bookings can be given.")
    conditions = [terms[index].meaning for index in numerator_indices]
    share_term = Term(
        "measure",
        (
            "share",
            m.Share(
                build_predicate_sql(conditions)
                if len(conditions) > 1
                else conditions[0].sql
            ),
        ),
        "share",
    )
    return [
        share_term if index == share_index else term
        for index, term in enumerate(terms)
        if index not in numerator_indices
    ]


def _resolve_measure_terms(terms: list[Term]) -> list[Term]:
    """Combine each aggregate keyword and its operand into a measure term."""
    resolved, pending_aggregate = [], None
    for term in terms:
        if term.kind == "aggregate":
            if pending_aggregate not in (None, term.meaning) and (
                pending_aggregate,
                term.meaning,
            ) != ("total", "count"):
                raise UnsupportedQuestionError(
                    f'There is no such aggregate of a "{term.words}".'
                )
            pending_aggregate = term.meaning
        elif measure := _resolve_measure(term, pending_aggregate):
            resolved = [*resolved, Term("measure", measure, term.words)]
            pending_aggregate = None
        elif pending_aggregate == "count" and term.kind in (
            "by",
            "verb",
            "remediation",
        ):
            resolved = [
                *resolved,
                Term("measure", ("bookings", m.BOOKINGS), "count"),
                term,
            ]
            pending_aggregate = None
        else:
            resolved.append(term)
    if pending_aggregate not in (None, "count"):
        raise UnsupportedQuestionError("The question names no measure.")
    return (
        [*resolved, Term("measure", ("bookings", m.BOOKINGS), "count")]
        if pending_aggregate
        else resolved
    )


def _resolve_measure(term: Term, aggregate: str | None) -> tuple[str, m.Measure] | None:
    """Resolve a term and an optional aggregate keyword to ``(name, measure)``, or None if it is not a measure."""
    match term.kind, aggregate:
        case "bookings", "count" | "total" if term.words.endswith("s"):
            return "bookings", m.BOOKINGS
        case "dimension", "count" if term.meaning not in (
            DEFECT_CATEGORY,
            COMPLETENESS_DEFECT,
        ):
            return f"distinct_{term.meaning}", m.DistinctCount(term.meaning)
        case "quantity", _ if aggregate is None or aggregate in term.meaning[1]:
            column = term.meaning[0]
            aggregate = aggregate or term.meaning[1][0]
            return f"{aggregate}_{column}", (
                m.Total(column) if aggregate == "total" else m.Mean(column)
            )
        case "measure", _ if (
            aggregate is None
            or type(term.meaning[1]) in _MEASURE_TYPES_BY_AGGREGATE[aggregate]
        ):
            return term.meaning
        case "measure", "share" if (
            type(term.meaning[1]) is m.Count and term.meaning[1] != m.BOOKINGS
        ):
            return "share", m.Share(term.meaning[1].of)
        case "quantity" | "measure" | "dimension", str():
            raise UnsupportedQuestionError(
                f'There is no such aggregate of "{term.words}".'
            )
    return None


def _get_requested_measures(
    terms: list[Term], dimensions: list[str]
) -> dict[str, m.Measure]:
    measures = dict(_get_term_values(terms, "measure"))
    measure_indices = _find_term_indices(terms, "measure")
    if len(measure_indices) > len(measures) or (
        measure_indices
        and _get_term_values(
            terms[measure_indices[0] : measure_indices[-1]], "condition"
        )
    ):
        raise UnsupportedQuestionError(
            "All figures of a question must be about the same bookings."
        )
    if DEFECT_CATEGORY in dimensions:
        if measures not in ({}, _DEFAULT_MEASURES) or _get_term_values(terms, "rate"):
            raise UnsupportedQuestionError("Defect categories can only be counted.")
        return {"defect_count": m.BOOKINGS}
    if COMPLETENESS_DEFECT in dimensions:
        if measures not in ({}, _DEFAULT_MEASURES):
            raise UnsupportedQuestionError(
                "Completeness defects only have a rate and a count."
            )
        return (
            {flag: m.Count(flag) for flag in COMPLETENESS_RATES}
            if measures
            else COMPLETENESS_RATES
        )
    implies_booking_count = dimensions and (
        _get_term_values(terms, "bookings") or _get_term_values(terms, "ranking")
    )
    if _get_term_values(terms, "rate") or not (measures or implies_booking_count):
        raise UnsupportedQuestionError("The question names no measure.")
    return measures or _DEFAULT_MEASURES


def _apply_ranking(request: Request, terms: list[Term]) -> Request:
    rankings = _get_term_values(terms, "ranking")
    limits = _get_term_values(terms, "number")
    if len(limits) > bool(rankings) or {"greatest", "least"} <= set(rankings):
        raise UnsupportedQuestionError(
            "It is unclear which items are to be ranked, and how many."
        )
    if not rankings:
        return request
    dimension_terms = [
        terms[index]
        for index in _find_term_indices(terms, "dimension")
        if index - 1 not in _find_term_indices(terms, "by")
    ]
    if len(request.dimensions) != 1 or not dimension_terms:
        raise UnsupportedQuestionError(
            "A ranking needs exactly one kind of item, such as lanes."
        )

    sort_clause_index = max(
        _find_term_indices(terms, "by") + _find_term_indices(terms, "ranking")
    )
    sort_measure_names = [
        name for name, _ in _get_term_values(terms[sort_clause_index:], "measure")
    ][:1]
    measures = dict(
        sorted(
            request.measures.items(),
            key=lambda entry: entry[0] not in sort_measure_names,
        )
    )
    is_single_item = "all" not in rankings and not dimension_terms[0].words.endswith(
        "s"
    )
    limit = limits[0] if limits else 1 if is_single_item else None
    request = replace(
        request, measures=measures, descending="least" not in rankings, limit=limit
    )
    if request.descending or measures != _DEFAULT_MEASURES:
        return request
    # Use a conditional count to keep zero-count groups: the channel with the fewest cancellations may have none.
    count_conditions = [
        condition for condition in request.conditions if not condition.alternative
    ]
    filter_conditions = [
        condition for condition in request.conditions if condition.alternative
    ]
    return replace(
        request,
        measures={"bookings": m.Count(build_predicate_sql(count_conditions))},
        conditions=filter_conditions,
    )


def _build_listing_request(terms: list[Term]) -> Request:
    sort_keys = _get_term_values(terms, "order")
    limits = _get_term_values(terms, "number")
    booking_nouns = [term.words for term in terms if term.kind == "bookings"]
    unsupported_kinds = {term.kind for term in terms} - {
        "list",
        "order",
        "number",
        "bookings",
        "condition",
        "verb",
        "or",
    }
    if unsupported_kinds or not booking_nouns or len(sort_keys) > 1 or len(limits) > 1:
        raise UnsupportedQuestionError("It is unclear which bookings are to be listed.")
    limit = (
        limits[0]
        if limits
        else 1 if sort_keys and not booking_nouns[0].endswith("s") else None
    )
    return Request(
        _DEFAULT_MEASURES,
        _get_term_values(terms, "condition"),
        limit=limit,
        order=sort_keys[0] if sort_keys else LATEST_FIRST,
    )
