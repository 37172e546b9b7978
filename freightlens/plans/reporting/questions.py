"""Answer natural-language questions from the marts where possible, falling back to the clean table.

Questions are processed in batches. Within a batch, requests that group the clean table by the same keys share
one scan using conditional aggregation, and all booking listing requests share another.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.functions.bookings import lead_bucket
from freightlens.functions.columns import alias_columns, explode_records
from freightlens.functions.times import month_label, utc_date
from freightlens.operators.aggregate import union_by_name, summarise
from freightlens.operators.ranking import get_top_n_per_group, with_row_numbers
from freightlens.plans.defects.classify import read_classification
from freightlens.plans.defects.replies import read_flat_replies, get_top_remediations
from freightlens.plans.layers.clean import CLEAN_TABLE, read_clean
from freightlens.plans.layers.marts import MARTS, Mart
from freightlens.plans.reporting.glossary import (
    COMPLETENESS_DEFECT,
    DAY,
    DEFECT_CATEGORY,
    TIME_DIMENSIONS,
    UnsupportedQuestionError,
)
from freightlens.plans.reporting.requests import (
    Request,
    build_predicate_sql,
    parse_question,
)
from freightlens.session import create_literal_df, stage
from freightlens.sources.inputs import read_input
from freightlens.sources.warehouse import Warehouse

LISTED_FIELDS = (
    "record_id",
    "booking_id",
    "booking_ts",
    "customer_id",
    "mode",
    "channel",
    "lane",
    "weight_kg",
    "capacity_utilization",
    "lead_time_days",
    "first_time_right",
    "defect_reason",
)

_QUESTIONS_PER_BATCH = 200
# Largest top-N limit that Spark pushes down before the shuffle.
_TOP_N_PUSHDOWN_LIMIT = 1_000

_PARSED_QUESTION_SCHEMA = {"text": "string", "request": "int", "refusal": "string"}
_ITEM_SCHEMA = {
    "request": "int",
    "item": "string",
    "figures": "map<string, double>",
    "remediation": "string",
    "source": "string",
    "sort_key": "double",
    "last_place": "int",
}

type Requests = Mapping[int, Request]


@dataclass(frozen=True)
class QuestionAnswerer:
    """Answers questions using the clean bookings, any available marts, and classified defects."""

    clean: DataFrame
    marts: Mapping[str, DataFrame] = field(default_factory=dict)
    classified: DataFrame | None = None

    @classmethod
    def over(cls, warehouse: Warehouse) -> Self:
        """Create an answerer from the tables available in the warehouse."""
        marts = {
            mart.name: mart.table(warehouse).read()
            for mart in MARTS
            if mart.table(warehouse).exists()
        }
        return cls(
            warehouse.table("silver", CLEAN_TABLE).read(),
            marts,
            read_classification(warehouse),
        )

    def answer(self, questions_df: DataFrame) -> DataFrame:
        """Return one row per ``question_id``, ``item`` and ``measure``, with its rank (``place``) and source table.

        Unless the question specifies a ranking, periods are sorted chronologically and other items by descending
        value. Bookings with a null group key and items with no bookings are excluded. Listing requests return
        the number of matching bookings. A question with no results returns a single row with a null value, as
        does an unsupported question, with the reason in ``refusal``.
        """
        answer_dfs = []
        for batch_df, requests in self._blocks(questions_df):
            ranked_df = _rank_and_limit(
                stage(union_by_name(*self._items(requests))), ["item"]
            )
            measures_df = ranked_df.select(
                "*", F.explode("figures").alias("measure", "value")
            )
            answer_dfs.append(stage(batch_df.join(measures_df, "request", "left")))
        return union_by_name(*answer_dfs).select(
            "question_id",
            "question_text",
            "place",
            "item",
            "measure",
            "value",
            "remediation",
            "source",
            "refusal",
        )

    def drill_down(self, questions_df: DataFrame) -> DataFrame:
        """Return the bookings for each listing request, with their rank (``place``) and total count (``matches``).

        Rows are sorted as requested, defaulting to latest first. Nulls sort last, and ties are broken by
        ascending record ID. Non-listing and unsupported questions return no rows.
        """
        columns = [name for name in LISTED_FIELDS if name in self.clean.columns]
        tiebreakers = ["record_id"] if "record_id" in columns else columns
        listing_dfs = []
        for batch_df, requests in self._blocks(questions_df):
            request_matches = F.array(
                *(
                    _build_request_match(request_id, request)
                    for request_id, request in requests.items()
                    if request.order
                )
            )
            non_null_matches = F.array_compact(
                request_matches.cast(
                    "array<struct<request: int, sort_key: double, last_place: int>>"
                )
            )
            matched_df = self.clean.select(F.inline(non_null_matches), *columns)
            match_counts_df = stage(
                batch_df.join(
                    summarise(matched_df, ["request"], matches=F.count("*")), "request"
                )
            )
            listing_dfs.append(
                _rank_and_limit(matched_df, tiebreakers).join(
                    match_counts_df, "request"
                )
            )
        return union_by_name(*listing_dfs).select(
            "question_id", "place", "matches", *columns
        )

    def _blocks(self, questions_df: DataFrame) -> Iterator[tuple[DataFrame, Requests]]:
        """Parse distinct texts in batches, yielding the questions (with ``request`` and ``refusal``) and requests."""
        texts = (
            [""]
            if questions_df.isEmpty()
            else (text for (text,) in _iter_distinct_texts(questions_df))
        )
        for batch in batched(texts, _QUESTIONS_PER_BATCH):
            requests, parsed_rows = {}, []
            for request_id, text in enumerate(batch):
                try:
                    requests[request_id] = self._answerable(parse_question(text))
                    parsed_rows.append((text, request_id, None))
                except UnsupportedQuestionError as error:
                    parsed_rows.append((text, request_id, str(error)))
            parsed_df = create_literal_df(
                questions_df.sparkSession, parsed_rows, _PARSED_QUESTION_SCHEMA
            )
            question_texts_df = questions_df.select("question_id", "question_text")
            yield question_texts_df.join(
                F.broadcast(parsed_df), F.col("question_text").eqNullSafe(F.col("text"))
            ), requests

    def _answerable(self, request: Request) -> Request:
        if DEFECT_CATEGORY in request.dimensions:
            if self.classified is None:
                raise UnsupportedQuestionError("No classified defects are available.")
            if missing_columns := sorted(
                {*request.dimensions, *_get_required_columns(request)}
                - set(self.classified.columns)
            ):
                raise UnsupportedQuestionError(
                    f"Classified defects have no {', '.join(missing_columns)}."
                )
        return request

    def _items(self, requests: Requests) -> Iterator[DataFrame]:
        yield create_literal_df(self.clean.sparkSession, [], _ITEM_SCHEMA)
        requests_by_keys = defaultdict(dict)
        for request_id, request in requests.items():
            if DEFECT_CATEGORY in request.dimensions:
                yield self._from_classified(request_id, request)
            elif mart := next(
                (
                    mart
                    for mart in MARTS
                    if mart.name in self.marts and _resolve_mart_measures(mart, request)
                ),
                None,
            ):
                yield self._from_mart(mart, request_id, request)
            else:
                requests_by_keys[_get_group_keys(request)][request_id] = request
        yield from (
            self._from_clean(group_keys, grouped_requests)
            for group_keys, grouped_requests in requests_by_keys.items()
        )

    def _from_classified(self, request_id: int, request: Request) -> DataFrame:
        aggregated_df = get_top_remediations(
            self.classified.filter(build_predicate_sql(request.conditions)),
            request.dimensions,
        )
        items = _build_item_records(
            request_id,
            request,
            {"defect_count": F.col("defect_count")},
            "classified_defects",
        )
        return aggregated_df.dropna(subset=request.dimensions).select(
            explode_records(items)
        )

    def _from_mart(self, mart: Mart, request_id: int, request: Request) -> DataFrame:
        filtered_df = (
            self.marts[mart.name]
            .filter(build_predicate_sql(request.conditions))
            .dropna(subset=_get_group_keys(request))
        )
        items = _build_item_records(
            request_id,
            request,
            {name: F.col(name) for name in request.measures},
            mart.name,
        )
        return summarise(
            filtered_df,
            _get_group_keys(request),
            **_resolve_mart_measures(mart, request),
        ).select(explode_records(items))

    def _from_clean(self, group_keys: Sequence[str], requests: Requests) -> DataFrame:
        measure_aliases: dict[m.Measure, str] = {}

        def register_measure(measure: m.Measure, request: Request) -> Column:
            conditional_measure = replace(
                measure,
                of=f"IF({build_predicate_sql(request.conditions)}, {measure.of}, NULL)",
            )
            return F.col(
                measure_aliases.setdefault(
                    conditional_measure, f"figure_{len(measure_aliases)}"
                )
            )

        items = []
        for request_id, request in requests.items():
            measure_columns = {
                name: register_measure(measure, request)
                for name, measure in request.measures.items()
            }
            include_item = (
                register_measure(m.BOOKINGS, request) > 0 if group_keys else F.lit(True)
            )
            items += [
                item | {"shown": include_item}
                for item in _build_item_records(
                    request_id, request, measure_columns, CLEAN_TABLE
                )
            ]
        combined_predicate = " OR ".join(
            build_predicate_sql(request.conditions) for request in requests.values()
        )
        bookings_df = (
            self.clean.withColumn("lead_bucket", lead_bucket())
            .filter(combined_predicate)
            .dropna(subset=group_keys)
        )
        aggregated_df = summarise(
            bookings_df,
            group_keys,
            **{name: measure for measure, name in measure_aliases.items()},
        )
        return (
            aggregated_df.select(explode_records(items)).filter("shown").drop("shown")
        )


def _iter_distinct_texts(questions_df: DataFrame) -> Iterator[tuple[str | None]]:
    return questions_df.select("question_text").distinct().toLocalIterator()


def _get_group_keys(request: Request) -> tuple[str, ...]:
    """Return the group-by columns. Completeness defects are excluded because each is a separate measure."""
    return tuple(
        dimension
        for dimension in request.dimensions
        if dimension != COMPLETENESS_DEFECT
    )


def _get_required_columns(request: Request) -> set[str]:
    return {
        *_get_group_keys(request),
        *(condition.column for condition in request.conditions),
    }


def _resolve_mart_measures(mart: Mart, request: Request) -> dict[str, Column] | None:
    """Return aggregate expressions for the requested measures, or None if the mart cannot serve the request.

    A mart is not used if that would require averaging averages or ranking on rounded values.
    """
    if not _get_required_columns(request) <= set(mart.keys):
        return None
    if request.measures == {"bookings": m.BOOKINGS}:
        return {"bookings": F.zeroifnull(F.sum("bookings"))}
    filter_columns = [condition.column for condition in request.conditions]
    grain_columns = {
        *_get_group_keys(request),
        *(
            column
            for column in filter_columns
            if filter_columns.count(column) == 1 and column != DAY
        ),
    }
    # is_electronic is functionally dependent on channel, so it does not change the grain.
    one_row_per_item = set(mart.keys) - {"is_electronic"} <= grain_columns
    column_by_measure = {
        replace(measure, places=None): column
        for column, measure in mart.measures.items()
    }
    if (
        one_row_per_item
        and request.descending is None
        and all(measure in column_by_measure for measure in request.measures.values())
    ):
        return {
            name: F.max(column_by_measure[measure])
            for name, measure in request.measures.items()
        }
    return None


def _build_item_records(
    request_id: int,
    request: Request,
    measure_columns: Mapping[str, Column],
    source: str,
) -> list[dict[str, Column]]:
    """Build the item records for an aggregated row: a single record, or one per completeness defect."""

    def build_record(
        labels: list[Column], item_measures: Mapping[str, Column]
    ) -> dict[str, Column]:
        values = [value.cast("double") for value in item_measures.values()]
        is_chronological = request.descending is None and TIME_DIMENSIONS & set(
            request.dimensions
        )
        return {
            "request": F.lit(request_id),
            "item": F.concat_ws(" / ", *labels) if labels else F.lit("all"),
            "figures": F.map_from_arrays(F.lit(list(item_measures)), F.array(*values)),
            "remediation": (
                F.col("top_remediation")
                if request.with_remediation
                else F.lit(None).cast("string")
            ),
            "source": F.lit(source),
            "sort_key": (
                F.lit(0.0)
                if is_chronological
                else values[0] if request.descending is False else -values[0]
            ),
            "last_place": F.lit(None if request.order else request.limit).cast("int"),
        }

    labels = [_format_label(key) for key in _get_group_keys(request)]
    if COMPLETENESS_DEFECT not in request.dimensions:
        return [build_record(labels, measure_columns)]
    measure_names = {
        flag: "rate" if isinstance(measure, m.Share) else "bookings"
        for flag, measure in request.measures.items()
    }
    return [
        build_record([*labels, F.lit(flag)], {measure_names[flag]: value})
        for flag, value in measure_columns.items()
    ]


def _format_label(dimension: str) -> Column:
    """Format a dimension as a string label. Period labels sort chronologically."""
    match dimension:
        case "booking_month":
            return month_label(F.col(dimension))
        case "booking_week":
            return utc_date(F.col(dimension)).cast("string")
    return F.col(dimension).cast("string")


def _build_request_match(request_id: int, request: Request) -> Column:
    """Return a struct of request ID, sort key and limit for bookings that match the request, and null otherwise."""
    struct_fields = {
        "request": F.lit(request_id),
        "sort_key": F.expr(request.order).cast("double"),
        "last_place": F.lit(request.limit).cast("int"),
    }
    return F.when(
        F.expr(build_predicate_sql(request.conditions)),
        F.struct(*alias_columns(struct_fields)),
    )


def _rank_and_limit(df: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Rank each request's rows by ``sort_key`` and apply its ``last_place`` limit, if any."""
    order_by = [F.asc_nulls_last("sort_key"), *tiebreakers]
    can_push_down = F.expr(f"(last_place <= {_TOP_N_PUSHDOWN_LIMIT}) IS TRUE")
    top_n_df = get_top_n_per_group(
        df.filter(can_push_down), ["request"], _TOP_N_PUSHDOWN_LIMIT, order_by
    )
    fully_ranked_df = with_row_numbers(
        df.filter(~can_push_down), order_by, groups=["request"], kind="bigint"
    )
    return union_by_name(fully_ranked_df, top_n_df).filter(
        "last_place IS NULL OR place <= last_place"
    )


def run_answer_analyst_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer natural-language questions about booking volume and quality, giving a reason for unsupported ones."""
    answerer = QuestionAnswerer(
        read_clean(spark, data_dir), classified=read_flat_replies(spark, data_dir)
    )
    return answerer.answer(read_input(spark, data_dir, "analyst_questions"))


def run_drill_down_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individual bookings that analysts requested to drill down into a measure."""
    return QuestionAnswerer(read_clean(spark, data_dir)).drill_down(
        read_input(spark, data_dir, "analyst_questions")
    )
