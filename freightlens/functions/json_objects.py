"""Strict parsing of JSON objects from external systems."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens.functions.columns import lookup_by_code, alias_columns
from freightlens.schemas import to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_object(text: Column, data_type: str) -> Column:
    """Parse text as a struct or map of ``data_type``. Return null unless it is a single JSON object of that type.

    ``from_json`` alone stops after the first object and ignores trailing content, so the text is
    wrapped in an envelope that only parses if the text is complete and nothing follows it.
    Input containing a square bracket could close the envelope early, so its value must also be directly
    followed by a sentinel: the input's own SHA-256, which the input cannot contain.
    """
    sentinel = F.sha2(text, 256)
    sentinel_matches = (
        F.get_json_object(
            F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')), "$[1]"
        )
        == sentinel
    )

    def extract_payload(envelope: Column) -> Column:
        is_well_formed = (
            envelope["closed"]
            & envelope["broken"].isNull()
            & (F.size(envelope["items"]) == 2)
        )
        return F.when(
            is_well_formed & (~text.contains("]") | sentinel_matches),
            envelope["items"][0],
        )

    wrapped = F.concat(F.lit('{"items":['), text, F.lit(',null],"closed":true}'))
    return _apply(
        extract_payload,
        F.from_json(
            wrapped,
            f"items array<{data_type}>, closed boolean, broken string",
            _STRICT_JSON_OPTIONS,
        ),
    )


def parse_record(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse text as a struct of the given fields. Return null unless it is a single JSON object.

    Quoted numbers are coerced to numbers, and a type mismatch nulls only the affected field.
    This requires parsing values as strings and casting each one, which takes twice as long, so it is
    only a fallback for objects that do not match the schema.
    """

    def cast_fields(record: Column) -> Column:
        values = {
            name: _cast_json_value(record[name], data_type)
            for name, data_type in fields.items()
        }
        return F.when(record.isNotNull(), F.struct(*alias_columns(values)))

    typed_record = parse_object(text, f"struct<{to_ddl(fields)}>")
    string_record = parse_object(
        text, f"struct<{to_ddl(dict.fromkeys(fields, 'string'))}>"
    )
    return F.coalesce(typed_record, _apply(cast_fields, string_record))


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, otherwise null (e.g. after overflowing a double)."""
    return F.when(F.abs(number) < math.inf, number)


def _cast_json_value(text: Column, data_type: str) -> Column:
    match data_type:
        case "string":
            return text
        case "boolean":
            return lookup_by_code(text, {"true": True, "false": False})
        case "double":
            return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
        case "bigint":
            number = text.try_cast("decimal(38, 18)")
            return F.when(
                text.rlike(_NUMBER_PATTERN) & (number % 1 == 0),
                number.try_cast("bigint"),
            )
    raise ValueError(f"JSON values cannot be read as {data_type}.")


def _apply(func: Callable[[Column], Column], value: Column) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
