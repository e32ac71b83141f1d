"""Serialization and parsing of readings as JSON objects and CSV lines."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions.values import parse_as
from loadloom.schema import WIRE_KEY_BY_COL, WIRE_TYPES

# All-string message schema, so that quoted and unquoted numbers parse identically.
STRING_TYPES = dict.fromkeys(WIRE_TYPES, "string")
# The strings that a quoted and an unquoted NaN parse to.
NAN_STRINGS = ("NaN", '"NaN"')

_CORRUPT_RECORD_COLUMN = "_misfit"
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def parse_json_fields(payload: Column, field_types: Mapping[str, str]) -> Column:
    """Parse top-level fields into a struct. Strings accept any value, numeric types only numbers."""
    schema = ", ".join(
        f"{key} {data_type}"
        for key, data_type in {**field_types, _CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    return F.from_json(
        payload, schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )


def matches_schema(parsed: Column) -> Column:
    """Return whether :func:`parse_json_fields` found a well-formed object with no type mismatch."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def parse_json_map(payload: Column) -> Column:
    """Parse all top-level fields into a string map, or null if not a well-formed JSON object.

    Slower than :func:`parse_json_fields`, but distinguishes a missing key from a null value.
    """
    return F.from_json(payload, "map<string, string>")


def parse_base_columns(get_raw_value: Callable[[str], Column]) -> list[Column]:
    """Parse the ten base columns. ``get_raw_value`` maps a wire key to its string column."""
    return [
        parse_as(get_raw_value(key), data_type).alias(key.lower())
        for key, data_type in WIRE_TYPES.items()
    ]


def reading_to_json() -> Column:
    """Serialize the base columns as a JSON object with all ten wire keys, including nulls."""
    fields = F.struct(
        *(F.col(col_name).alias(key) for col_name, key in WIRE_KEY_BY_COL.items())
    )
    return F.to_json(fields, {"ignoreNullFields": "false"})


def split_csv_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, dropping empty lines."""
    return F.array_remove(F.split(content, r"\r?\n"), "")


def split_csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Unlike ``from_csv``, this preserves the field count."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
