"""Decode, validate and clean topic messages, in both streaming and batch queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions import wire
from loadloom.functions.times import parse_timestamp
from loadloom.functions.values import (
    clip,
    to_indicator,
    parse_integer,
    parse_number,
    finite_or_null,
)
from loadloom.operators.readings import (
    nullify_non_finite,
    with_pushdown_barrier,
    with_event_time,
)
from loadloom.schema import (
    BASE_COLS,
    CALENDAR_COLS,
    HUMIDITY_COL,
    LOAD_COL,
    NUMERIC_COLS,
    STATE_COL,
    TEMPERATURE_COL,
    TIME_COL,
    TIME_TEXT_COL,
    WIRE_KEY_BY_COL,
    WIRE_TYPES,
)

# Physically plausible range of each measurement; out-of-range values are clipped and flagged.
VALID_RANGES = {
    LOAD_COL: (0.0, 1_000_000.0),
    TEMPERATURE_COL: (-30.0, 55.0),
    HUMIDITY_COL: (0.0, 100.0),
}

# Schema of a spot reading on the demand topic.
DEMAND_TYPES = {
    "state": "string",
    "timestamp": "string",
    "demand_mw": "double",
    "renewable_share": "double",
}


def decode(messages: DataFrame) -> DataFrame:
    """Add the base columns, ``event_time``, ``is_object`` and ``has_load_key`` to every message.

    Numbers may be quoted. Unparseable values become null and never fail the job.
    """
    payload = F.col("payload")
    fields = F.col("fields")
    load_key = WIRE_KEY_BY_COL[LOAD_COL]
    parsed_df = with_pushdown_barrier(
        messages, "fields", wire.parse_json_fields(payload, wire.STRING_TYPES)
    )
    # Only messages with a null load are parsed again, to check whether the key is present.
    has_null_load = F.map_contains_key(wire.parse_json_map(payload), load_key)
    # Spark may return partial results for truncated or malformed JSON, so discard those.
    typed_df = parsed_df.withColumn(
        "fields", F.when(wire.matches_schema(fields), fields)
    ).select(
        *messages.columns,
        fields.isNotNull().alias("is_object"),
        (fields[load_key].isNotNull() | has_null_load).alias("has_load_key"),
        *wire.parse_base_columns(fields.getField),
    )
    return nullify_non_finite(with_event_time(typed_df))


def key_rejection_reason() -> Column:
    """Return the reason a decoded message has no valid state and time key, or null if it has one."""
    return (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col(STATE_COL).isNull(), "no_state")
        .when(F.col(TIME_TEXT_COL).isNull(), "no_timestamp")
        .when(F.col(TIME_COL).isNull(), "bad_timestamp")
    )


def cleaning_rejection_reason() -> Column:
    """Return the reason cleaning rejects a decoded message, or null if it is valid."""
    return (
        key_rejection_reason()
        .when(~F.coalesce("hour_of_day", F.lit(-1)).between(0, 23), "bad_hour")
        .when(~F.coalesce("day_of_week", F.lit(-1)).between(1, 7), "bad_day")
    )


def filter_rejected(decoded_df: DataFrame, reason: Column) -> DataFrame:
    """Return the messages with a non-null rejection ``reason``, with their original payload."""
    labeled_df = decoded_df.select(
        "msg_offset", "broker_time", reason.alias("reason"), "payload"
    )
    return labeled_df.filter(F.col("reason").isNotNull())


def get_quarantined_messages(messages: DataFrame) -> DataFrame:
    """Return exactly the messages that :func:`clean_messages` drops."""
    return filter_rejected(decode(messages), cleaning_rejection_reason())


def _clean_columns() -> dict[str, Column]:
    """Build the column expressions that turn a decoded message into a clean row.

    Models read the ``_imputed`` columns. No values are actually imputed, so that streaming rows
    stay independent of each other.
    """
    clipped = {
        name: clip(F.col(name), *bounds) for name, bounds in VALID_RANGES.items()
    }
    out_of_range = {
        name: ~F.col(name).between(*bounds) for name, bounds in VALID_RANGES.items()
    }
    return {
        **{f"{name}_clipped": value for name, value in clipped.items()},
        **{f"{name}_imputed": value for name, value in clipped.items()},
        "load_anomaly_flag": to_indicator(out_of_range[LOAD_COL]),
        "weather_anomaly_flag": to_indicator(
            out_of_range[TEMPERATURE_COL] | out_of_range[HUMIDITY_COL]
        ),
        TIME_COL: F.col(TIME_COL),
        "date": F.substring(TIME_TEXT_COL, 1, 10),
        "hour": F.substring(TIME_TEXT_COL, 12, 2),
    }


def clean_messages(messages: DataFrame) -> DataFrame:
    """Return the valid messages, with out-of-range measurements clipped and flagged."""
    columns = _clean_columns()
    valid_df = decode(messages).filter(cleaning_rejection_reason().isNull())
    return valid_df.withColumns(columns).select("msg_offset", *BASE_COLS, *columns)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return clean and rejected rows in a single pass, labeled by ``status``.

    Combines :func:`clean_messages` and :func:`get_quarantined_messages`. Only rejected rows keep
    their payload, and only clean rows have a ``date`` and an ``hour``.
    """
    columns, is_valid = _clean_columns(), F.col("reason").isNull()
    columns |= {name: F.when(is_valid, columns[name]) for name in ("date", "hour")}
    columns |= {
        name: F.when(~is_valid, F.col(name)) for name in ("broker_time", "payload")
    }
    columns["status"] = F.when(is_valid, "clean").otherwise("rejected")
    validated_df = decode(messages).withColumn("reason", cleaning_rejection_reason())
    return validated_df.withColumns(columns).select(
        "msg_offset", *BASE_COLS, *columns, "reason"
    )


def typed_readings(messages: DataFrame) -> DataFrame:
    """Parse the base columns of every message, accepting only unquoted JSON numbers as numeric."""
    return _decode_typed(messages, WIRE_TYPES).select("msg_offset", *BASE_COLS)


def spot_readings(messages: DataFrame) -> DataFrame:
    """Parse every demand topic message into a spot reading."""
    return _decode_typed(messages, DEMAND_TYPES).select(
        "msg_offset",
        "is_object",
        F.col("state").alias("state_name"),
        parse_timestamp(F.col("timestamp")).alias(TIME_COL),
        "demand_mw",
        "renewable_share",
    )


def _decode_typed(messages: DataFrame, field_types: dict[str, str]) -> DataFrame:
    payload = F.col("payload")
    fields = F.col("fields")
    parsed_df = with_pushdown_barrier(
        messages, "fields", wire.parse_json_fields(payload, field_types)
    )

    def extract_field(key: str) -> Column:
        value = (
            finite_or_null(f"fields.{key}")
            if field_types[key] == "double"
            else fields[key]
        )
        return F.when(F.col("is_object"), value).alias(key.lower())

    # Only payloads that don't match the schema are parsed a second time.
    is_object = wire.matches_schema(fields) | wire.parse_json_map(payload).isNotNull()
    flagged_df = parsed_df.withColumn("is_object", is_object)
    return flagged_df.select(
        "msg_offset", "is_object", *map(extract_field, field_types)
    )


def audit_fields(messages: DataFrame) -> DataFrame:
    """Count the parse outcomes of each numeric wire key across all JSON object payloads."""
    fields = F.col("fields")
    key = F.col("wire_key")
    text = F.col("text")
    exploded_keys = F.explode(
        F.lit([WIRE_KEY_BY_COL[name] for name in NUMERIC_COLS])
    ).alias("wire_key")
    is_calendar = key.isin([WIRE_KEY_BY_COL[name] for name in CALENDAR_COLS])
    value = F.when(is_calendar, parse_integer(text)).otherwise(parse_number(text))
    outcomes = ("n_absent", "n_null", "n_nan", "n_empty", "n_ok", "n_unreadable")
    outcome = (
        F.when(value.isNotNull(), "n_ok")
        .when(~F.map_contains_key(fields, key), "n_absent")
        .when(text.isNull(), "n_null")
        .when(text.isin(*wire.NAN_STRINGS), "n_nan")
        .when(text == "", "n_empty")
        .otherwise("n_unreadable")
    )
    outcomes_df = (
        with_pushdown_barrier(messages, "fields", wire.parse_json_map(F.col("payload")))
        .filter(fields.isNotNull())
        .select(fields, exploded_keys)
        .withColumn("text", fields[key])
        .select(key, outcome.alias("outcome"))
    )
    all_keys_df = messages.sparkSession.range(0, 1, numPartitions=1).select(
        exploded_keys
    )
    return (
        outcomes_df.unionByName(all_keys_df, allowMissingColumns=True)
        .groupBy(key)
        .agg(*(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes))
    )
