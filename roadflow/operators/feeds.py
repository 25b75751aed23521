"""Parse feed responses into canonical events and validate them.

Feeds forward server responses as is, including error pages, so these functions never raise on a bad payload.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    struct,
    trim,
    when,
)

from roadflow.functions.geo import is_latitude, is_longitude
from roadflow.functions.json_values import field_text, parse_object_fields, object_keys
from roadflow.functions.numeric import parse_integer, parse_number
from roadflow.functions.times import is_rfc_3339
from roadflow.functions.traffic import is_uuid
from roadflow.operators.events import feed_version, with_partition_columns
from roadflow.operators.frames import with_column_evaluated_once
from roadflow.operators.rules import distinct_non_null
from roadflow.schemas import EVENT_COLUMNS, FEED_FIELDS, FEED_MESSAGE, SOURCES

_PARSERS = {
    "speed_kmh": parse_number,
    "vehicle_count": parse_integer,
    "latitude": parse_number,
    "longitude": parse_number,
}
_OPTIONAL_COLUMNS = ("vehicle_count",)


def canonicalize(messages: DataFrame) -> DataFrame:
    """Convert messages to the canonical event schema. Unparseable values become null."""
    is_object = col("sent").isNotNull().alias("is_object")
    return _with_event_columns(messages).select(
        "message_id", "feed", is_object, *EVENT_COLUMNS
    )


def validate(messages: DataFrame) -> DataFrame:
    """Add the canonical columns and ``reasons``, an array of (field, problem) that is empty for valid events.

    The payload is retained only for invalid messages, which halves the output size.
    """
    rules = _value_rules()
    errors = distinct_non_null(
        _field_error(field, name, rules[name]) for field, name in FEED_FIELDS.items()
    )
    reasons = when(
        col("sent").isNull(), array(_reason_struct("payload", "invalid"))
    ).otherwise(errors)
    return (
        with_column_evaluated_once(_with_event_columns(messages), "reasons", reasons)
        .withColumn("payload", when(size("reasons") > 0, col("payload")))
        .drop("sent")
    )


def get_valid_events(validated: DataFrame) -> DataFrame:
    """Return the canonical event and ``message_id`` of each valid message."""
    return validated.filter(size("reasons") == 0).select("message_id", *EVENT_COLUMNS)


def get_invalid_messages(validated: DataFrame) -> DataFrame:
    """Return the invalid messages as received, with their rejection ``reasons``."""
    return validated.filter(size("reasons") > 0).select(*FEED_MESSAGE.names, "reasons")


def get_latest_valid_events(validated: DataFrame) -> DataFrame:
    """Return the latest valid version of each event, with its partition columns."""
    value_cols = [name for name in EVENT_COLUMNS if name != "event_id"]
    latest = F.max(struct(feed_version().alias("version"), *value_cols)).alias("newest")
    events = (
        get_valid_events(validated)
        .groupBy("event_id")
        .agg(latest)
        .select("event_id", "newest.*")
    )
    return with_partition_columns(events.select("version.message_id", *EVENT_COLUMNS))


def find_unknown_fields(messages: DataFrame) -> DataFrame:
    """Return each feed's top-level fields that are not in the event schema, with counts and first/last seen times."""
    known_fields = array(*map(lit, FEED_FIELDS))
    unknown_field = explode(
        array_except(object_keys(col("payload")), known_fields)
    ).alias("field")
    return (
        messages.select("feed", "received_at", unknown_field)
        .groupBy("feed", "field")
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def is_malformed(payload: Column) -> Column:
    """Return true unless the payload is a JSON object with an ``id``."""
    return parse_object_fields(payload, ["id"])["id"].isNull()


def _with_event_columns(messages: DataFrame) -> DataFrame:
    """Add ``sent``, the payload's fields as strings, and the canonical columns derived from them."""
    parsed = with_column_evaluated_once(
        messages, "sent", parse_object_fields(col("payload"), FEED_FIELDS)
    )
    extracted = parsed.withColumns(
        {name: field_text(col("sent")[field]) for field, name in FEED_FIELDS.items()}
    )
    return extracted.withColumns(
        {name: parse(col(name)) for name, parse in _PARSERS.items()}
    )


def _value_rules() -> dict[str, Column]:
    return {
        "event_id": is_uuid(col("event_id")),
        "source": col("source").isin(*SOURCES),
        "city": col("city") != "",
        "region": trim("region") != "",
        "road_id": col("road_id") != "",
        "ts": is_rfc_3339(col("ts")),
        "speed_kmh": col("speed_kmh").isNotNull(),
        "vehicle_count": col("vehicle_count") >= 0,
        "latitude": is_latitude(col("latitude")),
        "longitude": is_longitude(col("longitude")),
        "ingest_ts": is_rfc_3339(col("ingest_ts")),
    }


def _field_error(field: str, col_name: str, rule: Column) -> Column:
    """Return a field's validation error, or null if it passes. A present but unparseable value is invalid."""
    missing_error = (
        None if col_name in _OPTIONAL_COLUMNS else _reason_struct(field, "missing")
    )
    is_invalid = ~coalesce(rule, lit(False))
    return when(col("sent")[field].isNull(), missing_error).when(
        is_invalid, _reason_struct(field, "invalid")
    )


def _reason_struct(field: str, problem: str) -> Column:
    return struct(lit(field).alias("field"), lit(problem).alias("problem"))
