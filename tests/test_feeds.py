"""Tests for feed processing. All payloads, including the malformed ones, are synthetic."""

from roadflow.operators import audits, feeds
from roadflow.operators.events import get_latest_events, count_mispartitioned_events
from roadflow.schemas import FEED_FIELDS
from tests.building import (
    at,
    column,
    make_event,
    event_id,
    make_events_df,
    messages,
    make_payload,
    iso_at,
)
from tests.comparing import assert_rows


def test_canonicalize_renames_and_casts_known_fields_and_drops_unknown_fields():
    canonical = feeds.canonicalize(
        messages(make_payload(speedKmh="42.5", vehicleCount="7", firmware="2.1"))
    ).first()
    assert canonical.asDict() == {
        "message_id": 1,
        "feed": "api",
        "is_object": True,
        "event_id": event_id(1),
        "source": "sensor",
        "city": "Northport",
        "region": "Harbor",
        "road_id": "A1",
        "ts": "2025-03-03T08:15:00Z",
        "speed_kmh": 42.5,
        "vehicle_count": 7,
        "latitude": 48.25,
        "longitude": 11.5,
        "ingest_ts": "2025-03-03T08:16:00Z",
    }


def test_validate_reports_each_rule_violation():
    required_fields = [name for name in FEED_FIELDS if name != "vehicleCount"]
    expected = {
        make_payload(): [],
        make_payload(vehicleCount=..., speedKmh=-1, lat=90, lon="-180"): [],
        "<html>Bad gateway</html>": [("payload", "invalid")],
        None: [("payload", "invalid")],
        '{"error": "503"}': [(name, "missing") for name in required_fields],
        make_payload(id="x"): [("id", "invalid")],
        make_payload(source="radio"): [("source", "invalid")],
        make_payload(city="", roadId=None): [
            ("city", "invalid"),
            ("roadId", "missing"),
        ],
        make_payload(region="  "): [("region", "invalid")],
        make_payload(region="x" * 300, vehicleCount=7.0): [],
        make_payload() + ",null]": [("payload", "invalid")],
        make_payload(timestamp="2025-03-03"): [("timestamp", "invalid")],
        make_payload(ingestTs="2025-02-30T08:00:00Z"): [("ingestTs", "invalid")],
        make_payload(speedKmh="NaN"): [("speedKmh", "invalid")],
        make_payload(vehicleCount=18.9): [("vehicleCount", "invalid")],
        make_payload(vehicleCount=-1): [("vehicleCount", "invalid")],
        make_payload(lat=91, lon=180.1): [("lat", "invalid"), ("lon", "invalid")],
    }
    reasons = column(
        feeds.validate(messages(*expected)).orderBy("message_id"), "reasons"
    )
    assert dict(zip(expected, reasons)) == expected


def test_splits_valid_and_invalid_messages_and_preserves_invalid_payloads():
    validated_df = feeds.validate(
        messages(make_payload(1), " cut {\n", None, make_payload(2))
    )
    assert_rows(feeds.get_valid_events(validated_df).select("message_id"), [(1,), (4,)])
    assert_rows(
        feeds.get_invalid_messages(validated_df).select("message_id", "payload"),
        [(2, " cut {\n"), (3, None)],
    )


def test_deduplication_keeps_latest_valid_event_and_breaks_ties_by_message_id():
    messages_df = messages(
        make_payload(1, speedKmh=1, ingestTs="2025-03-03T09:00:00Z"),
        make_payload(1, speedKmh=2, ingestTs="2025-03-03T11:00:00+03:00"),
        make_payload(1, speedKmh="bad", ingestTs="2025-03-04T00:00:00Z"),
        make_payload(2, speedKmh=3),
        make_payload(2, speedKmh=4),
    )
    latest_df = feeds.get_latest_valid_events(feeds.validate(messages_df))
    assert_rows(
        latest_df.select("event_id", "speed_kmh"),
        [(event_id(1), 1.0), (event_id(2), 4.0)],
    )


def test_events_are_partitioned_by_utc_event_time():
    messages_df = messages(
        make_payload(region=" Old TOWN ", timestamp="2025-03-01T23:30:00-05:00")
    )
    events_df = feeds.get_latest_valid_events(feeds.validate(messages_df))
    assert_rows(
        events_df.select("dt", "hour", "region"), [("2025-03-02", "04", "old town")]
    )


def test_unknown_fields_are_top_level_and_case_sensitive():
    df = messages(
        make_payload(RoadId=None, meta={"lane": 1}),
        make_payload(RoadId="A1"),
        '[{"other": 1}]',
    )
    assert_rows(
        feeds.find_unknown_fields(df),
        [("api", "RoadId", 2, at(9), at(9)), ("api", "meta", 1, at(9), at(9))],
    )


def test_get_latest_events_keeps_events_without_parseable_ingest_timestamp():
    events_df = make_events_df(
        make_event(1, speed_kmh=90.0, ingest_ts="soon"),
        make_event(1, speed_kmh=10.0),
        make_event(1, speed_kmh=20.0),
        make_event(2, ingest_ts=None),
        make_event(event_id=""),
        make_event(event_id=None),
    )
    latest_df = get_latest_events(events_df).select(
        "event_id", "speed_kmh", "deliveries"
    )
    assert_rows(latest_df, [(event_id(1), 20.0, 3), (event_id(2), 42.5, 1)])


def test_ingest_backlog_distinguishes_missing_from_stale_events():
    messages_df = messages(
        make_payload(1, vehicleCount=None), make_payload(2), make_payload(3)
    )
    stored_df = make_events_df(
        make_event(1),
        make_event(1, vehicle_count=None),
        make_event(2, speed_kmh=1.0),
        make_event(4),
    )
    backlog_df = audits.ingest_backlog(
        feeds.get_latest_valid_events(feeds.validate(messages_df)), stored_df
    )
    assert_rows(backlog_df, [("2025-03-03", "sensor", 3, 1, 1)])


def test_mispartitioned_events_are_counted_by_partition():
    events_df = make_events_df(
        make_event(),
        make_event(ts=None, dt=None, hour=None),
        make_event(ts=None),
        *[make_event(ts=iso_at(6))] * 2
    )
    expected = [
        ("2025-03-03", "08", None, None, 1),
        ("2025-03-03", "08", "2025-03-03", "06", 2),
    ]
    assert_rows(count_mispartitioned_events(events_df), expected)
