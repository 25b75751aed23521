"""Tests for late events, restarts and micro-batch replay. Malformed payloads are synthetic."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from roadflow.jobs.ingest import ingest_feeds
from roadflow.operators.rollup import HOURLY_WITH_EVENTS
from roadflow.schemas import RAW_EVENT
from roadflow.sources import landing
from roadflow.sources.folder_table import FolderTable, by_hour
from roadflow.sources.raw_store import (
    message_quarantine,
    open_raw_store,
    with_null_receipts,
)
from roadflow.streaming import ingest, jams, monitors, rollups, runner, watermarked
from tests.building import (
    make_arrow_table,
    at,
    column,
    list_data_files,
    make_event,
    event_id,
    make_events_df,
    make_hourly_df,
    messages,
    make_payload,
    make_readings_df,
    roads,
    iso_at,
)
from tests.comparing import assert_rows
from tests.failing import crash_at


class StreamHarness:
    """Run a streaming job on a file source, restarting it from its checkpoint for each input batch."""

    def __init__(self, base_dir: Path, job: Callable[[DataFrame], DataStreamWriter]):
        self._inbox = base_dir / "inbox"
        self._checkpoint = base_dir / "checkpoint"
        self._job = job

    def deliver(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(str(self._inbox))
        self._source = landing.read_file_stream(
            df.sparkSession, str(self._inbox), df.schema
        )
        self.restart()

    def restart(self) -> None:
        runner.start(self._job(self._source), str(self._checkpoint)).awaitTermination()

    def repeat_last_batch(self) -> None:
        """Replay the last micro-batch, simulating a crash between the sink write and the checkpoint commit."""
        max((self._checkpoint / "commits").glob("[0-9]")).unlink()
        for checksum in (self._checkpoint / "commits").glob(".*.crc"):
            checksum.unlink()
        self.restart()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def to_parquet(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", path)


def test_ingest_keeps_latest_version_regardless_of_arrival_order(
    spark, settings, tmp_path
):
    store = open_raw_store(spark, settings.raw_path)
    store.append(with_null_receipts(make_events_df(make_event(3, hour="01"))))
    stream = StreamHarness(
        tmp_path, lambda source: ingest.ingest_feeds(source, settings)
    )
    stream.deliver(messages(make_payload(1), make_payload(2)))
    newer, older = (
        make_payload(n, timestamp=iso_at(5), ingestTs=iso_at(hour))
        for n, hour in ((1, 9), (2, 7))
    )
    stream.deliver(messages(newer, older, make_payload(3), "<html>", first_id=3))
    stream.repeat_last_batch()
    expected = [(event_id(1), "05"), (event_id(2), "08"), (event_id(3), "08")]
    assert_rows(store.read().select("event_id", "hour"), expected)
    assert column(
        message_quarantine(spark, settings.quarantine("messages")).read(), "payload"
    ) == ["<html>"]


def test_streaming_ingest_upserts_events_written_by_batch_job(
    spark, settings, tmp_path
):
    stream = StreamHarness(
        tmp_path, lambda source: ingest.ingest_feeds(source, settings)
    )
    stream.deliver(messages("junk"))
    landing.write_messages(messages(make_payload(1), first_id=2), settings.landing_path)
    ingest_feeds(spark, settings)
    stream.deliver(messages(make_payload(1, timestamp=iso_at(5)), first_id=3))
    assert column(open_raw_store(spark, settings.raw_path).read(), "hour") == ["05"]


def test_deduplicate_readings_drops_duplicates_but_keeps_corrections(
    spark, tmp_path, output
):
    table = ingest.readings_table(spark, output)
    quarantine = str(tmp_path / "quarantine")
    stream = StreamHarness(
        tmp_path, lambda source: ingest.deduplicate_readings(source, table, quarantine)
    )
    reading = make_event(vehicle_count=None)
    stream.deliver(
        make_events_df(reading, reading, make_event(2, ts=iso_at(9000), speed_kmh=1.0))
    )
    stream.deliver(
        make_events_df(
            reading | {"ingest_ts": iso_at(9001)},
            reading | {"speed_kmh": 2.0},
            make_event(ts=""),
        )
    )
    stream.repeat_last_batch()
    assert sorted(column(table.read(), "speed_kmh")) == [1.0, 2.0, 42.5]
    assert column(spark.read.parquet(quarantine), "reasons") == [["ts"]]


def test_late_reading_updates_only_its_hour_partition_exactly_once(
    spark, tmp_path, output
):
    table = rollups.hourly_stats_table(spark, output, by_hour)
    stream = StreamHarness(
        tmp_path, lambda source: rollups.upsert_hourly_stats(source, table)
    )
    stream.deliver(
        make_readings_df(("A1", iso_at(8), 10.0, 1), ("A1", iso_at(23), 9.0, None))
    )
    files_before = list_data_files(f"{output}/day=2025-03-03/hour_of_day=23")
    with crash_at(FolderTable, "_write"):
        stream.deliver(make_readings_df(("A1", iso_at(8, 5), 28.0, 3)))
    stream.restart()
    stream.repeat_last_batch()
    expected = [("A1", at(8), 19.0, 4, 0.2, 2), ("A1", at(23), 9.0, 0, 0.0, 1)]
    assert_rows(spark.read.parquet(output).select(*HOURLY_WITH_EVENTS.names), expected)
    assert list_data_files(f"{output}/day=2025-03-03/hour_of_day=23") == files_before


def test_table_rejects_stream_with_different_checkpoint(spark, tmp_path, output):
    table = rollups.hourly_stats_table(spark, output)
    table.record({"batch": 5})
    with pytest.raises(Exception, match="another checkpoint"):
        StreamHarness(
            tmp_path, lambda source: rollups.upsert_hourly_stats(source, table)
        ).deliver(make_readings_df())


def test_hour_is_published_once_when_finalized(spark, tmp_path, output):
    def event_at(event_hour: float, ingest_hour: float) -> dict:
        return make_event(ts=iso_at(event_hour), ingest_ts=iso_at(ingest_hour))

    publisher = rollups.FinalizedHourPublisher(spark, output)
    stream = StreamHarness(tmp_path, publisher.writer)
    future_dated_event = event_at(5000, 8.6)
    stream.deliver(make_events_df(event_at(8.5, 8.6), future_dated_event))
    assert publisher.published().isEmpty()

    stream.deliver(
        make_events_df(
            event_at(8.5, 9.99),
            event_at(8.5, 10),
            event_at(9.9, 10),
            make_event(ts=None),
        )
    )
    stream.repeat_last_batch()
    assert_rows(publisher.published().select("hour_ts", "events"), [(at(8), 2)])
    reasons = column(spark.read.parquet(f"{output}/set_aside"), "reasons")
    assert sorted(reasons) == [["on_time"], ["readable_times"]]

    for _ in range(2):
        publisher.close()
    assert_rows(
        publisher.published().select("hour_ts", "events"),
        [(at(8), 2), (at(9), 1), (at(5000), 1)],
    )
    with pytest.raises(Exception, match="have been closed"):
        stream.deliver(make_events_df(event_at(11, 11)))


def test_on_time_events_are_counted_regardless_of_input_file_count(
    spark, tmp_path, output
):
    (tmp_path / "inbox").mkdir()
    evening_table, morning_table = (
        make_arrow_table(RAW_EVENT, [make_event(ts=iso_at(h), ingest_ts=iso_at(h, 2))])
        for h in (20, 8)
    )
    for i, table in enumerate([*[evening_table] * 1000, morning_table]):
        pq.write_table(table, tmp_path / "inbox" / f"{i}.parquet")
    publisher = rollups.FinalizedHourPublisher(spark, output)
    StreamHarness(tmp_path, publisher.writer).deliver(make_events_df())
    assert_rows(publisher.published().select("hour_ts", "events"), [(at(8), 1)])


def test_single_road_batch_rewrites_only_one_bucket(spark, tmp_path):
    road_ids = [f"R{i}" for i in range(40)]
    live = monitors.live_table(spark, str(tmp_path / "live"), buckets=6)
    sessions = jams.sessions_table(spark, str(tmp_path / "spells"), buckets=6)
    jobs = {
        live.root: lambda source: monitors.update_live_map(
            source, roads(*road_ids), monitors.live_table(spark, live.root, 2)
        ),
        sessions.root: lambda source: jams.track_jams(source, sessions),
    }
    for root, job in jobs.items():
        stream = StreamHarness(Path(f"{root}-stream"), job)
        stream.deliver(
            make_readings_df(*((road_id, iso_at(20), 5.0, 1) for road_id in road_ids))
        )
        files_before = list_data_files(root)
        stream.deliver(make_readings_df(("R0", iso_at(20, 5), 5.0, 1), first_id=100))
        assert (len(files_before), len(files_before - list_data_files(root))) == (6, 1)
    assert live.read().count() == sessions.read().count() == 40


def test_reading_contributes_to_three_sliding_windows(spark, tmp_path, output):
    table = rollups.windows_table(spark, output)
    stream = StreamHarness(
        tmp_path, lambda source: rollups.upsert_sliding_speeds(source, table)
    )
    stream.deliver(make_events_df(make_event(ts=iso_at(24, 10), speed_kmh=30.0)))
    stream.deliver(make_events_df(make_event(ts=iso_at(24, 4, 59), speed_kmh=10.0)))
    actual = (
        table.read()
        .orderBy("window_start")
        .select("window_start", "avg_speed", "slow_events")
        .collect()
    )
    expected_stats = [(10.0, 1), (10.0, 1), (20.0, 1), (30.0, 0), (30.0, 0)]
    assert actual == [
        (at(24, minutes), *stats)
        for minutes, stats in zip(range(-10, 15, 5), expected_stats)
    ]


def test_late_reading_merges_jam_sessions_across_midnight(spark, tmp_path, output):
    def make_slow_readings(*minutes: int) -> DataFrame:
        return make_readings_df(
            *(("A1", iso_at(72, minute), 5.0, 1) for minute in minutes)
        )

    sessions = jams.sessions_table(spark, output)
    stream = StreamHarness(tmp_path, lambda source: jams.track_jams(source, sessions))
    two_day_offsets = range(-15 - 48 * 60, 0, 15)
    stream.deliver(make_slow_readings(*two_day_offsets, 15, 16, 17))
    assert sorted(column(jams.current_jams(sessions), "readings")) == [
        3,
        len(two_day_offsets),
    ]
    stream.deliver(make_slow_readings(0, 33))
    stream.repeat_last_batch()
    assert_rows(
        jams.current_jams(sessions),
        [("A1", at(24, -15), at(72, 17), len(two_day_offsets) + 4, 5.0)],
    )


def test_confirm_jams_handles_late_data_on_either_join_side(spark, tmp_path, output):
    def slow_event(road_id: str, source: str, seconds: int) -> dict:
        return make_event(
            road_id=road_id,
            source=source,
            ts=iso_at(24, seconds=seconds),
            speed_kmh=5.0,
        )

    def job(source: DataFrame) -> DataStreamWriter:
        is_gps = col("source") == "gps"
        return jams.confirm_jams(
            source.filter(is_gps), source.filter(~is_gps), slow_readings, confirmed
        )

    slow_readings = jams.slow_readings_table(spark, str(tmp_path / "seen"))
    confirmed = jams.confirmed_table(spark, output)
    stream = StreamHarness(tmp_path, job)
    stream.deliver(
        make_events_df(
            slow_event("A1", "gps", -100),
            slow_event("B2", "sensor", 200),
            slow_event("C3", "gps", 0),
        )
    )
    stream.deliver(
        make_events_df(
            slow_event("A1", "sensor", 200),
            slow_event("B2", "gps", -100),
            slow_event("C3", "sensor", 301),
        )
    )
    stream.repeat_last_batch()
    assert_rows(
        confirmed.read(), [(road_id, at(24, seconds=-100)) for road_id in ("A1", "B2")]
    )


def test_late_reading_does_not_overwrite_newer_reading_in_live_map(
    spark, tmp_path, output
):
    table = monitors.live_table(spark, output)
    stream = StreamHarness(
        tmp_path,
        lambda source: monitors.update_live_map(source, roads("A1", "B2"), table),
    )
    stream.deliver(
        make_readings_df(
            *((road_id, iso_at(9), 50.0, 1) for road_id in ("A1", "B2", "Z9"))
        )
    )
    stream.deliver(
        make_readings_df(
            ("A1", iso_at(8), 5.0, 1), ("B2", iso_at(9), 5.0, None), first_id=4
        )
    )
    expected = [("A1", 1, False), ("B2", None, True)]
    assert_rows(table.read().select("road_id", "vehicle_count", "congested"), expected)


def test_feed_is_marked_failing_while_most_responses_are_malformed(
    spark, tmp_path, output
):
    table = monitors.health_table(spark, output)
    stream = StreamHarness(
        tmp_path, lambda source: monitors.monitor_feed_health(source, table)
    )
    stream.deliver(messages(None, '{"id": null}', '{"id": "not a UUID"}'))
    assert_rows(table.read(), [("api", at(9), 3, 2, True)])
    stream.deliver(messages(make_payload()))
    assert_rows(table.read(), [("api", at(9), 4, 2, False)])


def test_slowdown_alert_requires_minimum_history_and_is_written_once(
    spark, tmp_path, output
):
    history_df = make_hourly_df(
        *(("A1", at(24 * day + 8), 60.0) for day in range(3)), ("A1", at(9), 60.0)
    )
    baseline_df = monitors.compute_baseline_speeds(history_df, roads("A1"))
    stream = StreamHarness(
        tmp_path,
        lambda source: monitors.write_slowdown_alerts(source, baseline_df, output),
    )
    saturday = 5 * 24
    speeds = [(8, 29.9), (8, 30.0), (9, 1.0), (saturday + 8, 1.0)]
    stream.deliver(
        make_readings_df(*(("A1", iso_at(hour), speed, 1) for hour, speed in speeds))
    )
    stream.repeat_last_batch()
    assert_rows(spark.read.parquet(output), [(1, "A1", "A1 Road", at(8), 29.9, 60.0)])


def test_watermarked_hourly_window_accepts_late_events_until_emitted(
    spark, tmp_path, output
):
    stream = StreamHarness(
        tmp_path,
        lambda source: to_parquet(
            watermarked.aggregate_hourly(source, "1 hour"), output
        ),
    )
    for hours in ([8.5, 9.5], [8.2, 10.5], [8.3]):
        stream.deliver(
            make_readings_df(*(("A1", iso_at(hour), 9.0, 5) for hour in hours))
        )
    assert_rows(spark.read.parquet(output), [("A1", at(8), 9.0, 10, 1.0, 2)])


def test_deduplicate_events_keeps_first_arrival_within_watermark(
    spark, tmp_path, output
):
    stream = StreamHarness(
        tmp_path,
        lambda source: to_parquet(
            watermarked.deduplicate_events(source, "1 hour"), output
        ),
    )
    stream.deliver(
        make_events_df(
            make_event(1, speed_kmh=1.0), make_event(event_id=None, speed_kmh=2.0)
        )
    )
    stream.deliver(
        make_events_df(
            make_event(1, speed_kmh=99.0, ingest_ts=iso_at(9)),
            make_event(event_id=None, speed_kmh=3.0),
            make_event(2, speed_kmh=4.0, ingest_ts="unreadable"),
        )
    )
    assert sorted(column(spark.read.parquet(output), "speed_kmh")) == [
        1.0,
        2.0,
        3.0,
        4.0,
    ]
