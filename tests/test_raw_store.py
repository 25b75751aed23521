"""Tests for raw store ingestion, table registration and compaction. Malformed payloads and lines are synthetic."""

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from roadflow.jobs import ingest
from roadflow.jobs.ingest import archive_expired, compact_raw_store, ingest_feeds
from roadflow.plans.raw_store import raw_store_compaction
from roadflow.plans.sandbox import external_table_name
from roadflow.scratch import ScratchDir
from roadflow.sources import landing
from roadflow.sources.folder_table import FolderTable
from roadflow.sources.raw_store import (
    EventLocationIndex,
    RawStore,
    event_archive,
    find_malformed_files,
    message_quarantine,
    open_raw_store,
    register_table,
    with_null_receipts,
)
from tests.building import (
    INFINITY,
    NAN,
    at,
    column,
    list_data_files,
    make_event,
    event_id,
    make_events_df,
    messages,
    make_payload,
    iso_at,
)
from tests.comparing import assert_rows, query_duckdb
from tests.failing import crash_at


@pytest.fixture
def store(spark, settings):
    return open_raw_store(spark, settings.raw_path)


def write_line(root: str, partition_dir: str, line: str) -> None:
    """Write a file directly to a partition directory, simulating an external writer."""
    Path(root, partition_dir).mkdir(parents=True, exist_ok=True)
    Path(root, partition_dir, "part-000.json").write_text(line)


@pytest.mark.parametrize("landing_format", ["parquet", "json"])
def test_ingest_writes_all_feeds_as_json_and_is_idempotent(
    spark, settings, landing_format
):
    settings = replace(settings, landing_format=landing_format)
    for messages_df in (
        messages(make_payload(1), "junk"),
        messages(make_payload(2, region="Mill"), first_id=3, feed="gps"),
    ):
        landing.write_messages(messages_df, settings.landing_path, landing_format)
    ingest_feeds(spark, settings)

    [file] = Path(settings.raw_path).glob("dt=2025-03-03/hour=08/region=mill/*.json")
    assert json.loads(file.read_text())["event_id"] == event_id(2)
    quarantined_df = message_quarantine(spark, settings.quarantine("messages")).read()
    assert quarantined_df.collect() == [
        (2, "api", at(9), "junk", [("payload", "invalid")])
    ]

    files_before = list_data_files(settings.root)
    assert len(list_data_files(settings.raw_path)) == 2
    ingest_feeds(spark, settings)
    assert list_data_files(settings.root) == files_before


def test_correction_moves_event_without_rewriting_unaffected_partitions(
    spark, settings, store
):
    store.append(
        with_null_receipts(
            make_events_df(make_event(1), make_event(1), make_event(2, hour="07"))
        )
    )
    unaffected_files = list_data_files(f"{store.root}/dt=2025-03-03/hour=07")
    landing.write_messages(
        messages(make_payload(1, timestamp=iso_at(10), ingestTs=iso_at(0))),
        settings.landing_path,
    )
    ingest_feeds(spark, settings)
    assert_rows(
        store.read().select("event_id", "hour"),
        [(event_id(1), "10"), (event_id(2), "07")],
    )
    assert list_data_files(f"{store.root}/dt=2025-03-03/hour=07") == unaffected_files


@pytest.mark.parametrize("step", ["_rewrite_folders", "append"])
def test_ingest_recovers_from_crash_between_delete_and_append(
    spark, settings, store, step
):
    store.append(with_null_receipts(make_events_df(make_event(1), make_event(2))))
    landing.write_messages(
        messages(make_payload(1, timestamp=iso_at(10))), settings.landing_path
    )
    with crash_at(RawStore, step):
        ingest_feeds(spark, settings)
    assert column(store.read(), "event_id") == [event_id(2)]
    ingest_feeds(spark, settings)
    assert_rows(
        store.read().select("event_id", "hour"),
        [(event_id(1), "10"), (event_id(2), "08")],
    )


def test_ingest_preserves_unrelated_lines_in_rewritten_partition(spark, settings):
    unrelated_lines = [
        '{"event_id": "cut',
        '{"event_id":"x",  "vehicle_count": "7", "lane": 1e3}',
    ]
    write_line(
        settings.raw_path,
        "dt=2025-03-03/hour=01/region=harbor",
        "\n".join([*unrelated_lines, json.dumps(make_event(1))]),
    )
    landing.write_messages(messages(make_payload(1)), settings.landing_path)
    ingest_feeds(spark, settings)
    [file] = Path(settings.raw_path).glob("*/hour=01/*/part-*")
    assert sorted(file.read_text().splitlines()) == unrelated_lines


def test_region_exceeding_directory_name_limit_round_trips(spark, settings, store):
    region = "区" * 300
    for batch_index, payloads in enumerate(
        [
            [make_payload(1, region=region), make_payload(2, region=region)],
            [make_payload(1)],
        ]
    ):
        landing.write_messages(
            messages(*payloads, first_id=10 * batch_index), settings.landing_path
        )
        ingest_feeds(spark, settings)
    compact_raw_store(spark, settings)
    assert_rows(
        store.read().select("event_id", "region"),
        [(event_id(1), "harbor"), (event_id(2), region)],
    )


def corrupt_file(file: Path) -> None:
    """Overwrite a file so that reading it fails, preserving its size and timestamps."""
    original_stat = file.stat()
    file.write_bytes(b"x" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_incremental_ingest_skips_processed_files_and_unaffected_partitions(
    spark, settings, store
):
    settings = replace(settings, raw_compression="gzip")
    landing.write_messages(
        messages(make_payload(1), make_payload(2, region="Mill")), settings.landing_path
    )
    ingest_feeds(spark, settings)
    for file in [
        *Path(settings.landing_path).rglob("part-*"),
        *Path(store.root).glob("*/*/region=mill/part-*"),
    ]:
        corrupt_file(file)
    write_line(
        store.root, "dt=2025-03-04/hour=01/region=harbor", json.dumps(make_event(3))
    )
    landing.write_messages(
        messages(*(make_payload(n, timestamp=iso_at(30)) for n in (1, 3)), first_id=3),
        settings.landing_path,
    )
    ingest_feeds(spark, settings)
    moved_df = store.read_range("2025-03-04", "2025-03-04").select("event_id", "hour")
    assert_rows(moved_df, [(event_id(1), "06"), (event_id(3), "06")])
    assert store.read_beside(make_events_df(make_event())).isEmpty()


def test_index_compacts_to_one_file_per_bucket_and_lookup_prunes_buckets(spark, store):
    index = EventLocationIndex(store, buckets=4)
    entries_dir = Path(store.root, "_filing", "entries")
    for start in (0, 100):
        index.add(
            make_events_df(
                *(make_event(i, hour=str(i)) for i in range(start, start + 100))
            )
        )
    index.compact()
    assert len(list_data_files(str(entries_dir))) == 4
    [target_bucket] = (
        spark.read.parquet(str(entries_dir))
        .filter("hour = '7'")
        .select("bucket")
        .first()
    )
    for file in entries_dir.glob(f"bucket=[!{target_bucket}]/part-*"):
        corrupt_file(file)
    with ScratchDir(spark) as scratch:
        assert_rows(
            index.places_of(make_events_df(make_event(7)), scratch),
            [("2025-03-03", "7", "harbor")],
        )


def test_archiving_recovers_from_crash_and_moves_only_expired_partitions(
    spark, settings, store
):
    expired_events = [
        make_event(1),
        make_event(1),
        make_event(2, dt="2025-03-02", region=None),
    ]
    retained_events = [
        make_event(3, dt=dt) for dt in ("2025-03-04", "2025-02-30", "20250301", None)
    ]
    store.append(with_null_receipts(make_events_df(*expired_events, *retained_events)))
    files_before = list_data_files(store.root)
    with crash_at(ingest, "_retire_folders"):
        archive_expired(spark, settings, date(2025, 3, 4))
    assert list_data_files(store.root) == files_before
    for _ in range(2):
        archive_expired(spark, settings, date(2025, 3, 4))
        archived_df = event_archive(spark, settings.archive_path).read()
        assert_rows(
            archived_df.drop("message_id", "source_file"),
            make_events_df(*expired_events),
        )
    assert_rows(store.read().drop("message_id"), make_events_df(*retained_events))
    [originals_dir] = Path(settings.archive_path, "_originals").iterdir()
    assert (
        list_data_files(store.root) | list_data_files(str(originals_dir))
        == files_before
    )


def test_external_table_reads_region_from_path_and_discovers_new_partitions(
    spark, settings
):
    line = json.dumps({"road_id": "A1", "region": "IN THE BODY", "firmware": 2})
    write_line(settings.raw_path, "dt=2025-03-03/hour=08/region=harbor", line)
    with external_table_name(spark) as table_name:
        register_table(spark, table_name, settings.raw_path)
        write_line(settings.raw_path, "dt=2025-03-04/hour=09/region=N%2FA", line)
        assert spark.table(table_name).count() == 1
        for _ in range(2):
            register_table(spark, table_name, settings.raw_path)
            result_df = spark.table(table_name).select("road_id", "hour", "region")
            assert_rows(result_df, [("A1", "08", "harbor"), ("A1", "09", "N/A")])
    assert len(list_data_files(settings.raw_path)) == 2


def test_finds_malformed_files(spark, store):
    store.append(with_null_receipts(make_events_df(make_event())))
    write_line(
        store.root,
        "dt=2025-03-04/hour=08/region=harbor",
        '{"ts": null}\n\n{"lane": 1}\n[1]\n{"ts',
    )
    [(file, *error_counts)] = find_malformed_files(spark, store.root).collect()
    assert file.endswith("part-000.json") and error_counts == [2, 1]


def test_compaction_drops_only_exact_duplicates_and_recovers_from_crash(
    spark, settings, store
):
    versions = [
        make_event(1),
        make_event(1, speed_kmh=NAN),
        make_event(1, latitude=-INFINITY, city=""),
        make_event(1, city=None),
    ]
    for _ in range(3):
        store.append(with_null_receipts(make_events_df(*versions)))
    with crash_at(FolderTable, "_write"):
        compact_raw_store(spark, settings)
    assert_rows(store.read().drop("message_id"), make_events_df(*versions))

    compact_raw_store(spark, settings)
    assert_rows(store.read().drop("message_id"), make_events_df(*versions))
    [file] = list_data_files(store.root)
    assert file.endswith(".json.gz")


def test_compaction_fails_on_malformed_line_without_data_loss(spark, settings, store):
    store.append(
        with_null_receipts(
            make_events_df(make_event(1), make_event(1), make_event(2, dt="2025-03-04"))
        )
    )
    write_line(store.root, "dt=2025-03-04/hour=08/region=harbor", '{"event_id": "cut')
    files_before = list_data_files(store.root)
    with pytest.raises(Exception, match="part-000.json"):
        compact_raw_store(spark, settings)
    assert list_data_files(store.root) == files_before

    valid_day_summary = compact_raw_store(
        spark, settings, days=("2025-03-03", "2025-03-03")
    )
    assert_rows(valid_day_summary, [("2025-03-03", "08", "harbor", 2, 1, 1)])


def test_compaction_counts_match_duckdb_on_full_dataset(spark, data_dir):
    expected = query_duckdb(
        """
        SELECT dt, hour, region, sum(copies), count(*), 1
        FROM (SELECT * REPLACE (nullif(dt, '') AS dt, nullif(hour, '') AS hour, nullif(region, '') AS region),
                     count(*) AS copies
              FROM raw_events GROUP BY ALL)
        GROUP BY ALL
        """,
        data_dir,
    )
    assert_rows(raw_store_compaction(spark, data_dir), expected)
