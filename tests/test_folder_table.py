from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from roadflow.schemas import HOURLY, HOURLY_KEY
from roadflow.sources import files
from roadflow.sources.folder_table import FolderTable, by_day, by_hour
from tests.building import at, list_data_files, make_hourly_df
from tests.comparing import assert_rows
from tests.failing import MESSAGE, crash_at

MONDAY_ROW, TUESDAY_ROW, WEDNESDAY_ROW = (
    ("A1", at(24 * day), 30.0) for day in range(3)
)
UNDATED_ROW = ("A1", None, 30.0)
STORED_ROWS = [MONDAY_ROW, TUESDAY_ROW, WEDNESDAY_ROW, UNDATED_ROW]
NEW_ROW = ("B2", at(5), 60.0)


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = FolderTable(
        spark, str(tmp_path / "table"), HOURLY, by_day("hour_ts")
    )
    assert partitioned_table.is_blank() and partitioned_table.read().isEmpty()
    partitioned_table.append(make_hourly_df(*STORED_ROWS))
    return partitioned_table


def test_replace_rewrites_only_affected_partitions_and_cleans_up_staging(table):
    wednesday_files = list_data_files(f"{table.root}/day=2025-03-05")
    table.replace(
        make_hourly_df(NEW_ROW),
        clear=make_hourly_df(TUESDAY_ROW, UNDATED_ROW, ("A1", at(9000), 30.0)),
    )
    assert_rows(table.read(), make_hourly_df(NEW_ROW, WEDNESDAY_ROW))
    assert list_data_files(f"{table.root}/day=2025-03-05") == wednesday_files
    assert not list(Path(table.root).glob("_staged*"))


def test_replace_accepts_input_derived_from_target_table(table):
    table.replace(table.read().withColumn("avg_speed", col("avg_speed") + 1))
    assert_rows(
        table.read(), make_hourly_df(*((*row[:2], 31.0) for row in STORED_ROWS))
    )


def test_input_evaluation_failure_preserves_existing_rows(table):
    with pytest.raises(Exception, match=MESSAGE):
        table.replace(
            table.read().withColumn("road_id", raise_error(MESSAGE)),
            progress={"batch": 1},
        )
    assert_rows(table.read(), make_hourly_df(*STORED_ROWS))
    assert table.progress() == {}


def test_failure_before_commit_preserves_existing_rows(table):
    with crash_at(FolderTable, "_save_state"):
        table.replace(
            make_hourly_df(NEW_ROW),
            clear=make_hourly_df(TUESDAY_ROW),
            progress={"batch": 1},
        )
    assert_rows(table.read(), make_hourly_df(*STORED_ROWS))
    assert table.progress() == {}


@pytest.mark.parametrize(
    ("step", "call"), [("_write", 1), ("_write_empty", 1), ("_save_state", 2)]
)
def test_replace_interrupted_after_commit_is_visible_and_completed_by_next_write(
    spark, table, step, call
):
    with crash_at(FolderTable, step, call):
        table.replace(
            make_hourly_df(NEW_ROW),
            clear=make_hourly_df(TUESDAY_ROW),
            progress={"batch": 1},
        )
    committed_rows = [NEW_ROW, WEDNESDAY_ROW, UNDATED_ROW]
    assert_rows(table.read(), make_hourly_df(*committed_rows))
    assert_rows(
        table.read_range("2025-03-04", "2025-03-05"), make_hourly_df(WEDNESDAY_ROW)
    )
    assert table.progress() == {"batch": 1}

    table.append(make_hourly_df(MONDAY_ROW))
    assert_rows(
        spark.read.parquet(table.root).drop("day"),
        make_hourly_df(*committed_rows, MONDAY_ROW),
    )


def test_append_does_not_commit_orphaned_task_output(table):
    make_hourly_df(NEW_ROW).write.parquet(
        f"{table.root}/_temporary/0/task_1_0001_m_000000/day=2025-03-03"
    )
    table.append(make_hourly_df(NEW_ROW))
    assert_rows(table.read(), make_hourly_df(*STORED_ROWS, NEW_ROW))


def test_read_range_prunes_other_partitions(table):
    tuesday_df = table.read_range("2025-03-04", "2025-03-04")
    assert [Path(path).parent.name for path in tuesday_df.inputFiles()] == [
        "day=2025-03-04"
    ]
    assert_rows(tuesday_df, make_hourly_df(TUESDAY_ROW))


def test_append_new_is_idempotent(table):
    for _ in range(2):
        table.append_new(make_hourly_df(NEW_ROW, MONDAY_ROW, UNDATED_ROW), HOURLY_KEY)
    assert_rows(table.read(), make_hourly_df(*STORED_ROWS, NEW_ROW))


def test_upsert_updates_existing_keys_and_inserts_new_keys(table):
    updated_row = ("A1", at(24), 1.0)
    table.upsert(make_hourly_df(NEW_ROW, updated_row), HOURLY_KEY)
    assert_rows(
        table.read(),
        make_hourly_df(MONDAY_ROW, NEW_ROW, updated_row, WEDNESDAY_ROW, UNDATED_ROW),
    )


def test_overwrite_replaces_all_partitions(table):
    table.overwrite(make_hourly_df(NEW_ROW))
    assert_rows(table.read(), make_hourly_df(NEW_ROW))


def test_interrupted_add_is_atomic_for_readers_and_recoverable(spark, table):
    new_rows = [NEW_ROW, ("B2", at(30), 60.0), ("B2", at(300), 60.0)]
    with crash_at(files, "move", call=2):
        table.add(make_hourly_df(*new_rows))
    assert_rows(table.read(), make_hourly_df(*STORED_ROWS, *new_rows))
    table.complete_change()
    assert_rows(
        spark.read.parquet(table.root).drop("day"),
        make_hourly_df(*STORED_ROWS, *new_rows),
    )


def test_read_beside_prunes_other_partitions_of_same_day(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), HOURLY, by_hour("hour_ts"))
    table.append(make_hourly_df(MONDAY_ROW, NEW_ROW))
    [other_partition_file] = tmp_path.glob("*/hour_of_day=5/part-*")
    # Deliberately corrupt the file so that any attempt to read it fails.
    other_partition_file.write_text("not Parquet")
    assert_rows(
        table.read_beside(make_hourly_df(("Z9", at(0), 1.0))),
        make_hourly_df(MONDAY_ROW),
    )
