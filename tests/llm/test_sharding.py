import re
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, lit

from roadflow.llm import queries
from roadflow.llm.sharding import hilbert_index, shard_bounds, with_shards, write_shards
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.building import (
    assert_columns_preserved,
    read_table_rows,
    with_conflicting_columns,
)

POINT = "doc_id long, x long, y string"


def assert_contiguous_slots(sharded_rows):
    shard_sizes = Counter(row.shard for row in sharded_rows)
    expected_slots = [
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    ]
    assert_rows([(row.shard, row.slot) for row in sharded_rows], expected_slots)


@pytest.mark.parametrize(
    ("axes", "bits"), [("a", 4), ("ab", 4), ("abc", 3), ("abcde", 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells_df = make_df(
        ", ".join(f"{axis} int" for axis in axes),
        product(range(1 << bits), repeat=len(axes)),
    )
    ordered_cells = sorted(
        cells_df.select(hilbert_index(list(map(col, axes)), bits), *axes).collect()
    )
    assert [row[0] for row in ordered_cells] == list(range(len(ordered_cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(previous[1:], current[1:])) == 1
        for previous, current in pairwise(ordered_cells)
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = make_df(
        POINT, [(32 * x + y, x**3, f"{y:02}") for x in range(32) for y in range(32)]
    )
    write_shards(with_shards(grid_df, ["x", "y"], 16, lit(1)), str(tmp_path / "shards"))
    bounds = shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    ).collect()
    assert [row.rows for row in bounds] == [64] * 16
    assert sum(row.x.min <= 27 <= row.x.max for row in bounds) == 4
    assert sum(row.y.min <= "20" <= row.y.max for row in bounds) == 4


def test_balances_skewed_and_null_rows_without_python_udfs_or_single_partition(capsys):
    rows = [
        *((doc_id, 1, "hot") for doc_id in range(90)),
        *[(5, None, None)] * 9,
        (None, 2, ""),
        (None, None, "z"),
    ]
    sharded_df = with_shards(
        with_conflicting_columns(make_df(POINT, rows), "shard", "slot"),
        ["x", "y"],
        7,
        lit(None),
    )
    sharded_rows = sharded_df.collect()
    assert (
        sorted(Counter(row.shard for row in sharded_rows).values())
        == [14] * 4 + [15] * 3
    )
    assert_contiguous_slots(sharded_rows)
    assert_columns_preserved(sharded_rows)
    sharded_df.explain()
    assert not re.search("Python|Pandas|Arrow|SinglePartition", capsys.readouterr().out)


def test_empty_input_returns_no_rows_and_empty_dimensions_raise():
    assert with_shards(make_df(POINT, []), ["x"], 4, lit(1)).collect() == []
    with pytest.raises(ValueError, match="dimensions"):
        with_shards(make_df(POINT, []), [], 4, lit(1))


def test_sample_dataset_shards_are_balanced_within_one_document(spark, sample_dir):
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    sharded_rows = queries.shard_assignment(spark, sample_dir).collect()
    assert_rows(
        [row[:3] for row in sharded_rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
    assert_contiguous_slots(sharded_rows)
    shard_bytes = [
        sum(row.size for row in sharded_rows if row.shard == shard)
        for shard in range(16)
    ]
    assert all(
        abs(total - sum(shard_bytes) / 16) <= max(row.size for row in sharded_rows)
        for total in shard_bytes
    )
