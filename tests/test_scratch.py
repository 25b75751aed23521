from pathlib import Path
from types import SimpleNamespace

import pytest

from roadflow.scratch import CHECKPOINT_DIR_KEY, ScratchDir, get_shared_root
from roadflow.session import session_option


def make_fake_session(master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    with ScratchDir(spark) as outer:
        checkpointed_df = outer.keep(spark.range(3))
        with ScratchDir(spark) as inner:
            inner.keep(checkpointed_df)
        assert Path(inner.root).parent == Path(spark.conf.get(CHECKPOINT_DIR_KEY))
        assert not Path(inner.root).exists()
        assert checkpointed_df.count() == 3


def test_iterative_checkpointing_retains_only_latest_table(spark):
    with ScratchDir(spark) as scratch:
        df = scratch.keep(spark.range(1))
        for _ in range(3):
            df = scratch.keep(df.union(df), replacing=df)
        assert df.count() == 8
        assert len(list(Path(scratch.root).iterdir())) == 1


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert get_shared_root(make_fake_session("local[4]")).startswith("file:")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(make_fake_session("yarn"))


def test_bucketed_tables_join_without_shuffle_and_leave_no_catalog_entries(
    spark, capsys
):
    tables_before = spark.catalog.listTables()
    with ScratchDir(spark) as scratch, session_option(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        edges_df = scratch.keep_bucketed(
            spark.range(100).selectExpr("id % 10 AS site", "id AS neighbor"), ["site"]
        )
        joined_df = edges_df.join(
            scratch.keep_bucketed(spark.range(3).toDF("site"), ["site"]), "site"
        )
        joined_df.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert joined_df.count() == 30
        assert scratch.keep_bucketed(edges_df.limit(0), ["site"]).isEmpty()
        assert spark.catalog.listTables() == tables_before
