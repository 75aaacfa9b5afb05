"""Test versioned tables and the shared checkpoint directory."""

import os
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col

from chartlake.operators import selection
from chartlake.session import session_settings
from chartlake.sources import tables
from chartlake.sources.tables import KeyedTable, Table
from chartlake.workspace import (
    expiring_steps,
    materialize,
    materialize_to_path,
    shared_folder,
)
from tests.compare import assert_same_rows


def test_replace_and_append_preserve_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(spark.range(1))
    table.append(spark.range(5, 6))
    assert_same_rows(table.read(), [(0,), (5,)])
    table.replace(spark.range(7, 8))
    assert_same_rows(Table(spark, str(tmp_path)).read(), [(7,)])
    assert_same_rows(snapshot_df, [(0,)])


def test_labelled_write_is_idempotent(spark, tmp_path):
    for _ in range(2):
        Table(spark, str(tmp_path)).append(spark.range(1), label="load-1")
    assert Table(spark, str(tmp_path)).read().count() == 1


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    failing_df = spark.range(9).where(
        assert_true(col("id") < 8, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df)
    writer = spark.range(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{tmp_path}/table_version=2/table_write=append--stopped")

    table.append(spark.range(5, 6))
    assert_same_rows(table.read(), [(0,), (5,)])


def test_raises_on_missing_table_invalid_label_or_glob_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path)).append(spark.range(1), label="../up")
    with pytest.raises(ValueError, match="pattern"):
        Table(spark, f"{tmp_path}/*")


def test_upsert_keeps_latest_record_regardless_of_arrival_order(spark, tmp_path):
    def upsert(*rows):
        table.merge_newest(
            spark.createDataFrame(rows, "key int, age int, value string"), "age"
        )

    table = KeyedTable(spark, str(tmp_path), ["key"])
    upsert((1, 5, "a"), (1, 4, "old"), (2, 5, "b"), (3, 5, "c"))
    upsert((1, 6, None), (2, 4, "late"), (3, 5, "tie"), (4, 1, "d"))
    expected = [(1, 6, None), (2, 5, "b"), (3, 5, "c"), (4, 1, "d")]
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        table.compared_with(1).select("key", "before.value"),
        [(1, "a"), (2, "b"), (3, "c"), (4, None)],
    )

    table.compact()
    assert_same_rows(table.read(), expected)
    with pytest.raises(ValueError, match="compacted"):
        table.compared_with(1)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_session_settings_are_restored(spark):
    original_conf = spark.conf.getAll
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}):
        assert spark.conf.get("made.up") == "1"
    assert spark.conf.getAll == original_conf


def test_small_writes_are_compacted_without_relisting_old_commits(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    for _ in range(4):
        table.append(spark.range(1))
    listing_spy = Mock(wraps=tables.matching_paths)
    monkeypatch.setattr(tables, "matching_paths", listing_spy)
    monkeypatch.setattr(tables, "WRITES_PER_COMPACTION", 4)
    table.compact_if_fragmented()
    assert [commit.version for commit in table.superseded()] == [1, 2, 3, 4]
    assert not any(
        "table_version=*" in call.args[1] for call in listing_spy.call_args_list
    )


def test_expiring_steps_deletes_only_results_created_in_its_scope(spark):
    outer_path = materialize_to_path(spark.range(1))
    with expiring_steps(spark):
        assert os.path.exists(inner_path := materialize_to_path(spark.range(1)))
    assert os.path.exists(outer_path) and not os.path.exists(inner_path)


@pytest.mark.parametrize("condition", ["id % 4 = 0", "id % 4 > 0", "id < 0"])
def test_multiple_chunks_are_written_in_one_commit(
    spark, tmp_path, monkeypatch, condition
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 4)
    selected_ids_df = spark.range(40).where(condition)
    table = Table(spark, str(tmp_path))
    chunks = selection.filter_by_id_chunks(spark.range(40), selected_ids_df)
    assert_same_rows(table.replace(chunks), selected_ids_df)
    assert len(chunks) <= 3 and table.version() == 1
