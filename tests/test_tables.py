"""Tests for table storage and shared scratch space."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from ebbflow.sources import folders
from ebbflow.sources.tables import KeyedTable, Table, TableNotReady, VersionedTable
from tests.comparing import list_data_files, to_multiset, list_partition_files

SCHEMA = {"part": "int", "key": "string", "version": "int"}


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA, "part")
    table.replace(make_table_df(table, "(1, 'a', 1), (2, 'b', 1), (3, 'c', 1)"))
    return table


def make_table_df(table: Table, values: str):
    return table.spark.sql(f"VALUES {values}").toDF(*table.schema)


def test_table_is_empty_before_first_write(spark, tmp_path):
    df = Table(
        spark, str(tmp_path / "none"), {"day": "date", "name": "string"}, "day"
    ).read()
    assert (df.dtypes, df.count()) == ([("day", "date"), ("name", "string")], 0)


@pytest.mark.parametrize(
    ("parts", "keys"), [([], ""), ([9], ""), ([2], "b"), ([1, 3, 9], "ac")]
)
def test_read_partitions_skips_missing_partitions(table, parts, keys):
    assert sorted(row.key for row in table.read_partitions(parts).collect()) == list(
        keys
    )


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(table, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for partition in (3, 4):
        table.replace(make_table_df(table, f"({partition}, 'z', 1)"))
        assert to_multiset(table.read()) == {(partition, "z", 1): 1}


def assert_replace_fails(table: VersionedTable) -> None:
    failing_version_expr = (
        "if(id < 99, 1, int(raise_error('staged for the test'))) AS version"
    )
    with pytest.raises(SparkRuntimeException, match="staged"):
        table.replace(
            table.spark.range(0, 100, 1, 4).selectExpr(
                "id div 10 AS part", "'new' AS key", failing_version_expr
            )
        )


def test_failed_replace_preserves_rows_and_stale_files_are_cleaned_up(table):
    rows_before = to_multiset(table.read())
    snapshot_df = table.read()
    assert_replace_fails(table)
    assert to_multiset(table.read()) == rows_before

    table.replace(make_table_df(table, "(7, 'z', 1)"))
    assert to_multiset(table.read()) == {(7, "z", 1): 1}
    assert to_multiset(snapshot_df) == rows_before
    assert_replace_fails(table)
    table.replace(make_table_df(table, "(8, 'z', 1)"))
    assert len(list_data_files(table.path)) == 2


def test_read_raises_if_initial_build_is_incomplete(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "part")
    assert_replace_fails(table)
    with pytest.raises(TableNotReady):
        table.read()


def test_keyed_table_writes_only_deltas_until_compaction(spark, tmp_path):
    base_table = Table(spark, str(tmp_path / "main"), SCHEMA, "part")
    keyed_table = KeyedTable(base_table, ["key"], ["version"], deltas=3)
    expected = {}
    batches = [
        (0, "a", 2),
        (1, "b", 1),
        (2, "a", 1),
        (3, "c", 1),
        (3, "c", 1),
        (4, "b", 5),
        (5, "d", 1),
        (6, "a", 3),
    ]
    for batch_id, key, version in batches:
        files_before = list_data_files(str(tmp_path))
        keyed_table.apply(
            make_table_df(base_table, f"({ord(key)}, '{key}', {version})"), batch_id
        )
        expected[key] = max(expected.get(key, 0), version)
        assert to_multiset(keyed_table.read().drop("part")) == dict.fromkeys(
            expected.items(), 1
        )
        assert (files_before < list_data_files(str(tmp_path))) == (batch_id < 3)
    assert len(list_data_files(f"{base_table.path}_deltas")) == 3


def test_replace_partitions_clears_targets_without_rows_and_preserves_other_partitions(
    table,
):
    files_before = list_partition_files(table)
    table.replace_partitions(make_table_df(table, "(2, 'z', 1)"), [2, 3])
    assert to_multiset(table.read()) == {(1, "a", 1): 1, (2, "z", 1): 1}
    assert list_partition_files(table)["1"] == files_before["1"]


def test_upsert_keeps_highest_version_and_is_idempotent(table):
    files_before = list_partition_files(table)
    for _ in range(2):
        table.upsert(
            make_table_df(table, "(1, 'a', 0), (2, 'b', 2), (2, 'b', 2), (4, 'd', 1)"),
            ["key"],
            ["version"],
        )
        assert to_multiset(table.read()) == {
            (1, "a", 1): 1,
            (2, "b", 2): 1,
            (3, "c", 1): 1,
            (4, "d", 1): 1,
        }
    assert list_partition_files(table)["3"] == files_before["3"]
    assert list(Path(table.path).glob("_staged*")) == []


def test_upsert_recovers_partition_lost_during_interrupted_swap(table, monkeypatch):
    def fail_between_delete_and_rename(*_):
        shutil.rmtree(f"{table.folder}/part=1")
        raise OSError("staged for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="staged"):
        patch.setattr(Table, "replace_partitions", fail_between_delete_and_rename)
        table.upsert(make_table_df(table, "(1, 'n', 1)"), ["key"], ["version"])

    with pytest.raises(TableNotReady, match="interrupted"):
        table.read()
    for upsert_values in ("(1, 'n', 2)", "(2, 'b', 2)"):
        table.upsert(make_table_df(table, upsert_values), ["key"], ["version"])
        assert to_multiset(table.read_partitions([1])) == {
            (1, "a", 1): 1,
            (1, "n", 2): 1,
        }


def test_scratch_space_deletes_only_its_own_directory(spark):
    retained_df = folders.ScratchSpace(spark).keep(spark.range(3))
    with folders.ScratchSpace(spark) as scratch:
        (scratch_file,) = scratch.keep(spark.range(0, 3, 1, 1)).inputFiles()
        assert folders.exists(spark, scratch_file)
    assert not folders.exists(spark, scratch_file)
    assert retained_df.count() == 3


def test_temp_path_on_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert Path(folders.new_temp_path(session, "work")).parent == Path("hdfs:///shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_temp_path(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "work"
        )
