from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from gridlake.operators.pruning import build_pruning_predicate
from gridlake.settings import MissingSettingError
from gridlake.storage.database import Database, PublishResult
from gridlake.storage.files import StoragePath
from gridlake.storage.layered import LayeredTable
from gridlake.storage.scratch import (
    SHARED_FOLDER_SETTING,
    passing_stages,
    get_shared_folder,
    staged,
)
from tests.compare import values


def test_publish_replaces_rows_and_schema(spark):
    database = Database(spark, "managed_by_the_catalog")
    assert database.publish("numbers", spark.range(4), col("id")) == PublishResult(
        "numbers", 4, 6
    )
    replaced_df = database.publish_and_read(
        "numbers", spark.range(1).selectExpr("'one' AS word")
    )
    assert replaced_df.columns == ["word"] and values(replaced_df) == [("one",)]


def test_warehouse_tables_can_be_reregistered_after_catalog_drop(spark, tmp_path):
    database = Database(spark, "kept_in_a_folder", str(tmp_path / "our warehouse"))
    database.publish("numbers", spark.range(3))
    spark.sql(f"DROP VIEW {database.name}.numbers")
    spark.sql(f"DROP TABLE {database.name}.numbers__0")
    database.register_tables()
    assert spark.sql(f"SELECT * FROM {database.name}.numbers").count() == 3
    assert (tmp_path / "our warehouse/kept_in_a_folder.db/numbers").is_dir()


@pytest.mark.parametrize("has_warehouse", [False, True])
def test_partial_write_failure_preserves_existing_table(spark, tmp_path, has_warehouse):
    database = Database(
        spark, f"failing_{has_warehouse}", str(tmp_path) if has_warehouse else None
    )
    failing_df = spark.range(0, 99, 1, 3).selectExpr(
        "if(id < 98, 'lost', raise_error('full')) AS word"
    )
    for row_count in (3, 4):
        database.publish("numbers", spark.range(row_count))
        with pytest.raises(PySparkException, match="full"):
            database.publish("numbers", failing_df)
        assert values(spark.table(f"{database.name}.numbers")) == [
            (n,) for n in range(row_count)
        ]


def test_reader_keeps_snapshot_when_table_is_replaced(spark):
    database = Database.scratch(spark, "shared")
    snapshot_df = database.publish_and_read("numbers", spark.range(2))
    database.publish("numbers", snapshot_df.selectExpr("id + 10 AS larger"))
    assert values(snapshot_df) == [(0,), (1,)] and values(
        database.table("numbers")
    ) == [(10,), (11,)]


def test_reading_unpublished_table_raises_without_creating_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="unused.laps has not been published"):
        Database(spark, "unused", str(tmp_path)).table("laps")
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("name", ["", "two words", "a;b"])
def test_invalid_database_names_are_rejected(spark, name):
    with pytest.raises(ValueError):
        Database(spark, name)


def test_staged_data_is_written_to_shared_folder(spark):
    files = staged(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_temporary_staged_data_is_deleted_unless_retained(spark):
    with passing_stages(spark) as retain:
        temporary_df = staged(spark.range(3))
        retained_df = retain(temporary_df)
    assert not any(
        StoragePath(spark, file).exists() for file in temporary_df.inputFiles()
    )
    assert retained_df.count() == 3


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSettingError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def table(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), "id bigint, note string", ["id"])
    table.overwrite(make_notes_df(spark, 40, "old"))
    return table


def make_notes_df(spark, row_count, note):
    return spark.range(row_count).withColumn("note", lit(note))


def test_replace_does_not_rewrite_unchanged_rows(spark, table):
    files_before = set(table.read().inputFiles())
    table.replace(spark.range(1), make_notes_df(spark, 1, "new"))
    assert values(table.read()) == [(0, "new"), *((key, "old") for key in range(1, 40))]
    assert (
        files_before < set(table.read().inputFiles()) and table.layers()[-1].rows == 2
    )


def test_nearly_all_rows_can_be_deleted(spark, table):
    table.replace(spark.range(39), make_notes_df(spark, 0, "none"))
    assert values(table.read()) == [(39, "old")]


def test_interrupted_overwrite_leaves_table_unchanged(spark, table, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "add_file", fail)
        table.overwrite(make_notes_df(spark, 50, "lost"))
    assert set(values(table.read(), "note")) == {("old",)}
    table.replace(spark.range(2), make_notes_df(spark, 2, "new"))
    assert values(table.read().groupBy("note").count()) == [("new", 2), ("old", 38)]


def test_compaction_bounds_layer_and_folder_counts(spark, table, tmp_path):
    expected = dict.fromkeys(range(40), "old")
    for i in range(14):
        delete_start, upsert_start = 3 * i % 11, 5 * i % 13
        upserts_df = spark.range(upsert_start, upsert_start + 2).withColumn(
            "note", lit(str(i))
        )
        table.replace(spark.range(delete_start, delete_start + 2), upserts_df)
        expected = {
            key: note
            for key, note in expected.items()
            if key - delete_start not in (0, 1)
        }
        expected.update({upsert_start: str(i), upsert_start + 1: str(i)})
        assert len(table.layers()) <= 4
    assert values(table.read()) == sorted(expected.items())
    assert values(table.lookup(spark.range(9))) == sorted(
        x for x in expected.items() if x[0] < 9
    )
    assert len(list((tmp_path / "rows").iterdir())) <= 6


def test_pruning_predicate_retains_all_requested_keys(spark):
    df = spark.range(0, 60_000).union(spark.range(1).select(lit(None)))
    for key_filter, max_rows in (
        ("id IN (3, 50000)", 2),
        ("id % 999 = 0", 40_000),
        ("id > 40000", 20_000),
    ):
        keys_df = df.filter(f"{key_filter} OR id IS NULL")
        pruned_df = df.filter(build_pruning_predicate(keys_df, "id"))
        assert (
            keys_df.subtract(pruned_df).isEmpty() and pruned_df.count() <= max_rows + 1
        )
