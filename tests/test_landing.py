from __future__ import annotations

from gridlake.entities import LAPS
from gridlake.plans.bronze import bronze_parquet_layout, mirror_landing
from gridlake.sources.landing import Landing
from gridlake.storage.json_folders import append_version
from gridlake.storage.trees import FileTree, UnsupportedFileSystemError
from tests.compare import counted_tasks, values
from tests.samples import APRIL, write_packed, write_tree


def test_mirrored_tree_is_read_without_one_task_per_folder(spark, tmp_path):
    files = {f"laps/year=2025/round={number}/a.json": "[{}]" for number in range(2000)}
    packed_df = Landing(spark, write_packed(tmp_path / "packed", files)).files()
    with counted_tasks(spark) as task_counts:
        actual = values(
            mirror_landing(packed_df, str(tmp_path / "copy")), "path", "records"
        )
    assert actual == sorted((path, 1) for path in files)
    assert max(task_counts) < len(files) / 4


def test_file_listing_snapshot_excludes_files_added_later(spark, tmp_path):
    files_df = Landing(spark, write_tree(tmp_path, {"laps/a.json": "[]"})).files()
    write_tree(tmp_path, {"laps/b.json": "[]", "laps/_c.json": "[]"})
    assert values(files_df) == [("laps/a.json", "[]")]


def test_lists_only_requested_season_partition(spark, tmp_path):
    files = {f"laps/year={year}/round=07/a.json": "[]" for year in (2024, 2025)}
    files_df = Landing(spark, write_tree(tmp_path, files)).json_files(LAPS, 2025)
    listing_df = spark.read.parquet(*files_df.inputFiles())
    assert values(listing_df, "path") == [("laps/year=2025/round=07/a.json",)]


def test_write_read_and_convert_fall_back_to_spark_on_unsupported_filesystem(
    spark, tmp_path, monkeypatch
):
    def raise_unsupported_filesystem(tree, spark, folder):
        raise UnsupportedFileSystemError(folder)

    monkeypatch.setattr(FileTree, "__init__", raise_unsupported_filesystem)
    df = spark.range(3).selectExpr("id AS session_key", "'07' AS round")
    append_version(df, str(tmp_path / "landing/laps/year=2025"), ["round"], 3, APRIL)
    report_df = bronze_parquet_layout(
        spark, str(tmp_path / "landing"), str(tmp_path / "parquet")
    )
    assert values(report_df) == [
        ("laps/season=2025/round=07", "laps", 1, 3, APRIL, APRIL)
    ]
