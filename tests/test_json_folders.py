from __future__ import annotations

from pyspark.sql import DataFrameWriter

from gridlake.storage import json_folders
from gridlake.storage.json_folders import append_version, overwrite_folder
from tests.samples import APRIL


def lines_by_folder(folder):
    files = folder.rglob("*.json")
    return sorted(
        (f.parent.name, line) for f in files for line in f.read_bytes().splitlines()
    )


def test_direct_task_writes_match_partitioned_write(
    spark, tmp_path, monkeypatch, at_any_size
):
    df = spark.range(60).selectExpr(
        "format_string('%02d', id % 3) AS round",
        "9007199254740993 + id AS id",
        "get(array(double('NaN'), 1e-7D, 90.5D), int(id % 4)) AS seconds",
        "if(id % 2 = 0, 'Zoë\\n', '') AS name",
        "timestamp_micros(1743946916500001 + id) AS ingested_at",
    )
    overwrite_folder(df, str(tmp_path / "expected"), ["round"], 60)
    monkeypatch.delattr(DataFrameWriter, "json")
    monkeypatch.setattr(json_folders, "RECORDS_PER_FILE", 8)
    append_version(df, str(tmp_path / "landed"), ["round"], 60, APRIL)
    assert lines_by_folder(tmp_path / "landed") == lines_by_folder(
        tmp_path / "expected"
    )
    line_counts = [
        len(file.read_bytes().splitlines()) for file in tmp_path.glob("landed/*/*")
    ]
    assert sorted(line_counts) == [4] * 3 + [8] * 6
