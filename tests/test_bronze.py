from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from gridlake.entities import LAPS
from gridlake.plans import bronze
from gridlake.plans.silver import bronze_to_silver, season_load_rejects
from gridlake.sources.landing import Landing
from gridlake.sources.parquet_bronze import open_parquet_bronze
from gridlake.sources.records import repartition_for_parsing
from gridlake.storage.database import Database
from gridlake.storage.trees import FileTree
from tests.compare import assert_same_rows, values
from tests.samples import (
    APRIL,
    make_lap,
    generate_edge_case_files,
    session,
    write_packed,
    write_tree,
)

LAP_FILE = "laps/year=2025/round=07/20250408T030000.json"


def test_directory_tree_and_packed_table_return_same_rows(
    spark, tmp_path, odd_rows, odd_tables
):
    tree = write_tree(
        tmp_path / "our landing+area", generate_edge_case_files(odd_rows, seed=1)
    )
    bronze.pack_landing(spark, tree, str(tmp_path / "packed"))
    for landing in (tree, str(tmp_path / "packed")):
        assert_same_rows(
            Landing(spark, landing).files(), Landing(spark, odd_tables).files()
        )


def test_reads_only_json_files_for_requested_season(spark, tmp_path):
    excluded_files = {"laps/year=2024/round=07/a.json": "[]", f"{LAP_FILE}.tmp": "[]"}
    landing = Landing(spark, write_tree(tmp_path, {LAP_FILE: "[]", **excluded_files}))
    files_df = landing.json_files(LAPS, 2025)
    assert values(files_df, "path") == [(LAP_FILE,)]
    assert not any(
        "2024" in file.rpartition("/laps/")[2] for file in files_df.inputFiles()
    )


def test_missing_directory_returns_empty_dataframe_with_same_schema(
    spark, tmp_path, odd_tables
):
    empty_df = bronze.bronze_laps_scan(spark, str(tmp_path))
    assert empty_df.isEmpty()
    assert empty_df.dtypes == bronze.bronze_laps_scan(spark, odd_tables).dtypes


def test_invalid_value_is_quarantined_without_dropping_record(spark, tmp_path):
    record = make_lap(
        "1", 44.0, "2.0", "1:31.204", is_pit_out_lap="true", st_speed={"kmh": 300}
    )
    landing = write_tree(tmp_path, {LAP_FILE: [make_lap(1, 44, 1, 90.0), record]})
    laps_df = bronze.bronze_laps_scan(spark, landing).filter("lap_number = 2")
    columns = (
        "round_number",
        "ingested_at",
        "driver_number",
        "lap_duration",
        "is_pit_out_lap",
    )
    assert values(laps_df, *columns) == [(7, APRIL, 44, None, True)]
    database = Database.scratch(spark, "quarantine")
    bronze.bronze_type_failures(spark, landing, database)
    assert values(
        database.table(bronze.TYPE_FAILURES_NAME), "record_index", "field", "raw_value"
    ) == [
        (1, "lap_duration", "1:31.204"),
        (1, "st_speed", '{"kmh":300}'),
    ]


def test_parquet_conversion_is_idempotent_and_preserves_records_and_raw_values(
    spark, tmp_path
):
    files = {
        LAP_FILE: [
            make_lap(1, 44, 1, "22,4"),
            make_lap(1, 44, 2, 90.0),
            make_lap(1, 44, 2, 90.0),
        ],
        "laps/year=2025/20250408T030000.json": [make_lap(1, 44, 3, 91.0)],
        "sessions/year=2025/20250408T030000.json": [session(1, year=2024)],
    }
    landing = write_tree(tmp_path / "landing", files)
    target = tmp_path / "parquet"
    for _ in range(2):
        layout_df = bronze.bronze_parquet_layout(spark, landing, str(target))
    record_counts = dict(values(layout_df, "folder", "records"))
    assert record_counts == {
        "laps/season=2025": 1,
        "laps/season=2025/round=07": 3,
        "sessions/season=2025": 1,
    }
    assert all(any((target / folder).glob("*.parquet")) for folder in record_counts)
    first_lap = (
        open_parquet_bronze(spark, str(target))(LAPS).filter("lap_number = 1").first()
    )
    assert first_lap.lap_duration is None and first_lap.unfit_values == {
        "lap_duration": "22,4"
    }


# Synthetic uploads: paths that Spark treats as hidden, and an interrupted zero-byte upload.
EDGE_CASE_FILES = {
    LAP_FILE: "",
    "laps/year=2025/round=07/_x.json": [make_lap(1, 44, 1, 90.0)],
    "laps/year=2025/round=07/.x.json": [
        make_lap(1, 44, 2, 91.0),
        make_lap(1, 44, 3, -1.0),
    ],
    "laps/year=2025/_old/deeper/x.json": "[]",
    "laps/year=2025/notes.gz": "not packed at all",
}


@pytest.mark.parametrize("write", [write_tree, write_packed])
def test_hidden_and_empty_files_are_included_in_both_landing_formats(
    spark, tmp_path, write
):
    landing = write(tmp_path, EDGE_CASE_FILES)
    assert values(
        bronze.bronze_file_inventory(spark, landing), "path", "status", "records"
    ) == [
        ("laps/year=2025/_old/deeper/x.json", "empty", 0),
        ("laps/year=2025/notes.gz", "ignored", None),
        ("laps/year=2025/round=07/.x.json", "ok", 2),
        (LAP_FILE, "broken", None),
        ("laps/year=2025/round=07/_x.json", "ok", 1),
    ]
    counts_df = bronze_to_silver(spark, landing).filter("entity = 'laps'")
    assert values(counts_df) == [("laps", 4, 1, 3, 1, 0, 2, 181.0)]
    assert values(season_load_rejects(spark, landing)) == [
        ("laps", "laps/year=2025/round=07/.x.json", 1, None, "not_positive"),
        ("laps", LAP_FILE, None, APRIL, "broken_file"),
    ]


def test_landing_ignores_uncommitted_files(spark, tmp_path):
    files = {
        LAP_FILE: "[]",
        "laps/year=2025/_temporary/0/task_1/round=07/x.json": "[{}]",
    }
    assert values(Landing(spark, write_tree(tmp_path, files)).files(), "path") == [
        (LAP_FILE,)
    ]


def test_files_in_one_directory_are_spread_across_partitions(spark, tmp_path):
    files = {f"laps/year=2025/round=07/{i}.json": "[]" for i in range(40)}
    repartitioned_df = repartition_for_parsing(
        Landing(spark, write_packed(tmp_path, files)).files()
    )
    num_partitions = repartitioned_df.select(spark_partition_id()).distinct().count()
    assert num_partitions >= min(4, spark.sparkContext.defaultParallelism)


def test_mirror_matches_source_and_skips_unchanged_files(spark, tmp_path):
    files_df = Landing(
        spark, write_packed(tmp_path / "packed", EDGE_CASE_FILES)
    ).files()
    target = tmp_path / "our copy"
    checksums = dict(
        values(bronze.mirror_landing(files_df, str(target)), "path", "content_sha256")
    )
    assert checksums == {
        path: sha256(text.encode()).hexdigest() for path, text in values(files_df)
    }
    assert all((target / path).read_text() == text for path, text in values(files_df))
    tree = FileTree(spark, str(target))
    assert tree.write(files_df) == 0
    (target / LAP_FILE).write_text("altered")
    assert tree.write(files_df) == 1
    with pytest.raises(PySparkException, match="not a path inside"):
        tree.write(files_df.withColumn("path", lit("../outside")))


def test_numeric_literals_preserve_precision_and_raw_text(spark, tmp_path):
    record = """{"session_key": 9007199254740993.0, "lap_number": 2.50, "lap_duration": 1e999,
        "note": "a \\" 2.50, ", "i1_speed": "0x1p3", "i2_speed": [1.10, "1.10"], "st_speed": 3.00E2,
        "date_start": 1743946916.5}"""
    landing = write_packed(
        tmp_path, {LAP_FILE: f"[{record}]", "laps/b.json": "[{1.50: 2}]"}
    )
    laps_df = bronze.bronze_laps_scan(spark, landing)
    assert values(laps_df, "session_key", "i1_speed", "st_speed") == [
        (2**53 + 1, None, 300.0)
    ]
    assert values(
        bronze.bronze_type_failures(spark, landing), "field", "raw_value"
    ) == [
        ("date_start", "1743946916.5"),
        ("i1_speed", "0x1p3"),
        ("i2_speed", '[1.10,"1.10"]'),
        ("lap_duration", "1e999"),
        ("lap_number", "2.50"),
    ]


def test_duplicate_json_key_counts_once_and_does_not_invalidate_file(spark, tmp_path):
    records = (
        '[{"lap_number": 1, "lap_number": "1", "gps": {"x": 1, "x": 2}}, {"gps": null}]'
    )
    landing = write_packed(
        tmp_path, {LAP_FILE: records, "laps/b.json": '[{"lap_number": 2.0}]'}
    )
    assert values(bronze.bronze_schema_drift(spark, landing)) == [
        ("laps", "gps", "null", 1, 1, APRIL, APRIL, False),
        ("laps", "gps", "object", 1, 1, APRIL, APRIL, False),
        ("laps", "lap_number", "number", 1, 1, None, None, True),
        ("laps", "lap_number", "string", 1, 1, APRIL, APRIL, True),
    ]


def test_parquet_conversion_preserves_directory_structure(spark, tmp_path):
    subfolders = (
        "year=2025/round=07",
        "year=2025/round=07/retry",
        "old/year=2024",
        "_old",
    )
    files = {
        f"laps/{folder}/a.json": [make_lap(1, 44, 1, 90.0)] for folder in subfolders
    }
    landing = write_packed(tmp_path / "landing", files)
    target = tmp_path / "parquet"
    for _ in range(2):
        layout_df = bronze.bronze_parquet_layout(spark, landing, str(target))
    record_counts = values(layout_df, "folder", "records")
    assert record_counts == [
        ("laps/_old", 1),
        ("laps/old/season=2024", 1),
        ("laps/season=2025/round=07", 1),
        ("laps/season=2025/round=07/retry", 1),
    ]
    assert all(any((target / folder).glob("*.parquet")) for folder, _ in record_counts)


def test_parquet_partitions_are_written_without_partition_by(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    laps = [make_lap(1, 44, lap_number, 90.0) for lap_number in range(5)]
    files = {
        f"laps/year=2025/round={n}/20250408T030000.json": laps for n in range(10, 40)
    }
    landing = write_packed(tmp_path / "landing", files)
    target = tmp_path / "parquet"
    for _ in range(2):
        assert values(bronze.bronze_parquet_layout(spark, landing, str(target))) == [
            (f"laps/season=2025/round={n}", "laps", 1, 5, APRIL, APRIL)
            for n in range(10, 40)
        ]
    counts_df = (
        spark.read.parquet(str(target / "laps")).groupBy("round", "ingested_at").count()
    )
    assert values(counts_df) == [(n, APRIL, 5) for n in range(10, 40)]
    assert [entry.name for entry in target.iterdir()] == ["laps"]


def test_parquet_rerun_drops_records_from_deleted_files(spark, tmp_path):
    retained_paths = (
        "laps/year=2025/a.json",
        "laps/year=2025/round=07/a.json",
        "laps/year=2024/a.json",
    )
    target = str(tmp_path / "parquet")
    for run, paths in enumerate(
        [(*retained_paths, "laps/year=2025/gone.json"), retained_paths]
    ):
        landing = write_packed(
            tmp_path / str(run), dict.fromkeys(paths, [make_lap(1, 44, 1, 90.0)])
        )
        bronze.convert_to_parquet(spark, landing, target)
    laps_df = open_parquet_bronze(spark, target)(LAPS)
    assert values(laps_df, "source_path") == [
        (path,) for path in sorted(retained_paths)
    ]
