"""Task retries after a partial failure must not drop, duplicate or miscount rows."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from gridlake.operators.ordered import row_number, with_running_aggregates
from gridlake.storage import json_folders
from gridlake.storage.database import Database, PublishResult
from gridlake.storage.json_folders import append_version
from gridlake.storage.layered import LayeredTable
from tests.compare import values
from tests.samples import APRIL

IDS = [(number,) for number in range(100)]


@pytest.fixture
def unreliable(spark):
    """Return a DataFrame of IDs whose tasks fail on the first attempt after emitting all rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return spark.range(0, len(IDS), numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_publish_counts_rows_once_on_retry(spark, unreliable):
    database = Database.scratch(spark, "retried")
    assert database.publish("ids", unreliable, col("id")) == PublishResult(
        "ids", 100, 4950
    )
    assert values(database.table("ids")) == IDS


def test_append_version_writes_records_once_on_retry(spark, unreliable, tmp_path):
    append_version(unreliable, str(tmp_path), [], len(IDS), APRIL)
    assert values(spark.read.json(str(tmp_path))) == IDS


def test_staged_files_from_failed_attempt_are_not_committed(
    spark, tmp_path, monkeypatch
):
    original_drafted = json_folders._drafted

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    def stage_with_failure(*args):
        files_df = original_drafted(*args)
        return files_df.mapInArrow(fail_first_attempt, files_df.schema)

    monkeypatch.setattr(json_folders, "_drafted", stage_with_failure)
    df = spark.range(len(IDS)).withColumn("round", col("id") % 3)
    append_version(df, str(tmp_path), ["round"], len(IDS), APRIL)
    assert values(spark.read.json(str(tmp_path)), "id") == IDS
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "round=0",
        "round=1",
        "round=2",
    ]


def test_layered_table_writes_rows_once_on_retry(spark, unreliable, tmp_path):
    table = LayeredTable(spark, str(tmp_path), "id bigint", ["id"])
    table.overwrite(unreliable)
    assert values(table.read()) == IDS


def test_skewed_group_row_numbers_have_no_gaps_on_retry(unreliable, as_if_huge):
    numbered_df = with_running_aggregates(
        unreliable, [], ["id"], {"place": row_number()}
    )
    assert values(numbered_df) == [(row_id, row_id + 1) for (row_id,) in IDS]
