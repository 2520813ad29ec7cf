"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from gridlake.analytics import pace, running_order, teams
from gridlake.definitions import get_definition_sql
from gridlake.entities import ENTITIES, LAPS, SESSIONS
from gridlake.operators.joins import KeyFilter
from gridlake.operators.partitioning import GROUP_ROWS_SETTING
from gridlake.plans import marts
from gridlake.plans.silver import publish_silver
from gridlake.sources.feeds import open_feeds, filter_feeds_by_session
from gridlake.sources.silver import Silver
from gridlake.storage.database import Database
from tests.compare import assert_same_rows, counted_tasks, run_sql, values
from tests.samples import (
    make_driver_record,
    race_time_iso,
    make_lap,
    make_position,
    session,
    write_feeds,
)


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_race_results_scan_laps_once_with_column_pruning(spark, small_tables, plan_of):
    plan = plan_of(marts.race_results(Silver.of(spark, small_tables)))
    (scan,) = (line for line in plan.splitlines() if "raw_laps" in line)
    assert "lap_duration" in scan and "sector" not in scan and "date_start" not in scan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_session_filter_is_pushed_down_to_scan(spark, small_tables, plan_of):
    feeds = filter_feeds_by_session(open_feeds(spark, small_tables), 5000)
    assert "EqualTo(session_key,5000)" in plan_of(Silver.of(spark, feeds).table(LAPS))


def test_refresh_scans_only_recomputed_sessions(spark, small_tables, plan_of):
    session_filter = KeyFilter(spark.range(5000, 5003).toDF("session_key"))
    plan = plan_of(
        marts.race_results(Silver.of(spark, small_tables).of_sessions(session_filter))
    )
    for feed in ("raw_laps", "raw_pit_stops", "raw_positions"):
        (scan,) = (line for line in plan.splitlines() if feed in line)
        assert (
            "GreaterThanOrEqual(session_key,5000), LessThanOrEqual(session_key,5002)"
            in scan
        )


def test_laps_are_filtered_to_races_before_shuffle(spark, small_tables, plan_of):
    plan = plan_of(marts.race_results(Silver.of(spark, small_tables)))
    pre_shuffle_plan = plan[: plan.index("raw_laps")].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)


def test_cleaning_and_analysis_share_one_shuffle(spark, small_tables, plan_of):
    assert plan_of(pace.ideal_laps(spark, small_tables)).count("Exchange") == 1


def test_bucketed_silver_is_joined_and_grouped_by_car_without_a_shuffle(
    spark, odd_tables, plan_of
):
    database = Database(spark, "bucketed", buckets=3)
    publish_silver(odd_tables, database)
    reports = {
        "fct_race_results": marts.race_results(Silver.of(spark, database)),
        "ideal_laps": pace.ideal_laps(spark, database),
        "places_gained": running_order.places_gained(spark, database),
    }
    for name, report_df in reports.items():
        assert "hashpartitioning(session_key" not in plan_of(report_df)
        assert_same_rows(report_df, run_sql(get_definition_sql(name), odd_tables))


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_materialized_silver_does_not_rescan_raw_feeds(spark, tables, request, plan_of):
    folder = request.getfixturevalue(tables)
    materialized_silver = Silver.of(spark, folder).cleaned_once()
    for entity in ENTITIES:
        df = materialized_silver.table(entity)
        assert not re.search("raw_|Exchange", plan_of(df))
        assert_same_rows(
            df, run_sql(get_definition_sql(f"silver_{entity.name}"), folder)
        )
    assert_same_rows(
        marts.race_results(materialized_silver),
        run_sql(get_definition_sql("fct_race_results"), folder),
    )


def test_planning_results_does_not_count_published_laps_or_pit_stops(spark, odd_tables):
    database = Database.scratch(spark, "silver")
    publish_silver(odd_tables, database)
    published_silver = Silver.of(spark, database)
    published_silver.record_count(SESSIONS)
    with counted_tasks(spark) as task_counts:
        marts.race_results(published_silver)
    assert task_counts == []


def test_feed_subset_reuses_cached_statistics(spark, odd_tables, at_any_size):
    def read_before_cutoff(entity):
        return open_feeds(spark, odd_tables)(entity).where("ingested_at < '2025-07-01'")

    full_silver = Silver.of(spark, odd_tables)
    full_silver.table(LAPS)
    with counted_tasks(spark) as task_counts:
        laps_df = full_silver.of_part(read_before_cutoff).table(LAPS)
    assert task_counts == []
    assert_same_rows(laps_df, Silver.of(spark, read_before_cutoff).table(LAPS))


def test_large_multi_session_team_is_counted_without_materializing_pairs(
    spark, tmp_path
):
    driver_numbers = range(50_000)
    large_team = [
        make_driver_record(key, number, team_name="TBA")
        for key in (1, 2)
        for number in driver_numbers
    ]
    overlapping_team = [
        make_driver_record(3, number, team_name="Aurum") for number in (-1, 0)
    ]
    networks_df = teams.teammate_networks(
        spark, write_feeds(tmp_path, drivers=large_team + overlapping_team)
    )
    assert values(networks_df.groupBy("network_id", "teammates").count()) == [
        (-1, 1, 1),
        (-1, 49_999, 49_999),
        (-1, 50_000, 1),
    ]


def test_heavily_duplicated_rows_are_partially_deduplicated_before_shuffle(
    spark, tmp_path, configure, plan_of
):
    configure({GROUP_ROWS_SETTING: 100})
    laps_df = Silver.of(
        spark, write_feeds(tmp_path, laps=[make_lap(1, 44, 1, 90.0)] * 500)
    ).table(LAPS)
    assert re.search("Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(laps_df))
    assert laps_df.count() == 1


@pytest.mark.parametrize(
    "report", [running_order.lap_chart, running_order.gap_to_leader]
)
def test_skewed_race_is_distributed_across_partitions(
    spark, tmp_path, configure, report
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    cars = [(key, number) for key in range(30) for number in range(5 if key else 1000)]
    tables = write_feeds(
        tmp_path,
        sessions=[session(key) for key in range(30)],
        laps=[
            make_lap(*car, n, 90.0, date_start=race_time_iso(90 * n))
            for car in cars
            for n in range(40)
        ],
        positions=[make_position(*car, 1) for car in cars],
    )
    partition_ids = (
        report(spark, tables).withColumn("task", spark_partition_id()).toArrow()["task"]
    )
    assert partition_ids.to_pandas().value_counts(normalize=True).max() < 0.3
