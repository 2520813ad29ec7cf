"""Reports on championship standings and each driver's season progression.

There is no points system: standings are ordered by most wins, then lowest average finish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    first,
    last,
    lead,
    least,
    lit,
    sequence,
    try_subtract,
)

from gridlake.entities import CAR_KEY, DRIVERS, POSITIONS, SESSIONS
from gridlake.functions.numbers import zero_if_null, stable_round
from gridlake.functions.times import to_utc_date
from gridlake.operators.ordered import (
    running_exclusive,
    row_number,
    with_running_aggregates,
    running_inclusive,
)
from gridlake.plans.marts import (
    average_finish_agg,
    classification,
    get_final_positions,
    finish_count_aggs,
)
from gridlake.sources.silver import Silver, Source
from gridlake.storage.scratch import staged

_DRIVER_YEAR_KEY = ("year", "driver_number")
_COUNT_COLUMNS = ("races", "wins", "podiums", "points_finishes")


def _with_standing(
    totals: DataFrame,
    partition_keys: Sequence[str],
    tiebreaker_column: str,
    max_group_size: int,
) -> DataFrame:
    """Add a 1-based `standing` within each partition, and the leader's win count as `most_wins`."""
    order_by = [desc("wins"), "avg_final_position", tiebreaker_column]
    standing_aggs = {
        "standing": row_number(),
        "most_wins": running_inclusive(first, "wins"),
    }
    return with_running_aggregates(
        totals, partition_keys, order_by, standing_aggs, bound=max_group_size
    )


def compute_driver_standings(results: DataFrame, max_rows: int) -> DataFrame:
    """Compute yearly standings from at most `max_rows` results with `year` and `final_position`."""
    totals = (
        results.filter("year IS NOT NULL")
        .groupBy(*_DRIVER_YEAR_KEY)
        .agg(count("*").alias("races"), *finish_count_aggs(), average_finish_agg())
    )
    standings = _with_standing(totals, ["year"], "driver_number", max_rows)
    return standings.withColumn("wins_behind", col("most_wins") - col("wins")).drop(
        "most_wins"
    )


def driver_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the driver standings for each year, with each driver's win deficit to the leader."""
    silver = Silver.of(spark, source)
    return compute_driver_standings(
        classification(silver, "year"), silver.driver_bound(POSITIONS)
    )


def get_team_results(silver: Silver, *race_columns: str) -> DataFrame:
    """Join race results to each driver's team in that session, dropping results with no team."""
    teams = silver.table(DRIVERS, "team_name").filter("team_name IS NOT NULL")
    return silver.in_races(
        get_final_positions(silver).join(teams, list(CAR_KEY)), *race_columns
    )


def team_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly team standings, attributing each result to the driver's team in that race."""
    silver = Silver.of(spark, source)
    totals = (
        get_team_results(silver, "year")
        .filter("year IS NOT NULL")
        .groupBy("year", "team_name")
        .agg(
            count_distinct("driver_number").alias("drivers"),
            count_distinct("session_key").alias("races"),
            count("*").alias("entries"),
            *finish_count_aggs(),
            average_finish_agg(),
        )
    )
    standings = _with_standing(
        totals, ["year"], "team_name", silver.record_count(DRIVERS)
    )
    return standings.drop("most_wins")


def _get_dated_results(silver: Silver) -> DataFrame:
    results = classification(silver, "year", "date_start")
    return results.filter("year IS NOT NULL AND date_start IS NOT NULL")


def standings_by_race_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return a snapshot of the year's full driver standings after each race day (UTC).

    A driver's running totals are computed for the days they raced, then forward-filled until their
    next race. Plain windows are safe here: each partition has at most one row per calendar day.
    """
    position_sum = F.sum("final_position").alias("places")
    daily_totals = staged(
        _get_dated_results(Silver.of(spark, source))
        .groupBy(*_DRIVER_YEAR_KEY, to_utc_date("date_start").alias("race_day"))
        .agg(count("*").alias("races"), *finish_count_aggs(), position_sum)
    )
    year_window = Window.partitionBy("year")
    race_days = staged(
        daily_totals.select("year", "race_day")
        .distinct()
        .withColumn("day", F.row_number().over(year_window.orderBy("race_day")))
        .withColumn("last_day", F.max("day").over(year_window))
    )
    driver_window = Window.partitionBy(*_DRIVER_YEAR_KEY).orderBy("day")
    last_valid_day = coalesce(lead("day").over(driver_window) - 1, "last_day")
    running_totals = daily_totals.join(race_days, ["year", "race_day"]).select(
        *_DRIVER_YEAR_KEY,
        *(
            F.sum(name).over(driver_window).alias(name)
            for name in (*_COUNT_COLUMNS, "places")
        ),
        sequence("day", last_valid_day).alias("valid_on"),
    )
    snapshots = (
        running_totals.withColumn(
            "avg_final_position", stable_round(col("places") / col("races"), 2)
        )
        .withColumn("day", explode("valid_on"))
        .join(race_days, ["year", "day"])
        .select(
            "year", "race_day", "driver_number", *_COUNT_COLUMNS, "avg_final_position"
        )
    )
    standings = _with_standing(
        snapshots, ["year", "race_day"], "driver_number", daily_totals.count()
    )
    return standings.drop("most_wins")


def driver_season_evolution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each result with the driver's previous result and cumulative and rolling averages.

    `recent_avg_position` covers the current result and up to two before it. All metrics reset
    each year.
    """
    silver = Silver.of(spark, source)
    position = col("final_position")
    race_count = col("races")
    running_stats = with_running_aggregates(
        _get_dated_results(silver),
        _DRIVER_YEAR_KEY,
        ["date_start", "session_key"],
        {
            "races": row_number(),
            "places": running_inclusive(F.sum, position),
            "wins_so_far": running_inclusive(F.sum, (position == 1).cast("int")),
            "previous_position": running_exclusive(last, position),
        },
        {"the_one_before": running_exclusive(last, "previous_position")},
        bound=silver.record_count(SESSIONS),
    )
    rolling_sum = (
        position.cast("bigint")
        + zero_if_null("previous_position")
        + zero_if_null("the_one_before")
    )
    return running_stats.select(
        *CAR_KEY,
        "year",
        "date_start",
        race_count.cast("int").alias("race_number"),
        position,
        "previous_position",
        try_subtract("previous_position", position).alias("places_improved"),
        (col("places") / race_count).alias("running_avg_position"),
        (rolling_sum / least(race_count, lit(3))).alias("recent_avg_position"),
        "wins_so_far",
    )
