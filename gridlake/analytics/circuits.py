"""Race lap times by circuit. The data is skewed, so each circuit's laps are split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    last,
    lit,
    percentile_approx,
    xxhash64,
)

from gridlake.entities import CAR_KEY, LAP_KEY, LAPS, SESSIONS
from gridlake.functions.numbers import stable_round
from gridlake.operators.hot_groups import get_max_group_size
from gridlake.operators.latest import top_per_group
from gridlake.operators.ordered import (
    running_exclusive,
    with_rank,
    with_running_aggregates,
    running_inclusive,
)
from gridlake.sources.silver import Silver, Source
from gridlake.storage.scratch import staged

_PERCENTILE_COLUMNS = {
    "p05_seconds": 0.05,
    "p50_seconds": 0.5,
    "p95_seconds": 0.95,
    "p99_seconds": 0.99,
}

# Accuracy for percentile_approx: the maximum relative rank error is 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def _with_circuit_key(silver: Silver, laps: DataFrame) -> DataFrame:
    return silver.in_races(laps, "circuit_key").filter("circuit_key IS NOT NULL")


def circuit_lap_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min, mean and max race lap time per circuit name, ranked by descending mean."""
    silver = Silver.of(spark, source)
    session_stats = (
        silver.table(LAPS, "lap_duration")
        .groupBy("session_key")
        .agg(
            count("*").alias("lap_count"),
            F.min("lap_duration").alias("fastest"),
            F.sum("lap_duration").alias("total"),
            F.max("lap_duration").alias("slowest"),
        )
    )
    circuit_stats = (
        session_stats.join(silver.races("circuit_short_name"), "session_key")
        .groupBy("circuit_short_name")
        .agg(
            count("*").alias("races"),
            F.sum("lap_count").alias("laps"),
            F.min("fastest").alias("fastest_lap_seconds"),
            (F.sum("total") / F.sum("lap_count")).alias("avg_lap_seconds"),
            F.max("slowest").alias("slowest_lap_seconds"),
        )
        .withColumn("mean", stable_round("avg_lap_seconds", 6))
    )
    max_group_size = silver.record_count(SESSIONS)
    return with_rank(
        circuit_stats,
        [],
        "mean",
        "slowness_rank",
        descending=True,
        bound=max_group_size,
    ).drop("mean")


def approx_lap_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate race lap time percentiles per circuit and year, with relative rank error <= 0.001."""
    silver = Silver.of(spark, source)
    percentiles = percentile_approx(
        "lap_duration", list(_PERCENTILE_COLUMNS.values()), _PERCENTILE_ACCURACY
    )
    return (
        silver.in_races(silver.table(LAPS, "lap_duration"), "circuit_key", "year")
        .groupBy("circuit_key", "year")
        .agg(
            count("*").alias("laps"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILE_COLUMNS)
            ),
        )
    )


def lap_preview_sample(
    spark: SparkSession, source: Source, laps_per_circuit: int = 200, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample of race laps per circuit, with the circuit's total lap count.

    Selects the laps with the lowest seeded hash of their key, so the sample does not depend on
    row order, duplicates or partitioning.
    """
    silver = Silver.of(spark, source)
    laps = staged(_with_circuit_key(silver, silver.table(LAPS, "lap_duration")))
    hashed_laps = laps.withColumn("ticket", xxhash64(lit(seed), *LAP_KEY))
    sampled_laps = top_per_group(
        hashed_laps, ["circuit_key"], ["ticket", *LAP_KEY], laps_per_circuit, "place"
    )
    lap_counts = laps.groupBy("circuit_key").agg(count("*").alias("population"))
    return sampled_laps.join(lap_counts, "circuit_key").select(
        *LAP_KEY, "circuit_key", "lap_duration", "population"
    )


def circuit_record_progression(spark: SparkSession, source: Source) -> DataFrame:
    """Return each race lap that set a circuit record, with when the record was set and broken.

    A circuit record must also be the car's personal best so far. Filtering on that first removes
    most laps before the per-circuit sort.
    """
    silver = Silver.of(spark, source)
    order_by = ["date_start", "lap_duration", *LAP_KEY]
    previous_best_agg = {"to_beat": running_exclusive(F.min, "lap_duration")}
    is_faster = isnull("to_beat") | (col("lap_duration") < col("to_beat"))
    race_silver = silver.narrowed_towards_races()
    laps = race_silver.table(LAPS, "lap_duration", "date_start").filter(
        "date_start IS NOT NULL"
    )
    personal_bests = with_running_aggregates(
        laps, CAR_KEY, order_by, previous_best_agg, bound=silver.bound(CAR_KEY, LAPS)
    ).filter(is_faster)
    candidates = staged(_with_circuit_key(silver, personal_bests.drop("to_beat")))
    max_group_size = get_max_group_size(candidates, ["circuit_key"])
    record_laps = with_running_aggregates(
        candidates,
        ["circuit_key"],
        order_by,
        previous_best_agg,
        {"record_number": running_inclusive(F.sum, is_faster.cast("int"))},
        bound=max_group_size,
    ).filter(is_faster)
    # In ascending lap time order, the preceding row is the lap that broke this record.
    return with_running_aggregates(
        record_laps,
        ["circuit_key"],
        ["lap_duration"],
        {"broken_at": running_exclusive(last, "date_start")},
        bound=max_group_size,
    ).select(
        "circuit_key",
        col("record_number").cast("int"),
        *LAP_KEY,
        "lap_duration",
        col("date_start").alias("set_at"),
        col("to_beat").alias("previous_record_seconds"),
        "broken_at",
    )
