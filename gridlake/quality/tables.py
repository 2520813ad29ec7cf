"""Data quality checks on the silver tables: profiling, referential integrity and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from gridlake.entities import (
    CAR_KEY,
    DRIVERS,
    ENTITIES,
    LAP_KEY,
    LAPS,
    RACE_FEEDS,
    SESSIONS,
    Entity,
)
from gridlake.functions.numbers import zero_if_null
from gridlake.operators.conform import has_key, is_valid
from gridlake.operators.hot_groups import gathered
from gridlake.operators.joins import enriched
from gridlake.operators.ordered import running_exclusive, with_running_aggregates
from gridlake.operators.union import union_all
from gridlake.plans.marts import get_final_positions
from gridlake.sources.feeds import Feeds
from gridlake.sources.silver import Silver, Source
from gridlake.storage.literals import create_local_dataframe

_NUMERIC_TYPES = ("int", "bigint", "double")

# Encode each type as a (bigint, double, string) triple to avoid formatting values as strings.
_CELL_SQL_BY_TYPE = {
    "int": "bigint({}), 0D, ''",
    "bigint": "{}, 0D, ''",
    "boolean": "bigint({}), 0D, ''",
    "timestamp": "unix_micros({}), 0D, ''",
    "double": "0L, {}, ''",
    "string": "0L, 0D, {}",
}


def silver_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row, null and exact distinct counts and the numeric range of every silver column.

    Each table's columns are unpivoted and counted by value in one aggregation, which reduces
    low-cardinality columns before the shuffle and distributes the others evenly.
    """
    silver = Silver.of(spark, source)
    columns = [(entity, name) for entity in ENTITIES for name in entity.columns]

    def count_values(entity: Entity) -> DataFrame:
        row_exprs = (
            f"{columns.index((entity, name))}, {_CELL_SQL_BY_TYPE[dtype].format(name)}"
            for name, dtype in entity.columns.items()
        )
        stack_expr = f"stack({len(entity.columns)}, {', '.join(row_exprs)}) AS (place, whole, real, text)"
        unpivoted_df = silver.table(entity).selectExpr(stack_expr)
        return unpivoted_df.groupBy(unpivoted_df.columns).count()

    numeric_value = col("whole") + col("real")
    is_null = numeric_value.isNull() | isnull("text")
    stats_df = (
        union_all(count_values(entity) for entity in ENTITIES)
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    column_metadata_df = create_local_dataframe(
        spark,
        [
            (index, entity.name, name, entity.columns[name] in _NUMERIC_TYPES)
            for index, (entity, name) in enumerate(columns)
        ],
        "place int, entity string, column_name string, is_number boolean",
    )
    count_cols = ("row_count", "null_count", "distinct_count")
    range_cols = ("min_value", "max_value")
    return column_metadata_df.join(stats_df, "place", "left").select(
        "entity",
        "column_name",
        *(zero_if_null(name).alias(name) for name in count_cols),
        *(when(col("is_number"), col(name)).alias(name) for name in range_cols),
    )


def feed_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Find cars whose silver rows reference an unknown session or one they were not entered in.

    `unknown_driver` flags drivers with no entry in any session, and `orphan_rows` counts the car's
    silver rows for the entity.

    The keys of all feeds share a single shuffle by car, which also shows whether a car was entered.
    """
    silver = Silver.of(spark, source)
    feed_names = [entity.name for entity in RACE_FEEDS]
    flag_cols = "unknown_session", "not_entered", "unknown_driver"

    def select_keys(entity: Entity) -> DataFrame:
        feed_index = lit(feed_names.index(entity.name)).alias("feed")
        return silver.versions(entity).select(*entity.key, feed_index)

    def flag_unmatched(
        cars_df: DataFrame, flag_col: str, entity: Entity, *join_keys: str
    ) -> DataFrame:
        lookup_df = (
            silver.versions(entity)
            .select(*join_keys)
            .distinct()
            .withColumn(flag_col, lit(False))
        )
        return enriched(cars_df, lookup_df, *join_keys).fillna(True, flag_col)

    keys_df = union_all(map(select_keys, RACE_FEEDS))
    row_count = sum(map(silver.record_count, RACE_FEEDS))
    group_size_bound = max(silver.bound(CAR_KEY, entity) for entity in RACE_FEEDS)
    return (
        gathered(keys_df, CAR_KEY, group_size_bound, row_count)
        .distinct()
        .groupBy(*CAR_KEY)
        .agg(
            *(
                count_if(col("feed") == i).alias(name)
                for i, name in enumerate(feed_names)
            )
        )
        .withColumn("not_entered", col(DRIVERS.name) == 0)
        .transform(flag_unmatched, "unknown_session", SESSIONS, "session_key")
        .filter("not_entered OR unknown_session")
        .transform(flag_unmatched, "unknown_driver", DRIVERS, "driver_number")
        .unpivot([*CAR_KEY, *flag_cols], feed_names, "entity", "orphan_rows")
        .filter("orphan_rows > 0")
        .select("entity", *CAR_KEY, *flag_cols, "orphan_rows")
    )


def lap_sequence_gaps(spark: SparkSession, source: str | Feeds) -> DataFrame:
    """Find ranges of lap numbers missing from silver, between 1 and each car's highest lap.

    These gaps understate lap counts and race times. `rejected_laps` counts the laps in a gap that
    the source sent but that failed validation.
    """
    silver = Silver.of(spark, source)
    lap_number = col("lap_number")
    is_valid_lap = col("kept")
    first_missing = col("first_missing")
    laps_df = silver.gathered(
        silver.records(LAPS).filter(has_key(LAPS) & (lap_number >= 1)), LAPS
    )
    with_previous_df = with_running_aggregates(
        laps_df.groupBy(*LAP_KEY).agg(bool_or(is_valid(LAPS)).alias("kept")),
        CAR_KEY,
        ["lap_number"],
        {"last_kept": running_exclusive(F.max, when(is_valid_lap, lap_number))},
        bound=silver.bound(CAR_KEY, LAPS),
    )
    # A gap's rejected laps and the valid lap that ends it share the same previous valid lap.
    last_missing = F.max(when(is_valid_lap, lap_number - 1))
    return (
        with_previous_df.withColumn("first_missing", zero_if_null("last_kept") + 1)
        .filter(~is_valid_lap | (lap_number > first_missing))
        .groupBy(*CAR_KEY, "first_missing")
        .agg(
            last_missing.alias("last_missing"),
            (last_missing - first_missing + 1).cast("bigint").alias("missing_laps"),
            count_if(~is_valid_lap).alias("rejected_laps"),
        )
        .filter("last_missing IS NOT NULL")
    )


def race_results_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each race's entries, laps and results reconcile and that exactly one car won."""
    silver = Silver.of(spark, source)
    combined_df = union_all(
        [
            silver.versions(DRIVERS).select(*CAR_KEY, lit(True).alias("has_entry")),
            silver.versions(LAPS).select(*CAR_KEY, lit(True).alias("has_laps")),
            get_final_positions(silver),
        ]
    )
    position_counts_df = (
        combined_df.groupBy(*CAR_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("has_entry", "has_laps", "final_position")
            )
        )
        .groupBy("session_key", "final_position")
        .agg(
            count("*").alias("cars"),
            count("has_entry").alias("entries"),
            count("has_laps").alias("with_laps"),
        )
    )
    car_count = col("cars")
    cars_with_laps = col("with_laps")
    is_classified = isnotnull("final_position")
    session_counts_df = position_counts_df.groupBy("session_key").agg(
        F.sum("entries").alias("entered"),
        F.sum(when(is_classified, car_count)).alias("classified"),
        F.sum(when(~is_classified, cars_with_laps)).alias("laps_without_result"),
        F.sum(when(is_classified, car_count - cars_with_laps)).alias(
            "result_without_laps"
        ),
        F.sum(when(col("final_position") == 1, car_count)).alias("winners"),
        count_if(is_classified & (car_count > 1)).alias("shared_positions"),
    )
    is_consistent = (
        (col("entered") == col("classified"))
        & (col("winners") == 1)
        & (
            greatest("laps_without_result", "result_without_laps", "shared_positions")
            == 0
        )
    )
    races_df = silver.races().join(session_counts_df, "session_key", "left").fillna(0)
    return races_df.withColumn("consistent", is_consistent)
