"""Reports on driver team history, teammate head-to-heads and teammate networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    last,
    lit,
    when,
)

from gridlake.analytics.standings import get_team_results
from gridlake.entities import DRIVERS, SESSIONS
from gridlake.functions.numbers import zero_if_null
from gridlake.operators.components import find_connected_components
from gridlake.operators.joins import enriched, null_safe_join
from gridlake.operators.latest import latest_per_key
from gridlake.operators.ordered import (
    running_exclusive,
    with_running_aggregates,
    running_inclusive,
)
from gridlake.operators.pairs import pair_within_groups
from gridlake.sources.silver import Silver, Source
from gridlake.storage.scratch import staged

# Identifies a lineup: the drivers of one team in one session.
LINEUP_KEY = ["session_key", "team_name"]


def driver_team_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each driver's team, which the driver dimension overwrites.

    Each row is one continuous period with a team, valid until the next period begins. Entries
    without a team or a session date are skipped and do not end a period.
    """
    silver = Silver.of(spark, source)
    team = col("team_name")
    session_start = col("date_start")
    period = col("spell")
    entries = with_running_aggregates(
        silver.table(DRIVERS, "team_name")
        .transform(enriched, silver.table(SESSIONS, "date_start"), "session_key")
        .filter(team.isNotNull() & session_start.isNotNull()),
        ["driver_number"],
        ["date_start", "session_key"],
        {"previous_team": running_exclusive(last, team)},
        {
            "spell": running_inclusive(
                F.sum, (~team.eqNullSafe(col("previous_team"))).cast("int")
            )
        },
        bound=silver.record_count(SESSIONS),
    )
    # Also assign each period's first entry to the previous period, to supply its `valid_to`.
    is_team_change = team != col("previous_team")
    assigned_periods = when(is_team_change, array(period, period - 1)).otherwise(
        array(period)
    )
    is_in_period = col("inside")
    return (
        entries.withColumn("spell_number", explode(assigned_periods.cast("array<int>")))
        .withColumn("inside", col("spell_number") == period)
        .groupBy("driver_number", "spell_number")
        .agg(
            F.max(when(is_in_period, team)).alias("team_name"),
            F.min(session_start).alias("valid_from"),
            F.max(when(~is_in_period, session_start)).alias("valid_to"),
            bool_and(is_in_period).alias("is_current"),
            count_if(is_in_period).alias("sessions"),
        )
    )


def build_teammate_head_to_heads(silver: Silver, *race_columns: str) -> DataFrame:
    """Return one row per pair of classified teammates in a race; `driver_a` has the lower number.

    `gap` is the number of positions by which `driver_a` finished ahead.
    """
    return pair_within_groups(
        get_team_results(silver, *race_columns), LINEUP_KEY, "driver_number"
    ).select(
        *LINEUP_KEY,
        *(f"a.{name}" for name in race_columns),
        col("a.driver_number").alias("driver_a"),
        col("b.driver_number").alias("driver_b"),
        (col("b.final_position").cast("bigint") - col("a.final_position")).alias("gap"),
    )


def teammate_head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each driver finished ahead of the other, per team and teammate pair."""
    gap = col("gap")
    return (
        build_teammate_head_to_heads(Silver.of(spark, source))
        .groupBy("team_name", "driver_a", "driver_b")
        .agg(
            count("*").alias("duels"),
            count_if(gap > 0).alias("a_ahead"),
            count_if(gap < 0).alias("b_ahead"),
            count_if(gap == 0).alias("ties"),
            avg(gap).alias("avg_position_gap"),
        )
    )


def teammate_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each driver to a network: their connected component in the teammate graph.

    A network's ID is its lowest driver number. Linking each driver to the lowest number in each of
    their lineups yields the same components as linking every pair of teammates.
    """
    entries = Silver.of(spark, source).table(DRIVERS, "team_name")
    lineups = (
        entries.groupBy(*LINEUP_KEY)
        .agg(count("*").alias("size"), F.min("driver_number").alias("lowest"))
        .filter("team_name IS NOT NULL AND size > 1")
    )
    entries = staged(enriched(entries, lineups, *LINEUP_KEY))
    members = entries.filter("size IS NOT NULL")
    components = find_connected_components(members.select("driver_number", "lowest"))
    drivers = staged(
        entries.select("driver_number")
        .distinct()
        .join(components.toDF("driver_number", "component"), "driver_number", "left")
        .withColumn("component", coalesce("component", "driver_number"))
    )
    networks = drivers.groupBy("component").agg(
        F.min("driver_number").alias("network_id"), count("*").alias("network_size")
    )
    return (
        enriched(drivers, networks, "component")
        .join(_count_distinct_teammates(members), "driver_number", "left")
        .select(
            "driver_number",
            "network_id",
            "network_size",
            zero_if_null("mates").alias("teammates"),
        )
    )


def _count_distinct_teammates(members: DataFrame) -> DataFrame:
    """Count each driver's distinct teammates without expanding their largest lineup into pairs.

    The largest lineup is counted from its size. Other lineups contribute only members missing from
    the largest, and this set difference is computed once per pair of lineups. A placeholder team
    shared by many drivers therefore costs one row per entry, however many sessions it appears in.
    """
    largest_lineups = latest_per_key(
        members, ["driver_number"], [desc("size"), *LINEUP_KEY]
    )
    largest_lineup_key = ["own_session", "own_team"]
    teammates = members.select(*LINEUP_KEY, col("driver_number").alias("mate"))
    other_lineups = (
        largest_lineups.select("driver_number", *LINEUP_KEY)
        .toDF("driver_number", *largest_lineup_key)
        .join(members, "driver_number")
        .filter("session_key != own_session")
    )
    candidates = null_safe_join(
        other_lineups.select(*largest_lineup_key, *LINEUP_KEY).distinct(),
        teammates,
        "inner",
        LINEUP_KEY,
    )
    unmatched_members = candidates.join(
        teammates.toDF(*largest_lineup_key, "mate"),
        [*largest_lineup_key, "mate"],
        "left_anti",
    )
    extra_pairs = null_safe_join(
        other_lineups, unmatched_members, "inner", [*largest_lineup_key, *LINEUP_KEY]
    )
    extra_teammates = extra_pairs.select("driver_number", "mate").distinct()
    largest_lineup_counts = largest_lineups.select(
        "driver_number", (col("size") - 1).alias("mates")
    )
    partial_counts = largest_lineup_counts.union(
        extra_teammates.select("driver_number", lit(1))
    )
    return partial_counts.groupBy("driver_number").agg(F.sum("mates").alias("mates"))
