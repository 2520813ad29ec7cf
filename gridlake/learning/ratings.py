"""Driver rating models that control for car and circuit effects.

Each model iterates joins and aggregations over a driver table. The table is checkpointed to shared
storage after every iteration, so losing an executor costs at most one iteration. Joins inside a
loop are sort-merge joins, since a broadcast join would collect its table again on every iteration.
"""

from __future__ import annotations

from math import log1p

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_from_unix_date,
    exp,
    explode,
    lit,
    log,
    max_by,
    signum,
    stack,
    trunc,
    try_divide,
    unix_date,
)

from gridlake.analytics.teams import build_teammate_head_to_heads
from gridlake.entities import CAR_KEY, LAPS
from gridlake.functions.times import to_utc_date
from gridlake.operators.fixed_point import solve_fixed_point
from gridlake.operators.joins import enriched
from gridlake.operators.partitioning import coalesce_by_row_count
from gridlake.operators.quantiles import group_quantiles
from gridlake.sources.silver import Silver, Source
from gridlake.storage.files import NO_SUCCESS_MARKER_OPTIONS
from gridlake.storage.scratch import create_scratch_folder, staged

# Elo parameters: the initial rating, the K-factor, and the rating difference that gives 10:1 odds.
INITIAL_RATING = 1500.0
ELO_K_FACTOR = 16
ELO_SCALE = 400

# Prior: every driver gets this many wins, and as many losses, against an opponent of strength 1.
PRIOR_WINS = 2

# Minimum laps a car needs in a race for its median lap time to be a meaningful measure of pace.
MIN_LAPS_FOR_PACE = 5

_RATINGS_SCHEMA = (
    "driver_number bigint, rating_month date, duels bigint, score double, rating_before double,"
    " rating_after double"
)


def _aggregate_pairwise_scores(duels: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `duels` and `score` by `group_cols`, driver and opponent. A tie scores 0.5."""
    pairs = duels.groupBy(*group_cols, "driver_a", "driver_b").agg(
        F.count("*").alias("duels"), F.sum((signum("gap") + 1) / 2).alias("score_a")
    )
    side_a = "driver_a", "driver_b", "score_a"
    side_b = "driver_b", "driver_a", col("duels") - col("score_a")
    sides = stack(lit(2), *side_a, *side_b).alias("driver_number", "opponent", "score")
    return pairs.select(*group_cols, "duels", sides)


def _with_driver_and_opponent_values(
    pairings: DataFrame, drivers: DataFrame, *group_cols: str
) -> DataFrame:
    """Join the driver's and opponent's `value` as `own` and `other`, per `group_cols` group."""
    values = drivers.select(*group_cols, "driver_number", "value")
    with_driver_value = pairings.join(
        values.toDF(*group_cols, "driver_number", "own"), "driver_number", "left"
    )
    return with_driver_value.join(
        values.toDF(*group_cols, "opponent", "other"), [*group_cols, "opponent"], "left"
    )


def _materialize_for_iteration(df: DataFrame) -> DataFrame:
    staged_df = staged(df)
    return coalesce_by_row_count(staged_df, staged_df.count())


def driver_strength(
    spark: SparkSession, source: Source, tolerance: float = 0.005
) -> DataFrame:
    """Fit Bradley-Terry strengths to teammate head-to-head results, excluding ties.

    A driver of strength s beats one of strength t with probability s / (s + t). The result is
    within the relative `tolerance` of the maximum-likelihood strengths.

    Uses Newman's update (JMLR 24, 2023) in log space, damped by half so that simultaneous updates
    of teammates do not overshoot. The solution is bracketed by perturbing the prior wins by `luck`:
    a positive perturbation gives a provable upper bound on all strengths, and a negative one a
    lower bound. Both bounds are solved together, and the perturbation is reduced until they are
    within tolerance for every driver.
    """
    decisive_duels = build_teammate_head_to_heads(Silver.of(spark, source)).filter(
        "gap != 0"
    )
    pairings = _materialize_for_iteration(_aggregate_pairwise_scores(decisive_duels))
    drivers = pairings.groupBy("driver_number").agg(
        F.sum("duels").alias("duels"), F.sum("score").cast("bigint").alias("duels_won")
    )

    log_strength = col("value")
    log_odds = col("own") - col("other")
    wins = col("score")
    upset_aggs = (
        F.sum(wins / (1 + exp(log_odds))).alias("upset_wins"),
        F.sum((col("duels") - wins) / (1 + exp(-log_odds))).alias("upset_losses"),
    )
    prior_win_prob = 1 / (1 + exp(-log_strength))
    perturbation = col("side") * col("luck")
    weighted_wins = col("upset_wins") + (PRIOR_WINS + perturbation) / (
        1 + exp(log_strength)
    )
    weighted_losses = col("upset_losses") + (PRIOR_WINS - perturbation) * prior_win_prob
    # A bound is valid once no driver's residual exceeds the perturbation.
    update_exprs = {
        "proposal": log_strength + log(try_divide(weighted_wins, weighted_losses)) / 2,
        "error": F.abs((weighted_wins - weighted_losses) / perturbation),
    }
    state_keys = ["driver_number", "side"]

    def propose_update(state: DataFrame) -> DataFrame:
        upsets = (
            _with_driver_and_opponent_values(pairings, state, "side")
            .groupBy(state_keys)
            .agg(*upset_aggs)
        )
        return upsets.join(state, state_keys).withColumns(update_exprs)

    initial_cols = {
        "side": explode(lit([-1, 1])),
        "luck": lit(tolerance / 8),
        "value": lit(0.0),
    }
    bounds = drivers.withColumns(initial_cols)
    while True:
        bounds = solve_fixed_point(bounds, propose_update, tolerance=1.0)
        strengths = bounds.groupBy(drivers.columns).agg(
            exp(avg(log_strength)).alias("strength"),
            ((F.max(log_strength) - F.min(log_strength)) / 2).alias("doubt"),
        )
        max_log_error = strengths.agg(F.max("doubt")).first()[0] or 0.0
        if max_log_error <= log1p(tolerance):
            return strengths.drop("doubt")
        bounds = bounds.withColumn(
            "luck", col("luck") * (tolerance / max_log_error / 4)
        )


def driver_pace_factors(
    spark: SparkSession, source: Source, tolerance: float = 1e-4
) -> DataFrame:
    """Estimate each driver's pace relative to their rivals; a factor below 1 is faster.

    Models the log of a car's median race lap time as a race effect plus a driver effect, fitted by
    least squares with a unit ridge penalty on the driver effects. The result is within the relative
    `tolerance` of the optimum: once the race effects are solved for, the error in each driver
    effect is bounded by the largest gradient.
    """
    silver = Silver.of(spark, source)
    car_lap_stats = group_quantiles(
        silver.table(LAPS, "lap_duration"),
        CAR_KEY,
        "lap_duration",
        {"median": 0.5},
        F.count("*").alias("laps"),
        bound=silver.bound(CAR_KEY, LAPS),
    )
    observations = _materialize_for_iteration(
        car_lap_stats.filter(col("laps") >= MIN_LAPS_FOR_PACE)
        .transform(silver.in_races)
        .select(*CAR_KEY, log("median").alias("log_pace"))
    )
    drivers = observations.groupBy("driver_number").agg(F.count("*").alias("races"))

    driver_effect = col("value")
    log_pace = col("log_pace")
    weight = col("races") + 1
    race_effect = avg(log_pace - driver_effect).alias("race_term")
    residual_sum = F.sum(log_pace - col("race_term")).alias("remainder")
    update_exprs = {
        "proposal": col("remainder") / weight,
        "error": F.abs(col("remainder") - weight * driver_effect),
    }

    def propose_update(state: DataFrame) -> DataFrame:
        races = (
            observations.join(state, "driver_number")
            .groupBy("session_key")
            .agg(race_effect)
        )
        with_race_effects = enriched(observations, races.hint("merge"), "session_key")
        residuals = with_race_effects.groupBy("driver_number").agg(residual_sum)
        return residuals.join(state, "driver_number").withColumns(update_exprs)

    solution = solve_fixed_point(
        drivers.withColumn("value", lit(0.0)), propose_update, tolerance
    )
    return solution.withColumn("pace_factor", exp(driver_effect)).drop("value")


def driver_rating_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an Elo rating for each driver and UTC month with at least one teammate duel.

    All duels in a month use the ratings at the start of that month. Each month depends on earlier
    ones, so they run sequentially, appending their active drivers' ratings to one history table.
    """
    duels = build_teammate_head_to_heads(Silver.of(spark, source), "date_start").filter(
        "date_start IS NOT NULL"
    )
    duels_with_month = duels.withColumn(
        "first_day", unix_date(trunc(to_utc_date("date_start"), "month"))
    )
    pairings = staged(
        _aggregate_pairwise_scores(duels_with_month, "first_day").sortWithinPartitions(
            "first_day"
        )
    )
    month_counts = sorted(pairings.groupBy("first_day").count().collect())
    pairing_count = sum(count for _, count in month_counts)
    pairings = coalesce_by_row_count(pairings, pairing_count)

    expected_score = 1 / (1 + F.pow(10, (col("other") - col("own")) / ELO_SCALE))
    score_residual = col("score") - col("duels") * expected_score
    rating_aggs = (
        F.sum("duels").alias("duels"),
        F.sum("score").alias("score"),
        F.max("own").alias("rating_before"),
        (F.max("own") + ELO_K_FACTOR * F.sum(score_residual)).alias("rating_after"),
    )
    history_path = create_scratch_folder(spark, "ratings")

    def read_history() -> DataFrame:
        return spark.read.schema(_RATINGS_SCHEMA).parquet(history_path)

    latest_rating = max_by("rating_after", "rating_month").alias("value")
    for first_day, _ in month_counts:
        ratings = (
            coalesce_by_row_count(read_history(), pairing_count)
            .groupBy("driver_number")
            .agg(latest_rating)
        )
        month_pairings = pairings.filter(col("first_day") == first_day)
        with_ratings = _with_driver_and_opponent_values(
            month_pairings, ratings.hint("merge")
        )
        month = date_from_unix_date("first_day").alias("rating_month")
        by_driver = with_ratings.fillna(INITIAL_RATING, ["own", "other"]).groupBy(
            "driver_number", month
        )
        by_driver.agg(*rating_aggs).write.options(**NO_SUCCESS_MARKER_OPTIONS).mode(
            "append"
        ).parquet(history_path)
    return read_history()
