"""A lookup-table model that predicts from past outcomes with the same feature levels.

Training is one aggregation and prediction is one column expression, so each takes a single pass
regardless of row count, and training is deterministic. The model's size is the product of the
feature cardinalities, independent of the size of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, percentile

from gridlake.functions.numbers import clamp

# An aggregate function over distinct outcomes and their frequencies.
Statistic = Callable[[Column, Column], Column]


def mean(outcome: Column, cases: Column) -> Column:
    """Return the mean weighted by `cases`. Minimises squared error, e.g. for probabilities."""
    return F.sum(outcome * cases) / F.sum(cases)


def median(outcome: Column, cases: Column) -> Column:
    """Return the median weighted by `cases`. Minimises absolute error."""
    return percentile(outcome, 0.5, cases)


class Feature(NamedTuple):
    """An integer or boolean feature, clamped to 0 .. `levels` - 1. Null is treated as 0."""

    value: Column
    levels: int

    @property
    def level(self) -> Column:
        """The clamped value."""
        return clamp(self.value.cast("bigint"), 0, self.levels - 1).cast("int")


@dataclass(frozen=True)
class SituationModel:
    """A lookup table with one estimate per situation (combination of feature levels)."""

    features: Sequence[Feature]
    estimates: list[float]

    @classmethod
    def fit(
        cls,
        cases: DataFrame,
        features: Sequence[Feature],
        outcome: Column,
        statistic: Statistic,
        prior_cases: float,
    ) -> SituationModel | None:
        """Fit the `statistic` of `outcome` for each situation, or return None if `cases` is empty.

        `outcome` should have low cardinality. List features from most to least important. Each
        estimate is smoothed towards that of its parent (the situation without its last feature)
        with a pseudocount of `prior_cases`, so rare and unseen situations back off to broader ones.
        """
        level_cols = {
            f"level_{index}": feature.level for index, feature in enumerate(features)
        }
        rollup_df = (
            cases.withColumns({**level_cols, "outcome": outcome})
            .groupBy(*level_cols, "outcome")
            .count()
            .rollup(*level_cols)
            .agg(F.sum("count"), statistic(col("outcome"), col("count")))
        )
        observed_stats = {
            tuple(level for level in situation if level is not None): (weight, value)
            for *situation, weight, value in rollup_df.collect()
        }
        if not observed_stats:
            return None

        def compute_estimate(situation: tuple[int, ...]) -> float:
            weight, value = observed_stats.get(situation, (0, 0.0))
            if not situation:
                return value
            parent_estimate = compute_estimate(situation[:-1])
            return (weight * value + prior_cases * parent_estimate) / (
                weight + prior_cases
            )

        situations = product(*(range(feature.levels) for feature in features))
        return cls(features, [compute_estimate(situation) for situation in situations])

    @property
    def prediction(self) -> Column:
        """A column expression that looks up the estimate for each row."""
        index = lit(0)
        for feature in self.features:
            index = index * feature.levels + feature.level
        return get(lit(self.estimates), index)
