"""Solve x = step(x) for a vector stored in a DataFrame, using Anderson acceleration.

Follows Walker and Ni, SIAM Journal on Numerical Analysis 49 (2011). Each iterate is the weighted
combination of recent steps that minimises the residual norm. This needs several times fewer passes
over the data, and each pass sends only a few dot products to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    count,
    get,
    lit,
    struct,
    zip_with,
)

from gridlake.operators.partitioning import coalesce_by_row_count
from gridlake.storage.scratch import staged

# Number of steps retained in each row's `past` array, newest first.
_HISTORY_SIZE = 6
_HISTORY_TYPE = "array<struct<proposal: double, residual: double>>"

# Fall back to an unaccelerated step if mixing increases the error by more than this factor.
_MAX_ERROR_GROWTH = 4.0


class ConvergenceError(RuntimeError):
    """Raised when the solver does not converge within the maximum number of passes."""


def solve_fixed_point(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_passes: int = 1000,
) -> DataFrame:
    """Iterate on the `value` column of `start` until no row's error exceeds `tolerance`.

    `step` must return its input with two added columns: `proposal`, the next value, and `error`,
    how far the current value is from satisfying its equation. The iteration must also converge
    without acceleration.

    The state has a sort-merge join hint, since a broadcast would collect the whole vector each pass.
    """
    state_df = start.withColumn("past", array().cast(_HISTORY_TYPE))
    gram_matrix = np.zeros((0, 0))
    accepted_df, accepted_error = state_df, np.inf
    for _ in range(max_passes):
        step_df, error, dot_products = _materialize_step(
            step(state_df.hint("merge")), start.columns
        )
        if error <= tolerance:
            return step_df.select(start.columns)
        if len(gram_matrix) > 1 and not error < _MAX_ERROR_GROWTH * accepted_error:
            gram_matrix = gram_matrix[:1, :1]
        else:
            accepted_df, accepted_error = step_df, error
            gram_matrix = _extend_gram_matrix(gram_matrix, dot_products)
        weighted_df = accepted_df.withColumn(
            "weights", lit(_solve_mixing_weights(gram_matrix))
        )
        state_df = weighted_df.withColumn("value", _mix_proposals()).drop("weights")
    raise ConvergenceError(
        f"the error is still {accepted_error:g} after {max_passes} passes"
    )


def _materialize_step(
    proposals_df: DataFrame, state_cols: list[str]
) -> tuple[DataFrame, float, list[float]]:
    """Materialize a step and return it with its maximum error and residual dot products."""
    observation = Observation()
    observed_df = proposals_df.withColumn("past", _prepend_step_to_history()).observe(
        observation, *_convergence_metrics()
    )
    step_df = staged(observed_df.select(*state_cols, "past"))
    metrics = observation.get
    dot_products = [metrics[f"product_{lag}"] for lag in range(_HISTORY_SIZE)]
    return (
        coalesce_by_row_count(step_df, metrics["rows"]),
        metrics["error"] or 0.0,
        dot_products,
    )


def _extend_gram_matrix(
    gram_matrix: np.ndarray, dot_products: list[float]
) -> np.ndarray:
    size = min(len(gram_matrix) + 1, _HISTORY_SIZE)
    extended = np.empty((size, size))
    extended[1:, 1:] = gram_matrix[: size - 1, : size - 1]
    extended[0, :] = extended[:, 0] = dot_products[:size]
    return extended


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Solve for weights that sum to 1 and minimise the norm of the weighted sum of residuals."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(gram_matrix))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


@cache
def _prepend_step_to_history() -> Column:
    latest_step = struct("proposal", (col("proposal") - col("value")).alias("residual"))
    return F.slice(concat(array(latest_step), "past"), 1, _HISTORY_SIZE)


@cache
def _convergence_metrics() -> tuple[Column, ...]:
    residuals = [get("past", lag)["residual"] for lag in range(_HISTORY_SIZE)]
    return (
        count("*").alias("rows"),
        F.max("error").alias("error"),
        *(
            F.sum(residuals[0] * residual).alias(f"product_{lag}")
            for lag, residual in enumerate(residuals)
        ),
    )


@cache
def _mix_proposals() -> Column:
    """Return the weighted sum of past proposals.

    The weights are passed as one array column so that every pass reuses the same generated code.
    """
    terms = zip_with("past", "weights", lambda step, weight: weight * step["proposal"])
    return aggregate(array_compact(terms), lit(0.0), lambda acc, term: acc + term)
