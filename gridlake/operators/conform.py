"""Cast, validate and order records according to their entity definition.

Column expressions are cached because they are the same in every job and take many JVM calls to build.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    isnotnull,
    when,
)

from gridlake.entities import Entity
from gridlake.functions.casts import with_pushdown_barrier, try_cast_string
from gridlake.functions.numbers import finite


def typed(rows: DataFrame, entity: Entity) -> DataFrame:
    """Cast the entity's columns to their silver types, leaving other columns unchanged.

    Input columns may be strings or already typed. Values that cannot be cast, NaN and infinities
    become null. No rows are dropped.
    """
    return rows.withColumns(
        {
            name: _cast_column(name, source_type, entity.columns[name])
            for name, source_type in rows.dtypes
            if name in entity.columns
        }
    )


@cache
def _cast_column(name: str, found: str, wanted: str) -> Column:
    if found == "string":
        return try_cast_string(col(name), wanted)
    value = col(name) if found == wanted else col(name).try_cast(wanted)
    return (
        finite(value) if wanted == "double" and found in ("float", "double") else value
    )


@cache
def has_key(entity: Entity) -> Column:
    """Return a predicate that checks that all key columns of a typed record are non-null."""
    return reduce(and_, (isnotnull(name) for name in entity.key))


@cache
def _build_validation_rules(entity: Entity) -> dict[str, Column]:
    """Build validation rules for typed records, keyed by rejection reason in precedence order."""
    rules = {"missing_key": has_key(entity)}
    if entity.measure:
        rules["missing_value"] = isnotnull(entity.measure)
    if entity.positive:
        rules["not_positive"] = col(entity.measure) > 0
    if entity.below is not None:
        rules["too_long"] = col(entity.measure) < entity.below
    return rules


@cache
def is_valid(entity: Entity) -> Column:
    """Return a non-null predicate that checks whether a typed record passes silver validation."""
    return reduce(and_, _build_validation_rules(entity).values())


@cache
def rejection_reason(entity: Entity) -> Column:
    """Return the name of the first rule a typed record fails, or null if it is valid."""
    return coalesce(
        *(
            when(~rule, reason)
            for reason, rule in _build_validation_rules(entity).items()
        )
    )


def filter_valid_records(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the typed records that pass silver validation."""
    for name in entity.key:
        if entity.columns[name] == "timestamp":
            df = df.withColumn(name, with_pushdown_barrier(col(name)))
    return df.filter(is_valid(entity))


def tiebreak_order(entity: Entity, wanted: Iterable[str] = ()) -> list[Column]:
    """Return the tiebreak order for the `wanted` columns among rows with the same key and ingest."""
    return [_asc_nulls_last(name) for name in entity.deciding_columns(wanted)]


def version_order(entity: Entity, wanted: Iterable[str] = ()) -> list[Column]:
    """Return the order that puts a key's current version first: latest ingest, then tiebreakers."""
    return [desc_nulls_last("ingested_at"), *tiebreak_order(entity, wanted)]


@cache
def _asc_nulls_last(name: str) -> Column:
    return asc_nulls_last(name)
