"""Test column expressions on synthetic inputs, including format variants and malformed strings."""

from __future__ import annotations

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import array_size, col, lit

from gridlake.functions import paths
from gridlake.functions.casts import try_cast_string
from gridlake.functions.json_text import parse_object_array, build_string_schema
from gridlake.functions.numbers import finite, stable_round
from gridlake.functions.times import (
    floor_timestamp,
    instant,
    millis_between,
    add_seconds,
    to_utc_date,
)
from gridlake.storage.literals import create_local_dataframe
from tests.compare import values
from tests.samples import START, race_time


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases, input_type="string"):
        df = create_local_dataframe(
            spark, list(enumerate(cases)), f"place int, value {input_type}"
        )
        actual = values(df.select("place", column_fn(col("value")).alias("result")))
        assert dict(zip(cases, (result for _, result in actual))) == cases

    return assert_outputs


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_instant_parses_iso_8601_formats(check, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    cases = {
        "2025-04-06T13:00:00+00:00": START,
        "2025-04-06T13:00:00.727000+00:00": race_time(0.727),
        "2025-04-06T13:00:00.5Z": race_time(0.5),
        "2025-04-06T16:00:00+03:00": START,
        "2025-04-06T07:30:00-0530": START,
        "2025-04-06T13:00:00": START,
        "2025-04-06T13:00:00.25": race_time(0.25),
        "2025-04-06T14:00+01:00": START,
        "20250406T130000Z": START,
        "20250406T1400+0100": START,
        "2025-04-06T13:00:00,727+00:00": race_time(0.727),
        "2025-04-06T13:00:00,727000+00:00": race_time(0.727),
        "2025-04-06": datetime(2025, 4, 6),
    }
    check(instant, cases)


def test_instant_returns_null_for_invalid_timestamps(check):
    invalid_timestamps = (
        None,
        "",
        "TBC",
        "now",
        "13:00:00",
        "2025",
        "2025-02-30T13:00:00+00:00",
    )
    check(instant, dict.fromkeys(invalid_timestamps))


@pytest.mark.parametrize(
    "kind, cases",
    [
        (
            "int",
            {"2": 2, "2.0": 2, "-3": -3, "1e2": 100, "2.5": None, "P1": None, "": None},
        ),
        ("int", {"2147483647": 2**31 - 1, "2147483648": None, "2147483648.0": None}),
        (
            "bigint",
            {
                "9007199254740993": 2**53 + 1,
                "9007199254740993.0": 2**53 + 1,
                "1e30": None,
            },
        ),
        (
            "double",
            {"91.5": 91.5, "9e1": 90.0, "22,4": None, "1:31.204": None, "12d": None},
        ),
        (
            "double",
            {"NaN": None, "Infinity": None, "-inf": None, "1e999": None, "": None},
        ),
        ("double", {"0x1p3": None, "12d ": None, "12f": None, " 12 ": 12.0, ".5": 0.5}),
        ("boolean", {"true": True, "false": False, "yes": None, "1": None, "": None}),
        ("string", {"": "", " Zoë ": " Zoë ", None: None}),
    ],
)
def test_try_cast_string_returns_typed_value_or_null(check, kind, cases):
    check(lambda text: try_cast_string(text, kind), cases)


def test_finite_returns_null_for_nan_and_infinity(check):
    check(
        finite, {1.5: 1.5, -1e308: -1e308, nan: None, inf: None, -inf: None}, "double"
    )


def test_stable_round_rounds_half_up_despite_floating_point_error(check):
    cases = {1.005: 1.01, 1.0049999999999: 1.01, 1.0049: 1.0, None: None}
    check(lambda number: stable_round(number, 2), cases, "double")


def test_time_arithmetic(check):
    check(
        lambda text: floor_timestamp(instant(text), 300),
        {"2025-04-06T13:04:59.999Z": START},
    )
    check(
        lambda text: to_utc_date(instant(text)),
        {"2025-04-07T01:00:00+03:00": date(2025, 4, 6)},
    )
    start = instant(lit(START.isoformat()))
    duration_cases = {90.0004: 90_000, 90.0006: 90_001, 1e300: None}
    check(
        lambda seconds: millis_between(start, add_seconds(start, seconds)),
        duration_cases,
        "double",
    )


def test_parse_object_array_accepts_only_single_json_array_of_objects(check):
    valid = {"[]": 0, ' [\n{"a": 1},\n{}\n]\n': 2, '[{"a": {"b": [1]}}]': 1}
    malformed = (
        "",
        "null",
        '{"a": 1}',
        '[{"a": 1}',
        "[{}] []",
        "[{}],[]",
        "[1]",
        "[{}, null]",
        "[[]]",
    )
    nonstandard = (
        "[{'a': 1}]",
        '[{"a": NaN}]',
        "[{},]",
        '[{"a": 1}],null] junk',
        '[{}],[{"a": "x"}]]',
    )
    check(
        lambda text: array_size(parse_object_array(text, build_string_schema("a"))),
        {**valid, **dict.fromkeys(malformed + nonstandard)},
    )


def test_round_label_zero_pads_without_truncating(check):
    check(paths.round_label, {9: "09", 10: "10", 1254: "1254", None: "00"}, "bigint")


def test_partition_path_omits_null_round(check):
    cases = {"01": "laps/year=2025/round=01", None: "laps/year=2025"}
    check(
        lambda label: paths.build_partition_path(
            lit("laps"), year=lit(2025), round=label
        ),
        cases,
    )


def test_extracts_round_and_ingest_time_from_path(check):
    round_cases = {
        "a/round=07/b.json": 7,
        "a/round=x/b.json": None,
        "a/ground=1/b.json": None,
    }
    check(
        lambda path: paths.extract_partition_number(path, "round", "bigint"),
        round_cases,
    )
    ingest_time_cases = {
        f"a/{paths.format_timestamp(START)}.json.tmp": START,
        "a/20250230T000000.json": None,
        "a": None,
    }
    check(paths.ingest_time, ingest_time_cases)
