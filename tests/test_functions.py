"""Boundary-value tests for column expressions."""

import math
from datetime import date

import pytest

from stagescope.functions.clock import week_start, utc_date
from stagescope.functions.numbers import (
    power_of_two_floor,
    safe_divide,
    round_half_even,
)
from stagescope.functions.text import rolling_index
from stagescope.session import scoped_settings
from stagescope.sources.tables import create_local_dataframe
from tests.support import values


def create_single_column_df(spark, data_type: str, inputs):
    return create_local_dataframe(
        spark, [{"given": value} for value in inputs], f"given {data_type}"
    )


def test_rounds_half_to_even_and_preserves_infinity_and_null(spark):
    cases = {0.125: 0.12, 0.375: 0.38, 7.7922: 7.79, math.inf: math.inf, None: None}
    assert (
        dict(
            values(
                create_single_column_df(spark, "double", cases).select(
                    "given", round_half_even("given", 2)
                )
            )
        )
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_returns_fallback_regardless_of_ansi_mode(spark, ansi):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        ratios_df = spark.range(2).select(
            safe_divide("id", "id"), safe_divide("id", "id", if_zero=math.inf)
        )
        assert values(ratios_df) == [(0.0, math.inf), (1.0, 1.0)]


def test_power_of_two_floor_is_exact_beyond_double_precision(spark):
    cases = {0: 0, 1: 1, 3: 2, 4: 4, 2**60 - 1: 2**59, 2**60: 2**60, 2**63 - 1: 2**62}
    assert (
        dict(
            values(
                create_single_column_df(spark, "bigint", cases).select(
                    "given", power_of_two_floor("given")
                )
            )
        )
        == cases
    )


def test_parses_rolling_index_from_file_name(spark):
    cases = {
        "events_10_a": 10,
        "events_007_a": 7,
        "events_3": 0,
        "old_events_3_a": 0,
        f"events_{10**30}_a": 2**63 - 1,
    }
    assert (
        dict(
            values(
                create_single_column_df(spark, "string", cases).select(
                    "given", rolling_index("given")
                )
            )
        )
        == cases
    )


def test_date_and_week_start_use_utc_across_epoch_boundary(spark):
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        timestamps_df = spark.range(-1, 1).selectExpr("timestamp_micros(id) as instant")
        assert values(
            timestamps_df.select(utc_date("instant"), week_start(utc_date("instant")))
        ) == [
            (date(1969, 12, 31), date(1969, 12, 29)),
            (date(1970, 1, 1), date(1969, 12, 29)),
        ]
