import csv
import io

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType

from loomcast.functions import calendar, text, vectors
from loomcast.functions.bins import SIZE_BINS, STORE_BINS
from loomcast.functions.numbers import array_mean, non_negative, round_to_units
from loomcast.operators.frames import create_small_df
from tests.awkward import INVALID_EMBEDDINGS
from tests.support import embedding, vector


@pytest.fixture
def check(spark):
    def assert_expression_results(schema, expression, *cases):
        df = create_small_df(spark, ([input_value] for input_value, _ in cases), schema)
        assert [row[0] for row in df.select(expression).collect()] == [
            expected for _, expected in cases
        ]

    return assert_expression_results


def test_non_negative_clamps_to_zero_and_preserves_nulls(check):
    check("x double", non_negative("x"), (-1.0, 0.0), (2.5, 2.5), (None, None))


def test_array_mean_ignores_nulls(check):
    check(
        "x array<double>",
        array_mean("x"),
        ([1.0, None, 2.0], 1.5),
        ([None], None),
        ([], None),
        (None, None),
    )


def test_round_to_units_rounds_half_to_even_despite_float_error(check):
    cases = {
        0.5: 0,
        1.5: 2,
        2.5: 2,
        2.5000004: 2,
        2.500001: 3,
        3.4999996: 4,
        -7.0: 0,
        None: 0,
    }
    check("x double", round_to_units("x"), *cases.items())


def test_round_to_units_applies_minimum_of_one_to_negative_totals(check):
    check("x double", round_to_units("x", F.lit(True)), (-4.0, 1), (0.3, 1), (6.0, 6))


def test_store_bins_are_left_closed_and_right_open(check):
    cases = {
        -1: "UNKNOWN",
        None: "0-100",
        99.9: "0-100",
        100: "100-200",
        1100: "1100+",
        float("inf"): "UNKNOWN",
    }
    check("num_stores double", STORE_BINS.category(), *cases.items())


def test_size_bins_clamp_low_counts_to_first_bin(check):
    check(
        "num_sizes int",
        SIZE_BINS.category(),
        (None, "1"),
        (-(2**31), "1"),
        (9, "9"),
        (10, "10+"),
        (99, "10+"),
    )


def test_planned_weeks_are_clamped_to_horizon(check):
    check(
        "life_cycle_length int",
        calendar.planned_weeks(20),
        (None, 20),
        (-3, 1),
        (7, 7),
        (21, 20),
    )


def test_third_lifecycle_week_follows_iso_calendar(check):
    cases = {
        "2020-12-14": 53,
        "2020-12-21 08:00": 1,
        "2021-02-30": 0,
        "2021-2-3": 0,
        " 2021-02-03": 0,
        "": 0,
        None: 0,
    }
    check(
        "phase_in string",
        calendar.iso_week_of_life(calendar.parse_launch_date(), F.lit(3)),
        *cases.items(),
    )


def test_parse_embedding_accepts_only_complete_json_arrays_of_finite_numbers(check):
    reformatted = (
        "\n" + embedding(1, -2).replace("1.0", "10E-1").replace("-2.0", "\t-2") + " "
    )
    cases = (
        (reformatted, vector(1, -2)),
        (embedding(), vector()),
        *((invalid, None) for invalid in INVALID_EMBEDDINGS),
    )
    check("image_embedding string", text.parse_embedding(), *cases)


def test_parse_color_channels_requires_three_numbers(check):
    cases = {
        " 1, 2.5 ,3": [1, 2.5, 3],
        "4,5,6,x": [4, 5, 6],
        "1,2": None,
        "1,?,3": None,
        "1,2,3x": None,
        "": None,
    }
    check("color_rgb string", text.parse_color_channels(), *cases.items())


@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            IntegerType(),
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", " 1", "1.0", "1\r", "١"],
        ),
        (
            DoubleType(),
            {"1.": 1.0, "-.5": -0.5, "2E+1": 20.0},
            ["1,5", "NaN", "inf", "1e999", "1d", "0x1p2", "."],
        ),
        (BooleanType(), {"TRUE": True, "false": False}, ["yes", "1", "t", " true"]),
    ],
)
def test_typed_values_are_parsed_strictly(check, data_type, readable, unreadable):
    cases = *readable.items(), *dict.fromkeys(unreadable).items()
    check("x string", text.parse_typed_value(F.col("x"), data_type), *cases)


def test_quoting_is_recognized_only_at_field_start(check):
    cases = {
        'a"b;"c;""d"""': ['a"b', 'c;"d"'],
        '"";': ["", ""],
        '"a"b;c': ["ab", "c"],
        'a;"b;c': None,
        '"a""': None,
    }
    check(
        "x string",
        text.split_semicolon_fields("x"),
        *cases.items(),
        ('"' + 'x""' * 50_000 + '"', ['x"' * 50_000]),
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab;" ,\\é\U0001f534', max_size=6), min_size=1, max_size=5),
        max_size=30,
    )
)
def test_fields_round_trip_through_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(records)
    lines_df = create_small_df(
        spark, ([line] for line in buffer.getvalue().splitlines()), "x string"
    )
    assert [
        row[0] for row in lines_df.select(text.split_semicolon_fields("x")).collect()
    ] == records


def test_nearest_centroid_breaks_ties_by_first_centroid(check):
    expression = F.array(
        *vectors.nearest_centroid("x", np.array([[0.0, 0.0], [6.0, 8.0]]), [7, 9])
    )
    check(
        "x array<double>",
        expression,
        (None, [-1, -1]),
        ([3.0, 4.0], [7, 5]),
        ([6.0, 7.0], [9, 1]),
    )


def test_cosine_similarity_is_zero_for_zero_or_null_vectors(check):
    expression = F.array(
        *vectors.cosine_similarities("x", np.array([[2.0, 0.0], [0.0, 0.0]]))
    )
    cases = (
        ([-3e200, 0.0], [-1, 0]),
        ([1e-200, 0.0], [1, 0]),
        ([0.0, 0.0], [0, 0]),
        (None, [0, 0]),
    )
    check("x array<double>", expression, *cases)
