"""Tests for easily misread business rules, using small tables with hand-computed expected results."""

import pytest
from loomcast.features import cleaning
from loomcast.features.cluster_stats import with_season_growth
from loomcast.forecast.minimums import with_group_minimums
from loomcast.forecast.weekly import weekly_forecast, summarize_weekly_forecast
from loomcast.operators.frames import create_small_df
from loomcast.runtime import materialize
from tests.support import (
    create_catalogue_df,
    create_history_df,
    make_product_row,
    collect_sorted_tuples,
    make_week_row,
)

PLAN_SCHEMA = "id bigint, production bigint"


def test_catalogue_nulls_are_imputed_by_family_from_raw_history(spark):
    history_df = create_history_df(
        spark,
        make_week_row(1, 1, 1.0, family="Jeans", waist_type="High"),
        make_week_row(2, 1, 1.0, family="Scarves"),
    )
    catalogue_df = create_catalogue_df(
        spark,
        *(
            make_product_row(product_id, family=family)
            for product_id, family in enumerate(("Jeans", "Scarves", "Hats"))
        ),
    )
    cleaned_df = cleaning.clean_catalogue(
        catalogue_df, cleaning.fit_fill_values(history_df)
    )
    assert collect_sorted_tuples(cleaned_df, "id", "waist_type") == [
        (0, "MISSING_VALUE"),
        (1, "NOT_APPLICABLE"),
        (2, "NOT_APPLICABLE"),
    ]


def test_season_growth_defaults_to_one_and_skips_missing_seasons(spark):
    rows = [
        (0, 86, 2, 20.0),
        (0, 88, 1, 15.0),
        (0, 89, 1, 0.0),
        (1, 86, 1, 0.0),
        (1, 87, 1, 4.0),
    ]
    totals_df = create_small_df(
        spark, rows, "emb_cluster bigint, id_season int, row_count bigint, sales double"
    )
    growth = collect_sorted_tuples(
        with_season_growth(totals_df),
        "emb_cluster",
        "id_season",
        "cluster_season_growth",
    )
    assert growth == [
        (0, 86, 1.0),
        (0, 88, 0.5),
        (0, 89, -1.0),
        (1, 86, 0.0),
        (1, 87, 1.0),
    ]


def test_low_plans_are_raised_to_tenth_percentile_of_cluster_or_family(spark):
    history_rows = [
        (1, 0, "Tees", 1, 2.0),
        (2, 0, "Tees", 1, 7.0),
        (2, -1, "Tees", 1, 15.0),
        (3, 1, "Caps", 1, 0.0),
    ]
    totals_df = create_small_df(
        spark,
        history_rows,
        "id bigint, emb_cluster bigint, family string, row_count bigint, sales double",
    )
    plan_rows = [
        (1, 0, 0, "Caps"),
        (2, 1, -1, "Tees"),
        (3, 1, 1, "Tees"),
        (4, 0, 7, "Hats"),
        (5, 2, -1, "Tees"),
    ]
    plan_df = create_small_df(
        spark, plan_rows, f"{PLAN_SCHEMA}, emb_cluster bigint, family string"
    )
    assert collect_sorted_tuples(
        with_group_minimums(plan_df, materialize(totals_df)).drop(
            "production", "emb_cluster"
        )
    ) == [
        (1, "cluster", 2.5, 2),
        (2, "family", 4.0, 4),
        (3, "cluster", 0.0, 1),
        (4, "no_history", None, 0),
        (5, "not_low", None, 2),
    ]
