"""Feature matrices for training and scoring, with one row per product and week."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.features.cleaning import clean_catalogue, clean_history
from loomcast.features.panel import AGE_COL, with_weeks_since_launch
from loomcast.functions.bins import MODEL_BINS, Bins
from loomcast.functions.calendar import (
    iso_week_of_life,
    parse_launch_date,
    peak_flags,
    planned_weeks,
)
from loomcast.functions.labels import first_matching_label
from loomcast.runtime import report
from loomcast.settings import (
    MAX_WEEKS,
    MISSING_CATEGORY,
    NO_CLUSTER,
    TRAINING_SEASONS,
    VALIDATION_SEASON,
)

LABEL = "weekly_sales"

# Age of a new product's first planned week. Ages in history are zero-based, so only 0 forecasts the launch week.
FIRST_WEEK = 1

# Columns excluded from every model: keys, targets, raw text and attributes that didn't improve the forecast.
NON_FEATURE_COLUMNS = (
    "id",
    "id_season",
    "num_week_iso",
    "fold",
    "row_no",
    "weekly_sales",
    "weekly_demand",
    "production",
    "image_embedding",
    "color_name",
    "color_rgb",
    "category",
    "moment",
    "is_fall",
    "waist_type",
    "woven_structure",
    "knit_structure",
)

# Also excluded from the binned models: fine-grained features prone to overfitting, and low-importance features.
FINE_GRAINED_FEATURES = (
    "r",
    "g",
    "b",
    "phase_in",
    "phase_out",
    "num_stores",
    "num_sizes",
)
LOW_IMPORTANCE_FEATURES = (
    "aggregated_family",
    "cluster_velocity_1_6",
    "cluster_demand_slope",
    "cluster_popularity",
    "cluster_season_growth",
    "cluster_yoy_change",
    "cluster_peak_week",
    "family_demand_trend",
)
EXCLUDED_COLUMNS = (
    *NON_FEATURE_COLUMNS,
    *FINE_GRAINED_FEATURES,
    *LOW_IMPORTANCE_FEATURES,
)
EXCLUDED_PREFIXES = ("emb_pca_",)

# Features that need no fitting. They come first in every feature list, in this order.
BASE_FEATURES = (
    "iso_year",
    AGE_COL,
    "is_week_23",
    "is_black_friday",
    "family",
    "fabric",
    "length_type",
    "silhouette_type",
    "neck_lapel_type",
    "sleeve_length_type",
    "print_type",
    "price",
    "life_cycle_length",
    "has_plus_sizes",
    *(bins.name for bins in MODEL_BINS),
)

# Cluster ids are numeric but unordered, so they are treated as categorical.
CLUSTER_ID_COLUMNS = ("color_cluster", "emb_cluster")

FeatureTypes = Mapping[str, str]


def get_feature_types(
    df: DataFrame, excluded: Sequence[str] = EXCLUDED_COLUMNS
) -> dict[str, str]:
    """Map each non-excluded column to its data type. `excluded` may list columns that aren't in `df`."""
    dtypes = {name: "int" if dtype == "boolean" else dtype for name, dtype in df.dtypes}
    ordered_cols = dict.fromkeys(
        [*(name for name in BASE_FEATURES if name in dtypes), *dtypes]
    )
    return {
        n: dtypes[n]
        for n in ordered_cols
        if n.lower() not in excluded and not n.startswith(EXCLUDED_PREFIXES)
    }


def get_categorical_features(feature_types: FeatureTypes) -> list[str]:
    return [
        name
        for name, dtype in feature_types.items()
        if dtype == "string" or name in CLUSTER_ID_COLUMNS
    ]


def report_features(feature_types: FeatureTypes) -> None:
    categorical_cols = get_categorical_features(feature_types)
    report(
        "Model features",
        {
            "categorical": categorical_cols,
            "numeric": [n for n in feature_types if n not in categorical_cols],
        },
    )


def with_bins(df: DataFrame, bin_specs: Sequence[Bins] = MODEL_BINS) -> DataFrame:
    """Add a bin column for each spec whose source column is in `df`."""
    return df.withColumns(
        {bins.name: bins.category() for bins in bin_specs if bins.column in df.columns}
    )


def cast_and_fill_features(df: DataFrame, feature_types: FeatureTypes) -> DataFrame:
    """Cast features to their types and fill null categoricals with a sentinel value. Numeric nulls are preserved."""
    cast_exprs = {
        name: F.col(name).cast(dtype) for name, dtype in feature_types.items()
    }
    for name in get_categorical_features(feature_types):
        cast_exprs[name] = F.coalesce(
            cast_exprs[name],
            F.lit(NO_CLUSTER if name in CLUSTER_ID_COLUMNS else MISSING_CATEGORY),
        )
    return df.withColumns(cast_exprs)


def align_features(
    df: DataFrame, feature_types: FeatureTypes, get_mode: Callable[[str], str]
) -> DataFrame:
    """Align `df` to the training schema. Missing columns get 0 (numeric), a sentinel (category) or the mode (bin)."""
    missing_cols = [name for name in feature_types if name not in df.columns]
    if missing_cols:
        report("Features filled with defaults", {"absent": missing_cols})
    bin_cols = {bins.name for bins in MODEL_BINS}
    categorical_cols = get_categorical_features(feature_types)
    defaults = {
        n: F.lit(get_mode(n) if n in bin_cols else None if n in categorical_cols else 0)
        for n in missing_cols
    }
    return cast_and_fill_features(df.withColumns(defaults), feature_types)


def get_most_frequent_value(df: DataFrame, feature: str) -> str:
    """Return the mode of a feature. Ties go to the smallest value."""
    return (
        df.groupBy(feature).count().orderBy(F.desc("count"), feature).first()[feature]
    )


def fold(
    training_seasons: Sequence[int] = TRAINING_SEASONS,
    validation_season: int = VALIDATION_SEASON,
) -> Column:
    """Assign train/validation folds by season, so that no model is evaluated on a season it was trained on."""
    season = F.col("id_season")
    return first_matching_label(
        {
            "train": season.isin(*training_seasons),
            "validation": season == validation_season,
        },
        "other",
    )


def build_base_history(history: DataFrame, fill_lookup: DataFrame) -> DataFrame:
    """Clean raw history and add the base features."""
    cleaned_df = clean_history(with_weeks_since_launch(history), fill_lookup)
    return with_bins(cleaned_df.withColumns(peak_flags()))


def build_base_catalogue_weeks(
    catalogue: DataFrame, fill_lookup: DataFrame, max_weeks: int = MAX_WEEKS
) -> DataFrame:
    """Clean a raw catalogue, add the base features derivable from it and explode it into planned weeks."""
    return explode_life_cycle_weeks(
        with_bins(clean_catalogue(catalogue, fill_lookup)), max_weeks
    )


def explode_life_cycle_weeks(
    products: DataFrame, max_weeks: int = MAX_WEEKS, first_week: int = FIRST_WEEK
) -> DataFrame:
    """Explode each product into one row per planned week, with age starting at `first_week`."""
    last_week = planned_weeks(max_weeks) + (first_week - 1)
    return products.withColumn(
        AGE_COL, F.explode(F.sequence(F.lit(first_week), last_week))
    )


def explode_calendar_weeks(
    products: DataFrame, max_weeks: int = MAX_WEEKS
) -> DataFrame:
    """Apply `explode_life_cycle_weeks` and add the ISO week and peak flags derived from each launch date."""
    weeks_df = explode_life_cycle_weeks(
        products.withColumn("_launch", parse_launch_date()), max_weeks
    )
    iso_weeks_df = weeks_df.withColumn(
        "num_week_iso", iso_week_of_life(F.col("_launch"), AGE_COL)
    )
    return iso_weeks_df.withColumns(peak_flags()).drop("_launch")


def summarize_planned_weeks(
    products: DataFrame, max_weeks: int = MAX_WEEKS
) -> DataFrame:
    """Return one row with the product count and the mean, minimum and maximum number of planned weeks."""
    num_weeks = planned_weeks(max_weeks)
    return products.agg(
        F.count("*").alias("products"),
        F.avg(num_weeks).alias("mean_weeks"),
        F.min(num_weeks).alias("min_weeks"),
        F.max(num_weeks).alias("max_weeks"),
    )
