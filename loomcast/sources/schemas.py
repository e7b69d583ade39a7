"""Schemas of the input tables. Non-nullable fields are required."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loomcast.settings import GARMENT_ATTRIBUTES, SPARSE_COLUMNS


def _required(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type, nullable=False) for name in names]


def _optional(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_PRODUCT_FIELDS = [
    *_required(StringType(), "family"),
    *_optional(
        StringType(),
        "aggregated_family",
        "category",
        "fabric",
        "moment",
        *GARMENT_ATTRIBUTES,
    ),
    *_optional(StringType(), *SPARSE_COLUMNS, "print_type"),
    *_optional(
        StringType(),
        "color_name",
        "color_rgb",
        "image_embedding",
        "phase_in",
        "phase_out",
    ),
    *_optional(IntegerType(), "life_cycle_length", "num_stores", "num_sizes"),
    *_required(BooleanType(), "has_plus_sizes"),
    *_optional(DoubleType(), "price"),
]

HISTORY = StructType(
    [
        *_required(LongType(), "id"),
        *_required(IntegerType(), "id_season", "iso_year", "num_week_iso"),
        *_required(DoubleType(), "weekly_sales", "weekly_demand"),
        *_PRODUCT_FIELDS,
        *_optional(DoubleType(), "production"),
    ]
)

CATALOGUE = StructType(
    [
        *_required(LongType(), "id"),
        *_required(IntegerType(), "id_season"),
        *_PRODUCT_FIELDS,
    ]
)

SCORES = StructType(
    [
        *_required(LongType(), "id"),
        *_required(IntegerType(), "weeks_since_launch"),
        *_optional(ArrayType(DoubleType()), "member_scores"),
    ]
)

FEED = StructType(
    [
        *_required(LongType(), "report_id"),
        *_optional(LongType(), "id"),
        *_optional(IntegerType(), "id_season", "iso_year", "num_week_iso"),
        *_optional(StringType(), "family"),
        *_optional(DoubleType(), "weekly_sales", "weekly_demand"),
        *_required(TimestampType(), "reported_at"),
    ]
)

DELIVERED_LINES = StructType(
    [
        *_required(LongType(), "line_id"),
        *_required(StringType(), "file_name"),
        *_required(IntegerType(), "line_no"),
        *_optional(StringType(), "raw_line"),
    ]
)

STYLE_ANCHORS = StructType(
    [
        *_required(LongType(), "anchor_id"),
        *_required(ArrayType(DoubleType()), "anchor_vector"),
    ]
)

PLAN = StructType(_required(LongType(), "id", "production"))
