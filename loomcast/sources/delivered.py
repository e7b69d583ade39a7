"""Parse and validate delivered semicolon-separated files line by line.

Spark's CSV reader can't report why a line is malformed, and it applies one header to all files. This module
assigns each line the first status that applies:

- `field_count`: the line has too many or too few fields, has an unclosed quote, or its file has no header;
- `bad_value`: a field can't be parsed as its declared type;
- `missing_value`: a required field is empty;
- `ok`: the line is valid. The value columns are null for all other statuses.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loomcast.errors import InputError
from loomcast.functions.calendar import is_iso_week
from loomcast.functions.labels import first_matching_label
from loomcast.functions.text import split_semicolon_fields, parse_typed_value
from loomcast.runtime import broadcast_if_small, materialize, ensure_parallelism
from loomcast.sources import files, schemas

STATUS_OK = "ok"
LINE_COLUMNS = schemas.DELIVERED_LINES.names


def read_text_files(spark: SparkSession, location: str) -> DataFrame:
    """Read text files into one row per line, with line numbers. Large files are split across tasks."""
    if not files.exists(spark, location):
        raise InputError(f"Found no delivered files at {location}.")
    lines_df = materialize(
        spark.read.text(str(location), lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("raw_line"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = materialize(
        blocks_df.select(
            "file_name", "block", (last_line_no - F.col("last_id")).alias("shift")
        )
    )
    joined_df = lines_df.join(broadcast_if_small(offsets_df), ["file_name", "block"])
    return joined_df.withColumn(
        "line_no", (F.col("line_id") + F.col("shift")).cast("int")
    ).select(LINE_COLUMNS)


def parse_by_position(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse and validate lines, mapping fields to schema columns by position. Skip headers and empty lines."""
    return _validate_records(
        _split_records(lines_df), schema, F.lit(len(schema)), F.lit
    )


def parse_by_header(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse and validate lines, mapping fields to schema columns by each file's header.

    Matching is case-insensitive and uses the first match. Unknown fields are ignored; missing columns are null.
    """
    header_names = split_semicolon_fields(
        F.lower(F.regexp_replace(_line_text(), "^\N{BYTE ORDER MARK}", ""))
    )
    headers_df = lines_df.filter(F.col("line_no") == 1).select(
        "file_name", header_names.alias("names")
    )
    layouts_df = headers_df.select(
        "file_name",
        F.array_size("names").alias("width"),
        F.transform(
            F.lit(schema.names),
            lambda name: F.array_position("names", name).cast("int") - 1,
        ).alias("places"),
    )
    records_df = _split_records(lines_df).join(
        broadcast_if_small(materialize(layouts_df)), "file_name", "left"
    )
    return _validate_records(
        records_df,
        schema,
        F.col("width"),
        lambda column_index: F.get("places", column_index),
    )


def _line_text() -> Column:
    line = F.col("raw_line")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _split_records(lines_df: DataFrame) -> DataFrame:
    data_lines_df = lines_df.filter(
        (F.col("line_no") > 1) & ~F.col("raw_line").isin("", "\r")
    )
    return ensure_parallelism(data_lines_df).withColumn(
        "fields", split_semicolon_fields(_line_text())
    )


def _validate_records(
    records_df: DataFrame,
    schema: StructType,
    expected_field_count: Column,
    get_field_index: Callable[[int], Column],
) -> DataFrame:
    """Validate records against the schema and return the line columns, `status` and the typed values."""
    raw_df = records_df.select(
        *LINE_COLUMNS,
        F.coalesce(F.array_size("fields") == expected_field_count, F.lit(False)).alias(
            "complete"
        ),
        *(
            F.nullif(F.get("fields", get_field_index(i)), F.lit("")).alias(name)
            for i, name in enumerate(schema.names)
        ),
    )
    typed_cols = {
        field.name: parse_typed_value(F.col(field.name), field.dataType)
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    if "num_week_iso" in typed_cols:
        typed_cols["num_week_iso"] = F.when(
            is_iso_week(typed_cols["num_week_iso"]), typed_cols["num_week_iso"]
        )
    parsed_df = raw_df.withColumns(
        {
            **typed_cols,
            **{f"{name}_given": F.col(name).isNotNull() for name in typed_cols},
        }
    )
    status = first_matching_label(
        {
            "field_count": ~F.col("complete"),
            "bad_value": reduce(
                or_,
                (F.col(f"{name}_given") & F.col(name).isNull() for name in typed_cols),
            ),
            "missing_value": reduce(
                or_,
                (F.col(field.name).isNull() for field in schema if not field.nullable),
            ),
        },
        otherwise=STATUS_OK,
    )
    is_ok = F.col("status") == STATUS_OK
    return parsed_df.withColumn("status", status).select(
        *LINE_COLUMNS,
        "status",
        *(F.when(is_ok, F.col(name)).alias(name) for name in schema.names),
    )
