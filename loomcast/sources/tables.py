"""Readers for Parquet tables, delimited text and the published outputs of upstream jobs."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from loomcast.errors import InputError
from loomcast.runtime import materialize
from loomcast.settings import SPARSE_COLUMNS
from loomcast.sources import files, outputs, schemas
from loomcast.sources.keyed import LAYOUT_FILE, KeyedTable

# Maps alternative column names used by source systems to their canonical names.
COLUMN_ALIASES = {"year": "iso_year"}


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    description: str = "table",
) -> DataFrame:
    """Read a published output, a Parquet table, or a `.csv` file with a header.

    Column names are lowercased. If a schema is given, the result has exactly its columns and types. `description`
    identifies the table in error messages.
    """
    path = str(location)
    if active_versions := outputs.list_active_versions(spark, path):
        df = _read_published(spark, path, active_versions)
    elif not files.exists(spark, path) or files.glob_paths(
        spark, path, outputs.VERSION_FOLDERS
    ):
        raise InputError(f"Found no {description} at {location}.")
    elif path.endswith((".csv", ".csv.gz")):
        df = _read_delimited(spark, path, infer_types=schema is None)
    else:
        df = spark.read.parquet(path)
    df = _normalize_column_names(df)
    return (
        df
        if schema is None
        else conform_to_schema(df, schema, f"The {description} at {location}")
    )


def _read_published(
    spark: SparkSession, location: str, active_versions: list[outputs.Version]
) -> DataFrame:
    if files.exists(spark, files.join(active_versions[0].folder, LAYOUT_FILE)):
        return KeyedTable.open(spark, location).read()
    folders = [version.folder for version in active_versions]
    schema_path = files.join(folders[0], outputs.CSV_SCHEMA)
    if not files.exists(spark, schema_path):
        return spark.read.parquet(*folders)
    schema = StructType.fromJson(json.loads(files.read_text(spark, schema_path)))
    # Use a nullValue that never occurs in the data, so empty fields are null but quoted empty strings are preserved.
    return (
        spark.read.schema(schema)
        .options(**outputs.CSV_OPTIONS, multiLine=True, nullValue="\0")
        .csv(folders)
    )


def _read_delimited(spark: SparkSession, path: str, infer_types: bool) -> DataFrame:
    """Parse delimited text once and materialize it, since jobs scan their input several times for a few columns each.

    The delimiter is detected from the header: raw deliveries use semicolons and processed ones use commas.
    """
    header = spark.read.text(path).first()
    separator = ";" if header and ";" in header.value else ","
    reader = spark.read.options(
        **outputs.CSV_OPTIONS, sep=separator, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(path, inferSchema=infer_types)
    dates_as_strings = {
        name: F.col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype in ("date", "timestamp")
    }
    return materialize(df.withColumns(dates_as_strings))


def _normalize_column_names(df: DataFrame) -> DataFrame:
    names = [name.lower() for name in df.columns]
    aliases = {
        alias: name for alias, name in COLUMN_ALIASES.items() if name not in names
    }
    names = [aliases.get(name, name) for name in names]
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise InputError(
            f"{description} lacks the columns {', '.join(missing_columns)}."
        )


def conform_to_schema(
    df: DataFrame, schema: StructType, description: str = "The table"
) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types.

    A missing column is an error, except for `SPARSE_COLUMNS`, which no job uses and which default to null.
    """
    if df.schema.simpleString() == schema.simpleString():
        return df
    df = df.withColumns(
        {name: F.lit(None) for name in SPARSE_COLUMNS if name not in df.columns}
    )
    require_columns(df, schema.names, description)

    def build_cast_expr(field: StructField) -> str:
        expr = f"`{field.name}`"
        if isinstance(field.dataType, IntegralType) and isinstance(
            df.schema[field.name].dataType, StringType
        ):
            # Tools that store nullable integers as floats write them as `12.0`.
            expr = f"CAST({expr} AS DECIMAL(38, 9))"
        return f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, schema))


def read_history(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.HISTORY, "weekly history")


def read_catalogue(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.CATALOGUE, "catalogue")


def read_scores(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.SCORES, "weekly scores")


def read_feed(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.FEED, "weekly feed")


def read_anchors(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.STYLE_ANCHORS, "style anchors")


def read_plan(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.PLAN, "production plan")
