"""Helpers for building small test tables and comparing results regardless of row order."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from loomcast.settings import EMBEDDING_SIZE
from loomcast.sources import schemas

SCHEMAS = {
    "weekly_history": schemas.HISTORY,
    "new_products": schemas.CATALOGUE,
    "weekly_scores": schemas.SCORES,
    "weekly_feed": schemas.FEED,
    "style_anchors": schemas.STYLE_ANCHORS,
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def vector(*leading_values):
    return [float(value) for value in leading_values] + [0.0] * (
        EMBEDDING_SIZE - len(leading_values)
    )


def embedding(*leading_values):
    return json.dumps(vector(*leading_values))


def make_product_row(product_id, **values):
    return {
        "id": product_id,
        "id_season": 90,
        "family": "Tees",
        "has_plus_sizes": False,
        **values,
    }


def make_week_row(product_id, num_week_iso, sales, **values):
    weekly_fields = {
        "iso_year": 2020,
        "num_week_iso": num_week_iso,
        "weekly_sales": sales,
        "weekly_demand": sales,
    }
    return make_product_row(product_id, **{"id_season": 86, **weekly_fields, **values})


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_history_df(spark, *rows):
    return spark.createDataFrame(make_arrow_table(rows, schemas.HISTORY))


def create_catalogue_df(spark, *rows):
    return spark.createDataFrame(make_arrow_table(rows, schemas.CATALOGUE))


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def collect_rows(result):
    if isinstance(result, DataFrame):
        return result.toArrow().to_pylist()
    if isinstance(result, duckdb.DuckDBPyRelation):
        return result.to_arrow_table().to_pylist()
    return list(result)


def collect_sorted_tuples(df, *columns):
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


def _sort_key(values):
    """Sort by exact values before floats, so floating-point error rarely affects which rows are compared."""
    values = list(values)
    exact_key = [
        (v is None, v) if not isinstance(v, (float, list)) else (True, None)
        for v in values
    ]
    return exact_key, [
        float(f"{v:.7g}") if isinstance(v, float) else 0.0 for v in values
    ]


def _is_close(actual, expected):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(collect_rows(result), key=lambda row: _sort_key(row.values()))
        for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert (
            not differences
        ), f"{differences} in the row starting with {list(actual_row.items())[:4]}"
