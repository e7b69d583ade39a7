"""Exploratory data analysis of the raw sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.diagnostics.history import count_distinct_values, sales_by_bin
from loomcast.diagnostics.profiles import box_statistics, histogram
from loomcast.runtime import run_concurrently
from loomcast.sources import files
from loomcast.sources.outputs import write_table
from loomcast.sources.tables import read_history

NUMERIC_PROFILE_COLUMNS = (
    "num_stores",
    "num_sizes",
    "life_cycle_length",
    "price",
    "weekly_sales",
)
CATEGORICAL_PROFILE_COLUMNS = ("color_name", "neck_lapel_type", "sleeve_length_type")


def explore_history(
    spark: SparkSession,
    history: str,
    output: str,
    product_id: int | None = None,
    num_stores: int | None = None,
) -> DataFrame:
    """Profile the column distributions of the raw sales history.

    Writes `distributions`, `store_count_histogram`, `sales_by_bin` and `category_values`, and returns `distributions`.
    If `product_id` or `num_stores` is given, also writes the matching rows to `product_rows` or `store_count_rows`.
    """
    history_df = read_history(spark, history)
    table_builders = {
        "distributions": lambda: box_statistics(history_df, NUMERIC_PROFILE_COLUMNS),
        "store_count_histogram": lambda: histogram(history_df, "num_stores"),
        "sales_by_bin": lambda: sales_by_bin(history_df),
        "category_values": lambda: count_distinct_values(
            history_df, CATEGORICAL_PROFILE_COLUMNS
        ),
    }
    if product_id is not None:
        table_builders["product_rows"] = lambda: history_df.filter(
            F.col("id") == product_id
        )
    if num_stores is not None:
        table_builders["store_count_rows"] = lambda: history_df.filter(
            F.col("num_stores") == num_stores
        )
    write_jobs = (
        lambda name=name: write_table(table_builders[name](), files.join(output, name))
        for name in table_builders
    )
    return run_concurrently(spark, *write_jobs)[0]
