"""Test physical plan properties that results on small tables would not reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from loomcast.queries import demand, looks, planning, profiling, review


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test, including intermediate tables."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "analysis",
    [
        looks.similar_products,
        looks.nearest_style,
        demand.family_last_season,
        planning.production_what_if,
        planning.production_extremes,
        profiling.sales_by_store_count,
        profiling.season_overview,
        review.categorical_feature_check,
        review.price_store_peers,
    ],
    ids=lambda analysis: analysis.__name__,
)
def test_plan_has_no_cross_join_python_udf_or_single_partition_sort(
    spark, tiny_dir, written_plans, analysis
):
    plan = "\n".join([get_executed_plan(analysis(spark, tiny_dir)), *written_plans])
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_scan_prunes_unused_columns(spark, tiny_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(demand.family_demand_trend(spark, tiny_dir)),
    )
    assert read_schema == "id_season:int,weekly_sales:double,family:string"
