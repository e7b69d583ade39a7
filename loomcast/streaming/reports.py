"""Streaming pipelines that maintain tables from weekly reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomcast.features.lags import LAG_COLUMNS, LAGS
from loomcast.features.panel import PRODUCT_SEASON_KEY, PRODUCT_WEEK_KEY
from loomcast.forecast.reported import (
    REPORT_COLUMNS,
    STORED_WEEK_KEY,
    get_latest_reports,
    recency_key,
    get_rejected_reports,
    get_valid_reports,
)
from loomcast.functions.numbers import non_negative, units_sold
from loomcast.runtime import materialized
from loomcast.settings import LAUNCH_WEEKS, LONG_LAUNCH_WEEKS
from loomcast.sources import files
from loomcast.sources.keyed import KeyedTable
from loomcast.streaming.flow import (
    StreamingPipeline,
    start_upsert_query,
    deduplicate_stream,
)

FAMILY_SEASON_KEY = ["family", "id_season"]

# Running totals use decimals, so that retracting a superseded report leaves no floating-point error.
_EXACT_DECIMAL_TYPE = "decimal(38, 12)"


def track_latest_weeks(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingPipeline:
    """Maintain `latest_weeks`: the latest report and the report count per product and week.

    Invalid reports are written to `quarantine` with the rejection reason.
    """
    spark = feed.sparkSession
    table = KeyedTable(spark, files.join(output, "latest_weeks"), STORED_WEEK_KEY)
    quarantine_table = KeyedTable(
        spark, files.join(output, "quarantine"), ["report_id"]
    )
    latest_df = get_latest_reports(
        deduplicate_stream(get_valid_reports(feed), ["report_id"]), reports=F.count("*")
    )
    rejected_df = deduplicate_stream(get_rejected_reports(feed), ["report_id"])
    return StreamingPipeline(
        table,
        [
            start_upsert_query(latest_df, table, every),
            start_upsert_query(rejected_df, quarantine_table, every),
        ],
    )


def track_family_demand(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingPipeline:
    """Maintain `family_demand`: totals and mean weekly sales per family and season.

    Each micro-batch adds its latest reports and retracts the ones they supersede, which may belong to another family.
    """
    table = KeyedTable(
        feed.sparkSession, files.join(output, "family_demand"), FAMILY_SEASON_KEY
    )

    def update_totals(weeks_df: DataFrame, batch_id: int) -> None:
        def compute_deltas(report_col: str, sign: int) -> DataFrame:
            reports_df = (
                weeks_df.filter("has_changed")
                .filter(F.col(report_col).isNotNull())
                .select("id_season", f"{report_col}.*")
            )
            return reports_df.select(
                *FAMILY_SEASON_KEY,
                F.lit(sign).alias("product_weeks"),
                (non_negative("weekly_sales") * sign)
                .cast(_EXACT_DECIMAL_TYPE)
                .alias("total_sales"),
                (non_negative("weekly_demand") * sign)
                .cast(_EXACT_DECIMAL_TYPE)
                .alias("total_demand"),
            )

        combined_df = compute_deltas("winner", 1).union(compute_deltas("former", -1))
        if table.exists():
            combined_df = combined_df.union(table.read().select(combined_df.columns))
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("product_weeks", "total_sales", "total_demand")
        )
        totals_df = (
            combined_df.groupBy(*FAMILY_SEASON_KEY)
            .agg(*sum_exprs)
            .filter(F.col("product_weeks") > 0)
        )
        mean_sales = F.col("total_sales").cast("double") / F.col("product_weeks")
        table.replace(totals_df.withColumn("mean_sales", mean_sales), batch_id)

    return _start_latest_reports_pipeline(
        feed, table, PRODUCT_WEEK_KEY, update_totals, every
    )


def track_launch_velocity(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingPipeline:
    """Maintain `launch_velocity`: launch velocity and the latest sales lags per product and season.

    A late report shifts the order of a product's weeks, so every product in a micro-batch is recomputed.
    """
    table = KeyedTable(
        feed.sparkSession, files.join(output, "launch_velocity"), PRODUCT_SEASON_KEY
    )

    def update_velocity(weeks_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            compute_velocity_and_lags(
                weeks_df.select(*PRODUCT_WEEK_KEY, "winner.weekly_sales")
            ),
            batch_id,
        )

    return _start_latest_reports_pipeline(
        feed, table, PRODUCT_SEASON_KEY, update_velocity, every
    )


def compute_velocity_and_lags(weeks_df: DataFrame) -> DataFrame:
    """Compute mean launch-week sales and the latest sales lags per product and season, given one row per week."""
    window = Window.partitionBy(*PRODUCT_SEASON_KEY)
    week_rank = F.row_number().over(window.orderBy("iso_year", "num_week_iso"))
    ranked_df = weeks_df.withColumns(
        {"from_start": week_rank, "from_end": F.count("*").over(window) - week_rank + 1}
    )

    def mean_sales_where(condition: Column) -> Column:
        return F.coalesce(F.avg(F.when(condition, units_sold())), F.lit(0.0))

    from_start = F.col("from_start")
    from_end = F.col("from_end")
    lags = [
        *(mean_sales_where(from_end == offset) for offset in range(1, LAGS + 1)),
        mean_sales_where(from_end <= LAGS),
    ]
    return ranked_df.groupBy(*PRODUCT_SEASON_KEY).agg(
        F.max(from_start).alias("weeks_reported"),
        mean_sales_where(from_start <= LAUNCH_WEEKS).alias("velocity_1_3"),
        mean_sales_where(from_start <= LONG_LAUNCH_WEEKS).alias("velocity_1_6"),
        *(lag.alias(name) for name, lag in zip(LAG_COLUMNS, lags)),
    )


def _start_latest_reports_pipeline(
    feed: DataFrame,
    table: KeyedTable,
    lookup_key: Sequence[str],
    update_table: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingPipeline:
    """Start a pipeline that stores the latest reports next to `table` and calls `update_table` for each micro-batch.

    `update_table` receives every week that matches a report in the batch on `lookup_key`, with the previous latest
    report if any (`former`), the current one (`winner`), and whether they differ (`has_changed`). The latest reports
    are written last, so a batch that is replayed after a failure sees the same prior state.
    """
    latest_reports_table = KeyedTable(
        table.spark, f"{table.location}_reports", STORED_WEEK_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if latest_reports_table.has_reached(batch_id):
            return
        reports_df = batch_df.withColumn("is_stored", F.lit(False))
        if latest_reports_table.exists():
            stored_df = latest_reports_table.read_matching(batch_df.select(*lookup_key))
            reports_df = reports_df.unionByName(
                stored_df.withColumn("is_stored", F.lit(True))
            )
        report_struct = F.struct(*REPORT_COLUMNS)
        latest_df = reports_df.groupBy(*PRODUCT_WEEK_KEY).agg(
            F.max_by(report_struct, recency_key()).alias("winner"),
            F.max(F.when(F.col("is_stored"), report_struct)).alias("former"),
        )
        with materialized(
            latest_df.withColumn(
                "has_changed", ~F.col("winner").eqNullSafe(F.col("former"))
            )
        ) as weeks_df:
            update_table(weeks_df, batch_id)
            latest_reports_table.upsert(
                weeks_df.filter("has_changed").select(*PRODUCT_WEEK_KEY, "winner.*"),
                batch_id,
            )

    return StreamingPipeline(
        table,
        [start_upsert_query(get_valid_reports(feed), table, every, process_batch)],
    )
