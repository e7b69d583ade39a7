"""Sales queries by product, style cluster and family. Clusters are defined by the input style anchors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.features import cluster_stats, family_stats, products
from loomcast.features.cleaning import deduplicate_products
from loomcast.features.cluster_stats import CLUSTER_COL, ClusterStatistics
from loomcast.features.panel import sales_totals
from loomcast.features.photos import deduplicate_photos, with_photo_columns
from loomcast.functions.calendar import season_type
from loomcast.functions.numbers import units_sold
from loomcast.operators.frames import create_small_df
from loomcast.queries.folder import DataFolder
from loomcast.runtime import materialize
from loomcast.settings import NO_CLUSTER


def product_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, mean and median sales and first-three-week sales velocity for each historical product."""
    history_df = DataFolder(spark, data_dir).history
    return products.product_sales(
        products.compute_launch_totals(history_df),
        products.select_sales_values(history_df),
    )


def top_bottom_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per historical product, flagging the top and bottom quintiles."""
    return products.flag_top_and_bottom_sellers(
        materialize(
            products.compute_product_totals(DataFolder(spark, data_dir).history)
        )
    )


def cluster_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's sales velocity over the first three and six weeks after launch.

    Clusters with no history fall back to the overall velocity.
    """
    data = DataFolder(spark, data_dir)
    sales_by_age_df = materialize(
        cluster_stats.aggregate_by_age(data.styles.of_history(data.history))
    )
    clusters_df = create_small_df(
        spark,
        ([cluster_id] for cluster_id in (NO_CLUSTER, *data.styles.numbers)),
        f"{CLUSTER_COL} bigint",
    )
    return cluster_stats.compute_launch_velocities(sales_by_age_df).attach(clusters_df)


def cluster_demand_last_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous season's mean weekly sales for each cluster and season."""
    data = DataFolder(spark, data_dir)
    season_totals_df = data.styles.sales_totals(data.history, "id_season")
    return cluster_stats.with_last_season(season_totals_df).drop("row_count", "sales")


def cluster_season_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's growth in mean weekly sales from one selling season to the next."""
    data = DataFolder(spark, data_dir)
    season_totals_df = data.styles.sales_totals(data.history, "id_season")
    return cluster_stats.with_season_growth(season_totals_df).drop("row_count", "sales")


def cluster_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in mean weekly sales for each cluster and season type."""
    data = DataFolder(spark, data_dir)
    yearly_totals_df = data.styles.sales_totals(
        data.history.withColumn("season_type", season_type()), "iso_year", "season_type"
    )
    return cluster_stats.with_yoy_change(yearly_totals_df).drop("sales")


def cluster_life_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's mean sales by week since launch, along with its peak week."""
    data = DataFolder(spark, data_dir)
    return cluster_stats.with_peak_week(
        cluster_stats.aggregate_by_age(data.styles.of_history(data.history))
    ).drop("sales")


def cluster_demand_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's product count and the regression slope of its sales on weeks since launch."""
    data = DataFolder(spark, data_dir)
    photos_df = data.styles.of_photos(deduplicate_photos(data.history))
    sales_by_age_df = cluster_stats.with_demand_slope(
        cluster_stats.aggregate_by_age(with_photo_columns(data.history, photos_df))
    )
    slopes_df = sales_by_age_df.groupBy(CLUSTER_COL, "cluster_demand_slope").agg(
        F.sum("row_count").alias("row_count")
    )
    stats_df = slopes_df.join(
        cluster_stats.count_products_per_cluster(photos_df), CLUSTER_COL
    )
    return stats_df.select(
        CLUSTER_COL, "row_count", "cluster_popularity", "cluster_demand_slope"
    )


def new_product_cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster features for each new product as of the latest historical season."""
    data = DataFolder(spark, data_dir)
    photos_df = data.styles.of_photos(deduplicate_photos(data.history))
    feature_lookup = ClusterStatistics.fit(
        with_photo_columns(data.history, photos_df), photos_df
    ).outlook()
    return feature_lookup.attach(
        data.styles.of_catalogue(data.catalogue).select("id", CLUSTER_COL)
    )


def family_last_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous season's mean sales and launch velocity for each family and season."""
    history_df = DataFolder(spark, data_dir).history
    overall_mean = history_df.agg(F.avg(units_sold())).scalar()
    season_stats_df = family_stats.with_last_season(
        family_stats.season_totals(history_df), overall_mean
    )
    return season_stats_df.select(
        "family", "id_season", family_stats.DEMAND, family_stats.VELOCITY
    )


def family_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend in each family's mean weekly sales over its last four selling seasons."""
    return family_stats.demand_trend(
        sales_totals(DataFolder(spark, data_dir).history, "family", "id_season")
    )


def new_product_family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return family features for each new product as of the latest historical season."""
    data = DataFolder(spark, data_dir)
    feature_lookup = family_stats.FamilyStatistics.fit(data.history).outlook()
    return feature_lookup.attach(
        deduplicate_products(data.catalogue).select("id", "family")
    )
