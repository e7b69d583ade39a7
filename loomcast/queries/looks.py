"""Visual feature queries: image embeddings, style and colour clusters, trend scores and nearest neighbours."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.features import colors, lookalikes, products
from loomcast.features.photos import (
    deduplicate_photos,
    get_first_vectors,
    is_past,
    get_first_vectors_from_stored,
    get_weighted_vectors,
)
from loomcast.features.styles import (
    Styles,
    compare_cluster_counts,
    fit_embedding_projection,
)
from loomcast.features.trend import TREND_FEATURES, TrendCentroids, trend_signs
from loomcast.functions.vectors import length
from loomcast.operators.neighbors import nearest_neighbors
from loomcast.operators.projection import Projection
from loomcast.queries.folder import DataFolder
from loomcast.runtime import (
    materialize,
    materialize_all,
    new_output_folder,
    report,
    run_concurrently,
)
from loomcast.settings import NUM_PCA_COMPONENTS
from loomcast.sources.outputs import save_fit_artifacts

# Target recall for approximate nearest neighbour search. Leaves a margin above the required 0.9.
APPROXIMATE_RECALL = 0.95


def _load_distinct_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return deduplicate_photos(data.history, data.catalogue)


def _load_history_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_first_vectors_from_stored(
        materialize(deduplicate_photos(DataFolder(spark, data_dir).history))
    )


def _fit_photo_projection(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Projection]:
    """Fit scaling and PCA on historical photos, save them for future catalogues, and return all photos and the fit."""
    photos_df = materialize(_load_distinct_photos(spark, data_dir))
    projection = fit_embedding_projection(photos_df.filter(is_past()))
    save_fit_artifacts(
        spark, new_output_folder(spark, "projection"), asdict(projection)
    )
    return photos_df, projection


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one embedding per historical and new product, with its count of invalid embedding strings."""
    return get_first_vectors(_load_distinct_photos(spark, data_dir)).withColumnRenamed(
        "vector", "embedding"
    )


def nearest_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest style anchor and the distance to it for each historical and new product."""
    clustered_df = get_first_vectors(
        _load_distinct_photos(spark, data_dir)
    ).withColumns(DataFolder(spark, data_dir).styles.columns())
    return clustered_df.select("origin", "id", "emb_cluster", "emb_dist")


def standardize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each product's embedding using the historical means and standard deviations."""
    photos_df, projection = _fit_photo_projection(spark, data_dir)
    return get_first_vectors(photos_df).select(
        "origin", "id", projection.scaled("vector").alias("scaled")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's embedding onto the PCA components fitted on history; use zeros if it is missing."""
    photos_df, projection = _fit_photo_projection(spark, data_dir)
    components = F.coalesce(
        projection.components("vector"), F.array_repeat(F.lit(0.0), NUM_PCA_COMPONENTS)
    )
    projected_df = get_first_vectors(photos_df).select(
        "origin", "id", components.alias("components")
    )
    return projected_df.withColumns(
        {
            "component_norm": length("components"),
            "first_abs": F.abs(F.get("components", 0)),
        }
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a style cluster fitted on history, and save the centroids for reuse."""
    photos_df, projection = _fit_photo_projection(spark, data_dir)
    components = projection.components("vector")
    style_model = Styles.learn(
        get_weighted_vectors(photos_df.filter(is_past())).withColumn(
            "vector", components
        )
    )
    save_fit_artifacts(
        spark,
        new_output_folder(spark, "styles"),
        {**asdict(projection), "centres": style_model.centres},
    )
    clustered_df = get_first_vectors(photos_df).withColumns(
        style_model.columns(components)
    )
    return clustered_df.select(
        "origin",
        "id",
        F.col("vector").isNotNull().alias("has_vector"),
        "emb_cluster",
        "emb_dist",
    )


def color_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster colour names by their ordinal codes, and save the codes and centroids for reuse."""
    data = DataFolder(spark, data_dir)
    color_model = colors.ColorClusters.fit(data.history)
    model_params = {
        "fallback_code": color_model.fallback_code,
        "centres": color_model.centres,
    }
    save_fit_artifacts(
        spark,
        new_output_folder(spark, "color_clusters"),
        model_params,
        codes=color_model.codes,
    )
    return color_model.of_codes(
        colors.codes_with_catalogue(color_model.codes, data.catalogue)
    ).drop("seen", "new_count")


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate cluster counts from 2 to 20 on historical RGB colours and flag the best one."""
    return compare_cluster_counts(
        colors.color_points(DataFolder(spark, data_dir).history)
    )


def choose_style_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate cluster counts from 2 to 30 on the principal components of historical photo embeddings."""
    photos_df = materialize(deduplicate_photos(DataFolder(spark, data_dir).history))
    points_df = get_weighted_vectors(photos_df).withColumn(
        "vector", fit_embedding_projection(photos_df).components("vector")
    )
    return compare_cluster_counts(points_df, range(2, 31), scale=False).drop("centres")


def trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's similarity to top sellers relative to bottom sellers, and save the centroids."""
    data = DataFolder(spark, data_dir)
    vectors_df = get_first_vectors(deduplicate_photos(data.history, data.catalogue))
    vectors_df, totals_df = materialize_all(
        vectors_df, products.compute_product_totals(data.history)
    )
    centroids = TrendCentroids.fit(vectors_df.filter(is_past()), totals_df)
    save_fit_artifacts(
        spark, new_output_folder(spark, "trend_centroids"), asdict(centroids)
    )
    scores_df = materialize(
        centroids.with_scores(vectors_df).select("origin", "id", *TREND_FEATURES)
    )
    report("Trend scores", trend_signs(scores_df))
    return scores_df


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest historical neighbours of each historical product, excluding itself."""
    return nearest_neighbors(_load_history_vectors(spark, data_dir))


def similar_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours per historical product, with a recall of at least 0.9."""
    return nearest_neighbors(
        _load_history_vectors(spark, data_dir), recall=APPROXIMATE_RECALL
    )


def similar_products_for_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest historical neighbours of each new product."""
    vectors_df = materialize(get_first_vectors(_load_distinct_photos(spark, data_dir)))
    return nearest_neighbors(
        vectors_df.filter(is_past()), vectors_df.filter(~is_past())
    )


def similar_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales statistics of each historical product's ten nearest neighbours, weighted equally."""
    history_df = DataFolder(spark, data_dir).history

    def summarize_sales() -> tuple[DataFrame, products.OverallSales]:
        totals_df, overall_sales = products.compute_sales_summaries(history_df)
        return (
            materialize(
                products.product_sales(
                    totals_df, products.select_sales_values(history_df)
                )
            ),
            overall_sales,
        )

    neighbors_df, (sales_df, overall_sales) = run_concurrently(
        spark, lambda: similar_products(spark, data_dir), summarize_sales
    )
    return lookalikes.with_demand(
        sales_df.select("id"),
        lookalikes.averaged_demand(neighbors_df, sales_df),
        overall_sales,
    )


def similar_demand_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the pooled weekly sales of each new product's ten nearest historical neighbours."""
    data = DataFolder(spark, data_dir)
    neighbors_df, (totals_df, overall_sales), frequencies_df = run_concurrently(
        spark,
        lambda: similar_products_for_new(spark, data_dir),
        lambda: products.compute_sales_summaries(data.history),
        lambda: products.compute_sales_frequencies(data.history),
    )
    demand_df = lookalikes.pooled_demand(neighbors_df, totals_df, frequencies_df)
    return lookalikes.with_demand(
        data.catalogue.select("id").distinct(), demand_df, overall_sales
    )
