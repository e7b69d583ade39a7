"""Streaming pipelines that maintain tables from new products and their weekly scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.features.cluster_stats import (
    ClusterLookup,
    compute_launch_velocities,
    aggregate_by_age,
)
from loomcast.features.panel import AGE_COL
from loomcast.features.styles import Styles
from loomcast.forecast.production import production, total_aggregates
from loomcast.forecast.weekly import RAW_PREDICTION_COL, ensemble_columns
from loomcast.functions.text import parse_embedding
from loomcast.operators.frames import join_lookup
from loomcast.runtime import broadcast_if_small, materialize, run_concurrently
from loomcast.settings import SAFETY_FACTOR
from loomcast.sources import files
from loomcast.sources.keyed import KeyedTable
from loomcast.streaming.flow import (
    StreamingPipeline,
    start_upsert_query,
    deduplicate_stream,
)


@dataclass(frozen=True)
class StyleLookups:
    """Style clusters and two small materialized lookup tables, so micro-batches are enriched without scanning history."""

    styles: Styles
    velocities: ClusterLookup
    families: DataFrame

    @classmethod
    def of(cls, history_df: DataFrame, styles: Styles) -> StyleLookups:
        def build_velocity_lookup() -> ClusterLookup:
            lookup = compute_launch_velocities(
                materialize(aggregate_by_age(styles.of_history(history_df)))
            )
            return ClusterLookup(materialize(lookup.table), lookup.defaults)

        families_df = history_df.select(
            "family", F.lit(True).alias("family_seen")
        ).distinct()
        return cls(
            styles,
            *run_concurrently(
                history_df.sparkSession,
                build_velocity_lookup,
                lambda: materialize(families_df),
            ),
        )


def track_product_styles(
    catalogue: DataFrame, lookups: StyleLookups, output: str, every: str | None = None
) -> StreamingPipeline:
    """Maintain `product_styles`: one row per product, with its style cluster and that cluster's past launch velocity."""
    deduplicated_df = deduplicate_stream(
        catalogue.select("id", "family", "image_embedding"), ["id"]
    )
    enriched_df = lookups.velocities.attach(
        deduplicated_df.withColumns(lookups.styles.columns(parse_embedding()))
    )
    products_df = join_lookup(
        enriched_df,
        broadcast_if_small(lookups.families),
        "family",
        {"family_seen": False},
    )
    table = KeyedTable(
        catalogue.sparkSession, files.join(output, "product_styles"), ["id"]
    )
    output_columns = "id", "emb_cluster", "emb_dist", "velocity_1_3", "family_seen"
    return StreamingPipeline(
        table, [start_upsert_query(products_df.select(*output_columns), table, every)]
    )


def track_production_plan(
    scores: DataFrame,
    output: str,
    factor: float = SAFETY_FACTOR,
    every: str | None = None,
) -> StreamingPipeline:
    """Maintain `running_plan`: the running production quantity for each scored product.

    Flooring and rounding apply only to the totals, not to individual weeks.
    """
    predictions_df = (
        scores.withColumns(ensemble_columns(factor))
        .filter(F.col(RAW_PREDICTION_COL).isNotNull())
        .select("id", AGE_COL, RAW_PREDICTION_COL)
    )
    totals_df = (
        deduplicate_stream(predictions_df, ["id", AGE_COL])
        .groupBy("id")
        .agg(*total_aggregates())
    )
    plan_df = totals_df.select(
        "id",
        "num_weeks",
        (F.col("raw_total") * factor).alias("total_adjusted"),
        production(factor).alias("production"),
    )
    table = KeyedTable(scores.sparkSession, files.join(output, "running_plan"), ["id"])
    return StreamingPipeline(table, [start_upsert_query(plan_df, table, every)])
