"""Minimum quantities for products planned at 0 or 1 units, based on historical sales by style cluster or family."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.diagnostics.causes import LOW_QUANTITIES
from loomcast.features.cluster_stats import CLUSTER_COL
from loomcast.features.panel import roll_up
from loomcast.functions.labels import first_matching_label
from loomcast.functions.numbers import round_to_units
from loomcast.operators.quantiles import quantiles_from_counts, value_counts
from loomcast.runtime import broadcast_if_small, materialize_all
from loomcast.settings import NO_CLUSTER

MINIMUM_QUANTILE = 0.1


def with_group_minimums(plan: DataFrame, totals: DataFrame) -> DataFrame:
    """Raise low quantities to the 10th percentile of historical product totals in their style cluster or family.

    `plan` must include each product's cluster and family. `totals` holds materialized sales totals per id, cluster
    and family. The family percentile is the fallback when the cluster has none. `basis` records which one was used,
    or `not_low` / `no_history` if neither was.
    """

    def compute_percentile_by(group_col: str) -> DataFrame:
        counts = value_counts(roll_up(totals, group_col, "id"), [group_col], "sales")
        return quantiles_from_counts(
            counts, [group_col], "sales", {f"{group_col}_q10": MINIMUM_QUANTILE}
        )

    cluster_percentiles = compute_percentile_by(CLUSTER_COL).filter(
        F.col(CLUSTER_COL) != NO_CLUSTER
    )
    cluster_lookup, family_lookup = map(
        broadcast_if_small,
        materialize_all(cluster_percentiles, compute_percentile_by("family")),
    )
    joined = plan.join(cluster_lookup, CLUSTER_COL, "left").join(
        family_lookup, "family", "left"
    )
    is_low = F.col("production").isin(*LOW_QUANTITIES)
    cluster_q10 = F.col(f"{CLUSTER_COL}_q10")
    family_q10 = F.col("family_q10")
    basis = first_matching_label(
        {
            "not_low": ~is_low,
            "cluster": cluster_q10.isNotNull(),
            "family": family_q10.isNotNull(),
        },
        otherwise="no_history",
    )
    percentile = F.when(is_low, F.coalesce(cluster_q10, family_q10))
    return joined.select(
        "id",
        "production",
        CLUSTER_COL,
        basis.alias("basis"),
        percentile.alias("group_q10"),
        F.greatest("production", round_to_units(percentile)).alias(
            "revised_production"
        ),
    )
