"""DuckDB SQL reference implementations of the `loading` queries."""

from loomcast.queries.shared_sql import (
    SCORED_WEEKS,
    VELOCITIES,
    LATEST_REPORTS,
    STYLE_CTES,
    production_quantity_sql,
    build_query,
)

_WEEK_KEY_COLUMNS = "id, id_season, iso_year, num_week_iso"
_REPORT_COLUMNS = f"{_WEEK_KEY_COLUMNS}, family, weekly_sales, weekly_demand"

UPSERT_WEEKLY_REPORTS = build_query(
    f"""
    SELECT {_REPORT_COLUMNS}, NULL::BIGINT AS report_id, 'kept' AS outcome
    FROM weekly_history ANTI JOIN winners USING ({_WEEK_KEY_COLUMNS})
    UNION ALL SELECT {_REPORT_COLUMNS}, report_id, 'updated' FROM winners SEMI JOIN weekly_history USING ({_WEEK_KEY_COLUMNS})
    UNION ALL SELECT {_REPORT_COLUMNS}, report_id, 'inserted' FROM winners ANTI JOIN weekly_history USING ({_WEEK_KEY_COLUMNS})""",
    LATEST_REPORTS,
)

STREAM_LATEST_WEEKS = build_query(
    f"SELECT {_REPORT_COLUMNS}, report_id, reported_at, reports FROM winners",
    LATEST_REPORTS,
)

STREAM_FAMILY_DEMAND = build_query(
    """
    SELECT family, id_season, count(*) AS product_weeks, sum(greatest(weekly_sales, 0)) AS total_sales,
           sum(greatest(weekly_demand, 0)) AS total_demand, total_sales / product_weeks AS mean_sales
    FROM winners GROUP BY family, id_season""",
    LATEST_REPORTS,
)

STREAM_LAUNCH_VELOCITY = build_query(
    """
    SELECT id, id_season, len(sold)::INT AS weeks_reported,
           list_avg(sold[1:3]) AS velocity_1_3, list_avg(sold[1:6]) AS velocity_1_6,
           sold[-1] AS lag1, coalesce(sold[-2], 0) AS lag2, coalesce(sold[-3], 0) AS lag3,
           coalesce(sold[-4], 0) AS lag4, list_avg(list_reverse(sold)[1:4]) AS lag_mean4
    FROM (SELECT id, id_season, list(greatest(weekly_sales, 0) ORDER BY iso_year, num_week_iso) AS sold
          FROM winners GROUP BY id, id_season)""",
    LATEST_REPORTS,
)

STREAM_NEW_PRODUCT_STYLES = build_query(
    """
    SELECT id, emb_cluster, emb_dist, velocity_1_3, family IN (SELECT family FROM weekly_history) AS family_seen
    FROM styled_products JOIN velocities USING (emb_cluster)""",
    *STYLE_CTES,
    VELOCITIES,
)

STREAM_PRODUCTION_PLAN = build_query(
    f"""
    SELECT id, count(*)::INT AS num_weeks, sum(adjusted) AS total_adjusted, {production_quantity_sql()} AS production
    FROM weeks GROUP BY id""",
    SCORED_WEEKS,
)
