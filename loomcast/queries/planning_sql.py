"""DuckDB SQL reference implementations of the `planning` queries."""

from loomcast.queries.profiling_sql import histogram_sql
from loomcast.queries.shared_sql import (
    PLAN,
    PRODUCTS,
    SCORED_WEEKS,
    LATEST_REPORTS,
    STYLE_CTES,
    production_quantity_sql,
    build_query,
)

_PLAN_CTES = (SCORED_WEEKS, PRODUCTS, PLAN)

# Requires SCORED_WEEKS.
PATTERNS = """
patterns AS (
    SELECT id, count(*)::INT AS num_weeks, sum(raw) AS total_raw, sum(adjusted) AS total_adjusted,
           avg(adjusted) AS avg_week, min(adjusted) AS min_week, max(adjusted) AS max_week,
           count_if(adjusted > 0)::INT AS weeks_positive, count_if(adjusted < 0)::INT AS weeks_negative,
           count_if(adjusted = 0)::INT AS weeks_zero, count_if(adjusted < 0.1)::INT AS weeks_very_small,
           coalesce(list_sort(list(weeks_since_launch) FILTER (adjusted < 0))[1:5], []) AS first_negative_weeks
    FROM weeks GROUP BY id)"""

WEEKLY_FORECAST = build_query(
    """
    SELECT id, weeks_since_launch, models, raw AS predicted_weekly_sales_raw, adjusted AS predicted_weekly_sales,
           sum(adjusted) OVER (PARTITION BY id ORDER BY weeks_since_launch) AS cumulative_sales
    FROM weeks""",
    SCORED_WEEKS,
)

WEEKLY_FORECAST_PATTERN = build_query("SELECT * FROM patterns", SCORED_WEEKS, PATTERNS)

NON_POSITIVE_FORECASTS = build_query(
    """
    SELECT id, total_adjusted, avg_week, min_week, max_week, production = 1 AS raised_to_one
    FROM patterns JOIN plan USING (id) WHERE round(total_adjusted, 6) <= 0""",
    *_PLAN_CTES,
    PATTERNS,
)

PRODUCTION_PLAN = build_query("SELECT * FROM plan", *_PLAN_CTES)

PRODUCTION_WHAT_IF = build_query(
    f"""
    SELECT pct::INT AS factor_pct, horizon::INT AS max_weeks, count(*) AS products,
           sum(production)::BIGINT AS total_production, max(production) AS max_production,
           count(*) FILTER (production = 0) AS zero_products
    FROM (SELECT pct, horizon, {production_quantity_sql("pct / 100")} AS production
          FROM (SELECT id, pct, horizon FROM products, range(100, 151) a(pct), range(10, 31, 5) b(horizon)) scenarios
          LEFT JOIN weeks ON weeks.id = scenarios.id AND weeks_since_launch <= horizon
          GROUP BY scenarios.id, pct, horizon)
    GROUP BY pct, horizon""",
    SCORED_WEEKS,
    PRODUCTS,
)

ROUNDING_AUDIT = build_query(
    """
    SELECT count(*) AS products, count(*) - count(total) AS unscored, count(*) FILTER (total <= 0) AS non_positive,
           count(*) FILTER (total <= 0.5) AS rounded_to_zero,
           count(*) FILTER (total <= 0.5 AND best > 0) AS raised_to_one, rounded_to_zero - raised_to_one AS still_zero
    FROM (SELECT round(1.09 * sum(raw), 6) AS total, max(raw) AS best
          FROM products LEFT JOIN weeks USING (id) GROUP BY id)""",
    SCORED_WEEKS,
    PRODUCTS,
)

PRODUCTION_EXTREMES = build_query(
    """
    SELECT side, (row_number() OVER (PARTITION BY side ORDER BY direction * production, id))::INT AS place,
           id, production
    FROM plan, (VALUES ('top', -1), ('bottom', 1)) sides(side, direction) QUALIFY place <= 10""",
    *_PLAN_CTES,
)

PRODUCTION_HISTOGRAM = build_query(histogram_sql("plan", "production"), *_PLAN_CTES)

FORECAST_COVERAGE = build_query(
    """
    SELECT id, expected_weeks, count(raw)::INT AS scored_weeks,
           (expected_weeks - count(*) FILTER (weeks_since_launch BETWEEN 1 AND expected_weeks))::INT AS missing_weeks,
           (count(*) FILTER (weeks_since_launch NOT BETWEEN 1 AND expected_weeks))::INT AS extra_weeks,
           CASE WHEN expected_weeks = 0 THEN 'not_in_catalogue' WHEN scored_weeks = 0 THEN 'not_scored'
                WHEN missing_weeks > 0 OR extra_weeks > 0 THEN 'mismatch' ELSE 'complete' END AS status
    FROM expected LEFT JOIN weeks USING (id) GROUP BY id, expected_weeks""",
    SCORED_WEEKS,
    """expected AS (
        SELECT id, least(greatest(coalesce(life_cycle_length, 30), 1), 30) AS expected_weeks FROM new_products
        UNION SELECT id, 0 FROM weekly_scores ANTI JOIN new_products USING (id))""",
)

FORECAST_ERROR = build_query(
    """
    SELECT family, count(*) AS pairs, avg((raw - units) ^ 2) AS mse, avg(raw - units) AS mean_error
    FROM (SELECT id, products.family, greatest(weekly_sales, 0) AS units,
                 row_number() OVER (PARTITION BY id ORDER BY iso_year, num_week_iso) AS weeks_since_launch
          FROM winners JOIN products USING (id, id_season))
    JOIN weeks USING (id, weeks_since_launch) GROUP BY family""",
    SCORED_WEEKS,
    PRODUCTS,
    LATEST_REPORTS,
)

FORECAST_REPORT = build_query(
    """
    SELECT (SELECT count(*) FROM weekly_history) AS training_rows,
           (SELECT avg(greatest(weekly_sales, 0)) FROM weekly_history) AS target_mean,
           count(*) AS products, sum(production)::BIGINT AS total_production, avg(production) AS mean_production,
           stddev_samp(production) AS std_production, min(production) AS min_production,
           quantile_cont(production, 0.25) AS q25, quantile_cont(production, 0.5) AS q50,
           quantile_cont(production, 0.75) AS q75, max(production) AS max_production
    FROM plan""",
    *_PLAN_CTES,
)

APPLY_GROUP_MINIMUMS = build_query(
    """
    SELECT id, production, emb_cluster,
           CASE WHEN production > 1 THEN 'not_low' WHEN by_style IS NOT NULL THEN 'cluster'
                WHEN by_family IS NOT NULL THEN 'family' ELSE 'no_history' END AS basis,
           CASE WHEN production <= 1 THEN coalesce(by_style, by_family) END AS group_q10,
           greatest(production, round_even(round(coalesce(group_q10, 0), 6), 0)::BIGINT) AS revised_production
    FROM plan JOIN styled_products USING (id)
    LEFT JOIN (SELECT emb_cluster, quantile_cont(total, 0.1) AS by_style
               FROM (SELECT emb_cluster, sum(units) AS total FROM styled GROUP BY emb_cluster, id)
               WHERE emb_cluster <> -1 GROUP BY emb_cluster) USING (emb_cluster)
    LEFT JOIN (SELECT family, quantile_cont(total, 0.1) AS by_family
               FROM (SELECT family, sum(units) AS total FROM aged GROUP BY family, id)
               GROUP BY family) USING (family)""",
    *STYLE_CTES,
    SCORED_WEEKS,
    PLAN,
)
