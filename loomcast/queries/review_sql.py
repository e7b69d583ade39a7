"""DuckDB SQL reference queries for `review`."""

from loomcast.queries.planning_sql import PATTERNS
from loomcast.queries.shared_sql import (
    HISTORY_WITH_AGE,
    PARSED_EMBEDDINGS,
    PERFORMERS,
    PLAN,
    PRODUCTS,
    SCORED_WEEKS,
    TRENDS,
    VECTORS,
    VELOCITIES,
    STYLE_CTES,
    fill_attributes_sql,
    unpivot_sql,
    build_query,
)

_RAW_NUMERIC_FEATURES = "price num_stores num_sizes life_cycle_length"
_ALL_NUMERIC_FEATURES = f"{_RAW_NUMERIC_FEATURES} emb_dist velocity_1_3 sim_to_top sim_to_bottom trend_score"
_CATEGORICAL_FEATURES = (
    "family silhouette_type neck_lapel_type sleeve_length_type fabric print_type"
)

# The checks compare `past` (history) with `coming` (new products), either cleaned only or with style anchor features.
_CLEANED_CTES = (
    HISTORY_WITH_AGE,
    PRODUCTS,
    f"past AS {fill_attributes_sql('aged')}",
    f"coming AS {fill_attributes_sql('products')}",
)
_ANCHOR_FEATURE_CTES = (
    *STYLE_CTES,
    VELOCITIES,
    VECTORS,
    PERFORMERS,
    TRENDS,
    *(
        f"""{cte_name} AS (SELECT * FROM {fill_attributes_sql(table)} JOIN velocities USING (emb_cluster) JOIN trends USING (id)
                       WHERE origin = '{origin}')"""
        for cte_name, table, origin in (
            ("past", "styled", "history"),
            ("coming", "styled_products", "new"),
        )
    ),
)


def _numeric_check_cte(features: str) -> str:
    return f"""
    numbers AS (
        SELECT *, round(feature_value, 6) AS x,
               CASE WHEN x IS NULL THEN 'missing' WHEN train_min IS NULL THEN 'no_history'
                    WHEN x < round(train_min, 6) OR x > round(train_max, 6) THEN 'out_of_range'
                    WHEN x < round(train_q25, 6) THEN 'below_q25' WHEN x > round(train_q75, 6) THEN 'above_q75'
                    ELSE 'normal' END AS finding,
               CASE WHEN feature = 'price' AND x > round(train_q75, 6) THEN 'high_price'
                    WHEN feature = 'num_stores' AND x < round(train_q25, 6) THEN 'few_stores' END AS note,
               CASE WHEN x < round(train_q10, 6) THEN 'very_low' WHEN x < round(0.7 * train_median, 6) THEN 'low'
                    WHEN x > round(train_q90, 6) THEN 'very_high' WHEN x > round(1.3 * train_median, 6) THEN 'high'
                    ELSE 'normal' END AS grade
        FROM {unpivot_sql("coming", features, "DOUBLE")}
        LEFT JOIN (SELECT feature, min(feature_value) AS train_min, quantile_cont(feature_value, 0.1) AS train_q10,
                          quantile_cont(feature_value, 0.25) AS train_q25, median(feature_value) AS train_median,
                          quantile_cont(feature_value, 0.75) AS train_q75,
                          quantile_cont(feature_value, 0.9) AS train_q90,
                          max(feature_value) AS train_max, avg(feature_value) AS train_mean
                   FROM {unpivot_sql("past", features, "DOUBLE")} GROUP BY feature) USING (feature))"""


def _categorical_check_cte(features: str) -> str:
    return f"""
    categories AS (
        SELECT id, feature, feature_value,
               CASE WHEN feature_value IS NULL THEN 'missing' WHEN uses IS NULL THEN 'unseen' ELSE 'seen' END
                   AS finding,
               coalesce(uses, 0) AS history_rows, 100 * history_rows / (SELECT count(*) FROM past) AS history_pct,
               mean_sales
        FROM {unpivot_sql("coming", features, "VARCHAR")}
        LEFT JOIN (SELECT feature, feature_value, count(*) AS uses, avg(units) AS mean_sales
                   FROM {unpivot_sql("past", features, "VARCHAR", keep="units")} GROUP BY ALL)
            USING (feature, feature_value))"""


_FEATURE_LEVELS_CTE = """
levels AS (
    SELECT *, grade IN ('very_low', 'low', 'very_high', 'unseen') AS is_problem
    FROM (SELECT id, feature, feature_value, train_q10, train_median, train_q90, grade FROM numbers WHERE x IS NOT NULL
          UNION ALL SELECT id, feature, NULL, NULL, NULL, NULL, finding FROM categories WHERE finding <> 'missing'))"""

_DEFAULT_VALUES_CTE = f"""
defaults AS (
    SELECT id, feature, if(feature_value IS NULL, 'missing', 'zero') AS finding
    FROM {unpivot_sql("products", _RAW_NUMERIC_FEATURES, "DOUBLE")} WHERE coalesce(feature_value, 0) = 0
    UNION ALL SELECT id, 'emb_cluster', 'sentinel' FROM products ANTI JOIN parsed USING (image_embedding))"""

_TOP_PEERS_CTE = """
best_peers AS (
    SELECT own.id, (row_number() OVER (PARTITION BY own.id ORDER BY sum(units) DESC, peer.id))::INT AS peer_rank,
           peer.id AS peer_id, count(*) AS peer_rows, sum(units) AS peer_total
    FROM styled_products own, styled peer
    WHERE own.emb_cluster IN (-1, peer.emb_cluster)
      AND (own.price IS NULL OR peer.price BETWEEN own.price * 0.7::DOUBLE AND own.price * 1.3::DOUBLE)
      AND (own.num_stores IS NULL
           OR peer.num_stores BETWEEN own.num_stores * 0.7::DOUBLE AND own.num_stores * 1.3::DOUBLE)
    GROUP BY own.id, peer.id QUALIFY peer_rank <= 10)"""

_PEER_GAPS_CTE = """
gaps AS (
    SELECT id, production, count(peer_id)::INT AS peers, avg(peer_total) AS peer_mean,
           median(peer_total) AS peer_median, min(peer_total) AS peer_min, max(peer_total) AS peer_max,
           if(peer_mean = 0, 0, 100 * (production - peer_mean) / peer_mean) AS gap_pct,
           CASE WHEN peers = 0 THEN 'no_peers' WHEN round(gap_pct, 6) < -80 THEN 'far_below'
                WHEN round(gap_pct, 6) < -50 THEN 'below' WHEN round(gap_pct, 6) > 50 THEN 'above' ELSE 'ok' END AS tier
    FROM plan LEFT JOIN best_peers USING (id) GROUP BY id, production)"""

NUMERIC_FEATURE_CHECK = build_query(
    "SELECT * EXCLUDE (train_q10, train_q90, x, grade) FROM numbers",
    *_CLEANED_CTES,
    _numeric_check_cte(_RAW_NUMERIC_FEATURES),
)

CATEGORICAL_FEATURE_CHECK = build_query(
    "SELECT * FROM categories",
    *_CLEANED_CTES,
    _categorical_check_cte(_CATEGORICAL_FEATURES),
)

DEFAULT_VALUE_AUDIT = build_query(
    "SELECT *, (count(*) OVER (PARTITION BY id))::INT AS product_findings FROM defaults",
    PRODUCTS,
    PARSED_EMBEDDINGS,
    _DEFAULT_VALUES_CTE,
)

FEATURE_LEVELS = build_query(
    "SELECT * FROM levels",
    *_CLEANED_CTES,
    _numeric_check_cte(_RAW_NUMERIC_FEATURES),
    _categorical_check_cte("family"),
    _FEATURE_LEVELS_CTE,
)

PRICE_STORE_PEERS = build_query(
    """
    SELECT id, production, coalesce(sum(matches), 0)::BIGINT AS peer_rows, count(total) AS peers,
           min(total) AS min_total, quantile_cont(total, 0.1) AS q10, quantile_cont(total, 0.25) AS q25,
           median(total) AS q50, quantile_cont(total, 0.75) AS q75, max(total) AS max_total, avg(total) AS mean_total,
           production < round(q10, 6) AS below_q10
    FROM plan LEFT JOIN (
        SELECT own.id, count(*) AS matches, sum(units) AS total FROM products own, aged peer
        WHERE peer.price BETWEEN own.price * 0.8::DOUBLE AND own.price * 1.2::DOUBLE
          AND peer.num_stores BETWEEN own.num_stores * 0.8::DOUBLE AND own.num_stores * 1.2::DOUBLE
        GROUP BY own.id, peer.id) USING (id)
    GROUP BY id, production""",
    HISTORY_WITH_AGE,
    PRODUCTS,
    SCORED_WEEKS,
    PLAN,
)

CLUSTER_PEER_TOTALS = build_query(
    """
    SELECT id, production, emb_cluster, count(total) AS peers, median(total) AS median_total, avg(total) AS mean_total
    FROM plan JOIN styled_products USING (id)
    LEFT JOIN (SELECT emb_cluster, sum(units) AS total FROM styled WHERE emb_cluster <> -1 GROUP BY emb_cluster, id)
        USING (emb_cluster)
    GROUP BY id, production, emb_cluster""",
    *STYLE_CTES,
    SCORED_WEEKS,
    PLAN,
)

TOP_PEERS = build_query("SELECT * FROM best_peers", *STYLE_CTES, _TOP_PEERS_CTE)

PEER_GAP = build_query(
    "SELECT * FROM gaps",
    *STYLE_CTES,
    SCORED_WEEKS,
    PLAN,
    _TOP_PEERS_CTE,
    _PEER_GAPS_CTE,
)

LOW_FORECAST_ADVICE = build_query(
    """
    SELECT id, production, row_number() OVER (ORDER BY production, id) AS review_order,
           if(id IN (SELECT id FROM categories WHERE finding <> 'seen'), ['fix_categories'], [])
           || if(id IN (SELECT id FROM numbers WHERE finding IN ('missing', 'out_of_range')), ['review_features'], [])
           || if(id IN (SELECT id FROM defaults), ['review_defaults'], [])
           || if(production = 0, ['set_peer_minimum', 'boost_low_forecast'], ['set_feature_minimum', 'check_rounding'])
           || ['use_group_minimums', 'adapt_factor', 'review_training'] AS advice
    FROM plan WHERE production <= 1""",
    *_CLEANED_CTES,
    PARSED_EMBEDDINGS,
    SCORED_WEEKS,
    PLAN,
    _numeric_check_cte(_RAW_NUMERIC_FEATURES),
    _categorical_check_cte(_CATEGORICAL_FEATURES),
    _DEFAULT_VALUES_CTE,
)


def _features_with_finding_sql(table: str, finding: str) -> str:
    return f"""coalesce((SELECT list(feature ORDER BY feature) FROM {table}
                         WHERE {table}.id = plan.id AND finding = '{finding}'), [])"""


DIAGNOSE_LOW_FORECASTS = build_query(
    f"""
    SELECT id, production, unseen_features, outside_features, missing_features,
           if(len(unseen_features) > 0, ['unseen'], []) || if(len(outside_features) > 0, ['outside'], [])
           || if(len(missing_features) > 0, ['missing'], []) || if(life_cycle_length < 5, ['short_life'], [])
           || if(round(velocity_1_3, 6) < (SELECT round(quantile_cont(velocity_1_3, 0.1), 6) FROM past),
                 ['low_velocity'], [])
           || if(round(trend_score, 6) < -0.5, ['negative_trend'], []) AS causes
    FROM (SELECT *, {_features_with_finding_sql("categories", "unseen")} AS unseen_features,
                 {_features_with_finding_sql("numbers", "out_of_range")} AS outside_features,
                 {_features_with_finding_sql("numbers", "missing")} AS missing_features
          FROM plan WHERE production <= 1)
    JOIN coming USING (id)""",
    *_ANCHOR_FEATURE_CTES,
    SCORED_WEEKS,
    PLAN,
    _numeric_check_cte(_ALL_NUMERIC_FEATURES),
    _categorical_check_cte(f"{_CATEGORICAL_FEATURES} emb_cluster"),
)

EXPLAIN_LOW_FORECASTS = build_query(
    """
    SELECT id, production, coalesce(num_weeks, 0) AS num_weeks, total_raw, total_adjusted,
           CASE WHEN total_raw IS NULL THEN ['not_scored'] WHEN round(total_raw, 6) < 0 THEN ['negative_total']
                WHEN round(total_raw, 6) < 0.5 THEN ['tiny_total']
                WHEN round(total_adjusted, 6) < 1.5 THEN ['low_total']
                ELSE [] END
           || if(min_week < 0, ['negative_weeks'], []) || if(round(avg_week, 6) < 0.1, ['low_average'], [])
           || if(patterns.num_weeks < 5, ['short_life'], []) || if(max_week < 0.1, ['all_weeks_small'], []) AS causes,
           (SELECT count(*)::INT FROM levels WHERE levels.id = gaps.id AND is_problem) AS problem_features,
           peer_mean, gap_pct, tier
    FROM gaps LEFT JOIN patterns USING (id) WHERE production <= 1""",
    *_ANCHOR_FEATURE_CTES,
    SCORED_WEEKS,
    PLAN,
    PATTERNS,
    _TOP_PEERS_CTE,
    _PEER_GAPS_CTE,
    _numeric_check_cte(_ALL_NUMERIC_FEATURES),
    _categorical_check_cte("family emb_cluster"),
    _FEATURE_LEVELS_CTE,
)
