"""DuckDB SQL reference queries for `profiling`."""

from loomcast.queries.shared_sql import (
    HISTORY_WITH_AGE,
    PRODUCTS,
    SIZE_BIN,
    STORE_BIN,
    unpivot_sql,
    build_query,
)
from loomcast.sources import schemas

_NUMERIC_COLUMNS = "num_stores num_sizes life_cycle_length price weekly_sales"
_CATEGORICAL_COLUMNS = "family fabric length_type silhouette_type neck_lapel_type sleeve_length_type print_type color_name"

EXPLORE_HISTORY = build_query(
    """
    SELECT feature, count(*) AS row_count, count(*) - count(x) AS null_count, count(DISTINCT x) AS distinct_count,
           avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, q25, median(x) AS q50, q75,
           max(x) AS max_value, min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS outlier_count
    FROM (SELECT *, round(x, 6) BETWEEN round(q25 - 1.5 * (q75 - q25), 6)
                                    AND round(q75 + 1.5 * (q75 - q25), 6) AS inside
          FROM numbers JOIN quartiles USING (feature))
    GROUP BY feature, q25, q75""",
    f"numbers AS (SELECT feature, feature_value AS x FROM {unpivot_sql('weekly_history', _NUMERIC_COLUMNS, 'DOUBLE')})",
    """quartiles AS (
        SELECT feature, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75 FROM numbers GROUP BY feature)""",
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count({column}) AS filled_count,
               count(DISTINCT {column}) AS distinct_count
        FROM {table}"""
    for table, schema in (
        ("weekly_history", schemas.HISTORY),
        ("new_products", schemas.CATALOGUE),
    )
    for column in schema.names
)

CATEGORY_DOMAINS = build_query(
    """
    SELECT feature, name AS feature_value, count(*) FILTER (is_past) AS history_rows,
           100 * history_rows / (SELECT count(*) FROM weekly_history) AS history_pct,
           count(*) FILTER (NOT is_past) AS new_count, history_rows = 0 AS unseen,
           row_number() OVER (PARTITION BY feature ORDER BY history_rows DESC, name) = 1 AS is_mode
    FROM (SELECT is_past, feature, coalesce(feature_value, 'MISSING') AS name FROM uses) GROUP BY feature, name""",
    PRODUCTS,
    f"""uses AS ({unpivot_sql("weekly_history", _CATEGORICAL_COLUMNS, "VARCHAR", keep="true AS is_past")}
                 UNION ALL {unpivot_sql("products", _CATEGORICAL_COLUMNS, "VARCHAR", keep="false")})""",
)

SEASON_OVERVIEW = build_query(
    """
    SELECT coalesce(id_season::VARCHAR, 'all') AS season, count(*) AS row_count, count(DISTINCT id) AS products,
           count(*) FILTER (weekly_sales < 0) AS negative_rows, count(*) FILTER (num_week_iso = 23) AS week_23_rows,
           count(*) FILTER (num_week_iso IN (47, 48)) AS black_friday_rows, avg(units) AS mean_sales,
           median(units) AS median_sales, max(units) AS max_sales, avg(units) FILTER (age < 3) AS velocity_1_3
    FROM aged GROUP BY ROLLUP (id_season)""",
    HISTORY_WITH_AGE,
)


def histogram_sql(table: str, column: str) -> str:
    """Build a histogram query for an integer column, using 50 equal-width bins."""
    return f"""
    SELECT bin::INT AS bin_no, low + bin * (high - low) / 50 AS bin_start,
           low + (bin + 1) * (high - low) / 50 AS bin_end,
           count(*) FILTER (50 * ({column} - low) >= bin * (high - low)
                            AND (50 * ({column} - low) < (bin + 1) * (high - low) OR bin = 49)) AS row_count
    FROM {table}, range(50) bins(bin),
         (SELECT if(min({column}) = max({column}), 0.5, 0)::DOUBLE AS margin,
                 min({column}) - margin AS low, max({column}) + margin AS high FROM {table})
    WHERE {column} IS NOT NULL GROUP BY bin, low, high"""


STORE_COUNT_HISTOGRAM = histogram_sql("weekly_history", "num_stores")

SALES_BY_BIN = build_query(
    """
    SELECT feature, bin_label, bin_no, count(weekly_sales) AS row_count,
           coalesce(100 * row_count / nullif(sum(row_count) OVER (PARTITION BY feature), 0), 0) AS row_pct,
           avg(weekly_sales) AS mean_sales, median(weekly_sales) AS median_sales
    FROM bins LEFT JOIN binned USING (feature, bin_label) GROUP BY feature, bin_label, bin_no""",
    f"""bins AS (
        SELECT 'num_stores' AS feature, {STORE_BIN} AS bin_label, (num_stores // 100)::INT AS bin_no
        FROM range(0, 1200, 100) counts(num_stores)
        UNION ALL SELECT 'num_sizes', {SIZE_BIN}, (num_sizes - 1)::INT FROM range(1, 11) counts(num_sizes))""",
    f"""binned AS (
        SELECT 'num_stores' AS feature, {STORE_BIN} AS bin_label, weekly_sales FROM weekly_history
        UNION ALL SELECT 'num_sizes', {SIZE_BIN}, weekly_sales FROM weekly_history)""",
)

SALES_BY_STORE_COUNT = build_query(
    """
    SELECT num_stores, count(*) AS row_count, count(DISTINCT id) AS products,
           100 * row_count / (SELECT count(*) FROM binned) AS row_pct, avg(weekly_sales) AS mean_sales,
           median(weekly_sales) AS median_sales, bin_label, bin_mean_sales
    FROM binned
    LEFT JOIN (SELECT bin_label, avg(weekly_sales) AS bin_mean_sales FROM binned GROUP BY 1) USING (bin_label)
    WHERE num_stores IS NOT NULL GROUP BY num_stores, bin_label, bin_mean_sales""",
    f"binned AS (SELECT id, num_stores, weekly_sales, {STORE_BIN} AS bin_label FROM weekly_history)",
)
