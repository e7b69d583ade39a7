"""DuckDB SQL reference implementations of the `demand` queries."""

from loomcast.queries.shared_sql import (
    HISTORY_WITH_AGE,
    PERFORMERS,
    PRODUCTS,
    VELOCITIES,
    STYLE_CTES,
    build_query,
)

# Requires HISTORY_WITH_AGE.
PRODUCT_SALES = """
product_sales AS (
    SELECT id, count(*) AS row_count, sum(units) AS total_sales, avg(units) AS mean_sales,
           median(units) AS median_sales, avg(units) FILTER (age < 3) AS velocity_1_3
    FROM aged GROUP BY id)"""

# Cluster statistics CTEs. Requires a `styled` CTE of history rows with cluster assignments.
CLUSTER_TABLES = """
seasons AS (
    SELECT emb_cluster, id_season, avg(units) AS season_mean,
           lag(season_mean) OVER (PARTITION BY emb_cluster ORDER BY id_season) AS previous_mean,
           if(previous_mean > 0, (season_mean - previous_mean) / previous_mean, (season_mean > 0)::DOUBLE)
               AS cluster_season_growth
    FROM styled GROUP BY emb_cluster, id_season),
clusters AS (
    SELECT emb_cluster, count(*) AS row_count, count(DISTINCT id) AS cluster_popularity,
           if(min(age) = max(age), 0, regr_slope(units, age)) AS cluster_demand_slope, avg(units) AS cluster_mean
    FROM styled GROUP BY emb_cluster),
last_seasons AS (
    SELECT this.emb_cluster, this.id_season, this.season_mean, earlier.season_mean IS NOT NULL AS has_previous,
           coalesce(earlier.season_mean, cluster_mean) AS cluster_demand_last_season
    FROM seasons this JOIN clusters USING (emb_cluster)
    LEFT JOIN seasons earlier ON earlier.emb_cluster = this.emb_cluster AND earlier.id_season = this.id_season - 1),
year_means AS (
    SELECT emb_cluster, iso_year, abs(id_season % 2) AS season_type, count(*) AS row_count, avg(units) AS mean_sales
    FROM styled GROUP BY ALL),
years AS (
    SELECT this.*, earlier.mean_sales AS previous_mean,
           if(previous_mean > 0, (this.mean_sales - previous_mean) / previous_mean, 0) AS cluster_yoy_change
    FROM year_means this LEFT JOIN year_means earlier
      ON (earlier.emb_cluster, earlier.season_type, earlier.iso_year + 1)
       = (this.emb_cluster, this.season_type, this.iso_year)),
curves AS (
    SELECT emb_cluster, age AS weeks_since_launch, count(*) AS row_count, avg(units) AS mean_sales,
           first_value(age) OVER (PARTITION BY emb_cluster ORDER BY round(mean_sales, 9) DESC, age) AS cluster_peak_week
    FROM styled GROUP BY emb_cluster, age)"""

# Requires CLUSTER_TABLES, VELOCITIES and the `styled_products` CTE.
CLUSTER_FEATURES_SELECT = """
    SELECT id, emb_cluster, velocity_1_3, cluster_velocity_1_6,
           coalesce(season_mean, cluster_mean, (SELECT avg(units) FROM aged)) AS cluster_demand_last_season,
           coalesce(cluster_demand_slope, 0) AS cluster_demand_slope,
           coalesce(cluster_popularity, 0) AS cluster_popularity,
           coalesce(cluster_season_growth, 0) AS cluster_season_growth, coalesce(change, 0) AS cluster_yoy_change,
           coalesce(cluster_peak_week, 10) AS cluster_peak_week
    FROM (SELECT id, emb_cluster FROM styled_products)
    JOIN velocities USING (emb_cluster)
    LEFT JOIN clusters USING (emb_cluster)
    LEFT JOIN (SELECT * FROM seasons WHERE id_season = (SELECT max(id_season) FROM aged)) USING (emb_cluster)
    LEFT JOIN (SELECT DISTINCT emb_cluster, cluster_peak_week FROM curves) USING (emb_cluster)
    LEFT JOIN (SELECT emb_cluster, avg(years.cluster_yoy_change) AS change
               FROM styled JOIN years USING (emb_cluster, iso_year)
               WHERE season_type = abs(id_season % 2) AND id_season = (SELECT max(id_season) FROM aged)
               GROUP BY emb_cluster) USING (emb_cluster)"""

_FAMILY_TABLES = """
family_seasons AS (
    SELECT family, id_season, avg(units) AS demand, avg(units) FILTER (age < 3) AS pace,
           row_number() OVER (PARTITION BY family ORDER BY id_season DESC) AS seasons_back
    FROM aged GROUP BY family, id_season),
families AS (SELECT family, avg(units) AS demand, avg(units) FILTER (age < 3) AS pace FROM aged GROUP BY family),
looking_back AS (
    SELECT this.family, this.id_season, coalesce(earlier.demand, families.demand) AS family_demand_mean_last_season,
           coalesce(earlier.pace, families.pace, (SELECT avg(units) FROM aged)) AS family_velocity_1_3_last_season
    FROM family_seasons this JOIN families USING (family)
    LEFT JOIN family_seasons earlier ON earlier.family = this.family AND earlier.id_season = this.id_season - 1),
family_trends AS (
    SELECT family, count(*)::INT AS seasons_used, max(id_season) AS last_season,
           if(seasons_used = 1, 0, -regr_slope(demand, seasons_back)) AS family_demand_trend
    FROM family_seasons WHERE seasons_back <= 4 GROUP BY family)"""

PRODUCT_SALES_STATS = build_query(
    "SELECT * FROM product_sales", HISTORY_WITH_AGE, PRODUCT_SALES
)
TOP_BOTTOM_PERFORMERS = build_query("SELECT * FROM performers", PERFORMERS)

CLUSTER_VELOCITY = build_query("SELECT * FROM velocities", *STYLE_CTES, VELOCITIES)
CLUSTER_DEMAND_LAST_SEASON = build_query(
    "SELECT * FROM last_seasons", *STYLE_CTES, CLUSTER_TABLES
)
CLUSTER_SEASON_GROWTH = build_query(
    "SELECT * FROM seasons", *STYLE_CTES, CLUSTER_TABLES
)
CLUSTER_YOY_CHANGE = build_query("SELECT * FROM years", *STYLE_CTES, CLUSTER_TABLES)
CLUSTER_LIFE_CURVE = build_query("SELECT * FROM curves", *STYLE_CTES, CLUSTER_TABLES)
CLUSTER_DEMAND_SLOPE = build_query(
    "SELECT * EXCLUDE (cluster_mean) FROM clusters", *STYLE_CTES, CLUSTER_TABLES
)
NEW_PRODUCT_CLUSTER_FEATURES = build_query(
    CLUSTER_FEATURES_SELECT, *STYLE_CTES, VELOCITIES, CLUSTER_TABLES
)

FAMILY_LAST_SEASON = build_query(
    "SELECT * FROM looking_back", HISTORY_WITH_AGE, _FAMILY_TABLES
)
FAMILY_DEMAND_TREND = build_query(
    "SELECT * FROM family_trends", HISTORY_WITH_AGE, _FAMILY_TABLES
)

NEW_PRODUCT_FAMILY_FEATURES = build_query(
    """
    SELECT id, family,
           CASE WHEN latest.id_season IS NOT NULL THEN 'latest' WHEN demand IS NOT NULL THEN 'family' ELSE 'overall' END
               AS basis,
           coalesce(family_velocity_1_3_last_season, pace, overall) AS family_velocity_1_3_last_season,
           coalesce(family_demand_mean_last_season, demand, overall) AS family_demand_mean_last_season,
           if(basis = 'latest', family_demand_trend, 0) AS family_demand_trend
    FROM (SELECT id, family, (SELECT avg(units) FROM aged) AS overall FROM products)
    LEFT JOIN (SELECT * FROM looking_back WHERE id_season = (SELECT max(id_season) FROM aged)) latest USING (family)
    LEFT JOIN families USING (family)
    LEFT JOIN family_trends USING (family)""",
    HISTORY_WITH_AGE,
    PRODUCTS,
    _FAMILY_TABLES,
)
