"""DuckDB SQL reference queries for `preparation`."""

from loomcast.queries.shared_sql import (
    HISTORY_WITH_AGE,
    PEAK_FLAGS,
    PRODUCTS,
    SIZE_BIN,
    STORE_BIN,
    fill_attributes_sql,
    unpivot_sql,
    build_query,
)
from loomcast.settings import GARMENT_ATTRIBUTES

_IS_FALL = "(id_season % 2 = 0)::INT AS is_fall"
_DROPPED_COLUMNS = "heel_shape_type, toecap_type, archetype, color_rgb, image_embedding"

ATTRIBUTE_APPLICABILITY = f"""
    SELECT family, feature AS attribute, count(*) AS row_count, count(feature_value) AS filled_rows,
           filled_rows > 0 AS applicable, if(applicable, 'MISSING_VALUE', 'NOT_APPLICABLE') AS fill_value
    FROM {unpivot_sql("weekly_history", " ".join(GARMENT_ATTRIBUTES), "VARCHAR", keep="family")}
    GROUP BY family, feature"""

CLEAN_NEW_PRODUCTS = build_query(
    f"SELECT * EXCLUDE ({_DROPPED_COLUMNS}), {_IS_FALL} FROM {fill_attributes_sql('products')}",
    PRODUCTS,
)

LAUNCH_WEEKS = build_query(
    f"""
    SELECT id, id_season, iso_year, num_week_iso, count(*) AS row_count, age AS weeks_since_launch,
           (dense_rank() OVER (PARTITION BY id, id_season ORDER BY num_week_iso) - 1)::INT AS week_number_rank,
           {_IS_FALL}, {PEAK_FLAGS}
    FROM aged GROUP BY id, id_season, iso_year, num_week_iso, age""",
    HISTORY_WITH_AGE,
)

_FIRST_VALUES = ", ".join(
    f"first({column} ORDER BY id_season, iso_year, num_week_iso, {column}) FILTER ({column} IS NOT NULL) AS {column}"
    for column in "family fabric length_type print_type color_name price num_stores num_sizes life_cycle_length".split()
)

PRODUCT_MASTER = f"""
    SELECT id, count(*) AS row_count, count(DISTINCT id_season)::INT AS seasons, min(id_season) AS first_season,
           {_FIRST_VALUES}
    FROM weekly_history GROUP BY id"""

COLOR_CODES = build_query(
    """
    SELECT name AS color_name, coalesce(code, (SELECT code FROM past WHERE name = 'UNKNOWN'), 0) AS color_code,
           code IS NOT NULL AS seen, coalesce(uses, 0) AS history_rows, coalesce(ids, 0) AS new_count
    FROM past FULL JOIN coming USING (name)""",
    """past AS (
        SELECT name, count(*) AS uses, (row_number() OVER (ORDER BY name) - 1)::INT AS code
        FROM (SELECT coalesce(color_name, 'UNKNOWN') AS name FROM weekly_history) GROUP BY name)""",
    """coming AS (
        SELECT coalesce(color_name, 'UNKNOWN') AS name, count(DISTINCT id) AS ids FROM new_products GROUP BY name)""",
)

SALES_LAGS = build_query(
    """
    SELECT id, id_season, row_no, iso_year, num_week_iso, units AS weekly_sales,
           lag(units, 1, 0) OVER run AS lag1, lag(units, 2, 0) OVER run AS lag2,
           lag(units, 3, 0) OVER run AS lag3, lag(units, 4, 0) OVER run AS lag4,
           coalesce(avg(units) OVER (run ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS lag_mean4,
           avg(units) OVER (PARTITION BY id) AS avg_sales_id
    FROM (SELECT *, (row_number() OVER (PARTITION BY id, id_season ORDER BY age, units))::INT AS row_no FROM aged)
    WINDOW run AS (PARTITION BY id, id_season ORDER BY row_no)""",
    HISTORY_WITH_AGE,
)

_PLANNED_WEEKS = """
planned AS (
    SELECT products.*, week::INT AS weeks_since_launch FROM products, range(1, 31) weeks(week)
    WHERE week = 1 OR week <= coalesce(life_cycle_length, 30))"""

EXPAND_LIFE_CYCLE_WEEKS = build_query(
    f"""
    SELECT id, weeks_since_launch,
           coalesce(weekofyear(launch + 7 * (weeks_since_launch - 1)), 0)::INT AS num_week_iso, {PEAK_FLAGS},
           coalesce((SELECT avg(units) FROM aged WHERE aged.id = dated.id), 0) AS avg_sales_id
    FROM dated""",
    HISTORY_WITH_AGE,
    PRODUCTS,
    _PLANNED_WEEKS,
    r"dated AS (SELECT *, TRY_CAST(regexp_extract(phase_in, '^\d{4}-\d{2}-\d{2}') AS DATE) AS launch FROM planned)",
)

_PRODUCT_FEATURES = f"""
    family, coalesce(fabric, 'MISSING') AS fabric, length_type, silhouette_type, neck_lapel_type, sleeve_length_type,
    print_type, price, life_cycle_length, has_plus_sizes::INT AS has_plus_sizes,
    coalesce({STORE_BIN}, 'UNKNOWN') AS num_stores_bin, {SIZE_BIN} AS num_sizes_bin"""

TRAINING_MATRIX = build_query(
    f"""
    SELECT id, id_season,
           CASE WHEN id_season BETWEEN 86 AND 88 THEN 'train' WHEN id_season = 89 THEN 'validation' ELSE 'other' END
               AS fold,
           units AS weekly_sales, iso_year, age AS weeks_since_launch, {PEAK_FLAGS}, {_PRODUCT_FEATURES}
    FROM {fill_attributes_sql("aged")}""",
    HISTORY_WITH_AGE,
)

SCORING_MATRIX = build_query(
    f"""
    SELECT id, 0 AS iso_year, weeks_since_launch, 0 AS is_week_23, 0 AS is_black_friday, {_PRODUCT_FEATURES}
    FROM {fill_attributes_sql("planned")}""",
    PRODUCTS,
    _PLANNED_WEEKS,
)

BUILD_RGB_FEATURES = build_query(
    f"""
    SELECT * EXCLUDE ({_DROPPED_COLUMNS}, units, age, channels)
             REPLACE (units AS weekly_sales, greatest(weekly_demand, 0) AS weekly_demand),
           {_IS_FALL}, age AS weeks_since_launch, channels[1] / 255 AS r, channels[2] / 255 AS g, channels[3] / 255 AS b
    FROM {fill_attributes_sql("colored")}""",
    HISTORY_WITH_AGE,
    r"""colored AS (
        SELECT *, CASE WHEN regexp_matches(color_rgb || ',', '^( *[-+]?(\d+\.?\d*|\.\d+) *,){3}')
                       THEN TRY_CAST(string_split(color_rgb, ',')[1:3] AS DOUBLE[]) END AS channels
        FROM aged)""",
)
