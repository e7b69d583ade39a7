"""Building blocks of the DuckDB statements that the tests compare the analyses with.

The statements favour plainness over speed: they work row by row and compare all pairs.
"""

from loomcast.settings import GARMENT_ATTRIBUTES


def build_query(select: str, *named_tables: str) -> str:
    return f"WITH {', '.join(named_tables)} {select}"


# History with non-negative `units` and each row's `age` in weeks.
HISTORY_WITH_AGE = """
aged AS (
    SELECT *, greatest(weekly_sales, 0) AS units,
           (dense_rank() OVER (PARTITION BY id, id_season ORDER BY iso_year, num_week_iso) - 1)::INT AS age
    FROM weekly_history)"""

PRODUCTS = "products AS (SELECT DISTINCT * FROM new_products)"

_NUMBER_PATTERN = r"[ \t\r\n]*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?[ \t\r\n]*"

# The `vector` of each valid embedding text.
PARSED_EMBEDDINGS = rf"""
parsed AS (
    SELECT * FROM (
        SELECT image_embedding,
               TRY_CAST(string_split(regexp_replace(image_embedding, '[\[\] \t\r\n]', '', 'g'), ',') AS DOUBLE[])
                   AS vector
        FROM (SELECT image_embedding FROM weekly_history UNION SELECT image_embedding FROM new_products)
        WHERE regexp_full_match(image_embedding, '[ \t\r\n]*\[{_NUMBER_PATTERN}(,{_NUMBER_PATTERN})*\][ \t\r\n]*'))
    WHERE len(vector) = 128 AND list_count(vector) = 128
      AND isfinite(list_min(vector)) AND isfinite(list_max(vector)))"""

# One vector per origin and id. Needs PARSED.
VECTORS = """
vectors AS (
    SELECT 'history' AS origin, id, count(*) AS row_count, count(*) - count(vector) AS invalid_rows,
           first(vector ORDER BY id_season, iso_year, num_week_iso, image_embedding) FILTER (vector IS NOT NULL)
               AS vector
    FROM weekly_history LEFT JOIN parsed USING (image_embedding) GROUP BY id
    UNION ALL
    SELECT 'new', id, count(*), count(*) - count(vector), any_value(vector)
    FROM new_products LEFT JOIN parsed USING (image_embedding) GROUP BY id)"""

# History rows and new products with their nearest anchor. Needs AGED, PRODUCTS and PARSED.
STYLE_ASSIGNMENTS = """
styles AS (
    SELECT image_embedding, vector, anchor_id, list_distance(vector, anchor_vector) AS distance
    FROM parsed, style_anchors
    QUALIFY row_number() OVER (PARTITION BY image_embedding ORDER BY distance, anchor_id) = 1),
styled AS (
    SELECT aged.*, coalesce(anchor_id, -1) AS emb_cluster, coalesce(distance, -1) AS emb_dist
    FROM aged LEFT JOIN styles USING (image_embedding)),
styled_products AS (
    SELECT products.*, coalesce(anchor_id, -1) AS emb_cluster, coalesce(distance, -1) AS emb_dist
    FROM products LEFT JOIN styles USING (image_embedding))"""

STYLE_CTES = (HISTORY_WITH_AGE, PRODUCTS, PARSED_EMBEDDINGS, STYLE_ASSIGNMENTS)

# Needs STYLED.
VELOCITIES = """
velocities AS (
    SELECT emb_cluster, count(*) FILTER (age < 3) AS early_rows,
           coalesce(avg(units) FILTER (age < 3), (SELECT avg(units) FROM aged WHERE age < 3)) AS velocity_1_3,
           coalesce(avg(units) FILTER (age < 6), (SELECT avg(units) FROM aged WHERE age < 6)) AS cluster_velocity_1_6
    FROM (SELECT anchor_id AS emb_cluster FROM style_anchors UNION SELECT -1) LEFT JOIN styled USING (emb_cluster)
    GROUP BY emb_cluster)"""

PERFORMERS = """
totals AS (SELECT id, sum(greatest(weekly_sales, 0)) AS total_sales FROM weekly_history GROUP BY id),
performers AS (
    SELECT *, round(total_sales, 6) >= round(q80, 6) AS is_top, round(total_sales, 6) <= round(q20, 6) AS is_bottom
    FROM totals, (SELECT quantile_cont(total_sales, 0.2) AS q20, quantile_cont(total_sales, 0.8) AS q80 FROM totals))"""


def _cosine_similarity_sql(left: str, right: str) -> str:
    lengths = (
        f"sqrt(list_dot_product({left}, {left}) * list_dot_product({right}, {right}))"
    )
    return f"coalesce(list_dot_product({left}, {right}) / nullif({lengths}, 0), 0)"


# Needs VECTORS and PERFORMERS.
TRENDS = f"""
centroids AS (
    SELECT list(top ORDER BY place) AS top, list(bottom ORDER BY place) AS bottom
    FROM (SELECT place, avg(coalesce(vector[place], 0)) FILTER (is_top) AS top,
                 avg(coalesce(vector[place], 0)) FILTER (is_bottom) AS bottom
          FROM vectors JOIN performers USING (id), range(1, 129) places(place)
          WHERE origin = 'history' GROUP BY place)),
trends AS (
    SELECT origin, id, {_cosine_similarity_sql("vector", "top")} AS sim_to_top, {_cosine_similarity_sql("vector", "bottom")} AS sim_to_bottom,
           sim_to_top - sim_to_bottom AS trend_score
    FROM vectors, centroids)"""

SCORED_WEEKS = """
weeks AS (
    SELECT DISTINCT id, weeks_since_launch, list_count(member_scores)::INT AS models,
           list_sum(member_scores) / models AS raw, raw * 1.09::DOUBLE AS adjusted
    FROM weekly_scores WHERE list_count(member_scores) > 0)"""


def production_quantity_sql(factor: str = "1.09::DOUBLE") -> str:
    """The aggregate that turns a product's `raw` scores into its production."""
    return f"greatest(round_even(round(greatest({factor} * sum(raw), 0), 6), 0), (max(raw) > 0)::INT)::BIGINT"


# Needs SCORED_WEEKS and PRODUCTS.
PLAN = f"plan AS (SELECT id, {production_quantity_sql()} AS production FROM products LEFT JOIN weeks USING (id) GROUP BY id)"

LATEST_REPORTS = """
winners AS (
    SELECT *, count(*) OVER (PARTITION BY id, id_season, iso_year, num_week_iso) AS reports
    FROM (SELECT DISTINCT * FROM weekly_feed WHERE COLUMNS(*) IS NOT NULL AND num_week_iso BETWEEN 1 AND 53)
    QUALIFY row_number() OVER (
        PARTITION BY id, id_season, iso_year, num_week_iso ORDER BY reported_at DESC, report_id DESC) = 1)"""


def fill_attributes_sql(table: str) -> str:
    """A subquery of the table with filled garment attributes and prints."""
    fills = ", ".join(
        f"""coalesce({name}, if(family IN (SELECT family FROM weekly_history WHERE {name} IS NOT NULL),
                                'MISSING_VALUE', 'NOT_APPLICABLE')) AS {name}"""
        for name in GARMENT_ATTRIBUTES
    )
    return f"(SELECT * REPLACE ({fills}, coalesce(print_type, 'Sin Estampado') AS print_type) FROM {table})"


def unpivot_sql(table: str, features: str, data_type: str, keep: str = "id") -> str:
    """A subquery with one row per row of the table and per feature in a space-separated list."""
    parts = (
        f"SELECT {keep}, '{name}' AS feature, {name}::{data_type} AS feature_value FROM {table}"
        for name in features.split()
    )
    return f"({' UNION ALL '.join(parts)})"


PEAK_FLAGS = "(num_week_iso = 23)::INT AS is_week_23, (num_week_iso IN (47, 48))::INT AS is_black_friday"

STORE_BIN = """CASE WHEN num_stores IS NULL THEN '0-100' WHEN num_stores >= 1100 THEN '1100+'
                    WHEN num_stores >= 0 THEN concat(num_stores // 100 * 100, '-', num_stores // 100 * 100 + 100) END"""
SIZE_BIN = "CASE WHEN num_sizes >= 10 THEN '10+' WHEN num_sizes >= 1 THEN num_sizes::VARCHAR ELSE '1' END"
