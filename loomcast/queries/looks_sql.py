"""DuckDB SQL reference implementations of the `looks` queries."""

from loomcast.queries.demand_sql import PRODUCT_SALES
from loomcast.queries.shared_sql import (
    HISTORY_WITH_AGE,
    PARSED_EMBEDDINGS,
    PERFORMERS,
    PRODUCTS,
    TRENDS,
    VECTORS,
    STYLE_CTES,
    build_query,
)

PRODUCT_VECTORS = build_query(
    "SELECT * RENAME (vector AS embedding) FROM vectors", PARSED_EMBEDDINGS, VECTORS
)

NEAREST_STYLE = build_query(
    """
    SELECT DISTINCT origin, id, coalesce(anchor_id, -1) AS emb_cluster, coalesce(distance, -1) AS emb_dist
    FROM vectors LEFT JOIN styles USING (vector)""",
    *STYLE_CTES,
    VECTORS,
)

STANDARDIZE_EMBEDDINGS = build_query(
    """
    SELECT origin, id, list((vector[place] - coalesce(mean, 0)) / coalesce(deviation, 1) ORDER BY place)
                           FILTER (vector IS NOT NULL) AS scaled
    FROM vectors, (range(1, 129) places(place) LEFT JOIN moments USING (place)) GROUP BY origin, id""",
    PARSED_EMBEDDINGS,
    VECTORS,
    """moments AS (
        SELECT place, avg(entry) AS mean, if(min(entry) = max(entry), 1, stddev_pop(entry)) AS deviation
        FROM (SELECT unnest(vector) AS entry, generate_subscripts(vector, 1) AS place
              FROM weekly_history JOIN parsed USING (image_embedding))
        GROUP BY place)""",
)

TREND_SCORES = build_query(
    "SELECT * FROM trends", PARSED_EMBEDDINGS, VECTORS, PERFORMERS, TRENDS
)


def neighbors_cte(origin: str) -> str:
    """Build CTEs for the ten nearest historical neighbours of each product from `origin`. Requires VECTORS."""
    return f"""
    usable AS (SELECT * FROM vectors WHERE list_min(vector) < 0 OR list_max(vector) > 0),
    neighbors AS (
        SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(similarity, 9) DESC, neighbor_id))::INT
                   AS neighbor_rank, neighbor_id, similarity
        FROM (SELECT one.id, other.id AS neighbor_id, list_cosine_similarity(one.vector, other.vector) AS similarity
              FROM usable one, usable other
              WHERE one.origin = '{origin}' AND other.origin = 'history' AND (one.origin = 'new' OR one.id <> other.id))
        QUALIFY neighbor_rank <= 10)"""


SIMILAR_PRODUCTS = build_query(
    "SELECT * FROM neighbors", PARSED_EMBEDDINGS, VECTORS, neighbors_cte("history")
)
SIMILAR_PRODUCTS_FOR_NEW = build_query(
    "SELECT * FROM neighbors", PARSED_EMBEDDINGS, VECTORS, neighbors_cte("new")
)

# Requires HISTORY_WITH_AGE, PRODUCT_SALES and neighbors_cte("history").
AVERAGED_DEMAND_SELECT = """
    SELECT own.id, count(neighbor_id)::INT AS neighbors,
           coalesce(avg(other.mean_sales), (SELECT avg(units) FROM aged)) AS similar_product_demand_mean,
           coalesce(median(other.median_sales), (SELECT median(units) FROM aged)) AS similar_product_demand_median,
           coalesce(avg(other.velocity_1_3), (SELECT avg(units) FROM aged WHERE age < 3))
               AS similar_product_velocity_1_3
    FROM product_sales own LEFT JOIN neighbors USING (id) LEFT JOIN product_sales other ON other.id = neighbor_id
    GROUP BY own.id"""

# Requires HISTORY_WITH_AGE, PRODUCTS and neighbors_cte("new").
POOLED_DEMAND_SELECT = """
    SELECT products.id, count(DISTINCT neighbor_id)::INT AS neighbors,
           coalesce(avg(units), (SELECT avg(units) FROM aged)) AS similar_product_demand_mean,
           coalesce(median(units), (SELECT median(units) FROM aged)) AS similar_product_demand_median,
           coalesce(avg(units) FILTER (age < 3), (SELECT avg(units) FROM aged WHERE age < 3))
               AS similar_product_velocity_1_3
    FROM products LEFT JOIN neighbors USING (id) LEFT JOIN aged ON aged.id = neighbor_id
    GROUP BY products.id"""

SIMILAR_DEMAND_HISTORY = build_query(
    AVERAGED_DEMAND_SELECT,
    HISTORY_WITH_AGE,
    PRODUCT_SALES,
    PARSED_EMBEDDINGS,
    VECTORS,
    neighbors_cte("history"),
)
SIMILAR_DEMAND_NEW = build_query(
    POOLED_DEMAND_SELECT,
    HISTORY_WITH_AGE,
    PRODUCTS,
    PARSED_EMBEDDINGS,
    VECTORS,
    neighbors_cte("new"),
)
