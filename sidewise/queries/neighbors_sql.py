"""DuckDB reference SQL for the exact ``neighbors`` queries, using brute-force search."""

from sidewise.queries import shared_sql as shared
from sidewise.queries.preparation_sql import scaled_cte
from sidewise.queries.shared_sql import statement


def _nearest_neighbors_cte(candidate_filter: str) -> str:
    return f"""
    {shared.FLAT_DIFFERENCES}, {scaled_cte("leads", candidate_filter)},
    points AS (
        SELECT split, match_id_hash, label, list(value ORDER BY feature) AS point
        FROM scaled GROUP BY ALL
    ),
    nearest AS (
        SELECT q.match_id_hash, c.match_id_hash AS neighbor_id, c.label,
            list_distance(q.point, c.point) AS distance,
            row_number() OVER (
                PARTITION BY q.match_id_hash ORDER BY round(distance * distance, 9), neighbor_id
            )::INT AS neighbor_rank
        FROM (FROM points WHERE split = 'test') q, (FROM points WHERE {candidate_filter}) c
        QUALIFY neighbor_rank <= 100
    )"""


NEAREST_NEIGHBORS = statement(
    _nearest_neighbors_cte("split = 'train'"),
    "SELECT match_id_hash, neighbor_rank, neighbor_id, distance FROM nearest",
)

NEIGHBOR_VOTE = statement(
    _nearest_neighbors_cte("label IS NOT NULL"),
    """
    SELECT match_id_hash, count(label)::INT AS neighbors, avg(label) AS radiant_win_prob
    FROM test_features LEFT JOIN nearest USING (match_id_hash) GROUP BY ALL""",
)
