"""Exact, brute-force DuckDB SQL equivalents of the ``rebalancing`` plans, for small tables only."""

from riskloom.plans.model_inputs_sql import MODEL_INPUT_VECTORS

_FEATURE_DIFFERENCES = [
    f"(a.features[{dim}] - b.features[{dim}])" for dim in range(1, 11)
]
_EUCLIDEAN_DISTANCE = (
    f"sqrt({' + '.join(f'{diff} * {diff}' for diff in _FEATURE_DIFFERENCES)})"
)


def _nearest_neighbours_cte(k: int, condition: str = "true") -> str:
    return f"""
    WITH points AS (SELECT * FROM ({MODEL_INPUT_VECTORS}) WHERE {condition}), nearest AS (
        SELECT a.sk_id_curr, b.sk_id_curr AS neighbour_id, a.target = b.target AS agrees,
            {_EUCLIDEAN_DISTANCE} AS distance,
            row_number() OVER (PARTITION BY a.sk_id_curr ORDER BY distance, neighbour_id)::INTEGER
                AS neighbour_rank
        FROM points AS a JOIN points AS b ON a.sk_id_curr != b.sk_id_curr
        QUALIFY neighbour_rank <= {k}
    )"""


DEFAULTER_NEIGHBOURS = f"""
{_nearest_neighbours_cte(5, "target = 1")} SELECT sk_id_curr, neighbour_rank, neighbour_id, distance FROM nearest
"""

TOMEK_LINKS = f"""
{_nearest_neighbours_cte(1)}
SELECT points.sk_id_curr AS defaulted_id, there.neighbour_id AS repaid_id, there.distance
FROM points JOIN nearest AS there USING (sk_id_curr) JOIN nearest AS back
    ON back.sk_id_curr = there.neighbour_id AND back.neighbour_id = there.sk_id_curr
WHERE target = 1 AND NOT there.agrees
"""

EDITED_APPLICATIONS = f"""
{_nearest_neighbours_cte(3)}
SELECT sk_id_curr, target, (count(*) FILTER (agrees))::INTEGER AS agreeing,
    coalesce(bool_and(agrees), true) AS kept
FROM points LEFT JOIN nearest USING (sk_id_curr) GROUP BY sk_id_curr, target
"""
