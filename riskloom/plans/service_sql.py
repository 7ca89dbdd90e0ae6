"""DuckDB SQL equivalents of the ``service`` plans."""

_NUMBER_PATTERN = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
_PROBABILITY_PAIR_PATTERN = rf"^\[ *\[ *{_NUMBER_PATTERN} +{_NUMBER_PATTERN} *\] *\]$"

REQUEST_SCORES = """
WITH calls AS (
    SELECT DISTINCT call_id, sent_at, try_cast(request_body AS JSON) AS body FROM scoring_calls
), records AS (
    SELECT call_id, sent_at, CASE WHEN json_exists(body, '$.data')
        THEN try_cast(body ->> '$.data' AS JSON) ELSE body END AS record
    FROM calls
), terms AS (
    SELECT call_id, sent_at, feature, weight, (record -> ('$."' || feature || '"')) AS member,
        if(len(json_keys(member)) = 1, (member -> '$.*')[1], member) AS bare,
        CASE WHEN feature = 'intercept' AND json_type(record) = 'OBJECT' THEN 1
            WHEN json_type(bare) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(bare AS DOUBLE)
        END AS number
    FROM records, saved_model
), summed AS (
    SELECT call_id, sent_at, bool_and(coalesce(isfinite(number), false)) AS valid,
        CASE WHEN valid THEN sum(weight * number) END AS z
    FROM terms GROUP BY call_id, sent_at
)
SELECT call_id, sent_at, valid, (z > 0)::INTEGER AS prediction, 1 / (1 + exp(-z)) AS probability
FROM summed
"""

DECODED_RESPONSES = f"""
WITH calls AS (
    SELECT DISTINCT call_id, coalesce(status_code = 200, false) AS succeeded,
        CASE WHEN status_code = 200 THEN try_cast(response_body AS JSON) END AS body
    FROM scoring_calls
)
SELECT call_id, succeeded,
    CASE (body -> '$.prediction')::VARCHAR WHEN '"0"' THEN 0 WHEN '"1"' THEN 1 END AS prediction,
    try_cast(regexp_extract(body ->> '$.probability', '{_PROBABILITY_PAIR_PATTERN}', 1) AS DOUBLE) AS probability_0,
    try_cast(regexp_extract(body ->> '$.probability', '{_PROBABILITY_PAIR_PATTERN}', 2) AS DOUBLE) AS probability_1
FROM calls
"""

DECISION_AGREEMENT = f"""
SELECT coalesce(theirs.prediction, -1) AS remote_prediction,
    coalesce(ours.prediction, -1) AS local_prediction, count(*) AS calls
FROM ({DECODED_RESPONSES}) AS theirs JOIN ({REQUEST_SCORES}) AS ours USING (call_id) GROUP BY ALL
"""
