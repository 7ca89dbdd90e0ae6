"""DuckDB reference queries for the final output of streaming jobs that have no batch equivalent."""

from riskloom.plans.portfolio_sql import OUTCOME_BREAKDOWN
from riskloom.plans.service_sql import DECODED_RESPONSES

DAILY_RESPONSES = f"""
SELECT call_date, count(*) AS calls, count(*) FILTER (NOT succeeded) AS failed_calls,
    count(*) FILTER (prediction = 0) AS predicted_repaid,
    count(*) FILTER (prediction = 1) AS predicted_default
FROM ({DECODED_RESPONSES}) JOIN (
    SELECT DISTINCT call_id, make_timestamp(epoch_us(sent_at))::DATE AS call_date FROM scoring_calls
) USING (call_id)
GROUP BY call_date
"""

OUTCOME_COUNTS = f"SELECT result, applications FROM ({OUTCOME_BREAKDOWN})"
