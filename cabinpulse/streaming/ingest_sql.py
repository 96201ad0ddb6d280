"""DuckDB reference queries for the final results of the ``ingest`` jobs."""

from cabinpulse.plans.common_sql import DISTINCT_MESSAGES
from cabinpulse.plans.ingest_sql import ANSWER_OUTCOME, TYPED_ANSWERS
from cabinpulse.plans.scorecards_sql import margins

FEED_INGEST = f"""
    WITH judged AS (SELECT *, {ANSWER_OUTCOME} AS outcome FROM {DISTINCT_MESSAGES})
    SELECT message_id, response_id, outcome, {TYPED_ANSWERS} FROM judged WHERE outcome = 'loaded'
    UNION ALL BY NAME
    SELECT message_id, response_id, outcome FROM judged WHERE outcome <> 'loaded'"""

FEED_PREDICTIONS = f"""
    SELECT id AS message_id, scorecard_id, response_id, margin, (margin > 0)::INTEGER AS prediction
    FROM {margins(DISTINCT_MESSAGES, "message_id")}"""
