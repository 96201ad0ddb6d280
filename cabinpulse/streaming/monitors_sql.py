"""DuckDB reference queries for the final results of the ``monitors`` jobs."""

from cabinpulse.plans.common_sql import (
    LABEL,
    DISTINCT_MESSAGES,
    unpivot_ratings,
    code,
    explode_cohorts,
)
from cabinpulse.plans.score_log_sql import CONFUSION_CELLS, RATES, SCORES

CURRENT_VERSIONS = """(
    SELECT * FROM response_feed
    QUALIFY row_number() OVER (
        PARTITION BY response_id ORDER BY submitted_at DESC NULLS LAST, message_id DESC) = 1)"""

CURRENT_COHORTS = f"""
    SELECT cohort, count(*) AS n_responses, count(*) FILTER ({LABEL} = 1) AS n_satisfied,
        avg({LABEL}) AS satisfied_share
    FROM {explode_cohorts(CURRENT_VERSIONS)}
    GROUP BY cohort"""

COHORT_DAILY = f"""
    SELECT cohort, submitted_at::DATE AS submitted_day, count(*) AS n_messages,
        count(*) FILTER ({LABEL} = 1) AS n_satisfied,
        count(*) FILTER (received_at > submitted_at + INTERVAL 24 HOURS) AS n_late,
        avg({LABEL}) AS satisfied_share
    FROM {explode_cohorts(DISTINCT_MESSAGES)}
    WHERE submitted_at IS NOT NULL
    GROUP BY cohort, submitted_day"""

FEED_VOCABULARY = f"""
    SELECT feature, value, count(*) AS n, {code("feature")} AS code,
        min(received_at)::DATE AS first_day
    FROM {unpivot_ratings(DISTINCT_MESSAGES)}
    GROUP BY feature, value"""

DAILY_METRICS = f"""
    SELECT scorer, scored_at::DATE AS scored_day, count(*) AS n, {CONFUSION_CELLS}, {RATES}
    FROM (SELECT DISTINCT * FROM {SCORES})
    GROUP BY scorer, scored_day"""
