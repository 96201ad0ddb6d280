"""DuckDB SQL equivalents of the ``encoding`` jobs."""

from cabinpulse.plans.common_sql import (
    COMPLETE_RESPONSES,
    IS_TRAIN,
    LABEL,
    DISTINCT_MESSAGES,
    STORED_CODES,
    unpivot_ratings,
    code,
    for_each_rating,
    explode_cohorts,
)
from cabinpulse.survey import RATINGS

CATEGORY_VOCABULARY = f"""
    SELECT cohort, feature, value, count(*) AS n, {code("cohort, feature")} AS code
    FROM {unpivot_ratings(explode_cohorts("survey_responses"))}
    GROUP BY cohort, feature, value"""

CATEGORY_ENCODE = f"""
    SELECT message_id,
        {for_each_rating("(max(code) FILTER (feature = '{0}'))::DOUBLE AS {0}_indexed")},
        ({len(RATINGS)} - count(value))::INTEGER AS n_null,
        (count(value) - count(code))::INTEGER AS n_unseen
    FROM {DISTINCT_MESSAGES}
    LEFT JOIN {unpivot_ratings(DISTINCT_MESSAGES)} USING (message_id)
    LEFT JOIN {STORED_CODES} USING (feature, value)
    GROUP BY message_id"""

ASSEMBLE_FEATURES = f"""
    WITH cells AS (
        SELECT cohort, response_id, {LABEL} AS label, feature, value
        FROM {unpivot_ratings(explode_cohorts(COMPLETE_RESPONSES))}),
    codes AS (
        SELECT cohort, feature, value, {code("cohort, feature")} AS code
        FROM cells GROUP BY cohort, feature, value)
    SELECT cohort, response_id, label,
        list(code::DOUBLE ORDER BY list_position({list(RATINGS)}, feature)) AS features
    FROM cells JOIN codes USING (cohort, feature, value)
    GROUP BY cohort, response_id, label"""

TRAIN_ONLY_VOCABULARY = f"""
    WITH counts AS (
        SELECT cohort, feature, value,
            count(*) FILTER ({IS_TRAIN}) AS n_train, count(*) FILTER (NOT {IS_TRAIN}) AS n_test
        FROM {unpivot_ratings(explode_cohorts(COMPLETE_RESPONSES))}
        GROUP BY cohort, feature, value),
    overall AS (SELECT *, {code("cohort, feature", "n_train + n_test")} AS code_all FROM counts),
    trained AS (
        SELECT cohort, feature, value, {code("cohort, feature", "n_train")} AS code_train
        FROM counts WHERE n_train > 0)
    SELECT *, code_train IS DISTINCT FROM code_all AS leaks
    FROM overall LEFT JOIN trained USING (cohort, feature, value)"""


def _value_frequencies_sql(source: str) -> str:
    return f"""(
        SELECT feature, value, count(*) AS n, {code("feature")} AS code,
            count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
        FROM {unpivot_ratings(source)} GROUP BY feature, value)"""


VOCABULARY_DRIFT = f"""
    WITH s AS {_value_frequencies_sql("survey_responses")}, f AS {_value_frequencies_sql(DISTINCT_MESSAGES)}
    SELECT feature, value, coalesce(s.n, 0) AS stored_n, coalesce(f.n, 0) AS feed_n,
        CASE WHEN feature IN (SELECT feature FROM s) THEN coalesce(s.share, 0) END AS stored_share,
        CASE WHEN feature IN (SELECT feature FROM f) THEN coalesce(f.share, 0) END AS feed_share,
        s.code AS stored_code, f.code AS feed_code,
        CASE WHEN s.code IS NULL THEN 'new' WHEN f.code IS NULL THEN 'gone'
             WHEN s.code = f.code THEN 'same' ELSE 'moved' END AS change
    FROM s FULL JOIN f USING (feature, value)"""
