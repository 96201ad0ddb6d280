"""DuckDB SQL equivalents of the ``cohorts`` jobs that produce exact results."""

from cabinpulse.plans.common_sql import (
    COMPLETE_RESPONSES,
    DISTANCE,
    IS_COMPLETE,
    IS_TRAIN,
    LABEL,
    for_each_rating,
    explode_cohorts,
)
from cabinpulse.survey import COHORTS

COHORT_MEMBERSHIP = f"""
    SELECT cohort, response_id, {LABEL} AS label FROM {explode_cohorts("survey_responses")}"""

TRAIN_TEST_SPLIT = f"""
    SELECT response_id, CASE WHEN {IS_TRAIN} THEN 'train' ELSE 'test' END AS split
    FROM survey_responses"""

SPLIT_LEAKAGE = f"""
    WITH members AS (
        SELECT cohort, {IS_TRAIN} AS trains, row_number() OVER form > 1 AS is_resent,
            bool_or({IS_TRAIN}) OVER form AS form_trains
        FROM {explode_cohorts(COMPLETE_RESPONSES)}
        WINDOW form AS (
            PARTITION BY cohort, passenger_id, route_id, customer_type, travel_type, travel_class,
                flight_distance, {for_each_rating("{0}")}, satisfaction))
    SELECT cohort, count(*) AS n_rows, count(*) FILTER (is_resent) AS n_resent,
        count(*) FILTER (NOT trains) AS n_test,
        count(*) FILTER (form_trains AND NOT trains) AS n_leaked,
        n_leaked / nullif(n_test, 0) AS leaked_share
    FROM members GROUP BY cohort"""

COHORT_READINESS = f"""
    WITH members AS (
        SELECT cohort, {LABEL} AS label, {IS_COMPLETE} AS complete, {IS_TRAIN} AS trains
        FROM {explode_cohorts("survey_responses")})
    SELECT cohort, count(label) AS n_rows, avg(label) AS satisfied_share,
        count(*) FILTER (NOT complete) AS n_incomplete,
        count(*) FILTER (complete AND trains AND label = 1) AS train_pos,
        count(*) FILTER (complete AND trains AND label = 0) AS train_neg,
        count(*) FILTER (complete AND NOT trains AND label = 1) AS test_pos,
        count(*) FILTER (complete AND NOT trains AND label = 0) AS test_neg,
        CASE WHEN train_pos = 0 OR train_neg = 0 THEN 'unfit' ELSE 'ok' END AS status
    FROM (SELECT unnest({COHORTS.names}) AS cohort) LEFT JOIN members USING (cohort)
    GROUP BY cohort"""

RULE_COHORT_SUMMARY = f"""
    WITH responses AS (SELECT *, {LABEL} AS label, {DISTANCE} AS distance FROM survey_responses),
    sizes AS (
        SELECT cohort, count(response_id) AS n_rows, count(*) FILTER (label = 1) AS n_satisfied,
            count(DISTINCT passenger_id) AS n_passengers, avg(label) AS satisfied_share
        FROM cohort_rules c LEFT JOIN responses r
            ON (class_is IS NULL OR travel_class = class_is)
            AND (class_not IS NULL OR travel_class <> class_not)
            AND (distance_over IS NULL OR distance > distance_over)
            AND (distance_upto IS NULL OR distance <= distance_upto)
            AND (c.travel_type IS NULL OR r.travel_type = c.travel_type)
            AND (c.customer_type IS NULL OR r.customer_type = c.customer_type)
        GROUP BY cohort)
    SELECT *,
        ((SELECT sum(label) FROM responses) - n_satisfied)
            / nullif((SELECT count(*) FROM responses) - n_rows, 0) AS others_share
    FROM sizes"""
