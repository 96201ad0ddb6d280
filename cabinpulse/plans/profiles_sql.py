"""DuckDB SQL equivalents of the ``profiles`` jobs that produce exact results."""

from itertools import combinations

from cabinpulse.plans.common_sql import (
    LABEL,
    ON_SCALE_RESPONSES,
    SCALE,
    unpivot_ratings,
    code,
    for_each_rating,
    explode_cohorts,
    parse_integer_sql,
)
from cabinpulse.survey import RATINGS

_EXPECTED = {
    "satisfaction": "value IN ('Satisfied', 'Neutral or Dissatisfied')",
    "travel_class": "value IN ('Business', 'Economy', 'Economy Plus', 'First')",
    "flight_distance": f"CASE WHEN value IS NOT NULL THEN {parse_integer_sql('value')} IS NOT NULL END",
    **dict.fromkeys(RATINGS, f"value IN {SCALE}"),
}

INPUT_QUALITY_REPORT = " UNION ALL ".join(f"""(
    WITH cells AS (SELECT {column} AS value, {predicate} AS expected FROM survey_responses)
    SELECT '{column}' AS column_name, count(*) - count(value) AS n_null,
        count(*) FILTER (expected) AS n_expected, count(*) FILTER (NOT expected) AS n_unexpected,
        count(DISTINCT value) AS n_distinct,
        (SELECT value FROM cells WHERE NOT expected
         GROUP BY value ORDER BY count(*) DESC, value LIMIT 1) AS top_unexpected
    FROM cells)""" for column, predicate in _EXPECTED.items())

SATISFACTION_BY_RATING = f"""
    SELECT *, n_satisfied / n AS satisfied_share,
        n_satisfied / n / nullif(sum(n_satisfied) OVER whole / sum(n) OVER whole, 0) AS lift
    FROM (
        SELECT cohort, feature, try_cast(value AS INTEGER) AS rating, count(*) AS n,
            count(*) FILTER ({LABEL} = 1) AS n_satisfied
        FROM {unpivot_ratings(explode_cohorts("survey_responses"))}
        WHERE value IN {SCALE}
        GROUP BY cohort, feature, value)
    WINDOW whole AS (PARTITION BY cohort, feature)"""

SINGLE_RATING_AUC = f"""
    WITH levels AS (
        SELECT cohort, feature, try_cast(value AS INTEGER) AS rating,
            {code("cohort, feature")} AS code, sum({LABEL}) AS pos, sum(1 - {LABEL}) AS neg
        FROM {unpivot_ratings(explode_cohorts(ON_SCALE_RESPONSES))}
        GROUP BY cohort, feature, value)
    SELECT cohort, feature, (sum(a.pos + a.neg) FILTER (a.rating = b.rating))::BIGINT AS n,
        sum(a.pos * b.neg * (1 + sign(a.rating - b.rating)) / 2) / nullif(sum(a.pos * b.neg), 0)
            AS value_auc,
        sum(a.pos * b.neg * (1 + sign(a.code - b.code)) / 2) / nullif(sum(a.pos * b.neg), 0)
            AS code_auc,
        count(DISTINCT a.code > b.code) FILTER (a.rating > b.rating) < 2 AS order_kept
    FROM levels a JOIN levels b USING (cohort, feature)
    GROUP BY cohort, feature"""

_CORRELATIONS = ", ".join(
    f"""struct_pack(a := '{a}', b := '{b}',
        r := CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END)"""
    for a, b in combinations([*RATINGS, "label"], 2)
)

RATING_CORRELATIONS = f"""
    SELECT cohort, pair.a AS variable_a, pair.b AS variable_b, n, pair.r AS correlation
    FROM (
        SELECT cohort, count(*) AS n, unnest([{_CORRELATIONS}]) AS pair
        FROM (
            SELECT cohort, {LABEL} AS label, {for_each_rating("try_cast({0} AS INTEGER) AS {0}")}
            FROM {explode_cohorts(ON_SCALE_RESPONSES)})
        GROUP BY cohort)"""
