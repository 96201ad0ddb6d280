"""DuckDB SQL equivalents of the ``scorecards`` jobs."""

from cabinpulse.plans.common_sql import STORED_CODES, unpivot_ratings

_TERMS = """(
    SELECT scorecard_id, kind, (place - 1)::INTEGER AS position,
        regexp_replace(term.feature, '_indexed$', '') AS feature, term.weight AS coefficient
    FROM (SELECT *, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM scorecards))
"""


def margins(source: str, key: str) -> str:
    """Build a subquery that computes each source row's ``margin`` per scorecard for its route."""
    return f"""(
        SELECT {key} AS id, any_value(r.response_id) AS response_id, scorecard_id, c.kind,
            CASE WHEN isfinite(intercept)
                AND count(*) FILTER (isfinite(coefficient) AND code IS NOT NULL) = count(*)
            THEN intercept + sum(coefficient * code) END AS margin
        FROM {source} r
        JOIN scorecards c USING (route_id)
        LEFT JOIN {_TERMS} USING (scorecard_id)
        LEFT JOIN (
            SELECT {key}, feature, code
            FROM {unpivot_ratings(source)} JOIN {STORED_CODES} USING (feature, value)
        ) USING ({key}, feature)
        GROUP BY {key}, scorecard_id, c.kind, intercept)"""


SCORECARD_TOP_FEATURES = f"""
    SELECT scorecard_id,
        row_number() OVER (PARTITION BY scorecard_id ORDER BY abs(coefficient) DESC, position)
            AS rank,
        kind, position, feature, coefficient
    FROM {_TERMS}
    WHERE feature IS NOT NULL AND isfinite(coefficient)
    QUALIFY rank <= 5"""

SCORECARD_PREDICT = f"""
    SELECT response_id, scorecard_id, margin,
        CASE WHEN kind = 'logreg' THEN 1 / (1 + exp(-margin)) END AS probability,
        (margin > 0)::INTEGER AS prediction
    FROM {margins("survey_responses", "response_id")}"""
