"""DuckDB SQL fragments shared by the job queries."""

from cabinpulse.survey import RATINGS


def for_each_rating(template: str, separator: str = ", ") -> str:
    """Render the template for each rating, with ``{0}`` as the column, and join the results."""
    return separator.join(template.format(rating) for rating in RATINGS)


def parse_integer_sql(expr: str, data_type: str = "INTEGER") -> str:
    """Build SQL that parses a string as the given integer type, returning NULL if invalid."""
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast(trim({expr}) AS {data_type}) END"


def explode_cohorts(source: str) -> str:
    """Build a subquery with one row per source row and matching standard ``cohort``."""
    return f"""(
        SELECT * FROM (
            SELECT *, unnest(['all', cabin, haul, haul || '_' || cabin]) AS cohort
            FROM (
                SELECT *,
                    CASE WHEN travel_class = 'Business' THEN 'business'
                         WHEN travel_class IS NOT NULL THEN 'economy' END AS cabin,
                    CASE WHEN {DISTANCE} <= 3000 THEN 'short'
                         WHEN {DISTANCE} > 3000 THEN 'long' END AS haul
                FROM {source}))
        WHERE cohort IS NOT NULL)"""


def unpivot_ratings(source: str) -> str:
    """Build a subquery that unpivots non-null ratings into ``feature`` and ``value`` columns."""
    return f"(SELECT * FROM {source} UNPIVOT (value FOR feature IN ({for_each_rating('{0}')})))"


def code(partition_by: str, count_expr: str = "count(*)") -> str:
    """Build SQL for a value's frequency code: its zero-based frequency rank in the partition."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {count_expr} DESC, value) - 1"


LABEL = "CASE WHEN satisfaction = 'Satisfied' THEN 1 ELSE 0 END"
DISTANCE = parse_integer_sql("flight_distance")
IS_TRAIN = "(('0x' || md5('10:' || response_id)[1:8])::BIGINT % 10000 < 7000)"
SCALE = "('0', '1', '2', '3', '4', '5')"
IS_COMPLETE = f"({for_each_rating('{0} IS NOT NULL', ' AND ')})"
IS_ON_SCALE = f"coalesce({for_each_rating('{0} IN ' + SCALE, ' AND ')}, false)"

COMPLETE_RESPONSES = f"(SELECT * FROM survey_responses WHERE {IS_COMPLETE})"
ON_SCALE_RESPONSES = f"(SELECT * FROM survey_responses WHERE {IS_ON_SCALE})"
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM response_feed)"

STORED_CODES = f"""(
    SELECT feature, value, count(*) AS n, {code("feature")} AS code
    FROM {unpivot_ratings("survey_responses")}
    GROUP BY feature, value)"""
