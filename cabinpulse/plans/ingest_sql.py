"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from cabinpulse.plans.common_sql import (
    DISTANCE,
    IS_ON_SCALE,
    LABEL,
    SCALE,
    for_each_rating,
    parse_integer_sql,
)
from cabinpulse.survey import EXPORT_HEADERS

_EXPORT_PROJECTION = ", ".join(
    f"nullif(fields[list_position(names, '{header}')], '') AS {column}"
    for column, header in EXPORT_HEADERS.items()
)

_PARSED_CTES = f"""
    parsed AS (
        SELECT *,
            row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS place,
            [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
             FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ] AS fields
        FROM csv_lines
        WHERE NOT regexp_full_match(line_text, ' *')),
    headers AS (
        SELECT file_name, line_text AS header, coalesce(fields, []) AS names,
            list_sort([name FOR name IN {list(EXPORT_HEADERS.values())}
                       IF NOT list_contains(coalesce(fields, []), name)]) AS missing
        FROM (SELECT DISTINCT file_name FROM csv_lines)
        LEFT JOIN (SELECT * FROM parsed WHERE place = 1) USING (file_name)),
    records AS (
        SELECT *, {_EXPORT_PROJECTION} FROM parsed JOIN headers USING (file_name) WHERE place > 1)"""

ANSWER_OUTCOME = f"""
    CASE WHEN flight_distance IS NOT NULL AND {DISTANCE} IS NULL THEN 'bad_distance'
         WHEN NOT {IS_ON_SCALE} THEN 'bad_rating' ELSE 'loaded' END"""

TYPED_ANSWERS = f"""
    {LABEL} AS label, travel_class, {DISTANCE} AS flight_distance,
    {for_each_rating("try_cast({0} AS INTEGER) AS {0}")}"""

CSV_SCAN = f"WITH {_PARSED_CTES} SELECT line_id, file_name, {', '.join(EXPORT_HEADERS)} FROM records"

CSV_HEADER_CHECK = f"""
    WITH {_PARSED_CTES}
    SELECT file_name, len(h.names) AS n_columns, len(h.missing) AS n_missing,
        nullif(array_to_string(h.missing, '|'), '') AS missing_headers,
        count(line_id) AS n_records,
        count(*) FILTER (len(fields) < len(h.names)) AS n_short,
        count(*) FILTER (len(fields) > len(h.names)) AS n_long,
        count(*) FILTER (line_text = h.header) AS n_header_repeats,
        len(h.missing) = 0 AND count(line_id) > 0 AS usable
    FROM headers h LEFT JOIN records USING (file_name)
    GROUP BY file_name, h.names, h.missing"""

CSV_INGEST = f"""
    WITH {_PARSED_CTES},
    judged AS (
        SELECT *, {parse_integer_sql("id", "BIGINT")} AS response_id,
            CASE WHEN len(missing) > 0 THEN 'bad_header'
                 WHEN len(fields) <> len(names) THEN 'bad_shape'
                 WHEN response_id IS NULL THEN 'bad_id' ELSE {ANSWER_OUTCOME} END AS outcome
        FROM records)
    SELECT line_id, outcome, response_id, {TYPED_ANSWERS} FROM judged WHERE outcome = 'loaded'
    UNION ALL BY NAME
    SELECT line_id, outcome FROM judged WHERE outcome <> 'loaded'"""

_RATING_VALUES = for_each_rating(
    "CASE WHEN {0} IN " + SCALE + " THEN {0}::INTEGER END AS {0}"
)
_REJECTED_RATINGS = for_each_rating(
    "coalesce({0} NOT IN " + SCALE + ", false)::INTEGER", " + "
)

TYPED_RESPONSES = f"""
    SELECT response_id, {LABEL} AS label, {DISTANCE} AS flight_distance,
        r.flight_distance IS NOT NULL AND {parse_integer_sql("r.flight_distance")} IS NULL
            AS distance_rejected,
        {_RATING_VALUES}, {_REJECTED_RATINGS} AS n_ratings_rejected
    FROM survey_responses r"""

RESPONSE_UPSERT = f"""
    SELECT response_id,
        CASE WHEN message_id IS NULL THEN 'kept'
             WHEN response_id IN (SELECT response_id FROM survey_responses) THEN 'updated'
             ELSE 'inserted' END AS origin,
        message_id, route_id, travel_class, flight_distance, {for_each_rating("{0}")}, satisfaction
    FROM (SELECT * FROM survey_responses UNION ALL BY NAME SELECT * FROM response_feed)
    QUALIFY row_number() OVER (
        PARTITION BY response_id
        ORDER BY submitted_at DESC NULLS LAST, message_id DESC NULLS LAST) = 1"""
