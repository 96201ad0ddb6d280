"""Build small test tables covering edge cases. All data, including corrupted text, is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cabinpulse.survey import EXPORT_HEADERS, RATINGS

_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT, _TIME = pa.string(), pa.timestamp("us")
_TEXT_COLUMNS = (
    "customer_type",
    "travel_type",
    "travel_class",
    "flight_distance",
    *RATINGS,
)
_RESPONSE_SCHEMA = {
    **dict.fromkeys(("response_id", "passenger_id", "route_id"), _LONG),
    "submitted_at": _TIME,
    **dict.fromkeys((*_TEXT_COLUMNS, "satisfaction", "remarks"), _TEXT),
}
_TERMS = pa.list_(pa.struct({"feature": _TEXT, "weight": _DOUBLE}))
SCHEMAS = {
    "survey_responses": _RESPONSE_SCHEMA,
    "response_feed": dict(message_id=_LONG, received_at=_TIME, **_RESPONSE_SCHEMA),
    "csv_lines": dict(line_id=_LONG, file_name=_TEXT, line_no=_INT, line_text=_TEXT),
    "score_log": dict(
        log_id=_LONG,
        scorer=_TEXT,
        scored_at=_TIME,
        response_id=_LONG,
        margin=_DOUBLE,
        satisfaction=_TEXT,
    ),
    "scorecards": dict(
        scorecard_id=_LONG, route_id=_LONG, kind=_TEXT, intercept=_DOUBLE, terms=_TERMS
    ),
    "cohort_rules": dict(
        cohort=_TEXT,
        class_is=_TEXT,
        class_not=_TEXT,
        distance_over=_INT,
        distance_upto=_INT,
        travel_type=_TEXT,
        customer_type=_TEXT,
    ),
}

NAN, INF = float("nan"), float("inf")
EDGE_CASE_RATINGS = [
    None,
    None,
    "",
    " 3",
    "3 ",
    "10",
    "4.0",
    "N/A",
    "４",
    "😀",
    "3,5",
    'a"b',
    "it's",
    "\\",
]
EDGE_CASE_DISTANCES = [
    *[
        None,
        "",
        " ",
        " 937 ",
        "+3001",
        "0950",
        "-1",
        "3000.5",
        "1e3",
        "1,250",
        "\t12",
        "12\n",
    ],
    *["2147483647", "2147483648", "-2147483648", "0" * 30 + "7", "+", "１２", "3 000"],
]
EDGE_CASE_TIMESTAMPS = [
    *[None, datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(9999, 12, 30)],
    *[datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 10), datetime(2024, 4, 1)],
]


def write_table(path, table_name, rows):
    """Write dict rows to a single Parquet file, filling missing columns with null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write_tables(data_dir, **tables):
    """Write all tables to a directory and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            Path(data_dir) / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def awkward():
    """Build tables with nulls, ties, duplicates, skewed keys and malformed strings.

    The 'long_business' cohort has no dissatisfied passengers.
    """
    rng = random.Random(7)
    response_ids = [*range(-3, 1195), 2**63 - 1, -(2**63)]
    responses = [_make_response(rng, response_id) for response_id in response_ids]
    return {
        "survey_responses": responses,
        "response_feed": _make_feed(rng, responses),
        "csv_lines": _make_csv_lines(rng),
        "score_log": _make_score_log(rng),
        "scorecards": _make_scorecards(rng),
        "cohort_rules": _make_cohort_rules(),
    }


def one_label():
    """Build the edge-case tables with no positive labels, so that no model can be fitted."""
    tables = awkward()
    for row in (
        tables["survey_responses"] + tables["response_feed"] + tables["score_log"]
    ):
        row["satisfaction"] = "satisfied"
    for line in tables["csv_lines"]:
        line["line_text"] = line["line_text"].replace("Satisfied", "satisfied")
    return tables


DATASET_BUILDERS = {"awkward": awkward, "one_label": one_label, "empty": dict}


def _maybe_edge_case(rng, default, edge_cases, probability):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_response(rng, response_id):
    ratings = [rng.choices(range(6), [1, 3, 5, 7, 9, 8])[0] for _ in RATINGS]
    latent_score = sum(
        (value - 3.2) * i / 20 for i, value in enumerate(ratings)
    ) + rng.gauss(0, 1.5)
    travel_class = rng.choice(
        ["Business", "Business", "Economy", "Economy Plus", "First"]
    )
    distance = rng.choice(
        [3000, 3001, rng.randrange(90, 3000), rng.randrange(90, 5400)]
    )
    submitted_at = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(24 * 150))
    row = {
        "response_id": response_id,
        "passenger_id": rng.choice([None, 1, rng.randrange(300)]),
        "route_id": rng.choice([None, 1, 1, 1, 2, 2, 3, rng.randrange(40)]),
        "submitted_at": _maybe_edge_case(rng, submitted_at, EDGE_CASE_TIMESTAMPS, 0.05),
        "customer_type": rng.choice(["Member", "Member", "New", None]),
        "travel_type": rng.choice(["Work", "Leisure", "it's \\ work", None]),
        "travel_class": _maybe_edge_case(
            rng, travel_class, [None, "", "business", "Business "], 0.06
        ),
        "flight_distance": _maybe_edge_case(
            rng, str(distance), EDGE_CASE_DISTANCES, 0.12
        ),
        **{
            column: _maybe_edge_case(rng, str(value), EDGE_CASE_RATINGS, 0.012)
            for column, value in zip(RATINGS, ratings)
        },
        "gate_location": "3",
        "remarks": rng.choice(
            [None, None, "", 'late, but "fine"', "x" * 9000 + str(response_id)]
        ),
    }
    outcome = "Satisfied" if latent_score > 0 else "Neutral or Dissatisfied"
    row["satisfaction"] = _maybe_edge_case(
        rng, outcome, [None, "satisfied", "Satisfied "], 0.03
    )
    if row["travel_class"] == "Business" and row["flight_distance"] != str(
        min(distance, 3000)
    ):
        row["satisfaction"] = "Satisfied"
    return row


def _make_feed(rng, responses):
    versions, messages = rng.sample(responses, 60), []
    for message_id in rng.sample(range(10_000), 700):
        previous_version = rng.choice(versions)
        is_correction = rng.random() < 0.4
        row = _make_response(
            rng, previous_version["response_id"] if is_correction else 5000 + message_id
        )
        if is_correction and rng.random() < 0.4:
            row["submitted_at"] = previous_version["submitted_at"]
        received_at = datetime(2024, 3, 1) + timedelta(hours=rng.randrange(24 * 20))
        if row["submitted_at"] and row["submitted_at"].month == 3:
            received_at = row["submitted_at"] + timedelta(
                hours=24, microseconds=rng.randrange(2)
            )
        versions.append(row)
        messages.append({"message_id": message_id, "received_at": received_at, **row})
    messages += rng.choices(messages, k=60) + [messages[0]] * 300
    return rng.sample(messages, len(messages))


def _format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue().replace("\n", "")


def _make_csv_lines(rng):
    default_layout = [*EXPORT_HEADERS.items(), ("remarks", "Remarks, if any")]
    misspelt_layout = [
        (column, header.replace("Class", "class ")) for column, header in default_layout
    ]
    file_specs = {
        "usual.csv": (default_layout, 700, csv.QUOTE_MINIMAL),
        "reversed.csv": (default_layout[::-1], 150, csv.QUOTE_MINIMAL),
        "quoted.csv": (default_layout, 150, csv.QUOTE_ALL),
        "misspelt.csv": (misspelt_layout, 40, csv.QUOTE_MINIMAL),
        "narrow.csv": (default_layout[:6], 10, csv.QUOTE_MINIMAL),
        "header only.csv": (default_layout, 0, csv.QUOTE_MINIMAL),
    }
    lines = [("blank.csv", 1, ""), ("blank.csv", 2, "  ")]
    for file_name, (layout, n_records, quoting) in file_specs.items():
        file_lines = [" ", _format_csv_line([header for _, header in layout], quoting)]
        for _ in range(n_records):
            response_id = rng.choice([77, rng.randrange(10**6), rng.randrange(10**6)])
            edge_case_ids = [
                "",
                "x",
                "1.0",
                f" {response_id}",
                f"+0{response_id}",
                str(2**63),
                str(-(2**63)),
            ]
            row = {
                **_make_response(rng, response_id),
                "id": _maybe_edge_case(rng, response_id, edge_case_ids, 0.05),
            }
            fields = [row[column] for column, _ in layout]
            fields = _maybe_edge_case(
                rng, fields, [fields[:7], fields[:-1], [*fields, ""]], 0.05
            )
            file_lines.append(
                _maybe_edge_case(
                    rng,
                    _format_csv_line(fields, quoting),
                    ["", "\t", *file_lines[:3]],
                    0.04,
                )
            )
        lines += [(file_name, i // 3 + 1, text) for i, text in enumerate(file_lines)]
    # Line numbers are not unique. line_id decreases across line numbers but increases within each.
    rows = [
        {
            "line_id": i - 10_000 * line_no,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for i, (file_name, line_no, text) in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _make_score_log(rng):
    margin_samplers = {
        "fine": lambda label: rng.gauss(label - 0.5, 1),
        "Fine": lambda label: rng.choice([-1.0, -0.0, 0.0, float(label), 2.0]),
        "narrow": lambda label: 1 + 1e-13 * rng.gauss(label, 1),
        "wide": lambda label: rng.gauss(label, 1) * 10.0 ** rng.randrange(-300, 300),
        "never": lambda label: -rng.random(),
        "broken": lambda label: NAN,
        "élogieux": lambda label: rng.random() if label else None,
        "gloomy": lambda label: None if label else rng.random(),
    }
    entries = []
    for log_id in rng.sample(range(10_000), 2500):
        scorer, label = rng.choice(list(margin_samplers)), rng.randrange(2)
        entry = {
            "log_id": log_id,
            "scorer": scorer,
            "scored_at": datetime(2024, 2, 28) + timedelta(hours=6 * rng.randrange(16)),
            "response_id": rng.choice([None, 5, 5, 99_999, *rng.sample(range(400), 4)]),
            "margin": _maybe_edge_case(
                rng, margin_samplers[scorer](label), [None, NAN, INF, -INF], 0.03
            ),
            "satisfaction": (
                "Satisfied" if label else rng.choice(["no", "satisfied", None])
            ),
        }
        entries.append(entry)
    return entries + rng.choices(entries, k=100)


def _make_scorecards(rng):
    def make_term(feature=None, weight=0.25):
        return {"feature": feature, "weight": weight}

    def make_valid_terms():
        features = [
            name + rng.choice(["_indexed", ""]) for name in rng.choices(RATINGS, k=8)
        ]
        return [make_term(feature, rng.randrange(-4, 5) / 4) for feature in features]

    edge_case_terms = [
        None,
        make_term(),
        make_term("leg_room_indexed_indexed"),
        make_term("leg_room_indexed\n"),
    ]
    edge_case_terms += [
        make_term("leg_room", weight) for weight in (None, NAN, -INF, -0.0)
    ]
    scorecards = [(rng.randrange(-2, 3) / 4, make_valid_terms()) for _ in range(12)]
    scorecards += [(intercept, make_valid_terms()) for intercept in (None, NAN, INF)]
    scorecards += [
        (0.0, terms)
        for terms in (None, [], [make_term("leg_room"), make_term("leg_room", -0.25)])
    ]
    scorecards += [(0.5, [term, *make_valid_terms()[:3]]) for term in edge_case_terms]
    return [
        {
            "scorecard_id": scorecard_id,
            "route_id": (
                [None, 999][scorecard_id] if scorecard_id < 2 else rng.choice([1, 2, 3])
            ),
            "kind": rng.choice(["logreg", "svm", "Logreg"]),
            "intercept": intercept,
            "terms": terms,
        }
        for scorecard_id, (intercept, terms) in enumerate(scorecards)
    ]


def _make_cohort_rules():
    return [
        {"cohort": "no conditions"},
        {"cohort": "", "class_is": ""},
        {"cohort": "it's `odd` \\ ${env:HOME}", "travel_type": "it's \\ work"},
        {"cohort": "nobody", "distance_over": 3000, "distance_upto": 1500},
        {"cohort": "one label", "class_is": "Business", "distance_over": 3000},
        {
            "cohort": "members in back",
            "class_not": "Business",
            "customer_type": "Member",
        },
        {"cohort": "any distance", "distance_over": 0},
        {"cohort": "Any Distance", "distance_over": 0},
    ]
