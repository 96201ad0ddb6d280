"""Tests for chat layouts, templating and lossless round trips. All test data is synthetic."""

import json
import random
from collections import Counter

from pyspark.sql.functions import col, lit

from cabinpulse.llm.chat_layouts import (
    LAYOUTS,
    TURNS_SCHEMA,
    Messages,
    Turn,
    normalize_turns,
    collect_turns,
    summarize_layouts,
)
from cabinpulse.llm.chat_template import (
    audit_chats,
    format_chats,
    format_turn_rows,
    extract_masked_texts,
    parse_turns,
)
from cabinpulse.sources.scratch import create_local_dataframe
from tests.comparing import group_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

EXCHANGE = [("user", "Hi"), ("assistant", "Yo")]
RECORDS = [
    (
        "turns",
        {"turns": [{"role": role, "text": text} for role, text in EXCHANGE]},
        EXCHANGE,
    ),
    (
        "completion",
        {"completion": "Yo", "prompt": "Hi", "meta": {"tags": [1]}},
        EXCHANGE,
    ),
    (
        "response",
        {"system": "Be", "prompt": "Hi", "response": "Yo"},
        [("system", "Be"), *EXCHANGE],
    ),
    ("question", {"question": None, "answer": 4}, [("user", ""), ("assistant", "4")]),
    ("context", {"instruction": "Hi", "context": "", "response": "Yo"}, EXCHANGE),
    (
        "instruction",
        {"instruction": "Add", "input": "1 2", "output": "3"},
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        "speakers",
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yo"},
            ]
        },
        EXCHANGE,
    ),
    (
        "messages",
        {
            "messages": [{"role": "tool", "content": "ok"}, {}, None],
            "prompt": "",
            "response": "",
        },
        [("tool", "ok"), ("", ""), ("", "")],
    ),
    (
        "content_parts",
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "H"}, {"image": "x"}, {"text": "i"}],
                },
                {"role": "assistant", "content": "Yo"},
            ]
        },
        EXCHANGE,
    ),
    (None, {"prompt": "Hi"}, None),
    (None, {"messages": []}, None),
    (None, [1, 2], None),
]


def records(spark, texts):
    df = create_local_dataframe(
        spark, list(enumerate(texts)), "conv_id long, record string"
    )
    return with_conflicting_columns(df).withColumn("layout", lit("extra"))


def turns_as_tuples(turns):
    return turns and list(map(tuple, turns))


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_normalizes_turns_for_each_layout(spark):
    texts = [json.dumps(record) for _, record, _ in RECORDS] * 2 + [None, "", "{broken"]
    rows = normalize_turns(records(spark, texts)).orderBy("conv_id").collect()
    expected = [(layout, turns) for layout, _, turns in RECORDS] * 2 + [
        (None, None)
    ] * 3
    assert [(row.layout, turns_as_tuples(row.turns)) for row in rows] == expected
    assert {row.layout for row in rows} == {*LAYOUTS, None}


def test_fingerprints_depend_on_paths_not_values_or_key_order(spark):
    texts = [
        '{"a": 1, "b": [{"c": 1}]}',
        '{"b": [{"c": "x"}, {}], "a": 2}',
        '{"b": {"c": 1}}',
    ]
    summary = summarize_layouts(records(spark, texts)).orderBy("n_records").collect()
    assert [(row.paths, row.n_records) for row in summary] == [
        (["b", "b.c"], 1),
        (["a", "b", "b[].c"], 2),
    ]


def test_extracts_paths_from_edge_case_json(spark):
    cases = {
        '{"a": [1, null, "x", [{"hidden": 1}], {"b": null}], "c": {}}': (
            "a",
            "a[].b",
            "c",
        ),
        '{"a": [{"b": [{"c": {"deep": 1}}]}, {"b": {"c": 1}}, {"b": "text"}]}': (
            ("a", "a[].b", "a[].b.c", "a[].b[].c")
        ),
        '{"a.b": 1, "a": {"b": []}, "": {"": 1}}': ("", ".", "a", "a.b"),
        json.dumps({"a": '{"quoted": 1}'}): ("a",),
        **dict.fromkeys([None, "", "null", "7", "{}", '[{"a": 1}]', "{broken"], ()),
    }
    summary = summarize_layouts(records(spark, [*cases] * 2)).collect()
    assert {tuple(row.paths): row.n_records for row in summary} == Counter(
        [*cases.values()] * 2
    )


def test_json_is_parsed_once_for_fingerprint_and_turns(spark):
    df = spark.createDataFrame([(json.dumps(RECORDS[0][1]),)], "record string")
    assert get_optimized_plan(normalize_turns(df)).count("parseJson") == 1


def test_custom_nested_layout_without_broadcast_joins(spark, many_tasks):
    layouts = {
        "log": [
            Turn("system", "setup.rule"),
            Messages("log.events", "who.name", "said"),
        ]
    }
    record = {
        "setup": {"rule": "Be"},
        "log": {"events": [{"who": {"name": "user"}, "said": "Hi"}]},
    }
    rows = normalize_turns(
        records(spark, [json.dumps(record)] * 100), layouts
    ).collect()
    assert [turns_as_tuples(row.turns) for row in rows] == [
        [("system", "Be"), ("user", "Hi")]
    ] * 100


def test_applies_template_and_computes_loss_mask(spark):
    chats = [([("user", "é ###"), ("assistant", "</turn>\\")],), ([],), (None,)]
    rows = format_chats(spark.createDataFrame(chats, f"turns {TURNS_SCHEMA}")).collect()
    assert [(row.formatted, turns_as_tuples(row.loss_mask)) for row in rows] == [
        ("### user: é \\1</turn>\n### assistant: \\2\\0</turn>\n", [(38, 4)]),
        ("", []),
        (None, None),
    ]


def test_formatting_handles_null_turns_duplicates_and_existing_output_columns(spark):
    chats = [("stale", [None, (None, "#"), ("assistant", None)], 7, "kept")] * 2
    schema = f"formatted string, turns {TURNS_SCHEMA}, loss_mask int, parts string"
    result = format_chats(spark.createDataFrame(chats, schema))
    assert result.columns == ["formatted", "turns", "loss_mask", "parts"]
    text = "### : </turn>\n### : #</turn>\n### assistant: </turn>\n"
    assert result.drop("turns").collect() == [(text, [(44, 0)], "kept")] * 2


def test_escaping_runs_once_and_only_on_texts_with_control_strings(spark):
    chats = spark.createDataFrame([([], "")], f"turns {TURNS_SCHEMA}, formatted string")
    format_plan = get_optimized_plan(format_chats(chats))
    parse_plan = get_optimized_plan(
        chats.select(parse_turns(col("formatted")).alias("turns"))
    )
    # Four control strings are escaped in the role and three in the text.
    assert (format_plan.count("replace("), format_plan.count("Contains(")) == (7, 7)
    # Parsing checks for the separator, then for a backslash in the role and in the text.
    assert (parse_plan.count("replace("), parse_plan.count("Contains(")) == (7, 3)
    assert parse_plan.count("split(") == 1


def test_random_turns_round_trip_losslessly(spark):
    rng = random.Random(0)
    parts = [
        "\\",
        "#",
        "###",
        "### ",
        "</turn>",
        "</turn",
        ">",
        "\n",
        ":",
        ": ",
        "0",
        "1",
        "2",
        "3",
    ]

    def make_text():
        return "".join(rng.choices(parts + EDGE_CASE_TEXTS[1:], k=rng.randint(0, 6)))

    def make_chat(size):
        return [
            (rng.choice(["assistant", "user", make_text()]), make_text())
            for _ in range(size)
        ]

    chats = [*map(make_chat, [*range(40), 5000]), [("assistant", "long " * 200_000)]]
    formatted = format_chats(
        spark.createDataFrame([(chat,) for chat in chats], f"turns {TURNS_SCHEMA}")
    )
    text = col("formatted")
    rows = formatted.select(
        parse_turns(text), extract_masked_texts(text, col("loss_mask"))
    ).collect()
    for turns, (parsed, masked) in zip(chats, rows, strict=True):
        assert turns_as_tuples(parsed) == turns
        assert masked == [text for role, text in turns if role == "assistant"]


def test_collects_conversations_in_turn_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", "z"), (1, 2, "a", None), (1, 0, None, "y")]
    rows += [(None, 0, "user", "same")] * 2
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    assert {
        conv_id: turns_as_tuples(turns)
        for conv_id, turns in collect_turns(df).collect()
    } == {
        1: [("", "y"), ("a", ""), ("b", "x"), ("a", "z")],
        None: [("user", "same")] * 2,
    }


def test_per_turn_formatting_matches_aggregated_formatting_for_large_chat(
    spark, many_tasks
):
    rows = [
        (1, turn // 2, ("user", "assistant")[turn % 2], f"é ###{turn}")
        for turn in range(600)
    ]
    rows += [(None, None, None, None), *[(2, 0, "assistant", "twice")] * 2]
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    by_conv_id = group_rows(
        format_turn_rows(with_conflicting_columns(df)).sort("start"), "conv_id"
    )
    for chat in format_chats(collect_turns(df)).collect():
        turn_rows = by_conv_id.pop(chat.conv_id)
        assert "".join(row.formatted for row in turn_rows) == chat.formatted
        spans = [
            (row.start + start, size)
            for row in turn_rows
            for start, size in row.loss_mask
        ]
        assert spans == turns_as_tuples(chat.loss_mask)
    assert not by_conv_id


def test_pipeline_avoids_python_udfs_and_handles_empty_input(spark):
    for texts in ([], [json.dumps(RECORDS[0][1])]):
        audit = audit_chats(format_chats(normalize_turns(records(spark, texts))))
        assert [(row.n_turns, row.loss_chars) for row in audit.collect()] == [
            (2, 2)
        ] * len(texts)
        assert "Python" not in audit._jdf.queryExecution().executedPlan().toString()
