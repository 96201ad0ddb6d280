"""Tests for dataset mixing against Python reference targets and a fair-queuing schedule replay."""

from collections import Counter
from itertools import cycle

import pytest

from cabinpulse.llm import queries
from cabinpulse.llm.fair_mixing import DatasetMix, Recipe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    read_input_rows,
    sort_rows,
    make_edge_case_rows,
    make_unique_text,
    words_of,
)

SOURCES = ["big"] * 600 + ["Zoo"] * 12 + ["mid"] * 150 + ["é"] * 90 + [None] * 48
ROWS = [
    (doc_id, make_unique_text(doc_id, 1 + doc_id % 9), source)
    for doc_id, source in enumerate(SOURCES)
]


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    names = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(names, cycle([5, 2, 1])))
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name in weights
            if words_per_weight * weights[name] > 3 * sizes[name]
        ]
        if not capped:
            return targets | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        for name in capped:
            targets[name] = 3 * sizes[name]
            del weights[name]


def taken_by_source(usage):
    return dict(usage.groupBy("source").sum("taken").collect())


@pytest.fixture(scope="module")
def mix(spark):
    return DatasetMix(documents(spark, ROWS), queries.RECIPE)


def test_source_totals_are_within_one_document_of_targets(mix):
    usage = mix.usage()
    targets = expected_targets(ROWS)
    assert {row.source: row.target for row in usage.collect()} == pytest.approx(targets)
    assert taken_by_source(usage) == pytest.approx(targets, abs=9)
    assert usage.where("taken > 3 * size").isEmpty()


def test_schedule_is_ordered_by_virtual_finish_time(mix):
    targets = expected_targets(ROWS)
    word_counts = Counter()
    finish_times = []
    schedule = mix.schedule.orderBy("mix_start").collect()
    for row in schedule:
        assert row.mix_start == word_counts.total()
        word_counts[row.source] += row.size
        assert row.finish == pytest.approx(
            word_counts[row.source] / targets[row.source]
        )
        finish_times.append(row.finish)
    assert finish_times == sorted(finish_times)
    assert word_counts.total() == pytest.approx(sum(targets.values()), abs=4.5)
    epochs = [
        [r.doc_id for r in schedule if (r.source, r.epoch) == ("Zoo", n)]
        for n in range(3)
    ]
    assert sorted(epochs[0]) == sorted(epochs[2]) != epochs[0] != epochs[1]


def test_partitioning_does_not_change_the_mix(spark, mix, many_tasks):
    repartitioned_mix = DatasetMix(
        documents(spark, ROWS[::-1], partitions=7), queries.RECIPE
    )
    assert collect_sorted_rows(repartitioned_mix.schedule) == collect_sorted_rows(
        mix.schedule
    )


def test_named_weights_with_oversized_budget_are_capped_at_max_epochs(spark):
    config = Recipe({"mid": 1, None: 9, "absent": 5}, budget_share=10, max_epochs=2)
    usage = DatasetMix(documents(spark, ROWS), config).usage()
    sample_counts = set(map(tuple, usage.select("source", "n_takes").collect()))
    assert sample_counts == {("mid", 2), (None, 2), ("big", 0), ("Zoo", 0), ("é", 0)}


def test_edge_case_documents_are_repeated_by_sample_count(spark):
    rows = [(*row, "abc"[i % 3]) for i, row in enumerate(make_edge_case_rows())]
    rows += [(1, "the same row", "d")] * 5 + [(2, None, "wordless")]
    docs = documents(spark, rows)
    mix = DatasetMix(docs, queries.RECIPE)
    usage = mix.usage().collect()
    mixed = mix.documents(with_order=False)
    assert mixed.columns == docs.columns
    sizes = [(doc_id, len(words_of(text))) for doc_id, text, _ in rows]
    assert sort_rows((row.doc_id, row.size) for row in usage) == sort_rows(sizes)
    assert sort_rows(
        (row.doc_id, len(words_of(row.text))) for row in mixed.collect()
    ) == (
        sort_rows((row.doc_id, row.size) for row in usage for _ in range(row.n_takes))
    )


def test_query_meets_targets_on_sample_dataset(spark, tables):
    usage = queries.fair_queue_mix(spark, tables("sf0.01"))
    rows = read_input_rows(tables("sf0.01"))
    targets = expected_targets(rows)
    max_words = max(len(words_of(row[1])) for row in rows)
    assert usage.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert usage.count() == len(rows)
    assert {row.source: row.target for row in usage.collect()} == pytest.approx(targets)
    assert taken_by_source(usage) == pytest.approx(targets, abs=max_words)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["empty", "wordless"])
def test_empty_or_blank_input_produces_empty_mix(spark, rows):
    mix = DatasetMix(documents(spark, rows), queries.RECIPE)
    assert [(row.target, row.taken) for row in mix.usage().collect()] == [
        (0.0, 0)
    ] * len(rows)
    assert mix.documents().isEmpty()


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Recipe(weights)
