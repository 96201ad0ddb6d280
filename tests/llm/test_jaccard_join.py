"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import hashlib
import random

import numpy as np
import pytest

from cabinpulse.llm import jaccard_join, queries, queries_sql
from cabinpulse.llm.components import label_components
from cabinpulse.llm.jaccard_blocks import ShingleBlock
from cabinpulse.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from cabinpulse.llm.workspace import Workspace
from cabinpulse.sources.scratch import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    read_input_rows,
    sort_rows,
    make_edge_case_rows,
    make_unique_text,
    query_rows,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def make_near_duplicates():
    """Generate edits around the threshold, chained overlaps, a shared passage and tiny-vocabulary texts."""
    rng, texts = random.Random(0), []
    for seed in range(3):
        for _ in range(40):
            words = make_unique_text(seed, 90).split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(90)] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words[: rng.randint(80, 90)]))
    chain_words = make_unique_text("chain", 200).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 5)]
    texts += [
        f"{make_unique_text('passage', 60)} {make_unique_text(f'tail{n}', n)}"
        for n in range(1, 25)
    ]
    texts += [" ".join(rng.choices("aB", k=rng.randint(1, 25))) for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_query_matches_reference_on_sample_data(spark, tables):
    expected = brute_force.similarity_groups(read_input_rows(tables("sf0.001")), 4, 85)
    assert collect_sorted_rows(
        queries.jaccard_groups(spark, tables("sf0.001"))
    ) == sort_rows(expected)
    assert query_rows(tables("sf0.001"), queries_sql.JACCARD_GROUPS) == sort_rows(
        expected
    )


def test_groups_exceeding_block_size_match_reference(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 6000)
    boundary_words = make_unique_text("tie", 23).split()
    rows = make_near_duplicates() + make_edge_case_rows()
    # 17 of 20 shingles is exactly the 85% threshold. Case folding applies to ASCII letters only.
    rows += [
        (500, " ".join(boundary_words)),
        (501, "\n".join(boundary_words[:20]).upper()),
        (502, " ".join(boundary_words[4:])),
    ]
    rows += [(503, "É x"), (504, "é x"), (505, "é  X"), (None, "one")]
    groups_df = similarity_groups(
        documents(spark, rows), queries.NEAR_DUPLICATE_SIMILARITY
    ).select(RESULT_COLUMNS)
    assert collect_sorted_rows(groups_df) == sort_rows(
        brute_force.similarity_groups(rows, 4, 85)
    )
    assert {(501, 17, 500), (502, 16, 502), (504, 1, 504), (505, 1, 504)} <= set(
        collect_sorted_rows(groups_df)
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 20_000)
    texts = sorted({text for _, text in make_near_duplicates()})
    digests = [hashlib.sha256(text.encode()).digest() for text in texts]
    expected_pairs = brute_force.find_similar_pairs(
        [brute_force.shingles(text, 5) for text in texts], 80
    )
    pairs_df, members_df = similar_pairs(documents(spark, make_near_duplicates()))
    assert collect_sorted_rows(pairs_df) == sort_rows(
        sorted([digests[a], digests[b]]) for a, b in expected_pairs
    )
    assert members_df.count() == len(make_near_duplicates())


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_unique_text("original", 100)
    rows = make_edge_case_rows() + [
        (3, text),
        (3, text + " more"),
        (4, text),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_text = min(
        [text, text + " more"],
        key=lambda candidate: hashlib.sha256(candidate.encode()).digest(),
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        {*make_edge_case_rows(), (3, expected_text)}
    )


def test_each_ordering_prunes_false_positives_and_keeps_true_match():
    rng = np.random.default_rng(0)
    shingle_sets = [np.arange(100), np.arange(5, 105)] + [
        rng.permutation(900)[:100] for _ in range(300)
    ]
    other_indices = np.arange(1, len(shingle_sets))
    candidates = [
        set(ShingleBlock(shingle_sets, 90, n).candidates(0, other_indices))
        for n in range(4)
    ]
    assert candidates[0] > candidates[1] > candidates[2] > candidates[3] >= {1}


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *[(199, node) for node in range(100, 199)], (50, 50)]
    nodes_df = spark.range(200).selectExpr(
        "id AS node", "1000 - id AS first_id", "'' AS digest"
    )
    with Workspace(spark, "test") as workspace:
        components_df = label_components(
            nodes_df, create_local_dataframe(spark, edges, "a long, b long"), workspace
        )
        rows = components_df.orderBy("node").collect()
    expected = brute_force.min_component_ids(range(1000, 800, -1), edges)
    assert [row.component_id for row in rows] == expected
    assert {row.first_id for row in rows if row.is_leader} == set(expected)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        Similarity(percent=0)
