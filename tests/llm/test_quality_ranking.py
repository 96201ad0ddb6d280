"""Test the ranker on held-out labels and on pairwise preferences sampled from a known model."""

import numpy as np
import pytest

from cabinpulse.llm import quality_ranking, queries
from cabinpulse.llm.quality_ranking import (
    Ranker,
    fit_on_pairs,
    score_by_labels,
    score_documents,
)
from cabinpulse.llm.text_features import FEATURES
from cabinpulse.sources.scratch import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    read_input_rows,
    make_edge_case_rows,
    make_unique_text,
    with_conflicting_columns,
)

# Synthetic texts: every fourth one is low quality, with exclamation marks between words.
ROWS = [
    (
        n,
        (
            make_unique_text(n, 30 + n)
            if n % 4
            else make_unique_text(n, 30 + n).replace(" ", "!! ")
        ),
    )
    for n in range(80)
]


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, quality int")
    )


def test_held_out_accuracy(spark, tables):
    true_labels = dict(
        read_input_rows(tables("sf0.1"), "labels", ["doc_id", "quality"])
    )
    rows = queries.pairwise_quality(spark, tables("sf0.1")).collect()
    assert len(rows) == len(read_input_rows(tables("sf0.1"), columns=["doc_id"]))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)


def test_recovers_latent_scores_of_known_model():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4000, len(FEATURES)))
    true_scores = features[:, 0] - 2 * np.maximum(features[:, 1], 0)
    a, b = rng.integers(4000, size=(2, 30_000))
    a_wins = rng.logistic(size=len(a)) < true_scores[a] - true_scores[b]
    ranker = Ranker.fit(features, np.where(a_wins, a, b), np.where(a_wins, b, a))
    fitted_scores = (
        quality_ranking._spline_basis(features, ranker.knots) @ ranker.weights
    )
    assert (fitted_scores - true_scores).std() < 0.1 * true_scores.std()


def test_ranker_fitted_on_text_pairs_rejects_bottom_quantile(spark):
    pairs = [(ROWS[n + 1][1], ROWS[n][1]) for n in range(0, 40, 4)] + [
        (ROWS[1][1], None)
    ]
    ranker = fit_on_pairs(
        create_local_dataframe(spark, pairs, "better string, worse string")
    )
    scored_df = score_documents(documents(spark, ROWS), ranker, reject_share=0.25)
    assert {row.doc_id for row in scored_df.collect() if not row.predicted} == set(
        range(0, 80, 4)
    )


def test_handles_edge_case_rows_and_invalid_labels_with_capped_sample(spark):
    rows = ROWS + make_edge_case_rows()
    clean_labels = [(n, int(n % 4 > 0)) for n in range(40)]
    noisy_labels = [
        *clean_labels,
        (None, 0),
        (41, None),
        (42, 7),
        (43, 0),
        (43, 1),
        (99_999, 0),
    ]
    baseline_df = score_by_labels(
        documents(spark, rows), labels(spark, clean_labels), rows_per_label=8
    )
    reordered_df = documents(spark, [(*row, None) for row in rows[::-1]], partitions=5)
    rescored_df = score_by_labels(
        reordered_df, labels(spark, clean_labels + noisy_labels), rows_per_label=8
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(rescored_df)
    assert (
        baseline_df.count()
        == baseline_df.where("score BETWEEN 0 AND 1").count()
        == len(rows)
    )
    row_by_id = {row.doc_id: row for row in baseline_df.collect()}
    assert [row_by_id[n].predicted for n in range(80)] == [
        int(n % 4 > 0) for n in range(80)
    ]
    assert (
        row_by_id[1000].score == row_by_id[1001].score == row_by_id[1002].score < 1e-9
    )


@pytest.mark.parametrize(("known", "verdict"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_scores_are_constant_when_a_class_is_missing(spark, known, verdict):
    scored_df = score_by_labels(documents(spark, ROWS[:9]), labels(spark, known))
    assert [row.predicted for row in scored_df.drop("doc_id").distinct().collect()] == [
        verdict
    ]


def test_empty_table(spark):
    assert score_by_labels(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()
