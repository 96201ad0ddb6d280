"""Test that results are unchanged when each intermediate write task fails once after its last row."""

import numpy as np
import pytest
from pyspark import TaskContext

from cabinpulse.llm import queries, workspace
from cabinpulse.llm.fair_mixing import DatasetMix
from cabinpulse.llm.grid_join import find_near_duplicate_vectors
from cabinpulse.llm.jaccard_join import similarity_groups
from cabinpulse.llm.repeated_spans import remove_repeated_spans
from cabinpulse.llm.token_store import write_token_store
from cabinpulse.sources.scratch import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, sort_rows, make_unique_text

# Ten unique texts, then five groups of an original, an exact duplicate and a near duplicate.
ROWS = [(n, make_unique_text(n, 60), "ab"[n % 2]) for n in range(10)] + [
    (100 * group + offset, make_unique_text(f"group{group}", n_words), "c")
    for group in range(1, 6)
    for offset, n_words in enumerate([60, 60, 58])
]


@pytest.fixture
def lose_tasks(monkeypatch):
    """Return a callable that makes each write task's first attempt fail after its last row."""
    write_table = workspace.write_table

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    def write_with_task_failures(df, output_dir):
        return write_table(df.mapInArrow(fail_first_attempt, df.schema), output_dir)

    return lambda: monkeypatch.setattr(
        workspace, "write_table", write_with_task_failures
    )


def test_ignores_shards_from_failed_attempts(spark, tmp_path, lose_tasks):
    docs_df = documents(spark, ROWS)
    tokenizer_path = queries.tokenizer_path(queries.WORD_VOCABULARY)
    baseline_store = write_token_store(
        docs_df, tokenizer_path, queries.END_ID, tmp_path / "calm"
    )
    lose_tasks()
    retried_store = write_token_store(
        docs_df, tokenizer_path, queries.END_ID, tmp_path / "rough"
    )
    assert collect_sorted_rows(
        retried_store.read(spark, packed=True)
    ) == collect_sorted_rows(baseline_store.read(spark, packed=True))
    assert len(list(tmp_path.glob("rough/shards/*"))) > len(
        list(tmp_path.glob("calm/shards/*"))
    )


def test_retries_preserve_dataset_mix_schedule(spark, lose_tasks):
    expected = collect_sorted_rows(
        DatasetMix(documents(spark, ROWS), queries.RECIPE).schedule
    )
    lose_tasks()
    assert (
        collect_sorted_rows(DatasetMix(documents(spark, ROWS), queries.RECIPE).schedule)
        == expected
    )


def test_retries_preserve_similarity_groups(spark, lose_tasks):
    lose_tasks()
    groups_df = similarity_groups(documents(spark, ROWS)).drop("kept", "key")
    assert collect_sorted_rows(groups_df) == sort_rows(
        brute_force.similarity_groups(ROWS, 5, 80)
    )


def test_retries_do_not_mark_unique_text_as_repeated(spark, lose_tasks):
    lose_tasks()
    deduplicated_df = remove_repeated_spans(documents(spark, ROWS)).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        (n, text if n < 100 else "") for n, text, _ in ROWS
    )


def test_retries_do_not_double_count_vector_pairs(spark, lose_tasks):
    lose_tasks()
    rows = [(n, (np.eye(4)[n % 4] * (n + 1)).tolist()) for n in range(12)]
    result_df = find_near_duplicate_vectors(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (n, 2, n % 4, n < 4) for n in range(12)
    )
