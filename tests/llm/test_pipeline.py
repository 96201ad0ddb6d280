"""Test the pipeline end to end on a synthetic corpus with one injected case per stage."""

from collections import Counter

import corpus_pipeline
from cabinpulse.llm import byte_bpe, queries
from tests.llm.corpora import documents, make_edge_case_rows, make_unique_text, words_of


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, make_unique_text(n, 50), "aaabbc"[n % 6]) for n in range(60)]
    injected_rows = [
        (100, "buy now " * 50, "a"),
        (101, make_unique_text(0, 50), "b"),
        (102, make_unique_text(1, 49), "b"),
        (103, f"{make_unique_text(103, 50)} {make_unique_text('passage', 55)}", "a"),
        (104, f"{make_unique_text('passage', 55)}\n{make_unique_text(104, 50)}", "c"),
    ]
    edge_case_rows = [
        (*row, None) for row in make_edge_case_rows() if len(words_of(row[1])) < 100
    ]
    docs_df = documents(spark, clean_rows + injected_rows + edge_case_rows)
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = docs_df.collect()

    def count_ids(stage_name):
        return Counter(row.doc_id for row in stage_outputs[stage_name])

    assert count_ids("quality_rules") == Counter(
        [*range(60), *range(101, 105), 1100, 1100, -5, -5, None]
    )
    assert count_ids("quality_rules") - count_ids("near_duplicates") == Counter(
        [101, 102, 1100]
    )
    text_by_id = {row.doc_id: row.text for row in stage_outputs["repeated_passages"]}
    assert all(text_by_id[n] == make_unique_text(n, 50) for n in [*range(60), 103, 104])
    source_counts = Counter(row.source for row in stage_outputs["source_mix"])
    assert source_counts["a"] > 2 * source_counts["b"] > 3 * source_counts["c"] > 0
    assert max(count_ids("source_mix")[n] for n in range(2000)) == 3
    decoded_rows = byte_bpe.decode(
        docs_df, queries.tokenizer_path(queries.BYTE_RANKS)
    ).collect()
    assert Counter(
        (row.doc_id, row.decoded.decode()) for row in decoded_rows
    ) == Counter((row.doc_id, row.text) for row in stage_outputs["source_mix"])


def test_handles_empty_corpus_and_cleans_up_intermediate_output(
    spark, tmp_path, own_scratch
):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokens_df.columns, tokens_df.count()) == (
        ["doc_id", "source", "token_ids", "n_tokens"],
        0,
    )
    remaining_workspaces = {
        path.name.rpartition("-")[0] for path in own_scratch.glob("*/*")
    }
    assert remaining_workspaces & {
        "training-tokens",
        "corpus-pipeline",
        "jaccard-join",
    } == {"training-tokens"}
