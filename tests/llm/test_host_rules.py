"""Test document metrics against a Python reference, and host filtering on hand-computed cases."""

import re
from collections import Counter

import pytest

from cabinpulse.llm import queries
from cabinpulse.llm.host_rules import drop_rejected, evaluate_hosts, evaluate_documents
from cabinpulse.sources.scratch import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    read_input_rows,
    sort_rows,
    make_edge_case_rows,
    make_unique_text,
    words_of,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def measure(doc_id, text, *_):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_document_metrics_match_reference_on_edge_cases(spark):
    phrase = make_unique_text("phrase", 5)
    rows = make_edge_case_rows() + [
        (1, "a a a a a"),
        (2, "a a a a a a"),
        (3, f"{phrase} {make_unique_text(3, 40)} {phrase}"),
        (4, f"{phrase} {make_unique_text(4, 39)} {phrase}"),
        (5, "x y\n \n \nx y\nx y \nx y\r\nx y"),
        (6, "ab c d e f a bc d e f"),
        (7, "spam " * 20_000),
    ]
    evaluated_df = evaluate_documents(documents(spark, rows))
    assert collect_sorted_rows(evaluated_df.select(BASE_COLUMNS)) == sort_rows(
        measure(*row) for row in rows
    )
    assert evaluated_df.where("kept = base_failed").isEmpty()


def test_query_matches_reference_on_sample_data(spark, tables):
    evaluated_df = queries.host_quality_rules(spark, tables("sf0.01"))
    expected = [measure(*row) for row in read_input_rows(tables("sf0.01"))]
    assert evaluated_df.columns[:8] == [*BASE_COLUMNS, "kept"]
    assert collect_sorted_rows(evaluated_df.select(BASE_COLUMNS)) == sort_rows(expected)


def test_drops_clean_pages_of_low_quality_host_unless_host_is_small(spark):
    page_counts = {"farm": (36, 4), "small": (2, 1), None: (9, 1)}
    page_counts |= {f"good{i}": (2, 38) for i in range(9)}
    pages = [
        (text, host)
        for host, (n_bad, n_clean) in page_counts.items()
        for text in ["too short"] * n_bad + [make_unique_text(host, 20)] * n_clean
    ]
    docs_df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(pages)])
    filtered_df = drop_rejected(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = {
        host: n_clean for host, (_, n_clean) in page_counts.items() if host != "farm"
    }
    assert Counter(row.source for row in filtered_df.collect()) == expected


def test_failure_rate_shrinkage_uses_method_of_moments(spark):
    failure_counts = {"a": 2, "b": 5, "c": 8}
    rows = [
        (host, page < n) for host, n in failure_counts.items() for page in range(10)
    ]
    hosts_df = evaluate_hosts(
        create_local_dataframe(spark, rows, "host string, base_failed boolean")
    )
    # The chi-square statistic is 7.2 with 2 degrees of freedom, and 30 - 300 / 30 - 2 = 18.
    prior_strength = 18 / 5.2 - 1
    expected = {
        host: (n + prior_strength / 2) / (10 + prior_strength)
        for host, n in failure_counts.items()
    }
    assert {host: rate for host, rate, _ in hosts_df.collect()} == pytest.approx(
        expected
    )
    assert [row.host for row in hosts_df.collect() if row.host_failed] == ["c"]


def test_filter_preserves_duplicate_rows_and_null_ids(spark, many_tasks):
    filtered_df = drop_rejected(documents(spark, make_edge_case_rows())).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(filtered_df) == sort_rows(
        row for row in make_edge_case_rows() if not measure(*row)[-1]
    )


def test_empty_table(spark):
    assert drop_rejected(documents(spark, [])).isEmpty()
