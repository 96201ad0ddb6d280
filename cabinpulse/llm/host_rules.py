"""Document-level and host-level quality rules, using only built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cabinpulse.functions.text import quoted
from cabinpulse.llm.columns import (
    WORD_PATTERN,
    pack_rows,
    let,
    row_key,
    text_or_empty,
    extract_words,
)
from cabinpulse.llm.workspace import materialize_result
from cabinpulse.operators.joins import LookupTable

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting individual documents and entire hosts."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_host_failure_rate: float = 0.5


def evaluate_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, aggregate failures by the ``host`` column, and flag rows to keep.

    Returns one row per input row, including duplicates: ``doc_id``, the metrics ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, then ``base_failed``,
    ``kept``, ``host``, ``host_failure_rate``, ``host_failed`` and the row's ``key``.

    A host's failure rate is shrunk towards the corpus rate by a beta prior fitted to all hosts, so
    a small host is not rejected over a few bad pages. A host fails if that rate strictly exceeds
    both the threshold and the corpus rate. A document is kept if neither it nor its host fails.
    Null and empty texts have no words and fail. Rows with a null host are evaluated on their text
    alone. Empty input yields no rows, and other columns are ignored.
    """
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    metrics = docs.select(
        "doc_id",
        inline(array(_quality_metrics(text_or_empty()))),
        col(quoted(host)).cast("string").alias("host"),
        row_key("doc_id", host).alias("key"),
    )
    doc_results = materialize_result(
        metrics.withColumn("base_failed", base_failed), "document-measures"
    )
    with_host_results = LookupTable(evaluate_hosts(doc_results, rules)).join_to(
        doc_results, ["host"], "left"
    )
    host_failed = coalesce("host_failed", lit(False))
    return with_host_results.select(
        *metrics.drop("host", "key").columns,
        "base_failed",
        (~col("base_failed") & ~host_failed).alias("kept"),
        "host",
        "host_failure_rate",
        host_failed.alias("host_failed"),
        "key",
    )


def drop_rejected(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, preserving all columns and duplicates."""
    rejected_keys = (
        evaluate_documents(docs, host, rules)
        .where(~col("kept"))
        .select("key")
        .distinct()
    )
    keyed_docs = pack_rows(docs, row_key("doc_id", host))
    return (
        LookupTable(rejected_keys)
        .join_to(keyed_docs, ["key"], "left_anti")
        .select("row.*")
    )


def evaluate_hosts(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``host_failure_rate`` and ``host_failed`` per ``host`` from ``base_failed``."""
    host_counts = (
        doc_results.where(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").cast("double").alias("n"),
            count_if("base_failed").alias("failures"),
        )
    )
    prior_mean, prior_strength = _estimate_beta_prior(host_counts)
    smoothed_rate = (col("failures") + prior_mean * prior_strength) / (
        col("n") + prior_strength
    )
    worse_than_corpus = col("failures") / col("n") > prior_mean
    return host_counts.select(
        "host",
        smoothed_rate.alias("host_failure_rate"),
        ((smoothed_rate > rules.max_host_failure_rate) & worse_than_corpus).alias(
            "host_failed"
        ),
    )


def _estimate_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments.

    Higher variance between hosts gives a weaker prior.
    """
    n_hosts, n_docs, n_failures, sum_squared_counts, weighted_squared_rates = (
        host_counts.selectExpr(
            "count(*)",
            "sum(n)",
            "sum(failures)",
            "sum(n * n)",
            "sum(failures / n * failures)",
        ).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    mean = n_failures / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_hosts == n_docs or mean in (0.0, 1.0):
        return mean, max_strength
    excess_dispersion = (weighted_squared_rates - n_docs * mean**2) / (
        mean * (1 - mean)
    ) - (n_hosts - 1)
    if excess_dispersion <= 0:
        return mean, max_strength
    strength = (
        n_docs - sum_squared_counts / n_docs - (n_hosts - 1)
    ) / excess_dispersion - 1
    return mean, min(max(strength, min_strength), max_strength)


def _quality_metrics(text: Column) -> Column:
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    return let(extract_words(text), compute_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams (n = ``REPEAT_WINDOW``) that occur more than once."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(lit(REPEAT_WINDOW), get(starts, index + 1) - start)

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda total, n: total + n
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    # Fast path: most texts have no duplicate hashes, so their n-grams do not need sorting.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
