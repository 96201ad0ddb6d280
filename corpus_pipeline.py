"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, regardless of their names. Every stage accepts null
ids, texts and sources, duplicate rows and empty input, and never truncates long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from cabinpulse.llm import byte_bpe
from cabinpulse.llm.fair_mixing import DatasetMix
from cabinpulse.llm.host_rules import drop_rejected
from cabinpulse.llm.jaccard_join import Similarity, drop_near_duplicates
from cabinpulse.llm.queries import BYTE_RANKS, RECIPE, read_corpus_table, tokenizer_path
from cabinpulse.llm.repeated_spans import drop_repeated_text
from cabinpulse.llm.workspace import Workspace, materialize_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive or from a rejected source."""
    return drop_rejected(docs, host="source")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once, and drop documents left empty."""
    return drop_repeated_text(docs, width=35)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to three rows per document."""
    return DatasetMix(docs, RECIPE).documents(with_order=False)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``.

    A null text produces no token ids.
    """
    encoded = byte_bpe.encode(
        docs.select("doc_id", "source", "text"), tokenizer_path(BYTE_RANKS)
    )
    return encoded.drop("text").withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus-pipeline") as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir), "training-tokens")
