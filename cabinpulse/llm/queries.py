"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2

from cabinpulse.llm import byte_bpe
from cabinpulse.llm.chat_layouts import collect_turns
from cabinpulse.llm.chat_template import format_chats
from cabinpulse.llm.columns import normalize_whitespace, text_or_empty
from cabinpulse.llm.fair_mixing import DatasetMix, Recipe
from cabinpulse.llm.grid_join import find_near_duplicate_vectors
from cabinpulse.llm.host_rules import evaluate_documents
from cabinpulse.llm.jaccard_join import Similarity, similarity_groups
from cabinpulse.llm.quality_ranking import score_by_labels
from cabinpulse.llm.repeated_spans import remove_repeated_spans
from cabinpulse.llm.site_templates import extract_main_text
from cabinpulse.llm.token_store import write_token_store
from cabinpulse.llm.workspace import locate
from cabinpulse.sources.releases import escape_glob

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
RECIPE = Recipe(weights=(5, 2, 1), budget_share=1.0, max_epochs=3)
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=4, percent=85)
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

_SMALL_FILE_BYTES = 128 << 20
_BYTES_PER_TASK = 1 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` without enforcing a schema.

    A single small file is usually one row group, which only one task can read. Text processing
    costs far more than a shuffle, so such files are repartitioned across the available cores.
    """
    df = spark.read.parquet(f"{escape_glob(str(data_dir))}/{table_name}.parquet")
    file_system, path = locate(spark, f"{data_dir}/{table_name}.parquet")
    status = file_system.getFileStatus(path)
    n_partitions = min(
        status.getLen() // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    is_small_file = status.isFile() and status.getLen() <= _SMALL_FILE_BYTES
    return df.repartition(n_partitions) if is_small_file and n_partitions > 1 else df


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder with {filename}."
        )
    return os.path.join(directory, filename)


def indexed_token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, and read each back through the index."""
    vocabulary_path = tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    store = write_token_store(
        read_corpus_table(spark, data_dir), vocabulary_path, END_ID, output_dir
    )
    return store.read(spark, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def pairwise_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a quarter of the labels from training."""
    train_labels = read_corpus_table(spark, data_dir, "labels").where(
        f"NOT {IS_HELD_OUT}"
    )
    scored = score_by_labels(read_corpus_table(spark, data_dir), train_labels)
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted", "strength"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 85% or more on 4-word shingles."""
    groups = similarity_groups(
        read_corpus_table(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    ranks_path = tokenizer_path(BYTE_RANKS, tokenizer_dir)
    return byte_bpe.round_trip(
        read_corpus_table(spark, data_dir), ranks_path
    ).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def fair_queue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized dataset mix."""
    return DatasetMix(read_corpus_table(spark, data_dir), RECIPE).usage()


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and result, using its source as the host."""
    return evaluate_documents(read_corpus_table(spark, data_dir)).drop("key")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training text with a loss mask."""
    turns = collect_turns(read_corpus_table(spark, data_dir, "conversations"))
    return format_chats(turns).drop("turns")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's matches and group at a cosine similarity of 0.9 or more."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans; return each document's word counts and cleaned-text digest."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    text_digest = sha2(normalize_whitespace(text_or_empty()), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


JOBS = {
    job.__name__: job
    for job in (
        page_main_text,
        host_quality_rules,
        pairwise_quality,
        jaccard_groups,
        embedding_groups,
        repeated_passages,
        fair_queue_mix,
        formatted_conversations,
        bpe_round_trip,
        indexed_token_shards,
    )
}
