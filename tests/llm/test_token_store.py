"""Test token stores against the tokenizers library using raw reads, key lookups and Spark reads."""

import io
import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cabinpulse.llm import queries
from cabinpulse.llm.perfect_hash import PerfectHash
from cabinpulse.llm.token_store import TokenStore, write_token_store
from cabinpulse.llm.tokenizing import TextEncoder
from cabinpulse.sources.scratch import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    sort_rows,
    make_edge_case_rows,
    make_unique_text,
)

ROWS = make_edge_case_rows() + [(7, make_unique_text(seed, 5)) for seed in range(40)]


def encode_texts(texts, tokenizer_name=queries.WORD_VOCABULARY):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def write(spark, rows, store_dir):
    tokenizer_path = queries.tokenizer_path(queries.WORD_VOCABULARY)
    return write_token_store(documents(spark, rows), tokenizer_path, 2, store_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return the path of a token store in which the rows for doc_id 7 span multiple shards."""
    store_dir = tmp_path_factory.mktemp("token store")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write(spark, ROWS, store_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # Simulate a partial shard left by a task that failed mid-write.
    (store_dir / "shards" / "000000-lost.ids").write_bytes(b"\xff" * 11)
    return store_dir


def test_query_matches_reference_on_sample_data(spark, tables):
    doc_ids, texts, _ = zip(*sorted(read_input_rows(tables("sf0.001"))))
    token_arrays = [
        np.array([*token_ids, 2], "<u4") for token_ids in encode_texts(texts)
    ]
    lengths = list(map(len, token_arrays))
    expected = zip(
        doc_ids, accumulate(lengths, initial=0), lengths, map(zlib.crc32, token_arrays)
    )
    assert collect_sorted_rows(
        queries.indexed_token_shards(spark, tables("sf0.001"))
    ) == sort_rows(expected)


def test_shards_form_contiguous_token_stream_in_id_order(spark, folder):
    shards = json.loads((folder / "manifest.json").read_text())["shards"]
    stream = np.concatenate(
        [np.fromfile(folder / name, "<u2") for _, name, _ in shards]
    )
    rows = sorted(TokenStore(folder).read(spark).collect(), key=lambda row: row.start)
    assert len(shards) > 2
    assert stream.tolist() == [token for row in rows for token in row.token_ids]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id),
    ]
    assert [row.occurrence for row in rows if row.doc_id == 7] == list(range(40))
    doc_ids, texts = zip(*ROWS)
    expected = zip(doc_ids, [[*token_ids, 2] for token_ids in encode_texts(texts)])
    assert sort_rows((row.doc_id, row.token_ids) for row in rows) == sort_rows(expected)
    for row in rows:
        assert (
            TokenStore(folder).get(row.doc_id, row.occurrence).tolist() == row.token_ids
        )


def test_fingerprints_reject_unknown_keys(spark, folder):
    store = TokenStore(folder)
    assert all(store.get(doc_id) is None for doc_id in range(2000, 3000))
    assert store.get(7, occurrence=40) is None
    keys_df = create_local_dataframe(
        spark, [(1003,), (1003,), (1006,), (999,)], "doc_id long"
    )
    assert collect_sorted_rows(store.fetch(keys_df).select("doc_id", "token_ids")) == [
        (doc_id, store.get(doc_id).tolist()) for doc_id in (1003, 1006)
    ]


def test_does_not_overwrite_existing_store(spark, folder):
    with pytest.raises(FileExistsError):
        write(spark, ROWS, folder)


def test_empty_table(spark, tmp_path):
    store = write(spark, [], tmp_path)
    assert store.read(spark).collect() == []
    assert store.get(1) is None


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_library_with_cold_and_warm_cache(name):
    with open(queries.tokenizer_path(name), "rb") as file:
        encoder = TextEncoder(file.read())
    for texts in (EDGE_CASE_TEXTS[1:6], EDGE_CASE_TEXTS[1:], [""]):
        assert encoder.encode(pa.array(texts)).to_pylist() == encode_texts(texts, name)


@pytest.mark.parametrize("n_keys", [1, 2, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    buffer = io.BytesIO()
    PerfectHash.build(keys).write(buffer)
    assert 8 * buffer.tell() < 3.5 * n_keys + 1024
    buffer.seek(0)
    assert np.array_equal(
        np.sort(PerfectHash.read(buffer).slots(keys)), np.arange(n_keys)
    )


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 2), np.uint64))
