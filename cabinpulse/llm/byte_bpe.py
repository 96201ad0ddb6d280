"""Byte-level BPE in SQL: each task encodes and decodes its rows in an in-memory DuckDB database.

The output matches tiktoken for the same rank file. No shuffle is required, and each worker runs
the merge query only once per distinct piece of text.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cabinpulse.llm.batches import (
    ID_LIST_TYPE,
    EncodingCache,
    as_bytes,
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    pack_ids,
    make_worker_loader,
    slice_by_size,
    iter_text_slices,
)
from cabinpulse.llm.columns import text_or_empty

# Pre-tokenization regex used with the rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WINDOW_BYTES = 64
ROWS_PER_QUERY = 100_000

CREATE_MERGES_SQL = """
    CREATE TABLE merges AS
    SELECT head.id AS token, tail.id AS follower, whole.id AS merged
    FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) whole
    JOIN vocabulary head ON head.hex = whole.hex[:cut]
    JOIN vocabulary tail ON tail.hex = whole.hex[cut + 1:]
"""

# A token's ID is also its merge rank. Each iteration merges a word's lowest-rank pair by dropping
# the left row and writing the merged token to the right row. A word with no pair left in the merge
# table is emitted with settled = true.
MERGE_PAIRS_SQL = """
    WITH RECURSIVE state(word, pos, token, follower, settled) AS (
        SELECT word, pos, token, follower, false FROM symbols
        UNION ALL
        SELECT word,
               CASE WHEN pos > best_pos THEN pos - 1 ELSE pos END,
               CASE WHEN pos = best_pos + 1 THEN best_token ELSE token END,
               CASE WHEN pos = best_pos - 1 THEN best_token ELSE follower END,
               best_pos IS NULL
        FROM state LEFT JOIN (
            SELECT word,
                   min(merged) AS best_token,
                   (min(merged * 4294967296 + pos) & 4294967295)::INTEGER AS best_pos
            FROM state JOIN merges USING (token, follower)
            GROUP BY word
        ) USING (word)
        WHERE NOT settled AND pos IS DISTINCT FROM best_pos
    )
    SELECT word, token FROM state WHERE settled ORDER BY word, pos
"""

CONCATENATE_TOKENS_SQL = """
    SELECT doc, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes, count(*) AS n_known
    FROM tokens JOIN vocabulary USING (id)
    GROUP BY doc
"""


def encode(docs_df: DataFrame, rank_file: str) -> DataFrame:
    """Tokenize each row's full ``text`` with a ``.tiktoken`` rank file and add ``token_ids``.

    Null or empty text yields an empty array, and special tokens are encoded as ordinary text. On
    rank ties, the leftmost pair merges first. All rows and other columns are preserved, including
    duplicate rows and null IDs; an existing ``token_ids`` column is replaced. An empty input
    returns an empty DataFrame.
    """
    get_codec = _make_codec_loader(docs_df, rank_file)

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield get_codec().encode(texts)

    return docs_df.withColumn("token_ids", bpe_encode(text_or_empty()))


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    A null or empty array yields empty bytes. An array with a null or unknown ID yields null.
    """
    get_codec = _make_codec_loader(df, rank_file)

    @arrow_udf("binary")
    def bpe_decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return df.withColumn("decoded", bpe_decode("token_ids"))


def round_trip(docs_df: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds the token IDs as little-endian unsigned 32-bit integers.
    """
    get_codec = _make_codec_loader(docs_df, rank_file)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                ids = get_codec().encode(texts)
                columns = [
                    batch["doc_id"][row_slice],
                    pack_ids(ids),
                    get_codec().decode(ids),
                ]
                yield pa.record_batch(columns, ["doc_id", "packed_ids", "decoded"])

    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        encode_and_decode, "doc_id long, packed_ids binary, decoded binary"
    )


def _make_codec_loader(df: DataFrame, rank_file: str) -> Callable[[], Codec]:
    return make_worker_loader(df.sparkSession, Codec, Path(rank_file).read_bytes())


class Codec:
    """Per-worker BPE codec that holds a rank file's vocabulary and merge table in DuckDB."""

    def __init__(self, rank_file_bytes: bytes):
        lines = (line.split() for line in rank_file_bytes.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._sizes = {rank: len(token) for token, rank in self._ranks.items()}
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        # Avoid the regex package: it recognizes newer Unicode letters than tiktoken does, and
        # would split them differently.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._phrases = EncodingCache(self._encode_phrases)
        self._pieces = EncodingCache(self._encode_pieces)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        ids = pa.array(self._ranks.values(), pa.int32())
        ranks = pa.table({"id": ids, "hex": [token.hex() for token in self._ranks]})
        self._database.register("ranks", ranks)
        self._database.execute("CREATE TABLE vocabulary AS FROM ranks")
        self._database.execute(CREATE_MERGES_SQL)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        return self._phrases.encode(*_split_before_spaces(texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if any ID is out of vocabulary."""
        flat_ids = ids.flatten()
        missing_counts = ids.value_lengths().fill_null(0).to_numpy().copy()
        doc_indices = np.repeat(np.arange(len(ids), dtype=np.int32), missing_counts)
        tokens = pa.table(
            {
                "doc": doc_indices,
                "pos": np.arange(len(flat_ids), dtype=np.int32),
                "id": flat_ids,
            }
        )
        chunks: list[list[bytes]] = [[] for _ in range(len(ids))]
        for start in range(0, len(tokens), ROWS_PER_QUERY):
            self._database.register("tokens", tokens.slice(start, ROWS_PER_QUERY))
            for doc, data, n_known in self._database.execute(
                CONCATENATE_TOKENS_SQL
            ).fetchall():
                chunks[doc].append(data)
                missing_counts[doc] -= n_known
        return pa.array(
            list(map(b"".join, chunks)), pa.binary(), mask=missing_counts > 0
        )

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        phrase_splits = [
            self._split(data.decode(errors="replace")) for data in as_bytes(phrases)
        ]
        pieces = pa.array(
            [piece for splits in phrase_splits for piece, _ in splits], pa.string()
        )
        return self._pieces.encode(
            pieces, sizes_to_offsets(list(map(len, phrase_splits)))
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        pieces = as_bytes(pieces)
        all_windows = (
            window
            for p in pieces
            if p not in self._ranks
            for _, window in _overlapping_windows(p)
        )
        unique_windows = list(dict.fromkeys(all_windows))
        ids_by_window = dict(
            zip(unique_windows, self._contract(unique_windows), strict=True)
        )

        def encode_piece(piece: bytes) -> list[int]:
            if piece in self._ranks:
                return [self._ranks[piece]]
            return ids_by_window.get(piece) or self._stitch(piece, ids_by_window)

        return pa.array(map(encode_piece, pieces), ID_LIST_TYPE)

    def _contract(self, pieces: Sequence[bytes]) -> Iterator[list[int]]:
        """Apply BPE merges with the recursive query and yield each piece's token IDs."""
        pieces = pa.array(pieces, pa.binary())
        sizes = pc.binary_length(pieces).to_numpy()
        for row_slice in slice_by_size(sizes, ROWS_PER_QUERY) if len(pieces) else ():
            data, offsets = flatten_bytes(pieces[row_slice])
            word = np.repeat(
                np.arange(len(offsets) - 1, dtype=np.int32), sizes[row_slice]
            )
            pos = np.arange(len(data), dtype=np.int32) - offsets[word]
            token = self._byte_ids[data]
            next_token = np.roll(token, -1)
            next_token[offsets[1:] - 1] = -1
            symbols = pa.table(
                {"word": word, "pos": pos, "token": token, "follower": next_token}
            )
            self._database.register("symbols", symbols)
            merged = self._database.execute(MERGE_PAIRS_SQL).fetchnumpy()
            ids = list_array(
                merged["token"], sizes_to_offsets(np.bincount(merged["word"]))
            )
            yield from map(np.ndarray.tolist, ids.to_numpy(zero_copy_only=False))

    def _stitch(self, piece: bytes, ids_by_window: dict[bytes, list[int]]) -> list[int]:
        """Encode a long piece by splicing its windows' token IDs, which avoids quadratic time.

        A token sequence is the BPE encoding of its text if and only if every adjacent pair is the
        encoding of its own text. Two encodings can therefore be spliced at any token they share
        at the same byte offset. A window with no shared token is re-encoded from progressively
        earlier token boundaries.
        """
        ids: list[int] = []
        offsets = [0]

        def try_splice(start: int, window_ids: list[int]) -> bool:
            window_offsets = list(
                accumulate(map(self._sizes.get, window_ids), initial=start)
            )
            for window_idx, (offset, token) in enumerate(
                zip(window_offsets, window_ids)
            ):
                idx = bisect_left(offsets, offset)
                if offset == 0 or (
                    idx < len(ids) and offsets[idx] == offset and ids[idx] == token
                ):
                    ids[idx:], offsets[idx:] = (
                        window_ids[window_idx:],
                        window_offsets[window_idx:],
                    )
                    return True
            return False

        for start, window in _overlapping_windows(piece):
            stop, lookback = start + len(window), 1
            while not try_splice(start, ids_by_window[window]):
                start, lookback = (
                    offsets[max(bisect_left(offsets, start) - lookback, 0)],
                    2 * lookback,
                )
                window = piece[start:stop]
                if window not in ids_by_window:
                    ids_by_window[window] = next(self._contract([window]))
        return ids


def _overlapping_windows(piece: bytes) -> list[tuple[int, bytes]]:
    """Split a piece into ``(start, bytes)`` windows with 50% overlap, or one window if short."""
    if len(piece) <= WINDOW_BYTES:
        return [(0, piece)]
    stride = WINDOW_BYTES // 2
    return [
        (i, piece[i : i + WINDOW_BYTES]) for i in range(0, len(piece) - stride, stride)
    ]


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace; return a flat array of phrases and each text's offset into it.

    No ``SPLIT_PATTERN`` match contains whitespace after a non-whitespace character, so splitting
    there does not affect tokenization. No split is made after a character that shares its UTF-8
    lead byte with a non-ASCII whitespace character.
    """
    data, offsets = flatten_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    maybe_space = is_space.copy()
    maybe_space[1:] |= data[:-1] == 0xC2
    maybe_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data)] = is_space[1:] & ~maybe_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
