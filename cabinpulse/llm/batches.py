"""Helpers for processing Arrow string arrays in size-bounded slices within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
CACHE_BYTES = 32 << 20
ID_LIST_TYPE = pa.list_(pa.int32())

Tool = TypeVar("Tool")


def make_worker_loader(
    spark: SparkSession, factory: Callable[[bytes], Tool], source: bytes
) -> Callable[[], Tool]:
    """Broadcast a vocabulary file; return a loader that caches ``factory(source)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def load_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(cache["source"])
        return cache["tool"]

    return load_resource


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split items into contiguous slices, each over ``limit`` by at most its first item's size."""
    split_points = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[1:] // limit)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row_slice, texts)`` chunks of about ``SLICE_BYTES``. Nulls become empty strings."""
    texts = texts.fill_null("")
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy()):
        yield row_slice, texts[row_slice].cast(pa.string())
    # Spark keeps idle workers alive, so they would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each string to a ``bytes`` object."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all strings as a flat array, along with each string's offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of IDs as little-endian unsigned 32-bit integers."""
    offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
    return binary_array(ids.flatten().to_numpy().astype("<u4"), 4 * offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace; return a flat array of words and each text's offset into it."""
    parts = pc.ascii_split_whitespace(texts)
    flat_parts = parts.flatten()
    is_word = pc.binary_length(flat_parts).to_numpy() > 0
    return (
        flat_parts.filter(is_word),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def word_bounds(text: bytes) -> np.ndarray:
    """Return the start and end byte offsets of each word in ``text``."""
    data = np.frombuffer(text, np.uint8)
    return find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end index of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return an array of 64-bit word hashes for each text."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )
    return np.split(hashes[encoded.indices.to_numpy()], offsets[1:-1])


def make_window_hasher(width: int) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps word hashes to one hash per sliding window of ``width`` words."""
    factors = splitmix64(np.arange(width, dtype=np.uint64), 0) | np.uint64(1)
    return lambda hashes: (
        np.correlate(hashes, factors) if len(hashes) >= width else hashes[:0]
    )


def splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply SplitMix64, a seeded pseudo-random permutation of the unsigned 64-bit integers."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


class EncodingCache:
    """Cache of token IDs per text part that calls ``encode_fn`` only on cache misses.

    The cache stops growing at ``CACHE_BYTES``, by which point it holds the frequent parts.
    """

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode_fn
        self._parts = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, parts: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Encode the parts and concatenate their token IDs, in order, within each offset range."""
        dict_array = parts.cast(pa.binary()).dictionary_encode()
        dict_indices = pc.index_in(self._parts, value_set=dict_array.dictionary)
        hits = dict_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
        ids = self._ids.filter(dict_indices.is_valid())
        if len(misses):
            new_parts = dict_array.dictionary.take(misses)
            new_ids = self._encode(new_parts)
            ids = pa.concat_arrays([ids, new_ids])
            if self._parts.nbytes + self._ids.nbytes + new_parts.nbytes < CACHE_BYTES:
                self._parts = pa.concat_arrays([self._parts, new_parts])
                self._ids = pa.concat_arrays([self._ids, new_ids])
        ids_by_part = ids.take(
            np.argsort(np.concatenate([hits, misses]))[dict_array.indices.to_numpy()]
        )
        return list_array(ids_by_part.values, ids_by_part.offsets.to_numpy()[offsets])
