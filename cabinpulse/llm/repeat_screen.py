"""Prefilter text for segments that may contain a repeated window, without counting every window.

Each window has an anchor (its minimizer): the word n-gram in it with the smallest hash. Identical
windows have the same anchor and adjacent windows usually share one, so counting about one anchor
per fourteen words rules out every window with a unique anchor. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, xxhash64

from cabinpulse.llm.batches import (
    as_bytes,
    find_true_runs,
    iter_text_slices,
    make_window_hasher,
    hash_words,
)
from cabinpulse.llm.workspace import Workspace

ANCHOR_WORDS = 8
MAX_SEGMENT_WINDOWS = 1024


def find_candidate_segments(
    texts: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Return ``key``, ``start`` and single-spaced ``text`` for each run of candidate windows.

    ``texts`` must have ``key`` and ``text`` columns. Runs are split into segments of at most
    ``MAX_SEGMENT_WINDOWS`` windows, whose text overlaps so that each window is in exactly one.
    """
    anchor_words = min(ANCHOR_WORDS, width)
    hash_ngrams = make_window_hasher(anchor_words)
    ngrams_per_window = width - anchor_words + 1

    def iter_ngram_hashes(text_slice: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        for row, hashes in enumerate(hash_words(text_slice)):
            if len(hashes) >= width:
                yield row, hash_ngrams(hashes).view(np.int64)

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["text"]):
                minimizers = {
                    row: _select_minimizers(hashes, ngrams_per_window)
                    for row, hashes in iter_ngram_hashes(text_slice)
                }
                if minimizers:
                    row_indices = np.repeat(
                        list(minimizers), list(map(len, minimizers.values()))
                    )
                    owners = batch["owner"][rows]
                    anchors = np.concatenate(list(minimizers.values()))
                    yield pa.record_batch(
                        {"owner": owners.take(row_indices), "anchor": anchors}
                    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["text"]):
                keys, raw_texts = as_bytes(batch["key"][rows]), as_bytes(text_slice)
                unique_anchors = batch["lone"][rows].to_numpy(zero_copy_only=False)
                records = []
                for row, hashes in iter_ngram_hashes(text_slice):
                    candidate_mask = _not_in_sorted(
                        _sliding_extrema(np.minimum, hashes, ngrams_per_window),
                        unique_anchors[row],
                    )
                    records += [
                        (keys[row], *segment)
                        for segment in _iter_segments(
                            raw_texts[row], candidate_mask, width
                        )
                    ]
                if records:
                    columns = map(
                        pa.array, zip(*records), [pa.binary(), pa.int32(), pa.binary()]
                    )
                    yield pa.record_batch(list(columns), ["key", "start", "text"])

    # Hash collisions on owner are harmless: a text only receives extra anchors that are also unique.
    texts_with_owner = texts.withColumn("owner", xxhash64("key"))
    anchors = texts_with_owner.drop("key").mapInArrow(
        extract_anchors, "owner long, anchor long"
    )
    unique_anchors = workspace.store(
        anchors.groupBy("anchor")
        .agg(count("*").alias("n"), F.min("owner").alias("owner"))
        .where("n = 1")
        .groupBy("owner")
        .agg(sort_array(collect_list("anchor")).alias("lone"))
    )
    texts_with_anchors = texts_with_owner.join(unique_anchors, "owner", "left")
    segments = texts_with_anchors.mapInArrow(
        extract_segments, "key binary, start int, text binary"
    )
    return segments.withColumn("text", col("text").cast("string"))


def _sliding_extrema(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` values by doubling the window size."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _select_minimizers(hashes: np.ndarray, ngrams_per_window: int) -> np.ndarray:
    """Return the hash at each position that is the minimum of some window, including ties."""
    padding = np.full(ngrams_per_window - 1, np.iinfo(np.int64).min)
    minima = np.concatenate(
        [padding, _sliding_extrema(np.minimum, hashes, ngrams_per_window), padding]
    )
    return hashes[_sliding_extrema(np.maximum, minima, ngrams_per_window) == hashes]


def _not_in_sorted(values: np.ndarray, sorted_values: np.ndarray | None) -> np.ndarray:
    if sorted_values is None:
        return np.ones(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        != values
    )


def _iter_segments(
    text: bytes, candidate_mask: np.ndarray, width: int
) -> Iterator[tuple[int, bytes]]:
    runs = find_true_runs(candidate_mask).tolist()
    words = text.split() if runs else []
    for run_start, run_stop in runs:
        for start in range(run_start, run_stop, MAX_SEGMENT_WINDOWS):
            yield start, b" ".join(
                words[start : min(start + MAX_SEGMENT_WINDOWS, run_stop) + width - 1]
            )
