"""Language-agnostic document features: length, character classes and repetition."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cabinpulse.llm.batches import (
    as_bytes,
    list_array,
    iter_text_slices,
    make_window_hasher,
    word_bounds,
    hash_words,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>{}[]\\^~=_",
    "other_marks": b"\"'()+-/:@`",
    "line_ends": b"\n",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
FEATURES = (
    "log_words",
    "log_word_bytes",
    "short_words",
    "distinct_words",
    "top_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
    *_BYTE_CLASSES,
)


def text_features(text: Column) -> Column:
    """Return a text's ``FEATURES`` as an array of log-scaled lengths and square roots of ratios."""
    class_masks = np.array(
        [
            np.isin(range(256), list(class_bytes))
            for class_bytes in _BYTE_CLASSES.values()
        ],
        float,
    )
    hash_trigrams = make_window_hasher(3)

    def compute_features(raw_text: bytes, word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return np.zeros(len(FEATURES))
        word_lengths = np.diff(word_bounds(raw_text))
        word_counts = np.unique_counts(word_hashes).counts
        trigrams = np.sort(hash_trigrams(word_hashes))
        lines = [line for line in raw_text.split(b"\n") if line.strip()]
        word_stats = [
            np.count_nonzero(word_lengths <= 3),
            len(word_counts),
            word_counts.max(),
            np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
            np.count_nonzero(trigrams[1:] == trigrams[:-1]),
        ]
        byte_ratios = (
            class_masks
            @ np.bincount(np.frombuffer(raw_text, np.uint8), minlength=256)
            / len(raw_text)
        )
        ratios = [
            *np.divide(word_stats, len(word_hashes)),
            1 - len(set(lines)) / len(lines),
            *byte_ratios,
        ]
        return np.array(
            [
                math.log1p(len(word_hashes)),
                math.log(word_lengths.mean()),
                *np.sqrt(ratios),
            ]
        )

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                rows = list(map(compute_features, as_bytes(texts), hash_words(texts)))
                yield list_array(
                    np.concatenate(rows), len(FEATURES) * np.arange(len(rows) + 1)
                )

    return extract_features(text)
