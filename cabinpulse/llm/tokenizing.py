"""Encoding a task's texts with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cabinpulse.llm.batches import (
    ID_LIST_TYPE,
    EncodingCache,
    as_bytes,
    list_array,
    sizes_to_offsets,
    split_words,
)

_WORDS_PER_CALL = 256
_WHITESPACE_PROBE = " It's  12\t345,\n\n(é \u0301a)\x0b!\x0c?\r\n中 文 "


class TextEncoder:
    """Gives ``Tokenizer.encode(text, add_special_tokens=False)`` for whole texts.

    A vocabulary that marks word ends and ignores white space encodes each word on its own. Its
    words are cached, which is several times faster; any other vocabulary gets whole texts.
    """

    def __init__(self, source: bytes):
        self._tokenizer = Tokenizer.from_buffer(source)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.max_id = max(self._tokenizer.get_vocab().values())
        self._words = None
        if json.loads(source)["model"].get("end_of_word_suffix"):
            by_word = chain.from_iterable(map(self._ids, _WHITESPACE_PROBE.split()))
            if list(by_word) == self._ids(_WHITESPACE_PROBE):
                self._words = EncodingCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        if self._words:
            return self._words.encode(*split_words(texts))
        return pa.array(map(self._ids, _as_strings(texts)), ID_LIST_TYPE)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words, ids, sizes = _as_strings(words), [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            some = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            sizes.append(
                np.bincount(np.array(encoded.word_ids, np.int32), minlength=len(some))
            )
        return list_array(np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes)))


def _as_strings(texts: pa.Array) -> list[str]:
    return [data.decode(errors="replace") for data in as_bytes(texts)]
