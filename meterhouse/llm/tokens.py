"""Encodes full texts to token ids using a ``tokenizers`` JSON file."""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from meterhouse.llm.batches import as_bytes, flatten_bytes, concat_ranges, split_words

# Size limit of a worker's word cache. When it is exceeded, all words outside the current batch are evicted.
CACHE_BYTES = 64 << 20

_TEXTS_PER_CALL = 16
_WORDS_PER_TEXT = 48
_SEPARATOR = "^"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = " The quick  brown fox's\tjumps over,\n\n42 \r\nlazy dogs... e.g. naïve\x0b-\x0c中文 a^b incomprehensibly. "


class TextEncoder:
    """Encodes texts to token ids without adding special tokens.

    Word-level tokenizers drop whitespace, end a word at a comma or period, and pass a-z words to
    their model unchanged. If a probe text confirms this behavior, each distinct word is encoded
    once and cached, which is several times faster. Otherwise, the full texts are encoded directly.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        ids = (
            self._word_by_word(texts)
            if self.is_word_level
            else _encode_each(self._tokenizer, texts)
        )
        return np.split(ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:-1])

    @cached_property
    def is_word_level(self) -> bool:
        probe_texts = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        return self._word_by_word(probe_texts) == _encode_each(
            self._tokenizer, probe_texts
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model_alone(self) -> Tokenizer:
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = WhitespaceSplit()
        return tokenizer

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(_pad_punctuation(texts))
        ids_by_word = self._recall(words.distinct)
        offsets = ids_by_word.offsets.to_numpy()
        sizes = np.diff(offsets)[words.index]
        ids = ids_by_word.flatten().to_numpy()[
            concat_ranges(offsets[words.index], sizes)
        ]
        return pa.ListArray.from_arrays(
            _sizes_to_offsets(sizes)[_sizes_to_offsets(words.per_text)], ids
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct ``words``, encoding only the cache misses."""
        word_idx = pc.index_in(self._words, value_set=words)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            word_idx.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(words.take(cache_misses))]
        )
        ids = self._word_ids.take(cache_idx)
        if self._words.nbytes + self._word_ids.nbytes > CACHE_BYTES:
            self._words, self._word_ids = words, ids
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_ascii_lower = pc.match_substring_regex(words, "^[a-z]+$")
        has_separator = pc.match_substring(words, _SEPARATOR)
        is_other = pc.invert(pc.or_(is_ascii_lower, has_separator))
        parts = [
            _encode_concatenated(self._model_alone, words.filter(is_ascii_lower)),
            _encode_concatenated(self._tokenizer, words.filter(is_other)),
            _encode_each(self._tokenizer, words.filter(has_separator)),
        ]
        original_idx = np.concatenate(
            [
                pc.indices_nonzero(mask)
                for mask in (is_ascii_lower, is_other, has_separator)
            ]
        )
        return pa.concat_arrays(parts).take(original_idx.argsort(kind="stable"))


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def _pad_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each comma or period that follows an a-z letter."""
    data, offsets = flatten_bytes(texts)
    punct_idx = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    punct_idx = punct_idx[
        (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
    ]
    buffers = (offsets + np.searchsorted(punct_idx, offsets)).astype(
        np.int32
    ), np.insert(data, punct_idx, ord(" "))
    return pa.Array.from_buffers(
        pa.string(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    parts = [pa.array([], _TOKEN_IDS_TYPE)]
    for batch_start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = [
            text.decode(errors="replace")
            for text in as_bytes(texts.slice(batch_start, _TEXTS_PER_CALL))
        ]
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        parts.append(
            pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(parts)


def _encode_concatenated(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode like :func:`_encode_each` at half the cost, by joining words with a separator and splitting on its id."""
    groups = pa.ListArray.from_arrays(
        [*range(0, len(words), _WORDS_PER_TEXT), len(words)], words
    )
    texts = pc.binary_join_element_wise(
        pc.binary_join(groups, f" {_SEPARATOR} "), _SEPARATOR, " "
    )
    ids = _encode_each(tokenizer, texts).flatten().to_numpy()
    separator_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
    word_ends = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(word_ends) != len(words):
        return _encode_each(tokenizer, words)
    return pa.ListArray.from_arrays(
        np.append(0, word_ends - np.arange(len(word_ends))), np.delete(ids, word_ends)
    )
