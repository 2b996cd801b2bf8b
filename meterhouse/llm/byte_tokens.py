"""Tokenizers that represent tokens as byte strings, so token boundaries can be compared across tokenizers."""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterhouse.llm.batches import as_bytes, unflatten_bytes, flatten_bytes

_SPACE = ord(" ")
_WORDS_PER_CALL = 64
_IDS = pa.list_(pa.int32())

# Lookup table: true for bytes that never end the UTF-8 encoding of a whitespace character.
_IS_WORD_END_BYTE = ~np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


class Tokens(NamedTuple):
    """The flattened token ``ids`` of a batch of texts, and the ``offsets`` that delimit each text."""

    ids: np.ndarray
    offsets: np.ndarray


class ByteTokenizer(ABC):
    """Base tokenizer that is serialised as its file contents and loaded lazily on first use."""

    def __init__(self, definition: bytes) -> None:
        self._definition = definition

    @abstractmethod
    def _spell_tokens(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token ID."""

    @abstractmethod
    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        """Return the token IDs of each text. Texts must begin with a space."""

    @cached_property
    def spellings(self) -> pa.Array:
        return pa.array(self._spell_tokens(), pa.large_binary())

    @cached_property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.spellings).to_numpy()

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode texts to token IDs, without special tokens. Each text must begin with a space.

        If no token spans a word and the space after it, words can be encoded independently. Each
        distinct word is then encoded only once, and memory use stays low for texts of any length.
        """
        if not self._keeps_words_apart:
            return self._plainly(texts)
        data, offsets = flatten_bytes(texts)
        single_spaces = (
            np.flatnonzero(
                _IS_WORD_END_BYTE[data[:-2]]
                & (data[1:-1] == _SPACE)
                & (data[2:] != _SPACE)
            )
            + 1
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[single_spaces] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return Tokens(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def spells(self, tokens: Tokens, texts: pa.Array) -> np.ndarray:
        """Return whether each text round-trips, i.e. equals the concatenated bytes of its tokens."""
        data, offsets = flatten_bytes(self.spellings.take(tokens.ids))
        return pc.equal(unflatten_bytes(data, offsets[tokens.offsets]), texts).to_numpy(
            zero_copy_only=False
        )

    @cached_property
    def _keeps_words_apart(self) -> bool:
        space_positions = (
            (token, match.start())
            for token in as_bytes(self.spellings)
            for match in re.finditer(b" ", token)
        )
        return not any(
            position and _IS_WORD_END_BYTE[token[position - 1]]
            for token, position in space_positions
        )

    def _plainly(self, texts: pa.Array) -> Tokens:
        ids = pa.array(
            self._encode_each(
                [text.decode(errors="replace") for text in as_bytes(texts)]
            ),
            _IDS,
        )
        return Tokens(ids.values.to_numpy(), ids.offsets.to_numpy())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks to reduce per-call overhead, then split the tokens by byte offset."""
        data, offsets = flatten_bytes(words)
        is_chunk_end = ~_IS_WORD_END_BYTE[data[offsets[1:] - 1]]
        is_chunk_end[::-_WORDS_PER_CALL] = True
        chunks = unflatten_bytes(data, np.append(0, offsets[1:][is_chunk_end]))
        tokens = self._plainly(chunks)
        if self.spells(tokens, chunks).all():
            tokens = Tokens(
                tokens.ids,
                np.searchsorted(
                    np.cumsum(self.lengths[tokens.ids]), offsets, side="right"
                ),
            )
        else:
            tokens = self._plainly(words)
        return pa.ListArray.from_arrays(tokens.offsets, tokens.ids)


class ByteLevelTokenizer(ByteTokenizer):
    """Wraps a byte-level ``tokenizers`` JSON file, whose vocabulary maps each byte to a printable character."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _spell_tokens(self) -> list[bytes]:
        # Printable Latin-1 bytes map to themselves; space and the rest map to code points from U+0100 upwards.
        remapped_bytes = [
            byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
        ]
        codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
        tokens = map(
            self._tokenizer.id_to_token,
            range(max(self._tokenizer.get_vocab().values()) + 1),
        )
        return [
            (token or "").translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]


class PieceTokenizer(ByteTokenizer):
    """Wraps a SentencePiece model, which represents a space as U+2581 and prepends one to every text."""

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def _spell_tokens(self) -> list[bytes]:
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(
                map(self._model.id_to_piece, range(self._model.vocab_size()))
            )
        ]

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)


def load_byte_tokenizer(definition: bytes) -> ByteTokenizer:
    """Create a tokenizer from the contents of a ``tokenizers`` JSON file or a SentencePiece model."""
    return (
        ByteLevelTokenizer(definition)
        if definition.lstrip().startswith(b"{")
        else PieceTokenizer(definition)
    )
