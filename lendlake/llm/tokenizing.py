"""Encode blocks of texts to token ids with the tokenizers library, either per text or once per distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lendlake.llm.chunks import ChunkCache, split_into_chunks
from lendlake.llm.words import to_list_array

type Encoder = Callable[[pa.Array], pa.ListArray]

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t\n\r".encode(), f"{ascii_lowercase}   ".encode()
)
_WORDS_PER_LINE = 64
_WORD_SEPARATOR = " ~ "
_PROBE_TEXT = " It's ONE,  two.\tAnd\r\n\n3 . Four.five, e.g. six... "


def text_encoder(tokenizer_file: str) -> Encoder:
    """Return an encoder that tokenizes whole texts without adding special tokens."""
    tokenizer = _load(tokenizer_file)
    return lambda texts: pa.array(
        _ids(tokenizer, texts.to_pylist()), pa.list_(pa.int32())
    )


def word_encoder(tokenizer_file: str) -> Encoder:
    """Return an encoder that caches ids per word, matching `text_encoder` but running several times faster.

    The tokenizer must ignore case, drop whitespace, and split letters from a following period or comma. Otherwise the
    ids would differ, so a ValueError is raised.
    """
    tokenizer = _load(tokenizer_file)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    special_tokens = [
        token.content.encode().translate(_NORMALIZATION_TABLE) for token in added_tokens
    ]
    cache = ChunkCache(lambda words: _segment(tokenizer, words))

    def encode(texts):
        return cache.encode(_split_words(texts, special_tokens))

    splits_special_token = any(
        delimiter in token for token in special_tokens for delimiter in b" .,"
    )
    if splits_special_token or encode(pa.array([_PROBE_TEXT])).to_pylist() != _ids(
        tokenizer, [_PROBE_TEXT]
    ):
        raise ValueError(
            "this tokenizer keeps whitespace, case or punctuation, so it cannot be applied word by word"
        )
    return encode


def _segment(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Tokenize words in separator-delimited lines, since the library's per-call overhead exceeds the cost of a word."""
    separator_id = _ids(tokenizer, [_WORD_SEPARATOR])[0][-1]
    lines = [
        words[start : start + _WORDS_PER_LINE]
        for start in range(0, len(words), _WORDS_PER_LINE)
    ]
    encoded = _ids(tokenizer, [_WORD_SEPARATOR.join([*line, ""]) for line in lines])
    for line_idx, line in enumerate(lines):
        if encoded[line_idx].count(separator_id) != len(line):
            encoded[line_idx] = [
                token
                for ids in _ids(tokenizer, line)
                for token in (*(~token_id for token_id in ids), separator_id)
            ]
    ids = np.fromiter(chain.from_iterable(encoded), np.int32)
    ends = np.flatnonzero(ids == separator_id)
    # If a word contained the separator, its line's ids were escaped with bitwise NOT above. Restore them here.
    return to_list_array(
        np.append(0, ends - np.arange(len(words))),
        np.delete(np.where(ids < 0, ~ids, ids), ends),
    )


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    # A task has one core, but by default the library starts a thread, with its own heap, for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _split_words(texts: pa.Array, special_tokens: Sequence[bytes]) -> pa.ListArray:
    """Split texts into words, normalizing each text unless it contains a special token, as those are case-sensitive."""
    prepared_texts = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        normalized = text.translate(_NORMALIZATION_TABLE)
        prepared_texts.append(
            text
            if any(token in normalized for token in special_tokens)
            else _restore_case_before_non_ascii(normalized, text)
        )

    def is_word_boundary(values):
        mask = values == ord(" ")
        mask[1:] |= ((values[1:] == ord(".")) | (values[1:] == ord(","))) & (
            values[:-1] - np.uint8(ord("a")) < 26
        )
        return mask

    return split_into_chunks(prepared_texts, is_word_boundary)


def _restore_case_before_non_ascii(normalized: bytes, text: bytes) -> bytes:
    """Restore the byte before each non-ASCII character. Some letters compose with a combining mark in only one case."""
    if text.isascii():
        return normalized
    original = np.frombuffer(text, np.uint8)
    return np.where(
        np.roll(original, -1) > 127, original, np.frombuffer(normalized, np.uint8)
    ).tobytes()


def _load(tokenizer_file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
