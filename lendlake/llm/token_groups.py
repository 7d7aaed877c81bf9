"""Cutting texts into groups of tokens that cover the same bytes under two tokenizers, inside a task."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendlake.llm.chunks import ChunkCache, split_into_chunks
from lendlake.llm.pieces import WHITESPACE_MARKER, build_word_segmenter
from lendlake.llm.words import to_list_array

# Groups are written as one list of codes: a group's A tokens, then its B tokens. A code is 4 * id + role.
A_TOKEN, LAST_A_TOKEN, B_TOKEN, LAST_B_TOKEN = range(4)
ROLE_BITS, ROLE_MASK = 2, 3
NO_EQUIVALENT_ID = -1

# The only code of a word that one of the tokenizers does not give back byte for byte.
_ALTERED = -1
_ID_LIST_TYPE = pa.list_(pa.int32())
# U+180E is whitespace in older versions of Unicode.
_WHITESPACE_CHARS = [
    chr(point) for point in range(0x3001) if chr(point).isspace() or point == 0x180E
]
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256), [blank.encode()[-1] for blank in _WHITESPACE_CHARS]
)


class TokenizerPair:
    """A byte-level BPE tokenizer, A, and a SentencePiece model, B. Only this process reads their files.

    `twins` is the identity map: for each id of A, the id of B that has the same bytes, or `NO_TWIN`.
    """

    def __init__(self, byte_bpe_file: str, piece_model_file: str):
        self._a = Path(byte_bpe_file).read_text(encoding="utf-8")
        self._b = Path(piece_model_file).read_bytes()
        _require_plain_byte_level(json.loads(self._a))
        a_bytes = _vocab_entry_bytes(Tokenizer.from_str(self._a))
        pieces = build_word_segmenter(self._b)
        b_bytes = [
            _piece_bytes(pieces, number) for number in range(pieces.vocab_size())
        ]
        # B falls back on a byte piece only where it has no ordinary one.
        ordinary_last = sorted(
            range(len(b_bytes)), key=lambda number: not pieces.is_byte(number)
        )
        by_bytes = {b_bytes[number]: number for number in ordinary_last}
        self.twins = np.array(
            [by_bytes.get(entry, NO_EQUIVALENT_ID) for entry in a_bytes], np.int32
        )
        self.a_size = len(a_bytes)
        self.b_size = len(b_bytes)
        self._bytes = pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())

    def grouper(self) -> Callable[[pa.Array], pa.ListArray]:
        """For one task: a function from texts to their codes. A text that either tokenizer alters gets none.

        Neither tokenizer merges across a space that follows a visible character, so each distinct word is done once.
        """
        # A task has one core. The library would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        a = Tokenizer.from_str(self._a)
        b = build_word_segmenter(self._b)
        whole = SentencePieceProcessor(model_proto=self._b)
        a.encode_special_tokens = True
        a.no_truncation()
        a.no_padding()

        def segment(words: list[str]) -> pa.ListArray:
            a_ids = [
                encoding.ids
                for encoding in a.encode_batch_fast(words, add_special_tokens=False)
            ]
            return self._codes(
                words,
                pa.array(a_ids, _ID_LIST_TYPE),
                pa.array(b.encode(words, num_threads=1), _ID_LIST_TYPE),
            )

        def spaced(text: str) -> bytes:
            return (
                f" {text}".encode()
                if whole.normalize(text).replace(WHITESPACE_MARKER, " ") == f" {text}"
                else b""
            )

        table = ChunkCache(segment)

        def group(texts: pa.Array) -> pa.ListArray:
            codes = table.encode(
                split_into_chunks(
                    [spaced(text) for text in texts.to_pylist()], _is_word_start
                )
            )
            altered = np.flatnonzero(np.asarray(codes.values) == _ALTERED)
            return _replace_where(
                codes, np.diff(np.searchsorted(altered, codes.offsets)) > 0, []
            )

        return group

    def _codes(
        self, words: list[str], a_ids: pa.ListArray, b_ids: pa.ListArray
    ) -> pa.ListArray:
        """Interleave the two tokenizations of some words, group by group."""
        altered = np.zeros(len(words), bool)
        for ids, vocabulary in zip((a_ids, b_ids), self._bytes):
            joined = pc.binary_join(
                to_list_array(np.asarray(ids.offsets), vocabulary.take(ids.values)), b""
            )
            altered |= np.asarray(pc.not_equal(joined, pa.array(words, pa.binary())))
        a_ids, b_ids = (_replace_where(ids, altered, []) for ids in (a_ids, b_ids))
        a_ends, b_ends = (
            np.cumsum(pc.binary_length(vocabulary).take(ids.values), dtype=np.int64)
            for ids, vocabulary in zip((a_ids, b_ids), self._bytes)
        )
        a_last = np.isin(a_ends, b_ends, kind="table")
        b_last = np.isin(b_ends, a_ends, kind="table")
        ids = np.concatenate([a_ids.values, b_ids.values])
        codes = ids << ROLE_BITS | np.concatenate(
            [A_TOKEN + a_last, B_TOKEN + b_last], dtype=np.int32
        )
        groups = np.concatenate(
            [np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last]
        )
        in_order = to_list_array(
            np.add(a_ids.offsets, b_ids.offsets),
            codes[np.argsort(groups, kind="stable")],
        )
        return _replace_where(in_order, altered, [_ALTERED])


def _is_word_start(values: np.ndarray) -> np.ndarray:
    starts = values == ord(" ")
    starts[1:] &= ~_IS_WHITESPACE_END_BYTE[values[:-1]]
    return starts


def _replace_where(
    lists: pa.ListArray, which: np.ndarray, by: list[int]
) -> pa.ListArray:
    return (
        pc.if_else(pa.array(which), pa.scalar(by, _ID_LIST_TYPE), lists)
        if which.any()
        else lists
    )


def _vocab_entry_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """A byte-level entry shows a visible Latin-1 byte as itself, and the other bytes as the characters from U+0100."""
    hidden = [
        value
        for value in range(256)
        if value == ord(" ") or not chr(value).isprintable()
    ]
    shown = {0x100 + number: value for number, value in enumerate(hidden)}
    entries = (
        tokenizer.id_to_token(number) or ""
        for number in range(tokenizer.get_vocab_size())
    )
    return [entry.translate(shown).encode("latin-1", "replace") for entry in entries]


def _piece_bytes(model: SentencePieceProcessor, number: int) -> bytes:
    piece = model.id_to_piece(number)
    return (
        bytes([int(piece[1:-1], 16)])
        if model.is_byte(number)
        else piece.replace(WHITESPACE_MARKER, " ").encode()
    )


def _require_plain_byte_level(config: dict) -> None:
    splitter = config["pre_tokenizer"] or {}
    splits_words = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    if (
        config["normalizer"]
        or not splits_words
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "tokenizer A must be byte-level, split at words, and have no normaliser or added words"
        )
