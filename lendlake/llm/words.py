"""Word tokenization and hashing for a batch of texts within a task, using flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Maximum word length for vectorized hashing. Longer words are rare and are hashed individually.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Whitespace-delimited words of a batch of texts. Text i has the word indices `bounds[i] : bounds[i + 1]`.

    `data` holds the UTF-8 texts at offsets `text_starts`. `starts` and `ends` are each word's byte offsets in `data`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_starts = concat_utf8(texts)
        byte_values = np.frombuffer(self.data, np.uint8)
        is_whitespace = (byte_values == 32) | (byte_values - np.uint8(9) <= 4)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            (chunks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            active_idx = np.flatnonzero(lengths > offset)
            chunk = (
                chunks[self.starts[active_idx] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(lengths[active_idx] - offset, 8)]
            )
            hashes[active_idx] = mix64(hashes[active_idx] + chunk)
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def covered(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return a boolean mask of the words covered by the `width`-word windows beginning at `window_starts`."""
        window_ends = np.zeros(len(self), np.int64)
        window_ends[window_starts] = window_starts + width
        return np.maximum.accumulate(window_ends) > np.arange(len(self))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[self.bounds])


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Join the texts as UTF-8 with spaces around each. Return the bytes and the start offsets plus an end offset."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return (
        b" ".join([b"", *encoded, b" " * 8]),
        counts_to_offsets([len(text) + 1 for text in encoded]) + 1,
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose element i is `data[i : i + 8]` read as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window `hashes[i : i + width]` by recursively combining the hashes of its two halves."""
    if width == 1:
        return hashes
    half_hashes = window_hashes(hashes, (width + 1) // 2)
    shift = width // 2
    return mix64(half_hashes[:-shift] * GOLDEN_RATIO_64 + half_hashes[shift:])


def counts_to_offsets(counts) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
