"""Wavelet matrix over one shard's token ids (Claude, Navarro and Ordonez, "The wavelet matrix", 2015).

Plane 0 stores the most significant bit of every token's code. Each subsequent plane stores the next bit, after a stable
partition of the tokens by their bit in the previous plane (zeros first). Codes are assigned per shard by descending
token frequency, which keeps the number of planes small and makes the leading planes compress well.
"""

from __future__ import annotations

import numpy as np

from lendlake.llm.words import counts_to_offsets

# 64-bit words per rank block. Storing one cumulative popcount per block adds 12.5% to a plane's memory usage.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Encode and decode planes in chunks of this many tokens so that the index arrays fit in the CPU cache.
_CHUNK_TOKENS = 2**16


class BitPlane:
    """A bit vector, padded to whole blocks, with vectorized rank and select."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._blocks = words.reshape(-1, _BLOCK_WORDS)
        self._ones_before = counts_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self.ones = int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self.words.view(np.uint8)[positions >> 3] >> (positions & 7)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        shifts = 64 - np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        prefix_bits = self._blocks[block_idx] << shifts.astype(np.uint64)
        return self._ones_before[block_idx] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` (zero-based) for each k in `ranks`."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block_idx, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        match_offsets = counts_to_offsets(np.diff(block_ranks)[unique_blocks])[inverse]
        return (
            block_idx * _BLOCK_BITS
            + matches[match_offsets + ranks - block_ranks[block_idx]] % _BLOCK_BITS
        )


class WaveletMatrix:
    """A sequence of `length` tokens, represented by its `alphabet` (in code order) and serialized bit planes."""

    def __init__(self, length: int, alphabet: np.ndarray, planes: bytes):
        self.length, self.alphabet = length, alphabet
        self._planes = list(
            map(
                BitPlane,
                np.frombuffer(planes, "<u8").reshape(-1, _plane_bytes(length) // 8),
            )
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = self._descend(plane, bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token` before each position."""
        leaf_positions = self._follow(token, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of `token` in ascending order."""
        positions = np.arange(*self._follow(token, np.array([0, self.length])))
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * (self.length - plane.ones))
        return positions

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, from the last plane to the first."""
        codes, buffer = np.zeros(
            (2, self.length), np.min_scalar_type(len(self.alphabet))
        )
        for level, plane in enumerate(reversed(self._planes)):
            zeros, ones = np.split(codes, [self.length - plane.ones])
            ones |= 1 << level
            for chunk, words in zip(
                _split_into_chunks(buffer),
                _split_into_chunks(plane.words, _CHUNK_TOKENS // 64),
            ):
                bits = np.unpackbits(
                    words.view(np.uint8), count=len(chunk), bitorder="little"
                ).view(bool)
                zero_idx = np.flatnonzero(~bits)
                one_idx = np.flatnonzero(bits)
                chunk[zero_idx], zeros = zeros[: len(zero_idx)], zeros[len(zero_idx) :]
                chunk[one_idx], ones = ones[: len(one_idx)], ones[len(one_idx) :]
            codes, buffer = buffer, codes
        return np.concatenate(
            [self.alphabet.take(chunk) for chunk in _split_into_chunks(codes)]
        )

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the token's (plane, bit) pair at each level, or an empty list if the token does not occur."""
        codes = np.flatnonzero(self.alphabet == token).tolist()
        msb = len(self._planes) - 1
        return [
            (plane, code >> (msb - level) & 1)
            for code in codes
            for level, plane in enumerate(self._planes)
        ]

    def _follow(self, token: int, positions: np.ndarray) -> np.ndarray:
        path = self._path(token)
        for plane, bit in path:
            positions = self._descend(plane, bit, positions)
        return positions if path else np.zeros_like(positions)

    def _descend(
        self, plane: BitPlane, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones = plane.rank(positions)
        return np.where(bits, self.length - plane.ones + ones, positions - ones)


def build_planes(tokens: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Build the alphabet and serialized bit planes for a sequence of token ids."""
    vocab_size = int(tokens.max()) + 1
    counts = sum(
        np.bincount(chunk, minlength=vocab_size) for chunk in _split_into_chunks(tokens)
    )
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(
        np.int32
    )
    token_to_code = np.zeros(vocab_size, np.min_scalar_type(len(alphabet)))
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = np.concatenate(
        [token_to_code.take(chunk) for chunk in _split_into_chunks(tokens)]
    )
    planes = []
    for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
        packed, zeros, ones = [], [], []
        for chunk in _split_into_chunks(codes):
            bits = (chunk & (1 << level)) != 0
            packed.append(np.packbits(bits, bitorder="little").tobytes())
            zeros.append(chunk.compress(~bits))
            ones.append(chunk.compress(bits))
        planes.append(b"".join(packed).ljust(_plane_bytes(len(tokens)), b"\0"))
        np.concatenate(zeros + ones, out=codes)
    return alphabet, b"".join(planes)


def _split_into_chunks(
    values: np.ndarray, size: int = _CHUNK_TOKENS
) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _plane_bytes(length: int) -> int:
    """Return a plane's size in bytes, padded to whole blocks with at least one spare bit so rank(length) is valid."""
    return (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
