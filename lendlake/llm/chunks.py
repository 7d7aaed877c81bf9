"""A per-task cache mapping distinct text chunks to their token ids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlake.llm.words import to_list_array, counts_to_offsets

# Each lookup scans the whole cache, so use larger blocks than the default to amortize the cost.
LOOKUP_BLOCK_BYTES = 3 * 2**20
MAX_CACHE_BYTES = 40 * 2**20
_CHUNKS_PER_CALL = 20_000


class ChunkCache:
    """Cache of token ids per distinct chunk. Evicts the newer, typically rarer half when it exceeds `max_bytes`.

    `segment` tokenizes a list of chunks into lists of ids. Eviction affects performance but never the results.
    """

    def __init__(
        self,
        segment: Callable[[list[str]], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._segment = segment
        self._max_bytes = max_bytes
        self._chunks = _ListBuffer(np.uint8)
        self._ids = _ListBuffer(np.int32)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Encode texts given as lists of chunks, concatenating the token ids of each text's chunks in order."""
        dict_encoded = pc.dictionary_encode(texts.values)
        cache_indices = self._rows_of(dict_encoded.dictionary)
        ids_per_chunk = (
            to_list_array(*self._ids.arrays())
            .take(cache_indices)
            .take(dict_encoded.indices)
        )
        while self._chunks.size + self._ids.size > self._max_bytes:
            self._chunks.halve()
            self._ids.halve()
        return to_list_array(
            np.asarray(ids_per_chunk.offsets)[np.asarray(texts.offsets)],
            ids_per_chunk.values,
        )

    def _rows_of(self, distinct_chunks: pa.StringArray) -> np.ndarray:
        """Return the cache index of each chunk, tokenizing and inserting any cache misses."""
        # Build the hash set from the block's chunks and probe it with the cache, which is much larger.
        matches = pc.index_in(
            _to_string_array(*self._chunks.arrays()), value_set=distinct_chunks
        )
        cache_indices = np.full(len(distinct_chunks), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(matches) + np.arange(len(misses))
        for start in range(0, len(misses), _CHUNKS_PER_CALL):
            chunks = distinct_chunks.take(misses[start : start + _CHUNKS_PER_CALL])
            ids = self._segment(texts := chunks.to_pylist())
            self._chunks.extend(pc.binary_length(chunks), "".join(texts).encode())
            self._ids.extend(ids.value_lengths(), ids.flatten().to_numpy().tobytes())
        return cache_indices


class _ListBuffer:
    """Growable buffer of numeric lists. Appending to an Arrow array would require a full copy for every block."""

    def __init__(self, dtype: type):
        self._dtype = np.dtype(dtype)
        self._offsets = bytearray(4)
        self._values = bytearray()

    @property
    def size(self) -> int:
        return len(self._offsets) - 4 + len(self._values)

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return zero-copy views of the offsets and values. Release them before modifying the buffer."""
        return np.frombuffer(self._offsets, np.int32), np.frombuffer(
            self._values, self._dtype
        )

    def extend(self, lengths: pa.Array, values: bytes) -> None:
        end_offsets = len(self._values) // self._dtype.itemsize + np.cumsum(
            lengths.to_numpy(), dtype=np.int32
        )
        self._offsets += end_offsets.tobytes()
        self._values += values

    def halve(self) -> None:
        offsets, values = self.arrays()
        retained_offsets = offsets[: (len(offsets) + 1) // 2]
        self._offsets, self._values = bytearray(retained_offsets.tobytes()), bytearray(
            values[: retained_offsets[-1]].tobytes()
        )


def split_into_chunks(
    texts: list[bytes], is_chunk_start: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each UTF-8 text into chunks. `is_chunk_start` maps the concatenated bytes to a mask of chunk starts."""
    data = b"".join(texts)
    text_offsets = counts_to_offsets([len(text) for text in texts])
    is_boundary = np.append(is_chunk_start(np.frombuffer(data, np.uint8)), True)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_list_array(
        np.searchsorted(chunk_offsets, text_offsets),
        _to_string_array(chunk_offsets.astype(np.int32), data),
    )


def _to_string_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
