"""Vectorised word splitting, n-gram hashing and minimiser selection over Arrow batches of texts.

Words are delimited by ASCII whitespace. Nothing here loops over individual texts or words in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Number of words hashed at a time, chosen to keep the intermediate arrays in the CPU cache.
_CACHED_WORDS = 2**14


@dataclass(frozen=True)
class WordHashes:
    """64-bit word hashes for a batch of texts. Text ``i`` corresponds to ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordHashes:
        """Split texts into words and hash each word. Texts must be non-null."""
        data, offsets = to_utf8_buffers(texts)
        starts, ends = find_word_boundaries(data, offsets)
        uint64_view = np.ndarray(
            len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        )
        blocks = (
            slice(start, start + _CACHED_WORDS)
            for start in range(0, len(starts) + 1, _CACHED_WORDS)
        )
        hashes = [
            _hash_bytes(uint64_view, starts[block], ends[block] - starts[block])
            for block in blocks
        ]
        return cls(np.concatenate(hashes), np.searchsorted(starts, offsets))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )

    def grams(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word, truncating n-grams at the end of their text."""
        remaining = self.remaining()
        ngram_hashes = self.hashes.copy()
        for step in range(1, ngram_size):
            ngram_hashes *= _HASH_MULTIPLIER
            np.add(
                ngram_hashes[:-step],
                self.hashes[step:],
                out=ngram_hashes[:-step],
                where=remaining[:-step] > step,
            )
        return mix64(ngram_hashes)

    def grams_at(self, indices: np.ndarray | slice, ngram_size: int) -> np.ndarray:
        """Compute :meth:`grams` only at ``indices``, each of which must have ``ngram_size`` words left in its text."""
        ngram_hashes = self.hashes[indices].copy()
        for step in range(1, ngram_size):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += self.hashes[step:][indices]
        return mix64(ngram_hashes)

    def minimisers(self, ngram_size: int, window_size: int) -> Minimisers:
        """Select the n-gram with the smallest hash in each window of ``window_size`` consecutive n-grams of a text.

        Selection depends only on the n-grams in the window, and ties go to the leftmost. Identical passages of
        ``ngram_size + window_size - 1`` words therefore have their minimiser at the same offset.
        """
        ngram_hashes = self.grams(ngram_size)
        window_min = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        covered = 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step

        window_starts = np.flatnonzero(self.remaining() >= ngram_size + window_size - 1)
        window_argmin = (window_min[window_starts] & _LOW_BYTE_MASKS[4]).astype(
            np.int64
        )
        run_bounds = find_run_boundaries(window_argmin)
        word_idx = window_argmin[run_bounds[:-1]]
        text_idx = np.searchsorted(self.bounds, word_idx, side="right") - 1
        nearest = word_idx - window_starts[run_bounds[1:] - 1]
        farthest = word_idx - window_starts[run_bounds[:-1]]
        return Minimisers(
            text_idx,
            word_idx - self.bounds[text_idx],
            mix64(ngram_hashes[word_idx]).view(np.int64),
            nearest,
            farthest,
        )


@dataclass(frozen=True)
class Minimisers:
    """Selected n-grams in text order. Each minimises the windows starting ``nearest`` to ``farthest`` words before it."""

    text: np.ndarray
    position: np.ndarray
    gram: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = 2**20,
) -> DataFrame:
    """Apply ``work`` to chunks of whole rows with about ``chunk_bytes`` of ``text`` each, to bound memory usage.

    Invalid UTF-8 bytes are converted to replacement characters first, which does not affect word splitting.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_ranges(batch["text"], chunk_bytes):
                yield work(batch.slice(start, end - start))

    return rows.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        process_batches, schema
    )


def chunk_ranges(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) row ranges that each hold at most ``chunk_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return pairwise(find_run_boundaries(np.cumsum(sizes) // chunk_bytes).tolist())


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting a flat array at the element offsets in ``bounds``."""
    buffers = [
        None,
        pa.py_buffer((bounds * data.itemsize).astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_list_array(
    parent_indices: np.ndarray, count: int, **fields: np.ndarray
) -> pa.Array:
    """Build ``count`` lists of structs. ``parent_indices`` maps each struct to its list and must be sorted."""
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32), structs
    )


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    can_start = np.append(True, is_whitespace)
    can_end = np.append(is_whitespace, True)
    can_start[offsets] = can_end[offsets] = True
    return (
        np.flatnonzero(can_start[:-1] & ~is_whitespace),
        np.flatnonzero(can_end[1:] & ~is_whitespace) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of non-negative 64-bit integers.

    Sorting keys that pack each value's high bits above its index is much faster than a direct ``argsort``.
    """
    index_bits = len(values).bit_length()
    leading_zeros = 64 - int(values.max(initial=0)).bit_length()
    keys = values.view(
        np.uint64
    ) << leading_zeros >> index_bits << index_bits | np.arange(
        len(values), dtype=np.uint64
    )
    keys.sort()
    order = keys.view(np.int64) & (2**index_bits - 1)
    return (
        order
        if leading_zeros >= index_bits
        else order.take(np.argsort(values.take(order), kind="stable"))
    )


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(counts) - counts)[parent_indices],
    )


def _hash_bytes(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges, given a strided view of the eight bytes starting at each offset."""

    def hash_chunk(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        ) + remaining_bytes.view(np.uint64)

    hashes = hash_chunk(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    parent_indices, chunk_idx = ragged_indices((lengths[long_words] - 1) // 8)
    word_idx = long_words[parent_indices]
    chunk_offsets = 8 * chunk_idx + 8
    np.add.at(
        hashes,
        word_idx,
        mix64(
            hash_chunk(
                starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            )
        ),
    )
    return mix64(hashes)
