"""N-gram extraction and packing for shuffles. Each row holds many n-grams, since one row per token would
shuffle many times the size of the corpus.

N-grams are stored as the columns of a matrix whose first row holds the last token of each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from ticketmill.llm.words import WordHashes, mix64, stable_argsort, find_run_boundaries

# Tokens are positive 63-bit hashes. This sentinel marks both the start and the end of a text.
BOUNDARY_TOKEN = 1
SHORT_CODES = 2**16 - 1
_HASH_SLOTS = 2**20
# Byte planes have skewed frequencies but few repeated sequences, so keep match finding to a minimum.
_ENTROPY_CODING = {
    "strategy": zstandard.STRATEGY_FAST,
    "hash_log": 6,
    "min_match": 7,
    "write_content_size": True,
}


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the text index of each token."""
    words = WordHashes.of(pc.ascii_lower(texts))
    tokens = np.insert(
        (words.hashes >> 1).view(np.int64), words.bounds[1:], BOUNDARY_TOKEN
    )
    return tokens, np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(words.bounds) + 1
    )


def ngrams(tokens: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the n-gram ending at each token, left-padding the input with its final boundary token.

    Some n-grams cross a boundary into the previous text. Models never store those, so they never match.
    """
    return sliding_window_view(
        np.append(tokens[-1:].repeat(ngram_size - 1), tokens), len(tokens)
    )[::-1]


def hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each n-gram."""
    # The tokens are hashes already, so a weighted sum mixes them well enough.
    weights = mix64(np.arange(1, len(grams) + 1, dtype=np.uint64)) | 1
    return sum(
        tokens.view(np.uint64) * weight for tokens, weight in zip(grams, weights)
    )


def aggregate_ngram_counts(
    grams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total count for each distinct n-gram. Counts default to 1."""
    hashes = hash_ngrams(grams)
    order = stable_argsort(hashes)
    run_bounds = find_run_boundaries(hashes.take(order))
    totals = np.diff(
        run_bounds
        if counts is None
        else np.append(0, np.cumsum(counts.take(order))).take(run_bounds)
    )
    return order.take(run_bounds[:-1]), totals


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index per distinct key, in ascending key order, and each key's 0-based dense rank."""
    order = stable_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    run_bounds = find_run_boundaries(keys.take(order))
    ranks[order] = np.repeat(np.arange(len(run_bounds) - 1), np.diff(run_bounds))
    return order.take(run_bounds[:-1]), ranks


def iter_partition_slices(partition_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct partition id with the slice it occupies. The input must be sorted."""
    return (
        (int(partition_ids[start]), slice(start, end))
        for start, end in pairwise(find_run_boundaries(partition_ids))
    )


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, using the narrowest type that holds them."""
    width = np.min_scalar_type(
        min(int(numbers.min(initial=0)), ~int(numbers.max(initial=0)))
    ).itemsize
    parameters = zstandard.ZstdCompressionParameters(**_ENTROPY_CODING)
    stream = zstandard.ZstdCompressor(compression_params=parameters).compressobj(
        width * len(numbers)
    )
    planes = ((numbers >> 8 * plane).astype(np.uint8) for plane in range(width))
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *blocks, stream.flush()])


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by :func:`pack_numbers`."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(planes, axis=1).view(f"<i{packed[0]}").ravel().astype(np.int64)


class Codebook:
    """Two-byte dictionary encoding for up to 65,535 common words. Other words get code 0 and are sent in full."""

    def __init__(self, common_words: np.ndarray):
        self.words = np.append(0, common_words).astype(np.int64)
        slots, first_indices = np.unique(
            self.words[1:] % _HASH_SLOTS, return_index=True
        )
        self._slots = np.zeros(_HASH_SLOTS, np.uint16)
        self._slots[slots] = first_indices + 1

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Return each word's index in ``self.words``, or 0. On a slot collision, only the earlier word has a code."""
        codes = self._slots.take(words & (_HASH_SLOTS - 1))
        return codes * (self.words.take(codes) == words)


def pack_ngrams(
    grams: np.ndarray, codes: np.ndarray, indices: np.ndarray
) -> tuple[bytes, bytes]:
    """Serialise the n-grams at ``indices`` as packed row-major codes plus the raw words that have no code."""
    selected_codes = [row.take(indices) for row in codes]
    rare_words = (
        words.take(indices[row == 0]).tobytes()
        for words, row in zip(grams, selected_codes)
    )
    return pack_numbers(np.concatenate(selected_codes).view(np.int16)), b"".join(
        rare_words
    )


def unpack_ngrams(
    packed_codes: bytes,
    common_words: np.ndarray,
    rare_words: np.ndarray,
    ngram_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded n-grams and a mask of those that end in a rare word.

    Each code maps to ``common_words[code]``, except code 0, which consumes the next entry of ``rare_words``.
    """
    codes = unpack_numbers(packed_codes) & SHORT_CODES
    words = common_words.take(codes)
    is_rare = codes == 0
    words[np.flatnonzero(is_rare)] = rare_words
    return words.reshape(ngram_size, -1), is_rare.reshape(ngram_size, -1)[0]
