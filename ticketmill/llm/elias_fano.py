"""Compact integer sequences that are queried in place from 64-bit words, which may be memory-mapped.

All queries are vectorized over an array of indices or values.
"""

from __future__ import annotations

import numpy as np

# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    1,
    "stable",
)
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


def bundle(*arrays: np.ndarray) -> np.ndarray:
    """Concatenate arrays of 64-bit words, prefixed with a header holding their count and lengths."""
    return np.concatenate(
        [np.array([len(arrays), *map(len, arrays)], np.uint64), *arrays]
    )


def unbundle(words: np.ndarray) -> list[np.ndarray]:
    """Return views of the arrays packed by :func:`bundle`."""
    count = int(words[0])
    return np.split(words[1 + count :], np.cumsum(words[1:count]).astype(np.int64))


class PackedIntegers:
    """A bit-packed array of unsigned integers with a fixed width below 64 bits."""

    def __init__(self, words: np.ndarray):
        self.width, self._words = int(words[0]), words[1:]

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        """Pack the lowest ``width`` bits of each value into 64-bit words."""
        values = values.astype(np.uint64) & (2**width - 1)
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        word_index, shift = _word_and_shift(np.arange(len(values)) * width)
        np.add.at(words, word_index, values << shift)
        np.add.at(words, word_index + 1, values >> (64 - shift))
        return np.append(np.uint64(width), words)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        word_index, shift = _word_and_shift(indices * self.width)
        bits = self._words.take(word_index) >> shift | self._words[1:].take(
            word_index
        ) << (64 - shift)
        return (bits & (2**self.width - 1)).view(np.int64)


class EliasFano:
    """A sorted sequence of n integers from 0 to u, in about ``2 + log2(u / n)`` bits each plus a small rank directory.

    The low bits of the values are bit-packed. The high bits are unary-coded: a 0 starts the bucket of each
    successive high value, followed by a 1 for each element in it. The directory counts the 0s and 1s before
    every word, so that the k-th of either can be found by binary search.
    """

    def __init__(self, words: np.ndarray):
        (num_buckets,), lows, self._highs, directory = unbundle(words)
        self._buckets = int(num_buckets)
        self._lows = PackedIntegers(lows)
        self._before = directory.view(np.uint32).reshape(2, -1)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode sorted values below ``2 ** 63`` into 64-bit words."""
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        num_buckets = (max_value >> width) + 1
        bits = np.zeros((num_buckets + len(values) + 2) // 64 * 64 + 64, bool)
        bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        highs = np.packbits(bits, bitorder="little").view(np.uint64)

        ones_before = np.cumsum(np.append(0, np.bitwise_count(highs[:-1])))
        directory = np.concatenate(
            [64 * np.arange(len(highs)) - ones_before, ones_before]
        ).astype(np.uint32)
        lows = PackedIntegers.encode(values, width)
        return bundle(
            np.array([num_buckets], np.uint64), lows, highs, directory.view(np.uint64)
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (
            self._select(1, indices) - indices - 1
        ) << self._lows.width | self._lows.at(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each non-negative target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._lows.width, self._buckets)
        low_bits = targets & (2**self._lows.width - 1)
        first, size = self._bucket(bucket)

        # Vectorized binary search. Sorting the largest buckets first keeps the active searches in a prefix.
        steps = np.frexp(size)[1].astype(np.uint8)
        order = np.argsort(~steps, kind="stable")
        lower_bound = first.take(order)
        end = (first + size).take(order)
        low_bits = low_bits.take(order)
        for step in reversed(range(steps.max(initial=0))):
            num_active = np.count_nonzero(steps > step)
            probe = np.minimum(lower_bound[:num_active] + 2**step, end[:num_active])
            lower_bound[:num_active] += (probe - lower_bound[:num_active]) * (
                self._lows.at(probe - 1) < low_bits[:num_active]
            )

        is_match = np.empty(len(targets), bool)
        first[order], is_match[order] = lower_bound, (lower_bound < end) & (
            self._lows.at(lower_bound) == low_bits
        )
        return first, is_match

    def index(self, targets: np.ndarray) -> np.ndarray:
        """Return the first index of each target, or -1 if it is not in the sequence."""
        first, is_match = self.successor(targets)
        return np.where(is_match, first, -1)

    def _bucket(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and size of each bucket. A bucket's run of 1s usually fits within one word."""
        start_bit = self._select(0, buckets)
        word_index, shift = _word_and_shift(start_bit + 1)
        remaining_bits = self._highs.take(word_index) >> shift
        size = np.bitwise_count(remaining_bits & ~(remaining_bits + 1)).astype(np.int64)
        at_word_end = np.flatnonzero(shift.view(np.int64) + size == 64)
        size[at_word_end] = (
            self._select(0, buckets[at_word_end] + 1) - start_bit[at_word_end] - 1
        )
        return start_bit - buckets, size

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th high bit equal to ``bit``, for each zero-based k in ``ranks``.

        Uses broadword select: all eight cumulative byte popcounts are compared with the rank at once (Vigna, 2008).
        """
        counts_before = self._before[bit]
        word_index = (
            np.searchsorted(counts_before, ranks.astype(np.uint32), side="right") - 1
        )
        word = self._highs.take(word_index) if bit else ~self._highs.take(word_index)
        rank = (ranks - counts_before.take(word_index)).view(np.uint64)
        byte_sums = (
            np.bitwise_count(word.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
        )
        skip_mask = ((rank | 0x80) * _BYTE_LSB_MASK - byte_sums) >> 7 & _BYTE_LSB_MASK
        bit_offset = skip_mask * _BYTE_LSB_MASK >> 56 << 3
        lookup_index = (word >> bit_offset & 0xFF) << 3 | (
            rank - (byte_sums << 8 >> bit_offset & 0xFF)
        )
        return (
            64 * word_index
            + bit_offset.view(np.int64)
            + _SET_BIT_POSITIONS.take(lookup_index.view(np.int64))
        )


def _word_and_shift(bit_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_offsets >> 6, (bit_offsets & 63).view(np.uint64)
