"""A language model shard stored as a memory-mapped Elias-Fano trie (Pibiri and Venturini, 2017).

Each path stores an n-gram in reverse: the predicted word, the preceding word, and so on. Each level holds
monotonic *pointers* from parents to their child ranges, and the children's word ids. Each range of ids is
offset by the last value of the previous range to form one monotonic sequence, so a child lookup is a
successor search relative to that value.

Each node holds one quantised log10 value: its smoothed probability, plus the back-off weights that apply if
the next word matches no longer n-gram, minus those pre-applied for this word but not needed (Heafield, Koehn
and Lavie, 2012). The log probability of a text is then simply the sum of the values of its longest matches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
from pyarrow import fs

from ticketmill.llm.elias_fano import EliasFano, PackedIntegers, bundle, unbundle
from ticketmill.llm.words import stable_argsort, find_run_boundaries

# Values are rounded to multiples of this, so a token's log10 probability is off by 0.002 at most.
QUANTIZATION_STEP = 2.0**-8


class NgramLevel(NamedTuple):
    """The n-grams of one order. Words are positive 63-bit hashes, one row per position, predicted word first.

    An n-gram's probability is ``own`` plus the interpolation weight ``lent`` times the probability of the
    lower-order n-gram that omits the earliest word.
    ``contexts`` are the n-grams with at least one known continuation, and ``backoff`` holds their weights.
    """

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    lent: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


class NgramTrie:
    """Read-only view of an encoded trie."""

    def __init__(self, encoded: np.ndarray):
        header, vocabulary, counts, values, pointers, children = unbundle(encoded)
        self._floor, self._unknown = header.view(np.int64)
        self._vocabulary = EliasFano(vocabulary)
        self._counts = EliasFano(counts)
        self._values = [PackedIntegers(level) for level in unbundle(values)]
        self._levels = [
            (EliasFano(ptrs), EliasFano(ids))
            for ptrs, ids in zip(unbundle(pointers), unbundle(children))
        ]

    @classmethod
    def open(cls, path: str) -> NgramTrie:
        """Memory-map a local or mounted trie file. Remote files cannot be mapped, so they are read into memory."""
        filesystem, file_path = _resolve_filesystem(path)
        filesystem = (
            fs.LocalFileSystem(use_mmap=True)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem
        )
        with filesystem.open_input_file(file_path) as file:
            return cls(np.frombuffer(file.read_buffer(), np.uint64))

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Return each word's id in this shard's vocabulary, or -1 if it is missing."""
        return _query_sorted_keys(words, self._vocabulary.index)

    def counts(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's frequency, or 0 for id -1 and for words that appear in this shard only as context."""
        prefix_sum = self._counts.at
        return _query_sorted_keys(
            word_ids + 1,
            lambda end: prefix_sum(end) - prefix_sum(np.maximum(end - 1, 0)),
        )

    def longest_matches(self, grams: np.ndarray) -> np.ndarray:
        """Return the quantised value of the longest match for each column of word ids."""
        values = np.full(grams.shape[1], self._unknown)
        active = np.flatnonzero(grams[0] >= 0)
        active = active.take(stable_argsort(grams[0].take(active)))
        nodes = grams[0].take(active)
        for depth, level in enumerate(self._values):
            if depth:
                matched, nodes = self._children(depth, nodes, grams[depth].take(active))
                active = active.take(matched)
            values[active] = level.at(nodes) + self._floor
        return values

    def _children(
        self, depth: int, parents: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up a child of each sorted parent by word id. Return the matching indices and sorted child nodes."""
        pointers, children = self._levels[depth - 1]
        run_bounds = find_run_boundaries(parents)
        start, end = (
            pointers.at(parents.take(run_bounds[:-1]) + offset) for offset in (0, 1)
        )
        base = np.full(len(start), -1)
        base[start < end] = children.at(start[start < end])
        base = np.repeat(base, np.diff(run_bounds))
        end = np.repeat(end, np.diff(run_bounds))

        candidates = np.flatnonzero((base >= 0) & (word_ids >= 0))
        targets = (base + word_ids + 1).take(candidates)
        order = stable_argsort(targets)
        candidates = candidates.take(order)
        index = _query_once_per_run(targets.take(order), children.index)
        matched = np.flatnonzero((index > 0) & (index <= end.take(candidates)))
        return candidates.take(matched), index.take(matched) - 1


def encode_trie(levels: Sequence[NgramLevel], oov_probability: float) -> np.ndarray:
    """Encode n-gram levels as a trie, assigning ``oov_probability`` to out-of-vocabulary words.

    Every n-gram's parent must be present in the previous level.
    """
    vocabulary, _ = np.unique_counts(
        np.concatenate([level.words[-1] for level in levels])
    )
    vocab_size, keys = len(vocabulary), []

    def build_keys(parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        return parents * vocab_size + _query_sorted_keys(words, vocabulary.searchsorted)

    def find_nodes(words: np.ndarray) -> np.ndarray:
        nodes = _query_sorted_keys(words[0], vocabulary.searchsorted)
        for level_keys, context_words in zip(keys, words[1:]):
            nodes = _query_sorted_keys(
                build_keys(nodes, context_words), level_keys.searchsorted
            )
        return nodes

    def compute_log_backoff(level: NgramLevel, num_nodes: int) -> np.ndarray:
        return np.bincount(
            find_nodes(level.contexts), np.log10(level.backoff), num_nodes
        )

    roots = find_nodes(levels[0].words)
    counts = np.zeros(vocab_size + 1, np.int64)
    counts[roots + 1] = levels[0].counts
    probability = np.bincount(roots, levels[0].own, vocab_size) + oov_probability
    total_backoff = compute_log_backoff(levels[0], vocab_size)
    backoff_correction = np.zeros(vocab_size)
    values = [np.log10(probability) + total_backoff]
    pointers = []
    children = []

    for level in levels[1:]:
        unsorted_keys = build_keys(find_nodes(level.words[:-1]), level.words[-1])
        order = stable_argsort(unsorted_keys)
        keys.append(unsorted_keys[order])
        parent, word_id = np.divmod(keys[-1], vocab_size)
        pointers.append(
            EliasFano.encode(np.searchsorted(parent, np.arange(len(probability) + 1)))
        )
        deltas = np.where(
            np.diff(parent, prepend=-1) > 0, word_id + 1, np.diff(word_id, prepend=0)
        )
        children.append(EliasFano.encode(np.append(0, np.cumsum(deltas))))

        probability = level.own[order] + level.lent[order] * probability[parent]
        total_backoff = total_backoff[parent] + compute_log_backoff(level, len(order))
        backoff_correction = backoff_correction[parent] + np.log10(level.lent[order])
        values.append(np.log10(probability) + total_backoff - backoff_correction)

    quantized = [
        np.rint(level / QUANTIZATION_STEP).astype(np.int64) for level in values
    ]
    min_value = min(int(level.min(initial=0)) for level in quantized)
    bit_width = max(
        int(level.max(initial=0)) - min_value for level in quantized
    ).bit_length()
    packed = (
        PackedIntegers.encode(level - min_value, bit_width) for level in quantized
    )
    header = np.array(
        [min_value, round(np.log10(oov_probability) / QUANTIZATION_STEP)], np.int64
    ).view(np.uint64)
    unigram_sections = EliasFano.encode(vocabulary), EliasFano.encode(np.cumsum(counts))
    return bundle(
        header, *unigram_sections, bundle(*packed), bundle(*pointers), bundle(*children)
    )


def write_trie(path: str, encoded: np.ndarray) -> None:
    """Write the trie atomically via a temporary file. Task retries are idempotent, as they write the same bytes."""
    filesystem, file_path = _resolve_filesystem(path)
    temp_path = f"{file_path}.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(encoded.data)
    filesystem.move(temp_path, file_path)


def _query_sorted_keys(
    keys: np.ndarray, query: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return ``query(keys)``, looking up only the distinct keys, in sorted order so that reads are sequential."""
    order = stable_argsort(keys)
    results = np.empty(len(keys), np.int64)
    results[order] = _query_once_per_run(keys.take(order), query)
    return results


def _query_once_per_run(
    keys: np.ndarray, query: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return ``query(keys)``, with one lookup per run of equal keys."""
    run_bounds = find_run_boundaries(keys)
    return np.repeat(query(keys[run_bounds[:-1]]), np.diff(run_bounds))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
