"""Exact word, n-gram and per-context successor counts for a corpus.

Each chunk of texts is pre-aggregated before the shuffle, so an n-gram is sent to its shard once per chunk, regardless
of frequency. Only the highest-order n-grams are shuffled: lower-order counts are derived in the same shard by summing
over shared suffixes. A shard's n-grams are stored sorted and packed in a few bytes each, never as one row per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.ngram_parcels import (
    BOUNDARY_TOKEN,
    SHORT_CODES,
    Codebook,
    iter_partition_slices,
    hash_ngrams,
    ngrams,
    pack_ngrams,
    pack_numbers,
    factorize_keys,
    aggregate_ngram_counts,
    tokenize_texts,
    unpack_ngrams,
    unpack_numbers,
)
from ticketmill.llm.words import map_texts, stable_argsort

_CHUNK_BYTES = 2**22
# At most 2 ** 21 words can each account for this fraction of the tokens, which bounds the search for common words.
_COMMON_WORD_FRACTION = 2.0**-21
# Once a task has buffered more than this many n-grams, it aggregates them before reading more.
_UNSUMMED_NGRAMS = 2**21
_MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "length": pa.int32(),
        "part": pa.int32(),
        "columns": pa.list_(pa.binary()),
    }
)
_MESSAGE_DDL = "shard int, length int, part int, columns array<binary>"


class ShardCounts:
    """N-gram counts decoded from one shard's row of :func:`count_ngrams`."""

    def __init__(self, columns: Sequence[bytes]):
        vocabulary, counts, *deltas = columns
        word_ids = np.cumsum(list(map(unpack_numbers, deltas)), axis=1)
        self._words = np.frombuffer(vocabulary, np.int64).take(word_ids)
        self._running = np.append(0, np.cumsum(unpack_numbers(counts)))

    @staticmethod
    def encode(grams: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Aggregate and sort the n-grams, and pack them as delta-encoded word ids."""
        unique_indices, word_ids = factorize_keys(grams.ravel())
        vocabulary = grams.take(unique_indices)
        word_ids = word_ids.reshape(grams.shape)
        rank = word_ids[0]
        for preceding_ids in word_ids[1:]:
            unique_indices, rank = factorize_keys(
                rank * len(vocabulary) + preceding_ids
            )
        deltas = np.diff(word_ids.take(unique_indices, axis=1), prepend=0)
        return [
            vocabulary.tobytes(),
            *map(pack_numbers, (np.bincount(rank, counts).astype(np.int64), *deltas)),
        ]

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams of the given length that cross no text boundary, and their counts in this shard."""
        words = self._words[:length]
        is_run_boundary = np.ones(len(self._running), bool)
        is_run_boundary[1:-1] = (words[:, 1:] != words[:, :-1]).any(axis=0)
        run_offsets = np.flatnonzero(is_run_boundary)
        within_one_text = (
            words[1:-1].take(run_offsets[:-1], axis=1) != BOUNDARY_TOKEN
        ).all(axis=0)
        return (
            words.take(run_offsets[:-1][within_one_text], axis=1),
            np.diff(self._running.take(run_offsets))[within_one_text],
        )


def assign_ngram_shards(
    last_words: np.ndarray, before: np.ndarray, salt_factors: np.ndarray, shards: int
) -> np.ndarray:
    """Assign each n-gram a shard by its last word, salted across ``salt_factors`` shards by the word ``before`` it."""
    return (last_words + before % salt_factors) % shards


def compute_context_keys(
    grams: np.ndarray, next_grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes of ``grams`` and the contexts of ``next_grams``, and each input's indices into them."""
    hashes = np.append(hash_ngrams(grams), hash_ngrams(next_grams[1:]))
    unique_indices, inverse_indices = factorize_keys(hashes)
    return hashes.take(unique_indices), *np.split(inverse_indices, [grams.shape[1]])


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct token ``w0`` with its ``count``."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, _ = tokenize_texts(batch["text"])
        return pa.record_batch(list(np.unique_counts(tokens)), ["w0", "count"])

    partial_counts = map_texts(
        texts, count_batch, "w0 bigint, count bigint", _CHUNK_BYTES
    )
    return partial_counts.groupBy("w0").agg(F.sum("count").alias("count"))


def build_common_word_codebook(
    word_counts: DataFrame, tokens: int
) -> tuple[Codebook, np.ndarray]:
    """Return a codebook of the most frequent words and their counts, excluding words that receive no code."""
    frequent_words = word_counts.filter(
        F.col("count") >= tokens * _COMMON_WORD_FRACTION
    ).orderBy(F.desc("count"), "w0")
    top_words = frequent_words.limit(SHORT_CODES).toArrow()
    common_words = top_words["w0"].to_numpy()
    counts = top_words["count"].to_numpy()
    has_code = Codebook(common_words).codes(common_words) > 0
    return Codebook(common_words[has_code]), counts[has_code]


def count_ngrams(
    texts: DataFrame,
    codebook: Codebook,
    salt_factors: np.ndarray,
    order: int,
    shards: int,
) -> DataFrame:
    """Return one row per ``shard`` with its :class:`ShardCounts` ``columns``. ``salt_factors`` is indexed by word code."""

    def emit_partial_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, _ = tokenize_texts(batch["text"])
        grams = ngrams(tokens, order)
        codes = ngrams(codebook.codes(tokens), order)
        rows = []
        unique_indices, counts = aggregate_ngram_counts(grams)
        shard_ids = assign_ngram_shards(
            grams[0], grams[1], salt_factors.take(codes[0]), shards
        ).take(unique_indices)
        shard_order = stable_argsort(shard_ids)
        for shard, shard_slice in iter_partition_slices(shard_ids.take(shard_order)):
            columns = [
                pack_numbers(counts[shard_order[shard_slice]]),
                *pack_ngrams(grams, codes, unique_indices[shard_order[shard_slice]]),
            ]
            rows.append((shard, order, 0, columns))
        return _build_message_batch(rows)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        shard = first_batch["shard"][0].as_py()
        common_words = codebook.words[1:]
        # Replicate each word to every shard it is salted across, even those that receive none of its n-grams.
        replicated_words = common_words[
            (shard - common_words) % shards < salt_factors[1:]
        ]
        grams = [
            np.vstack(
                [
                    replicated_words,
                    np.full((order - 1, len(replicated_words)), BOUNDARY_TOKEN),
                ]
            )
        ]
        counts = [np.zeros_like(replicated_words)]
        num_buffered = 0
        buffer_limit = _UNSUMMED_NGRAMS
        for batch in chain([first_batch], batches):
            for packed_counts, codes, rare_words in (
                batch["columns"].drop_null().to_pylist()
            ):
                grams.append(
                    unpack_ngrams(
                        codes,
                        codebook.words,
                        np.frombuffer(rare_words, np.int64),
                        order,
                    )[0]
                )
                counts.append(unpack_numbers(packed_counts))
                if (num_buffered := num_buffered + len(counts[-1])) > buffer_limit:
                    unique_indices, sums = aggregate_ngram_counts(
                        buffered_grams := np.hstack(grams), np.concatenate(counts)
                    )
                    grams = [buffered_grams.take(unique_indices, axis=1)]
                    counts = [sums]
                    num_buffered = len(sums)
                    buffer_limit = max(buffer_limit, 2 * len(sums))
        grams = np.hstack(grams)
        counts = np.concatenate(counts)
        yield _build_message_batch(
            [(shard, order, 0, ShardCounts.encode(grams, counts))]
        )

    # A placeholder message with a null payload ensures that shards without n-grams still produce a row.
    placeholders = texts.sparkSession.range(shards, numPartitions=1).selectExpr(
        "int(id)", "0", "0", "NULL"
    )
    messages = map_texts(texts, emit_partial_counts, _MESSAGE_DDL, _CHUNK_BYTES).union(
        placeholders
    )
    return messages.repartitionById(shards, "shard").mapInArrow(
        merge_counts, _MESSAGE_DDL
    )


def aggregate_contexts(
    ngram_counts: DataFrame, length: int, min_count: int, parts: int
) -> DataFrame:
    """Compute corpus-wide successor totals per ``length``-word context, as messages for each ``shard`` that needs them.

    Every shard pre-aggregates by context, so a hot context produces one entry per shard. The totals are returned without
    keys, in the shard's :func:`compute_context_keys` order; decode them with :func:`unpack_sums`.
    """

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            shard_counts = ShardCounts(row["columns"])
            next_grams, counts = shard_counts.of_length(length + 1)
            keys, _, context_indices = compute_context_keys(
                shard_counts.of_length(length)[0], next_grams
            )
            is_retained, rows = counts >= min_count, []
            terms = is_retained, (counts - 1) * is_retained, counts * ~is_retained
            partial_sums = np.array(
                [np.bincount(context_indices, term, len(keys)) for term in terms],
                np.int64,
            )
            for partition, partition_slice in iter_partition_slices(
                (keys >> 32) * parts >> 32
            ):
                key_deltas = np.diff(keys[partition_slice].view(np.int64), prepend=0)
                rows.append(
                    (
                        row["shard"],
                        length,
                        partition,
                        [
                            pack_numbers(key_deltas),
                            pack_numbers(partial_sums[:, partition_slice].ravel()),
                        ],
                    )
                )
            if rows:
                yield _build_message_batch(rows)

    def merge_sums(messages: pa.Table) -> pa.Table:
        key_deltas, partial_sums = zip(*messages["columns"].to_pylist())
        keys = [
            np.cumsum(unpack_numbers(packed)).view(np.uint64) for packed in key_deltas
        ]
        all_keys = np.concatenate(keys)
        _, context_indices = factorize_keys(all_keys - all_keys.min())
        totals = np.array(
            [
                np.bincount(context_indices, terms)
                for terms in unpack_sums(partial_sums)
            ],
            np.int64,
        ).take(context_indices, axis=1)
        totals_by_shard = np.split(totals, np.cumsum(list(map(len, keys)))[:-1], axis=1)
        return pa.table(
            [
                *messages.columns[:-1],
                [
                    [pack_numbers(shard_totals.ravel())]
                    for shard_totals in totals_by_shard
                ],
            ],
            schema=_MESSAGE_SCHEMA,
        )

    messages = ngram_counts.mapInArrow(emit_partial_sums, _MESSAGE_DDL)
    return messages.groupBy("part").applyInArrow(merge_sums, _MESSAGE_DDL)


def unpack_sums(packed: Sequence[bytes]) -> np.ndarray:
    """Decode per-context totals: distinct retained successors, their repeat occurrences, and pruned successor occurrences."""
    return np.hstack(
        [
            np.empty((3, 0), np.int64),
            *(unpack_numbers(sums).reshape(3, -1) for sums in packed),
        ]
    )


def _build_message_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=_MESSAGE_SCHEMA)
