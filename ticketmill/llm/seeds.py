"""Find the repeated seeds in a corpus, their first occurrences, and those that may be part of a repeated passage.

Each text has a ``number``, an id that defines its order, and the ``codes`` of its words. A seed is an n-gram,
and one starts at every word. Each block of texts deduplicates its seeds and looks them up in packed, batched
requests, so hot seeds do not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.alignment import TOLERANCE
from ticketmill.llm.corpus import MaterializedSplits, store
from ticketmill.llm.fuzziness import FuzzyMatchConfig
from ticketmill.llm.ngram_parcels import (
    iter_partition_slices,
    pack_numbers,
    unpack_numbers,
)
from ticketmill.llm.passages import compute_coverage_mask
from ticketmill.llm.words import (
    WordHashes,
    to_binary_array,
    mix64,
    stable_argsort,
    find_run_boundaries,
    to_struct_list_array,
    to_utf8_buffers,
)

# Words are compared by 32-bit codes, so collisions hide about one changed word in four billion.
CODE_DTYPE = np.dtype(np.uint32)
ONLY, FIRST, LATER = range(3)

_BLOCK_BYTES = 3 * 2**20
# Seed lookups run in this many sequential splits, so only one split's shuffle data is on disk at a time.
_NUM_SPLITS = 2
# A location packs the text id into the high bits and the word position into these low bits, enough for a 2 GB text.
POSITION_BITS = 30
_MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int64(), "part": pa.int64(), "columns": pa.list_(pa.binary())}
)
_MESSAGE_DDL = "block bigint, part bigint, columns array<binary>"
_BLOCK_DDL = "block bigint, texts array<struct<number: bigint, codes: binary>>"
_MATCH_DDL = "source: bigint, position: int, source_position: int"


def words_from_codes(codes: pa.Array) -> WordHashes:
    """Build word hashes from the 32-bit word codes of each text."""
    data, offsets = to_utf8_buffers(codes)
    return WordHashes(
        mix64(data.view(CODE_DTYPE).astype(np.uint64) + 1),
        offsets // CODE_DTYPE.itemsize,
    )


def mark_seeds(
    encoded_texts: DataFrame,
    text_bytes: int,
    seed_words: int,
    min_matches: int,
    stride: int,
) -> DataFrame:
    """Add ``marks``, one byte per word that labels its seed as the ``ONLY``, ``FIRST`` or a ``LATER`` occurrence.

    ``matches`` pairs later occurrences with first occurrences, for each ``source`` with at least ``min_matches``.
    Consecutive matches and matches of the same seed are downsampled to the first plus one every ``stride`` words.
    ``encoded_texts`` is read once, and the result is materialised.
    """
    num_blocks = math.ceil((text_bytes + 1) / _BLOCK_BYTES)
    partitions_per_split = math.ceil(num_blocks / _NUM_SPLITS)

    def pack_block(texts: pa.Table) -> pa.Table:
        rows = (
            texts.select(["number", "codes"])
            .sort_by("number")
            .to_struct_array()
            .combine_chunks()
        )
        return pa.table(
            {
                "block": texts["block"][:1],
                "texts": pa.ListArray.from_arrays([0, len(rows)], rows),
            }
        )

    def build_requests(split: int) -> DataFrame:
        def build_block_requests(
            block: pa.Scalar, texts: pa.ListScalar
        ) -> pa.RecordBatch:
            _, _, seeds, locations = _extract_sorted_seeds(
                pa.Table.from_struct_array(texts.values), seed_words, split
            )
            run_bounds = find_run_boundaries(seeds)
            seeds, (text_id, position), repeats_in_block = (
                seeds[run_bounds[:-1]],
                _unpack_positions(locations[run_bounds[:-1]]),
                np.diff(run_bounds) > 1,
            )
            rows = []
            for partition_id, seed_slice in iter_partition_slices(
                (seeds >> 31) * (partitions_per_split * _NUM_SPLITS) >> 32
            ):
                packed_locations = pack_numbers(
                    text_id[seed_slice] // num_blocks
                ), pack_numbers(position[seed_slice])
                columns = [
                    seeds[seed_slice].tobytes(),
                    repeats_in_block[seed_slice].tobytes(),
                    *packed_locations,
                ]
                rows.append(
                    {"block": block.as_py(), "part": partition_id, "columns": columns}
                )
            return pa.RecordBatch.from_pylist(rows, _MESSAGE_SCHEMA)

        def iter_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(build_block_requests, batch["block"], batch["texts"])

        return packed_blocks.share(0).mapInArrow(iter_requests, _MESSAGE_DDL)

    def find_first_occurrences(requests: pa.Table) -> pa.Table:
        seeds, repeats_in_block, rows, positions = zip(*requests["columns"].to_pylist())
        text_ids = [
            unpack_numbers(packed) * num_blocks + block
            for packed, block in zip(rows, requests["block"].to_pylist())
        ]
        locations = np.concatenate(text_ids) << POSITION_BITS | np.concatenate(
            list(map(unpack_numbers, positions))
        )
        seeds = np.frombuffer(b"".join(seeds), np.int64)
        repeats_in_block = np.frombuffer(b"".join(repeats_in_block), bool)
        order = stable_argsort(seeds - seeds.min())
        run_bounds = find_run_boundaries(seeds[order])
        first_locations = np.empty_like(locations)
        is_repeated = repeats_in_block.copy()
        first_locations[order] = np.repeat(
            np.minimum.reduceat(locations[order], run_bounds[:-1]), np.diff(run_bounds)
        )
        is_repeated[order] |= np.repeat(np.diff(run_bounds) > 1, np.diff(run_bounds))
        request_ends = np.cumsum(list(map(len, text_ids)))[:-1]
        request_results = zip(
            np.split(is_repeated, request_ends), np.split(first_locations, request_ends)
        )
        columns = [
            [_pack_flags(flags), source_locations[flags].tobytes()]
            for flags, source_locations in request_results
        ]
        return pa.table(
            [requests["block"], requests["part"], columns], schema=_MESSAGE_SCHEMA
        )

    def mark_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        texts = pa.Table.from_struct_array(block["texts"][0].values)
        payloads = block_responses.sort_by("part")["columns"].to_pylist()
        words, indices, seeds, locations = _extract_sorted_seeds(texts, seed_words)
        is_repeated = np.frombuffer(
            b"".join(_unpack_flags(flags) for flags, _ in payloads), bool
        )
        counts = np.diff(find_run_boundaries(seeds))
        first_locations = np.repeat(
            np.frombuffer(
                b"".join(source_locations for _, source_locations in payloads), np.int64
            ),
            counts[is_repeated],
        )
        occurrence_mask = np.repeat(is_repeated, counts)
        indices = indices[occurrence_mask]
        locations = locations[occurrence_mask]
        marks = np.full(len(words.hashes), ONLY, np.uint8)
        is_duplicate = first_locations < locations
        marks[indices] = np.where(is_duplicate, LATER, FIRST)
        matches = _matches(
            texts["number"].to_numpy(),
            locations[is_duplicate],
            first_locations[is_duplicate],
            min_matches,
            stride,
        )
        marked = texts.select(["number", "codes"]).append_column(
            "marks", to_binary_array(marks, words.bounds)
        )
        return marked.append_column("matches", matches)

    texts_by_block = encoded_texts.withColumn(
        "block", F.col("number") % num_blocks
    ).groupBy("block")
    packed_blocks = MaterializedSplits(
        texts_by_block.applyInArrow(pack_block, _BLOCK_DDL), "coded_blocks", F.lit(0)
    )
    splits = (
        build_requests(split)
        .groupBy("part")
        .applyInArrow(find_first_occurrences, _MESSAGE_DDL)
        for split in range(_NUM_SPLITS)
    )
    response_splits = [
        MaterializedSplits(split, "recurring_seeds", F.lit(0)) for split in splits
    ]
    responses = reduce(
        lambda acc, df: acc.union(df),
        (materialized.share(0) for materialized in response_splits),
    )
    schema = f"number bigint, codes binary, marks binary, matches array<struct<{_MATCH_DDL}>>"
    marked = (
        packed_blocks.share(0)
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(mark_block, schema)
    )
    marked = store(marked, "marked_texts")
    for materialized in (packed_blocks, *response_splits):
        materialized.release(0)
    return marked


def find_seeds_in_dense_spans(
    words: WordHashes,
    flags: np.ndarray,
    min_words: int,
    seed_words: int,
    edit_rate: float,
    max_gap: int,
) -> np.ndarray:
    """Return the indices of flagged seeds that may lie in a span of at least ``min_words`` words.

    The span may have up to ``edit_rate`` edits per word. It starts and ends with a flagged seed and has one at
    least every ``max_gap`` words. An edit invalidates at most ``seed_words`` seeds, so a fixed fraction of the
    span's seeds must be flagged.
    """
    indices = np.flatnonzero(flags)
    text_index = np.searchsorted(words.bounds, indices, side="right")
    segment_id = np.cumsum(
        (np.diff(text_index, prepend=0) > 0) | (np.diff(indices, prepend=0) > max_gap)
    )
    # Penalise the surplus of flagged seeds at each segment boundary so that no span can cross it.
    surplus = (
        np.arange(len(indices))
        - np.int64((1 - seed_words * edit_rate) * indices)
        - segment_id * (len(indices) + seed_words + 1)
    )
    last = (
        np.searchsorted(
            np.minimum.accumulate(-surplus[::-1])[::-1],
            seed_words - surplus,
            side="right",
        )
        - 1
    )
    first = np.flatnonzero(indices[last] + seed_words - indices >= min_words)
    return indices[compute_coverage_mask(first, last[first] + 1, len(indices))]


def check_candidate_seeds(
    words: WordHashes,
    is_duplicate: np.ndarray,
    indices: np.ndarray,
    config: FuzzyMatchConfig,
) -> np.ndarray:
    """Return a mask of the seeds at ``indices`` that could extend to a matching passage within ``config.reach``.

    Any seed in a passage that does not duplicate an earlier one must contain an edit. An extension is longest
    when each edit covers the next such seed and as many following seeds as possible, which gives an upper bound
    for an alignment against any source.
    """
    seed_words = config.seed_words
    max_extension = config.reach
    edit_rate = 1 - config.min_identity
    edit_budget = math.floor(config.min_words * edit_rate + TOLERANCE)
    text_index = np.searchsorted(words.bounds, indices, side="right")

    def compute_edit_slack(
        flags: np.ndarray, start: np.ndarray, max_words: np.ndarray
    ) -> np.ndarray:
        """Return the maximum unused edits in one direction. Row k assumes at least k edits, up to ``edit_budget``."""
        next_gap = np.minimum.accumulate(
            np.where(flags, len(flags), np.arange(len(flags)))[::-1]
        )[::-1].copy()
        max_slack = np.full((edit_budget + 1, len(indices)), -np.inf)
        position = start
        max_words = np.minimum(max_words, max_extension)
        for edits in range(max(edit_budget, max_extension // seed_words + 1) + 1):
            position = np.maximum(next_gap.take(position, mode="clip"), position)
            row = max_slack[min(edits, edit_budget)]
            np.maximum(
                row,
                np.minimum(position - start - 1, max_words) * edit_rate - edits,
                out=row,
            )
            position += seed_words
        return np.maximum.accumulate(max_slack[::-1])[::-1]

    forward_slack = compute_edit_slack(
        is_duplicate, indices, words.bounds[text_index] - indices - seed_words
    )
    backward_slack = compute_edit_slack(
        is_duplicate[::-1],
        len(is_duplicate) - 1 - indices,
        indices - words.bounds[text_index - 1],
    )
    return (forward_slack + backward_slack[::-1]).max(
        0
    ) + seed_words * edit_rate >= -TOLERANCE


def _extract_sorted_seeds(
    texts: pa.Table, seed_words: int, split: int | None = None
) -> tuple[WordHashes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words and each seed's index, 63-bit hash and location, sorted by hash and then by location.

    If ``split`` is given, only the seeds in that split are returned.
    """
    words = words_from_codes(texts["codes"].combine_chunks())
    seeds = (
        words.grams_at(slice(max(len(words.hashes) - seed_words + 1, 0)), seed_words)
        >> 1
    ).view(np.int64)
    is_selected = (
        np.ones(len(seeds), bool)
        if split is None
        else (seeds >> 31) * _NUM_SPLITS >> 32 == split
    )
    cross_boundary_indices = (words.bounds[:, None] - np.arange(1, seed_words)).ravel()
    is_selected[
        cross_boundary_indices[
            (cross_boundary_indices >= 0) & (cross_boundary_indices < len(seeds))
        ]
    ] = False
    indices = np.flatnonzero(is_selected)
    indices = indices[stable_argsort(seeds[indices])]
    location_offsets = np.repeat(
        (texts["number"].to_numpy() << POSITION_BITS) - words.bounds[:-1],
        np.diff(words.bounds),
    )
    return words, indices, seeds[indices], location_offsets[indices] + indices


def _matches(
    text_ids: np.ndarray,
    locations: np.ndarray,
    first_locations: np.ndarray,
    min_matches: int,
    stride: int,
) -> pa.Array:
    order = np.lexsort(
        (locations, first_locations >> POSITION_BITS, locations >> POSITION_BITS)
    )
    locations = locations[order]
    first_locations = first_locations[order]
    (text_id, position), (source_id, source_position) = _unpack_positions(
        locations
    ), _unpack_positions(first_locations)
    match_counts = np.diff(
        np.union1d(find_run_boundaries(text_id), find_run_boundaries(source_id))
    )
    is_consecutive = (np.diff(locations, prepend=-2) == 1) & (
        np.diff(first_locations, prepend=-2) == 1
    )
    selected = np.flatnonzero(
        np.repeat(match_counts >= min_matches, match_counts)
        & (~is_consecutive | (source_position % stride == 0))
    )
    dedup_keys = mix64(first_locations[selected].view(np.uint64)) + (
        locations[selected] // stride
    ).view(np.uint64)
    selected = selected[np.sort(np.unique(dedup_keys, return_index=True)[1])]
    positions = {
        "position": np.int32(position[selected]),
        "source_position": np.int32(source_position[selected]),
    }
    return to_struct_list_array(
        np.searchsorted(text_ids, text_id[selected]),
        len(text_ids),
        source=source_id[selected],
        **positions,
    )


def _pack_flags(flags: np.ndarray) -> bytes:
    """Pack flags into a bitmap, prefixed with a byte holding the number of trailing padding bits."""
    return bytes([-len(flags) % 8]) + np.packbits(flags).tobytes()


def _unpack_flags(packed: bytes) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(packed, np.uint8, offset=1),
        count=8 * (len(packed) - 1) - packed[0],
    )


def _unpack_positions(locations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return locations >> POSITION_BITS, locations & (2**POSITION_BITS - 1)
