"""Vectorised comparison of the text segments (stretches) around seeds, over Arrow batches of chains or tiles.

Most pairs in a tile share little more than its seed. Prefilters that every valid passage passes prune them,
first per segment and then per seed occurrence, so only the remaining candidates are aligned.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketmill.llm.alignment import TOLERANCE, Aligner, Seeds
from ticketmill.llm.fuzziness import FuzzyMatchConfig
from ticketmill.llm.seeds import CODE_DTYPE, POSITION_BITS, words_from_codes
from ticketmill.llm.words import ragged_indices, find_run_boundaries, to_utf8_buffers

CELL_BITS = 20
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_16 = np.uint16(0x9E37)
_NO_POSITION = 2**63 - 1
_LISTED_MATCHES = 2**17
_CACHED_MATCHES = 2**12


class TileMembers:
    """The query or source side of a batch of tiles. Each member is a text segment with at least one seed occurrence."""

    def __init__(self, member_lists: pa.Array):
        self.rows = member_lists.flatten()
        self.tile_bounds = _get_list_offsets(member_lists)
        self.number, self.tile, self.first = (
            self.rows.field(name).to_numpy() for name in ("number", "tile", "first")
        )
        self.codes, self.bounds = _unpack_word_codes(self.rows)
        self.sizes, self.seed_bounds = np.diff(self.bounds), _get_list_offsets(
            self.rows.field("occurrences")
        )
        self.counts, occurrences = (
            np.diff(self.seed_bounds),
            self.rows.field("occurrences").flatten(),
        )
        self.position, self.before, self.until = (
            field.to_numpy() for field in occurrences.flatten()
        )
        self.owner, self.usual = (
            ragged_indices(self.counts)[0],
            self.before[self.seed_bounds[1:] - 1],
        )
        self.place = self.number[self.owner] << POSITION_BITS | self.position
        self.is_usual = self.before == self.usual[self.owner]
        self.unusual = np.bincount(self.owner[~self.is_usual], minlength=len(self.rows))

    def listed(self, tiles: list[np.ndarray]) -> pa.Array:
        """Return a list of (``index``, ``codes``) structs for each array of member indices."""
        indices = np.concatenate(tiles)
        rows = pa.StructArray.from_arrays(
            [pa.array(indices), self.rows.field("codes").take(indices)],
            ["index", "codes"],
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, tiles)], dtype=np.int32), rows
        )

    def seeds(self, base_offset: int, fuzziness: FuzzyMatchConfig) -> Seeds:
        """Return all seed occurrences, given that this side's codes start at ``base_offset`` in the aligner's input."""
        offset = np.int64(self.position - self.first[self.owner])
        words_ahead = np.minimum(
            self.sizes[self.owner] - offset, fuzziness.seed_words + fuzziness.reach
        )
        code_idx = base_offset + self.bounds[self.owner] + offset
        return Seeds(
            self.number[self.owner],
            np.int64(self.position),
            code_idx,
            np.minimum(offset, fuzziness.reach),
            words_ahead,
        )


def align_chains(chains: pa.RecordBatch, fuzziness: FuzzyMatchConfig) -> np.ndarray:
    """Return the passages aligned along each chain of ``matches`` between the ``own`` and ``other`` segments."""
    chain_idx = ragged_indices(np.diff(_get_list_offsets(chains["matches"])))[0]
    sides = []
    codes = np.empty(0, CODE_DTYPE)
    for number_col, segment_col, match_positions in zip(
        ("number", "source"), ("own", "other"), chains["matches"].flatten().flatten()
    ):
        (side_codes, bounds), position = _unpack_word_codes(
            chains[segment_col]
        ), np.int64(match_positions.to_numpy())
        offset = position - chains[segment_col].field("first").to_numpy()[chain_idx]
        code_idx = len(codes) + bounds[chain_idx] + offset
        words_ahead = np.diff(bounds)[chain_idx] - offset
        sides.append(
            Seeds(
                chains[number_col].to_numpy()[chain_idx],
                position,
                code_idx,
                offset,
                words_ahead,
            )
        )
        codes = np.append(codes, side_codes)
    prefilters = [
        partial(_has_enough_shared_bigrams, _hash_short_bigrams(codes), fuzziness)
    ]
    return _build_aligner(codes, fuzziness).in_turn(
        *sides, chain_idx, sides[0].position + fuzziness.seed_words, prefilters
    )


def find_candidate_sources(
    queries: TileMembers, sources: TileMembers, fuzziness: FuzzyMatchConfig
) -> Iterator[dict[int, np.ndarray]]:
    """Yield, per tile, a mapping from each query to the sources that start earlier and share enough bigrams.

    Tiles without candidates are skipped. The threshold relies on each edit breaking at most two bigrams.
    """
    min_shared = max(
        math.ceil(
            fuzziness.min_words * (2 * fuzziness.min_identity - 1) - 1 - TOLERANCE
        ),
        0,
    )
    query_buckets, source_buckets = (
        _to_hash_buckets(side.codes * _HASH_MULTIPLIER_32 + np.roll(side.codes, -1))
        for side in (queries, sources)
    )
    first_position = np.full(2**CELL_BITS, _NO_POSITION)
    bucket_to_row = np.zeros(2**CELL_BITS, np.int32)
    last_query_seed = queries.place[queries.seed_bounds[1:] - 1]
    first_source_seed = sources.place[sources.seed_bounds[:-1]]
    query_positions = np.repeat(last_query_seed, queries.sizes)
    source_positions = np.repeat(first_source_seed, sources.sizes)
    tile_ranges = (pairwise(side.tile_bounds.tolist()) for side in (queries, sources))
    for (start, end), (source_start, source_end) in zip(*tile_ranges):
        query_words = slice(queries.bounds[start], queries.bounds[end])
        source_words = slice(sources.bounds[source_start], sources.bounds[source_end])
        query_bigrams = query_buckets[query_words]
        source_bigrams = source_buckets[source_words]
        np.minimum.at(first_position, source_bigrams, source_positions[source_words])
        shared = (
            first_position.take(query_bigrams) < query_positions[query_words]
        ).nonzero()[0]
        first_position[source_bigrams] = _NO_POSITION
        if len(shared) < min_shared:
            continue
        bounds = shared.searchsorted(
            queries.bounds[start : end + 1] - queries.bounds[start]
        ).tolist()
        query_ranges = enumerate(pairwise(bounds), start)
        if not (
            eligible_queries := [
                (query_idx, slice(first, stop))
                for query_idx, (first, stop) in query_ranges
                if stop - first >= min_shared
            ]
        ):
            continue
        rows, shape, flat_indices = _build_incidence_layout(
            query_bigrams[shared],
            source_bigrams,
            sources.sizes[source_start:source_end],
            bucket_to_row,
        )
        incidence = np.zeros(shape, np.uint8)
        candidates = {}
        incidence.ravel()[flat_indices] = 1
        for query_idx, shared_slice in eligible_queries:
            counts = incidence.take(rows[shared_slice], axis=0).sum(
                0, np.min_scalar_type(shared_slice.stop - shared_slice.start)
            )
            source_indices = source_start + (counts >= min_shared).nonzero()[0]
            if len(
                source_indices := source_indices[
                    first_source_seed[source_indices] < last_query_seed[query_idx]
                ]
            ):
                candidates[query_idx] = source_indices
        if candidates:
            yield candidates


def find_dense_pairs(
    tiles: Iterable[tuple[pa.StructArray, pa.StructArray]],
    candidates: dict[int, np.ndarray],
    queries: TileMembers,
    fuzziness: FuzzyMatchConfig,
) -> np.ndarray:
    """Return the (query, source) pairs, one per column, whose source has all unedited words of a possible passage."""
    bucket_to_row = np.zeros(2**CELL_BITS, np.int32)
    pairs = [np.empty((2, 0), np.int64)]
    min_unedited = fuzziness.min_words * fuzziness.min_identity - TOLERANCE
    for tile in tiles:
        (query_codes, query_bounds), (source_codes, source_bounds) = map(
            _unpack_word_codes, tile
        )
        rows, shape, flat_indices = _build_incidence_layout(
            _to_hash_buckets(query_codes),
            _to_hash_buckets(source_codes),
            np.diff(source_bounds),
            bucket_to_row,
        )
        incidence = np.zeros(
            shape,
            np.min_scalar_type(
                max(np.diff(query_bounds).max(), np.diff(source_bounds).max())
            ),
        )
        np.add.at(incidence.ravel(), flat_indices, incidence.dtype.type(1))
        query_indices, source_indices = (
            side.field("index").to_numpy() for side in tile
        )
        for query_idx, (start, end) in zip(
            query_indices.tolist(), pairwise(query_bounds.tolist())
        ):
            word_rows, query_counts = np.unique(rows[start:end], return_counts=True)
            source_counts = incidence.take(word_rows, axis=0).T[
                source_indices.searchsorted(candidates[query_idx])
            ]
            has_enough_words = (
                np.minimum(source_counts, query_counts.astype(source_counts.dtype)).sum(
                    1
                )
                >= min_unedited
            )
            if has_enough_words.any():
                seed_positions = queries.position[
                    queries.seed_bounds[query_idx] : queries.seed_bounds[query_idx + 1]
                ]
                is_shared = (source_counts[has_enough_words] > 0).take(
                    word_rows.searchsorted(rows[start:end]), axis=1
                )
                dense_sources = candidates[query_idx][has_enough_words][
                    _has_dense_overlap(
                        is_shared, seed_positions - queries.first[query_idx], fuzziness
                    )
                ]
                pairs.append(
                    np.array([np.full(len(dense_sources), query_idx), dense_sources])
                )
    return np.concatenate(pairs, axis=1)


def align_pairs(
    pairs: np.ndarray,
    queries: TileMembers,
    sources: TileMembers,
    fuzziness: FuzzyMatchConfig,
) -> Iterator[np.ndarray]:
    """Align the candidate pairs, yielding at most one passage per query seed occurrence and source tile."""
    codes = np.append(queries.codes, sources.codes)
    aligner = _build_aligner(codes, fuzziness)
    query_seeds = queries.seeds(0, fuzziness)
    source_seeds = sources.seeds(len(queries.codes), fuzziness)
    seed_buckets = np.concatenate(
        [
            _compute_seed_buckets(side, indices, fuzziness)
            for side, indices in zip((queries, sources), pairs)
        ]
    )
    prefilters = [
        partial(_shared_seeds_span_passage, seed_buckets, fuzziness),
        partial(_has_enough_shared_bigrams, _hash_short_bigrams(codes), fuzziness),
    ]
    for matches in _matches(pairs, queries, sources):
        candidates = [np.empty((4, 0), np.int64)]
        for start in range(0, matches.shape[1], _CACHED_MATCHES):
            _, query_seed_idx, source_seed_idx = chunk = matches[
                :, start : start + _CACHED_MATCHES
            ]
            match_lengths, is_candidate = aligner.look_around(
                query_seeds.take(query_seed_idx), source_seeds.take(source_seed_idx)
            )
            candidates.append(
                np.vstack([chunk[:, is_candidate], match_lengths[is_candidate]])
            )
        search_ids, query_seed_idx, source_seed_idx, match_lengths = np.concatenate(
            candidates, axis=1
        )
        # Try the source with the longest exact match first: it covers all subsequent seeds that this seed represents.
        order = np.lexsort(
            (
                sources.place[source_seed_idx],
                -match_lengths,
                search_ids << POSITION_BITS | query_seeds.position[query_seed_idx],
            )
        )
        search_ids = search_ids[order] - matches[0, 0]
        query_seed_idx = query_seed_idx[order]
        source_seed_idx = source_seed_idx[order]
        yield aligner.in_turn(
            query_seeds.take(query_seed_idx),
            source_seeds.take(source_seed_idx),
            search_ids,
            queries.until[query_seed_idx],
            prefilters,
        )


def _matches(
    pairs: np.ndarray, queries: TileMembers, sources: TileMembers
) -> Iterator[np.ndarray]:
    """Yield seed matches as (search id, query occurrence, source occurrence) columns, in batches of whole searches.

    The source occurrence must come earlier and have a different preceding word. A search compares one text's
    queries in one tile against one source tile. In a run of a repeated phrase, all occurrences but the first
    have the same preceding word (``usual``), and pairs of those are never enumerated.
    """
    batch_row = np.searchsorted(queries.tile_bounds, pairs[0], side="right")
    keys = np.array(
        [
            sources.tile[pairs[1]],
            queries.tile[pairs[0]],
            queries.number[pairs[0]],
            batch_row,
        ]
    )
    order = np.lexsort(keys)
    unusual_first_order = np.lexsort((sources.is_usual, sources.owner))
    (query_idx, source_idx), search_ids = pairs[:, order], np.cumsum(
        np.diff(keys[:, order], prepend=-1).any(0)
    )
    same_predecessor = queries.usual[query_idx] == sources.usual[source_idx]
    num_differing = np.where(
        same_predecessor, queries.unusual[query_idx], queries.counts[query_idx]
    )
    cumulative_max_matches = np.cumsum(
        queries.counts[query_idx] * sources.unusual[source_idx]
        + num_differing * sources.counts[source_idx]
    )
    search_bounds = find_run_boundaries(search_ids)
    for start, end in pairwise(
        search_bounds[
            find_run_boundaries(
                cumulative_max_matches[search_bounds[1:] - 1] // _LISTED_MATCHES
            )
        ]
    ):
        pair_idx, query_seed_idx = ragged_indices(queries.counts[query_idx[start:end]])
        pair_idx += start
        query_seed_idx = query_seed_idx + queries.seed_bounds[query_idx[pair_idx]]
        paired_sources = source_idx[pair_idx]
        has_usual_predecessor = (
            queries.before[query_seed_idx] == sources.usual[paired_sources]
        )
        match_idx, source_seed_idx = ragged_indices(
            np.where(
                has_usual_predecessor,
                sources.unusual[paired_sources],
                sources.counts[paired_sources],
            )
        )
        query_seed_idx = query_seed_idx[match_idx]
        source_seed_idx = unusual_first_order[
            source_seed_idx + sources.seed_bounds[paired_sources][match_idx]
        ]
        is_earlier = sources.place[source_seed_idx] < queries.place[query_seed_idx]
        if len(
            valid_idx := np.flatnonzero(
                is_earlier
                & (queries.before[query_seed_idx] != sources.before[source_seed_idx])
            )
        ):
            yield np.array(
                [
                    search_ids[pair_idx][match_idx[valid_idx]],
                    query_seed_idx[valid_idx],
                    source_seed_idx[valid_idx],
                ]
            )


def _build_incidence_layout(
    own: np.ndarray,
    other: np.ndarray,
    source_sizes: np.ndarray,
    bucket_to_row: np.ndarray,
) -> tuple[np.ndarray, tuple[int, int], np.ndarray]:
    """Lay out an incidence matrix with a row per distinct query hash bucket and a column per source.

    Returns the row indices of the query buckets ``own``, the matrix shape, and the flat indices of the source
    buckets ``other``. ``source_sizes`` gives the number of entries per source. ``bucket_to_row`` is a scratch
    lookup table that must be all zeros on entry and is reset before returning.
    """
    indices = np.arange(len(own))
    bucket_to_row[own] = indices
    distinct_buckets = own[bucket_to_row.take(own) == indices]
    bucket_to_row[distinct_buckets] = indices[: len(distinct_buckets)] + 1
    rows = bucket_to_row.take(own)
    flat_indices = bucket_to_row.take(other) * np.int64(len(source_sizes)) + np.arange(
        len(source_sizes)
    ).repeat(source_sizes)
    bucket_to_row[distinct_buckets] = 0
    return rows, (len(distinct_buckets) + 1, len(source_sizes)), flat_indices


def _has_dense_overlap(
    is_shared: np.ndarray, seed_offsets: np.ndarray, fuzziness: FuzzyMatchConfig
) -> np.ndarray:
    """Check each row for a passage-length span around the seeds with enough shared words, including both endpoints."""
    positions = np.arange(is_shared.shape[1])
    min_distance = fuzziness.min_words - 1
    scores = np.cumsum(is_shared, axis=1, dtype=np.int32) - positions * (
        fuzziness.min_identity - TOLERANCE
    )
    num_starts = max(len(positions) - min_distance, 0)
    prefix_min = np.minimum.accumulate(
        np.where(is_shared & (positions <= seed_offsets.max()), scores, np.inf)[
            :, :num_starts
        ],
        axis=1,
    )
    is_dense = scores[:, min_distance:] + (1 - fuzziness.min_identity) >= prefix_min
    return (
        is_dense
        & is_shared[:, min_distance:]
        & (positions[min_distance:] >= seed_offsets.min())
    ).any(1)


def _shared_seeds_span_passage(
    cells: np.ndarray, fuzziness: FuzzyMatchConfig, own: Seeds, other: Seeds
) -> np.ndarray:
    """Check whether the shared seeds in each match's context span at least ``min_words`` words."""
    query_context, source_context = (
        _get_context_buckets(cells, side, fuzziness.seed_words, fuzziness)
        for side in (own, other)
    )
    is_shared = _rowwise_isin(query_context, source_context)
    first = is_shared.argmax(1)
    last = is_shared.shape[1] - 1 - is_shared[:, ::-1].argmax(1)
    return last + fuzziness.seed_words - first >= fuzziness.min_words


def _has_enough_shared_bigrams(
    pairs: np.ndarray, fuzziness: FuzzyMatchConfig, own: Seeds, other: Seeds
) -> np.ndarray:
    """Check whether each match's contexts share enough bigrams for a passage. An edit breaks at most two bigrams."""
    query_context, source_context = (
        _get_context_buckets(pairs, side, 2, fuzziness) for side in (own, other)
    )
    max_miss_rate = 2 * (1 - fuzziness.min_identity) + TOLERANCE
    min_bigrams = fuzziness.min_words - 1
    seed_offset = fuzziness.reach
    is_candidate = (
        np.count_nonzero(_rowwise_isin(source_context, query_context), axis=1)
        >= min_bigrams - max_miss_rate * fuzziness.min_words
    )
    scores = np.cumulative_sum(
        max_miss_rate
        - ~_rowwise_isin(query_context[is_candidate], source_context[is_candidate]),
        axis=1,
        include_initial=True,
    )
    offsets = np.arange(scores.shape[1]) - seed_offset
    prefix_min = np.minimum.accumulate(
        np.where(
            (offsets >= -own.behind[is_candidate, None]) & (offsets <= 0),
            scores,
            np.inf,
        ),
        axis=1,
    )
    is_dense = (
        scores[:, seed_offset:] + max_miss_rate
        >= prefix_min[:, seed_offset - min_bigrams : len(offsets) - min_bigrams]
    )
    is_candidate[is_candidate] = (
        is_dense & (offsets[seed_offset:] < own.ahead[is_candidate, None])
    ).any(1)
    return is_candidate


def _get_context_buckets(
    cells: np.ndarray, seeds: Seeds, ngram_size: int, fuzziness: FuzzyMatchConfig
) -> np.ndarray:
    """Return a row per seed with the hash buckets of the n-grams within ``reach``, padded with -1 outside the text."""
    offsets = np.arange(
        -fuzziness.reach, fuzziness.seed_words + fuzziness.reach - ngram_size + 1
    )
    buckets = cells.take(seeds.at[:, None] + offsets, mode="clip")
    buckets[
        (offsets < -seeds.behind[:, None])
        | (offsets > seeds.ahead[:, None] - ngram_size)
    ] = -1
    return buckets


def _rowwise_isin(buckets: np.ndarray, test_buckets: np.ndarray) -> np.ndarray:
    """Return a mask of the ``buckets`` that occur in the same row of ``test_buckets``, ignoring padding."""
    last_seen_row = np.zeros(
        max(buckets.max(initial=0), test_buckets.max(initial=0)) + 2,
        np.min_scalar_type(len(buckets)),
    )
    seen_rows = np.empty(buckets.shape, last_seen_row.dtype)
    for row_number, (values, test_values, out) in enumerate(
        zip(buckets, test_buckets, seen_rows), 1
    ):
        last_seen_row[test_values] = row_number
        out[:] = last_seen_row[values]
    return (
        seen_rows == np.arange(1, len(seen_rows) + 1, dtype=seen_rows.dtype)[:, None]
    ) & (buckets >= 0)


def _compute_seed_buckets(
    members: TileMembers, member_indices: np.ndarray, fuzziness: FuzzyMatchConfig
) -> np.ndarray:
    """Return the hash bucket of the seed starting at each word, populated only for ``member_indices``."""
    is_selected = np.bincount(member_indices, minlength=len(members.rows)) > 0
    buckets = np.zeros(len(members.codes), np.int64)
    seed_hashes = words_from_codes(
        members.rows.field("codes").filter(is_selected)
    ).grams(fuzziness.seed_words)
    buckets[np.repeat(is_selected, members.sizes)] = seed_hashes >> 64 - CELL_BITS
    return buckets


def _to_hash_buckets(codes: np.ndarray) -> np.ndarray:
    return np.int64(codes >> 32 - CELL_BITS)


def _hash_short_bigrams(codes: np.ndarray) -> np.ndarray:
    short_codes = np.uint16(codes)
    return np.int64(short_codes * _HASH_MULTIPLIER_16 + np.roll(short_codes, -1))


def _build_aligner(codes: np.ndarray, fuzziness: FuzzyMatchConfig) -> Aligner:
    edit_cost = 1 / (1 - fuzziness.min_identity)
    return Aligner(
        codes, edit_cost, edit_cost * fuzziness.max_edit_run, fuzziness.min_words
    )


def _unpack_word_codes(stretches: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffers(stretches.field("codes"))
    return data.view(CODE_DTYPE), offsets // CODE_DTYPE.itemsize


def _get_list_offsets(lists: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
