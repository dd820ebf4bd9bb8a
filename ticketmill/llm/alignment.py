"""Seed chaining and seed-and-extend alignment for pairs of texts."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ticketmill.llm.words import ragged_indices, find_run_boundaries

Match = tuple[int, int]
# Prevents floating-point error from rejecting an alignment that is exactly at its edit limit.
TOLERANCE = 1e-6
_WORD_BATCH_SIZE = 64
_MATCH_BATCH_SIZE = 2**11
_NO_LIMIT = 2**32


class Alignment(NamedTuple):
    """A word span ``[start, end)`` aligned to a source span using ``edits`` single-word edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class Seeds(NamedTuple):
    """One side of a batch of matches: text ``number``, ``position`` in that text and word array offset ``at``.

    An alignment can use up to ``behind`` words before that offset and ``ahead`` words starting from it.
    """

    number: np.ndarray
    position: np.ndarray
    at: np.ndarray
    behind: np.ndarray
    ahead: np.ndarray

    def take(self, indices: np.ndarray) -> Seeds:
        """Return the seeds at the given indices."""
        return Seeds(*(column.take(indices) for column in self))


def compute_chain_scores(
    matches: Sequence[Match], gain: int
) -> tuple[list[int], list[int]]:
    """Score the best chain ending at each of the sorted (position, source position) matches.

    Returns the chain scores and the index of each match's predecessor, or -1. Positions in a chain are
    non-decreasing in both texts. Each match adds ``gain``, and each word advanced in either text costs 1.
    That cost is the difference between two matches' coordinate sums, so the best predecessor is a prefix maximum
    over source positions, which a Fenwick tree finds in logarithmic time (Abouelhoda and Ohlebusch, 2005).
    """
    source_positions = sorted({source_pos for _, source_pos in matches})
    tree = [(0, -1)] * (len(source_positions) + 1)
    scores, predecessors = [], []
    for index, (position, source_pos) in enumerate(matches):
        best, predecessor = position + source_pos, -1
        query_node = update_node = bisect_right(source_positions, source_pos)
        while query_node:
            if tree[query_node][0] > best:
                best, predecessor = tree[query_node]
            query_node &= query_node - 1
        scores.append(best - position - source_pos + gain)
        predecessors.append(predecessor)

        entry = (best + gain, index)
        while update_node < len(tree):
            if entry > tree[update_node]:
                tree[update_node] = entry
            update_node += update_node & -update_node
    return scores, predecessors


def find_best_chains(matches: Sequence[Match], gain: int) -> Iterator[list[Match]]:
    """Split sorted matches into disjoint chains, best first. Backtracking stops at matches already used."""
    scores, predecessors = compute_chain_scores(matches, gain)
    visited = [False] * len(matches)
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index >= 0 and not visited[index]:
            chain.append(matches[index])
            visited[index], index = True, predecessors[index]
        if chain:
            yield chain[::-1]


class Aligner:
    """Vectorized seed-and-extend aligner for spans of a shared word array.

    An alignment's score is the mean of its two span lengths minus ``edit_cost`` per edit. For each seed match,
    the best alignment with at least ``min_words`` words and at least ``edit_cost`` words per edit is selected.
    Within a single text, a word can only align to an earlier word, never to itself.
    """

    def __init__(
        self, words: np.ndarray, edit_cost: float, max_drop: float, min_words: int
    ):
        # Append a reversed copy of the words so that backward extension can run as a forward scan.
        self._words = np.concatenate(
            [words, words[::-1], np.zeros(_WORD_BATCH_SIZE, words.dtype)]
        )
        self._windows = sliding_window_view(self._words, _WORD_BATCH_SIZE)
        self._mirror = 2 * len(words)
        self._edit_cost = edit_cost
        self._max_drop = max_drop
        self._min_words = min_words

    def in_turn(
        self,
        query: Seeds,
        source: Seeds,
        search_ids: np.ndarray,
        required_end: np.ndarray,
        prefilters: Sequence[Callable[[Seeds, Seeds], np.ndarray]],
    ) -> np.ndarray:
        """Align each search's matches in order, returning rows of both text numbers and the alignment fields.

        ``search_ids`` must be ascending. A search skips a match if it already has an alignment seeded at that
        position or reaching the match's ``required_end``, or if one of the cheap ``prefilters`` rejects the match.
        All searches run in lockstep, doubling the number of matches tried in each round.
        """
        max_end, last_pos = np.full((2, search_ids.max(initial=0) + 1), -1)
        pending = np.arange(len(search_ids))
        round_size = 1
        results = []
        while len(pending):
            in_round = (
                ragged_indices(np.diff(find_run_boundaries(search_ids[pending])))[1]
                < round_size
            )
            for batch in _iter_batches(pending[in_round], _MATCH_BATCH_SIZE):
                for prefilter in prefilters:
                    batch = batch[prefilter(query.take(batch), source.take(batch))]
                if not len(batch):
                    continue
                aligned, alignments = self._align(query.take(batch), source.take(batch))
                for match, alignment in zip(
                    batch[aligned].tolist(), map(Alignment._make, alignments.tolist())
                ):
                    search = search_ids[match]
                    if (
                        required_end[match] > max_end[search]
                        and query.position[match] != last_pos[search]
                    ):
                        max_end[search], last_pos[search] = (
                            max(max_end[search], alignment.end),
                            query.position[match],
                        )
                        results.append(
                            (query.number[match], source.number[match], *alignment)
                        )
            search = search_ids[pending]
            pending = pending[
                ~in_round
                & (required_end[pending] > max_end[search])
                & (query.position[pending] != last_pos[search])
            ]
            round_size *= 2
        return np.array(results, np.int64).reshape(-1, 2 + len(Alignment._fields))

    def look_around(self, query: Seeds, source: Seeds) -> tuple[np.ndarray, np.ndarray]:
        """Return each seed's forward exact-match length and whether its alignment could reach ``min_words``."""
        offset, source_offset, limit, source_limit = bounds = self._both_ways(
            query, source
        )
        prefix_len = self._equal_words(
            offset, source_offset, np.minimum(limit, source_limit)
        )
        left_len, right_len = prefix_len.reshape(2, -1)
        is_viable = left_len + right_len >= self._min_words
        too_short = np.flatnonzero(np.tile(~is_viable, 2))
        is_viable[~is_viable] = (
            self._resumes(
                *(column[too_short] for column in bounds), prefix_len[too_short]
            )
            .reshape(2, -1)
            .any(0)
        )
        return right_len, is_viable

    def _resumes(
        self,
        offset: np.ndarray,
        source_offset: np.ndarray,
        limit: np.ndarray,
        source_limit: np.ndarray,
        prefix_len: np.ndarray,
    ) -> np.ndarray:
        """Check whether the texts share a word after their common prefix and before the X-drop cutoff."""
        max_edits = (
            int(self._max_drop / max(self._edit_cost - 1, TOLERANCE) + TOLERANCE) + 1
        )
        steps = (
            np.arange(
                min(max_edits + 1, np.maximum(limit, source_limit).max(initial=0))
            )[:, None]
            + prefix_len
        )
        # Out-of-range indices are clamped to the text's last word, which cannot introduce a new match.
        sides = (offset, limit), (source_offset, source_limit)
        query_words, source_words = (
            self._words.take(start + np.minimum(steps, size - 1))
            for start, size in sides
        )
        is_shared = np.zeros(source_words.shape, bool)
        for word in query_words:
            is_shared |= word == source_words
        return is_shared.any(0) & (prefix_len < np.minimum(limit, source_limit))

    def _both_ways(self, query: Seeds, source: Seeds) -> list[np.ndarray]:
        """Return both texts' start offsets and length limits, for all left extensions and then all right ones."""
        starts = [
            np.append(self._mirror - side.at, side.at) for side in (query, source)
        ]
        return starts + [np.append(side.behind, side.ahead) for side in (query, source)]

    def _align(self, query: Seeds, source: Seeds) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches that have a valid alignment, and the best alignment for each."""
        num_matches = len(query.at)
        lag = np.where(
            query.number == source.number, query.position - source.position, _NO_LIMIT
        )
        ext_id, edits, length, source_length = self._extend(
            *self._both_ways(query, source), np.tile(lag, 2)
        )
        score = (length + source_length) / 2 - self._edit_cost * edits

        def is_valid_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            required_words = self._edit_cost * (edits[left] + edits[right]) - TOLERANCE
            return length[left] + length[right] >= np.maximum(
                self._min_words, required_words
            )

        # If the best left and right extensions form a valid pair, lower-scoring ones can be pruned.
        best = _argmax_by_group(ext_id, score)
        candidates = np.flatnonzero(
            ~np.tile(is_valid_pair(*best.reshape(2, -1)), 2)[ext_id]
            | (score >= score[best][ext_id] - TOLERANCE)
        )
        bounds = find_run_boundaries(ext_id[candidates])
        num_left, num_right = np.diff(bounds).reshape(2, -1)
        match, pair = ragged_indices(num_left * num_right)
        left, right = (
            candidates[bounds[match] + pair // num_right[match]],
            candidates[bounds[num_matches + match] + pair % num_right[match]],
        )
        selected = np.flatnonzero(is_valid_pair(left, right))
        selected = selected[
            _argmax_by_group(
                match[selected], score[left[selected]] + score[right[selected]]
            )
        ]
        match, left, right = match[selected], left[selected], right[selected]
        pos = query.position[match]
        source_pos = source.position[match]
        spans = (
            pos - length[left],
            pos + length[right],
            source_pos - source_length[left],
            source_pos + source_length[right],
        )
        return match, np.column_stack([*spans, edits[left] + edits[right]])

    def _extend(
        self,
        offset: np.ndarray,
        source_offset: np.ndarray,
        limit: np.ndarray,
        source_limit: np.ndarray,
        lag: np.ndarray,
    ) -> np.ndarray:
        """Return both span lengths of the best and the longest extension per seed, direction and edit count.

        Extensions end on a matching word. For each edit count, the farthest point on every diagonal is kept until
        it falls more than ``max_drop`` below the best score so far (the greedy X-drop extension of Zhang, Schwartz,
        Wagner and Miller, 2000). The source starts ``lag`` words before the query and must stay strictly before it.
        """
        ext_id, (shift, length) = np.arange(len(offset)), np.zeros(
            (2, len(offset)), np.int64
        )
        direction, best_score, endpoints, edits = (
            np.repeat([-1, 1], len(offset) // 2),
            np.zeros(len(offset)),
            [],
            0,
        )
        while len(ext_id):
            remaining = np.minimum(limit[ext_id], source_limit[ext_id] - shift) - length
            cost = self._edit_cost * edits
            prefix_len = self._equal_words(
                offset[ext_id] + length,
                source_offset[ext_id] + shift + length,
                remaining,
            )
            length = length + prefix_len
            advanced = prefix_len > 0
            group_offset = ext_id * _NO_LIMIT
            total_len = 2 * length + shift
            running_best = np.maximum(
                best_score[ext_id],
                (
                    np.maximum.accumulate(total_len * advanced + group_offset)
                    - group_offset
                )
                / 2
                - cost,
            )
            np.maximum.at(best_score, ext_id, running_best)
            active = (remaining >= 0) & (
                total_len / 2 - cost >= running_best - self._max_drop
            )
            ends = np.flatnonzero(active & (advanced | (edits == 0)))
            endpoints.append(
                np.array(
                    [
                        ext_id[ends],
                        np.full(len(ends), edits),
                        length[ends],
                        length[ends] + shift[ends],
                    ]
                )
            )
            if not edits:
                active &= self._resumes(
                    offset, source_offset, limit, source_limit, prefix_len
                )
            edits += 1
            ext_id, shift, length = _expand_wavefront(
                ext_id[active], shift[active], length[active], edits
            )
            allowed = direction[ext_id] * shift < lag[ext_id]
            ext_id, shift, length = ext_id[allowed], shift[allowed], length[allowed]

        ext_id, edits, query_length, source_length = extensions = np.concatenate(
            endpoints, axis=1
        )
        best, longest = (
            _argmax_by_group(edits * len(offset) + ext_id, size)
            for size in (query_length + source_length, query_length)
        )
        selected = np.append(best, longest[longest != best])
        return extensions[:, selected[np.argsort(ext_id[selected], kind="stable")]]

    def _equal_words(
        self, offset: np.ndarray, source_offset: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        counts = np.zeros(len(offset), np.int64)
        active = np.flatnonzero(
            self._words.take(offset, mode="clip")
            == self._words.take(source_offset, mode="clip")
        )
        while len(active := active[counts[active] < limit[active]]):
            matched = counts[active]
            mismatches = (
                self._windows[offset[active] + matched]
                != self._windows[source_offset[active] + matched]
            )
            mismatches[:, -1] = True
            run_length = mismatches.argmax(1)
            counts[active] = np.minimum(matched + run_length, limit[active])
            active = active[run_length == _WORD_BATCH_SIZE - 1]
        return counts


def align_chain(
    text: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Match],
    edit_cost: float,
    max_drop: float,
    head_start: float = math.inf,
    seed_words: int = 1,
    min_words: int = 0,
    prefilter: Callable[[int, int], bool] = lambda pos, source_pos: True,
) -> Iterator[Alignment]:
    """Extend an alignment from the chain's first match, then from each match that is not yet covered.

    Each match is ``seed_words`` words long. If both texts are spans of the same document, ``head_start`` is the
    number of words by which the source starts earlier. A word can then only align to an earlier word, never to
    itself. For each match, the best alignment with at least ``min_words`` words and at least ``edit_cost`` words
    per edit is returned. ``prefilter`` is a cheap predicate that returns false for matches to skip.
    """
    pos, source_pos = np.array(chain, np.int64).reshape(-1, 2).T
    is_cross_doc = math.isinf(head_start)
    text_start = 0 if is_cross_doc else int(head_start)
    query_seeds = Seeds(
        np.full(len(pos), int(is_cross_doc)),
        text_start + pos,
        pos,
        pos,
        len(text) - pos,
    )
    source_seeds = Seeds(
        np.zeros_like(pos),
        source_pos,
        len(text) + source_pos,
        source_pos,
        len(source) - source_pos,
    )

    def apply_prefilter(query_batch: Seeds, source_batch: Seeds) -> np.ndarray:
        return np.fromiter(
            map(prefilter, query_batch.behind.tolist(), source_batch.behind.tolist()),
            bool,
        )

    aligner = Aligner(np.array([*text, *source]), edit_cost, max_drop, min_words)
    results = aligner.in_turn(
        query_seeds,
        source_seeds,
        np.zeros_like(pos),
        query_seeds.position + seed_words,
        [apply_prefilter],
    )
    return map(
        Alignment._make, (results[:, 2:] - (text_start, text_start, 0, 0, 0)).tolist()
    )


def _expand_wavefront(
    ext_id: np.ndarray, shift: np.ndarray, length: np.ndarray, edits: int
) -> tuple[np.ndarray, ...]:
    """Return the farthest point reachable with one more edit on each diagonal, in first-seen diagonal order."""
    diagonal = np.cumsum(np.diff(ext_id, prepend=-1) > 0) * (2 * edits + 1) + shift
    diagonals = np.column_stack([diagonal, diagonal - 1, diagonal + 1]).ravel()
    (first_seen, farthest), index = np.empty(
        (2, diagonals.max(initial=0) + 1), np.int64
    ), np.arange(len(diagonals))
    first_seen[diagonals], farthest[diagonals] = len(diagonals), 0
    np.minimum.at(first_seen, diagonals, index)
    np.maximum.at(
        farthest, diagonals, np.column_stack([length + 1, length + 1, length]).ravel()
    )
    unique_indices = np.flatnonzero(first_seen[diagonals] == index)
    parent = unique_indices // 3
    diagonals = diagonals[unique_indices]
    return ext_id[parent], (shift - diagonal)[parent] + diagonals, farthest[diagonals]


def _argmax_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each contiguous run of equal ``groups``."""
    bounds = find_run_boundaries(groups)
    max_indices = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, bounds[:-1]), np.diff(bounds))
    )
    return max_indices[find_run_boundaries(groups[max_indices])[:-1]]


def _iter_batches(values: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )
