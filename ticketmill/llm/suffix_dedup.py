"""Exact substring deduplication using a sparse word-level suffix array.

Only suffixes that start at a minimiser are indexed, about one in 18. Identical passages have their minimiser
at the same offset, so their suffixes are adjacent in the sorted array. Comparing adjacent suffixes gives
blocks that share a prefix of a given length, and within each block the match is extended to the left.
This finds every occurrence of every repeated passage, not just the best match for each suffix.

The array is sorted with Spark's range partitioner, so a passage shared by millions of documents is split across
partitions. A block at a boundary emits one row per distinct passage, to be deduplicated across boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_DDL,
    select_keyed_texts,
    store,
)
from ticketmill.llm.passages import remove_passages
from ticketmill.llm.words import (
    WordHashes,
    to_binary_array,
    map_texts,
    mix64,
    to_utf8_buffers,
)
from ticketmill.operators.ordering import first_per_key

# A suffix starts with the n-gram `head` and represents the passages starting `nearest` to `farthest` words before it.
_SUFFIX_COLUMNS = ["head", "position", "nearest", "farthest"]
_SUFFIX_FIELDS = (
    f"{DOCUMENT_KEY_DDL}, head bigint, position int, nearest int, farthest int"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, prefix_words: int = 16
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also starts at an earlier position in any document.

    Words are split on ASCII whitespace and compared exactly, by hash. ``prefix_words`` is the minimiser length:
    a smaller value makes the array sparser but gives more suffixes the same prefix. It does not affect the result.

    Returns every row with the columns of :func:`remove_passages`. Documents are ordered by id, nulls last, with
    ties broken by text hash. Rows with the same id and text are treated as one document and get the same
    result. Null, empty and short texts are unchanged, and empty input returns no rows.
    """
    if not 1 <= prefix_words < min_words:
        raise ValueError("head_words must be at least 1 and less than min_words")
    context_words = min_words - prefix_words
    texts = select_keyed_texts(docs)
    suffixes = store(
        _with_context(
            texts,
            _find_suffixes_with_shared_prefix(texts, prefix_words, context_words),
            prefix_words,
            context_words,
        ),
        "suffixes",
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compare_adjacent_suffixes(batch, context_words, min_words)

    sort_columns = ["head", "ahead", *DOCUMENT_KEY_COLUMNS, "position"]
    suffix_array = suffixes.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    schema = f"{DOCUMENT_KEY_DDL}, start int, end int, later boolean, passage bigint"
    matches = store(suffix_array.mapInArrow(compare_batches, schema), "matches")

    passage_window = Window.partitionBy("passage").orderBy(
        *DOCUMENT_KEY_COLUMNS, "start"
    )
    boundary_candidates = matches.filter("passage IS NOT NULL").withColumns(
        {
            "later": F.row_number().over(passage_window) > 1,
            "followed": F.lead("start").over(passage_window).isNotNull(),
        }
    )
    boundary_matches = boundary_candidates.filter("later OR followed").drop("followed")
    return remove_passages(
        docs, matches.filter("passage IS NULL").unionByName(boundary_matches)
    )


def _find_suffixes_with_shared_prefix(
    texts: DataFrame, prefix_words: int, context_words: int
) -> DataFrame:
    """Collect each document's suffixes whose prefix occurs more than once, since no others can match."""

    def extract_suffixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        minimisers = WordHashes.of(batch["text"]).minimisers(
            prefix_words, context_words + 1
        )
        suffix_columns = [
            minimisers.gram,
            *map(
                np.int32, (minimisers.position, minimisers.nearest, minimisers.farthest)
            ),
        ]
        return pa.record_batch(
            [
                *batch.select(DOCUMENT_KEY_COLUMNS).take(minimisers.text).columns,
                *suffix_columns,
            ],
            DOCUMENT_KEY_COLUMNS + _SUFFIX_COLUMNS,
        )

    suffixes = store(map_texts(texts, extract_suffixes, _SUFFIX_FIELDS), "heads")
    repeated_prefixes = store(
        suffixes.groupBy("head").count().filter("count > 1").select("head"),
        "repeated_heads",
    )
    candidate_suffixes = (
        suffixes.join(repeated_prefixes, "head")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set(F.struct(*_SUFFIX_COLUMNS)).alias("suffixes"))
    )
    return store(candidate_suffixes, "tied_suffixes")


def _with_context(
    texts: DataFrame,
    candidate_suffixes: DataFrame,
    prefix_words: int,
    context_words: int,
) -> DataFrame:
    """Return one row per suffix, with 32-bit codes of the words after (``ahead``) and before (``behind``) its prefix.

    Both columns hold ``context_words`` codes, nearest first, zero-padded beyond the passages the suffix represents.
    """
    offsets = np.arange(context_words)

    def extract_context(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordHashes.of(batch["text"])
        codes = words.hashes.astype(np.uint32)
        text_idx = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["suffixes"]).to_numpy()
        )
        fields = batch["suffixes"].flatten().flatten()
        _, position, nearest, farthest = (field.to_numpy()[:, None] for field in fields)
        word_idx = words.bounds[text_idx, None] + position
        right_context = codes.take(word_idx + prefix_words + offsets, mode="clip") * (
            offsets < context_words - nearest
        )
        left_context = codes.take(word_idx - 1 - offsets, mode="clip") * (
            offsets < farthest
        )
        context_columns = [
            to_binary_array(side.ravel(), context_words * np.arange(len(text_idx) + 1))
            for side in (right_context, left_context)
        ]
        columns = [
            *batch.select(DOCUMENT_KEY_COLUMNS).take(text_idx).columns,
            *fields,
            *context_columns,
        ]
        return pa.record_batch(
            columns, [*DOCUMENT_KEY_COLUMNS, *_SUFFIX_COLUMNS, "ahead", "behind"]
        )

    candidate_docs = first_per_key(texts, DOCUMENT_KEY_COLUMNS, [F.col("doc")]).join(
        candidate_suffixes, DOCUMENT_KEY_COLUMNS
    )
    return map_texts(
        candidate_docs,
        extract_context,
        f"{_SUFFIX_FIELDS}, ahead binary, behind binary",
    )


def _compare_adjacent_suffixes(
    batch: pa.RecordBatch, context_words: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in one batch of the suffix array, plus boundary passages that may match other batches."""
    doc, text_hash, prefix_hash, position, nearest, farthest = (
        batch[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS + _SUFFIX_COLUMNS
    )
    right_context, left_context = (
        to_utf8_buffers(batch[side])[0].view(np.uint32).reshape(-1, context_words)
        for side in ("ahead", "behind")
    )
    match_lengths = np.logical_and.accumulate(
        right_context[1:] == right_context[:-1], axis=1
    ).sum(axis=1)
    context_lcp = np.append(
        -1, np.where(prefix_hash[1:] == prefix_hash[:-1], match_lengths, -1)
    )
    corpus_order = np.lexsort([position, text_hash, doc])
    position_weights = mix64(np.arange(1, context_words + 1, dtype=np.uint64)) | 1

    def build_spans(
        rows: np.ndarray,
        max_lookback: np.ndarray,
        min_lookback: np.ndarray,
        is_duplicate: bool,
        passage_hash=None,
    ) -> pa.RecordBatch:
        start = np.int32(position[rows] - max_lookback)
        end = np.int32(position[rows] - min_lookback + min_words)
        passage_hash = (
            pa.nulls(len(rows), pa.int64())
            if passage_hash is None
            else passage_hash.view(np.int64)
        )
        columns = [
            doc[rows],
            text_hash[rows],
            start,
            end,
            np.full(len(rows), is_duplicate),
            passage_hash,
        ]
        return pa.record_batch(
            columns, [*DOCUMENT_KEY_COLUMNS, "start", "end", "later", "passage"]
        )

    first_mask, duplicate_mask = np.zeros((2, len(batch), context_words + 1), bool)
    left_hash = prefix_hash.view(np.uint64)
    boundary_candidates = []
    for lookback in range(context_words + 1):
        block_ids = np.cumsum(context_lcp < context_words - lookback, dtype=np.uint64)
        rows = corpus_order[
            ((nearest <= lookback) & (lookback <= farthest))[corpus_order]
        ]
        _, first_idx, counts = np.unique(
            left_hash[rows] + mix64(block_ids[rows]),
            return_index=True,
            return_counts=True,
        )
        first_rows = rows[first_idx]
        duplicate_mask[np.delete(rows, first_idx), lookback] = True
        first_mask[first_rows[counts > 1], lookback] = True

        boundary_rows = first_rows[
            (block_ids[first_rows] == block_ids[0])
            | (block_ids[first_rows] == block_ids[-1])
        ]
        right_hash = (
            right_context[boundary_rows, : context_words - lookback]
            * position_weights[: context_words - lookback]
        ).sum(axis=1)
        boundary_candidates.append(
            (
                boundary_rows,
                np.full(len(boundary_rows), lookback),
                left_hash[boundary_rows] + right_hash,
            )
        )
        if lookback < context_words:
            left_hash = mix64(left_hash + left_context[:, lookback])

    for is_duplicate, mask in ((False, first_mask), (True, duplicate_mask)):
        rows = np.flatnonzero(mask.any(axis=1))
        yield build_spans(
            rows,
            context_words - mask[rows, ::-1].argmax(axis=1),
            mask[rows].argmax(axis=1),
            is_duplicate,
        )
    boundary_rows, lookback, passage_hash = map(
        np.concatenate, zip(*boundary_candidates)
    )
    yield build_spans(boundary_rows, lookback, lookback, False, passage_hash)
