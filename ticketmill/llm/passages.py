"""Remove repeated passages, given as possibly overlapping word spans, from documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.corpus import DOCUMENT_KEY_COLUMNS, annotate, document_key, store
from ticketmill.llm.words import (
    to_binary_array,
    chunk_ranges,
    find_run_boundaries,
    to_struct_list_array,
    to_utf8_buffers,
    find_word_boundaries,
)

_OUTPUT_TYPES = {
    "n_words": "bigint",
    "repeated_words": "bigint",
    "removed_words": "bigint",
    "removed_spans": "array<struct<start: int, end: int>>",
    "clean_text": "string",
}
_CHUNK_BYTES = 2**20


def remove_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans flagged as duplicates from each document.

    Each row of ``spans`` has a document key, a word range from ``start`` to ``end`` (exclusive), and a ``later``
    flag that marks a duplicate of an earlier passage.

    Returns every row with these columns, which replace input columns of the same names:

    - ``n_words``;
    - ``repeated_words``, the number of words in any span, including first occurrences;
    - ``removed_words`` and ``removed_spans``, the number of words in duplicate spans and their merged ranges;
    - ``clean_text``, the text without those words and their trailing whitespace. Nulls are preserved.
    """
    longest_spans = spans.groupBy(*DOCUMENT_KEY_COLUMNS, "later", "start").agg(
        F.max("end").alias("end")
    )
    spans_by_doc = longest_spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end", "later")).alias("spans")
    )

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _OUTPUT_TYPES.items())
    )
    def remove_spans_udf(texts: pa.Array, doc_spans: pa.Array) -> pa.Array:
        chunks = chunk_ranges(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [
                _remove_spans(texts[start:end], doc_spans[start:end])
                for start, end in chunks
            ]
        )

    result = remove_spans_udf("text", "spans")
    return annotate(
        docs,
        store(spans_by_doc, "spans"),
        document_key(),
        {name: result[name] for name in _OUTPUT_TYPES},
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = to_utf8_buffers(texts.fill_null(""))
    word_starts, _ = find_word_boundaries(data, offsets)
    bounds = np.searchsorted(word_starts, offsets)
    word_rows = np.repeat(np.arange(len(texts)), np.diff(bounds))

    base = np.repeat(bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy())
    start, end, is_duplicate = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten().flatten()
    )
    is_repeated = compute_coverage_mask(base + start, base + end, len(word_starts))
    is_removed = compute_coverage_mask(
        (base + start)[is_duplicate], (base + end)[is_duplicate], len(word_starts)
    )

    run_bounds = find_run_boundaries(2 * word_rows + is_removed)
    is_removed_run = is_removed[run_bounds[:-1]]
    run_starts = run_bounds[:-1][is_removed_run]
    run_ends = run_bounds[1:][is_removed_run]
    run_rows = word_rows[run_starts]
    byte_starts = word_starts[run_starts]
    byte_ends = np.minimum(
        np.append(word_starts, len(data))[run_ends], offsets[run_rows + 1]
    )
    cum_removed_bytes = np.append(
        0, np.cumsum(np.bincount(run_rows, byte_ends - byte_starts, len(texts)))
    ).astype(np.int64)
    clean_texts = to_binary_array(
        data[~compute_coverage_mask(byte_starts, byte_ends, len(data))],
        offsets - cum_removed_bytes,
    ).view(pa.string())

    columns = [
        pa.array(np.diff(bounds)),
        pa.array(np.bincount(word_rows[is_repeated], minlength=len(texts))),
        pa.array(np.bincount(word_rows[is_removed], minlength=len(texts))),
        to_struct_list_array(
            run_rows,
            len(texts),
            start=np.int32(run_starts - bounds[run_rows]),
            end=np.int32(run_ends - bounds[run_rows]),
        ),
        pc.if_else(texts.is_valid(), clean_texts, None),
    ]
    return pa.StructArray.from_arrays(columns, list(_OUTPUT_TYPES))


def compute_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
