"""Build training batches from optimal length buckets.

Each sequence is padded to the upper limit of its bucket. Dynamic programming over the length histogram
finds the limits that minimise padding, and each bucket is then split into batches of as many rows as the
token budget allows. The histogram has at most one row per length, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.corpus import store, with_offsets
from ticketmill.llm.tokens import load_encoding, tokenize_documents


def pack_batches(
    docs: DataFrame,
    vocabulary: str | None = None,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Tokenise the documents with the ``vocabulary`` file and assign every token to exactly one batch.

    Each text ends with an end-of-text token, so a null or empty text yields a one-token sequence. Texts longer
    than ``max_length`` tokens are split into pieces. No batch exceeds ``token_budget``, including padding, and
    only the last batch in a bucket can be partial. Rows are in a deterministic pseudo-random order.

    Returns one row per sequence: ``doc_id``, ``piece``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch`` and
    ``batch_row`` (both contiguous from 0) and ``tokens`` (see :func:`tokenize_documents`). Duplicate rows and rows
    with a null id each get their own batch positions, other columns are ignored, and empty input yields no rows.
    """
    if not (buckets >= 1 and token_budget >= max_length >= 1):
        raise ValueError(
            "need at least one bucket, and a token budget that holds a sequence of max_length"
        )
    sequences = tokenize_documents(docs, load_encoding(vocabulary), max_length)
    sequences = store(
        sequences.withColumn("content", F.xxhash64("tokens")), "sequences"
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    layout = docs.sparkSession.createDataFrame(
        _build_batch_layout(histogram, buckets, token_budget)
    )

    bucketed = sequences.join(F.broadcast(layout), "n_tokens")
    return with_offsets(
        bucketed, "bucket", ["doc_id", "piece", "content"], F.lit(1)
    ).select(
        "doc_id",
        "piece",
        "n_tokens",
        "bucket",
        "padded_length",
        F.expr("first_batch + offset DIV batch_rows").alias("batch"),
        F.expr("int(offset % batch_rows)").alias("batch_row"),
        "tokens",
    )


def find_optimal_bucket_limits(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the ascending upper limits of at most ``buckets`` buckets that minimise padding for the histogram."""
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = np.append(0, lengths) * cum_counts
    splits = []
    for _ in range(min(buckets, len(lengths)) - 1):
        cost, split = _add_optimal_bucket(cost, lengths, cum_counts)
        splits.append(split)

    ends = [len(lengths)]
    for split in reversed(splits):
        ends.append(split[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def _add_optimal_bucket(
    cost: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add one bucket and return the minimum padded size and last split index for each prefix of ``lengths``.

    The split index never decreases as the prefix grows, so divide and conquer narrows the search range.
    """
    new_cost = np.zeros_like(cost)
    split = np.zeros_like(cost)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        min_end, max_end, min_split, max_split = stack.pop()
        if min_end <= max_end:
            end = (min_end + max_end) // 2
            starts = np.arange(min_split, min(max_split, end - 1) + 1)
            padded_sizes = cost[starts] + lengths[end - 1] * (
                cum_counts[end] - cum_counts[starts]
            )
            new_cost[end], split[end] = (
                padded_sizes.min(),
                starts[padded_sizes.argmin()],
            )
            stack += [
                (min_end, end - 1, min_split, split[end]),
                (end + 1, max_end, split[end], max_split),
            ]
    return new_cost, split


def _build_batch_layout(
    histogram: Mapping[int, int], buckets: int, token_budget: int
) -> pa.Table:
    """Build a lookup table from each observed length to its bucket, padded length, batch size and first batch."""
    lengths, counts = (
        np.fromiter(values, np.int64)
        for values in (histogram.keys(), histogram.values())
    )
    limits = np.array(find_optimal_bucket_limits(histogram, buckets), np.int64)
    bucket = np.searchsorted(limits, lengths)
    batch_rows = token_budget // limits
    batch_counts = -(-np.bincount(bucket, counts).astype(np.int64) // batch_rows)
    return pa.table(
        {
            "n_tokens": lengths.astype("i4"),
            "bucket": bucket.astype("i4"),
            "padded_length": limits[bucket].astype("i4"),
            "batch_rows": batch_rows[bucket],
            "first_batch": (np.cumsum(batch_counts) - batch_counts)[bucket],
        }
    )
