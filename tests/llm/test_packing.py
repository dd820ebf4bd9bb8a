import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    as_on_a_cluster,
    collect_sorted,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    text_of,
)
from ticketmill.llm.packing import find_optimal_bucket_limits, pack_batches
from ticketmill.llm.tokens import load_encoding, token_dtype, tokenize_documents


@pytest.fixture(scope="module")
def encoding():
    return load_encoding()


def compute_padding(histogram, limits):
    return sum(
        count * (limits[bisect_left(limits, length)] - length)
        for length, count in histogram.items()
    )


def build_expected_sequences(rows, encoding, max_length):
    for doc_id, text, *_ in rows:
        token_ids = [*encoding.encode_ordinary(text or ""), encoding.eot_token]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            yield doc_id, chunk_index, token_ids[start : start + max_length]


def collect_sequences(sequences, encoding):
    dtype = token_dtype(encoding)
    return sort_rows(
        (row.doc_id, row.piece, np.frombuffer(row.tokens, dtype).tolist())
        for row in sequences
    )


@pytest.mark.parametrize("seed", range(40))
def test_bucket_limits_minimize_padding(seed):
    rng, n_buckets = random.Random(seed), 1 + seed % 5
    histogram = {
        length: rng.choice([1, 2, 50, 10**9])
        for length in rng.sample(range(1, 60), 1 + seed % 13)
    }
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    limits = find_optimal_bucket_limits(histogram, n_buckets)
    assert limits == sorted(set(limits)) and len(limits) <= n_buckets
    assert compute_padding(histogram, limits) == min(
        compute_padding(histogram, [*inner_limits, max_length])
        for inner_limits in candidates
    )


def test_per_word_encoding_matches_full_text_encoding(spark, encoding):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "\x1f",
        "\x85",
        "a",
        "the",
        "'s",
        "é",
        "語",
        "12",
        "?!",
        "'",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(1500)
    ]
    sequences = tokenize_documents(documents(spark, rows), encoding, 16).collect()
    assert collect_sequences(sequences, encoding) == sort_rows(
        build_expected_sequences(rows, encoding, 16)
    )


def test_packs_all_tokens_of_edge_case_rows_within_token_budget(spark, encoding):
    rows = [(n, text_of(generate_words(n, n % 60))) for n in range(200)] + [
        (n, "a hot copy") for n in range(200, 300)
    ]
    rows += make_edge_case_rows()
    packing_options = {"max_length": 128, "buckets": 5, "token_budget": 1000}
    with as_on_a_cluster(spark):
        packed_rows = pack_batches(
            documents(spark, rows, clashing=True), **packing_options
        ).collect()
    assert collect_sequences(packed_rows, encoding) == sort_rows(
        build_expected_sequences(rows, encoding, 128)
    )

    limits = find_optimal_bucket_limits(Counter(row.n_tokens for row in packed_rows), 5)
    batches = defaultdict(list)
    for row in packed_rows:
        assert (
            limits[row.bucket]
            == row.padded_length
            == min(limit for limit in limits if limit >= row.n_tokens)
        )
        batches[row.batch, row.padded_length].append(row.batch_row)
    assert sorted(batch for batch, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(row_indices) == list(range(len(row_indices)))
        for row_indices in batches.values()
    )
    assert all(
        len(row_indices) * length <= 1000
        for (_, length), row_indices in batches.items()
    )
    assert sum(
        len(row_indices) < 1000 // length
        for (_, length), row_indices in batches.items()
    ) <= len(limits)

    repacked_df = pack_batches(documents(spark, reversed(rows)), **packing_options)
    assert collect_sorted(repacked_df, "*") == sort_rows(packed_rows)


def test_handles_empty_input_and_rejects_insufficient_token_budget(spark):
    assert collect_sorted(pack_batches(documents(spark, [])), "batch") == []
    with pytest.raises(ValueError):
        pack_batches(documents(spark, []), token_budget=100)
