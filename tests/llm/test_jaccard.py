import random
from itertools import combinations

import pytest

from tests.llm.support import (
    as_on_a_cluster,
    assert_columns_preserved,
    collect_sorted,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    split,
    text_of,
)
from ticketmill.llm import jaccard
from ticketmill.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def brute_force_clusters(rows, threshold=0.8):
    texts = (split((text or "").lower()) for _, text, *_ in rows)
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in texts
    ]
    link_counts = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (
            len(shingles[left] & shingles[right])
            / len(shingles[left] | shingles[right])
            >= threshold
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    min_doc_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return sort_rows(
        zip((row[0] for row in rows), min_doc_ids, map(len, clusters), link_counts)
    )


def generate_variants(seed, count, length, max_edits):
    rng = random.Random(seed)
    original = generate_words(seed, length)
    for _ in range(count):
        words = list(original)
        for i in rng.sample(range(length), rng.randint(0, max_edits)):
            words[i] = f"new{rng.random()}"
        yield text_of(words)


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9)])
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows = SimilarityConfig(threshold, recall=recall).banding()
    assert (
        1 - (1 - threshold**rows) ** (bands - 1)
        < recall
        <= 1 - (1 - threshold**rows) ** bands
    )
    assert bands * rows <= SimilarityConfig().max_hashes


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.01, max_hashes=8).banding()


@pytest.mark.parametrize("block_texts", [512, 9])
def test_counts_each_link_once_with_skewed_groups(spark, block_texts):
    texts = [
        *generate_variants(1, 90, 120, 4),
        *(
            text
            for seed in range(2, 30)
            for text in generate_variants(seed, seed % 5, 80, 3)
        ),
    ]
    base_words = generate_words(40, 300)
    texts += [text_of(base_words[start : start + 100]) for start in range(0, 200, 8)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    with as_on_a_cluster(spark):
        result = cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(block_texts=block_texts)
        )
        expected = brute_force_clusters(rows)
        assert collect_sorted(result, "*") == expected
    deduped_df = drop_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_texts=block_texts)
    )
    assert collect_sorted(deduped_df, "doc_id") == sort_rows(
        {row[1:2] for row in expected}
    )


def test_link_counts_within_and_between_cliques_match_brute_force(spark):
    base_words = generate_words(1, 700)
    rng = random.Random(2)
    texts = [
        text_of(base_words[start : start + 400])
        for start in rng.choices(range(160), k=120)
    ]
    rows = list(enumerate([*texts, *generate_variants(3, 80, 400, 7)]))
    result = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_texts=9)
    )
    assert collect_sorted(result, "*") == brute_force_clusters(rows)


@pytest.fixture
def texts_sent(monkeypatch):
    """Record the number of texts assigned to tiles in each ``_by_tile`` call."""
    row_counts, by_tile = [], jaccard._by_tile

    def by_tile_spy(tiles, members):
        row_counts.append(tiles.count())
        return by_tile(tiles, members)

    monkeypatch.setattr(jaccard, "_by_tile", by_tile_spy)
    return row_counts


def make_near_duplicate_docs(spark, count):
    return documents(
        spark,
        [
            (doc_id, text_of(generate_words(1, 200), [f"copy{doc_id}"]))
            for doc_id in range(count)
        ],
    )


def test_dropping_many_near_duplicates_scales_linearly(spark, texts_sent):
    assert collect_sorted(
        drop_near_duplicates(
            make_near_duplicate_docs(spark, 1000), SimilarityConfig(block_texts=20)
        ),
        "doc_id",
    ) == [(0,)]
    assert sum(texts_sent) < 3 * 1000


def test_counting_links_among_many_near_duplicates_scales_linearly(spark, texts_sent):
    result = cluster_near_duplicates(
        make_near_duplicate_docs(spark, 1000), SimilarityConfig(block_texts=20)
    )
    assert (
        collect_sorted(result, "class_id", "class_size", "n_links")
        == [(0, 1000, 999)] * 1000
    )
    assert sum(texts_sent) < 3 * 1000


def test_threshold_is_inclusive_and_matching_is_case_insensitive(spark):
    rows = [
        (
            2 * seed + truncated,
            text_of(generate_words(seed, 104)[: 104 - 20 * truncated]),
        )
        for seed in range(100)
        for truncated in (0, 1)
    ]
    rows += [
        (200, text_of(generate_words(200, 104))),
        (201, text_of(generate_words(200, 83))),
    ]
    rows += [(202, "Élan  VITAL"), (203, "élan\nvital")]
    link_counts = dict(
        collect_sorted(
            cluster_near_duplicates(documents(spark, rows)), "doc_id", "n_links"
        )
    )
    assert link_counts == dict.fromkeys(range(204), 1) | {200: 0, 201: 0}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = make_edge_case_rows()
    rows.append((2000, rows[9][1][100:], "site"))
    docs = documents(spark, rows, clashing=True)
    assert collect_sorted(cluster_near_duplicates(docs), "*") == brute_force_clusters(
        rows
    )

    deduped_df = drop_near_duplicates(docs)
    assert collect_sorted(deduped_df, "doc_id", "text") == sort_rows(
        rows[i][:2] for i in (0, 4, 6, 8, 9, 10, 11, 12)
    )
    assert_columns_preserved(deduped_df, [])


def test_handles_empty_input(spark):
    assert (
        collect_sorted(cluster_near_duplicates(documents(spark, [])), "class_id") == []
    )
