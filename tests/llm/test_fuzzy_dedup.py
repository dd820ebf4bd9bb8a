import random
from itertools import product

import numpy as np
import pyarrow as pa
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
from ticketmill.llm import fuzzy_dedup
from ticketmill.llm.alignment import (
    Alignment,
    align_chain,
    find_best_chains,
    compute_chain_scores,
)
from ticketmill.llm.fuzzy_dedup import (
    FuzzyMatchConfig,
    find_fuzzy_passages,
    remove_fuzzy_passages,
)
from ticketmill.llm.seeds import check_candidate_seeds
from ticketmill.llm.words import WordHashes


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for word in left:
        prev_row, row = row, [row[0] + 1]
        for i, candidate in enumerate(right):
            row.append(
                min(prev_row[i] + (word != candidate), prev_row[i + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def apply_random_edits(words, seed, interval):
    """Apply a random substitution, deletion or insertion every ``interval`` words, except near the ends."""
    rng, result = random.Random(seed), list(words)
    for i in reversed(range(10, len(words) - 10, interval)):
        result[i : i + 1] = rng.choice([[f"new{seed}"], [], [words[i], f"new{seed}"]])
    return result


@pytest.mark.parametrize("seed", range(20))
def test_fenwick_tree_scores_match_quadratic_chaining(seed):
    rng = random.Random(seed)
    matches = [
        (position, rng.randrange(200))
        for position in sorted(rng.sample(range(200), 60))
    ]
    expected = []
    for position, source in matches:
        predecessors = zip(matches, expected)
        candidate_scores = [
            score - (position - x) - (source - y)
            for (x, y), score in predecessors
            if y <= source
        ]
        expected.append(40 + max([0, *candidate_scores]))
    assert compute_chain_scores(matches, gain=40)[0] == expected


def test_chains_skip_outliers_and_split_at_large_gaps():
    matches = [(0, 10), (8, 18), (12, 500), (20, 31), (400, 410), (405, 415)]
    assert list(find_best_chains(matches, 100)) == [
        [(0, 10), (8, 18), (20, 31)],
        [(400, 410), (405, 415)],
        [(12, 500)],
    ]


def test_alignment_spans_edits_and_stops_at_unrelated_words():
    source = list(range(200))
    text = [
        -1,
        -2,
        *source[10:40],
        -3,
        *source[40:60],
        *source[62:90],
        *range(-50, -10),
        *source[130:160],
    ]
    assert list(
        align_chain(
            text, source, [(12, 20), (61, 70), (131, 140)], edit_cost=5, max_drop=40
        )
    ) == [
        Alignment(2, 81, 10, 90, 3),
        Alignment(121, 151, 130, 160, 0),
    ]


def test_finds_edited_passages_with_exact_edit_distance(spark):
    frequent = generate_words(1, 160)
    rare = generate_words(2, 120)
    texts = {
        0: generate_words(3, 30) + frequent + generate_words(4, 300) + rare,
        60: apply_random_edits(rare, 60, 15) + generate_words(5, 250) + frequent,
    }
    texts |= {
        n: generate_words(100 + n, n)
        + apply_random_edits(frequent, n, 25)
        + generate_words(200 + n, 40)
        for n in range(1, 40)
    }
    texts |= {
        70: generate_words(6, 400),
        71: generate_words(7, 50) + frequent[:40],
        72: random.Random(8).sample(frequent, len(frequent)),
    }
    with as_on_a_cluster(spark):
        passages = find_fuzzy_passages(
            documents(spark, [(n, text_of(words)) for n, words in texts.items()])
        ).collect()

    # Copies that happen to share edits also match each other, so the original is not the only source.
    source_spans = sorted(
        (row.doc_id, row.source_start, row.source_end)
        for row in passages
        if row.source_doc_id == 0
    )
    assert source_spans == [(n, 30, 190) for n in [*range(1, 40), 60]] + [
        (60, 490, 610)
    ]
    for row in passages:
        passage = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_doc_id]
        assert row.source_doc_id < row.doc_id <= 60
        assert (
            row.edits
            == edit_distance(passage, source[row.source_start : row.source_end])
            <= len(passage) / 5
        )


def test_finds_passages_down_to_min_length_and_identity(spark):
    rng, texts = random.Random(3), []
    for length, identity_pct, evenly_spaced, _ in product(
        [50, 60, 75, 100], [80, 85, 90, 95], [False, True], range(10)
    ):
        copy, n_edits = (
            generate_words(rng.random(), length),
            length * (100 - identity_pct) // 100,
        )
        spaced_positions = [(n + 1) * length // (n_edits + 1) for n in range(n_edits)]
        source = list(copy)
        # Apply synthetic edits: word substitutions, deletions and insertions.
        for i in reversed(
            spaced_positions
            if evenly_spaced
            else sorted(rng.sample(range(1, length - 1), n_edits))
        ):
            source[i : i + 1] = rng.choice([["new"], ["new"], [], [copy[i], "new"]])
        assert edit_distance(copy, source) <= length / 5
        texts += [
            generate_words(rng.random(), 20) + words + generate_words(rng.random(), 20)
            for words in (source, copy)
        ]

    passages = find_fuzzy_passages(
        documents(spark, enumerate(map(text_of, texts)))
    ).collect()
    assert {(row.doc_id, row.source_doc_id) for row in passages} == {
        (n + 1, n) for n in range(0, len(texts), 2)
    }
    for row in passages:
        passage, source = (
            texts[row.doc_id][row.start : row.end],
            texts[row.source_doc_id],
        )
        assert len(passage) >= 50
        assert (
            edit_distance(passage, source[row.source_start : row.source_end])
            <= row.edits
            <= len(passage) / 5
        )


def test_removes_min_length_exact_duplicates_from_later_document(spark):
    rows = [
        (
            n,
            text_of(
                generate_words(1000 + n, n % 9),
                generate_words(n % 100, 50),
                generate_words(2000 + n, 3),
            ),
        )
        for n in range(200)
    ]
    result = remove_fuzzy_passages(
        documents(spark, [(n, text.upper() if n % 7 else text) for n, text in rows])
    )
    expected = ((n, 50, 50 * (n >= 100)) for n in range(200))
    assert collect_sorted(
        result, "doc_id", "repeated_words", "removed_words"
    ) == sort_rows(expected)


def test_finds_all_exact_duplicates_when_seeds_first_occur_in_other_documents(spark):
    rng = random.Random(1)
    base_passages = [generate_words(seed, 50 + 9 * seed) for seed in range(6)]
    texts = [
        passage[start : start + 21]
        for passage in base_passages
        for start in range(len(passage) - 20)
    ]
    for _ in range(60):
        excerpts = (
            rng.choice(base_passages)[rng.choice([0, 0, 7]) : rng.choice([30, 60, 99])]
            for _ in range(3)
        )
        texts.append(
            [
                word
                for excerpt in excerpts
                for word in excerpt + generate_words(rng.random(), rng.randrange(3), 2)
            ]
        )
    texts += [generate_words(9, 25) * 4, generate_words(10, 3) * 40]

    seen, expected = set(), set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (ngram := tuple(words[start : start + 50])) in seen:
                expected.update(
                    (doc_id, position) for position in range(start, start + 50)
                )
            seen.add(ngram)

    original = generate_words(11, 60)
    texts += [
        original[:40],
        original[20:],
        original,
        [*original[:30], "new", *original[31:]],
    ]
    expected.update((len(texts) - 1, position) for position in range(60))

    with as_on_a_cluster(spark):
        passages = find_fuzzy_passages(
            documents(spark, enumerate(map(text_of, texts)))
        ).collect()
    assert expected and expected <= {
        (row.doc_id, position)
        for row in passages
        for position in range(row.start, row.end)
    }
    for row in passages:
        passage, source = (
            texts[row.doc_id][row.start : row.end],
            texts[row.source_doc_id],
        )
        assert (row.source_doc_id, row.source_start) < (row.doc_id, row.start)
        assert (
            edit_distance(passage, source[row.source_start : row.source_end])
            <= row.edits
        )


def test_matches_edited_copies_to_source_when_many_documents_share_all_seeds(spark):
    original = generate_words(12, 60)
    texts = [
        original[:35] + generate_words(100 + n, 30) + original[25:] for n in range(600)
    ]
    for prefix, suffix in product([original[:28], original[32:]], repeat=2):
        texts += [[*prefix, "old", *suffix], [*prefix, "new", *suffix]]
    result = remove_fuzzy_passages(documents(spark, enumerate(map(text_of, texts))))
    removed_counts = dict(collect_sorted(result, "doc_id", "removed_words"))
    assert {
        doc_id: count for doc_id, count in removed_counts.items() if count
    } == dict.fromkeys([601, 603, 605, 607], 57)


def test_alignment_arrow_batches_are_limited_to_a_few_megabytes(spark, monkeypatch):
    dataframe_cls, sizes = type(spark.range(0)), []
    map_in_arrow = dataframe_cls.mapInArrow

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def map_in_arrow_spy(df, func, schema):
        if schema == fuzzy_dedup._PASSAGE_DDL:
            sizes.extend(
                size
                for (size,) in map_in_arrow(
                    df.coalesce(1), get_batch_sizes, "size bigint"
                ).collect()
            )
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    passages_df = find_fuzzy_passages(
        documents(
            spark, enumerate([text_of(generate_words(13, 10_000, vocabulary=99))] * 120)
        )
    )
    assert passages_df.filter("start = 0 AND end = 10000").count() == 119
    assert sum(sizes) > 2**23 and max(sizes) < 5 * 2**20


def test_texts_are_not_rejoined_for_each_seed_partition(spark, monkeypatch):
    align_tiles = fuzzy_dedup._align_tiles
    join_counts = []

    def align_tiles_spy(tiles, config):
        join_counts.append(
            tiles._jdf.queryExecution().optimizedPlan().toString().count("Join ")
        )
        return align_tiles(tiles, config)

    monkeypatch.setattr(fuzzy_dedup, "_align_tiles", align_tiles_spy)
    monkeypatch.setattr(fuzzy_dedup, "_LEAST_SHARE_BYTES", 2**12)
    original = generate_words(11, 60)
    texts = [
        original[:40],
        original[20:],
        original,
        [*original[:30], "new", *original[31:]],
    ]
    passages_df = find_fuzzy_passages(documents(spark, enumerate(map(text_of, texts))))
    assert [tuple(row) for row in passages_df.collect()] == [(3, 2, 0, 60, 0, 60, 1)]
    # The only join in each plan pairs the query segments (``seekers``) with their sources.
    assert len(join_counts) > 1 and set(join_counts) == {1}


def test_pruning_keeps_only_query_segments_whose_shared_seeds_span_a_passage():
    def make_member(number, *seed_starts):
        codes = np.arange(80, dtype=np.uint32) + 100 * number
        for start in seed_starts:
            codes[start : start + 4] = range(start, start + 4)
        return {"number": number, "codes": codes.tobytes()}

    query_segments = [
        [make_member(1, 10, 56)],
        [make_member(2, 10), make_member(3, 10, 56), make_member(4, 10, 55)],
        [make_member(5, 10)],
    ]
    source_segments = [
        [make_member(6, 10)],
        [make_member(7, 10), make_member(8, 10, 55, 56)],
        [make_member(9, 10, 56)],
    ]
    tiles = fuzzy_dedup._prune_tiles(
        pa.record_batch({"seekers": query_segments, "sources": source_segments}),
        FuzzyMatchConfig(),
    )
    assert [[side.field("number").to_pylist() for side in tile] for tile in tiles] == [
        [[3], [7, 8]]
    ]


def test_repeated_word_run_is_shuffled_as_one_segment(spark, monkeypatch):
    align_tiles = fuzzy_dedup._align_tiles
    tile_sizes = []

    def align_tiles_spy(tiles, config):
        tile_sizes.extend(
            len(tile.seekers) + len(tile.sources) for tile in tiles.collect()
        )
        return align_tiles(tiles, config)

    monkeypatch.setattr(fuzzy_dedup, "_align_tiles", align_tiles_spy)
    # Synthetic texts with long runs of a single word. Only the last two share a full passage.
    texts = [
        generate_words(n, 20) + ["so"] * 30 + generate_words(100 + n, 20) + ["on"] * 30
        for n in range(20)
    ]
    texts += [
        generate_words(n, 20) + ["so"] * 30 + generate_words(300, 30) for n in (20, 21)
    ]
    result = remove_fuzzy_passages(documents(spark, enumerate(map(text_of, texts))))
    assert collect_sorted(
        result.filter("removed_words > 0"), "doc_id", "removed_words"
    ) == [(21, 60)]
    assert 0 < sum(tile_sizes) <= 8 * len(texts)


def test_each_document_is_encoded_once(spark, monkeypatch):
    map_texts = fuzzy_dedup.map_texts
    encoded_count = spark.sparkContext.accumulator(0)

    def map_texts_spy(df, func, schema):
        return map_texts(
            df, lambda batch: encoded_count.add(len(batch)) or func(batch), schema
        )

    monkeypatch.setattr(fuzzy_dedup, "map_texts", map_texts_spy)
    assert (
        find_fuzzy_passages(
            documents(spark, enumerate([text_of(generate_words(14, 60))] * 5))
        ).count()
        == 4
    )
    assert encoded_count.value == 5


@pytest.mark.parametrize("seed", range(5))
def test_seed_filter_keeps_unedited_passage_seeds_and_rejects_sparse_seeds(seed):
    rng = random.Random(seed)
    words = WordHashes(np.zeros(400, np.uint64), np.array([0, 400]))
    for length, start in product([50, 55, 60, 100], [0, 150, 300]):
        edits = set(rng.sample(range(start + 1, start + length - 1), length // 5))
        positions = np.array(
            [
                n
                for n in range(start, start + length - 3)
                if edits.isdisjoint(range(n, n + 4))
            ]
        )
        assert check_candidate_seeds(
            words, np.isin(np.arange(400), positions), positions, FuzzyMatchConfig()
        ).all()
    positions = np.arange(0, 396, 7)
    assert not check_candidate_seeds(
        words, np.isin(np.arange(400), positions), positions, FuzzyMatchConfig()
    ).any()


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = make_edge_case_rows()
    result = remove_fuzzy_passages(documents(spark, rows, clashing=True))
    changed_texts = {5: "", 11: "same "}
    expected = (
        (doc_id, len(split(text)), changed_texts.get(i, text))
        for i, (doc_id, text, _) in enumerate(rows)
    )
    assert collect_sorted(result, "doc_id", "n_words", "clean_text") == sort_rows(
        expected
    )
    assert_columns_preserved(
        result,
        ["n_words", "repeated_words", "removed_words", "removed_spans", "clean_text"],
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        collect_sorted(remove_fuzzy_passages(documents(spark, [])), "clean_text") == []
    )
    with pytest.raises(ValueError):
        FuzzyMatchConfig(min_words=20)


def test_self_alignment_does_not_match_a_position_to_itself():
    text = [*range(100), *[7] * 60, *range(200, 300)]
    assert list(align_chain(text, text, [(101, 100)], 5, 40, head_start=0)) == [
        Alignment(101, 160, 100, 159, 0)
    ]
