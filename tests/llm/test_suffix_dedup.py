import random
import re
from collections import defaultdict
from itertools import groupby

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
from ticketmill.llm.suffix_dedup import remove_repeated_passages

OUTPUT_COLUMNS = [
    "n_words",
    "repeated_words",
    "removed_words",
    "removed_spans",
    "clean_text",
]


def brute_force_dedup(rows, min_words):
    occurrences_by_ngram = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for document in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words = split(document[1])
        for start in range(len(words) - min_words + 1):
            occurrences_by_ngram[tuple(words[start : start + min_words])].append(
                (document, start)
            )
    for occurrences in occurrences_by_ngram.values():
        for occurrence_index, (document, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated[document].update(range(start, start + min_words))
            removed[document].update(
                range(start, start + min_words) if occurrence_index else []
            )

    for doc_id, text, *_ in rows:
        removed_positions = removed[doc_id, text]
        leading_whitespace, *words = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text or ""
        )
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        clean_text = text and leading_whitespace + "".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(repeated[doc_id, text]), len(removed_positions), [
            (span[0], span[-1] + 1) for span in spans
        ], clean_text


def collect_dedup_results(result):
    rows = result.select("doc_id", *OUTPUT_COLUMNS).collect()
    return sort_rows(
        (*row[:4], list(map(tuple, row.removed_spans)), row.clean_text) for row in rows
    )


def test_removes_duplicate_from_later_document_at_50_words_but_not_49(spark):
    passage = generate_words(1, 50)
    rows = [
        (3, "before\n" + "  ".join(passage) + "\nafter"),
        (2, text_of(["x"], passage)),
        (1, text_of(passage[:49])),
    ]
    assert collect_dedup_results(remove_repeated_passages(documents(spark, rows))) == [
        (1, 49, 0, 0, [], rows[2][1]),
        (2, 51, 50, 0, [], rows[1][1]),
        (3, 52, 50, 50, [(1, 51)], "before\nafter"),
    ]


def test_keeps_frequent_passage_once_across_suffix_array_partitions(spark):
    rng = random.Random(2)
    passage = generate_words(2, 150)
    rows = []
    for doc_id in range(120):
        start = rng.randrange(70)
        excerpt = passage[start : start + rng.randrange(40, 90)]
        rows.append(
            (
                doc_id,
                text_of(
                    generate_words(100 + doc_id, doc_id % 30),
                    excerpt,
                    generate_words(300 + doc_id, doc_id % 17),
                ),
            )
        )
    with as_on_a_cluster(spark):
        assert collect_dedup_results(
            remove_repeated_passages(documents(spark, rows))
        ) == sort_rows(brute_force_dedup(rows, 50))


@pytest.mark.parametrize("min_words, head_words", [(12, 3), (12, 11), (14, 1)])
def test_matches_brute_force_when_adjacent_suffixes_match_only_partially(
    spark, min_words, head_words
):
    rows = [
        (doc_id, text_of(generate_words(doc_id, 2 * doc_id, vocabulary=2)))
        for doc_id in range(45)
    ]
    result = remove_repeated_passages(documents(spark, rows), min_words, head_words)
    assert collect_dedup_results(result) == sort_rows(
        brute_force_dedup(rows, min_words)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    result = remove_repeated_passages(
        documents(spark, make_edge_case_rows(), clashing=True)
    )
    assert collect_dedup_results(result) == sort_rows(
        brute_force_dedup(make_edge_case_rows(), 50)
    )
    assert_columns_preserved(result, OUTPUT_COLUMNS)


def test_handles_empty_input(spark):
    assert (
        collect_sorted(remove_repeated_passages(documents(spark, [])), *OUTPUT_COLUMNS)
        == []
    )
