import re
import sys
from itertools import groupby

import pytest

from tests.llm.support import (
    as_on_a_cluster,
    ascii_lower,
    assert_columns_preserved,
    collect_sorted,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    text_of,
)
from ticketmill.llm.decontamination import drop_contaminated, find_contamination


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text, *_ in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        yield doc_id, len(words), len(hit_positions), [
            (run[0], run[-1] + 1) for run in runs
        ], sorted(matched_ids), bool(hit_positions)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def collect_contamination(df):
    return sort_rows(
        (*row[:3], list(map(tuple, row.spans)), *row[4:]) for row in df.collect()
    )


def test_flags_ten_word_overlap_at_any_position_but_not_nine(spark):
    item = generate_words(1, 40)
    rows = [
        (
            start,
            text_of(generate_words(100 + start, start % 7), item[start : start + 10]),
        )
        for start in range(31)
    ]
    rows += [
        (100 + start, text_of(item[start : start + 9], generate_words(200 + start, 5)))
        for start in range(31)
    ]
    rows.append((200, "; ".join(item[3:15]).upper()))
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(7, text_of(item))])
    )
    assert dict(
        collect_sorted(result_df.filter("contaminated"), "doc_id", "n_hit")
    ) == dict.fromkeys(range(31), 10) | {200: 12}


@pytest.mark.parametrize(
    "window, gram, shortest",
    [(10, 5, 10), (10, 5, 7), (10, 5, 3), (6, 6, 1), (8, 1, 4)],
)
def test_matches_brute_force_on_small_vocabulary(spark, window, gram, shortest):
    items = [
        (i % 11, text_of(generate_words(i, shortest + i, vocabulary=2)))
        for i in range(14)
    ]
    rows = [
        (
            doc_id,
            text_of(generate_words(50 + doc_id, 3 * doc_id, vocabulary=2 + doc_id % 3)),
        )
        for doc_id in range(40)
    ]
    with as_on_a_cluster(spark):
        result_df = find_contamination(
            documents(spark, rows), benchmark(spark, items), window, gram
        )
        assert collect_contamination(result_df) == sort_rows(
            brute_force_contamination(rows, items, window)
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    items = [
        (1, rows[6][1]),
        (1, rows[6][1]),
        (2, None),
        (3, "?!"),
        (None, "ONE"),
        (4, "İß, 日本語"),
        (5, "iß"),
    ]
    items.append((6, rows[9][1][-200:]))
    docs = documents(spark, rows, clashing=True)
    expected = list(brute_force_contamination(rows, items, 10))
    assert collect_contamination(
        find_contamination(docs, benchmark(spark, items))
    ) == sort_rows(expected)

    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(
        row[:2] for row, expected_row in zip(rows, expected) if not expected_row[-1]
    )
    assert_columns_preserved(clean_df, [])


def test_empty_tables(spark):
    assert (
        collect_contamination(
            find_contamination(documents(spark, []), benchmark(spark, [(1, "a b")]))
        )
        == []
    )
    assert collect_contamination(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, 2, 0, [], [], False)]


def test_tokenization_matches_brute_force_for_every_code_point(spark):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [f"a{char}b" for char in chars[:256]]
    texts += [
        "a".join(["", *chars[start : start + 4096], ""])
        for start in range(256, len(chars), 4096)
    ]
    rows = list(enumerate(texts))
    items = [(1, "a b"), (2, "aZb"), (3, texts[-1])]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_contamination(result_df) == sort_rows(
        brute_force_contamination(rows, items, 10)
    )
