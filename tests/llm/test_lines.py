"""Tests for boilerplate removal and quality rules, using synthetic sites."""

from collections import Counter

from pyspark.sql import functions as F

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
from ticketmill.llm.boilerplate import strip_boilerplate
from ticketmill.llm.quality_rules import apply_line_frequency_rules, compute_text_stats

OUTPUT_COLUMNS = ["clean_text", "removed_lines", "removed_chars"]


def body(doc_id):
    return f"a story about {'o' * doc_id} that is long enough to stand on its own feet"


def collect_by_id(result, *columns):
    return {
        doc_id: tuple(values)
        for doc_id, *values in collect_sorted(result, "doc_id", *columns)
    }


def test_removes_boilerplate_based_on_per_host_page_ratio(spark):
    rows = [
        (n, body(n) + "\nMenu" * (n < 6) + "\nSale" * (n < 5), "large")
        for n in range(10)
    ]
    rows += [(n, body(n) + "\nMenu" * (n < 26), "larger") for n in range(20, 40)]
    rows += [(n, body(n) + "\nMenu", "tiny") for n in range(50, 52)]
    with as_on_a_cluster(spark):
        result = collect_by_id(
            strip_boilerplate(documents(spark, rows), max_ratio=0.5, min_pages=3),
            *OUTPUT_COLUMNS,
        )
    assert result == {
        n: (text.replace("\nMenu", ""), 1, 5) if n < 6 else (text, 0, 0)
        for n, text, _ in rows
    }


def test_duplicate_pages_and_repeated_lines_within_a_page_count_once(spark):
    rows = [(n, "one page\nfetched often") for n in range(30)] + [
        (30, "again\n" * 30),
        (31, "other"),
    ]
    assert (
        strip_boilerplate(documents(spark, rows), min_pages=2)
        .filter("removed_lines > 0")
        .isEmpty()
    )


def test_preserves_blank_lines_and_ignores_surrounding_whitespace(spark):
    rows = [
        (1, "Menu\n\na\n Menu \r\n", None),
        (2, "\tMenu", None),
        (3, "b\n\nmenu\nMenu", None),
        (4, "Menu", "site"),
    ]
    assert collect_by_id(
        strip_boilerplate(documents(spark, rows), min_pages=2), *OUTPUT_COLUMNS
    ) == {
        1: ("\na\n", 2, 13),
        2: ("", 1, 5),
        3: ("b\n\nmenu", 1, 5),
        4: ("Menu", 0, 0),
    }


def test_host_can_be_parsed_from_url(spark):
    rows = [
        (n, f"{body(n)}\nMenu", f"https://{'a' if n else 'b'}.example/{n}")
        for n in range(4)
    ]
    result = strip_boilerplate(
        documents(spark, rows), F.parse_url("source", F.lit("HOST")), min_pages=3
    )
    assert collect_by_id(result, "removed_lines") == {
        0: (0,),
        1: (1,),
        2: (1,),
        3: (1,),
    }


def test_removes_normalized_lines_above_frequency_limit_and_flags_depleted_documents(
    spark,
):
    rows = [
        (1, f"Page 1 of 20\n{body(1)}\nat the limit", "a"),
        (2, f"{body(2)}\n- PAGE 17 OF 3 -\nat the limit", "a"),
        (3, "page 2  of 2.\nshort", "a"),
        (4, "Page 4 of 4\n" * 20 + body(4), "a"),
        (5, "Page 1 of 20", "b"),
    ]
    with as_on_a_cluster(spark):
        result = apply_line_frequency_rules(documents(spark, rows), max_documents=2)
        assert collect_by_id(result, "clean_text", "removed_lines", "depleted") == {
            1: (f"{body(1)}\nat the limit", 1, False),
            2: (f"{body(2)}\nat the limit", 1, False),
            3: ("short", 1, True),
            4: (body(4), 20, True),
            5: ("Page 1 of 20", 0, False),
        }


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    for transform, output_columns in (
        (strip_boilerplate, OUTPUT_COLUMNS),
        (apply_line_frequency_rules, [*OUTPUT_COLUMNS, "depleted"]),
    ):
        result = transform(docs)
        expected = (
            (doc_id, text, 0, 0, False)[: len(output_columns) + 1]
            for doc_id, text, _ in make_edge_case_rows()
        )
        assert collect_sorted(result, "doc_id", *output_columns) == sort_rows(expected)
        assert_columns_preserved(result, output_columns)
        assert collect_sorted(transform(documents(spark, [])), *output_columns) == []


def test_text_stats_match_brute_force(spark):
    def compute_expected_stats(text):
        words = split(text)
        lines = [line for line in text.split("\n") if split(line)]
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
        n_symbols = sum(character in "#*$%&|<>" for character in text)
        return (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )

    rows = [
        (n, text_of(generate_words(n, 4 * n, vocabulary=2))) for n in range(25)
    ] + make_edge_case_rows()
    rows += [
        (30, "a <b>\n \na <b>\n \na <b> \n$5 & 6%|#*"),
        (31, "x " * 8),
        (32, "x " * 9),
    ]
    result = documents(spark, rows).select(
        "doc_id", compute_text_stats(F.col("text")).alias("counts")
    )
    assert collect_sorted(result, "doc_id", "counts.*") == sort_rows(
        (row[0], *compute_expected_stats(row[1] or "")) for row in rows
    )
