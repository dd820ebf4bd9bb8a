"""Quality rules in built-in functions: cross-document line frequency, and counts of repetition within a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.lambdas import bind
from ticketmill.llm.arrays import map_sliding_windows, total
from ticketmill.llm.lines import WORD, LineIndex

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WORDS = 8


def apply_line_frequency_rules(
    docs: DataFrame,
    host: Column | str = "source",
    max_documents: int = 10,
    min_kept_share: float = 0.3,
    min_kept_chars: int = 50,
) -> DataFrame:
    """Cut the lines that more than ``max_documents`` distinct documents of a host have, and judge what is left.

    Lines are compared in lower case, without punctuation and with all numbers alike, so that dates and
    page numbers do not hide a template. Documents are distinct if their texts are, rows with a null host
    form one host, and blank lines stay.

    Returns every row with ``clean_text``, ``removed_lines``, ``removed_chars`` and ``depleted``, which marks
    the documents to reject: those that the cuts left with less than ``min_kept_share`` of their characters
    or with fewer than ``min_kept_chars``. A null or empty text stays as it is and is not depleted. Ids play
    no part, repeated rows get the same result, input columns with those four names are replaced, and an
    empty table gives no rows.
    """
    index = LineIndex.of(docs, host, _normalize_line)
    kept_chars = F.col("page_chars") - F.col("cut_chars")
    depleted = (kept_chars < min_kept_chars) | (
        kept_chars < min_kept_share * F.col("page_chars")
    )
    frequent = index.line_counts().filter(F.col("line_pages") > max_documents)
    return index.remove(frequent, {"depleted": F.coalesce(depleted, F.lit(False))})


def compute_text_stats(text: Column) -> Column:
    """A struct of counts for rules that look at one text alone. All are 0 for a null text.

    ``n_words`` are separated by ASCII white space and have ``word_chars`` code points. ``n_symbols`` counts
    the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside any run of eight that the text has twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def counts(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in fields.items())
        )

    return bind(F.regexp_extract_all(text, F.lit(WORD), 0), counts)


def _normalize_line(line: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.regexp_replace(plain, "[0-9]+", "0")


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal runs together. Most texts are spared that: if all hashes differ, so do all runs."""

    def repeated_starts(runs: Column) -> Column:
        def has_twin(run: Column, place: Column) -> Column:
            return run["words"].isin(
                F.get(runs, place - 1)["words"], F.get(runs, place + 1)["words"]
            )

        return F.sort_array(F.filter(runs, has_twin)["start"])

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda start, place: F.get(starts, place + 1) - start
        )
        return total(
            F.transform(steps, lambda step: F.least(step, F.lit(_REPEAT_WORDS)))
        )

    spelled = map_sliding_windows(
        words, _REPEAT_WORDS, lambda *run: F.concat_ws(" ", *run)
    )
    runs = F.sort_array(
        F.transform(
            spelled,
            lambda run, start: F.struct(run.alias("words"), start.alias("start")),
        )
    )
    all_differ = (
        bind(map_sliding_windows(words, _REPEAT_WORDS, F.xxhash64), _count_duplicates)
        == 0
    )
    return F.when(all_differ, 0).otherwise(bind(bind(runs, repeated_starts), covered))
