"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions.

The fingerprint of a window of words is the least hash among its k-grams. Equal windows have it at the
same place, and neighbouring windows mostly share it, so a document needs few fingerprints and still has
one for every window that it shares with the benchmark. The documents' fingerprints are joined with the
benchmark's, and each hit is extended to the windows around it, which are compared word for word. No
shared window is missed, and no hash collision can add one.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.lambdas import bind
from ticketmill.llm.arrays import index_range, slice_elements, map_sliding_windows
from ticketmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    annotate,
    decode_doc_id,
    document_key,
    select_keyed_texts,
    store,
    text_or_empty,
)

# The JVM matches this class several times faster than the negated class of all other characters.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# A gram is one number, its hash above its position, so that the least is also the leftmost among equals.
_POSITION_BITS = 30
# The Bloom filter has at most 2 ** 20 cells of 64 bits, whatever the size of the benchmark.
_CELL_BITS = 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find the words of each document that lie in a window of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters and digits and of non-ASCII characters, with A to Z in lower case.
    Any ``window`` consecutive words of an item are a window; a shorter item is one window, unless it has
    no words. ``gram`` trades the number of fingerprints against that of false hits and changes no result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (the longest runs of hit words,
    from ``start`` up to ``end``), sorted ``item_ids`` and ``contaminated``. A null text has no words. An item
    with a null id hits words but is not listed, and items that share an id are listed once. Repeated rows
    get the same result, other columns are ignored, and an empty benchmark leaves every document clean.
    """
    candidates, matches = _match_benchmark_windows(docs, benchmark, window, gram)
    per_document = matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        _union_arrays(
            F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
        ).alias("hit"),
        _union_arrays(F.collect_set("item_ids")).alias("item_ids"),
    )
    found = per_document.select(
        *DOCUMENT_KEY_COLUMNS,
        F.size("hit").alias("n_hit"),
        _find_consecutive_runs(F.col("hit")).alias("spans"),
        "item_ids",
    )
    rows = (
        candidates.filter("first")
        .select(*DOCUMENT_KEY_COLUMNS, "n_words")
        .join(found, DOCUMENT_KEY_COLUMNS, "left")
    )
    return rows.select(
        decode_doc_id("doc").alias("doc_id"),
        F.col("n_words").cast("bigint"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """The rows, with all their columns, that :func:`find_contamination` finds clean."""
    _, matches = _match_benchmark_windows(docs, benchmark, window, gram)
    return annotate(
        docs,
        store(matches.select(*DOCUMENT_KEY_COLUMNS).distinct(), "contaminated"),
        document_key(),
        {},
        "left_anti",
    )


def _match_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """The documents' candidate fingerprints, and every place at which a document has a benchmark window."""
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    windows = store(
        _build_benchmark_windows(benchmark, window, gram), "benchmark_windows"
    )
    fingerprints = store(
        windows.select("fingerprint", "lead", "length").distinct(),
        "benchmark_fingerprints",
    )
    lengths = {
        window,
        *(row.length for row in fingerprints.select("length").distinct().collect()),
    }
    candidates = store(
        _find_candidates(docs, fingerprints, lengths, gram), "candidates"
    )

    start = F.col("position") - F.col("lead")
    words = F.array_join(
        F.slice("context", start - F.col("context_start") + 1, "length"), " "
    )
    hits = candidates.join(fingerprints, "fingerprint")
    extended = hits.select(
        *DOCUMENT_KEY_COLUMNS,
        start.alias("start"),
        F.when(start >= 0, words).alias("words"),
    )
    return candidates, extended.join(
        windows.select("words", "length", "item_ids"), "words"
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Each distinct window with its items, its fingerprint and ``lead``, the number of words before that."""

    def spelled(words: Column) -> Column:
        return F.transform(
            _window_starts(words, window),
            lambda start: F.concat_ws(" ", *slice_elements(words, start, window)),
        )

    occurrences = benchmark.select(
        "item_id", F.explode(bind(_words(text_or_empty()), spelled)).alias("words")
    )
    windows = occurrences.groupBy("words").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    split = F.split("words", " ")
    least = windows.withColumn(
        "gram", F.array_min(bind(split, lambda words: _hash_ngrams(words, gram)))
    )
    return least.select(
        "words",
        "item_ids",
        F.size(split).alias("length"),
        _extract_fingerprint(),
        _extract_position().alias("lead"),
    )


def _find_candidates(
    docs: DataFrame, fingerprints: DataFrame, lengths: set[int], gram: int
) -> DataFrame:
    """The one pass over the corpus: those fingerprints that the benchmark may have, with the words around them.

    The others fail a Bloom filter and never leave their task. The row marked ``first`` stays in any case,
    to stand for its document.
    """
    cell = F.shiftright("fingerprint", 64 - _POSITION_BITS - _CELL_BITS).alias("cell")
    bits = F.expr(
        "shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(fingerprint >> 6 & 63))"
    )
    bloom = fingerprints.groupBy(cell).agg(F.bit_or(bits).alias("bits"))

    split = select_keyed_texts(docs).select(
        *DOCUMENT_KEY_COLUMNS, _words(F.col("text")).alias("words")
    )
    winnowed = split.withColumn("grams", _winnow(F.col("words"), lengths, gram))
    chosen = winnowed.select(
        *DOCUMENT_KEY_COLUMNS,
        "words",
        F.posexplode_outer("grams").alias("place", "gram"),
    )
    first = (F.coalesce("place", F.lit(0)) == 0).alias("first")
    probed = chosen.select(
        *DOCUMENT_KEY_COLUMNS,
        "words",
        first,
        _extract_fingerprint(),
        _extract_position(),
    ).select("*", cell)
    may_match = bits.bitwiseAND(F.col("bits")) == bits
    passed = probed.join(F.broadcast(bloom), "cell", "left").filter(
        F.col("first") | may_match
    )

    reach = max(lengths) - gram
    context_start = F.greatest(F.col("position") - reach, F.lit(0))
    return passed.select(
        *DOCUMENT_KEY_COLUMNS,
        F.size("words").alias("n_words"),
        "first",
        "fingerprint",
        "position",
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, reach + max(lengths)).alias("context"),
    )


def _winnow(words: Column, lengths: Iterable[int], gram: int) -> Column:
    """The least gram of every window of each length. Those of short windows include those of longer ones."""
    grams_per_window = {
        min(length, gram): max(length - gram, 0) + 1
        for length in sorted(lengths, reverse=True)
    }

    def least(size: int, count: int) -> Column:
        grams = _hash_ngrams(words, size)
        return (
            grams
            if count == 1
            else F.array_distinct(
                bind(grams, lambda each: map_sliding_windows(each, count, F.least))
            )
        )

    return F.concat(*(least(size, count) for size, count in grams_per_window.items()))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )


def _window_starts(words: Column, length: int) -> Column:
    """Where the runs of ``length`` words begin. Fewer words, but not none, are one run."""
    return index_range(
        F.greatest(F.size(words) - (length - 1), F.least(F.size(words), F.lit(1)))
    )


def _hash_ngrams(words: Column, size: int) -> Column:
    def numbered(start: Column) -> Column:
        return (
            F.xxhash64(*slice_elements(words, start, size))
            .bitwiseAND(-(2**_POSITION_BITS))
            .bitwiseOR(start)
        )

    return F.transform(_window_starts(words, size), numbered)


def _extract_fingerprint() -> Column:
    return F.shiftrightunsigned("gram", _POSITION_BITS).alias("fingerprint")


def _extract_position() -> Column:
    return F.col("gram").bitwiseAND(2**_POSITION_BITS - 1).cast("int").alias("position")


def _union_arrays(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _find_consecutive_runs(numbers: Column) -> Column:
    """The runs of consecutive numbers in a sorted array."""
    firsts = F.filter(
        numbers, lambda number, place: ~F.get(numbers, place - 1).eqNullSafe(number - 1)
    )
    lasts = F.filter(
        numbers, lambda number, place: ~F.get(numbers, place + 1).eqNullSafe(number + 1)
    )
    return F.zip_with(
        firsts,
        lasts,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
