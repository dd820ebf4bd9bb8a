import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split
from ticketmill.llm.words import WordHashes, chunk_ranges, stable_argsort

texts = st.lists(st.text("ab\x00é \n\t", max_size=60), min_size=1, max_size=6)
examples = settings(deadline=None, database=None, derandomize=True)


@examples
@given(texts)
def test_hashes_match_if_and_only_if_words_match(texts):
    words = WordHashes.of(pa.array(["skipped", *texts])[1:])
    tokens = [word for text in texts for word in split(text)]
    assert np.diff(words.bounds).tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_long_words_with_swapped_blocks_hash_differently():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    hashes = WordHashes.of(
        pa.array([f"{a}{b}{c} {a}{c}{b} {b}{a}{c} {a}{b}{c}\0"])
    ).hashes
    assert len(set(hashes)) == 4


@examples
@given(texts, st.integers(1, 3), st.integers(1, 7))
def test_minimisers_select_leftmost_minimum_ngram_per_window(texts, length, window):
    words = WordHashes.of(pa.array(texts))
    ngrams = words.grams(length).tolist()
    expected = []
    for text_idx, (begin, end) in enumerate(zip(words.bounds, words.bounds[1:])):
        for start in range(end - begin - length - window + 2):
            candidates = ngrams[begin + start : begin + start + window]
            expected.append(
                (text_idx, start, start + candidates.index(min(candidates)))
            )

    minimisers = words.minimisers(length, window)
    runs = zip(
        minimisers.text, minimisers.position, minimisers.nearest, minimisers.farthest
    )
    assert [
        (text_idx, pos - offset, pos)
        for text_idx, pos, near, far in runs
        for offset in range(far, near - 1, -1)
    ] == expected


def test_chunk_ranges_split_by_size_and_cover_all_rows():
    column = pa.array(["x" * 40, None, "x" * 40, "x" * 500, "", "x" * 40, "x" * 90])
    assert list(chunk_ranges(column, 100)) == [(0, 3), (3, 5), (5, 6), (6, 7)]


@examples
@given(st.lists(st.integers(0, 9)), st.sampled_from([0, 2**40, 2**64 - 10]))
def test_stable_argsort_matches_numpy_when_only_low_bits_differ(values, base):
    values = np.array([base + value for value in values], np.uint64)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()
