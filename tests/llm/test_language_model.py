import math
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.support import (
    as_on_a_cluster,
    ascii_lower,
    assert_columns_preserved,
    collect_sorted,
    documents,
    make_edge_case_rows,
    generate_words,
    split,
    text_of,
)
from ticketmill.llm import language_model, ngram_counts
from ticketmill.llm.language_model import NgramModel
from ticketmill.llm.ngram_trie import QUANTIZATION_STEP
from ticketmill.llm.queries import language_model_scores
from ticketmill.storage import scratch

END_TOKEN = " "
OUTPUT_COLUMNS = ["n_tokens", "n_known", "score", "base_score"]


class ReferenceModel:
    """Reference n-gram model that implements interpolated absolute discounting directly from its definition."""

    def __init__(self, rows, order, min_count, discount=0.75):
        self.order, self.discount = order, discount
        ngrams = (ngram for _, text, *_ in rows for ngram in self.grams(text))
        counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.kept = {
            ngram: count
            for ngram, count in counts.items()
            if count >= min_count or len(ngram) == 1
        }
        self.totals, self.spent = Counter(), Counter()
        for ngram, count in counts.items():
            self.totals[ngram[:-1]] += count
            self.spent[ngram[:-1]] += count - discount if ngram in self.kept else 0
        self.words = [ngram[0] for ngram in counts if len(ngram) == 1]

    def grams(self, text):
        tokens = (END_TOKEN, *split(ascii_lower(text)), END_TOKEN)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        total = self.totals[ngram[:-1]]
        discounted_count = max(self.kept.get(ngram, 0) - self.discount, 0)
        return (
            (discounted_count + (total - self.spent[ngram[:-1]]) * lower_order_prob)
            / total
            if total
            else lower_order_prob
        )

    def figures(self, text):
        ngrams = self.grams(text)
        counts = [self.kept.get(ngram[-1:], 0) for ngram in ngrams]
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        base_score = sum(
            math.log10((count + 0.5) / (self.totals[()] + 0.5 * (len(self.words) + 1)))
            for count in counts
        )
        approx_score = pytest.approx(score, abs=len(ngrams) * QUANTIZATION_STEP * 0.501)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            approx_score,
            pytest.approx(base_score, rel=1e-9, abs=1e-9),
        )


def assert_scores(result, reference_model, rows):
    scored_rows = collect_sorted(result, "text", *OUTPUT_COLUMNS)
    assert Counter(text for text, *_ in scored_rows) == Counter(row[1] for row in rows)
    for text, *metrics in scored_rows:
        assert tuple(metrics) == reference_model.figures(text)


TRAINING_ROWS = [
    (
        n,
        text_of(
            generate_words(n, n % 50, vocabulary=3 + n % 40), ["Of", "THE"] * (n % 9)
        ),
    )
    for n in range(200)
]
HELD_OUT_ROWS = [
    (n, text_of(generate_words(n, n % 7, vocabulary=2 + n % 60)))
    for n in range(500, 650)
]


@pytest.mark.parametrize(
    "order, min_count, shard_size",
    [(3, 2, 150), (2, 1, 10**6), (4, 1, 1000), (3, 10**6, 20_000)],
)
def test_scores_match_reference_model(spark, order, min_count, shard_size):
    with as_on_a_cluster(spark):
        model = NgramModel.fit(
            documents(spark, TRAINING_ROWS),
            order=order,
            min_count=min_count,
            shard_size=shard_size,
        )
        rows = TRAINING_ROWS + HELD_OUT_ROWS
        assert_scores(
            model.score(documents(spark, rows)),
            ReferenceModel(TRAINING_ROWS, order, min_count),
            rows,
        )


def test_query_scores_include_singleton_ngrams(spark, tmp_path):
    documents(spark, TRAINING_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    train_split = [
        row for row in TRAINING_ROWS if zlib.crc32(str(row[0]).encode()) % 5 != 1
    ]
    scored_df = language_model_scores(spark, str(tmp_path)).join(
        documents(spark, TRAINING_ROWS), "doc_id"
    )
    assert_scores(
        scored_df, ReferenceModel(train_split, order=3, min_count=1), TRAINING_ROWS
    )


def test_unpruned_fit_uses_few_scratch_bytes_per_ngram_and_cleans_up(
    spark, tmp_path, monkeypatch
):
    def get_stored_bytes():
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    def write_tries_spy(model, *args):
        sizes.append(get_stored_bytes())
        write_tries(model, *args)

    sizes, write_tries = [], NgramModel._write_tries
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    monkeypatch.setattr(NgramModel, "_write_tries", write_tries_spy)
    rows = [(n, text_of(generate_words(n, 1000, vocabulary=2000))) for n in range(200)]
    model = NgramModel.fit(documents(spark, rows), min_count=1, shard_size=70_000)
    assert max(sizes) < 3 * 2 * model.train_tokens
    assert get_stored_bytes() < model.train_tokens / 2


def test_early_aggregation_and_small_lookups_do_not_change_scores(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "_UNSUMMED_NGRAMS", 10)
    monkeypatch.setattr(language_model, "_LOOKUP_BYTES", 1)
    model = NgramModel.fit(
        documents(spark, TRAINING_ROWS), min_count=1, shard_size=4000
    )
    assert_scores(
        model.score(documents(spark, HELD_OUT_ROWS)),
        ReferenceModel(TRAINING_ROWS, order=3, min_count=1),
        HELD_OUT_ROWS,
    )


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferenceModel(TRAINING_ROWS, order=3, min_count=2)
    for history in [
        (END_TOKEN,),
        ("of", "the"),
        ("w1", "w2"),
        ("never", "w0"),
        ("never", "seen"),
    ]:
        assert sum(
            reference_model.probability((*history, word))
            for word in [*reference_model.words, "unknown"]
        ) == pytest.approx(1)


def test_saved_model_scores_edge_case_rows_with_column_name_collisions(spark, tmp_path):
    model_dir = str(tmp_path / "a model")
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    model = NgramModel.fit(docs, model_dir, shard_size=10_000)
    assert len(list(Path(model_dir).glob("*.trie"))) == model.shards > 1
    result = NgramModel.load(spark, model_dir).score(docs)
    assert_scores(
        result,
        ReferenceModel(make_edge_case_rows(), order=3, min_count=2),
        make_edge_case_rows(),
    )
    assert_columns_preserved(result, OUTPUT_COLUMNS)
    with pytest.raises(FileExistsError):
        NgramModel.fit(docs, model_dir)


def test_fit_and_score_handle_empty_input(spark):
    model = NgramModel.fit(documents(spark, []))
    assert_scores(
        model.score(documents(spark, HELD_OUT_ROWS)),
        ReferenceModel([], order=3, min_count=2),
        HELD_OUT_ROWS,
    )
    assert collect_sorted(model.score(documents(spark, [])), *OUTPUT_COLUMNS) == []
