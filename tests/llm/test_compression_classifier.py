import numpy as np
import pytest

from tests.llm.support import (
    assert_columns_preserved,
    collect_sorted,
    documents,
    make_edge_case_rows,
    generate_words,
    text_of,
)
from tests.support import get_physical_plan, collect_column
from ticketmill.llm.compression_classifier import Calibration, CompressionClassifier


def good(seed, count=150):
    return text_of(generate_words(seed, count, vocabulary=200))


def bad(seed, count=150):
    # Synthetic text, deliberately corrupted for the test.
    return text_of(
        f"{word.upper()}$$$" for word in generate_words(seed, count, vocabulary=200)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    docs = documents(
        spark,
        [(doc_id, (good if doc_id % 2 else bad)(doc_id)) for doc_id in range(120)]
        + make_edge_case_rows(),
    )
    edge_case_labels = [
        (None, 1),
        (1000, 0),
        (1001, None),
        (1002, 7),
        (1003, 1),
        (1003, 1),
        (1004, 0),
        (1004, 1),
        (5000, 1),
    ]
    return CompressionClassifier.fit(
        docs,
        labels(
            spark, [(doc_id, doc_id % 2) for doc_id in range(120)] + edge_case_labels
        ),
    )


def scores(spark, classifier, *texts):
    return collect_column(
        classifier.score(documents(spark, enumerate(texts))), "score", "doc_id"
    )


def test_classifies_unseen_documents_using_full_text(spark, classifier):
    texts = (
        good(500),
        bad(501),
        f"{bad(502, 600)} {good(503, 20_000)}",
        f"{good(504, 1000)} {bad(505, 20_000)}",
    )
    assert [round(score) for score in scores(spark, classifier, *texts)] == [1, 0, 1, 0]


def test_calibration_recovers_a_known_curve():
    rng = np.random.default_rng(1)
    margins = rng.random(100_000)
    test_margins = np.linspace(0.05, 0.95, 50)
    probabilities = Calibration.fit(margins, rng.random(len(margins)) < margins**2)(
        test_margins
    )
    assert probabilities == pytest.approx(test_margins**2, abs=0.03)
    assert (np.diff(probabilities) > 0).all()


def test_score_filter_evaluates_udf_once_without_shuffle(spark, classifier):
    filtered_df = classifier.score(
        spark.range(5).selectExpr("string(id) AS text")
    ).filter("score >= 0.5")
    assert (
        get_physical_plan(filtered_df).count("ArrowEvalPython"),
        get_physical_plan(filtered_df).count("Exchange"),
    ) == (1, 0)


def test_handles_edge_case_rows_and_conflicting_columns(spark, classifier):
    result_df = classifier.score(documents(spark, make_edge_case_rows(), clashing=True))
    scored = collect_sorted(result_df, "text", "score")
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert (
        len(set(scored)) == len(dict(scored)) and dict(scored)[None] == dict(scored)[""]
    )
    assert_columns_preserved(result_df, ["score"])
    assert classifier.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "known, expected", [([], 0.5), ([(0, 1)], 2 / 3), ([(0, 0), (1, 0)], 0.25)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, known, expected):
    model = CompressionClassifier.fit(
        documents(spark, [(0, good(0)), (1, None)]), labels(spark, known)
    )
    assert scores(spark, model, good(1), bad(2), None) == pytest.approx(
        [expected] * 3, abs=1e-3
    )


def test_fit_respects_sample_size(spark):
    docs = documents(spark, [(doc_id, good(doc_id)) for doc_id in range(30)])
    model = CompressionClassifier.fit(
        docs, labels(spark, [(doc_id, 1) for doc_id in range(30)]), sample_size=9
    )
    assert max(model.calibration.probabilities) == pytest.approx((9 + 1) / (9 + 2))
