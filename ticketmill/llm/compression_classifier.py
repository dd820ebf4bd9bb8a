"""Text quality classifier using two zstandard dictionaries, trained on good and bad text respectively.

A text compresses better with the dictionary of the class it resembles. Its *margin* is the difference between
the two compressed sizes per input byte, which a monotonic calibration curve maps to a probability. Texts are
compressed in small chunks, because on long inputs the compressor's own history soon outweighs the dictionary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.arrays import index_range
from ticketmill.llm.corpus import store, text_or_empty

_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_FOLDS = 4
# Short texts give noisy margins, so smooth every text with this many pseudo-bytes at the mean margin.
_PRIOR_BYTES = 64
# Weight of the uncalibrated margin in the score. Breaks ties where the calibration curve is flat.
_RANKING_WEIGHT = 0.001


@dataclass(frozen=True)
class Dictionaries:
    """Compression dictionaries for the two classes. A class with no examples has an empty dictionary."""

    good: bytes
    bad: bytes

    @classmethod
    def train(cls, texts: np.ndarray, is_good: np.ndarray, size: int) -> Dictionaries:
        """Train both dictionaries at the same size, so that neither is favored by a larger vocabulary."""
        good_texts = texts[is_good]
        bad_texts = texts[~is_good]
        size = min(
            size, sum(map(len, good_texts)) or size, sum(map(len, bad_texts)) or size
        )
        return cls(
            _train_dictionary(good_texts, size), _train_dictionary(bad_texts, size)
        )

    def savings(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return one row per text: bytes saved by the good dictionary relative to the bad one, and text length."""
        good_compressor = _build_compressor(self.good)
        bad_compressor = _build_compressor(self.bad)

        def compute_savings(text: bytes) -> tuple[int, int]:
            return sum(
                len(bad_compressor.compress(chunk))
                - len(good_compressor.compress(chunk))
                for chunk in _split_into_chunks(text)
            ), len(text)

        return np.fromiter(map(compute_savings, texts), (float, 2))


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: tuple[float, ...]
    probabilities: tuple[float, ...]

    @classmethod
    def fit(cls, margins: np.ndarray, is_good: np.ndarray) -> Calibration:
        """Fit an isotonic regression (pool adjacent violators), smoothing labels to avoid outputs of 0 or 1.

        A logistic curve fits poorly because different kinds of bad text cluster at different margins.
        """
        if not len(margins):
            return cls((0.0,), (0.5,))
        targets = np.where(
            is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
        )
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for high, count, mean in zip(
            unique_margins, counts, np.bincount(inverse, targets) / counts
        ):
            low = high
            while pools and pools[-1][-1] >= mean:
                low, _, prev_count, prev_mean = pools.pop()
                count += prev_count
                mean += (prev_mean - mean) * prev_count / count
            pools.append((low, high, count, mean))
        return cls(
            *zip(
                *(
                    (margin, mean)
                    for low, high, _, mean in pools
                    for margin in (low, high)
                )
            )
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each margin."""
        fitted = np.interp(margins, self.margins, self.probabilities)
        return fitted + _RANKING_WEIGHT * ((1 + np.tanh(margins)) / 2 - fitted)


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted classifier: two dictionaries, the mean margin used as a prior, and a calibration curve."""

    dictionaries: Dictionaries
    usual_margin: float
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_size: int = 6000,
        chunks_per_text: int = 4,
        dictionary_bytes: int = 2**16,
    ) -> CompressionClassifier:
        """Train on the documents labeled 1 (good) or 0 (bad) in ``labels`` (``doc_id``, ``quality``).

        Samples up to ``sample_size`` documents by ID hash and takes up to ``chunks_per_text`` evenly spaced
        1 KiB chunks from each. Calibration uses cross-validated margins to avoid leakage, since a text
        compresses unrealistically well with a dictionary trained on it.

        Null IDs, other label values and IDs with conflicting labels are excluded. If an ID has several texts,
        only one is used. With no examples every score is 0.5; with one class, every text is assigned to it.
        """
        sample = (
            _sample_labeled_docs(docs, labels, sample_size, chunks_per_text)
            .toArrow()
            .sort_by("rank")
        )
        texts = np.array(sample["excerpt"].to_pylist(), object)
        is_good = np.array(sample["is_good"].to_pylist(), bool)

        folds = np.array([zlib.crc32(text) % _FOLDS for text in texts], int)
        savings = np.zeros((len(texts), 2))
        for held_out in (folds == fold for fold in range(_FOLDS)):
            fold_dictionaries = Dictionaries.train(
                texts[~held_out], is_good[~held_out], dictionary_bytes
            )
            savings[held_out] = fold_dictionaries.savings(texts[held_out])
        saved_bytes, total_bytes = savings.sum(axis=0)
        prior_margin = saved_bytes / max(total_bytes, 1)
        calibration = Calibration.fit(_compute_margins(savings, prior_margin), is_good)
        return cls(
            Dictionaries.train(texts, is_good, dictionary_bytes),
            prior_margin,
            calibration,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that each row's full text is good. Requires no shuffle.

        The score depends only on the text, so duplicate rows score the same. Null or empty text gets the prior
        margin. An existing ``score`` column is overwritten, and empty input produces no rows.
        """
        dictionaries = self.dictionaries
        prior_margin = self.usual_margin
        calibration = self.calibration

        @F.arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                savings = dictionaries.savings(text.as_py() for text in texts)
                yield pa.array(calibration(_compute_margins(savings, prior_margin)))

        # Mark the UDF nondeterministic, or a filter on the score would be pushed down and compress every text twice.
        return docs.withColumn(
            "score", predict_proba.asNondeterministic()(text_or_empty().cast("binary"))
        )


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int, chunks_per_text: int
) -> DataFrame:
    """Sample excerpts of labeled documents. IDs are sampled first so that only sampled text is shuffled."""
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("mean"))
        .filter("mean IN (0, 1)")
    )
    matched_labels = consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    ranked = matched_labels.select(
        "doc_id",
        F.xxhash64("doc_id").alias("rank"),
        (F.col("mean") == 1).alias("is_good"),
    )
    sampled = store(ranked.orderBy("rank").limit(sample_size), "sampled_labels")

    def append_chunk(acc: Column, chunk_index: Column) -> Column:
        stride = F.greatest(
            F.lit(_CHUNK_BYTES), (F.length("text") / chunks_per_text).cast("int")
        )
        return F.concat(
            acc, F.substring("text", chunk_index * stride + 1, _CHUNK_BYTES)
        )

    excerpt = F.aggregate(index_range(F.lit(chunks_per_text)), F.lit(b""), append_chunk)
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return texts.groupBy("rank", "is_good").agg(F.min(excerpt).alias("excerpt"))


def _compute_margins(savings: np.ndarray, prior_margin: float) -> np.ndarray:
    saved_bytes, text_bytes = savings.T
    return (saved_bytes + prior_margin * _PRIOR_BYTES) / (text_bytes + _PRIOR_BYTES)


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    chunks = [
        chunk for text in dict.fromkeys(texts) for chunk in _split_into_chunks(text)
    ]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, split_point=1.0, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"".join(chunks)[:size]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )
