"""An n-gram language model that is trained, stored and queried in shards, so that it scales with the corpus.

Probabilities are smoothed by interpolated absolute discounting. N-grams are sharded by their last word.
The n-grams of a frequent word are salted across several shards by the preceding word, and its unigram
is replicated to each of them. A single shard can therefore score a token (see :mod:`ngram_trie`).
Scoring shuffles every token with its context to that shard, and the results back to the originating chunk of
texts. A token takes a few bytes in each direction, regardless of the shard count. Tries are written and texts are
scored one split at a time, which limits disk usage to the model plus the intermediate data of one split.

Tokenization splits on ASCII whitespace, lowercases A to Z, and adds one end token per text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_DDL,
    MaterializedSplits,
    annotate,
    document_key,
    select_keyed_texts,
    store,
    materialize_with_metrics,
    text_or_empty,
)
from ticketmill.llm.ngram_counts import (
    ShardCounts,
    build_common_word_codebook,
    compute_context_keys,
    count_ngrams,
    count_words,
    assign_ngram_shards,
    aggregate_contexts,
    unpack_sums,
)
from ticketmill.llm.ngram_parcels import (
    Codebook,
    iter_partition_slices,
    ngrams,
    pack_ngrams,
    pack_numbers,
    tokenize_texts,
    unpack_ngrams,
    unpack_numbers,
)
from ticketmill.llm.ngram_trie import (
    QUANTIZATION_STEP,
    NgramLevel,
    NgramTrie,
    encode_trie,
    write_trie,
)
from ticketmill.llm.words import map_texts, stable_argsort
from ticketmill.storage.files import HadoopDirectory
from ticketmill.storage.scratch import make_scratch_path

_MANIFEST_FILE = "model.json"
# Frequent words are salted so that none of their partitions exceeds a quarter of the average tokens per shard.
_PARTITIONS_PER_SPLIT = 4
_CHUNK_BYTES = 2**22
_NUM_SPLITS = 3
# Small messages are combined into lookup batches of roughly this many bytes.
_LOOKUP_BYTES = 2**20
# Sentinel shard id for a chunk's header: per-text data that needs no lookup and passes through to the final aggregation.
_HEADER_SHARD = -1
_MESSAGE_SCHEMA = pa.schema(
    {"chunk": pa.int64(), "shard": pa.int32(), "parts": pa.list_(pa.binary())}
)
_MESSAGE_DDL = "chunk bigint, shard int, parts array<binary>"


@dataclass(frozen=True)
class NgramModel:
    """A model stored as one trie file per shard. ``common`` lists up to 65,535 frequent words, with ``common_counts``."""

    folder: str
    order: int
    shards: int
    train_tokens: int
    distinct_tokens: int
    common: list[int]
    common_counts: list[int]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        order: int = 3,
        discount: float = 0.75,
        min_count: int = 2,
        shard_size: int = 1_000_000,
    ) -> NgramModel:
        """Count the n-grams of all rows and write the model to a new ``folder``, by default in shared scratch storage.

        All unigrams are kept. A longer n-gram seen fewer than ``min_count`` times is pruned, and its
        probability mass goes to its context's backoff weight. ``shard_size``, the number of tokens per task,
        does not affect scores. A null text is one end token, and duplicate rows are counted every time.
        A model trained on empty input gives every text a probability of 1.
        """
        if order < 2 or not 0 < discount < 1:
            raise ValueError(
                "need an order of 2 or more and a discount between 0 and 1"
            )
        model_dir = HadoopDirectory(
            docs.sparkSession,
            folder or make_scratch_path(docs.sparkSession, "ngram_model"),
        )
        if model_dir.entries():
            raise FileExistsError(model_dir.path)

        texts = docs.select(text_or_empty().alias("text"))
        word_counts, metrics = materialize_with_metrics(
            count_words(texts), "words", tokens=F.sum("count")
        )
        num_tokens = metrics["tokens"] or 0
        vocab_size = metrics["row_count"]
        codebook, common_counts = build_common_word_codebook(word_counts, num_tokens)
        num_shards = math.ceil((num_tokens + 1) / shard_size)
        model = cls(
            model_dir.path,
            order,
            num_shards,
            num_tokens,
            vocab_size,
            codebook.words[1:].tolist(),
            common_counts.tolist(),
        )

        split_key = F.col("shard") % _NUM_SPLITS
        ngram_counts = MaterializedSplits(
            count_ngrams(texts, codebook, model._spreads(), order, num_shards),
            "ngrams",
            split_key,
        )
        context_sums = (
            aggregate_contexts(ngram_counts.rows, length, min_count, num_shards)
            for length in reversed(range(1, order))
        )
        intermediates = [
            ngram_counts,
            *(MaterializedSplits(df, "contexts", split_key) for df in context_sums),
        ]
        model_dir.create()
        for split_id in range(min(_NUM_SPLITS, num_shards)):
            messages = reduce(
                lambda acc, df: acc.union(df),
                (splits.share(split_id) for splits in intermediates),
            )
            model._write_tries(messages, discount, min_count)
            for splits in intermediates:
                splits.release(split_id)
        model_dir.write_json(_MANIFEST_FILE, asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load a model written by a completed call to :meth:`fit`."""
        model_dir = HadoopDirectory(spark, folder)
        return cls(**model_dir.read_json(_MANIFEST_FILE) | {"folder": model_dir.path})

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` and ``base_score`` to every row.

        ``score`` is the model's log10 probability of the whole text, and ``base_score`` that of a unigram model
        with add-0.5 smoothing. All out-of-vocabulary words are treated as the same word. A null or empty text is
        one end token. Scores depend only on the text, so duplicate rows score the same. Input columns with those
        four names are replaced, and empty input returns no rows.
        """
        schema = f"{DOCUMENT_KEY_DDL}, tokens bigint, known bigint, quanta bigint, log_counts double"

        def score_split(split_id: int) -> DataFrame:
            texts = select_keyed_texts(docs).filter(
                F.pmod(F.xxhash64(*DOCUMENT_KEY_COLUMNS), F.lit(_NUM_SPLITS))
                == split_id
            )
            # Rebalancing splits a shard's requests across as many tasks as their size requires.
            requests = (
                self._questions(texts)
                .hint("rebalance", "shard")
                .sortWithinPartitions("shard")
            )
            scores = (
                self._answers(requests)
                .groupBy("chunk")
                .applyInArrow(_sum_scores_by_text, schema)
            )
            return store(scores.dropDuplicates(DOCUMENT_KEY_COLUMNS), "scores")

        scores = reduce(
            lambda acc, df: acc.union(df), map(score_split, range(_NUM_SPLITS))
        )
        log_total = math.log10(self.train_tokens + 0.5 * (self.distinct_tokens + 1))
        output_columns = {
            "n_tokens": F.col("tokens"),
            "n_known": F.col("known"),
            "score": F.col("quanta") * QUANTIZATION_STEP,
            "base_score": F.col("log_counts") - F.col("tokens") * log_total,
        }
        return annotate(docs, scores, document_key(), output_columns)

    def _spreads(self) -> np.ndarray:
        """Return the number of shards each word is salted across, indexed by word code."""
        frequencies = np.array(self.common_counts) / max(self.train_tokens, 1)
        return np.append(
            1,
            np.minimum(
                np.ceil(frequencies * _PARTITIONS_PER_SPLIT * self.shards), self.shards
            ),
        ).astype(np.int64)

    def _write_tries(self, parcels: DataFrame, discount: float, min_count: int) -> None:
        folder, order = self.folder, self.order
        num_tokens = self.train_tokens
        total_discount = discount * self.distinct_tokens
        unknown_prob = (total_discount / num_tokens if num_tokens else 1) / (
            self.distinct_tokens + 1
        )

        def write_shard(messages: pa.Table) -> pa.Table:
            encoded = encode_trie(
                _levels(messages, order, num_tokens, discount, min_count), unknown_prob
            )
            write_trie(_trie_path(folder, messages["shard"][0].as_py()), encoded)
            return messages.select(["shard"]).slice(0, 1)

        store(
            parcels.groupBy("shard").applyInArrow(write_shard, "shard int"),
            "written_shards",
        )

    def _questions(self, texts: DataFrame) -> DataFrame:
        """Build a header for each chunk of texts, plus one lookup request per shard with text indices and n-grams."""
        order = self.order
        num_shards = self.shards
        codebook = Codebook(self.common)
        salt_factors = self._spreads()
        log_counts = np.append(0, np.log10(np.add(self.common_counts, 0.5)))

        def build_requests(batch: pa.RecordBatch) -> pa.RecordBatch:
            tokens, text_indices = tokenize_texts(batch["text"])
            grams = ngrams(tokens, order)
            codes = ngrams(codebook.codes(tokens), order)
            header = [
                *(batch[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS),
                np.bincount(text_indices, log_counts.take(codes[0])),
            ]
            payloads = {_HEADER_SHARD: [column.tobytes() for column in header]}
            shard_ids = assign_ngram_shards(
                grams[0], grams[1], salt_factors.take(codes[0]), num_shards
            )
            shard_order = stable_argsort(shard_ids)
            for shard, shard_slice in iter_partition_slices(
                shard_ids.take(shard_order)
            ):
                text_deltas = np.diff(
                    text_indices.take(shard_order[shard_slice]), prepend=0
                )
                payloads[shard] = [
                    pack_numbers(text_deltas),
                    *pack_ngrams(grams, codes, shard_order[shard_slice]),
                ]
            chunk_ids = pa.repeat(batch["serial"][0], len(payloads))
            return pa.record_batch(
                [chunk_ids, list(payloads), list(payloads.values())],
                schema=_MESSAGE_SCHEMA,
            )

        # Sort so that a retried task produces the same chunks, keeping responses consistent across attempts.
        numbered_texts = texts.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS).withColumn(
            "serial", F.monotonically_increasing_id()
        )
        return map_texts(numbered_texts, build_requests, _MESSAGE_DDL, _CHUNK_BYTES)

    def _answers(self, requests: DataFrame) -> DataFrame:
        folder = self.folder
        order = self.order
        common_words = Codebook(self.common).words

        def process_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            messages = (
                batch.slice(row, 1).to_pylist()[0]
                for batch in batches
                for row in range(len(batch))
            )
            for shard, shard_messages in groupby(messages, itemgetter("shard")):
                if shard != _HEADER_SHARD:
                    shard_messages = _lookup_ngrams(
                        shard_messages,
                        NgramTrie.open(_trie_path(folder, shard)),
                        common_words,
                        order,
                    )
                yield from (
                    pa.RecordBatch.from_pylist([message], _MESSAGE_SCHEMA)
                    for message in shard_messages
                )

        return requests.mapInArrow(process_requests, _MESSAGE_DDL)


def _lookup_ngrams(
    parcels: Iterator[dict], trie: NgramTrie, common_words: np.ndarray, order: int
) -> Iterator[dict]:
    """Yield a response per request with each token's quantized score and, for rare words, the word count plus one."""
    common_ids = trie.numbers(common_words)
    for batch in _batch_messages(parcels):
        text_deltas, codes, rare_words = zip(*(message["parts"] for message in batch))
        rare_words = [np.frombuffer(words, np.int64) for words in rare_words]
        rare_words = np.split(
            trie.numbers(np.concatenate(rare_words)),
            np.cumsum(list(map(len, rare_words))),
        )
        grams, is_rare = zip(
            *(
                unpack_ngrams(packed_codes, common_ids, rare_ids, order)
                for packed_codes, rare_ids in zip(codes, rare_words)
            )
        )
        end_offsets = np.cumsum(list(map(len, is_rare)))
        grams = np.hstack(grams)
        is_rare = np.concatenate(is_rare)
        quantized_scores = trie.longest_matches(grams)
        counts = np.zeros_like(grams[0])
        counts[is_rare] = trie.counts(grams[0, is_rare]) + 1
        for message, packed_deltas, *results in zip(
            batch,
            text_deltas,
            np.split(quantized_scores, end_offsets),
            np.split(counts, end_offsets),
        ):
            yield message | {"parts": [packed_deltas, *map(pack_numbers, results)]}


def _batch_messages(parcels: Iterator[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for message in parcels:
        if batch_bytes >= _LOOKUP_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(message)
        batch_bytes += sum(map(len, message["parts"]))
    yield batch


def _sum_scores_by_text(parcels: pa.Table) -> pa.Table:
    """Aggregate one chunk's lookup responses into per-text totals."""
    (doc, text_hash, common_log_counts), *responses = parcels.sort_by("shard")[
        "parts"
    ].to_pylist()
    text_indices = np.concatenate(
        [np.cumsum(unpack_numbers(deltas)) for deltas, _, _ in responses]
    )
    quantized_scores = np.concatenate(
        [unpack_numbers(scores) for _, scores, _ in responses]
    )
    counts = (
        np.concatenate([unpack_numbers(rare_counts) for _, _, rare_counts in responses])
        - 1
    )

    log_counts = np.frombuffer(common_log_counts)
    is_rare = counts >= 0
    totals = {
        "tokens": np.bincount(text_indices),
        "known": np.bincount(text_indices, counts != 0).astype(np.int64),
        "quanta": np.bincount(text_indices, quantized_scores).astype(np.int64),
        "log_counts": log_counts
        + np.bincount(
            text_indices[is_rare], np.log10(counts[is_rare] + 0.5), len(log_counts)
        ),
    }
    return pa.table(
        {
            "doc": np.frombuffer(doc, np.int64),
            "text_hash": np.frombuffer(text_hash, np.int64),
            **totals,
        }
    )


def _levels(
    parcels: pa.Table, order: int, tokens: int, discount: float, min_count: int
) -> list[NgramLevel]:
    """Build one shard's smoothed n-gram levels from its counts and context totals."""

    def get_payloads(length: int) -> list[list[bytes]]:
        return (
            parcels.filter(pc.equal(parcels["length"], length))
            .sort_by("part")["columns"]
            .to_pylist()
        )

    shard_counts = ShardCounts(*get_payloads(order))
    levels = []
    grams, counts = shard_counts.of_length(1)
    denominators = tokens
    interpolation_weights = np.ones(len(counts), np.float32)
    for length in range(1, order):
        next_grams, next_counts = shard_counts.of_length(length + 1)
        _, gram_indices, context_indices = compute_context_keys(grams, next_grams)
        num_successors, repeat_counts, pruned_counts = unpack_sums(
            [sums for (sums,) in get_payloads(length)]
        )
        context_totals = np.maximum(num_successors + repeat_counts + pruned_counts, 1)
        backoff = (
            1
            - (num_successors + repeat_counts - discount * num_successors)
            / context_totals
        ).astype(np.float32)

        # A word may be salted across shards, but each occurrence is the context of one token, so the context total is its count.
        counts = context_totals.take(gram_indices) if length == 1 else counts
        with_successors = np.flatnonzero(
            (num_successors.take(gram_indices) > 0) & (counts > 0)
        )
        contexts = grams.take(with_successors, axis=1), backoff.take(
            gram_indices.take(with_successors)
        )
        levels.append(
            NgramLevel(
                grams,
                counts,
                (counts - discount) / denominators,
                interpolation_weights,
                *contexts,
            )
        )
        grams = next_grams
        counts = next_counts
        denominators = context_totals.take(context_indices)
        interpolation_weights = backoff.take(context_indices)
    levels.append(
        NgramLevel(
            grams,
            counts,
            (counts - discount) / denominators,
            interpolation_weights,
            grams[:, :0],
            interpolation_weights[:0],
        )
    )
    return [
        levels[0],
        *(_prune_level(level, max(min_count, 1)) for level in levels[1:]),
    ]


def _prune_level(level: NgramLevel, min_count: int) -> NgramLevel:
    retained_indices = np.flatnonzero(level.counts >= min_count)
    columns = (
        column.take(retained_indices, axis=-1)
        for column in (level.words, level.counts, level.own, level.lent)
    )
    return NgramLevel(*columns, level.contexts, level.backoff)


def _trie_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.trie"
