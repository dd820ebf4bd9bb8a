"""Byte-level BPE tokenization with a public vocabulary, splitting documents into sequences of bounded length."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from ticketmill.llm.corpus import text_or_empty
from ticketmill.llm.words import (
    to_binary_array,
    map_texts,
    ragged_indices,
    to_utf8_buffers,
)

# GPT-2-style pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Each distinct word is encoded once per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 2**23


def load_encoding(path: str | None = None) -> tiktoken.Encoding:
    """Load a BPE ranks file, by default from ``TOKENIZER_DIR``. The end-of-text token gets the next unused id."""
    vocab_path = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocab_path.read_bytes().splitlines())
    }
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        vocab_path.stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def token_dtype(encoding: tiktoken.Encoding) -> np.dtype:
    """Return the little-endian storage dtype for token ids: uint16 if the vocabulary fits, otherwise uint32."""
    return np.dtype("<u2" if encoding.n_vocab <= 2**16 else "<u4")


def tokenize_documents(
    docs: DataFrame, encoding: tiktoken.Encoding, max_length: int
) -> DataFrame:
    """Tokenize each row, append an end-of-text token and split into sequences of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``n_tokens`` and ``tokens``, the ids packed as :func:`token_dtype` bytes.
    """
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, bounds = _encode(batch["text"], broadcast_encoding.value)
        row_idx, piece_idx = ragged_indices(-(-np.diff(bounds) // max_length))
        piece_bounds = np.append(
            bounds[row_idx] + piece_idx * max_length, len(token_ids)
        )
        columns = [
            batch["doc_id"].take(row_idx),
            piece_idx.astype("i4"),
            np.diff(piece_bounds).astype("i4"),
            to_binary_array(token_ids, piece_bounds),
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "n_tokens", "tokens"])

    texts = docs.select(docs["doc_id"].cast("bigint"), text_or_empty().alias("text"))
    return map_texts(
        texts,
        tokenize_batch,
        "doc_id bigint, piece int, n_tokens int, tokens binary",
        _CHUNK_BYTES,
    )


def _encode(
    texts: pa.Array, encoding: tiktoken.Encoding
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text.

    The pattern always splits before a space adjacent to a visible ASCII character, so texts can safely be
    split there into words that are encoded independently.
    """
    data, offsets = to_utf8_buffers(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets] = True
    word_bounds = np.flatnonzero(is_boundary)

    words = to_binary_array(data, word_bounds).cast(pa.string()).dictionary_encode()
    list_type = pa.large_list(pa.from_numpy_dtype(token_dtype(encoding)))
    encoded = pa.array(
        map(encoding.encode_ordinary, words.dictionary.to_pylist()), list_type
    ).take(words.indices)
    bounds = encoded.offsets.to_numpy()[np.searchsorted(word_bounds, offsets)]
    return np.insert(
        encoded.flatten().to_numpy(), bounds[1:], encoding.eot_token
    ), bounds + np.arange(len(bounds))
