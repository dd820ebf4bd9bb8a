"""Near-duplicate passage removal using seeding, collinear chaining and alignment.

Seeds are all word k-mers, short enough that some survive a passage's edits. Every occurrence of a seed is joined
to the first one in the corpus, so a passage in n documents yields n - 1 pairs, not n squared. The seeds of a pair
are chained, and only the segments of the two texts around each chain are shuffled for alignment.

The first occurrences of a passage's seeds may be in documents that contain too little of it. An uncovered seed
is therefore compared with all its earlier occurrences, in tiles of bounded size, until one yields a passage.
Two occurrences are aligned if their shared seeds span a whole passage. This holds for every passage that begins
and ends with an unedited seed, and so for every exact duplicate, regardless of partial copies in other documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.llm.alignment import TOLERANCE, Alignment, find_best_chains
from ticketmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_DDL,
    MaterializedSplits,
    decode_doc_id,
    select_keyed_texts,
    store,
    materialize_with_metrics,
)
from ticketmill.llm.fuzziness import FuzzyMatchConfig
from ticketmill.llm.passages import compute_coverage_mask, remove_passages
from ticketmill.llm.seeds import (
    CODE_DTYPE,
    LATER,
    ONLY,
    POSITION_BITS,
    words_from_codes,
    find_seeds_in_dense_spans,
    check_candidate_seeds,
    mark_seeds,
)
from ticketmill.llm.stretches import (
    CELL_BITS,
    TileMembers,
    align_chains,
    align_pairs,
    find_candidate_sources,
    find_dense_pairs,
)
from ticketmill.llm.words import (
    WordHashes,
    to_binary_array,
    chunk_ranges,
    map_texts,
    ragged_indices,
    find_run_boundaries,
    to_struct_list_array,
    to_utf8_buffers,
)
from ticketmill.operators.ordering import first_per_key, add_row_number

_SOURCE_KEY_COLUMNS = ["source_doc", "source_hash"]
_PAIR_KEY_COLUMNS = ["number", "source"]
_PAIR_DDL = "number bigint, source bigint"
_PASSAGE_DDL = ", ".join([_PAIR_DDL, *(f"{name} int" for name in Alignment._fields)])
_MATCHES_DDL = "array<struct<position: int, source_position: int>>"
_SOURCE_DDL = "seed bigint, number bigint, position int, before bigint, context bigint"
_MEMBER_DDL = "seed bigint, number bigint, occurrences array<struct<position: int, before: bigint, until: int>>"
# Sentinels for the word before a seed: no earlier seed represents this one (_LEADS), or the text starts here (_BEGINS).
_LEADS, _BEGINS = -1, -2
_CHUNK_BYTES = 2**18
_BATCH_BYTES = 2**22
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LEAST_SHARE_BYTES = 2**27
_TILE_SIDE = 256
# Tiles are shuffled in groups (panels) of about this many members or occurrences, whichever limit is reached first.
_PANEL_MEMBERS, _PANEL_OCCURRENCES = 2**10, 2**15
# Maximum number of 64-bit cells in the Bloom filter, regardless of corpus size.
_BLOOM_CELLS = 2**19
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_fuzzy_passages(
    docs: DataFrame, fuzziness: FuzzyMatchConfig = FuzzyMatchConfig()
) -> DataFrame:
    """Return one row per near-duplicate of an earlier passage, which may be in the same document.

    The passage spans words ``start`` up to ``end`` of ``doc_id``; ``edits`` edits turn it into words ``source_start``
    up to ``source_end`` of ``source_doc_id``. Passages may overlap. Nulls, duplicate rows and other edge cases
    are handled as in :func:`remove_fuzzy_passages`.
    """
    id_columns = decode_doc_id("doc").alias("doc_id"), decode_doc_id(
        "source_doc"
    ).alias("source_doc_id")
    return _find_passages(docs, fuzziness).select(*id_columns, *Alignment._fields)


def remove_fuzzy_passages(
    docs: DataFrame, fuzziness: FuzzyMatchConfig = FuzzyMatchConfig()
) -> DataFrame:
    """Remove every near-duplicate of an earlier passage, within and across documents.

    Returns every row with the columns of :func:`remove_passages`. Documents are ordered by ascending id, nulls last,
    with ties broken by text hash. Rows with the same id and text count as one document and get the same
    result. Null, empty and short texts are left unchanged, and an empty input returns no rows.
    """
    passages = _find_passages(docs, fuzziness)
    duplicates = passages.select(
        *DOCUMENT_KEY_COLUMNS, "start", "end", F.lit(True).alias("later")
    )
    return remove_passages(
        docs,
        duplicates.union(
            passages.select(
                *_SOURCE_KEY_COLUMNS, "source_start", "source_end", F.lit(False)
            )
        ),
    )


def _find_passages(docs: DataFrame, fuzziness: FuzzyMatchConfig) -> DataFrame:
    doc_sizes = (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY_COLUMNS, F.octet_length("text").alias("size"))
        .distinct()
    )
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes, "documents", size=F.sum("size")
    )
    text_bytes = metrics["size"] or 0
    doc_numbers = store(
        add_row_number(
            doc_sizes.select(*DOCUMENT_KEY_COLUMNS), [], DOCUMENT_KEY_COLUMNS, "number"
        ),
        "numbers",
    )
    encoded = first_per_key(
        _encode_texts(select_keyed_texts(docs)), DOCUMENT_KEY_COLUMNS, [F.col("doc")]
    ).join(doc_numbers, DOCUMENT_KEY_COLUMNS)
    seed_params = fuzziness.seed_words, fuzziness.sure_seeds, fuzziness.step
    matches = F.sort_array(
        F.collect_list(F.struct("position", "source_position"))
    ).alias("matches")
    with _limit_arrow_batch_size(docs.sparkSession):
        texts = mark_seeds(encoded.select("number", "codes"), text_bytes, *seed_params)
        pairs = (
            texts.select("number", F.inline("matches"))
            .groupBy(*_PAIR_KEY_COLUMNS)
            .agg(matches)
        )
        chains = store(_chain_matches(pairs, fuzziness), "chains")
        passages = store(
            _align(chains, texts.select("number", "codes"), fuzziness), "passages"
        )
        passages = passages.unionByName(
            _find_additional_passages(
                texts.drop("matches"), passages, text_bytes, fuzziness
            )
        )
    return passages.join(doc_numbers, "number").join(
        doc_numbers.toDF(*_SOURCE_KEY_COLUMNS, "source"), "source"
    )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size.

    Text and segment rows are wide, and a task holds several off-heap copies of each batch.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def _encode_texts(texts: DataFrame) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordHashes.of(pc.utf8_lower(batch["text"]))
        return batch.select(DOCUMENT_KEY_COLUMNS).append_column(
            "codes", to_binary_array(words.hashes.astype(CODE_DTYPE), words.bounds)
        )

    return map_texts(texts, encode_batch, f"{DOCUMENT_KEY_DDL}, codes binary")


def _find_additional_passages(
    texts: DataFrame, passages: DataFrame, text_bytes: int, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    """Find passages through seeds not covered by ``passages``, using any earlier occurrence as the source.

    Occurrences with the same preceding word (``before``) are not paired, because the previous seed pairs them.
    Sources with identical segments are deduplicated. The first round searches one tile of each seed's sources, which
    resolves the copies of a hot passage in linear work. The second searches all other tiles for unresolved seeds.
    The occurrences of a seed in one zone of a text form one tile member and share a segment, so a run of a
    repeated word or phrase is shuffled and compared once rather than once per word.
    """
    codes = texts.select("number", "codes")
    num_occurrences = F.sum(F.size("occurrences"))
    min_prev_word = F.array_min("occurrences.before")
    max_prev_word = F.array_max("occurrences.before")
    shared_prev_word = F.when(
        F.min(min_prev_word) == F.max(max_prev_word), F.min(min_prev_word)
    ).alias("usual")
    num_tiles = F.ceil(num_occurrences / _TILE_SIDE).alias("tiles")
    num_panels = F.ceil(
        F.greatest(F.count("*") / _PANEL_MEMBERS, num_occurrences / _PANEL_OCCURRENCES)
    ).alias("panels")

    def differs_from_shared(prev_word: Column) -> Column:
        return ~prev_word.eqNullSafe(F.col("usual"))

    queries = store(_find_uncovered_seeds(texts, passages, fuzziness), "open_seeds")
    new_passages = passages.limit(0)
    max_doc_numbers = F.max("number").alias("latest"), F.max(
        F.when(F.col("hopeful"), F.col("number"))
    ).alias("last_hopeful")
    query_stats = queries.groupBy("seed").agg(
        shared_prev_word,
        num_tiles.alias("rows"),
        num_panels.alias("row_panels"),
        *max_doc_numbers,
    )
    query_stats, metrics = materialize_with_metrics(
        query_stats.filter("last_hopeful IS NOT NULL"), "wanted_seeds"
    )
    if not metrics["row_count"]:
        return new_passages
    sources = _find_source_seeds(
        texts, _build_bloom_filter(query_stats, metrics["row_count"]), fuzziness
    ).join(query_stats, "seed")
    sources = store(
        _build_source_members(
            sources.filter(differs_from_shared(F.col("before"))).filter(
                "number <= latest"
            )
        ),
        "sources",
    )
    seed_stats = sources.groupBy("seed").agg(
        shared_prev_word, num_tiles, num_panels, F.min("number").alias("earliest")
    )
    seed_stats = seed_stats.join(query_stats.drop("usual", "latest"), "seed").filter(
        "earliest <= last_hopeful"
    )
    seed_stats, metrics = materialize_with_metrics(
        seed_stats, "offered_seeds", tiles=F.max("tiles")
    )

    def assign_tiles(
        members: DataFrame, tile_count_col: str, panel_count_col: str, is_query: bool
    ) -> DataFrame:
        tile = F.pmod(
            F.xxhash64(
                "number", F.floor(F.col("occurrences")[0]["position"] / _TILE_SIDE)
            ),
            tile_count_col,
        )
        tile_columns = (
            tile.alias("tile"),
            (tile % F.col(panel_count_col)).alias("panel"),
            F.lit(is_query).alias("seeks"),
        )
        return members.select("seed", "number", "occurrences", "tiles", *tile_columns)

    queries = (
        queries.filter("hopeful")
        .join(seed_stats, "seed")
        .filter(differs_from_shared(min_prev_word) | differs_from_shared(max_prev_word))
    )
    queries = assign_tiles(
        queries.filter("earliest <= number"), "rows", "row_panels", True
    )
    sources = assign_tiles(
        sources.join(seed_stats, "seed").filter("number <= last_hopeful"),
        "tiles",
        "panels",
        False,
    )
    is_covered_sql = "coalesce(exists(spans, span -> span.start <= its.position AND its.until <= span.end), false)"
    for round_index, tile_filter in enumerate(
        ["tile = 0", "tile > 0"][: metrics["tiles"] or 0]
    ):
        unresolved = queries.filter(F.col("tiles") > round_index).join(
            _aggregate_spans(new_passages), "number", "left"
        )
        unresolved = unresolved.withColumn(
            "occurrences", F.expr(f"filter(occurrences, its -> NOT {is_covered_sql})")
        )
        members = (
            unresolved.filter(F.size("occurrences") > 0)
            .drop("spans")
            .unionByName(sources.filter(tile_filter))
        )
        new_passages = new_passages.union(
            _search_tiles(members, codes, text_bytes, fuzziness)
        )
    return first_per_key(
        new_passages,
        ["number", "start", "end"],
        [F.col(name) for name in passages.columns],
    )


def _search_tiles(
    members: DataFrame, codes: DataFrame, text_bytes: int, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    """Align each query member (``seeks`` is true) with the source members that have the same seed.

    Segments overlap and can exceed the corpus in total size, so they are shuffled one shard of seeds at a time.
    Members are joined to their texts only once, and each shard extracts its segments from that materialized join.
    """
    member_entry = F.struct("seed", "panel", "tile", "occurrences")
    roles = (("seekers", F.col("seeks")), ("sources", ~F.col("seeks")))
    members_by_doc = members.groupBy("number").agg(
        *(
            F.collect_list(F.when(has_role, member_entry)).alias(role)
            for role, has_role in roles
        )
    )
    texts = MaterializedSplits(
        members_by_doc.join(codes, "number"), "tile_members", F.lit(0)
    )
    num_members = (
        texts.rows.agg(
            F.sum(F.size("seekers.panel") + F.size("sources.panel"))
        ).first()[0]
        or 0
    )
    segment_bytes = (
        num_members * (2 * fuzziness.reach + fuzziness.seed_words) * CODE_DTYPE.itemsize
    )
    num_shards = math.ceil(
        (segment_bytes + 1) / max(text_bytes / 3, _LEAST_SHARE_BYTES)
    )
    segment = _extract_segment(
        *(F.element_at("occurrences", index)["position"] for index in (1, -1)),
        fuzziness,
    )
    member = F.struct(
        "number",
        "tile",
        "occurrences",
        *(segment[key].alias(key) for key in ("first", "codes")),
    )

    def build_panels(role: str, shard: int) -> DataFrame:
        shard_members = texts.rows.select("number", "codes", F.inline(role)).filter(
            F.pmod("seed", F.lit(num_shards)) == shard
        )
        return (
            shard_members.groupBy("seed", "panel")
            .agg(F.collect_list(member).alias(role))
            .drop("panel")
        )

    def search_shard(shard: int) -> DataFrame:
        queries, sources = (build_panels(role, shard) for role, _ in roles)
        return store(_align_tiles(queries.join(sources, "seed"), fuzziness), "passages")

    passages = reduce(
        lambda acc, df: acc.union(df), map(search_shard, range(num_shards))
    )
    texts.release(0)
    return passages


def _aggregate_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy("number").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _find_uncovered_seeds(
    texts: DataFrame, passages: DataFrame, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    """Find seeds that may belong to a duplicate passage and are not fully covered by ``passages``.

    Each seed also represents the following seeds up to position ``until``, as far as the source shares them.
    A row holds one seed's occurrences in one zone of a text; ``hopeful`` is true if any could be part of a passage.
    """

    def extract_seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_from_codes(batch["codes"])
        seed_words = fuzziness.seed_words
        is_repeat = to_utf8_buffers(batch["marks"])[0] == LATER
        seed_offsets = _find_dense_seeds(
            words, is_repeat, fuzziness.min_words, fuzziness
        )
        text_offsets = np.repeat(
            words.bounds[:-1],
            pc.list_value_length(batch["spans"]).fill_null(0).to_numpy(),
        )
        start, end = (
            text_offsets + field.to_numpy()
            for field in batch["spans"].flatten().flatten()
        )
        covered_before = np.append(
            0, np.cumsum(compute_coverage_mask(start, end, len(words.hashes)))
        )
        seed_offsets = seed_offsets[
            covered_before[seed_offsets + seed_words] - covered_before[seed_offsets]
            < seed_words
        ]
        columns = _build_occurrences(batch, words, seed_offsets, seed_words)
        run_ids = np.cumsum(
            (np.diff(seed_offsets, prepend=-2) > 1) | (columns["position"] == 0)
        )
        is_leader = (
            ragged_indices(np.diff(find_run_boundaries(run_ids)))[1] % fuzziness.step
            == 0
        )
        num_following = (
            np.append(np.flatnonzero(is_leader), len(seed_offsets))[
                np.cumsum(is_leader)
            ]
            - np.arange(len(seed_offsets))
            - 1
        )
        columns["before"][is_leader] = _LEADS
        members, order, starts = _group_by_zone(
            **columns, until=np.int32(columns["position"] + num_following + seed_words)
        )
        is_candidate = np.logical_or.reduceat(
            check_candidate_seeds(words, is_repeat, seed_offsets[order], fuzziness),
            starts,
        )
        return members.append_column("hopeful", pa.array(is_candidate))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(extract_seeds, _iter_chunks(batches))

    is_fully_covered = F.expr(
        "coalesce(exists(spans, span -> span.start = 0 AND span.end = length(marks)), false)"
    )
    remaining_texts = texts.join(_aggregate_spans(passages), "number", "left").filter(
        ~is_fully_covered
    )
    return remaining_texts.mapInArrow(
        process_batches, f"{_MEMBER_DDL}, hopeful boolean"
    )


def _group_by_zone(
    seed: np.ndarray, number: np.ndarray, **fields: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Group occurrences, given in ascending position order, into members by seed, document and zone.

    Returns the members, the sort indices of the occurrences, and each member's start offset in that order.
    """
    order = np.lexsort((number, seed))
    seed = seed[order]
    number = number[order]
    zone = fields["position"][order] // _TILE_SIDE
    starts = np.flatnonzero(np.diff([seed, number, zone], prepend=-1).any(0))
    occurrences = pa.StructArray.from_arrays(
        [field[order] for field in fields.values()], list(fields)
    )
    occurrence_lists = pa.ListArray.from_arrays(
        np.int32(np.append(starts, len(order))), occurrences
    )
    return (
        pa.record_batch(
            {
                "seed": seed[starts],
                "number": number[starts],
                "occurrences": occurrence_lists,
            }
        ),
        order,
        starts,
    )


def _build_source_members(occurrences: DataFrame) -> DataFrame:
    """Build members from the first occurrence of each seed in each context. A zone may be split across two members."""

    def group_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seed, prev_word, location = (column.to_numpy() for column in batch.columns)
            number = location >> POSITION_BITS
            position = np.int32(location & 2**POSITION_BITS - 1)
            yield _group_by_zone(
                seed,
                number,
                position=position,
                before=prev_word,
                until=np.zeros_like(position),
            )[0]

    first_location = F.min(
        F.shiftleft("number", POSITION_BITS) + F.col("position")
    ).alias("place")
    first_occurrences = (
        occurrences.groupBy("seed", "before", "context")
        .agg(first_location)
        .drop("context")
    )
    return first_occurrences.sortWithinPartitions("seed", "place").mapInArrow(
        group_occurrences, _MEMBER_DDL
    )


def _build_bloom_filter(seeds: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each of the ``count`` seeds sets two bits of one cell."""
    cells = np.zeros(min(count, _BLOOM_CELLS), np.int64)
    cell_index = F.pmod(F.shiftright("seed", 12), F.lit(len(cells))).alias("cell")
    bits = F.expr(
        "bit_or(shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(seed >> 6 & 63)))"
    ).alias("bits")
    nonzero_cells = seeds.groupBy(cell_index).agg(bits).toArrow()
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _find_source_seeds(
    texts: DataFrame, bloom_filter: np.ndarray, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    """Find seeds that may belong to a passage's source, which edits can make shorter than the passage itself.

    Seeds rejected by ``bloom_filter`` are dropped before the shuffle. Identical segments share a ``context`` hash.
    """
    min_source_words = math.ceil(
        fuzziness.min_words * fuzziness.min_identity - TOLERANCE
    )
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_chunks(batches):
            words = words_from_codes(batch["codes"])
            seed_offsets = _find_dense_seeds(
                words,
                to_utf8_buffers(batch["marks"])[0] != ONLY,
                min_source_words,
                fuzziness,
            )
            seed = words.grams_at(seed_offsets, fuzziness.seed_words).view(np.int64)
            bits = bloom_broadcast.value[(seed >> 12) % len(bloom_broadcast.value)]
            seed_offsets = seed_offsets[
                bits >> (seed & 63) & bits >> (seed >> 6 & 63) & 1 > 0
            ]
            columns = _build_occurrences(
                batch, words, seed_offsets, fuzziness.seed_words
            )
            yield pa.record_batch(
                columns | {"context": _hash_contexts(words, seed_offsets, fuzziness)}
            )

    return texts.mapInArrow(extract_seeds, _SOURCE_DDL)


def _hash_contexts(
    words: WordHashes, seed_offsets: np.ndarray, fuzziness: FuzzyMatchConfig
) -> np.ndarray:
    """Compute a polynomial hash of the words within ``reach`` of each seed, using positions relative to the seed."""
    end_index = np.searchsorted(words.bounds, seed_offsets, side="right")
    num_words = len(words.hashes)
    start = np.maximum(seed_offsets - fuzziness.reach, words.bounds[end_index - 1])
    end = np.minimum(
        seed_offsets + fuzziness.seed_words + fuzziness.reach, words.bounds[end_index]
    )
    powers, inverse_powers = (
        np.cumprod(
            np.full(num_words, pow(_HASH_MULTIPLIER, exponent, 2**64), np.uint64)
        )
        for exponent in (1, -1)
    )
    prefix_sums = np.cumulative_sum(words.hashes * powers, include_initial=True)
    return (
        (prefix_sums[end] - prefix_sums[start]) * inverse_powers[seed_offsets]
    ).view(np.int64)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:end]
        for batch in batches
        for start, end in chunk_ranges(batch["codes"], _CHUNK_BYTES)
    )


def _find_dense_seeds(
    words: WordHashes, seed_mask: np.ndarray, length: int, fuzziness: FuzzyMatchConfig
) -> np.ndarray:
    return find_seeds_in_dense_spans(
        words,
        seed_mask,
        length,
        fuzziness.seed_words,
        1 - fuzziness.min_identity,
        fuzziness.max_gap,
    )


def _build_occurrences(
    texts: pa.RecordBatch, words: WordHashes, seed_offsets: np.ndarray, seed_words: int
) -> dict[str, np.ndarray]:
    text_index = np.searchsorted(words.bounds, seed_offsets, side="right") - 1
    position = np.int32(seed_offsets - words.bounds[text_index])
    return {
        "seed": words.grams_at(seed_offsets, seed_words).view(np.int64),
        "number": texts["number"].to_numpy()[text_index],
        "position": position,
        "before": np.where(
            position > 0,
            np.int64(
                to_utf8_buffers(texts["codes"])[0].view(CODE_DTYPE)[seed_offsets - 1]
            ),
            _BEGINS,
        ),
    }


def _chain_matches(pairs: DataFrame, fuzziness: FuzzyMatchConfig) -> DataFrame:
    def build_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, chains = [], []
            for row_index, matches in enumerate(_split_match_lists(batch["matches"])):
                for chain in find_best_chains(
                    matches.tolist(), gain=2 * fuzziness.max_gap
                ):
                    row_indices.append(row_index)
                    chains.append(np.array(chain, np.int32))
            chain_ids = np.repeat(np.arange(len(row_indices)), list(map(len, chains)))
            flat_matches = np.concatenate(chains)
            match_lists = to_struct_list_array(
                chain_ids,
                len(row_indices),
                position=flat_matches[:, 0],
                source_position=flat_matches[:, 1],
            )
            yield batch.select(_PAIR_KEY_COLUMNS).take(row_indices).append_column(
                "matches", match_lists
            )

    return pairs.mapInArrow(build_chains, f"{_PAIR_DDL}, matches {_MATCHES_DDL}")


def _extract_segment(
    first_seed: Column, last_seed: Column, fuzziness: FuzzyMatchConfig
) -> Column:
    start = F.greatest(first_seed - fuzziness.reach, F.lit(0))
    length = last_seed + fuzziness.seed_words + fuzziness.reach - start
    codes = F.substring(
        "codes", start * CODE_DTYPE.itemsize + 1, length * CODE_DTYPE.itemsize
    )
    return F.struct(start.alias("first"), codes.alias("codes"))


def _align(
    chains: DataFrame, encoded: DataFrame, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    def extract_chain_segment(positions_col: str) -> Column:
        return _extract_segment(
            F.array_min(positions_col), F.array_max(positions_col), fuzziness
        )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_passage_batch(align_chains(batch, fuzziness)) for batch in batches
        )

    with_source = chains.join(encoded.toDF("source", "codes"), "source")
    with_source = with_source.select(
        *chains.columns, extract_chain_segment("matches.source_position").alias("other")
    )
    segment_pairs = with_source.join(encoded, "number").select(
        *with_source.columns, extract_chain_segment("matches.position").alias("own")
    )
    return segment_pairs.mapInArrow(align_batches, _PASSAGE_DDL)


def _align_tiles(tiles: DataFrame, fuzziness: FuzzyMatchConfig) -> DataFrame:
    """For each query in a tile's ``seekers``, find a passage through its seed if any earlier source yields one."""

    def find_passages(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        queries = TileMembers(batch["seekers"])
        sources = TileMembers(batch["sources"])
        if not (
            candidates := list(find_candidate_sources(queries, sources, fuzziness))
        ):
            return
        candidate_tiles = {
            "seekers": queries.listed([np.array(list(tile)) for tile in candidates]),
            "sources": sources.listed(
                [np.unique(np.concatenate(list(tile.values()))) for tile in candidates]
            ),
        }
        sources_by_query = {
            query: source_indices
            for tile in candidates
            for query, source_indices in tile.items()
        }
        pairs = find_dense_pairs(
            _prune_tiles(pa.record_batch(candidate_tiles), fuzziness),
            sources_by_query,
            queries,
            fuzziness,
        )
        if pairs.size:
            yield from align_pairs(pairs, queries, sources, fuzziness)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_build_passage_batch, find_passages(batch))
        # Workers are reused across tasks, and their allocators would otherwise retain the largest batch's memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return tiles.mapInArrow(align_batches, _PASSAGE_DDL)


def _prune_tiles(
    tiles: pa.RecordBatch, fuzziness: FuzzyMatchConfig
) -> Iterator[tuple[pa.StructArray, pa.StructArray]]:
    """Filter each tile to the queries whose seeds shared with any of its sources span a full passage.

    The union of the sources is an upper bound for any single source. Most tiles are tiny, so the check is
    vectorized over the whole batch.
    """

    def build_cell_keys(
        member_lists: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a packed (tile, hash cell) key per seed, seed offsets per member, and member offsets per tile."""
        words = words_from_codes(member_lists.flatten().field("codes"))
        member_offsets = np.append(
            0, np.cumsum(pc.list_value_length(member_lists).to_numpy())
        )
        tile_prefix = np.repeat(
            np.arange(len(member_lists)) << CELL_BITS,
            np.diff(words.bounds[member_offsets]),
        )
        return (
            tile_prefix
            | (words.grams(fuzziness.seed_words) >> 64 - CELL_BITS).view(np.int64),
            words.bounds,
            member_offsets,
        )

    (query_keys, bounds, member_offsets), source_keys = build_cell_keys(
        tiles["seekers"]
    ), np.sort(build_cell_keys(tiles["sources"])[0])
    shared_offsets = np.flatnonzero(
        source_keys.take(np.searchsorted(source_keys, query_keys), mode="clip")
        == query_keys
    )
    # Every query shares at least the seed of its tile, so none of these ranges is empty.
    shared_bounds = np.searchsorted(shared_offsets, bounds)
    spans_passage = (
        shared_offsets[shared_bounds[1:] - 1]
        - shared_offsets[shared_bounds[:-1]]
        + fuzziness.seed_words
        >= fuzziness.min_words
    )
    for tile in np.flatnonzero(
        np.logical_or.reduceat(spans_passage, member_offsets[:-1])
    ):
        queries, sources = (tiles[name][tile].values for name in ("seekers", "sources"))
        yield queries.filter(
            spans_passage[member_offsets[tile] : member_offsets[tile + 1]]
        ), sources


def _build_passage_batch(rows: np.ndarray) -> pa.RecordBatch:
    number, source, *alignment_columns = rows.T
    return pa.record_batch(
        [number, source, *map(np.int32, alignment_columns)],
        [*_PAIR_KEY_COLUMNS, *Alignment._fields],
    )


def _split_match_lists(match_lists: pa.Array) -> list[np.ndarray]:
    matches = np.column_stack(
        [field.to_numpy() for field in match_lists.flatten().flatten()]
    )
    return np.split(matches, np.cumsum(pc.list_value_length(match_lists).to_numpy()))[
        :-1
    ]
