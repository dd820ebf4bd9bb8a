"""Jaccard similarity self-join on word n-grams using MinHash LSH, and clustering of the resulting near duplicates.

1. Exact duplicates are collapsed into one *node* per distinct text.
2. Nodes are shuffled by band hash. Each bucket with multiple nodes is identified by its minimum node, the *leader*.
3. Buckets with the same leader are grouped, so that a text is replicated a few times rather than once
   per band. Groups too large for one task are split into blocks, and each pair of blocks forms a *tile*.
4. Each candidate pair is verified on its full n-gram sets exactly once, under the leader of the first
   band that it shares. A tile emits one row per node, with its link count and one edge of a spanning
   forest, so pairs are never written out and the number of matches per node is not capped.
5. The connected components of those edges are the clusters.

Every block is first compared with its leader, so that a large group of near duplicates takes linear work: nodes
resolved by this pass are marked ``settled`` and need not be compared with each other. If only the clusters are
needed, this covers every node that the pass connects to the leader. To count links, they must form a *clique*: Jaccard
distance is a metric, so nodes less than half the maximum distance from one leader are all linked to each other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ticketmill.llm.arrays import index_range
from ticketmill.llm.corpus import (
    annotate,
    decode_doc_id,
    document_key,
    store,
    text_digest,
    text_or_empty,
)
from ticketmill.llm.words import WordHashes, map_texts, mix64, find_run_boundaries
from ticketmill.operators.components import label_components
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.ordering import first_per_key

_TILE_KEY_COLUMNS = ("leader", "low", "high")
_BLOCK_SHINGLES = 1_000_000
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts are linked if their sets of lowercased ``shingle``-word n-grams have a Jaccard similarity of at least
    ``threshold``. A shorter or empty text has exactly one shingle. A pair exactly at the threshold
    becomes a candidate with probability at least ``recall``, and more similar pairs with higher probability.
    ``block_texts`` controls the tile size and does not affect results.
    """

    threshold: float = 0.8
    shingle: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 512

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) meeting the target recall, maximizing rows to minimize false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("need 0 < threshold <= 1 and 0 < recall < 1")
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if (1 - self.threshold**rows_per_band) ** num_bands <= 1 - self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` per input row.

    ``n_links`` counts the other rows linked to this one, including exact duplicates and repeated rows.
    A cluster is a connected component, identified by its minimum id, which is null only if all its ids are. Null
    texts and texts without words are exact duplicates. Other columns are ignored, and empty input returns no rows.
    """
    doc_digests, nodes, members = _build_lsh_buckets(docs, config)
    cliques = _find_cliques(members, config)
    cross_clique_edges = _verify_candidates(
        _build_tiles(
            _resolve_largest_cliques(_explode_memberships(members), cliques), config
        ),
        members,
        config,
    )
    edges = cross_clique_edges.drop("leader").union(cliques)
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clustered_nodes = store(
        _assign_clusters(nodes, edges).join(link_counts, "node", "left"),
        "classified_texts",
    )
    return doc_digests.join(clustered_nodes.drop("doc"), "digest").select(
        decode_doc_id("doc").alias("doc_id"),
        decode_doc_id("keeper.doc").alias("class_id"),
        "class_size",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row per :func:`cluster_near_duplicates` cluster: the one with the minimum id."""
    _, nodes, members = _build_lsh_buckets(docs, config)
    leader_tiles = _build_leader_tiles(_explode_memberships(members), config)
    leader_edges = _verify_candidates(
        leader_tiles, members, config, own_pairs_only=False
    ).filter("other = leader")
    memberships = (
        _explode_memberships(members)
        .join(leader_edges, ["leader", "node"], "left")
        .withColumn("settled", F.col("other").isNotNull())
    )
    edges = leader_edges.union(
        _verify_candidates(_build_tiles(memberships, config), members, config)
    )

    representatives = (
        _assign_clusters(nodes, edges)
        .filter("digest = keeper.digest")
        .select("keeper.*")
    )
    join_keys = {"doc": document_key()["doc"], "digest": text_digest()}
    temp_column = "_" * (1 + max(map(len, docs.columns)))
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("doc"))
    ranked_docs = annotate(
        docs, representatives, join_keys, {temp_column: row_number}, "left_semi"
    )
    return ranked_docs.filter(F.col(temp_column) == 1).drop(temp_column)


def _build_lsh_buckets(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``doc`` and ``digest``, all nodes, and the nodes that share a bucket with their texts."""
    keyed_docs = docs.select(
        document_key()["doc"].alias("doc"),
        text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )
    signatures = store(_compute_signatures(keyed_docs, config), "signatures")
    duplicate_groups = signatures.groupBy("digest", "shingles", "bands")
    distinct_texts = duplicate_groups.agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies")
    )
    nodes = store(
        distinct_texts.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    texts = first_per_key(keyed_docs, ["digest"], [F.col("doc")]).select(
        "digest", "text"
    )
    members = store(
        _find_bucket_members(nodes, config).join(texts, "digest"), "bucket_members"
    )
    return signatures.select("doc", "digest"), nodes, members


def _assign_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's cluster size (``class_size``) and representative (``keeper``), the minimum-id document."""
    labelled_nodes = nodes.drop("bands").join(
        label_components(edges.select("node", "other")), "node", "left"
    )
    labelled_nodes = store(
        labelled_nodes.withColumn("label", F.coalesce("label", "node")),
        "labelled_nodes",
    )
    representative = F.min(F.struct("doc", "digest")).alias("keeper")
    clusters = labelled_nodes.groupBy("label").agg(
        representative, F.sum("copies").alias("class_size")
    )
    return labelled_nodes.join(store(clusters, "classes"), "label")


def _compute_signatures(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    num_bands, rows_per_band = config.banding()
    multipliers = (
        mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(num_bands, rows_per_band)
        | 1
    )

    def minhash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = _hash_shingles(batch["text"], config.shingle)
        shingles32 = shingles.astype(np.uint32)
        band_hashes = np.tile(
            np.arange(1, num_bands + 1, dtype=np.uint64), (len(batch), 1)
        )
        for row_multipliers in multipliers.T:
            min_hashes = np.column_stack(
                [
                    np.minimum.reduceat(shingles32 * multiplier, offsets[:-1])
                    for multiplier in row_multipliers
                ]
            )
            band_hashes = mix64(band_hashes) + min_hashes
        band_lists = pa.FixedSizeListArray.from_arrays(
            band_hashes.view(np.int64).ravel(), num_bands
        ).cast(pa.list_(pa.int64()))
        columns = [batch["doc"], batch["digest"], np.diff(offsets), band_lists]
        return pa.record_batch(columns, ["doc", "digest", "shingles", "bands"])

    return map_texts(
        keyed_docs,
        minhash_batch,
        "doc bigint, digest binary, shingles bigint, bands array<bigint>",
    )


def _find_bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the nodes that share a bucket, each with ``leaders``: the minimum node of its bucket in every band."""
    band_entries = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = band_entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = store(buckets.filter("size > 1").drop("size"), "buckets")
    leader_by_band = F.map_from_entries(F.collect_list(F.struct("band", "leader")))
    members = (
        band_entries.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(leader_by_band.alias("by_band"))
    )

    num_bands, _ = config.banding()
    leaders = F.transform(
        index_range(F.lit(num_bands)),
        lambda band: F.coalesce(F.col("by_band")[band], "node"),
    )
    return members.join(nodes, "node").select(
        "node", "digest", "copies", "shingles", leaders.alias("leaders")
    )


def _explode_memberships(members: DataFrame) -> DataFrame:
    """Return one row per (node, leader), initialized with ``settled`` false and a singleton clique."""
    leader = F.explode(F.array_distinct("leaders")).alias("leader")
    return members.select(
        "node",
        "shingles",
        leader,
        F.lit(False).alias("settled"),
        F.col("node").alias("clique"),
    )


def _find_cliques(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``node`` near a leader, the minimum such leader as its ``clique``, and its intra-clique ``links``."""

    def filter_near_leader(block: pa.Table) -> pa.Table:
        block, member_indices = block.sort_by("node"), np.arange(1, len(block))
        similarities = _compute_jaccard(
            block["text"].combine_chunks(),
            np.zeros_like(member_indices),
            member_indices,
            config.shingle,
        )
        return block.select(["leader", "node", "copies"]).filter(
            np.append(True, 2 * similarities > 1 + config.threshold)
        )

    blocks = _by_tile(
        _build_leader_tiles(_explode_memberships(members), config), members
    )
    near_leader = blocks.applyInArrow(
        filter_near_leader, "leader bigint, node bigint, copies bigint"
    )
    clique_members = store(
        near_leader.groupBy("node", "copies").agg(F.min("leader").alias("clique")),
        "cliques",
    )
    clique_sizes = store(
        clique_members.groupBy("clique").agg(F.sum("copies").alias("size")),
        "clique_sizes",
    )
    return join_lookup(
        clique_members, clique_sizes, ["clique"], spread_by="node"
    ).selectExpr("node", "clique", "size - copies AS links")


def _resolve_largest_cliques(memberships: DataFrame, cliques: DataFrame) -> DataFrame:
    """For each leader, mark the clique with the most members in its group as ``settled``."""
    with_cliques = store(
        memberships.drop("clique").join(
            cliques.select("node", "clique"), "node", "left"
        ),
        "seats",
    )
    clique_counts = (
        with_cliques.dropna(subset="clique").groupBy("leader", "clique").count()
    )
    largest_cliques = clique_counts.groupBy("leader").agg(
        F.max(F.struct("count", "clique"))["clique"].alias("largest")
    )
    updated_columns = {
        "settled": F.expr("(clique = largest) IS TRUE"),
        "clique": F.coalesce("clique", "node"),
    }
    return join_lookup(
        with_cliques,
        store(largest_cliques, "largest_cliques"),
        ["leader"],
        spread_by="node",
    ).withColumns(updated_columns)


def _assign_blocks(memberships: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each membership a ``block``. A leader's ``open_blocks`` are numbered before its ``settled_blocks``."""

    def count_blocks(condition: Column) -> Column:
        num_nodes = F.count_if(condition)
        num_shingles = F.sum(F.when(condition, F.col("shingles")))
        required_blocks = F.ceil(
            F.greatest(num_nodes / config.block_texts, num_shingles / _BLOCK_SHINGLES)
        )
        return F.least(required_blocks, num_nodes).cast("int")

    is_resolved = F.col("settled")
    block_counts = memberships.groupBy("leader").agg(
        F.count("*").alias("size"),
        count_blocks(~is_resolved).alias("open_blocks"),
        count_blocks(is_resolved).alias("settled_blocks"),
    )
    block = F.expr(
        "IF(settled, open_blocks + pmod(hash(node), settled_blocks), pmod(hash(node), open_blocks))"
    )
    return memberships.join(
        store(block_counts.filter("size > 1 AND open_blocks > 0"), "cuts"), "leader"
    ).withColumn("block", block)


def _build_tiles(memberships: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per node and tile containing it. Resolved blocks are paired only with unresolved ones."""
    partner_blocks = index_range(F.expr("open_blocks + IF(settled, 0, settled_blocks)"))
    block_pairs = _assign_blocks(memberships, config).withColumn(
        "partner", F.explode(partner_blocks)
    )
    tile_coordinates = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    return block_pairs.select("leader", *tile_coordinates, "block", "node", "clique")


def _build_leader_tiles(memberships: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one tile per block for leaders with multiple blocks, replicating the leader into each tile."""
    blocks = F.when(
        F.col("node") == F.col("leader"), index_range(F.col("open_blocks"))
    ).otherwise(F.array("block"))
    replicated = (
        _assign_blocks(memberships, config)
        .filter("open_blocks > 1")
        .withColumn("block", F.explode(blocks))
    )
    return replicated.selectExpr(
        "leader", "block AS low", "block AS high", "block", "node", "clique"
    )


def _by_tile(tiles: DataFrame, members: DataFrame) -> GroupedData:
    tiles_with_text = tiles.join(
        members.select("node", "copies", "leaders", "text"), "node"
    )
    # Range partitioning balances row counts; hash partitioning would put several full tiles in one task and none in most.
    return tiles_with_text.repartitionByRange(*_TILE_KEY_COLUMNS).groupBy(
        *_TILE_KEY_COLUMNS
    )


def _verify_candidates(
    tiles: DataFrame,
    members: DataFrame,
    config: SimilarityConfig,
    own_pairs_only: bool = True,
) -> DataFrame:
    """Return, per tile and linked ``node``, its matching row count (``links``) and minimum connected node (``other``)."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node").combine_chunks().to_batches()[0]
        left, right = _find_candidate_pairs(tile, own_pairs_only)
        is_similar = (
            _compute_jaccard(tile["text"], left, right, config.shingle)
            >= config.threshold
        )
        left, right = left[is_similar], right[is_similar]

        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.int64(
            np.bincount(left, copies[right], len(tile))
            + np.bincount(right, copies[left], len(tile))
        )
        roots = nodes[_find_connected_components(left, right, len(tile))]
        return pa.table(
            {
                "leader": tile["leader"],
                "node": nodes,
                "other": roots,
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    schema = "leader bigint, node bigint, other bigint, links bigint"
    return store(_by_tile(tiles, members).applyInArrow(verify_tile, schema), "verified")


def _find_candidate_pairs(
    tile: pa.RecordBatch, own_pairs_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs, one from each block, sharing a bucket but no clique. The first shared bucket's leader owns a pair."""
    leader, low, high = (tile[name][0].as_py() for name in _TILE_KEY_COLUMNS)
    leaders = tile["leaders"].flatten().to_numpy().reshape(len(tile), -1)
    rows, columns = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    band_matches = leaders[rows, None] == leaders[None, columns]
    cliques = tile["clique"].to_numpy()
    is_candidate = band_matches.any(axis=2) & (
        cliques[rows, None] != cliques[None, columns]
    )
    if own_pairs_only:
        is_candidate &= leaders[rows[:, None], band_matches.argmax(axis=2)] == leader
    row, column = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    return rows[row], columns[column]


def _compute_jaccard(
    texts: pa.Array, source: np.ndarray, other: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Compute the Jaccard similarity of each text pair, using a matrix product to get all intersection sizes at once."""
    if not len(source):
        return np.zeros(0)
    unique_rows, (source, other) = np.unique([source, other], return_inverse=True)
    shingles, offsets = _hash_shingles(texts.take(unique_rows), shingle_size)
    index_bits = len(unique_rows).bit_length()
    postings = np.sort(
        shingles << index_bits
        | np.repeat(np.arange(len(unique_rows), dtype=np.uint64), np.diff(offsets))
    )
    postings = postings[find_run_boundaries(postings)[:-1]]
    text_indices = (postings % 2**index_bits).astype(np.int64)
    set_sizes = np.bincount(text_indices)

    doc_freqs = np.diff(find_run_boundaries(postings >> index_bits))
    text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column_indices = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    intersection_sizes = np.zeros(len(source))
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        chunk = slice(
            *np.searchsorted(column_indices, [start, start + _MATRIX_COLUMNS])
        )
        incidence = np.zeros(
            (len(unique_rows), min(_MATRIX_COLUMNS, len(doc_freqs) - start)), np.float32
        )
        incidence[text_indices[chunk], column_indices[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T)[source, other]
    return intersection_sizes / (
        set_sizes[source] + set_sizes[other] - intersection_sizes
    )


def _find_connected_components(
    source: np.ndarray, other: np.ndarray, count: int
) -> np.ndarray:
    """Label each row of a tile with the minimum row index in its connected component."""
    roots = np.arange(count)
    while (roots[source] != roots[other]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[source], roots[other]),
            np.minimum(roots[source], roots[other]),
        )
        for _ in range(math.ceil(math.log2(count))):
            roots = roots[roots]
    return roots


def _hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, at least one per text, and the offsets delimiting each text's hashes."""
    words = WordHashes.of(pc.utf8_lower(texts))
    word_counts = np.diff(words.bounds)
    is_complete = words.remaining() >= np.repeat(
        np.minimum(word_counts, length), word_counts
    )
    offsets = np.append(0, np.cumsum(np.maximum(word_counts - length + 1, 1)))
    shingles = np.ones(offsets[-1], np.uint64)
    shingles[np.repeat(word_counts > 0, np.diff(offsets))] = words.grams(length)[
        is_complete
    ]
    return shingles, offsets
