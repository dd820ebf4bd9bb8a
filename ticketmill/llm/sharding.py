"""Size-balanced sharding with the largest differencing method (Karmarkar and Karp, 1982).

The algorithm is sequential, so it is applied hierarchically. Groups are hash-partitioned into blocks, each
block is partitioned into a few bundles, and the bundles become the indivisible items of the next level, until
few enough remain to partition directly into shards. A very large group stays in its own bundle at every
level, so it can be balanced against the whole corpus at the top. One block per level skips bundling,
which leaves the top level small items to even out the remaining imbalance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    annotate,
    document_key,
    alias_columns,
    store,
    materialize_with_metrics,
    text_or_empty,
    with_offsets,
)

# Each record consists of its UTF-8 text and a 64-bit length field.
RECORD_OVERHEAD_BYTES = 8
_BUNDLES_PER_SHARD = 4


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | str | None = None,
    block_size: int = 20_000,
) -> DataFrame:
    """Assign each row to one of ``num_shards`` size-balanced shards, keeping each group in a single shard.

    Rows are grouped by text unless ``group`` is given; null is treated as a regular group. Each task holds
    at most about ``2 * block_size`` groups, stored as two numbers each.

    Returns every row with ``size`` (UTF-8 bytes, 0 for null, plus 8), ``shard`` and ``slot``, a contiguous 0-based
    index in a deterministic pseudo-random order within the shard. Duplicate rows and rows with a null id get their
    own slots, ties in size are broken by hash, and input columns with those three names are overwritten.
    If there are fewer groups than shards, or the input is empty, the trailing shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    size = F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES
    keys = {
        **document_key(),
        "item": F.xxhash64(text_or_empty() if group is None else group),
    }
    records = docs.groupBy(*alias_columns(keys)).agg(
        F.count("*").alias("copies"), F.sum(size).alias("weight")
    )
    records = store(records, "records")

    item_shards = _balance_shards(
        records.groupBy("item").agg(F.sum("weight").alias("weight")),
        num_shards,
        block_size,
    )
    assigned_df = store(
        records.join(item_shards, "item").select(*keys, "copies", "part"), "placed"
    )
    plan = store(
        with_offsets(
            assigned_df, "part", [*DOCUMENT_KEY_COLUMNS, "item"], F.col("copies")
        ),
        "shard_plan",
    )
    duplicate_idx = F.row_number().over(Window.partitionBy(*keys).orderBy("item")) - 1
    return annotate(
        docs,
        plan,
        keys,
        {"size": size, "shard": F.col("part"), "slot": F.col("offset") + duplicate_idx},
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet partitioned by shard, with a sorted slot range per file."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def partition_by_largest_differencing(
    weights: Sequence[int], num_parts: int
) -> list[int]:
    """Return the part index for each weight. Part 0 has the largest total.

    Each weight starts as its own partial partition. The two with the largest spread between their
    heaviest and lightest subsets are merged, pairing the heaviest subset of one with the lightest of the other
    and so on, until one partition remains. Only non-empty subsets are stored, as (sum, first member).
    """
    heap = [(-weight, item, [(weight, item)]) for item, weight in enumerate(weights)]
    heapq.heapify(heap)
    unions = []
    while len(heap) > 1:
        (_, tie_break, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        num_merges = max(len(left) + len(right) - num_parts, 0)
        subsets = left[num_merges:] + right[num_merges:]
        for (left_sum, root), (right_sum, child) in zip(
            left[:num_merges], reversed(right[:num_merges])
        ):
            subsets.append((left_sum + right_sum, root))
            unions.append((root, child))
        subsets.sort()
        min_sum = subsets[0][0] if len(subsets) == num_parts else 0
        heapq.heappush(heap, (min_sum - subsets[-1][0], tie_break, subsets))

    assignments = [0] * len(weights)
    for part, (_, root) in enumerate(reversed(heap[0][2] if heap else [])):
        assignments[root] = part
    for root, child in reversed(unions):
        assignments[child] = assignments[root]
    return assignments


def _balance_shards(items: DataFrame, num_shards: int, block_size: int) -> DataFrame:
    """Assign each ``item`` to a shard, returned as ``part``, balancing the total ``weight`` per shard."""
    items, metrics = materialize_with_metrics(items, "items")
    bundles_per_block = _BUNDLES_PER_SHARD * num_shards
    num_blocks = math.ceil(
        metrics["row_count"] / max(block_size, 4 * bundles_per_block)
    )
    if num_blocks <= 2:
        return store(
            _partition_blocks(items.withColumn("block", F.lit(0)), num_shards).select(
                "item", "part"
            ),
            "shards",
        )

    bucketed = items.withColumn(
        "block",
        F.pmod(F.xxhash64("item", F.lit(num_blocks)), F.lit(num_blocks)).cast("int"),
    )
    bundled = _partition_blocks(bucketed.filter("block > 0"), bundles_per_block)
    members = bundled.select(
        "item", "weight", F.xxhash64(F.lit(num_blocks), "block", "part").alias("bundle")
    )
    members = store(
        members.union(bucketed.filter("block = 0").select("item", "weight", "item")),
        "bundles",
    )

    bundles = members.groupBy(F.col("bundle").alias("item")).agg(
        F.sum("weight").alias("weight")
    )
    bundle_shards = _balance_shards(bundles, num_shards, block_size).withColumnRenamed(
        "item", "bundle"
    )
    return store(members.join(bundle_shards, "bundle").select("item", "part"), "shards")


def _partition_blocks(items: DataFrame, num_parts: int) -> DataFrame:
    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        return block.append_column(
            "part",
            [
                np.array(
                    partition_by_largest_differencing(
                        block["weight"].to_pylist(), num_parts
                    ),
                    "i4",
                )
            ],
        )

    return items.groupBy("block").applyInArrow(
        partition_block, "item bigint, weight bigint, block int, part int"
    )
