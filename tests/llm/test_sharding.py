import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    as_on_a_cluster,
    assert_columns_preserved,
    collect_sorted,
    documents,
    sort_rows,
    make_edge_case_rows,
)
from tests.support import settings
from ticketmill.llm.sharding import (
    assign_shards,
    partition_by_largest_differencing,
    write_shards,
)


def loads(weights, assignments, n_partitions):
    return [
        sum(
            weight
            for weight, assigned in zip(weights, assignments)
            if assigned == partition
        )
        for partition in range(n_partitions)
    ]


def compute_greedy_imbalance(weights, n_partitions):
    totals = [0] * n_partitions
    for weight in sorted(weights, reverse=True):
        totals[totals.index(min(totals))] += weight
    return max(totals) - min(totals)


def assert_valid_sharding(rows, assignments):
    """Assert that each row appears once, identical texts share a shard and slots are contiguous. Return bytes per shard."""
    expected = [
        (doc_id, text, len((text or "").encode()) + 8) for doc_id, text, *_ in rows
    ]
    assert sort_rows(row[:3] for row in assignments) == sort_rows(expected)
    assert len({(text, shard) for _, text, _, shard, _ in assignments}) == len(
        {row[1] for row in rows}
    )
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for _, _, size, shard, slot in assignments:
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def collect_shard_assignments(result):
    return collect_sorted(result, "doc_id", "text", "size", "shard", "slot")


def test_largest_differencing_matches_known_partitions():
    weights = [8, 7, 6, 5, 4]
    assert loads(weights, partition_by_largest_differencing(weights, 2), 2) == [16, 14]
    assert loads(weights, partition_by_largest_differencing(weights, 3), 3) == [
        11,
        11,
        8,
    ]
    assert partition_by_largest_differencing([], 3) == []
    assert partition_by_largest_differencing([5, 9], 4) == [1, 0]


def test_largest_differencing_has_lower_imbalance_than_greedy():
    rng = random.Random(1)
    weights = [rng.randrange(10**5, 10**6) for _ in range(1000)]
    totals = loads(weights, partition_by_largest_differencing(weights, 8), 8)
    assert max(totals) - min(totals) < compute_greedy_imbalance(weights, 8) / 10


def test_multilevel_sharding_balances_skewed_groups_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(doc_id, f"{doc_id} " + "x" * rng.randrange(400)) for doc_id in range(3000)]
    rows += [(doc_id, "copy " * 20) for doc_id in range(3000, 4500)]
    with as_on_a_cluster(spark):
        assignments = collect_shard_assignments(
            assign_shards(documents(spark, rows), 4, block_size=100)
        )
    sizes = assert_valid_sharding(rows, assignments)
    assert max(sizes.values()) - min(sizes.values()) < 0.001 * max(sizes.values())
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_shard_assignments(
                assign_shards(documents(spark, reversed(rows)), 4, block_size=100)
            )
            == assignments
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    result = assign_shards(documents(spark, make_edge_case_rows(), clashing=True), 24)
    assert_valid_sharding(make_edge_case_rows(), collect_shard_assignments(result))
    assert_columns_preserved(result, ["size", "shard", "slot"])


def test_written_shards_colocate_rows_by_group_column(spark, tmp_path):
    rows = [
        (doc_id, "x" * doc_id, [None, "a", "b", "c"][doc_id % 4])
        for doc_id in range(40)
    ]
    write_shards(
        assign_shards(documents(spark, rows), 2, group="source"),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, "doc_id", "text", "source") == sort_rows(rows)
    assert sorted(
        Counter(
            shard for _, shard in set(collect_sorted(written_df, "source", "shard"))
        ).values()
    ) == [2, 2]


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert collect_shard_assignments(assign_shards(documents(spark, []), 3)) == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
