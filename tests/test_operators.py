"""Compare the skew-resistant operators with brute-force results on random rows with a hot key and nulls."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, CREATED_AT, collect_rows, settings, tickets
from ticketmill.operators.bursts import merge_spans, tickets_to_spans
from ticketmill.operators.components import connected_components
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.nearest import join_nearest_site
from ticketmill.operators.ordering import as_of_join, add_row_number
from ticketmill.operators.quantiles import build_histogram, compute_quantiles
from ticketmill.operators.sampling import stratified_sample
from ticketmill.storage.scratch import materialize

KEYS = ["hot"] * 6 + ["a", "m", "z", None]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def chance():
    return random.Random(5)


def test_quantiles_are_exact(spark, chance):
    rows = [
        (size, chance.choice([None, *range(-3, 12)]))
        for size in range(1, 40)
        for _ in range(size)
    ]
    histogram_df = build_histogram(
        spark.createDataFrame(rows, "key int, number bigint"), ["key"], F.col("number")
    )
    for key, row_count, median, p90 in collect_rows(
        compute_quantiles(histogram_df, ["key"], [90])
    ):
        values = sorted(
            value for size, value in rows if size == key and value is not None
        )
        expected = (
            (statistics.median(values), values[math.ceil(len(values) * 9 / 10) - 1])
            if values
            else (None, None)
        )
        assert (row_count, median, p90) == (key, *expected)


def test_row_numbers_continue_across_partitions(spark, chance):
    rows = [(chance.choice(KEYS), chance.randrange(3), row_id) for row_id in range(500)]
    df = spark.createDataFrame(rows, "key string, rank int, id int")
    expected = {
        row: sum(other[0] == row[0] and other[1:] < row[1:] for other in rows)
        for row in rows
    }
    assert {
        row[:3]: row[3]
        for row in collect_rows(add_row_number(df, ["key"], ["rank", "id"], "place"))
    } == expected


def test_as_of_join_matches_across_partitions(spark, chance):
    rows = [
        (row_id, chance.choice(KEYS), chance.choice([50] * 5 + list(range(0, 99, 9))))
        for row_id in range(400)
    ]
    history = [
        (chance.choice(KEYS), chance.randrange(5, 60), (chance.randrange(99),))
        for _ in range(14)
    ]
    joined_df = as_of_join(
        spark.createDataFrame(rows, "id int, key string, time int"),
        spark.createDataFrame(
            history, "key string, time int, match struct<score: int>"
        ),
        ["key"],
        "time",
        "id",
    )
    expected = [
        (
            row_id,
            max(
                (
                    score
                    for history_key, valid_from, (score,) in history
                    if history_key == key and valid_from <= time
                ),
                default=None,
            ),
        )
        for row_id, key, time in rows
    ]
    assert collect_rows(joined_df.select("id", "match.score")) == expected


def test_large_lookup_join_distributes_hot_key_and_is_null_safe(spark, chance):
    rows = [(row_id, chance.choice(KEYS)) for row_id in range(2000)]
    lookup = {"hot": 1, "a": 2, None: 3, "unused": 4}
    lookup_df = materialize(
        spark.createDataFrame(list(lookup.items()), "key string, meaning int"),
        "meanings",
    )
    joined_df = join_lookup(
        spark.createDataFrame(rows, "id int, key string"),
        lookup_df,
        ["key"],
        spread_by="id",
    )
    result = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert [row[:3] for row in result] == [
        (row_id, key, lookup.get(key)) for row_id, key in rows
    ]
    assert max(Counter(row[3] for row in result).values()) < len(rows) / 4


def test_bursts_are_independent_of_batching(spark, chance):
    hours = [chance.randrange(400) for _ in range(90)]
    tickets_df = tickets(
        spark, *({"created_at": CREATED_AT + timedelta(hours=hour)} for hour in hours)
    )
    expected = []
    for hour in sorted(hours):
        if expected and hour - expected[-1][-1] <= 6:
            expected[-1].append(hour)
        else:
            expected.append([hour])

    spans_df = tickets_to_spans(tickets_df, ["agency"])
    gap = timedelta(hours=6)
    partially_merged_df = merge_spans(
        spans_df.filter("min_id < 50"), ["agency"], gap
    ).union(spans_df.filter("min_id >= 50"))
    for input_df in (spans_df, partially_merged_df):
        assert collect_rows(
            merge_spans(input_df, ["agency"], gap), "first_at", "ticket_count"
        ) == [
            (CREATED_AT + timedelta(hours=burst[0]), len(burst)) for burst in expected
        ]


def test_connected_components_of_chain_star_and_cycle(spark, chance):
    nodes = chance.sample(range(-500, 500), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges.append((900, 900))
    labels_df = connected_components(
        spark.createDataFrame(edges * 2, "node bigint, other bigint")
    )
    assert collect_rows(labels_df) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )


@pytest.mark.parametrize("short_enough", [2, 1000])
def test_nearest_site_is_found_at_any_distance(spark, chance, short_enough):
    def random_position():
        in_city = (40 + chance.random(), -74 + chance.random())
        near_date_line = (
            chance.uniform(80, 90),
            chance.choice([-1, 1]) * chance.uniform(179, 180),
        )
        return chance.choice(
            [
                in_city,
                in_city,
                near_date_line,
                (chance.uniform(-90, 90), chance.uniform(-180, 180)),
            ]
        )

    def to_unit_vector(position):
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    points = [
        (point_id, chance.randrange(3), random_position()) for point_id in range(200)
    ]
    sites = [(site_id, 0, random_position()) for site_id in range(150)] + [
        (150, 1, (-40.0, 106.0)),
        (151, 1, (-40.0, 106.0)),
    ]
    position_type = "struct<latitude: double, longitude: double>"
    nearest_df = join_nearest_site(
        spark.createDataFrame(points, f"id int, key int, position {position_type}"),
        spark.createDataFrame(
            sites, f"site int, key int, site_position {position_type}"
        ),
        ["key"],
        "id",
        [-F.col("site")],
        short_enough,
    )
    distances = (
        [
            (
                math.dist(to_unit_vector(position), to_unit_vector(site_position)),
                site_id,
            )
            for site_id, site_key, site_position in sites
            if site_key == key
        ]
        for _, key, position in points
    )
    expected = [
        (point_id, min(candidates)[1] if candidates else None)
        for point_id, candidates in enumerate(distances)
    ]
    assert collect_rows(nearest_df, "id", "site") == expected


def test_stratified_sample_is_exact_deterministic_and_uniform(spark):
    stratum = F.expr(
        "CASE WHEN id < 50000 THEN 'large' WHEN id < 50101 THEN 'small' END"
    )
    population_df = spark.range(50_102).withColumn("stratum", stratum)

    def collect_sample(df, seed):
        return collect_rows(
            stratified_sample(df, ["stratum"], "id", one_in=100, seed=seed)
        )

    sample = collect_sample(population_df, seed=1)
    assert Counter(row[1:] for row in sample) == {
        ("large", 100.0): 500,
        ("small", 50.5): 2,
        (None, 1.0): 1,
    }
    assert len({row[0] for row in sample}) == len(sample)
    assert (
        sample
        == collect_sample(population_df.repartition(3).orderBy(F.desc("id")), seed=1)
        != collect_sample(population_df, seed=2)
    )
    assert all(
        abs(row[0] / 50_000 - rank / 500) < 0.08
        for rank, row in enumerate(sample[:500])
    )
