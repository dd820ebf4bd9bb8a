"""Compare the approximate reports and the audit sample with exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, collect_rows, run_sql, settings
from ticketmill.quality.queries import stratified_audit_sample
from ticketmill.reports import queries
from ticketmill.reports.sketches import frequent_values


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """
        SELECT agency, month, list(centihours / 100 ORDER BY centihours) AS hours
        FROM {timed_tickets} GROUP BY agency, ROLLUP (month)
    """
    estimates = collect_rows(queries.approx_resolution_percentiles(spark, data_dir))
    for (*group_key, hours), estimate in zip(
        collect_rows(run_sql(data_dir, sql)), estimates, strict=True
    ):
        size = len(hours)
        assert estimate[:3] == (*group_key, size)
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            max_rank = min(math.ceil((quantile + 0.01) * size), size)
            assert hours[min_rank - 1] <= value <= hours[max_rank - 1]


def test_distinct_address_count_error_is_within_five_percent(spark, data_dir):
    sql = """
        SELECT borough, date_trunc('month', created_at)::TIMESTAMP AS month, count(*), count(DISTINCT incident_address)
        FROM stored_tickets WHERE incident_address IS NOT NULL AND created_at IS NOT NULL
        GROUP BY borough, ROLLUP (month)
    """
    estimates = collect_rows(queries.approx_distinct_addresses(spark, data_dir))
    for exact, estimate in zip(
        collect_rows(run_sql(data_dir, sql)), estimates, strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.05)


def test_reports_all_frequent_addresses_and_no_rare_ones(spark, data_dir):
    sql = "SELECT incident_address, count(*) FROM {prepare_versions} WHERE incident_address IS NOT NULL GROUP BY ALL"
    exact_counts = dict(collect_rows(run_sql(data_dir, sql)))
    total = sum(exact_counts.values())
    estimates = collect_rows(queries.approx_frequent_addresses(spark, data_dir))
    assert {
        address for address, count in exact_counts.items() if count > 0.002 * total
    } <= {row[0] for row in estimates}
    for address, estimate, total_rows in estimates:
        assert total_rows == total
        assert (
            exact_counts[address]
            >= 0.001 * total
            >= abs(estimate - exact_counts[address])
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id < 1001 THEN 'frequent' WHEN id < 1500 THEN 'rare' ELSE string(id) END"
    df = spark.range(500_000).select(F.expr(value_expr).alias("value")).repartition(4)
    with settings(spark, LARGE_DATA_CONF):
        ((value, estimate, total),) = collect_rows(frequent_values(df, "value"))
    assert (value, total) == ("frequent", 500_000)
    assert abs(estimate - 1001) <= 250


def test_empty_input_returns_no_estimates(spark, empty_data):
    address_queries = (
        queries.approx_frequent_addresses,
        queries.approx_distinct_addresses,
    )
    for query in (*address_queries, queries.approx_resolution_percentiles):
        assert collect_rows(query(spark, empty_data)) == []


def test_audit_sample_has_one_percent_of_each_agency(spark, data_dir):
    sql = "SELECT complaint_id, agency, complaint_type, created_at, closed_at FROM stored_tickets"
    population = set(collect_rows(run_sql(data_dir, sql)))
    population_sizes = Counter(row[1] for row in population)
    sample = collect_rows(stratified_audit_sample(spark, data_dir))
    sample_sizes = Counter(row[1] for row in sample)
    assert sample_sizes == {
        agency: math.ceil(size / 100) for agency, size in population_sizes.items()
    }
    assert all(
        row[:5] in population
        and row[5] == population_sizes[row[1]] / sample_sizes[row[1]]
        for row in sample
    )
