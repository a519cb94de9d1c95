"""Check that sketches, samples and models satisfy their invariants and are accurate on held-out trips."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from farehouse.queries import get_builtin_queries
from farehouse.sources.raw import RAW_SCHEMAS
from farehouse.sql import has_equivalent_sql
from tests.running import run_selected_queries

QUERIES = {
    name: query
    for name, query in get_builtin_queries().items()
    if not has_equivalent_sql(query)
}
parametrize_queries = pytest.mark.parametrize("name", QUERIES)

# Acceptance criteria for the metrics returned by each query's check.
QUALITY_CHECKS = {
    "anomaly_threshold_report": lambda metrics: metrics[0] >= 0.6
    and metrics[1] <= 0.06,
    "audited_trip_scores": lambda auc: auc >= 0.92,
    "stratified_trip_sample": lambda scaled_deviation: scaled_deviation <= 3,
    "tip_propensity_model": lambda metrics: metrics[0] >= 0.65 and metrics[1] <= 0.1,
    "trip_anomaly_scores": lambda flagged_fraction: 0 < flagged_fraction < 0.1,
    "trip_duration_model": lambda relative_error: relative_error <= 0.4,
    "zone_communities": lambda modularities: modularities[0] >= modularities[1] + 0.02,
    "zone_demand_forecast": lambda relative_error: relative_error <= 1,
    "zone_profile_clusters": lambda relative_dispersion: relative_dispersion <= 0.6,
}


@pytest.fixture(scope="module")
def on_sample_data(request, spark, medium_data):
    return run_selected_queries(request, QUERIES, spark, medium_data)


@pytest.fixture(scope="module")
def on_shuffled_data(request, spark, medium_data, tmp_path_factory):
    shuffled_dir = tmp_path_factory.mktemp("shuffled")
    for table_name in RAW_SCHEMAS:
        table = pq.read_table(f"{medium_data}/{table_name}.parquet")
        shuffled_table = table.take(
            np.random.default_rng(1).permutation(table.num_rows)
        )
        pq.write_table(
            shuffled_table, shuffled_dir / f"{table_name}.parquet", row_group_size=5_000
        )
    return run_selected_queries(request, QUERIES, spark, str(shuffled_dir))


@pytest.fixture(scope="module")
def on_awkward_data(request, spark_as_for_large_data, awkward_data):
    return run_selected_queries(request, QUERIES, spark_as_for_large_data, awkward_data)


@pytest.fixture(scope="module")
def on_empty_data(request, spark, empty_data):
    return run_selected_queries(request, QUERIES, spark, empty_data)


@pytest.mark.parametrize(
    "name", ["stratified_trip_sample", "zone_communities", "zone_profile_clusters"]
)
def test_result_is_independent_of_input_row_order(
    on_sample_data, on_shuffled_data, name
):
    expected = on_sample_data[name].result().rows
    actual = on_shuffled_data[name].result().rows
    exact_columns = [
        column for column in expected.column_names if column != "centre_distance"
    ]
    sort_keys = [(column, "ascending") for column in exact_columns]
    assert (
        expected.select(exact_columns)
        .sort_by(sort_keys)
        .equals(actual.select(exact_columns).sort_by(sort_keys))
    )
