"""Check that every deterministic query matches an independent DuckDB reference query."""

import re

import pytest

from farehouse.queries import get_builtin_queries
from farehouse.sql import load_equivalent_sql, has_equivalent_sql
from tests.comparison import assert_matches_sql
from tests.running import get_query_plan, recorded_writes, run_selected_queries

QUERIES = {
    name: query
    for name, query in get_builtin_queries().items()
    if has_equivalent_sql(query)
}
parametrize_queries = pytest.mark.parametrize("name", QUERIES)

PLAN_ANTIPATTERNS = {
    "join without keys": "CartesianProduct|NestedLoopJoin",
    "rows sent to Python": "EvalPython|InPandas|InArrow",
    "window over all rows": r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )",
}


def find_plan_antipatterns(plan: str) -> list[str]:
    return [
        antipattern
        for antipattern, regex in PLAN_ANTIPATTERNS.items()
        if re.search(regex, plan)
    ]


@pytest.fixture(scope="module")
def written_plans():
    return []


@pytest.fixture(scope="module")
def on_sample_data(request, spark, small_data, written_plans):
    with recorded_writes() as plans:
        results = run_selected_queries(request, QUERIES, spark, small_data)
    written_plans.extend(plans)
    return results


@pytest.fixture(scope="module")
def on_awkward_data(request, spark_as_for_large_data, awkward_data):
    return run_selected_queries(request, QUERIES, spark_as_for_large_data, awkward_data)


@pytest.fixture(scope="module")
def on_empty_data(request, spark, empty_data):
    return run_selected_queries(request, QUERIES, spark, empty_data)


@parametrize_queries
def test_matches_sql_on_sample_data(on_sample_data, small_data, name):
    assert_matches_sql(
        on_sample_data[name].result().rows,
        load_equivalent_sql(QUERIES[name]),
        small_data,
    )


@parametrize_queries
def test_final_plan_has_no_antipatterns(on_sample_data, name):
    assert (
        find_plan_antipatterns(get_query_plan(on_sample_data[name].result().frame))
        == []
    )


def test_write_plans_have_no_antipatterns(written_plans):
    assert [plan for plan in written_plans if find_plan_antipatterns(plan)] == []


@pytest.mark.parametrize("name", ["resent_file_overlap"])
def test_trip_grouping_avoids_sort_aggregate(on_sample_data, name):
    assert "SortAggregate" not in get_query_plan(on_sample_data[name].result().frame)


@pytest.mark.parametrize(
    ("flaw", "statement"),
    [
        ("join without keys", "SELECT * FROM range(2), range(2)"),
        (
            "window over all rows",
            "SELECT row_number() OVER (ORDER BY id) FROM range(2)",
        ),
        ("window over all rows", "SELECT sum(id) OVER () FROM range(2)"),
    ],
)
def test_plan_antipatterns_are_detected(spark, flaw, statement):
    assert re.search(PLAN_ANTIPATTERNS[flaw], get_query_plan(spark.sql(statement)))


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_data_plans(
    on_awkward_data, awkward_data, name
):
    assert_matches_sql(
        on_awkward_data[name].result().rows,
        load_equivalent_sql(QUERIES[name]),
        awkward_data,
    )


@parametrize_queries
def test_matches_sql_on_empty_tables(on_empty_data, empty_data, name):
    assert_matches_sql(
        on_empty_data[name].result().rows,
        load_equivalent_sql(QUERIES[name]),
        empty_data,
    )
