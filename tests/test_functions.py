"""Tests for column expressions, checked against plain Python results."""

import hashlib
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from farehouse.functions.hashing import null_safe_hash, with_row_hash
from farehouse.functions.money import format_cents, exact_sum, to_cents
from farehouse.functions.paths import extract_landed_month, extract_published_month
from farehouse.functions.text import null_if_token, normalize_name
from farehouse.functions.times import hour_key, hour_start, parse_month
from farehouse.quality.amounts import reconcile_totals
from farehouse.reports.revenue import monthly_revenue, revenue_by_borough
from farehouse.session import JOB_ERRORS, configure, create_small_df
from tests.datasets import parse_utc, frame, collect_sorted_rows, make_trip, make_zone


def evaluate_on_values(spark, expression, data_type: str, values) -> list:
    """Evaluate the expression over a column ``x`` containing the values and return the results as a list."""
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def test_row_hash_concatenates_values_as_strings_excluding_nulls_and_ingestion_date(
    spark,
):
    row = (
        7,
        parse_utc("2025-06-10 08:00:00.25"),
        7.0,
        -0.0,
        12500000.0,
        0.0005,
        None,
        "",
        "é",
        parse_utc("2026-01-01"),
    )
    double_columns = ", ".join(f"{name} double" for name in "cdefg")
    df = create_small_df(
        spark,
        [row],
        f"a int, b timestamp, {double_columns}, h string, i string, ingestion_date timestamp",
    )
    hash_input = "7||2025-06-10 08:00:00.25||7.0||0.0||1.25E7||5.0E-4||||é"
    assert (
        with_row_hash(df).first().row_hash
        == hashlib.sha256(hash_input.encode()).hexdigest()
    )


def test_only_null_safe_hashes_distinguish_null_and_separator_positions(spark):
    rows = [("a", None, "b"), ("a", "b", None), ("a||b", None, None)]
    rows = create_small_df(spark, rows, "x string, y string, z string")
    assert len({row.row_hash for row in with_row_hash(rows).collect()}) == 1
    assert (
        len({row.row_hash for row in with_row_hash(rows, null_safe=True).collect()})
        == 3
    )
    assert len(set(rows.select(null_safe_hash(rows.columns)).collect())) == 3


def test_to_cents_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    amounts = [0.005, -0.005, 1.005, 2.675, 0.004999, 1e13 + 0.25, 123456789012.345]
    amounts += [
        rng.randrange(-(10**exponent), 10**exponent) / 1000
        for exponent in range(2, 15)
        for _ in range(200)
    ]
    expected = [
        int((Decimal(repr(amount)) * 100).to_integral_value(ROUND_HALF_UP))
        for amount in amounts
    ]
    assert evaluate_on_values(spark, to_cents("x"), "double", [*amounts, None]) == [
        *expected,
        None,
    ]


@pytest.mark.parametrize(
    ("amounts", "wanted"),
    [([0.1] * 10, 1.0), ([1e12, 0.01, -1e12], 0.01), ([None], 0), ([], 0)],
)
def test_sums_are_exact_and_zero_for_empty_or_null_input(spark, amounts, wanted):
    assert evaluate_on_values(spark, exact_sum("x"), "double", amounts) == [wanted]


@pytest.mark.parametrize("ansi", [True, False])
def test_large_amounts_sum_exactly_or_raise_instead_of_being_dropped(spark, ansi):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert evaluate_on_values(
        session, exact_sum("x"), "double", [1e27, 1e17, 0.01, -1e27, -1e17, 1e8]
    ) == [100_000_000.01]

    trips_df = frame(session, "trips", [make_trip(fare_amount=1e17), make_trip()])
    zones_df = frame(session, "zone_lookup", [make_zone(1)])
    assert collect_sorted_rows(
        monthly_revenue(trips_df, zones_df), "total_fare_amount"
    ) == [(1e17 + 10,)]
    assert collect_sorted_rows(
        revenue_by_borough(trips_df, zones_df), "total_fare_text"
    ) == [("100,000,000,000,000,010.00",)]
    assert collect_sorted_rows(reconcile_totals(trips_df), "net_difference") == [
        (10 - 1e17,)
    ]
    with pytest.raises(JOB_ERRORS, match="too large"):
        create_small_df(session, [(1e300,)], "x double").agg(exact_sum("x")).collect()


def test_amounts_are_formatted_with_commas_and_two_decimals(spark):
    assert evaluate_on_values(
        spark, format_cents(col("x")), "bigint", [-123450, 0, 5]
    ) == ["-1,234.50", "0.00", "0.05"]


def test_normalize_name_trims_only_spaces_and_capitalizes_words(spark):
    cases = {
        " EWR ": "Ewr",
        "N/A": "N/a",
        "a/b-c  éD": "A/b-c  Éd",
        "\tx\ty": "\tx\ty",
        "  ": "",
        None: None,
    }
    assert evaluate_on_values(spark, normalize_name("x"), "string", cases) == list(
        cases.values()
    )


def test_null_if_token_requires_exact_match(spark):
    assert evaluate_on_values(
        spark, null_if_token("x"), "string", ["N/A", "", " N/A", "Na"]
    ) == [None, None, " N/A", "Na"]
    assert evaluate_on_values(spark, null_if_token("x", ()), "string", ["N/A"]) == [
        "N/A"
    ]


def test_month_is_extracted_only_from_file_names_matching_pattern(spark):
    landed_path = "yellow_taxi/2025-06/yellow_tripdata.parquet"
    names = [landed_path, landed_path + "\n", "old/" + landed_path, landed_path.upper()]
    assert evaluate_on_values(spark, extract_landed_month("x"), "string", names) == [
        "2025-06",
        None,
        None,
        None,
    ]
    names = ["yellow_tripdata_2025-13.parquet", "yellow_tripdata_2025-06.parquet.tmp"]
    assert evaluate_on_values(spark, extract_published_month("x"), "string", names) == [
        "2025-13",
        None,
    ]


def test_timestamps_are_floored_to_hour_including_before_epoch(spark):
    timestamps = [parse_utc("1969-12-31 23:59:59.5"), parse_utc("2043-02-28 07:00")]
    assert evaluate_on_values(spark, hour_start("x"), "timestamp", timestamps) == [
        parse_utc("1969-12-31 23:00"),
        timestamps[1],
    ]
    assert evaluate_on_values(spark, hour_key("x"), "timestamp", timestamps) == [
        1969123123,
        2043022807,
    ]


@pytest.mark.parametrize("label", ["2025-13", "2025-6", "June"])
def test_parse_month_rejects_malformed_input(label):
    with pytest.raises(ValueError):
        parse_month(label)
