"""Compare a query's result against its DuckDB reference query."""

import duckdb
import numpy as np
import pyarrow as pa

from farehouse.sources.raw import RAW_SCHEMAS

# Ratios and fitted values depend on the order of floating-point operations. All other columns must match exactly.
INEXACT_COLUMNS = {
    "base_fare",
    "card_tip_rate",
    "cumulative_share",
    "max_share_gap",
    "mean_fare_7d",
    "mean_wait_seconds",
    "month_ratio",
    "occupied_seconds",
    "per_mile",
    "per_minute",
    "prorated_fare",
    "rmse",
    "score",
    "speed_mph",
    "year_ratio",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def strip_timezones(table: pa.Table) -> pa.Table:
    """Cast UTC timestamp columns to timezone-naive timestamps to match the raw tables."""
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = sorted(table.column_names, key=lambda name: name in INEXACT_COLUMNS)
    return strip_timezones(table).sort_by([(name, "ascending") for name in sort_keys])


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the output of ``sql``, ignoring row order."""
    actual = _sort_table(result)
    expected = _sort_table(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ndiffers from\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in INEXACT_COLUMNS:
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(f"{name}: {actual_row} instead of {expected_row}")
