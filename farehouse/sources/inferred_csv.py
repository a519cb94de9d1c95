"""Schema inference for CSV files without a declared schema.

Spark's built-in inference supports only one null token, so a numeric column containing both ``N/A``
and ``null`` would be inferred as a string. This module reads all columns as strings, replaces every
null token with null, and then infers the types from all records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, when

from farehouse.functions.text import MISSING_VALUE_TOKENS, null_if_token
from farehouse.session import create_small_df
from farehouse.sources.files import HadoopFileSystem, escape_glob
from farehouse.sources.options import CSV_OPTIONS

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_type(column: str) -> Column:
    """Aggregate to 'integer' or 'number' if all non-null values match; otherwise, or if there are none, to 'text'."""
    value = col(column)
    return (
        when(bool_and(value.rlike(INTEGER_PATTERN)), "integer")
        .when(bool_and(value.rlike(NUMBER_PATTERN)), "number")
        .otherwise("text")
    )


def read_csv_as_strings(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    null_tokens: Sequence[str] = MISSING_VALUE_TOKENS,
) -> tuple[list[str], DataFrame]:
    """Return the file's original header and its records as strings.

    The columns are named ``field_1``, ``field_2`` and so on, since a header may contain duplicate or
    empty names.
    """
    options = {"sep": separator, **CSV_OPTIONS}
    header = [
        name or ""
        for name in spark.read.options(**options).csv(escape_glob(path)).first() or ()
    ]
    if not header:
        return [], spark.range(0).drop("id")
    fields = [f"field_{position}" for position in range(1, len(header) + 1)]
    reader = spark.read.schema(
        ", ".join(f"{field} string" for field in fields)
    ).options(header=True, **options)
    string_columns = [
        null_if_token(field, null_tokens).alias(field) for field in fields
    ]
    return header, reader.csv(escape_glob(path)).select(*string_columns)


def read_first_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    limit: int = 5,
    null_tokens: Sequence[str] = MISSING_VALUE_TOKENS,
) -> DataFrame:
    """Read the first ``limit`` records as strings with the given column names, numbered in ``row_no``.

    Spark orders part files by size, so they are read one at a time in name order until the limit is reached.
    """
    schema, records = ", ".join(f"`{name}` string" for name in columns), []
    reader = spark.read.schema(schema).options(header=True, **CSV_OPTIONS)
    for part_path in HadoopFileSystem(spark, path).glob(path, "[^_.]*") or [path]:
        if len(records) < limit:
            part_df = reader.csv(escape_glob(part_path)).select(
                *[null_if_token(name, null_tokens) for name in columns]
            )
            records += part_df.take(limit - len(records))
    return create_small_df(
        spark,
        [(row_no, *record) for row_no, record in enumerate(records, 1)],
        f"row_no int, {schema}",
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    null_tokens: Sequence[str] = MISSING_VALUE_TOKENS,
) -> DataFrame:
    """Read a CSV file with its header as column names, inferring each column as bigint, double or string.

    Integer columns that overflow 64 bits remain strings to avoid losing precision.
    """
    header, raw_df = read_csv_as_strings(spark, path, separator, null_tokens)
    if not header:
        return raw_df

    def infer_spark_type(field: str) -> Column:
        fits_bigint = count(field) == count(col(field).try_cast("bigint"))
        inferred = infer_type(field)
        return (
            when((inferred == "integer") & fits_bigint, "bigint")
            .when(inferred == "number", "double")
            .otherwise("string")
        )

    dtypes = raw_df.agg(*map(infer_spark_type, raw_df.columns)).first()
    return raw_df.select(
        *[col(field).cast(dtype) for field, dtype in zip(raw_df.columns, dtypes)]
    ).toDF(*header)
