"""Loads files with schema drift: changed column types, different name casing, and missing or extra columns."""

import logging
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from farehouse.bronze.retention import filter_retained_rows
from farehouse.bronze.trips import to_bronze
from farehouse.schemas import MONTH_PARTITIONS, TRIP_SCHEMA
from farehouse.session import JOB_ERRORS, run_concurrently, create_small_df
from farehouse.sinks.table import Table
from farehouse.sources.files import escape_glob
from farehouse.sources.options import STRICT_OPTIONS
from farehouse.sources.trip_files import (
    list_landed_names,
    list_month_folders,
    month_glob,
    read_landed_trips,
)

log = logging.getLogger(__name__)

SCHEMA_DRIFT_SCHEMA = "file_month string, column_name string, deviation string, found_type string, declared_type string"


def load_drifted_trips(
    landing: str, bronze: Table, run_time: datetime | None = None
) -> DataFrame:
    """Rebuild bronze with the declared schema and return a schema drift report by month.

    Schemas are discovered from Parquet footers only. Files that share a schema are then scanned together,
    so the query plan grows with the number of schemas rather than the number of files.
    """
    spark = bronze.spark
    months = list_month_folders(spark, landing)
    monthly_groups = run_concurrently(
        spark,
        [
            partial(_group_month_files_by_schema, spark, landing, month)
            for month in months
        ],
    )

    files_by_schema = defaultdict(list)
    deviations = set()
    for month, schema_groups in zip(months, monthly_groups):
        for schema, paths in schema_groups:
            files_by_schema[schema].extend(paths)
            deviations.update(
                (month, *deviation) for deviation in find_schema_drift(schema)
            )

    for month, column, deviation, *_ in sorted(deviations, key=str):
        log.info("%s: column %s is %s", month, column, deviation)

    scans = [
        conform_to_schema(
            read_landed_trips(
                spark, landing, [escape_glob(path) for path in paths], schema
            )
        )
        for schema, paths in files_by_schema.items()
    ]
    landed_df = (
        reduce(DataFrame.union, scans)
        if scans
        else read_landed_trips(spark, landing, [])
    )
    bronze.replace(
        filter_retained_rows(to_bronze(landed_df, run_time), bronze), MONTH_PARTITIONS
    )
    return create_small_df(spark, deviations, SCHEMA_DRIFT_SCHEMA).orderBy(
        "file_month", "column_name"
    )


def _group_month_files_by_schema(
    spark: SparkSession, landing: str, month: str
) -> list[tuple[StructType, list[str]]]:
    return _group_files_by_schema(
        spark, landing, list_landed_names(spark, landing, month_glob(month))
    )


def _group_files_by_schema(
    spark: SparkSession, landing: str, paths: list[str]
) -> list[tuple[StructType, list[str]]]:
    """Group files by merged schema, recursively bisecting any group with conflicting column types."""
    try:
        reader = spark.read.options(mergeSchema="true", **STRICT_OPTIONS)
        return [
            (
                reader.parquet(
                    *[escape_glob(f"{landing}/{path}") for path in paths]
                ).schema,
                paths,
            )
        ]
    except JOB_ERRORS:
        if len(paths) == 1:
            raise
    mid = len(paths) // 2
    return _group_files_by_schema(spark, landing, paths[:mid]) + _group_files_by_schema(
        spark, landing, paths[mid:]
    )


def _type_name(field: StructField) -> str:
    """Return the field's type name, treating ``timestamp_ntz`` as ``timestamp`` since both are read as UTC."""
    return field.dataType.simpleString().replace("timestamp_ntz", "timestamp")


def find_schema_drift(
    source_schema: StructType, target_schema: StructType = TRIP_SCHEMA
) -> Iterator[tuple]:
    """Yield (column, deviation, source type, target type) for missing or extra columns and type or case mismatches."""
    unmatched_fields = {field.name.lower(): field for field in source_schema}
    for target_field in target_schema:
        field = unmatched_fields.pop(target_field.name.lower(), None)
        if field is None:
            yield target_field.name, "missing", None, _type_name(target_field)
            continue
        if _type_name(field) != _type_name(target_field):
            yield target_field.name, "retyped", _type_name(field), _type_name(
                target_field
            )
        if field.name != target_field.name:
            yield field.name, "respelled", _type_name(field), _type_name(target_field)
    for field in unmatched_fields.values():
        yield field.name, "extra", _type_name(field), None


def conform_to_schema(
    landed_df: DataFrame, target_schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Rename and cast columns to the target schema, failing on invalid or truncating casts."""
    source_fields = {field.name.lower(): field for field in landed_df.schema}
    exprs = [
        f"{_cast_sql(source_fields.get(field.name.lower()), field)} AS `{field.name}`"
        for field in target_schema
    ]
    return landed_df.selectExpr(*exprs, "file_path")


def _cast_sql(source_field: StructField | None, target_field: StructField) -> str:
    """Build SQL that casts ``source_field`` to the target type, or a typed null if the column is missing."""
    target_type = target_field.dataType.simpleString()
    if source_field is None:
        return f"CAST(NULL AS {target_type})"
    source_col = f"`{source_field.name}`"
    if source_field.dataType == target_field.dataType:
        return source_col
    cast_expr = f"TRY_CAST({source_col} AS {target_type})"
    is_lossy = f"{source_col} IS NOT NULL AND {cast_expr} IS NULL"
    if isinstance(source_field.dataType, FractionalType) and isinstance(
        target_field.dataType, IntegralType
    ):
        is_lossy += f" OR {cast_expr} <> {source_col}"
    error_message = f"concat('{target_field.name} holds ', CAST({source_col} AS STRING), ', which is no {target_type}')"
    return f"IF({is_lossy}, raise_error({error_message}), {cast_expr})"
