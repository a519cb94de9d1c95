"""Catalog registration of Parquet directories, so they can be queried by name in SQL."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farehouse.sinks.layout import WRITE_COLUMN, Layout, Part

# Placeholder value of the write column for directories written by an external tool.
_NO_WRITE = "none"


def quoted(name: str) -> str:
    """Quote a table or column name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_sql_literal(location)}"
    )


def register_parts(
    spark: SparkSession, name: str, location: str, layout: Layout, parts: Sequence[Part]
) -> None:
    """Register ``location`` as an external table, and ``name`` as a view over it that exposes only ``parts``.

    No data is copied or deleted. A single ``ALTER VIEW`` switches all partitions atomically, and reads
    already in progress keep the parts they started with.
    """
    external_table = quoted(external_table_name(name, location, layout))
    columns = [quoted(column) for column in (WRITE_COLUMN, *layout.partition_by)]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({layout.schema_with_write.toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(columns)}) LOCATION {_sql_literal(location)}"
    )
    keys = [(part.write or _NO_WRITE, *part.partition) for part in parts]
    if parts:
        specs = (
            ", ".join(
                f"{column} = {_sql_literal(value)}"
                for column, value in zip(columns, key)
            )
            for key in keys
        )
        paths = (_sql_literal(f"{location}/{part.path}") for part in parts)
        partitions = " ".join(
            f"PARTITION ({spec}) LOCATION {path}" for spec, path in zip(specs, paths)
        )
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partitions}")

    key_literals = ", ".join(_sql_literal("/".join(key)) for key in keys) or "NULL"
    condition = f"concat_ws('/', {', '.join(columns)}) IN ({key_literals})"
    create_or_alter_view(
        spark,
        name,
        f"SELECT {', '.join(map(quoted, layout.schema.names))} FROM {external_table} WHERE {condition}",
    )


def external_table_name(name: str, location: str, layout: Layout) -> str:
    """Return a name unique to the layout and location, so no external table is dropped while it is being read."""
    identity = f"{location} {layout.schema.json()} {layout.partition_by}"
    return f"{name}_files_{hashlib.sha256(identity.encode()).hexdigest()[:8]}"


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create the view, or alter it in place so that its name always resolves.

    An external table with the same name is dropped. A managed table raises ``ValueError``, because dropping it
    would delete its files.
    """
    table_type = (
        spark.catalog.getTable(quoted(name)).tableType
        if spark.catalog.tableExists(quoted(name))
        else None
    )
    if table_type not in (None, "VIEW", "EXTERNAL"):
        raise ValueError(f"{name} exists and is not an external table")
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {quoted(name)}")
    spark.sql(
        f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {quoted(name)} AS {query}"
    )
