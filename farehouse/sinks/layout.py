"""Table schema and partitioning."""

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, spark_partition_id
from pyspark.sql.types import StringType, StructField, StructType

# Partition column values, always non-null strings, e.g. ("2025", "06").
Partition = tuple[str, ...]

BULK_SHARES = 4

# Top-level partition column of a table's directory. Hidden from readers.
WRITE_COLUMN = "write"


class Part(NamedTuple):
    """The files that one ``write`` gave to one partition's ``folder``, such as ``year=2025/month=06``."""

    write: str
    folder: str = ""

    @property
    def partition(self) -> Partition:
        return tuple(
            unquote(name.partition("=")[2]) for name in self.folder.split("/") if name
        )

    @property
    def key(self) -> str:
        """The write name and partition values, joined by slashes."""
        return "/".join([self.write, *self.partition])

    @property
    def path(self) -> str:
        """The path relative to the table root. Externally written files have no write directory."""
        return "/".join(
            filter(None, [self.write and f"{WRITE_COLUMN}={self.write}", self.folder])
        )


class Layout(NamedTuple):
    """A table's schema, in its intended column order, and its partition columns."""

    schema: StructType
    partition_by: tuple[str, ...]

    @classmethod
    def of(cls, rows: DataFrame, partition_by: Sequence[str]) -> "Layout":
        return cls(
            StructType(
                [StructField(field.name, field.dataType) for field in rows.schema]
            ),
            tuple(partition_by),
        )

    @property
    def schema_with_write(self) -> StructType:
        """The schema used to scan the table's directories, including the write column."""
        return StructType([*self.schema, StructField(WRITE_COLUMN, StringType())])

    def selects(self, partitions: Iterable[Partition]) -> Column:
        """Build a filter for ``partitions`` that uses only partition columns, which allows partition pruning."""
        return concat_ws("/", *self.partition_by).isin(
            ["/".join(values) for values in partitions]
        )

    def extended_by(self, other: "Layout") -> "Layout":
        """Merge this layout with ``other``. Columns may be added, but types and partitioning must not change."""
        if other.partition_by != self.partition_by:
            raise ValueError(
                f"the table is partitioned by {self.partition_by}, not by {other.partition_by}"
            )
        fields = {field.name.lower(): field for field in self.schema}
        for field in other.schema:
            existing = fields.setdefault(field.name.lower(), field)
            if existing.dataType != field.dataType:
                raise ValueError(
                    f"column {field.name} is stored as {existing.dataType}, not as {field.dataType}"
                )
        return Layout(StructType(list(fields.values())), self.partition_by)


def partitions_in(rows: DataFrame, partition_by: Sequence[str]) -> list[Partition]:
    """Return the distinct partitions in ``rows``. Only partition values are collected to the driver."""
    return sorted(tuple(row) for row in rows.select(*partition_by).distinct().collect())


def rows_per_partition(
    rows: DataFrame, partition_by: Sequence[str]
) -> Counter[Partition]:
    """Count the rows in each partition."""
    return Counter(
        {
            tuple(row[:-1]): row[-1]
            for row in rows.groupBy(*partition_by).count().collect()
        }
    )


def rebalance_for_write(
    rows: DataFrame, partition_by: Sequence[str] = (), bulk: bool = False
) -> DataFrame:
    """Rebalance rows by the partition columns to produce well-sized output files.

    Unlike ``repartition``, a rebalance splits a large partition across as many tasks as needed. With ``bulk``,
    the shuffle key is also salted, because a dozen months alone distribute unevenly across tasks.
    """
    if not bulk:
        return rows.hint("rebalance", *partition_by)
    salted_df = rows.withColumn("_share", spark_partition_id() % BULK_SHARES)
    return salted_df.hint("rebalance", *partition_by, "_share").drop("_share")
