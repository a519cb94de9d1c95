"""Row-level content hashing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StructField

# Delimiter between values in the hash input.
SEPARATOR = "||"


def _to_string_sql(field: StructField) -> str:
    """Build SQL to cast a field to string. Zero, the most common charge, skips the slow cast and drops its sign."""
    cast_sql = f"CAST(`{field.name}` AS STRING)"
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"IF(`{field.name}` = 0, '0.0', {cast_sql})"
    return cast_sql


def row_hash(fields: Sequence[StructField], null_safe: bool = False) -> Column:
    """Return the SHA-256 hex digest of the fields, cast to strings and joined by ``||``.

    By default nulls are skipped, so ``(a, null, b)`` and ``(a, b, null)`` collide. This is the
    format stored in the silver tables. With ``null_safe``, values are length-prefixed and nulls
    are encoded as a sentinel, so distinct rows always produce distinct hash inputs.
    """
    values = [_to_string_sql(field) for field in fields]
    if null_safe:
        values = [
            f"coalesce(concat(length({value}), ':', {value}), '-')" for value in values
        ]
    return expr(f"sha2(concat_ws('{SEPARATOR}', {', '.join(values)}), 256)")


def with_row_hash(
    df: DataFrame, exclude: Sequence[str] = ("ingestion_date",), null_safe: bool = False
) -> DataFrame:
    """Add a ``row_hash`` computed over all other columns except ``exclude``, in schema order."""
    fields = [field for field in df.schema if field.name not in (*exclude, "row_hash")]
    return df.withColumn("row_hash", row_hash(fields, null_safe))


def null_safe_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a fast 64-bit hash that, unlike plain ``xxhash64``, is sensitive to null positions.

    Nulls are hashed as the sentinel byte 0xFF, which never occurs in valid UTF-8.
    """
    hash_args = ", ".join(
        f"`{name}`, IF(`{name}` IS NULL, X'FF', NULL)" for name in columns
    )
    return expr(f"xxhash64({int(seed)}L, {hash_args})")
