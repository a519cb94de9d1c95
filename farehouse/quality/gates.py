"""Quality gates that must pass before a table is published. Each raises ``QualityError`` on failure."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from farehouse.operators.multisets import compute_checksums, count_row_occurrences

MAX_ERROR_EXAMPLES = 5


class QualityError(Exception):
    """Raised when data violates a constraint that downstream consumers rely on."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``QualityError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise QualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_unique(rows: DataFrame, key: str, what: str) -> None:
    """Require ``key`` to be unique in ``rows``, so that joins on it cannot fan out."""
    require_no_violations(
        rows.groupBy(key).count().filter("count > 1"), f"{key} is repeated in {what}"
    )


def require_equal_counts(group_by: Sequence[str], **layers: DataFrame) -> None:
    """Require every group to have the same row count in all layers."""
    counts = count_row_occurrences(
        **{name: df.select(*group_by) for name, df in layers.items()}
    )
    require_no_violations(
        counts.filter(least(*layers) != greatest(*layers)),
        "row counts differ between layers",
    )


def require_same_rows(old: DataFrame, new: DataFrame, group_by: Sequence[str]) -> None:
    """Require ``old`` and ``new`` to hold the same rows in any order, comparing checksums to avoid shuffling rows."""
    checksum_counts = count_row_occurrences(
        old=compute_checksums(old, group_by),
        new=compute_checksums(new.select(*old.columns), group_by),
    )
    require_no_violations(checksum_counts.filter("old <> new"), "rows have changed")


def require_resolvable(
    fact: DataFrame, targets: Mapping[tuple[str, ...], DataFrame], exempt: int
) -> None:
    """Require every foreign key except ``exempt`` to match exactly one dimension row.

    ``targets`` maps fact columns to the keys of the dimension they reference.
    """
    stack_args = [
        f"{index}, `{column}`"
        for index, columns in enumerate(targets)
        for column in columns
    ]
    foreign_keys = fact.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (target, key)"
    )
    dimension_keys = [
        keys.select(lit(index), "*").toDF("target", "key")
        for index, keys in enumerate(targets.values())
    ]
    unresolved_keys = (
        count_row_occurrences(
            fact_rows=foreign_keys,
            dimension_rows=reduce(DataFrame.union, dimension_keys),
        )
        .filter(
            f"fact_rows > 0 AND dimension_rows <> 1 AND key IS DISTINCT FROM {exempt}"
        )
        .withColumn(
            "target", lit([" or ".join(columns) for columns in targets])[col("target")]
        )
    )
    require_no_violations(unresolved_keys, "keys do not find exactly one dimension row")
