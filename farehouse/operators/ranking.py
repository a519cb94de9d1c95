"""Row numbers, running totals and order statistics that avoid processing a whole group in one task.

A window function sorts each group in a single task. Here the rows are range-partitioned
instead, so a large group spans many partitions. Each partition is summed independently and then
offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from farehouse.session import materialize, create_small_df

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % (1 << _ROW_BITS)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1 in the given order. Tied rows are numbered in a single task.

    The sorted rows are materialised because range boundaries are resampled on every evaluation.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )

    # Collect one count per partition to the driver and derive each partition's first row number.
    partition_id_sql = f"CAST(shiftright(_place, {_ROW_BITS}) AS INT)"
    sizes = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    row_number_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}] + _place % {1 << _ROW_BITS}L"
    return sorted_df.selectExpr(
        f"{row_number_sql} AS `{output_col}`", *[f"`{column}`" for column in df.columns]
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``running_<weight>`` (inclusive cumulative sum) and ``group_<weight>`` (group total) per weight column.

    ``order_by`` must be unique within each group, and weights must be non-null integers.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn(
        "_group", struct(*group_by) if group_by else lit(0)
    )
    partition_totals = partitioned.groupBy("_group", "_slice").agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    offsets = (
        _offsets_in_groups(partition_totals, weights)
        if group_by
        else _offsets_overall(partition_totals, weights)
    )

    window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        f"_in_slice_{weight}": F.sum(weight).over(window) for weight in weights
    }
    running_totals = {
        f"running_{weight}": col(f"running_{weight}") + col(f"_in_slice_{weight}")
        for weight in weights
    }
    with_totals = (
        partitioned.withColumns(local_sums)
        .join(offsets, ["_group", "_slice"])
        .withColumns(running_totals)
    )
    return with_totals.drop("_group", "_slice", *local_sums)


def _offsets_in_groups(
    partition_totals: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """For each group and partition, return the group's totals over preceding partitions and over all partitions."""
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return partition_totals.select(
        "_group",
        "_slice",
        *[
            coalesce(F.sum(weight).over(preceding_window), lit(0)).alias(
                f"running_{weight}"
            )
            for weight in weights
        ],
        *[
            F.sum(weight).over(group_window).alias(f"group_{weight}")
            for weight in weights
        ],
    )


def _offsets_overall(partition_totals: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Like ``_offsets_in_groups``, for a single group. Runs on the driver, as there is only one row per partition."""
    offsets, running_totals = [], [0] * len(weights)
    for group, partition_id, *totals in sorted(partition_totals.collect()):
        offsets.append((group, partition_id, *running_totals))
        running_totals = [
            acc + int(total) for acc, total in zip(running_totals, totals)
        ]
    dtypes = dict(partition_totals.dtypes)
    total_fields = [
        f"`{prefix}_{weight}` {dtypes[weight]}"
        for prefix in ("running", "group")
        for weight in weights
    ]
    schema = ", ".join(["_group int", "_slice int", *total_fields])
    return create_small_df(
        partition_totals.sparkSession,
        [(*offset, *running_totals) for offset in offsets],
        schema,
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Compute exact quantiles per group: the value at rank ``ceil(q * n)``, where ``n`` is ``value_count``.

    Equal values are counted before the shuffle, so only distinct values are sorted. The optional
    ``weight`` column gives each row's frequency; by default each row counts once.
    """
    histogram = df.groupBy(*group_by, value_col).agg(
        (F.sum(weight) if weight else count("*")).alias("copies")
    )
    cumulative = with_running_totals(histogram, group_by, [value_col], ["copies"])

    def build_quantile_expr(quantile: Fraction) -> Column:
        reaches_quantile = (
            col("running_copies") * quantile.denominator
            >= col("group_copies") * quantile.numerator
        )
        return F.min(when(reaches_quantile, col(value_col)))

    quantile_exprs = [
        build_quantile_expr(quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    return cumulative.groupBy(*group_by).agg(
        F.sum("copies").alias("value_count"), *quantile_exprs
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every input partition first, so only the candidate rows of a skewed group are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [asc_nulls_last(column) for column in columns]
