"""Archives trips older than the retention period and purges them from the warehouse."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull, lit

from farehouse.bronze.retention import is_expired, record_cutoff
from farehouse.functions.money import exact_sum
from farehouse.schemas import MONTH_PARTITIONS
from farehouse.session import run_concurrently
from farehouse.sinks.layout import rebalance_for_write, partitions_in
from farehouse.sinks.table import Table


def purge_trips(
    bronze: Table, derived_tables: Mapping[str, Table], archive: Table, cutoff: datetime
) -> DataFrame:
    """Archive expired bronze trips, exclude them from future loads, and delete them from bronze and ``derived_tables``.

    Only partitions containing expired trips are rewritten. Rows already archived are not appended again, so
    the purge is idempotent and safe to rerun after an interruption. Returns the row counts before and after,
    and the remaining total fare, per layer and month.
    """
    expired = is_expired(cutoff)
    layers = {"bronze": bronze, **derived_tables}
    before = {
        name: table.read()
        for name, table in (layers | {"archive": archive}).items()
        if table.exists()
    }
    partition_scans = [
        partial(partitions_in, before[name].filter(expired), MONTH_PARTITIONS)
        for name in layers
    ]
    affected_months = dict(zip(layers, run_concurrently(bronze.spark, partition_scans)))

    trips_to_archive = bronze.read_partitions(affected_months["bronze"]).filter(expired)
    if archive.exists():
        trips_to_archive = trips_to_archive.exceptAll(
            archive.read_partitions(affected_months["bronze"]).select(
                *trips_to_archive.columns
            )
        )
    if affected_months["bronze"] or not archive.exists():
        archive.append(
            rebalance_for_write(trips_to_archive, MONTH_PARTITIONS), MONTH_PARTITIONS
        )
    record_cutoff(bronze, cutoff)

    def purge_layer(name: str) -> None:
        table = layers[name]
        retained_trips = table.read_partitions(affected_months[name]).filter(~expired)
        table.overwrite_partitions(
            retained_trips,
            MONTH_PARTITIONS,
            also_clear=affected_months[name],
            properties=table.properties(),
        )

    run_concurrently(
        bronze.spark,
        [partial(purge_layer, name) for name in layers if affected_months[name]],
    )
    return _build_purge_report(
        before,
        {name: table.read() for name, table in (layers | {"archive": archive}).items()},
    )


def _build_purge_report(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    def union_layers(layers: Mapping[str, DataFrame], *columns: str) -> DataFrame:
        layer_dfs = (
            df.select(lit(name).alias("layer"), *MONTH_PARTITIONS, *columns)
            for name, df in layers.items()
        )
        return reduce(DataFrame.union, layer_dfs)

    after_df = union_layers(after, "fare_amount").withColumn("stays", lit(True))
    grouped = after_df.unionByName(
        union_layers(before), allowMissingColumns=True
    ).groupBy("layer", *MONTH_PARTITIONS)
    count_exprs = count_if(isnull("stays")).alias("rows_before"), count("stays").alias(
        "rows_after"
    )
    return grouped.agg(*count_exprs, exact_sum("fare_amount").alias("fare_after"))
