"""Manages the retention cutoff for bronze trips. The cutoff is stored in a side table so it survives rebuilds."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from farehouse.functions.paths import partition_label
from farehouse.functions.times import month_label, load_timestamp, resolve_timestamp
from farehouse.schemas import PICKUP_TIME
from farehouse.session import create_small_df
from farehouse.sinks.table import Table


def is_expired(cutoff: datetime) -> Column:
    """Match trips picked up before ``cutoff``. If pickup time is null, check whether the file month ended by then."""
    return coalesce(
        col(PICKUP_TIME) < load_timestamp(cutoff),
        partition_label() < month_label(load_timestamp(cutoff)),
    )


def retention_cutoff(bronze: Table) -> datetime | None:
    """Return the table's latest purge cutoff, or None if none is recorded."""
    cutoff_iso = bronze.side_table("retention").properties().get("cutoff")
    return datetime.fromisoformat(cutoff_iso) if cutoff_iso else None


def record_cutoff(bronze: Table, cutoff: datetime) -> None:
    """Persist ``cutoff`` so future loads exclude older trips. No-op unless it advances the current cutoff."""
    cutoff = resolve_timestamp(cutoff)
    current_cutoff = retention_cutoff(bronze)
    if current_cutoff is None or current_cutoff < cutoff:
        cutoff_df = create_small_df(
            bronze.spark,
            [(cutoff, resolve_timestamp())],
            "cutoff timestamp, recorded_at timestamp",
        )
        bronze.side_table("retention").append(
            cutoff_df, properties={"cutoff": cutoff.isoformat()}
        )


def filter_retained_rows(df: DataFrame, bronze: Table) -> DataFrame:
    """Drop rows older than the retention cutoff of ``bronze``. Requires ``year`` and ``month`` columns."""
    cutoff = retention_cutoff(bronze)
    return df.filter(~is_expired(cutoff)) if cutoff else df
