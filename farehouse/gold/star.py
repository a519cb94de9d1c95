"""The star schema: four dimensions and a narrow fact table that references them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from farehouse.functions.times import hour_key
from farehouse.gold.dimensions import (
    CODE_COLUMNS,
    UNKNOWN_KEY,
    build_code_dimension,
    count_code_usage,
    datetime_dimension,
    zone_dimension,
)
from farehouse.operators.lookup import Lookup
from farehouse.quality.gates import require_resolvable, require_unique
from farehouse.schemas import DROPOFF_TIME, PICKUP_TIME
from farehouse.session import run_concurrently
from farehouse.sinks.table import Audit
from farehouse.sinks.warehouse import Warehouse

FACT = "gold.fact_trips_star"

# Maps each (dimension table, primary key) to the fact table's foreign key columns.
FOREIGN_KEYS = {
    ("gold.dim_datetime", "datetime_key"): (
        "pickup_datetime_key",
        "dropoff_datetime_key",
    ),
    ("gold.dim_zone", "zone_sk"): ("pickup_zone_sk", "dropoff_zone_sk"),
    ("gold.dim_rate_code", "code_sk"): ("rate_code_sk",),
    ("gold.dim_payment_type", "code_sk"): ("payment_type_sk",),
}
MEASURES = (
    "vendorid",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def build_zone_dimension(history: DataFrame, warehouse: Warehouse) -> None:
    """Create or replace ``gold.dim_zone`` from the silver zone history."""
    audit = partial(require_unique, key="location_id", what="the current zones")
    warehouse.table("gold.dim_zone").replace(zone_dimension(history), audit=audit)


def build_datetime_dimension(trips: DataFrame, warehouse: Warehouse) -> None:
    """Create or replace ``gold.dim_datetime``."""
    warehouse.table("gold.dim_datetime").replace(datetime_dimension(trips))


def build_code_dimensions(trips: DataFrame, warehouse: Warehouse) -> None:
    """Create or replace ``gold.dim_rate_code`` and ``gold.dim_payment_type``."""
    code_counts = count_code_usage(trips)

    def write_dimension(name: str) -> None:
        warehouse.table(f"gold.dim_{name}").replace(
            build_code_dimension(code_counts, CODE_COLUMNS[name])
        )

    run_concurrently(
        warehouse.spark, [partial(write_dimension, name) for name in CODE_COLUMNS]
    )


def build_star_fact(
    trips: DataFrame,
    zones: DataFrame,
    rate_codes: DataFrame,
    payment_types: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Return one row per trip with its six foreign keys (-1 if null or unmatched), measures and ``extra_columns``.

    Datetime keys are derived directly from the timestamps, so they need no join.
    """
    zone_lookup, rate_code_lookup, payment_type_lookup = run_concurrently(
        trips.sparkSession,
        [
            partial(Lookup, zones.select("location_id", "zone_sk"), "location_id"),
            partial(Lookup, rate_codes.select("code", "code_sk"), "code"),
            partial(Lookup, payment_types.select("code", "code_sk"), "code"),
        ],
    )
    fact = trips.withColumn("pickup_datetime_key", hour_key(PICKUP_TIME))
    fact = fact.withColumn("dropoff_datetime_key", hour_key(DROPOFF_TIME))
    fact = rate_code_lookup.attach(fact, "ratecodeid", {"rate_code_sk": "code_sk"})
    fact = payment_type_lookup.attach(
        fact, "payment_type", {"payment_type_sk": "code_sk"}
    )
    fact = zone_lookup.attach_each(
        fact,
        pulocationid={"pickup_zone_sk": "zone_sk"},
        dolocationid={"dropoff_zone_sk": "zone_sk"},
    )
    keys = [
        coalesce(key, lit(UNKNOWN_KEY)).alias(key)
        for columns in FOREIGN_KEYS.values()
        for key in columns
    ]
    return fact.select(*keys, *MEASURES, *extra_columns)


def build_fact_with_key_audit(
    trips: DataFrame, warehouse: Warehouse, *extra_columns: str
) -> tuple[DataFrame, Audit]:
    """Build fact rows from the stored dimensions, and an audit that each foreign key matches exactly one row."""
    tables = {
        table_name: warehouse.table(table_name).read() for table_name, _ in FOREIGN_KEYS
    }
    dimensions = (tables[f"gold.dim_{name}"] for name in ("zone", *CODE_COLUMNS))
    targets = {
        columns: tables[table_name].select(key)
        for (table_name, key), columns in FOREIGN_KEYS.items()
    }
    return build_star_fact(trips, *dimensions, *extra_columns), partial(
        require_resolvable, targets=targets, exempt=UNKNOWN_KEY
    )


def build_star(trips: DataFrame, history: DataFrame, warehouse: Warehouse) -> None:
    """Write the dimensions and ``gold.fact_trips_star``, numbering all keys anew.

    The fact is published only if each of its keys finds exactly one dimension row.
    """
    run_concurrently(
        warehouse.spark,
        [
            partial(build_zone_dimension, history, warehouse),
            partial(build_datetime_dimension, trips, warehouse),
            partial(build_code_dimensions, trips, warehouse),
        ],
    )
    fact, foreign_key_audit = build_fact_with_key_audit(trips, warehouse)
    warehouse.table(FACT).replace(fact, audit=foreign_key_audit)
