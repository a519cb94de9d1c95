"""Incremental updates to the cleaned trips and quarantine tables as new trips and zones arrive."""

from pyspark.sql.functions import lit

from farehouse.schemas import MONTH_PARTITIONS
from farehouse.silver.trips import with_reject_reason
from farehouse.sinks.following import SOURCE_VERSION, get_backlog
from farehouse.sinks.table import Table


def update_cleaned_trips(
    source: Table, zone_history: Table, cleaned: Table, quarantine: Table
) -> None:
    """Validate new trips from ``source`` and revalidate quarantined trips, which a new zone may have made valid.

    Valid trips are appended to ``cleaned`` with the run number in ``loaded_run``. That write commits last and records
    the matching quarantine version, so a run that fails between the two writes is retried with the same input.
    """
    stored_properties = cleaned.properties()
    backlog = get_backlog(source, cleaned)
    input_versions = {
        SOURCE_VERSION: backlog.version,
        "zones_version": zone_history.version(),
    }
    if input_versions.items() <= stored_properties.items():
        return

    trips = source.read_parts(backlog.parts)
    if "quarantine_version" in stored_properties:
        quarantined_trips = quarantine.read(
            stored_properties["quarantine_version"]
        ).filter(~source.layout().selects(backlog.stale))
        trips = trips.unionByName(
            quarantined_trips.drop("reject_reason"), allowMissingColumns=True
        )
    checked_trips = with_reject_reason(
        trips, zone_history.read().selectExpr("location_id AS locationid")
    )
    # Rows come directly from month-partitioned files, so no repartition is needed. The next run compacts the output files.
    quarantine.replace(
        checked_trips.filter("reject_reason IS NOT NULL"), MONTH_PARTITIONS
    )

    run_number = int(stored_properties.get("run", 0)) + 1
    valid_trips = (
        checked_trips.filter("reject_reason IS NULL")
        .drop("reject_reason")
        .withColumn("loaded_run", lit(run_number))
    )
    properties = input_versions | {
        "quarantine_version": quarantine.version(),
        "run": str(run_number),
    }
    cleaned.append(
        valid_trips, MONTH_PARTITIONS, also_clear=backlog.stale, properties=properties
    )
