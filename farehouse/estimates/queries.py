"""Estimation queries over a directory of raw tables. Output tables are written to shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.estimates import sampling, sketches
from farehouse.sinks.warehouse import create_scratch_table
from farehouse.sources.raw import RawTables


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per file month, and estimate distinct trips and routes from the stored sketches."""
    sketch_table = create_scratch_table(spark)
    sketches.update_month_sketches(RawTables(spark, data_dir).trips, sketch_table)
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper fare quantiles per pickup month and borough."""
    raw = RawTables(spark, data_dir)
    return sketches.estimate_fare_quantiles(raw.trips, raw.zone_lookup)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of trips with a non-null route."""
    return sketches.find_frequent_routes(RawTables(spark, data_dir).trips)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a weighted one-percent sample of the trips as Parquet, and return it."""
    sample_table = create_scratch_table(spark)
    sampling.write_sample(RawTables(spark, data_dir).trips, sample_table)
    return sample_table.read()
