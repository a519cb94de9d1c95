"""Queries that train and apply the models on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.defaults import FIRST_FORECAST_DAY, TRAIN_BEFORE
from farehouse.models.anomalies import score_anomalies
from farehouse.models.audits import evaluate_thresholds
from farehouse.models.durations import predict_durations
from farehouse.models.forecast import forecast_pickups
from farehouse.models.tariffs import fit_tariffs
from farehouse.models.tips import predict_tips
from farehouse.models.zone_types import cluster_zones
from farehouse.sources.raw import RawTables


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, price per mile and price per minute for each rate code."""
    return fit_tariffs(RawTables(spark, data_dir).trips)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on trips before the cutoff and return actual and predicted durations for later trips."""
    return predict_durations(RawTables(spark, data_dir).trips, TRAIN_BEFORE)


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on card trips before the cutoff and predict the tip probability for later card trips."""
    return predict_tips(RawTables(spark, data_dir).trips, TRAIN_BEFORE)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily pickups per zone, alongside the actual counts."""
    return forecast_pickups(RawTables(spark, data_dir).trips, FIRST_FORECAST_DAY)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their time-of-day pickup profile."""
    return cluster_zones(RawTables(spark, data_dir).trips)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for meter faults or fraud and report its most anomalous feature."""
    return score_anomalies(RawTables(spark, data_dir).trips)


def audited_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an anomaly score to each audit, using statistics from the raw trips. Findings are not used for training."""
    raw = RawTables(spark, data_dir)
    return score_anomalies(raw.audited_trips, learn_from=raw.trips)


def anomaly_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and false alarm rate against audit findings for each anomaly score threshold."""
    return evaluate_thresholds(audited_trip_scores(spark, data_dir))
