"""Predict trip duration from features available at pickup."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, greatest, isnull, least, lit, log

from farehouse.functions.predicates import (
    PLAUSIBLE_DURATION_RANGE_SECONDS,
    is_plausible_ride,
)
from farehouse.functions.times import duration_seconds, load_timestamp
from farehouse.models.linear import (
    LinearModel,
    piecewise_linear_features,
    one_hot_features,
)
from farehouse.schemas import PICKUP_TIME, ROUTE

# Model inputs, bucketed so that trips aggregate into few groups, and the features derived from them.
INPUTS = {
    "log_miles": "rint(ln(trip_distance + 0.25D) * 25) / 25",
    "hour_no": f"hour({PICKUP_TIME})",
    "weekend": f"weekday({PICKUP_TIME}) >= 5",
}
FEATURES = (
    *piecewise_linear_features("log_miles", [-0.5, 0.5, 1.5, 2.5]),
    *one_hot_features("hour_no", range(24)),
    *(f"weekend AND hour_no DIV 3 = {bucket}" for bucket in range(8)),
)

# Shrinkage prior: a zone with about this many trips has its effect shrunk by half.
ZONE_PRIOR = 15


def predict_durations(trips: DataFrame, train_before: datetime) -> DataFrame:
    """Train on plausible rides picked up before ``train_before`` and score the remaining plausible rides.

    Distance, time of week and both zones have multiplicative effects, so the model is linear in log duration.
    It therefore predicts the typical rather than the mean duration, which suits absolute error metrics.
    """
    input_columns = (
        "vendorid",
        PICKUP_TIME,
        *ROUTE,
        "passenger_count",
        "trip_distance",
    )
    rides = trips.filter(is_plausible_ride()).select(
        *input_columns, duration_seconds().alias("duration_seconds")
    )
    is_training = col(PICKUP_TIME) < load_timestamp(train_before)
    training_data = rides.filter(is_training).withColumn(
        "label", log("duration_seconds")
    )
    model = LinearModel(
        "gaussian", INPUTS, FEATURES, dict.fromkeys(ROUTE, ZONE_PRIOR)
    ).fit(training_data)
    min_seconds, max_seconds = PLAUSIBLE_DURATION_RANGE_SECONDS
    scored = model.apply(rides.filter(~is_training | isnull(PICKUP_TIME)))
    predicted_seconds = least(greatest(exp("mean"), lit(min_seconds)), lit(max_seconds))
    return scored.withColumn("predicted_seconds", predicted_seconds).drop("mean")
