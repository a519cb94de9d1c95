"""Predict which card trips get a tip. Cash tips are not recorded, so other payment types are excluded."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farehouse.functions.predicates import all_not_null
from farehouse.functions.times import load_timestamp
from farehouse.models.linear import (
    LinearModel,
    piecewise_linear_features,
    one_hot_features,
)
from farehouse.schemas import CARD_PAYMENT, PICKUP_TIME, ROUTE

# Model inputs, binned to keep cardinality low, and the features derived from them.
INPUTS = {
    "log_fare": "rint(ln(least(fare_amount, 500D) + 1) * 4) / 4",
    "hour_no": f"hour({PICKUP_TIME})",
    "riders": "least(greatest(coalesce(passenger_count, 1), 0), 9)",
}
FEATURES = (
    *piecewise_linear_features("log_fare", [3.0, 4.0]),
    *one_hot_features("hour_no", range(24)),
    "riders",
)

# ID columns that get a per-value effect, and the regularisation strength that shrinks each towards zero.
EFFECT_PRIORS = {"vendorid": 1, "pulocationid": 10}


def predict_tips(trips: DataFrame, train_before: datetime) -> DataFrame:
    """Train a logistic regression on card trips picked up before ``train_before`` and score the later ones."""
    card_trips = (
        trips.filter(f"payment_type = {CARD_PAYMENT} AND fare_amount > 0")
        .filter(all_not_null("tip_amount", PICKUP_TIME))
        .selectExpr(
            "vendorid",
            PICKUP_TIME,
            *ROUTE,
            "fare_amount",
            "passenger_count",
            "tip_amount > 0 AS tipped",
        )
    )
    is_train = col(PICKUP_TIME) < load_timestamp(train_before)
    train_df = card_trips.filter(is_train).withColumn(
        "label", col("tipped").cast("double")
    )
    model = LinearModel("binomial", INPUTS, FEATURES, EFFECT_PRIORS).fit(train_df)
    return (
        model.apply(card_trips.filter(~is_train))
        .drop("passenger_count")
        .withColumnRenamed("mean", "tip_probability")
    )
