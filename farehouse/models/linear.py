"""Generalised linear models fitted on pre-aggregated trips and applied as a column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, least, lit

from farehouse.operators.lookup import Lookup
from farehouse.session import checkpoint, materialize, materialize_with_metrics

# SQL expressions per family: the mean as a function of ``score``, and the variance as a function of ``mean``.
INVERSE_LINKS = {"gaussian": "score", "binomial": "1 / (1 + exp(-score))"}
VARIANCE_FUNCTIONS = {"gaussian": "1D", "binomial": "mean * (1 - mean)"}

# Ridge penalty in units of trips: enough to keep the coefficient of an unobserved feature at zero.
PENALTY_TRIPS = 0.2

# Maximum score change per Newton step. Steps larger than about 2 can overshoot on the logistic curve.
MAX_STEP = 1.5

# The effects have converged when an iteration improves the log-likelihood per trip by less than this.
TOLERANCE = 1e-4


@dataclass
class LinearModel:
    """A generalised linear model over ``features`` of bucketed ``inputs``, plus per-id effects.

    ``inputs`` maps names to low-cardinality SQL expressions over trip columns, and ``features`` are SQL
    expressions over those names. ``id_priors`` maps each id column to how strongly its effects are shrunk
    towards 0. Trips are pre-aggregated by inputs and ids, so fitting scans them only once.
    """

    family: str
    inputs: Mapping[str, str]
    features: Sequence[str]
    id_priors: Mapping[str, float]
    formula: str = "0D"
    intercept: float = 0.0
    effects: dict[str, Lookup] = field(default_factory=dict)

    def fit(self, training_data: DataFrame) -> "LinearModel":
        """Fit the feature coefficients to ``label``, then update the id effects and intercept until convergence.

        Every trip has full weight. If the training data is empty, the score stays 0.
        """
        aggregated = (
            self._with_inputs(training_data)
            .groupBy(*self.inputs, *self.id_priors)
            .agg(avg("label").alias("label"), count("*").alias("weight"))
        )
        aggregated, metrics = materialize_with_metrics(
            aggregated, checkpoint, trips=F.sum("weight")
        )
        if metrics["trips"]:
            self.formula, gain = self._fit_features(aggregated), math.inf
            while gain > TOLERANCE * metrics["trips"]:
                gain = sum(
                    self._refit_effects(aggregated, column, prior)
                    for column, prior in self.id_priors.items()
                )
        return self

    def apply(self, trips: DataFrame) -> DataFrame:
        """Add the predicted ``mean`` of the label."""
        return self._with_mean(self._with_inputs(trips)).select(*trips.columns, "mean")

    def _fit_features(self, aggregated: DataFrame) -> str:
        """Fit the feature coefficients with Spark ML and return the linear predictor as a SQL expression."""
        by_inputs = aggregated.groupBy(*self.inputs).agg(
            expr("sum(weight * label) / sum(weight) AS label"),
            F.sum("weight").alias("weight"),
        )
        feature_vector = array_to_vector(
            expr(f"array({', '.join(map(_cast_to_double, self.features))})")
        ).alias("features")
        training_data, metrics = materialize_with_metrics(
            by_inputs.select(feature_vector, "label", "weight"),
            checkpoint,
            weight=F.sum("weight"),
        )
        penalty = PENALTY_TRIPS / metrics["weight"]
        estimator = GeneralizedLinearRegression(
            family=self.family, weightCol="weight", regParam=penalty, tol=1e-3
        )
        model = estimator.fit(training_data)
        terms = [
            f"{coefficient:.9e} * {_cast_to_double(sql)}"
            for coefficient, sql in zip(model.coefficients, self.features)
        ]
        return " + ".join([f"{model.intercept:.9e}", *terms])

    def _refit_effects(self, aggregated: DataFrame, column: str, prior: float) -> float:
        """Take one joint Newton step on a column's effects and the intercept. Return the expected log-likelihood gain.

        The effects are coupled only through the intercept, so the step needs just a few sums over the ids. They
        are stored in a lookup table because id cardinality may be too high for a feature vector.
        """
        effect_sql = (
            f"coalesce(max({column}_effect), 0D)" if column in self.effects else "0D"
        )
        id_stats = (
            self._with_mean(aggregated)
            .groupBy(column)
            .agg(
                expr(f"{effect_sql} AS effect"),
                expr("sum(weight * (label - mean)) AS residual"),
                expr(f"sum(weight * {VARIANCE_FUNCTIONS[self.family]}) AS curvature"),
            )
            .withColumn(
                "freedom", expr(f"IF({column} IS NULL, 0D, 1 / (curvature + {prior}))")
            )
            .withColumn("pull", expr(f"residual - {prior} * effect"))
        )
        id_stats, metrics = materialize_with_metrics(
            id_stats,
            materialize,
            pull=expr("sum(residual - curvature * freedom * pull)"),
            curvature=expr("sum(curvature * (1 - curvature * freedom))"),
            gain=expr("sum(freedom * pull * pull)"),
        )
        intercept_step = max(
            -MAX_STEP,
            min(metrics["pull"] / (metrics["curvature"] + PENALTY_TRIPS), MAX_STEP),
        )
        score_step = (
            col("freedom") * (col("pull") - col("curvature") * intercept_step)
            + intercept_step
        )
        effect_step = (
            greatest(least(score_step, lit(MAX_STEP)), lit(-MAX_STEP)) - intercept_step
        )
        self.effects[column] = Lookup(
            id_stats.select(
                column, F.round(col("effect") + effect_step, 9).alias("effect")
            ),
            column,
        )
        self.intercept += intercept_step
        return (metrics["gain"] + metrics["pull"] * intercept_step) / 2

    def _with_inputs(self, trips: DataFrame) -> DataFrame:
        return trips.withColumns({name: expr(sql) for name, sql in self.inputs.items()})

    def _with_mean(self, df: DataFrame) -> DataFrame:
        for column, effects in self.effects.items():
            df = effects.attach(df, column, {f"{column}_effect": "effect"})
        effects = [f"coalesce({column}_effect, 0D)" for column in self.effects]
        score_sql = " + ".join([self.formula, f"{self.intercept:.9e}", *effects])
        return df.withColumn("score", expr(score_sql)).withColumn(
            "mean", expr(INVERSE_LINKS[self.family])
        )


def _cast_to_double(feature: str) -> str:
    return f"coalesce(CAST({feature} AS DOUBLE), 0D)"


def piecewise_linear_features(column: str, knots: Sequence[float]) -> list[str]:
    """Return SQL features for a linear spline in ``column`` with the given knots."""
    return [column, *(f"greatest({column} - ({knot}), 0D)" for knot in knots)]


def one_hot_features(column: str, values: Sequence[int]) -> list[str]:
    """Return one SQL indicator feature per value."""
    return [f"{column} = {value}" for value in values]
