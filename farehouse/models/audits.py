"""Evaluate anomaly scores against audit findings to guide threshold selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

THRESHOLDS = (2, 3, 4, 5, 6, 8, 10, 15, 20)


def evaluate_thresholds(
    audits: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute the flagged count, precision, recall and false alarm rate over closed audits for each threshold.

    ``audits`` has an ``anomaly_score`` and a ``finding``, which is null for open cases. A trip audited twice counts
    twice, and rates with a zero denominator are null. Audits are driven by complaints, so selection bias inflates
    ``precision`` relative to all trips; the recalls and the false alarm rate are unaffected.
    """
    finding = col("finding")

    def build_metrics(threshold: float) -> Column:
        is_flagged = col("anomaly_score") >= threshold
        return struct(
            lit(float(threshold)).alias("threshold"),
            count_if(is_flagged).alias("flagged_audits"),
            _conditional_rate(finding != "ok", among=is_flagged).alias("precision"),
            _conditional_rate(is_flagged, among=finding == "meter_fault").alias(
                "meter_fault_recall"
            ),
            _conditional_rate(is_flagged, among=finding == "fraud").alias(
                "fraud_recall"
            ),
            _conditional_rate(is_flagged, among=finding == "ok").alias(
                "false_alarm_rate"
            ),
        )

    closed_audits = audits.filter(finding.isNotNull())
    return closed_audits.agg(
        array(*map(build_metrics, thresholds)).alias("rows")
    ).select(inline("rows"))


def _conditional_rate(condition: Column, among: Column) -> Column:
    return try_divide(count_if(condition & among), count_if(among))
