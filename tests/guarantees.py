"""Brute-force checks for queries that have no single expected result.

Each check asserts the deterministic parts of a result and, where applicable, returns quality metrics for the rest.
"""

import numpy as np
import pyarrow as pa

from farehouse.models.anomalies import ANOMALY_THRESHOLD
from farehouse.sql import expand_fragments
from tests.comparison import connect_duckdb, strip_timezones


class _SqlRunner:
    """Run DuckDB queries against the raw tables and the ``result`` table."""

    def __init__(self, result: pa.Table, data_dir: str):
        self._connection = connect_duckdb(data_dir)
        self._connection.register("result", strip_timezones(result))

    def rows(self, sql: str) -> list[tuple]:
        return self._connection.sql(expand_fragments(sql)).fetchall()

    def value(self, sql: str):
        return self.rows(sql)[0][0]

    def assert_none(self, sql: str) -> None:
        assert self.rows(f"FROM ({sql}) LIMIT 3") == []

    def assert_same(self, actual_sql: str, expected_sql: str) -> None:
        self.assert_none(f"({actual_sql}) EXCEPT ALL ({expected_sql})")
        self.assert_none(f"({expected_sql}) EXCEPT ALL ({actual_sql})")


def check_distinct_counts(result: pa.Table, data_dir: str) -> None:
    runner = _SqlRunner(result, data_dir)
    exact_counts = runner.rows(
        """SELECT coalesce(file_month, 'all'), count(*), count(DISTINCT ({{trip_columns}})),
                  count(DISTINCT pulocationid || '>' || dolocationid)
           FROM {{filed_trips}} GROUP BY ROLLUP (file_month) ORDER BY 1"""
    )
    for actual, expected in zip(
        runner.rows("FROM result ORDER BY 1"), exact_counts, strict=True
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(actual[i] - expected[i]) <= max(0.05 * expected[i], 2) for i in (2, 3)
        )


def check_fare_quantiles(result: pa.Table, data_dir: str) -> None:
    runner = _SqlRunner(result, data_dir)
    groups = runner.rows(
        """SELECT year_month, borough, list_sort(list(fare_amount)) FROM {{borough_trips}}
           WHERE year_month IS NOT NULL AND fare_amount IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    )
    for actual, (month, borough, fares) in zip(
        runner.rows("FROM result ORDER BY 1, 2"), groups, strict=True
    ):
        assert actual[:3] == (month, borough, len(fares))
        for estimate, quantile in zip(actual[3:], (0.5, 0.9, 0.99)):
            ranks = np.flatnonzero(np.array(fares) == estimate) + 1
            assert np.abs(ranks - quantile * len(fares)).min() <= 0.002 * len(fares) + 1


def check_sample(result: pa.Table, data_dir: str) -> float:
    """Return the largest Kolmogorov-Smirnov distance between the sample and the full table, times sqrt(sample size)."""
    runner = _SqlRunner(result, data_dir)
    runner.assert_none("""SELECT * EXCLUDE (sample_weight) FROM result
           EXCEPT ALL SELECT file_month, {{trip_columns}} FROM {{filed_trips}}""")
    runner.assert_same(
        "SELECT file_month, payment_type, count(*), sample_weight FROM result GROUP BY ALL",
        "SELECT file_month, payment_type, (count(*) + 99) // 100 AS k, count(*) / k FROM {{filed_trips}} GROUP BY 1, 2",
    )
    ks_statistics = [
        runner.value(
            f"""WITH weights AS (SELECT {expression} AS x, sample_weight AS weight FROM result
                                 UNION ALL SELECT {expression}, -1 FROM trips)
                SELECT max(abs(gap)) / (SELECT count(*) FROM trips) * sqrt((SELECT count(*) FROM result))
                FROM (SELECT sum(weight) OVER (ORDER BY x) AS gap FROM weights)"""
        )
        for expression in ("fare_amount", "day(tpep_pickup_datetime)")
    ]
    return max(statistic or 0 for statistic in ks_statistics)


def check_durations(result: pa.Table, data_dir: str) -> float:
    """Return the mean absolute error relative to a baseline that predicts the median training duration."""
    runner = _SqlRunner(result, data_dir)
    feature_columns = "vendorid, tpep_pickup_datetime, pulocationid, dolocationid, passenger_count, trip_distance"
    valid_trips_sql = "FROM {{filed_trips}} WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100"
    runner.assert_same(
        f"SELECT {feature_columns}, duration_seconds FROM result",
        f"SELECT {feature_columns}, seconds {valid_trips_sql} AND (year_month < '2026-04') IS NOT TRUE",
    )
    runner.assert_none(
        "FROM result WHERE (isfinite(predicted_seconds) AND predicted_seconds > 0) IS NOT TRUE"
    )
    runner.assert_none(
        f"SELECT {feature_columns} FROM result GROUP BY ALL HAVING count(DISTINCT predicted_seconds) > 1"
    )
    median_sql = (
        f"(SELECT median(seconds) {valid_trips_sql} AND year_month < '2026-04')"
    )
    return runner.value(
        f"SELECT avg(abs(predicted_seconds - duration_seconds)) / avg(abs({median_sql} - duration_seconds)) FROM result"
    )


def check_tips(result: pa.Table, data_dir: str) -> tuple[float, float]:
    """Return the ROC AUC and the absolute difference between the mean predicted and observed tipping rates."""
    runner = _SqlRunner(result, data_dir)
    runner.assert_same(
        "SELECT * EXCLUDE (tip_probability) FROM result",
        """SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, fare_amount, tip_amount > 0
           FROM {{filed_trips}}
           WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL AND year_month >= '2026-04'""",
    )
    runner.assert_none(
        "FROM result WHERE (tip_probability BETWEEN 0 AND 1) IS NOT TRUE"
    )
    return runner.rows("""WITH ranked AS (
               SELECT *, sum((NOT tipped)::INT) OVER (ORDER BY tip_probability)
                         - sum((NOT tipped)::INT) OVER (PARTITION BY tip_probability) / 2 AS outscored
               FROM result)
           SELECT avg(outscored) FILTER (tipped) / count(*) FILTER (NOT tipped), abs(avg(tip_probability - tipped::INT))
           FROM ranked""")[0]


def check_forecast(result: pa.Table, data_dir: str) -> float:
    """Return the ratio of the forecast's squared error to the baseline's."""
    runner = _SqlRunner(result, data_dir)
    runner.assert_same(
        "SELECT * EXCLUDE (forecast_trips) FROM result",
        """WITH days AS (
               SELECT pulocationid, pickup_date, count(*) AS n FROM {{filed_trips}}
               WHERE pulocationid IS NOT NULL AND pickup_date BETWEEN '2026-04-06' AND '2026-05-31' GROUP BY ALL)
           SELECT pulocationid, DATE '2026-05-04' + ahead::INT, sum(if(pickup_date - DATE '2026-05-04' = ahead, n, 0)),
                  sum(if(pickup_date < '2026-05-04' AND isodow(pickup_date) = ahead % 7 + 1, n, 0)) / 4
           FROM days, range(28) horizon(ahead) GROUP BY pulocationid, ahead HAVING min(pickup_date) < '2026-05-04'""",
    )
    runner.assert_none(
        "FROM result WHERE (isfinite(forecast_trips) AND forecast_trips >= 0) IS NOT TRUE"
    )
    return runner.value(
        "SELECT sum((forecast_trips - actual_trips) ** 2) / sum((baseline_trips - actual_trips) ** 2) FROM result"
    )


def check_clusters(result: pa.Table, data_dir: str) -> float | None:
    """Return the ratio of the within-cluster sum of squares to the total sum of squares."""
    hourly_counts_sql = ", ".join(
        f"count(*) FILTER (hour(tpep_pickup_datetime) = {hour})" for hour in range(24)
    )
    zones = _SqlRunner(result, data_dir).rows(
        f"""SELECT pulocationid, count(*), [{hourly_counts_sql}] FROM trips
            WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
            GROUP BY 1 HAVING count(*) >= 30 ORDER BY 1"""
    )
    ids, counts, labels, distances = (
        column.to_numpy() for column in result.sort_by("pulocationid").columns
    )
    assert list(zip(ids, counts)) == [row[:2] for row in zones]
    if not zones:
        return None
    profiles = np.array([row[2] for row in zones]) / counts[:, None]
    assert len(set(labels)) == min(4, len(np.unique(profiles, axis=0)))
    for label in set(labels):
        centroid_distances = np.linalg.norm(
            profiles - profiles[labels == label].mean(axis=0), axis=1
        )
        assert label == ids[labels == label].min()
        np.testing.assert_allclose(
            distances[labels == label], centroid_distances[labels == label], atol=1e-12
        )
        assert (distances <= centroid_distances + 0.01).all()
    return (distances**2).sum() / max(
        ((profiles - profiles.mean(axis=0)) ** 2).sum(), 1e-12
    )


def check_communities(result: pa.Table, data_dir: str) -> tuple[float, float]:
    """Return the modularity of the detected communities and of a baseline grouping by borough."""
    runner = _SqlRunner(result, data_dir)
    edges_sql = """(SELECT unnest([pulocationid, dolocationid]) AS one, unnest([dolocationid, pulocationid]) AS other
                FROM trips WHERE pulocationid <> dolocationid)"""
    runner.assert_same(
        "SELECT location_id, link_count FROM result",
        f"SELECT one, count(*) FROM {edges_sql} GROUP BY one",
    )
    runner.assert_same(
        "SELECT DISTINCT community_id, community_size FROM result",
        "SELECT min(location_id), count(*) FROM result GROUP BY community_id",
    )

    def compute_modularity(label_sql: str) -> float:
        return runner.value(
            f"""WITH labels AS (SELECT location_id, [{label_sql}] AS label FROM result), groups AS (
                    SELECT count(*) FILTER (a.label = b.label) AS inside, count(*) AS ends, sum(ends) OVER () AS total
                    FROM {edges_sql} JOIN labels a ON a.location_id = one JOIN labels b ON b.location_id = other
                    GROUP BY a.label)
                SELECT sum(inside / total - (ends / total) ** 2) FROM groups"""
        )

    borough_sql = "(SELECT min(lower(trim(borough, ' '))) FROM zone_lookup WHERE locationid = location_id)"
    return compute_modularity("community_id"), compute_modularity(borough_sql)


def check_anomalies(result: pa.Table, data_dir: str) -> float:
    """Return the fraction of trips flagged as anomalies."""
    runner = _SqlRunner(result, data_dir)
    runner.assert_same("SELECT {{trip_columns}}, file_path FROM result", "FROM trips")
    runner.assert_none(
        "FROM result WHERE (isfinite(anomaly_score) AND anomaly_score >= 0) IS NOT TRUE"
    )
    runner.assert_none("FROM result WHERE is_anomaly AND main_reason IS NULL")
    return runner.value("SELECT avg(is_anomaly::INT) FROM result")


def check_audit_scores(result: pa.Table, data_dir: str) -> float:
    """Return the ROC AUC: the probability that a trip that failed its audit scores higher than one that passed."""
    runner = _SqlRunner(result, data_dir)
    runner.assert_same(
        "SELECT audit_id, {{trip_columns}}, finding FROM result", "FROM audited_trips"
    )
    runner.assert_none(
        "FROM result WHERE (isfinite(anomaly_score) AND anomaly_score >= 0) IS NOT TRUE"
    )
    return runner.value(
        """SELECT avg((bad.anomaly_score > sound.anomaly_score)::INT)
           FROM result bad, result sound WHERE bad.finding <> 'ok' AND sound.finding = 'ok'"""
    )


def check_thresholds(result: pa.Table, data_dir: str) -> tuple[float, float]:
    """Return the lower of the meter fault and fraud recalls, and the false alarm rate, at the default threshold."""
    runner = _SqlRunner(result, data_dir)
    audit_counts = dict(
        runner.rows("SELECT finding, count(*) FROM audited_trips GROUP BY finding")
    )
    rate_columns = {
        "meter_fault": "meter_fault_recall",
        "fraud": "fraud_recall",
        "ok": "false_alarm_rate",
    }
    rows_by_threshold = {
        row["threshold"]: row for row in result.sort_by("threshold").to_pylist()
    }
    for row in rows_by_threshold.values():
        flagged = {
            finding: round((row[column] or 0) * audit_counts.get(finding, 0))
            for finding, column in rate_columns.items()
        }
        assert row["flagged_audits"] == sum(flagged.values())
        assert (
            round((row["precision"] or 0) * row["flagged_audits"])
            == flagged["meter_fault"] + flagged["fraud"]
        )
    assert (
        np.diff([row["flagged_audits"] for row in rows_by_threshold.values()]) <= 0
    ).all()
    default_row = rows_by_threshold[ANOMALY_THRESHOLD]
    return (
        min(default_row["meter_fault_recall"] or 0, default_row["fraud_recall"] or 0),
        default_row["false_alarm_rate"],
    )


def check_streamed_bronze(result: pa.Table, data_dir: str) -> None:
    runner = _SqlRunner(result, data_dir)
    runner.assert_same(
        "SELECT * EXCLUDE (ingestion_date) FROM result WHERE ingestion_date IS NOT NULL",
        "SELECT {{trip_columns}}, year, month FROM {{filed_trips}}",
    )
    assert result.num_rows == runner.value("SELECT count(*) FROM trips")


CHECKS = {
    "anomaly_threshold_report": check_thresholds,
    "approx_distinct_counts": check_distinct_counts,
    "approx_fare_quantiles": check_fare_quantiles,
    "audited_trip_scores": check_audit_scores,
    "stratified_trip_sample": check_sample,
    "stream_bronze_trips": check_streamed_bronze,
    "tip_propensity_model": check_tips,
    "trip_anomaly_scores": check_anomalies,
    "trip_duration_model": check_durations,
    "zone_communities": check_communities,
    "zone_demand_forecast": check_forecast,
    "zone_profile_clusters": check_clusters,
}
