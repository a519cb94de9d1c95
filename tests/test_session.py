"""Tests for scratch directory resolution and Spark session configuration."""

from unittest.mock import Mock

import pytest

from farehouse.session import configure, get_shared_dir


def make_mock_cluster_session(settings: dict[str, str]) -> Mock:
    session = Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_cluster_session({}))


def test_configure_forces_utc_and_preserves_user_tuning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.files.openCostInBytes") == "8m"
