"""Tests for SparkSession defaults, required configuration and concurrent jobs."""

import pytest

from shiftledger import session


def test_defaults_do_not_override_user_config(spark):
    user_session = spark.newSession()
    codec_key = "spark.sql.parquet.compression.codec"
    user_session.conf.set(codec_key, "gzip")
    session.apply_defaults(user_session)
    assert {
        key: user_session.conf.get(key) for key in session.RUNTIME_DEFAULTS
    } == session.RUNTIME_DEFAULTS | {codec_key: "gzip"}


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(spark)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark,
            lambda divisor: counts.append(spark.range(6 // divisor).count()),
            [0, 2, 3],
        )
    assert sorted(counts) == [2, 3]
