"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def many_partitions(spark):
    """Force multiple partitions and shuffle joins so that small tables are processed like large ones."""
    overrides = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)
