"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def many_tasks(spark):
    """Return a session fixed at 32 shuffle partitions to expose partition skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
