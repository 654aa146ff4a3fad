"""SparkSession helpers and default configuration for ginigrid jobs."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Results do not depend on these settings, and the library never modifies a running session.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Precedence is ``settings``, then ``spark-submit``, then defaults.

    Omit ``master`` to use the value from ``spark-submit``.
    """
    overrides = [
        *(settings or {}).items(),
        *([("spark.master", master)] if master else []),
    ]
    # The spark-submit configuration is only available after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName("ginigrid").getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config, overridden by ``settings``. ``spark`` is unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session
