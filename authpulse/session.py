"""Build a Spark session with the configuration that the jobs are tuned for."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import SparkSession

# Results never depend on these settings, so any other session works too.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sketches are aggregated per payer and month; the default of 128 groups would force sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("authpulse").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def current_session_time(spark: SparkSession) -> datetime:
    """The present second in ``spark.sql.session.timeZone``, the zone that the data's times are taken to be in."""
    return (
        spark.sql("SELECT localtimestamp() FROM VALUES (1)")
        .first()[0]
        .replace(microsecond=0)
    )
