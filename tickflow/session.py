"""SparkSession defaults and configuration helpers. The library also runs on any existing session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS_LOCK = threading.RLock()


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Build a SparkSession for the CLI. Master and resource settings come from ``spark-submit`` or ``conf``."""
    settings = {"spark.sql.session.timeZone": "UTC", **(conf or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Check whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply only the settings that are not already configured on the session."""
    with _SETTINGS_LOCK:
        missing_settings = {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        }
        with temporarily(spark, missing_settings):
            yield
