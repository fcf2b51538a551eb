"""Spark session creation and configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch exceeds the default of 100 entries, forcing a full recompile each batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_settings_lock = threading.RLock()


def get_or_create_session(
    name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The defaults set here do not affect the library's results."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
