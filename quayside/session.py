"""SparkSession setup and helpers for storing intermediate results in the shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-session class loaders would force every streaming query to recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression costs more than planning a short query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "quayside",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Check whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is accessible to all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a temporary directory.
    """
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    # Spark Connect sessions have no SparkContext. The server reads the setting from its own configuration.
    sc = getattr(spark, "sparkContext", None)
    if (
        sc is not None
        and sc.getCheckpointDir() is None
        and (configured_dir or is_local_mode(spark))
    ):
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quayside-"))
    checkpoint_dir = configured_dir or (sc and sc.getCheckpointDir())
    if not checkpoint_dir:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that all consumers read the same data, even after executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Return the result of `materialize` and the named aggregates, observed in the same pass to avoid an extra job."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    checkpointed = materialize(rows.observe(observation, *metric_exprs))
    # Spark Connect reports no observed metrics for a checkpoint, so fall back to aggregating the checkpointed data.
    return (
        checkpointed,
        observation.get or checkpointed.agg(*metric_exprs).first().asDict(),
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
