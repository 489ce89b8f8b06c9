"""Tests for intermediate result storage and executor runtime dependencies."""

import subprocess
import sys
from unittest.mock import MagicMock

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, reflect

from quayside.operators.components import _label_partition_components
from quayside.plans.catalog import find_query
from quayside.session import (
    CHECKPOINT_SETTING,
    materialize_with_metrics,
    new_scratch_path,
    session_settings,
    get_shared_folder,
)
from quayside.sources.search_cluster import HttpTransport, SearchCluster
from quayside.sources.warehouse import get_configured_warehouse

# One representative query for each read, ranking, join and materialization strategy.
READ_ONLY_QUERIES = [
    "state_summary",
    "shared_scan_summaries",
    "match_keyword",
    "multi_facet",
    "csv_schema_report",
    "fulltext_search",
    "standard_analyzer_terms",
    "load_alerts",
    "risk_score",
    "payment_history_search",
    "linked_accounts",
    "log_latency",
]


def make_mock_cluster_session(**settings: str) -> MagicMock:
    session = MagicMock(conf={"spark.master": "yarn", **settings})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session(**{CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session, "facts").startswith("hdfs:///shared/facts-")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_session_does_not_fall_back_to_local_storage():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_mock_cluster_session(), "facts")
    with pytest.raises(RuntimeError, match="embedded database"):
        get_configured_warehouse(make_mock_cluster_session())


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_read_only_query_is_spark_connect_compatible(
    spark, awkward_dir, monkeypatch, name
):
    def block_classic_only_attributes(instance, attribute: str):
        """Simulate a Spark Connect session or DataFrame by hiding unsupported attributes from quayside code."""
        is_classic_only = attribute in ("sparkContext", "rdd") or attribute.startswith(
            ("_j", "_sc")
        )
        if is_classic_only and sys._getframe(1).f_globals["__name__"].startswith(
            "quayside"
        ):
            raise AttributeError(attribute)
        return object.__getattribute__(instance, attribute)

    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        CHECKPOINT_SETTING: get_shared_folder(spark),
    }
    with session_settings(spark, settings), monkeypatch.context() as patch:
        for cls in (SparkSession, type(spark.range(0))):
            patch.setattr(cls, "__getattribute__", block_classic_only_attributes)
        assert find_query(name)(spark, awkward_dir).columns


def test_materialize_computes_rows_once_and_returns_metrics(spark):
    uuids_df = spark.range(5).select(
        reflect(lit("java.util.UUID"), lit("randomUUID")).alias("ticket")
    )
    materialized_df, metrics = materialize_with_metrics(
        uuids_df, size=count("*"), highest=F.max("ticket")
    )
    assert materialized_df.collect() == materialized_df.collect()
    assert metrics == {"size": 5, "highest": max(materialized_df.collect()).ticket}


def test_executor_code_unpickles_without_package_installed(tmp_path):
    # The URL is fake.
    pickled_code = cloudpickle.dumps(
        [
            _label_partition_components,
            SearchCluster(HttpTransport("https://search.invalid")),
        ]
    )
    script = "import pickle, sys; sys.modules['quayside'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_code,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
