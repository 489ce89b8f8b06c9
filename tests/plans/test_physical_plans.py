"""Tests for physical plan properties that matter at scale but are not visible in results on small inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, input_file_name, sort_array, struct

from quayside.operators import ranking
from quayside.operators.joins import join_per_key_values
from quayside.operators.skew import HOT_KEY_SETTING
from quayside.plans.catalog import find_query
from quayside.session import session_settings
from quayside.sources.shards import SHARD, with_shard
from tests.comparison import executed_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: executed_plan(find_query(name)(spark, sample_dir))


@pytest.fixture
def skewed_rows(spark):
    """Yield a DataFrame with a third of its rows on one key, with AQE size thresholds scaled down to kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with session_settings(spark, settings):
        ids_df = spark.range(0, 200_000, 1, 8)
        yield ids_df.selectExpr(
            "if(id % 3 = 0, null, id % 1000) AS key", "xxhash64(id) AS value"
        )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("match_keyword", "EqualTo(state,CA)", None),
        ("user_profile", "IsNotNull(amount)", "memo"),
        ("device_summary", "IsNotNull(name)", "location"),
        ("log_latency_approx", "GreaterThanOrEqual(latency_ms,0.0)", "message"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, name, pushed, unread):
    plan = plan_of(name)
    assert pushed in "".join(re.findall(r"PushedFilters: \[.*?\]", plan))
    assert f"{unread}:" not in "".join(re.findall(r"ReadSchema: .*", plan))


@pytest.mark.parametrize(
    "name", ["multi_facet", "value_distribution", "amount_anomalies"]
)
def test_reused_result_is_scanned_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize("name", ["terms_facet", "log_error_search", "fulltext_search"])
def test_top_n_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"), [("log_latency", 2, 3), ("time_series", 1, 3)]
)
def test_hot_key_adds_no_extra_scans_or_shuffles(spark, plan_of, name, scans, shuffles):
    with session_settings(spark, {HOT_KEY_SETTING: "100"}):
        plan = plan_of(name)
    assert (
        plan.count("FileScan"),
        plan.count("Exchange hash"),
        plan.count("ExistingRDD"),
    ) == (scans, shuffles, 0)


def test_forecast_scans_training_and_holdout_data_once_each(
    spark, sample_dir, monkeypatch
):
    df_class, scan_counts = type(spark.range(0)), []
    observe = df_class.observe

    def observe_spy(df, *args):
        scan_counts.append(
            len(re.findall(r"FileScan.*readings\.parquet", executed_plan(df)))
        )
        return observe(df, *args)

    monkeypatch.setattr(df_class, "observe", observe_spy)
    with session_settings(spark, {HOT_KEY_SETTING: "100"}):
        find_query("temperature_forecast")(spark, sample_dir)
    assert scan_counts == [1, 1]


def test_term_index_read_requires_no_aggregation(spark, awkward_dir):
    plan = executed_plan(find_query("term_index")(spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Aggregate")) == (2, 0)


def test_running_totals_use_single_shuffle(spark, skewed_rows, monkeypatch):
    materialize, plans = ranking.materialize, []
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: plans.append(executed_plan(df)) or materialize(df),
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        numbered_df = ranking.with_row_number(
            skewed_rows.filter("value % 10 = 0"), ["key"], ["value"], "place"
        )
    row_numbers_df = numbered_df.groupBy("key").agg(
        sort_array(collect_list(struct("value", "place")))["place"].alias("got")
    )
    assert row_numbers_df.filter("got != sequence(1L, size(got))").isEmpty()
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_top_n_per_key_applies_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_colors_per_state"))


def test_join_per_key_values_splits_skewed_partition(skewed_rows):
    max_df = skewed_rows.groupBy("key").agg(F.max("value").alias("highest"))
    assert "skew=true" in executed_plan(
        join_per_key_values(skewed_rows, max_df, ["key"]).filter("value >= highest")
    )


def test_hot_shard_is_written_by_multiple_tasks(skewed_rows, store):
    store.replace("rows", with_shard(skewed_rows, "key", 10), SHARD)
    assert (
        store.read("rows")
        .filter("key IS NULL")
        .select(input_file_name())
        .distinct()
        .count()
        >= 4
    )
