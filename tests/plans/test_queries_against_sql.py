"""Tests that each query with reference SQL matches that SQL's results on sample, edge-case and empty tables."""

import pytest

from quayside.operators import joins, skew
from quayside.plans.catalog import QUERY_DOMAINS, get_module_queries
from quayside.session import session_settings
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, getattr(domain, f"{name.upper()}_SQL"), id=name)
    for domain in QUERY_DOMAINS
    for name, query in get_module_queries(domain).items()
    if hasattr(domain, f"{name.upper()}_SQL")
]
SKEW_AWARE_QUERIES = {"alert_episodes", "log_latency", "risk_score"}
MULTI_STAGE_QUERIES = {"linked_accounts", "load_resume", "risk_score"}


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "broadcast_limit",
    [joins.BROADCAST_LIMIT_BYTES, 0],
    ids=["few", "too many to broadcast"],
)
@pytest.mark.parametrize(
    ("query", "sql"),
    [case for case in QUERIES_WITH_SQL if case.id in SKEW_AWARE_QUERIES],
)
def test_skew_handling_matches_reference_sql(
    spark, awkward_dir, monkeypatch, query, sql, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    with session_settings(spark, {skew.HOT_KEY_SETTING: "100"}):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


@pytest.mark.usefixtures("many_tasks", "losing_executors")
@pytest.mark.parametrize(
    ("query", "sql"),
    [case for case in QUERIES_WITH_SQL if case.id in MULTI_STAGE_QUERIES],
)
def test_executor_loss_does_not_change_results(spark, awkward_dir, query, sql):
    with session_settings(spark, {skew.HOT_KEY_SETTING: "100"}):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
