"""Tests for log centralization, approximate log reports and pattern discovery. All log lines are synthetic."""

import json
import math
from datetime import datetime, timedelta

from quayside.plans.logs import centralize, queries, troubleshooting
from tests.building import create_df, write_rows
from tests.comparison import assert_rows, run_sql

START = datetime(2025, 3, 1)


def line(
    log_id: int, ts: datetime | None, message: str = "failed\n\tat line 3"
) -> dict:
    return {
        "log_id": log_id,
        "ts": ts,
        "severity": " warning",
        "message": message,
        "latency_ms": math.nan,
    }


def test_logs_are_stored_exactly_once_across_runs_and_restarts(
    spark, tmp_path, store, crash_on_publish
):
    def run() -> None:
        centralize.centralize_logs(spark, str(tmp_path / "logs"), store.location)

    write_rows(
        tmp_path / "logs" / "first.parquet",
        "app_logs",
        [line(5, START), line(6, START), line(7, None)],
    )
    run()
    write_rows(
        tmp_path / "logs" / "second.parquet",
        "app_logs",
        [line(2, START), line(8, START + timedelta(days=1))],
    )
    with crash_on_publish():
        run()
    run()
    run()
    expected = [
        ("logs-2025-03-01", "WARN", 1, 2, 2),
        ("logs-2025-03-02", "WARN", 1, 0, 8),
    ]
    assert_rows(centralize.index_overview(store), expected)
    assert_rows(
        centralize.read_daily_index(store, "logs-2025-03-01").select("message"),
        [("failed\n\tat line 3",)],
    )
    assert_rows(store.read(centralize.QUARANTINE).select("log_id"), [(7,)])


def test_centralize_logs_accepts_json_lines(spark, tmp_path, store):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "app.json").write_text(
        json.dumps({"log_id": 1, "ts": "2025-03-09T02:30:00"})
    )
    centralize.centralize_logs(spark, str(tmp_path / "logs"), store.location, "json")
    assert_rows(
        store.read(centralize.LOGS).select("ts", "severity"),
        [(datetime(2025, 3, 9, 2, 30), "UNKNOWN")],
    )


def test_approx_latency_percentiles_are_within_rank_error(spark, data_dir):
    sql = """
        SELECT service, ts::DATE, list(latency_ms ORDER BY latency_ms) FROM app_logs
        WHERE ts IS NOT NULL AND isfinite(latency_ms) AND latency_ms >= 0 GROUP BY ALL
    """
    latencies = {
        (service, day): values for service, day, values in run_sql(data_dir, sql)
    }
    result_df = queries.log_latency_approx(spark, data_dir)
    assert_rows(
        result_df.select("service", "day", "n"),
        [(*key, len(values)) for key, values in latencies.items()],
    )
    for service, day, count, *estimates in result_df.collect():
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            max_rank = math.ceil((quantile + 0.001) * count)
            assert estimate in latencies[service, day][min_rank - 1 : max_rank]


def test_approx_terms_facet_finds_all_frequent_messages_within_error_bounds(
    spark, data_dir
):
    counts = dict(
        run_sql(
            data_dir,
            "SELECT message, count(*) FROM app_logs WHERE message IS NOT NULL GROUP BY 1",
        )
    )
    total = sum(counts.values())
    actual = queries.terms_facet_approx(spark, data_dir).collect()
    assert {message for message, count in counts.items() if count >= 0.002 * total} <= {
        row.message for row in actual
    }
    for message, estimate, total_docs in actual:
        assert counts[message] >= 0.0012 * total
        assert abs(estimate - counts[message]) <= 0.0004 * total
        assert total_docs == total


def test_rare_and_new_templates_are_flagged(spark):
    common_logs = [
        line(i, START + timedelta(hours=i), f"job {i:x} done\n\nsaved")
        for i in range(100)
    ]
    rare_logs = [
        line(100, None, "clock not set"),
        line(101, START + timedelta(hours=90), "disk is on fire"),
    ]
    rare_logs[-1]["severity"] = "Fatal"
    patterns_df = troubleshooting.discover_patterns(
        create_df(spark, "app_logs", common_logs + rare_logs), rare_below=0.01
    )
    expected = [
        ("job <*> done", 100, 0, False, False),
        ("saved", 100, 0, False, False),
        ("clock not set", 1, 0, True, False),
        ("disk is on fire", 1, 1, True, True),
    ]
    assert_rows(
        patterns_df.select("template", "lines", "errors", "rare", "new"), expected
    )


def test_truncated_line_matches_template_by_prefix(spark):
    texts = [f"Timeout waiting for host{i} to answer" for i in range(100)]
    recent_texts = [
        "Timeout waiting for",
        "Timeout waiting for host7 t",
        "Timeo",
        "Timeout ignored",
    ]
    rows = [line(1, START, text) for text in texts] + [
        line(2, START + timedelta(days=9), text) for text in recent_texts
    ]
    patterns_df = troubleshooting.discover_patterns(
        create_df(spark, "app_logs", rows), rare_below=0.02
    )
    expected = [
        ("Timeout waiting for <*> to answer", 103, False, False),
        ("Timeout ignored", 1, True, True),
    ]
    assert_rows(patterns_df.select("template", "lines", "rare", "new"), expected)


def test_each_message_line_maps_to_one_template(spark, data_dir):
    messages = run_sql(
        data_dir, "SELECT message FROM app_logs WHERE message IS NOT NULL"
    )
    message_lines = [
        text for (message,) in messages for text in message.split("\n") if text.strip()
    ]
    patterns = queries.log_pattern_discovery(spark, data_dir).collect()
    assert sum(pattern.lines for pattern in patterns) == len(message_lines)
    assert sum(pattern.variants for pattern in patterns) == len(set(message_lines))
    assert len(patterns) <= 20 + len(message_lines) / 50
