"""Error search and root cause analysis for logs. Redelivered log lines are not deduplicated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from quayside.functions.text import matches_any_token
from quayside.functions.times import micros_between, add_duration
from quayside.operators.joins import join_per_key_values, scalar_aggregate
from quayside.operators.search import first_page
from quayside.operators.templates import with_completed_template, with_template
from quayside.operators.trailing import join_preceding_rows
from quayside.plans.logs.severity import is_error
from quayside.session import materialize


def search_errors(logs: DataFrame, query: str, page_size: int = 100) -> DataFrame:
    """Return the most recent errors whose message matches any token in ``query``, with the total hit count."""
    hits = logs.filter(is_error() & matches_any_token(col("message"), query))
    page = first_page(hits, [desc_nulls_last("ts"), desc("log_id")], page_size)
    return page.select(
        "rank", "log_id", "ts", "host", "service", "message", "total_hits"
    )


def error_context(
    logs: DataFrame, lookback: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Return the lines logged by the same host in the ``lookback`` window before each error."""
    lines = logs.filter(isnotnull("host") & isnotnull("ts")).select(
        "host", "log_id", "ts", "severity"
    )
    context = join_preceding_rows(
        lines.filter(is_error()), lines, "host", "ts", "log_id", lookback
    )
    return context.withColumnRenamed("anchor_id", "error_id").drop("host")


def failed_traces(logs: DataFrame) -> DataFrame:
    """Return the size, duration and first error of each trace that contains an error."""
    lines = logs.filter(isnotnull("ts") & (col("trace_id") != "")).withColumn(
        "is_error", is_error()
    )
    # Most requests succeed, so filtering them out first shrinks the input to the expensive aggregation.
    failed = join_per_key_values(
        lines,
        lines.filter("is_error").select("trace_id").distinct(),
        ["trace_id"],
        "left_semi",
    )
    first_error = F.min(when(col("is_error"), struct("ts", "log_id", "service")))
    return failed.groupBy("trace_id").agg(
        count("*").alias("lines"),
        count_if("is_error").alias("errors"),
        count_distinct("service").alias("services"),
        micros_between(F.min("ts"), F.max("ts")).alias("duration_micros"),
        first_error["log_id"].alias("first_error_id"),
        first_error["service"].alias("first_error_service"),
    )


def error_signatures(logs: DataFrame) -> DataFrame:
    """Return occurrence statistics per error signature: the message's first line with numbers masked as ``#``."""
    signature = regexp_replace(trim(substring_index("message", "\n", 1)), "[0-9]+", "#")
    grouped = logs.filter(is_error()).groupBy(signature.alias("signature"))
    return grouped.agg(
        count("*").alias("errors"),
        count_distinct("host").alias("hosts"),
        *_occurrence_aggregates(),
    )


def discover_patterns(
    logs: DataFrame,
    rare_below: float = 0.001,
    recency_window: timedelta = timedelta(days=1),
) -> DataFrame:
    """Mine templates from all message lines, including stack traces, and count lines and ``errors`` per template.

    A template is ``rare`` if its share of the lines is below ``rare_below``, and ``new`` if it first appeared within
    ``recency_window`` of the latest timestamp. Truncated lines count towards the common template they are a prefix of.
    """
    lines = logs.withColumn("text", explode(split("message", "\n"))).filter(
        col("text").rlike(r"\S")
    )
    count_aggs = [count("*").alias("lines"), count_if(is_error()).alias("errors")]
    line_stats = lines.groupBy("text").agg(*count_aggs, *_occurrence_aggregates())
    template_aggs = [
        F.sum(name).alias(name) for name in ("lines", "errors", "variants")
    ]
    template_aggs += _occurrence_aggregates("first_seen", "last_seen", "example_id")
    templated = with_template(materialize(line_stats), "text").withColumn(
        "variants", lit(1)
    )
    completed = with_completed_template(
        materialize(templated.groupBy("template").agg(*template_aggs)), rare_below
    )
    templates = materialize(
        completed.groupBy(col("completed").alias("template")).agg(*template_aggs)
    )
    global_stats = scalar_aggregate(
        templates,
        struct(F.sum("lines").alias("lines"), F.max("last_seen").alias("end")),
    )
    share = col("lines") / col("whole.lines")
    is_new = coalesce(
        col("first_seen") > add_duration(col("whole.end"), -recency_window), lit(False)
    )
    derived_columns = {"share": share, "rare": share < rare_below, "new": is_new}
    return (
        templates.withColumn("whole", global_stats)
        .withColumns(derived_columns)
        .drop("whole")
    )


def _occurrence_aggregates(
    first_ts_col: str = "ts", last_ts_col: str = "ts", id_col: str = "log_id"
) -> list[Column]:
    return [
        F.min(first_ts_col).alias("first_seen"),
        F.max(last_ts_col).alias("last_seen"),
        F.min(id_col).alias("example_id"),
    ]
