"""Log template mining without predefined variable patterns.

Lines from the same log statement have the same token count and constant tokens, while the other positions take many
values. Lines are therefore grouped by token count and their most frequent positional token, and high-cardinality
positions within a group are treated as variables. The frequent-token approach is from Vaarandi, "A Data Clustering
Algorithm for Mining Patterns from Event Logs" (2003). No pairwise comparison of lines is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    map_from_entries,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from quayside.operators.joins import join_per_key_values, scalar_aggregate
from quayside.session import materialize

WILDCARD = "<*>"


def with_template(
    lines: DataFrame, text_col: str, max_cardinality: int = 12
) -> DataFrame:
    """Add a ``template`` column. ``text_col`` must be unique and non-blank. ``lines`` is scanned multiple times.

    A position is variable if it has more than ``max_cardinality`` distinct tokens, or if most lines in the group differ
    there. Even then, a token that occurs at that position in more than half of the group's lines is not masked.
    """
    tokenized = lines.withColumns(
        {
            "_line": unhex(md5(text_col)),
            "_words": regexp_extract_all(text_col, lit(r"\S+"), 0),
        }
    )
    grouped = materialize(tokenized.join(_assign_template_groups(tokenized), "_line"))
    with_rules = join_per_key_values(
        grouped, _find_variable_positions(grouped, max_cardinality), ["_family"], "left"
    )

    def mask_token(token: Column, position: Column) -> Column:
        majority_token = try_element_at("_usual_words", position)
        return when(
            majority_token.isNull() | (majority_token == token), token
        ).otherwise(WILDCARD)

    return with_rules.select(
        *lines.columns,
        array_join(transform("_words", mask_token), " ").alias("template"),
    )


def with_completed_template(
    templates: DataFrame, min_share: float, min_count_ratio: int = 10
) -> DataFrame:
    """Add ``completed``: the frequent template that ``template`` is a truncated prefix of, or else ``template`` itself.

    A candidate must have at least ``min_count_ratio`` times as many ``lines`` and cover at least ``min_share`` of all
    lines, which limits the number of candidates to ``1 / min_share``. The most frequent match is used.
    """
    tokenized = templates.withColumn("_words", split("template", " "))
    frequent = tokenized.filter(
        col("lines") >= min_share * scalar_aggregate(templates, F.sum("lines"))
    )
    candidates = scalar_aggregate(
        frequent,
        sort_array(collect_list(struct("lines", "template", "_words")), asc=False),
    )

    def is_completion(candidate: Column) -> Column:
        def token_matches(token: Column, position: Column) -> Column:
            expected = get(candidate["_words"], position)
            is_truncated = (position == size("_words") - 1) & (
                expected.startswith(token) | (token == WILDCARD) & (position > 0)
            )
            return expected.isNotNull() & (
                (expected == token)
                | (expected == WILDCARD) & (position > 0)
                | is_truncated
            )

        meets_count_ratio = candidate["lines"] >= min_count_ratio * col("lines")
        return meets_count_ratio & ~array_contains(
            transform("_words", token_matches), False
        )

    completed = coalesce(
        get(F.filter("_wholes", is_completion), 0)["template"], "template"
    )
    return tokenized.withColumn("_wholes", candidates).select(
        *templates.columns, completed.alias("completed")
    )


def _assign_template_groups(lines: DataFrame) -> DataFrame:
    """Assign each line a group ID (``_family``): the hash of its highest-support (token count, position, token)."""
    with_length = lines.select("_line", size("_words").alias("length"), "_words")
    exploded = with_length.select(
        "_line", "length", posexplode("_words").alias("place", "word")
    )
    candidates = exploded.select(
        "_line", "place", xxhash64("length", "place", "word").alias("_family")
    )
    support = candidates.groupBy("_family").agg(count("*").alias("lines"))
    # The fractional term breaks ties in support in favor of the earlier position.
    score = col("lines") + 1 / (col("place") + 2)
    return (
        join_per_key_values(candidates, support, ["_family"])
        .groupBy("_line")
        .agg(max_by("_family", score).alias("_family"))
    )


def _find_variable_positions(lines: DataFrame, max_cardinality: int) -> DataFrame:
    """Return ``_usual_words`` per group, mapping each variable position to its majority token, or "" if it has none."""
    exploded = lines.select("_family", posexplode("_words").alias("place", "word"))
    token_counts = exploded.groupBy("_family", "place", "word").agg(
        count("*").alias("lines")
    )
    position_stats = token_counts.groupBy("_family", "place").agg(
        count("*").alias("choices"),
        F.sum("lines").alias("family_lines"),
        when(2 * F.max("lines") > F.sum("lines"), max_by("word", "lines"))
        .otherwise("")
        .alias("usual"),
    )
    cardinality = col("choices")
    variables = position_stats.filter(
        (cardinality > max_cardinality)
        | ((cardinality > 1) & (2 * cardinality > col("family_lines")))
    )
    # The collected list is bounded by the token count of a single line in the group.
    majority_tokens = map_from_entries(collect_list(struct("place", "usual")))
    return variables.groupBy("_family").agg(majority_tokens.alias("_usual_words"))
