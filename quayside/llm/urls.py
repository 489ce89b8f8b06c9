"""URL classification using explicit rules, falling back to gradient-boosted trees over lexical features.

The trees are trained with MLlib and compiled to a single SQL expression, so classifying a crawl is a projection with
two small broadcast joins. It needs no shuffle and no Python UDFs.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    greatest,
    left,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from quayside.llm.frames import bounded_sample, temp_column_name, stored, join_results
from quayside.session import materialize

MAX_TRAINING_ROWS = 50_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Weight of the prior, in rows, when smoothing a suffix's block rate towards the overall rate.
_SUFFIX_PRIOR_ROWS = 20

# Training URLs use out-of-fold suffix statistics. Otherwise a rare suffix would leak the URL's own label, and the trees
# would learn nothing else. At inference, URLs are assigned to an extra fold whose statistics cover all labels.
_NUM_FOLDS = 5


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """The trees as a SQL template for the log odds of "block" over ``{features}``, plus statistics per suffix kind."""

    log_odds: str
    suffix_statistics: dict[str, DataFrame]
    blocked_share: float


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def train_url_model(
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Train a model on at most ``max_rows`` distinct ``(url, blocked)`` rows, dropping rows with nulls.

    With only one class in the labels, the model always predicts that class. With no rows, it allows everything.
    """
    valid_df = labels.select("url", col("blocked").cast("double")).dropna()
    sample = stored(bounded_sample(valid_df, max_rows), "url-sample")
    num_rows, block_rate = sample.agg(count("*"), zeroifnull(avg("blocked"))).first()
    stats = {
        kind: _compute_suffix_statistics(sample, suffix, num_rows, block_rate)
        for kind, suffix in _extract_suffixes().items()
    }
    model = UrlModel(
        "double('inf')" if block_rate == 1 else "double('-inf')", stats, block_rate
    )
    if block_rate in (0, 1):
        return model

    # Training runs one job per level of each tree. For a bounded sample, a single sorted partition is fastest
    # and produces the same trees on any cluster.
    sorted_df = (
        _with_features(sample, model, "features", _training_fold())
        .orderBy("url", "blocked")
        .limit(max_rows)
    )
    train_df = materialize(
        sorted_df.select(array_to_vector("features").alias("features"), "blocked")
    )
    gbt = GBTClassifier(
        labelCol="blocked", maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0
    ).fit(train_df)
    # MLlib's margin is half the log odds.
    terms = [
        f"{2 * weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(gbt.trees, gbt.treeWeights, strict=True)
    ]
    return model._replace(log_odds=" + ".join(terms))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` to every row, based on its ``url``.

    The longest matching rule applies, with block rules winning ties. If none matches, ``rule`` is null and the model's
    prediction is used. Null URLs are treated as empty. Existing columns with the output names are overwritten.
    """
    features_col = temp_column_name()
    rule_col = temp_column_name()
    url = col("url")
    parsed = _with_features(pages, model, features_col).withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    probability = 1 / (1 + exp(-expr(model.log_odds.format(features=features_col))))
    scored = parsed.withColumn(rule_col, _longest_matching_rule(rules))
    scored = scored.withColumns(
        {"rule": col(rule_col)["name"], "block_probability": probability}
    )
    prediction = when(col("block_probability") > threshold, "block").otherwise("allow")
    return scored.withColumn(
        "verdict", coalesce(col(rule_col)["verdict"], prediction)
    ).drop(features_col, rule_col)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    candidates = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )


def _extract_suffixes() -> dict[str, Column]:
    """Return expressions for the host's top-level domain and the path's file extension."""
    url = col("url")
    return {
        "host": left(substring_index(extract_host(url), ".", -1), lit(63)),
        "path": regexp_extract(extract_path(url), r"\.([0-9A-Za-z]{1,8})\z", 1),
    }


def _training_fold() -> Column:
    return pmod(F.hash("url"), lit(_NUM_FOLDS))


def _compute_suffix_statistics(
    sample: DataFrame, suffix: Column, num_rows: int, block_rate: float
) -> DataFrame:
    """Compute each suffix's out-of-fold smoothed block rate and frequency, as ``(suffix, fold, figures)`` rows."""
    fold, url_count = col("fold"), count("*")
    out_of_fold = sample.withColumn(
        "fold", explode(lit(list(range(_NUM_FOLDS + 1))))
    ).filter(fold != _training_fold())
    smoothed_rate = (F.sum("blocked") + _SUFFIX_PRIOR_ROWS * block_rate) / (
        url_count + _SUFFIX_PRIOR_ROWS
    )
    frequency = url_count / when(fold == _NUM_FOLDS, num_rows).otherwise(
        num_rows * (1 - 1 / _NUM_FOLDS)
    )
    stats = array(smoothed_rate, frequency).alias("figures")
    return stored(
        out_of_fold.groupBy(suffix.alias("suffix"), fold).agg(stats), "url-suffixes"
    )


def _with_features(
    df: DataFrame, model: UrlModel, output_col: str, fold: Column | int = _NUM_FOLDS
) -> DataFrame:
    """Add an array column of the lexical features, followed by the block rate and frequency of each suffix."""
    host_col = temp_column_name()
    path_col = temp_column_name()
    df = df.withColumns(
        {host_col: extract_host(col("url")), path_col: extract_path(col("url"))}
    )
    stats_cols = {kind: temp_column_name() for kind in model.suffix_statistics}
    for kind, suffix in _extract_suffixes().items():
        # Safe to broadcast: each fold has at most one small row per row of the bounded training sample.
        stats_df = broadcast(
            model.suffix_statistics[kind].withColumnRenamed("figures", stats_cols[kind])
        )
        df = join_results(df, stats_df, {"suffix": suffix, "fold": lit(fold)})
    default_stats = lit([model.blocked_share, 0.0])
    lexical = _lexical_features(coalesce("url", lit("")), col(host_col), col(path_col))
    features = concat(
        lexical, *[coalesce(column, default_stats) for column in stats_cols.values()]
    )
    return df.withColumn(output_col, features).drop(
        host_col, path_col, *stats_cols.values()
    )


def _lexical_features(url: Column, host: Column, path: Column) -> Column:
    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    lengths = [length(part) for part in (url, host, path, query)]
    depths = [count_matches(host, r"[^.]+"), count_matches(path, "[^/]+")]
    digit_ratios = [
        count_matches(part, "[0-9]") / greatest(length(part), lit(1))
        for part in (url, host)
    ]
    other_features = [
        _entropy(url),
        _entropy(host),
        count_matches(query, "[^&;]+"),
        count_matches(host, "-"),
    ]
    return array(*lengths, *depths, *digit_ratios, *other_features)


def _entropy(text: Column) -> Column:
    """Compute character-level Shannon entropy in bits, using run lengths of the sorted characters as counts."""
    runs = regexp_extract_all(
        array_join(sort_array(split(text, "")), ""), lit(r"(?s)(.)\1*+"), 0
    )
    weighted_sum = aggregate(
        runs, lit(0.0), lambda acc, run: acc + length(run) * log2(length(run))
    )
    return zeroifnull(log2(length(text)) - try_divide(weighted_sum, length(text)))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in MLlib's ``toDebugString`` output to a nested SQL ``if`` expression."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{float(line.removeprefix('Predict: '))!r}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if({{features}}[{feature_index}] <= {float(threshold)!r}D, {left_sql}, {_tree_to_sql(lines)})"
