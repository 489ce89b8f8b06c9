"""Tests for ranks, running totals, percentiles and quartiles on skewed data, with a hot key spanning many partitions."""

import math
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from quayside.operators import ranking
from quayside.operators.percentiles import exact_percentiles
from quayside.operators.quartiles import QUARTILES, binned_quartiles
from quayside.operators.skew import HOT_KEY_SETTING
from quayside.session import session_settings
from tests.building import create_df
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

KEYS = ["hot"] * 5 + ["a", "z", "", None]
SCHEMA = "id int, key string, value int"


@pytest.fixture
def rows() -> list[tuple]:
    rng = Random(1)
    return [(row_id, rng.choice(KEYS), rng.randrange(-20, 50)) for row_id in range(600)]


def test_running_totals_accumulate_across_partitions(spark, rows):
    totals, expected = Counter(), []
    for row in reversed(rows):
        totals[row[1]] += row[2]
        expected.append((*row, totals[row[1]]))
    result = ranking.with_running_totals(
        create_df(spark, SCHEMA, rows), ["key"], [desc("id")], total=col("value")
    )
    assert_rows(result, expected)
    hot_rows_per_partition = (
        result.filter("key = 'hot'").groupBy(spark_partition_id()).count()
    )
    assert hot_rows_per_partition.count() > 3


@pytest.mark.parametrize("few_rows", [0, 600])
def test_single_partition_and_distributed_ranks_match(spark, rows, few_rows):
    rows = [(row_id, key, value or None) for row_id, key, value in rows]
    sorted_rows = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
    result = ranking.with_rank(
        create_df(spark, SCHEMA, rows),
        ranking.descending_rank_order("value", "id"),
        few_rows,
    )
    assert result.dtypes[-1] == ("rank", "bigint")
    assert_rows(result, [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)])


def test_top_k_breaks_ties_by_lowest_code_point(spark):
    df = create_df(
        spark,
        "key string, total int",
        [("😀", 5), (None, 5), ("\uffee", 5), ("a", None), ("Z", 9)],
    )
    assert_rows(
        ranking.top_k(df, ranking.descending_rank_order("total", "key"), 2),
        [("Z", 9, 1), ("\uffee", 5, 2)],
    )


def test_latest_per_key_preserves_nulls(spark):
    df = create_df(spark, SCHEMA, [(1, "a", 5), (2, "a", None), (3, None, 1)])
    assert_rows(
        ranking.latest_per_key(df, ["key"], ["id"]), [(2, "a", None), (3, None, 1)]
    )


@pytest.mark.parametrize("share", [Fraction(0), Fraction(1, 7), Fraction(1)])
def test_flags_exact_top_fraction(spark, rows, share):
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    expected = [
        (*row, i < math.ceil(len(rows) * share)) for i, row in enumerate(sorted_rows)
    ]
    assert_rows(
        ranking.flag_top_fraction(
            create_df(spark, SCHEMA, rows), "value", "id", share, "flagged"
        ),
        expected,
    )


@pytest.mark.parametrize("hot_key_rows", ["0", "100"])
def test_exact_percentiles_match_numpy_interpolation(spark, rows, hot_key_rows):
    rows = [*rows, (-1, "single", 3)]
    values_by_key = {
        key: [row[2] for row in rows if row[1] == key] for key in [*KEYS, "single"]
    }
    fractions = {"lowest": 0.0, "p37": 0.37, "p99": 0.99, "highest": 1.0}
    expected = [
        (key, len(values), *np.quantile(values, list(fractions.values())).tolist())
        for key, values in values_by_key.items()
    ]
    df_with_null = create_df(spark, SCHEMA, [*rows, (-2, "hot", None)])
    with session_settings(spark, {HOT_KEY_SETTING: hot_key_rows}):
        assert_rows(
            exact_percentiles(df_with_null, "key", "value", fractions), expected
        )


def test_binned_quartiles_are_within_tolerance_and_independent_of_row_order(spark):
    rng = Random(2)
    values = [rng.gauss(-18, 3) for _ in range(4000)] + [1.7e308, -1.7e308, 0.0]

    def compute_quartiles(input_values: list[float], num_partitions: int) -> tuple:
        df = create_df(
            spark, "key string, value double", [(None, value) for value in input_values]
        ).repartition(num_partitions)
        (row,) = (
            binned_quartiles(df, ["key"], "value", 0.5)
            .select(*QUARTILES)
            .distinct()
            .collect()
        )
        return tuple(row)

    actual = compute_quartiles(values, 1)
    assert actual == pytest.approx(
        tuple(np.quantile(values, list(QUARTILES.values()))), abs=0.1
    )
    assert actual == compute_quartiles(sorted(values), 7)
