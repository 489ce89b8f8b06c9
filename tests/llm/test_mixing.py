"""Tests for source mixing, using hand-computed targets and a sort-based reference for thresholds."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col

from quayside.llm.mixing import (
    measure_documents,
    mix_sources,
    plan_mix,
    with_copy_counts,
)
from tests.building import create_df
from tests.comparison import assert_rows

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


@pytest.fixture(scope="module")
def four_sources(spark):
    sizes = {"B": 10, "a": 100, "é": 40, None: 150, "empty": 0}
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, source, "w " * size) for i, (source, size) in enumerate(sizes.items())],
    )


@pytest.mark.parametrize(
    ("weights", "budget", "targets"),
    [
        # B, a, empty, é and null get weights 3, 1, 2, 3, 1. Once B and é are capped, a and null split 450 - 20 - 80.
        ((3, 1, 2), 1.5, {"B": 20, "a": 175, "é": 80, None: 175, "empty": 0}),
        ((3, 1, 2), 5, {"B": 20, "a": 200, "é": 80, None: 300, "empty": 0}),
        (
            {"a": 1, None: 2, "absent": 9},
            0.1,
            {"B": 0, "a": 10, "é": 0, None: 20, "empty": 0},
        ),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(
    four_sources, weights, budget, targets
):
    plan = plan_mix(measure_documents(four_sources), weights, [budget], max_epochs=2)
    assert_rows(
        plan.select("source", "target"),
        [(source, float(target)) for source, target in targets.items()],
    )


def test_nested_thresholds_match_sort_based_selection(spark):
    rng = Random(5)
    rows = [
        (i, rng.choice(["hot", "hot", "cold", None]), "w " * rng.randrange(30))
        for i in range(20_000)
    ]
    measured_df = measure_documents(create_df(spark, DOCUMENTS_SCHEMA, rows))
    plan = plan_mix(measured_df, (3, 1, 2), [0.2, 0.7, 1.5], max_epochs=2)
    mixed_pdf = (
        with_copy_counts(measured_df, plan, col("draw")).toPandas().sort_values("draw")
    )

    for _, group in mixed_pdf.groupby(["budget", "source"], dropna=False):
        prefix_sums = accumulate(group["size"].tolist() * 2, initial=0)
        target, sampled_size = (
            group["target"].iloc[0],
            (group["size"] * group["copies"]).sum(),
        )
        assert abs(sampled_size - target) == pytest.approx(
            min(abs(total - target) for total in prefix_sums)
        )
    copies = mixed_pdf.pivot(index="doc_id", columns="budget", values="copies")
    assert (
        (copies[0.2] <= copies[0.7]) & (copies[0.7] <= copies[1.5]) & (copies[1.5] <= 2)
    ).all()


def test_mix_upsamples_documents_independently_of_partitioning(spark):
    rows = (
        [(None, "a", f"w{i}") for i in range(100)]
        + [(1, "b", "twice told")] * 2
        + [(2, "c", None)]
    )
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    mixes = [
        mix_sources(
            docs.repartition(num_partitions), {"a": 1, "b": 1}, budget=1.5, max_epochs=2
        )
        for num_partitions in (1, 5)
    ]
    assert_rows(
        mixes[0].groupBy("source", "epoch").count(),
        [("a", 0, 100), ("a", 1, 48), ("b", 0, 2), ("b", 1, 2)],
    )
    assert_rows(mixes[1], mixes[0].collect())
