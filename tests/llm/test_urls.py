"""Tests for URL rules and the gradient-boosted tree classifier. All URLs are synthetic."""

import re
from random import Random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col, lit

from quayside.llm import urls
from quayside.llm.queries import URL_RULES, url_verdicts
from quayside.llm.urls import UrlRule, classify_urls, train_url_model
from tests.building import evaluate, create_df
from tests.comparison import assert_rows, executed_plan

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, num_rows: int) -> list[tuple]:
    """Generate (url, blocked) rows that no single feature can separate.

    Abusive URLs have a random hostname, many query parameters or a suspicious domain suffix.
    """
    rng, rows = Random(seed), []
    for i in range(num_rows):
        kind = rng.randrange(6)
        domain = (
            f"{rng.getrandbits(48):x}"
            if kind == 0
            else rng.choice(["news", "my-garden", "encyclopedia"])
        )
        query = "&".join(
            f"k{j}={i}"
            for j in range(rng.randint(5, 9) if kind == 1 else rng.randrange(3))
        )
        suffix = "test" if kind == 2 else rng.choice(["example", "invalid"])
        rows.append(
            (
                f"https://{domain}.{suffix}/{'a/' * rng.randrange(4)}{i}?{query}",
                kind < 3,
            )
        )
    return rows


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?y=/z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/#a", "net", "/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("a?b://É.org/fr/\n://c", "É.org", "/fr/\n://c", "org/fr/", "allow"),
        ("http://ab.org/fr/", "ab.org", "/fr/", "ab.org/", "block"),
        (
            f"http://x.net/{'é' * 100_000}",
            "x.net",
            f"/{'é' * 100_000}",
            "net/",
            "block",
        ),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.net/", "://")
        ],
    ]
    model = train_url_model(create_df(spark, LABELLED_URLS_SCHEMA, []))
    pages = create_df(spark, "url string", [case[:1] for case in cases])
    assert_rows(
        classify_urls(pages, [*URL_RULES, UrlRule("ab.org", "/", "block")], model).drop(
            "block_probability"
        ),
        cases,
    )


def test_entropy_is_in_bits_per_character(spark):
    assert evaluate(spark, urls._entropy, ["", "aaaa", "ab", "a😀bb"]) == pytest.approx(
        [0, 0, 1, 1.5]
    )
    high_entropy_text = "".join(chr(0x4E00 + i % 4096) for i in range(32 * 4096))
    assert evaluate(
        spark, urls._entropy, ["😀\n😀\n", high_entropy_text]
    ) == pytest.approx([1, 12])


def test_sql_trees_match_fitted_model_and_generalize_to_unseen_urls(spark, monkeypatch):
    original_fit = GBTClassifier.fit
    fitted_models = []

    def fit_spy(classifier, features_df):
        fitted_models.append(original_fit(classifier, features_df))
        return fitted_models[0]

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    train_df = create_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(1, 600))
    model = train_url_model(
        train_df.union(
            create_df(spark, LABELLED_URLS_SCHEMA, [(None, True), ("x", None)])
        ),
        trees=4,
    )
    features_df = urls._with_features(train_df, model, "features").select(
        array_to_vector("features").alias("features")
    )
    expected = (
        fitted_models[0]
        .transform(features_df)
        .select(vector_to_array("probability")[1])
    )
    assert_rows(
        classify_urls(train_df, [], model).select("block_probability"),
        expected.collect(),
    )

    held_out_df = classify_urls(
        create_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(2, 400)),
        [],
        model,
    )
    assert (
        held_out_df.filter((col("verdict") == "block") == col("blocked")).count()
        >= 0.98 * 400
    )
    assert not re.search("Python|Arrow|UDF|Exchange hash", executed_plan(held_out_df))


def test_single_class_training_data_gives_constant_verdict(spark):
    pages = create_df(
        spark, "url string", [(f"http://Free-BETS{i}.invalid/",) for i in range(9)]
    )
    model = train_url_model(pages.withColumn("blocked", lit(True)), max_rows=3)
    assert_rows(
        classify_urls(pages, [], model)
        .select("block_probability", "verdict")
        .distinct(),
        [(1.0, "block")],
    )


def test_query_trains_on_labels_table_and_rules_override_model(spark, tmp_path):
    pages = [
        (1, "https://news.example/a/1?k0=1"),
        (2, "https://news.test/a/1?k0=1"),
        (3, "https://news.net/"),
    ]
    create_df(spark, "page_id bigint, url string", pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    create_df(
        spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(1, 300)
    ).write.parquet(str(tmp_path / "url_labels.parquet"))
    verdicts_df = url_verdicts(spark, str(tmp_path)).select(
        "page_id", "rule", "verdict"
    )
    assert_rows(
        verdicts_df, [(1, None, "allow"), (2, None, "block"), (3, "net/", "block")]
    )


def test_rare_suffixes_do_not_cause_target_leakage(spark):
    def generate_unique_suffix_urls(seed: int, num_rows: int) -> list[tuple]:
        rows = enumerate(generate_labelled_urls(seed, num_rows))
        return [
            (url.replace("?", f".s{seed}x{i:04}?"), blocked)
            for i, (url, blocked) in rows
        ]

    # Flip 10% of the labels, so only a feature that leaks the row's own label could fit them all.
    noisy_rows = [
        (url, blocked != (i % 10 == 0))
        for i, (url, blocked) in enumerate(generate_unique_suffix_urls(1, 1500))
    ]
    model = train_url_model(create_df(spark, LABELLED_URLS_SCHEMA, noisy_rows), trees=4)
    held_out_df = classify_urls(
        create_df(spark, LABELLED_URLS_SCHEMA, generate_unique_suffix_urls(2, 400)),
        [],
        model,
    )
    assert (
        held_out_df.filter((col("verdict") == "block") == col("blocked")).count()
        >= 0.95 * 400
    )
