"""Tests for tokenization, analyzer terms and CSV cell parsing."""

import csv
import io
from random import Random

import pytest
import regex
from pyspark.sql.functions import size, transform

from quayside.functions.cells import cell_value, split_cells
from quayside.functions.text import (
    matches_any_token,
    phrase_count,
    query_tokens,
    tokens,
)
from quayside.functions.words import MAX_TERM_LENGTH, standard_terms
from tests.building import evaluate


def random_texts(alphabet, count: int = 500, longest: int = 12) -> list[str]:
    random = Random(count)
    return [
        "".join(random.choices(alphabet, k=random.randrange(longest)))
        for _ in range(count)
    ]


def test_queries_and_documents_are_tokenized_identically(spark):
    texts = random_texts("aZé7²倉ßİ \u0301_'-.\n😀")
    assert evaluate(spark, tokens, texts) == [query_tokens(text) for text in texts]


def test_matches_any_token_requires_whole_token(spark):
    texts = ["read_TIMEOUT!", "timeouts", "x" * 100_000 + " timeout", "", None]
    assert evaluate(
        spark, lambda text: matches_any_token(text, "Timeout, crash"), texts
    ) == [True, False, True, False, None]
    assert evaluate(spark, lambda text: matches_any_token(text, "..."), ["..."]) == [
        False
    ]


def test_phrase_count_includes_overlapping_matches(spark):
    assert evaluate(
        spark,
        lambda text: phrase_count(text, "go go"),
        ["Go, go-GO", "go ago go", None],
    ) == [2, 0, 0]


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        (
            "The 2 QUICK Brown-Foxes, the dog's bone.",
            ["the", "2", "quick", "brown", "foxes", "the", "dog's", "bone"],
        ),
        (
            "read_timeout 3.14 1,000 a.b v1.x __",
            ["read_timeout", "3.14", "1,000", "a.b", "v1", "x"],
        ),
        ("cafe\u0301 ΟΔΟΣ İZ", ["cafe\u0301", "οδοσ", "iz"]),
        ("倉庫のコーヒー 한국어", ["倉", "庫", "の", "コーヒー", "한국어"]),
        ("ok👍🏽 🇧🇷", ["ok", "👍🏽", "🇧🇷"]),
        ("x" * (MAX_TERM_LENGTH + 2), ["x" * MAX_TERM_LENGTH, "xx"]),
        ("... \t", []),
        (None, None),
    ],
)
def test_standard_terms(spark, text, terms):
    assert evaluate(spark, standard_terms, [text]) == [terms]


def test_standard_terms_follows_unicode_word_boundaries(spark):
    def reference_terms(text: str) -> list[str]:
        segments = regex.split(r"(?V1w)\b", text)
        return [
            segment.lower()
            for segment in segments
            if regex.search(r"[\p{L}\p{Nd}]", segment)
        ]

    texts = random_texts("bbZçж77٣倉コ  .,:;_-@\n", 3000)
    assert evaluate(spark, standard_terms, texts) == [
        reference_terms(text) for text in texts
    ]


def test_standard_terms_handles_very_long_text(spark):
    texts = ["é" * 100_000, "a_1." * 50_000, "word " * 100_000]
    assert evaluate(spark, lambda text: size(standard_terms(text)), texts) == [
        393,
        50_000,
        100_000,
    ]


def read_cells(line):
    return transform(split_cells(line), cell_value)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_cells_round_trip(spark, quoting):
    texts = random_texts('aé ,,""\\#\t', 900, longest=5)
    records = [texts[start : start + 3] for start in range(0, len(texts), 3)]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    actual = evaluate(spark, read_cells, buffer.getvalue().splitlines())
    assert actual == [[cell or None for cell in record] for record in records]


def test_unmatched_quote_is_treated_as_literal(spark):
    assert evaluate(spark, read_cells, ['12" pipe,"open,5']) == [
        ['12" pipe', '"open', "5"]
    ]
