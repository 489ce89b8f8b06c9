"""Small corpora for testing the corpus operators. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.words import ascii_lower
from tests.building import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "É é\u00a0\x1c İ 😀\x00",
    "x" * 200_000,
    "\n\nA b\r\n a B \n",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a two-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, "doc_id bigint, text string", rows).repartition(2)


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate pseudo-words with the same distribution for every seed, but no long repeated sequences."""
    random = Random(seed)
    syllables = [
        "an",
        "ble",
        "ed",
        "er",
        "ing",
        "on",
        "re",
        "st",
        "th",
        "tion",
        "qué",
        "ü",
    ]
    return [
        "".join(random.choices(syllables, k=random.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    """Join the output of `generate_words` into a single line."""
    return " ".join(generate_words(seed, num_words))


def tokenize(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    """Lowercase the ASCII letters in ``text`` and return all matches of ``pattern``."""
    return re.findall(pattern, ascii_lower(text or ""))
