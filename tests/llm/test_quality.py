"""Tests for quality rules against a brute-force reference, and for likelihood-ratio scoring on held-out documents."""

import os
import re
from collections import Counter
from random import Random

from quayside.llm import batches
from quayside.llm.frames import read_corpus_table
from quayside.llm.quality import fit_log_ratios, get_trusted_ids, with_quality_metrics
from tests.comparison import assert_rows, executed_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, generate_text


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        num_repeated_words,
        0.0,
        0.0,
        failed,
        not failed,
    )


def test_metrics_match_brute_force_with_small_batch_slices(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 900)
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "é\n", "a\t", "<#> "], [9, 2, 1, 1], k=size))
        for size in range(70)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30),
        generate_text(1, 30),
        generate_text(2, 50_000),
    ]
    docs = documents(spark, enumerate(texts))
    scored_df = with_quality_metrics(docs, fit_log_ratios(docs, docs.limit(0))).drop(
        "text"
    )
    assert_rows(
        scored_df,
        [
            (doc_id, *reference_quality_metrics(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_document_exactly_at_threshold_passes(spark):
    def build_repetitive_text(num_filler_words: int) -> str:
        return " ".join(
            [
                *generate_words(1, 9),
                *generate_words(2, num_filler_words),
                *generate_words(1, 9),
            ]
        )

    docs = documents(
        spark,
        enumerate(
            [
                generate_text(1, 19),
                generate_text(1, 20),
                build_repetitive_text(41),
                build_repetitive_text(42),
            ]
        ),
    )
    assert_rows(
        with_quality_metrics(docs, fit_log_ratios(docs, docs))
        .filter("kept")
        .select("doc_id"),
        [(1,), (3,)],
    )


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        docs, labels.filter("quality = 1 and doc_id % 2 = 0"), max_trusted=150
    )
    held_out_df = (
        with_quality_metrics(docs, log_ratios)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("not base_failed")
    )
    confusion_matrix = Counter(
        map(tuple, held_out_df.select("quality", "kept").collect())
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] >= 10
    assert confusion_matrix[0, True] <= 1


def test_drops_most_toxic_and_keeps_clean_held_out_documents(spark):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    scored_df = with_quality_metrics(
        docs, fit_log_ratios(docs, get_trusted_ids(labels.filter("doc_id % 2 = 0")))
    )
    held_out_df = scored_df.join(
        labels.filter("doc_id % 2 = 1 and quality = 1"), "doc_id"
    ).filter("not base_failed")
    confusion_matrix = Counter(
        map(tuple, held_out_df.select("toxic", "kept").collect())
    )
    assert confusion_matrix[0, False] <= 0.002 * confusion_matrix[0, True]
    # There are too few labels to identify insults in low-resource languages as avoided words.
    assert confusion_matrix[1, False] >= 2 * confusion_matrix[1, True]


def test_avoided_words_are_learned_from_distinct_contexts_not_duplicates(spark):
    # "Snark" is a placeholder insult for this test.
    trusted_texts = [generate_text(seed, 100) for seed in range(100)]
    toxic_texts = [
        f"{generate_text(seed, 50)} snark {generate_text(seed + 100, 50)}"
        for seed in range(100, 160)
    ]
    duplicate_texts = [f"{generate_text(300, 50)} heron {generate_text(301, 50)}"] * 60
    corpus = documents(
        spark, enumerate([*trusted_texts, *toxic_texts, *duplicate_texts])
    )
    log_ratios = fit_log_ratios(corpus, corpus.filter("doc_id < 100"))

    unseen_texts = [
        f"Snark, {generate_text(400, 60)}",
        f"heron {generate_text(400, 60)}",
        f"snark {generate_text(400, 2000)}",
    ]
    scored_df = with_quality_metrics(
        documents(spark, enumerate(unseen_texts)), log_ratios
    )
    expected = [(0, True, False), (1, False, True), (2, True, True)]
    assert_rows(scored_df.selectExpr("doc_id", "avoided_score < 0", "kept"), expected)


def test_filter_evaluates_udf_once_without_shuffle(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    plan = executed_plan(
        with_quality_metrics(docs, fit_log_ratios(docs, docs))
        .filter("kept")
        .select("doc_id", "score")
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
