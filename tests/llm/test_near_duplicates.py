"""Tests for circulant MinHash and near-duplicate grouping, using an all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from quayside.llm import minhash, near_duplicates
from quayside.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    tokenize,
)


def reference_duplicate_groups(texts: list, threshold_percent: int) -> list[tuple]:
    tokenized = [tokenize(text) for text in texts]
    shingles = [
        (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(
            shingles[i] & shingles[j]
        ) >= threshold_percent * len(shingles[i] | shingles[j]):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def replace_random_words(words: list[str], rng: Random, num_edits: int) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"w{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs compared in each step."""
    original_confirmed = near_duplicates._confirmed
    counts = []

    def confirmed_spy(pairs, *args):
        counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    return counts


def test_signature_uses_successive_shifts_of_one_permutation():
    shingles = np.random.default_rng(1).integers(0, 2**64, 700, dtype=np.uint64)
    positions = minhash._permute(
        (shingles >> 32).astype(np.uint32), minhash._SIGMA_MULTIPLIERS
    )
    expected = [
        minhash._permute(positions - np.uint32(shift), minhash._PI_MULTIPLIERS).min()
        for shift in range(1, 41)
    ]
    assert minhash.compute_signature(shingles, 40).tolist() == expected
    assert (
        len(
            set(
                minhash._permute(
                    np.arange(100_000, dtype=np.uint32), minhash._PI_MULTIPLIERS
                )
            )
        )
        == 100_000
    )


def test_band_collision_rate_matches_independent_permutations():
    shingle_pools = np.random.default_rng(2).integers(
        0, 2**64, (2000, 40), dtype=np.uint64
    )
    num_bands = minhash.compute_num_bands(85)
    collisions = np.equal(
        *[
            minhash.compute_lsh_buckets(list(sets), num_bands)
            for sets in (shingle_pools[:, :37], shingle_pools[:, 3:])
        ]
    )
    collision_prob = 0.85**minhash.ROWS_PER_BAND
    assert collisions.mean() == pytest.approx(collision_prob, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(
        num_bands * collision_prob * (1 - collision_prob), rel=0.15
    )
    assert collisions.any(axis=1).all()


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_all_pairs_reference(spark, monkeypatch, comparisons, percent):
    monkeypatch.setattr(near_duplicates, "_NODES_PER_BLOCK", 7)
    rng = Random(percent)
    chain = [generate_words(1, 400)[start : start + 100] for start in range(0, 200, 5)]
    edited_copies = [
        replace_random_words(generate_words(2, 130), rng, rng.randint(1, 4))
        for _ in range(90)
    ]
    shared_prefix_docs = [
        generate_words(3, 100) + generate_words(100 + size, size)
        for size in range(4, 60, 2)
    ]
    boundary_cases = [
        generate_words(4, 104),
        generate_words(4, 4 + percent),
        generate_words(5, 104),
        generate_words(5, 3 + percent),
    ]
    texts = [
        " ".join(words)
        for words in chain + edited_copies + shared_prefix_docs + boundary_cases
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "a  B",
        "A\nb",
        "É b",
        "é b",
        "a b a b a b a",
        "b a b a b a",
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(percent)
    )
    assert_rows(groups_df.drop("text_hash"), reference_duplicate_groups(texts, percent))
    assert comparisons[1] > 0


def test_large_groups_need_roughly_linear_comparisons(spark, comparisons):
    rng = Random(3)
    copies = [generate_words(1, 200)] * 1000 + [
        replace_random_words(generate_words(1, 200), rng, 1) for _ in range(1000)
    ]
    shared_prefix_docs = [
        generate_words(2, 150) + generate_words(seed, 50) for seed in range(10, 1010)
    ]
    groups_df = find_near_duplicates(
        documents(spark, enumerate(map(" ".join, copies + shared_prefix_docs)))
    )
    assert_rows(
        groups_df.filter("kept").select("doc_id"),
        [(0,), *[(doc_id,) for doc_id in range(2000, 3000)]],
    )
    assert sum(comparisons) < 20_000


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 30_000)
    similar_text = generate_text(1, 29_000)
    rows = [
        (None, long_text),
        (7, similar_text),
        (8, long_text),
        *[(2, "a b")] * 3,
        (None, "c"),
        (None, "C"),
        (3, None),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).selectExpr(
        "doc_id", "lower(text)"
    )
    assert_rows(
        deduplicated_df,
        [(7, similar_text), (2, "a b"), (None, "c"), (3, None), (4, None)],
    )
