"""Tests for token counts, using an independent unigram tokenizer as the reference."""

from random import Random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from quayside.llm.tokens import PrefixTrie, read_piece_scores, with_token_counts
from tests.comparison import assert_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def test_counts_most_likely_segmentation_not_shortest():
    trie = PrefixTrie(
        {"a": -1.0, "b": -1.0, "c": -1.0, "ab": -3.0, "bc": -2.0, "xyz": -1.0}
    )
    assert [
        trie.count_tokens(pretoken) for pretoken in ("ab", "abc", "xyz", "xy", "aé😀")
    ] == [2, 2, 1, 2, 7]


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie({"a": -1.0})
    for pretoken in ("abcd", "abce", "ab", "abcd"):
        trie.count_tokens(pretoken)
    assert trie.nodes == len(["", "a", "ab", "abc", "abcd", "abce"])


@pytest.mark.parametrize("depth", [1, 3, 16])
def test_max_depth_limits_trie_size_without_changing_counts(depth):
    rng = Random(depth)
    scores = {
        "".join(rng.choices("abé", k=rng.randint(1, 6))): -rng.randint(1, 9)
        for _ in range(200)
    }
    for length in range(120):
        pretoken = "".join(rng.choices("aabbé😀", k=length))
        shallow_trie = PrefixTrie(scores, max_depth=depth)
        assert shallow_trie.count_tokens(pretoken) == PrefixTrie(scores).count_tokens(
            pretoken
        )
        assert shallow_trie.nodes == 1 + min(depth, length)


def test_counts_match_reference_tokenizer_across_trie_resets(spark, sample_dir):
    scores = read_piece_scores()
    min_score = min(scores.values())
    fallback_pieces = [
        ("<unk>", min_score),
        *[(f"<0x{byte:02X}>", min_score) for byte in range(256)],
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*fallback_pieces, *scores.items()], unk_id=0, byte_fallback=True
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")

    def reference_token_count(text: str | None) -> int:
        return len(tokenizer.encode(f" {text}")) if text else 0

    texts = [text for (text,) in run_sql(sample_dir, "SELECT text FROM documents")] + [
        *EDGE_CASE_TEXTS,
        "  a▁b  𓀀 ",
    ]
    counts_df = with_token_counts(
        documents(spark, enumerate(texts)), scores, max_nodes=20_000
    )
    assert_rows(
        counts_df.drop("text"),
        [(doc_id, reference_token_count(text)) for doc_id, text in enumerate(texts)],
    )
