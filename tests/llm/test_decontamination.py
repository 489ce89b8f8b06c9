"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

from random import Random

import pytest

from quayside.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
    with_contamination,
)
from tests.building import create_df
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, tokenize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text, WORD_PATTERN)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [MAX_BROADCAST_BYTES, 15_000], ids=["one scan", "several scans"]
)
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    random = Random(4)

    def random_text(num_words: int) -> str:
        return "".join(random.choice(["a ", "A_", "é, "]) for _ in range(num_words))

    items = [(item_id, random_text(14)) for item_id in range(5, 12)]
    items += [
        (1, "One"),
        (1, "b-a"),
        (2, None),
        (3, "?!"),
        (None, "İ 😀"),
        (4, generate_text(1, 40)),
        (40, generate_text(1, 12)),
    ]
    texts = [
        *map(random_text, range(60)),
        *EDGE_CASE_TEXTS,
        f"{generate_text(2, 30_000)} {generate_text(1, 25)}",
        generate_text(1, 9),
    ]
    rows = [*enumerate(texts), (None, "one"), (None, "two"), (7, "ONE!"), (7, "ONE!")]
    docs_df = documents(spark, rows)
    contamination_df = find_contamination(
        docs_df, create_df(spark, ITEMS_SCHEMA, items), broadcast_bytes=broadcast_bytes
    )
    expected = [
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    ]
    assert_rows(
        with_contamination(docs_df, contamination_df).drop("text", "spans"), expected
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = create_df(
        spark, ITEMS_SCHEMA, [(1, "what is two plus two"), (2, "four")]
    )
    rows = [
        (1, '"What is two-plus-two?"\nFour, I think. Or four'),
        (2, "Two plus three."),
        (3, None),
        (4, "four"),
    ]
    docs_df = documents(spark, rows)
    contamination_df = find_contamination(docs_df, benchmark_df, window_words=3)
    assert_rows(
        contamination_df.filter("doc_id = 1").select("spans"), [([(0, 6), (9, 10)],)]
    )
    assert_rows(
        remove_contaminated_spans(docs_df, contamination_df),
        [(1, '"I think. Or '), *rows[1:3], (4, "")],
    )
    assert_rows(drop_contaminated(docs_df, contamination_df), rows[1:3])


def test_empty_benchmark_produces_no_matches(spark):
    contamination_df = find_contamination(
        documents(spark, [(1, "a b")]), create_df(spark, ITEMS_SCHEMA, [])
    )
    assert_rows(contamination_df.drop("text_hash"), [(1, 2, 0, [], [])])


def test_shared_instruction_reports_all_item_ids(spark):
    instruction = "answer the following question about the passage below in one word"
    items = [(item_id, f"{instruction} q{item_id}") for item_id in range(600)]
    rows = [
        (1, f"{instruction}. " * 200),
        (2, "following question about the passage below in one word, Q7 q8"),
    ]
    rows += [(3, "The following question about the passage below, in one word: q7")]
    docs_df = documents(spark, rows)
    result_df = with_contamination(
        docs_df, find_contamination(docs_df, create_df(spark, ITEMS_SCHEMA, items))
    )
    assert_rows(
        result_df.drop("text", "spans"),
        [(doc_id, *reference_contamination(text, items)) for doc_id, text in rows],
    )
