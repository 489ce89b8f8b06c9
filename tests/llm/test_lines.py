"""Tests for line deduplication: the cuckoo filter, the index against a brute-force reference, and restoring lines."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from quayside.llm.cuckoo import CuckooFilter, FilterFullError
from quayside.llm.lines import LineIndex, restore_lines
from quayside.llm.words import ascii_lower
from tests.comparison import assert_rows, executed_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

FOOTER = "Subscribe to the newsletter"


def reference_line_dedup(texts: dict[int, str]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\r\x0b\x0c"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        return (
            len(normalize(line)) < 20
            or len(doc_ids_by_line[normalize(line)]) < 3
            or doc_id == max(doc_ids_by_line[normalize(line)])
        )

    return [
        (
            text_id,
            "\n".join(line for line in text.split("\n") if should_keep(text_id, line)),
        )
        for text_id, text in texts.items()
    ]


def test_cuckoo_filter_contains_inserted_keys_but_not_deleted_keys():
    retained_keys, deleted_keys, unseen_keys = np.random.default_rng(1).integers(
        -(2**63), 2**63, (3, 7500)
    )
    cuckoo_filter = CuckooFilter.sized_for(len(retained_keys))
    cuckoo_filter.insert(np.concatenate([retained_keys, deleted_keys]))
    cuckoo_filter.delete(deleted_keys)
    reloaded = CuckooFilter(cuckoo_filter.to_bytes())
    assert reloaded.might_contain(retained_keys).all()
    assert (
        reloaded.might_contain(np.concatenate([deleted_keys, unseen_keys])).sum() <= 5
    )
    with pytest.raises(FilterFullError):
        reloaded.insert(np.concatenate([deleted_keys, unseen_keys]))


def test_long_line_in_three_or_more_documents_is_kept_only_in_highest_doc_id(spark):
    short_line, long_line = "é" * 19, "é" * 20
    texts = {
        1: f"{FOOTER}\n{short_line}\n{long_line}\n\t{FOOTER.upper()}\r",
        2: f"{short_line}\n{long_line}\n{FOOTER}\nIn two documents, twice over\nIn two documents, twice over",
        3: f"{FOOTER}\n{long_line}\n{short_line}\n{FOOTER}\nIn two documents, twice over",
        0: f"{long_line.upper()}\n{FOOTER}\n",
        -1: FOOTER,
    }
    docs_df = documents(spark, texts.items())
    deduped_df = (
        LineIndex.build(docs_df)
        .deduplicate(docs_df)
        .selectExpr("doc_id", "text", "n_lines", "removed.position")
    )
    expected = [
        (1, short_line, 4, [0, 2, 3]),
        (
            2,
            f"{short_line}\nIn two documents, twice over\nIn two documents, twice over",
            5,
            [1, 2],
        ),
        (3, texts[3], 5, []),
        (0, f"{long_line.upper()}\n", 3, [1]),
        (-1, "", 1, [0]),
    ]
    assert_rows(deduped_df, expected)


def test_duplicate_rows_count_once_and_null_ids_sort_first(spark):
    other_line = "This line is in a repeated row"
    rows = [
        (None, FOOTER),
        (None, f"a\n{FOOTER}"),
        (1, FOOTER),
        *[(2, other_line)] * 3,
        (3, other_line),
    ]
    docs_df = documents(spark, rows)
    deduped_df = LineIndex.build(docs_df).deduplicate(docs_df)
    assert_rows(
        deduped_df.select("doc_id", "text"), [(None, ""), (None, "a"), *rows[2:]]
    )


def test_restore_lines_reverses_deduplication(spark):
    rows = list(
        enumerate(
            [FOOTER, f"\n{FOOTER}", f"{FOOTER}\na\n\n {FOOTER}\n", *EDGE_CASE_TEXTS * 3]
        )
    )
    docs_df = documents(spark, rows)
    assert_rows(restore_lines(LineIndex.build(docs_df).deduplicate(docs_df)), rows)


def test_incremental_updates_match_full_rebuild(spark, tmp_path):
    random = Random(2)
    lines = [f"One of the shared lines, number {i}" for i in range(600)]
    texts = {doc_id: "\n".join(random.choices(lines, k=30)) for doc_id in range(80)}
    updates = {doc_id: "\n".join(lines[:50]) for doc_id in (3, 70)}
    initial_texts = dict(list(texts.items())[:8])
    final_texts = {
        doc_id: text for doc_id, text in (texts | updates).items() if doc_id % 3
    }

    # Filters sized for the initial documents are too small for the rest, so the insert has to rebuild them.
    initial_index = LineIndex.build(documents(spark, initial_texts.items()), shards=2)
    initial_index.insert(documents(spark, (texts | updates).items())).save(
        str(tmp_path / "index")
    )
    upserted_index = LineIndex.load(spark, str(tmp_path / "index"))
    final_index = upserted_index.delete(spark.range(0, 100, 3).toDF("doc_id"))

    for index, corpus in [
        (initial_index, initial_texts),
        (upserted_index, texts | updates),
        (final_index, final_texts),
    ]:
        assert_rows(
            index.deduplicate(documents(spark, corpus.items())).select(
                "doc_id", "text"
            ),
            reference_line_dedup(corpus),
        )
        occupied_slots = sum(
            np.count_nonzero(np.frombuffer(row.slots, "<u2"))
            for row in index.filters.collect()
        )
        assert occupied_slots == index.counts.filter("n_documents >= 3").count()


def test_query_plans_do_not_grow_with_number_of_updates(spark, monkeypatch):
    monkeypatch.setattr("quayside.llm.lines._CHANGES_PER_FOLD", 2)
    texts = {
        doc_id: f"{FOOTER}\nThe own line of document {doc_id}" for doc_id in range(5)
    }
    docs_df = documents(spark, texts.items())
    compacted_index = (
        LineIndex.build(docs_df.filter("doc_id < 2"))
        .insert(docs_df.filter("doc_id > 0"))
        .delete(docs_df.filter("doc_id = 4"))
    )
    assert "Join" not in executed_plan(compacted_index.references) + executed_plan(
        compacted_index.counts
    )

    deduped_df = compacted_index.delete(docs_df.filter("doc_id = 3")).deduplicate(
        docs_df.filter("doc_id < 3")
    )
    assert_rows(
        deduped_df.select("doc_id", "text"),
        reference_line_dedup({doc_id: texts[doc_id] for doc_id in range(3)}),
    )
