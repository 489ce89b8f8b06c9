"""Document quality filtering using heuristic rules and a likelihood ratio over hashed n-grams.

Two multinomials over hashed n-grams are fitted in one pass: one on trusted documents and one on the whole corpus
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A document's score is the mean
log-likelihood ratio of its n-grams, and a fixed threshold replaces resampling. No text is shuffled.

The features are unigrams and bigrams of words and of word shapes, such as "capitalised, ends in a comma" or
"repeats the previous word". Shapes generalise across languages, so they detect junk even with few trusted documents.

A few toxic words in otherwise good text barely affect that mean, so a second score uses only the *avoided* words:
those that occur in many distinct contexts in the corpus but almost never in trusted documents. No blocklist is needed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, broadcast, col, lit, log

from quayside.functions.numbers import sum_or_zero
from quayside.llm.batches import with_kernel_columns, flat_map_texts
from quayside.llm.frames import bounded_sample, stored
from quayside.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    as_bytes,
    hash_strings,
    isin_sorted,
    sorted_distinct,
    split_words,
    string_bytes,
    window_hashes,
)

MAX_TRUSTED_DOCUMENTS = 500_000
MIN_SCORE = -0.5
MIN_AVOIDED_SCORE = -0.015
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS

# Additive smoothing for the numerator and denominator, which shrinks the log ratios of rare n-grams towards zero.
_PRIOR_COUNT = 5.0

# Words are also counted separately, lowercased and trimmed of punctuation, in a larger bucket range after the n-grams.
# These counts are document frequencies; otherwise the topic words of a few long texts would be flagged as avoided.
_WORD_BUCKET_BITS = 24

# Thresholds for an avoided word: the maximum log ratio, the maximum share of trusted counts (plus one occurrence), and
# the minimum bits set in its 64-bit context bitmap. Duplicates of one passage set the same bits, so they add nothing.
_AVOIDED_LOG_RATIO = -2.0
_AVOIDED_SHARE = 1e-6
_AVOIDED_CONTEXT_BITS = 20

# Word shapes preserve punctuation and map other bytes to a class: lowercase, uppercase or digit.
_BYTE_CLASS_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_CLASS_TABLE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASS_TABLE[[*string.ascii_uppercase.encode()]] = ord("A")
_BYTE_CLASS_TABLE[[*string.digits.encode()]] = ord("0")

_COUNTS_SCHEMA = "bucket int, raw bigint, target bigint, contexts bigint"
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "score double, avoided_score double"
)


class LogRatios(NamedTuple):
    """Log ratios for all n-gram buckets, plus the sorted buckets and log ratios of the avoided words.

    Its size is bounded by the fixed bucket counts.
    """

    ngrams: np.ndarray
    avoided_buckets: np.ndarray
    avoided: np.ndarray


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each label where ``quality`` is 1 and ``toxic`` is null or not 1."""
    return labels.filter("quality = 1 and not toxic <=> 1").select("doc_id")


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED_DOCUMENTS
) -> LogRatios:
    """Compute each hash bucket's log ratio of probability in trusted documents to probability in all of ``docs``.

    ``trusted`` has a ``doc_id`` column. At most ``max_trusted`` of these ids are used, to bound the broadcast size;
    corpus counts include every document. Without trusted documents, all log ratios are zero and no word is avoided.
    """
    sample = bounded_sample(trusted.select("doc_id").dropna(), max_trusted).withColumn(
        "trusted", lit(True)
    )
    flagged_docs = docs.select("doc_id", "text").join(
        broadcast(sample), "doc_id", "left"
    )
    partial_counts = flat_map_texts(
        flagged_docs, _count_features, _COUNTS_SCHEMA, col("trusted").isNotNull()
    )
    agg_exprs = [
        F.sum("raw").alias("raw"),
        F.sum("target").alias("target"),
        bit_or("contexts").alias("contexts"),
    ]
    counts = stored(partial_counts.groupBy("bucket").agg(*agg_exprs), "ngram-counts")
    is_word = col("bucket") >= _BUCKETS
    return LogRatios(
        _compute_ngram_log_ratios(counts.filter(~is_word)),
        *_find_avoided_words(counts.filter(is_word)),
    )


def with_quality_metrics(
    docs: DataFrame,
    log_ratios: LogRatios,
    min_score: float = MIN_SCORE,
    min_avoided_score: float = MIN_AVOIDED_SCORE,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the word count and the total code points in those words;
    - ``n_symbols``: characters that are in `SYMBOLS`;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a window of `REPEAT_WINDOW` words that occurs more than once in the text;
    - ``score``: the mean of ``log_ratios`` over the document's n-grams;
    - ``avoided_score``: the sum of ``log_ratios`` over the document's avoided words, divided by ``n_words``;
    - ``base_failed``: fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` percent repeated words;
    - ``kept``: not ``base_failed``, and the two scores are at least ``min_score`` and ``min_avoided_score``.

    Null or empty text gets zero metrics and fails. Rows are scored on their own full text only, so duplicates agree.
    """
    ratios_bc = docs.sparkSession.sparkContext.broadcast(tuple(log_ratios))
    metrics_df = with_kernel_columns(
        docs,
        lambda texts: _compute_metrics(texts, LogRatios(*ratios_bc.value)),
        _METRICS_SCHEMA,
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    fails_rules = (col("n_words") < MIN_WORDS) | is_repetitive
    meets_thresholds = (col("score") >= min_score) & (
        col("avoided_score") >= min_avoided_score
    )
    return metrics_df.withColumns(
        {"base_failed": fails_rules, "kept": ~fails_rules & meets_thresholds}
    )


def _compute_ngram_log_ratios(counts: DataFrame) -> np.ndarray:
    counts_table = counts.drop("contexts").toArrow()
    raw, target = np.zeros((2, _BUCKETS))
    raw[counts_table["bucket"].to_numpy()] = counts_table["raw"].to_numpy()
    target[counts_table["bucket"].to_numpy()] = counts_table["target"].to_numpy()
    expected = raw * target.sum() / max(raw.sum(), 1)
    return np.log((target + _PRIOR_COUNT) / (expected + _PRIOR_COUNT))


def _find_avoided_words(counts: DataFrame) -> list[np.ndarray]:
    """Return the sorted buckets of the avoided words and their log ratios."""
    raw_total, target_total = counts.agg(
        sum_or_zero("raw"), sum_or_zero("target")
    ).first()
    expected = col("raw") * (target_total / max(raw_total, 1))
    log_ratio = log((col("target") + 1) / (expected + 1))
    avoided_df = counts.filter(
        (log_ratio <= _AVOIDED_LOG_RATIO)
        & (col("target") <= 1 + _AVOIDED_SHARE * target_total)
        & (bit_count("contexts") >= _AVOIDED_CONTEXT_BITS)
    )
    return [
        column.to_numpy()
        for column in avoided_df.select("bucket", log_ratio)
        .toArrow()
        .sort_by("bucket")
        .columns
    ]


def _compute_ngram_buckets(
    words: TokenizedTexts,
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    hashes: np.ndarray,
) -> Iterator[tuple]:
    """Yield, for each n-gram type, the bucket and document index of every occurrence."""
    doc_indices = words.owners()
    is_bigram_start = words.begins_window(2)
    shapes = _compute_word_shapes(vocabulary)[word_ids] << np.uint64(1)
    shapes[1:] |= is_bigram_start[:-1] & (word_ids[1:] == word_ids[:-1])
    for unigrams in (hashes, shapes):
        yield _hash_to_bucket(unigrams), doc_indices
        yield _hash_to_bucket(window_hashes(unigrams, 2)[is_bigram_start]), doc_indices[
            is_bigram_start
        ]


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * HASH_MULTIPLIER) >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _compute_word_buckets(vocabulary: pa.Array) -> np.ndarray:
    normalized = pc.ascii_trim(pc.ascii_lower(vocabulary), string.punctuation)
    return _BUCKETS + (
        hash_strings(normalized) >> np.uint64(64 - _WORD_BUCKET_BITS)
    ).view(np.int64)


def _compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Pack the classes of each word's first byte and last two bytes into one integer."""
    offsets, data = string_bytes(vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    head, penultimate, tail = (
        _BYTE_CLASS_TABLE[data[pos]]
        for pos in (first, np.maximum(first, last - 1), last)
    )
    return head << np.uint64(16) | penultimate << np.uint64(8) | tail


def _count_features(texts: pa.Array, trusted: pa.Array) -> list[np.ndarray]:
    """Return a batch's counts as `_COUNTS_SCHEMA` columns: n-gram rows (without contexts) first, then word rows."""
    words = split_words(texts)
    is_trusted = trusted.to_numpy(zero_copy_only=False)
    vocabulary, word_ids = words.encoded()
    hashes = hash_strings(vocabulary)[word_ids]
    ngram_counts = _count_ngrams(
        _compute_ngram_buckets(words, vocabulary, word_ids, hashes), is_trusted
    )
    buckets, bucket_indices = np.unique(
        _compute_word_buckets(vocabulary), return_inverse=True
    )
    word_counts = _count_words(
        words, buckets, bucket_indices[word_ids], hashes, is_trusted
    )
    return [
        np.concatenate(parts) for parts in zip(ngram_counts, word_counts, strict=True)
    ]


def _count_ngrams(occurrences: Iterator[tuple], is_trusted: np.ndarray) -> tuple:
    raw, target = np.zeros((2, _BUCKETS), dtype=np.int64)
    for buckets, doc_indices in occurrences:
        raw += np.bincount(buckets, minlength=_BUCKETS)
        target += np.bincount(buckets[is_trusted[doc_indices]], minlength=_BUCKETS)
    nonzero_buckets = np.flatnonzero(raw)
    return (
        nonzero_buckets,
        raw[nonzero_buckets],
        target[nonzero_buckets],
        np.zeros_like(nonzero_buckets),
    )


def _count_words(
    words: TokenizedTexts,
    buckets: np.ndarray,
    bucket_indices: np.ndarray,
    hashes: np.ndarray,
    is_trusted: np.ndarray,
) -> tuple:
    """Return each bucket's document frequencies and 64-bit context bitmap. Each trigram it starts sets one bit."""
    doc_indices, doc_buckets = np.divmod(
        sorted_distinct(words.owners() << 32 | bucket_indices), 1 << 32
    )
    raw, target = (
        np.bincount(x, minlength=len(buckets))
        for x in (doc_buckets, doc_buckets[is_trusted[doc_indices]])
    )
    is_trigram_start = words.begins_window(3)
    bitmaps = np.zeros((len(buckets), 64), dtype=bool)
    bitmaps[
        bucket_indices[is_trigram_start],
        _hash_to_bucket(window_hashes(hashes, 3)[is_trigram_start]) % 64,
    ] = True
    return buckets, raw, target, np.packbits(bitmaps).view(np.int64)


def _compute_metrics(texts: pa.Array, log_ratios: LogRatios) -> tuple:
    words = split_words(texts)
    vocabulary, word_ids = words.encoded()
    hashes = hash_strings(vocabulary)[word_ids]
    log_ratio_sums, ngram_counts = np.zeros((2, len(texts)))
    for buckets, doc_indices in _compute_ngram_buckets(
        words, vocabulary, word_ids, hashes
    ):
        log_ratio_sums += np.bincount(
            doc_indices, log_ratios.ngrams[buckets], len(texts)
        )
        ngram_counts += np.bincount(doc_indices, minlength=len(texts))
    avoided_sums = np.bincount(
        words.owners(),
        _lookup_avoided_log_ratios(vocabulary, log_ratios)[word_ids],
        len(texts),
    )
    encoded_texts = as_bytes(texts)
    return (
        words.counts(),
        words.totals(pc.utf8_length(vocabulary).to_numpy()[word_ids]),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts],
        [_count_duplicate_lines(text) for text in encoded_texts],
        words.totals(_repeated_window_mask(words, hashes)),
        log_ratio_sums / np.maximum(ngram_counts, 1),
        avoided_sums / np.maximum(words.counts(), 1),
    )


def _lookup_avoided_log_ratios(
    vocabulary: pa.Array, log_ratios: LogRatios
) -> np.ndarray:
    """Return the log ratio of each avoided word in the vocabulary, and zero for all other words."""
    buckets = _compute_word_buckets(vocabulary)
    ratios = np.zeros(len(vocabulary))
    is_avoided = isin_sorted(buckets, log_ratios.avoided_buckets)
    ratios[is_avoided] = log_ratios.avoided[
        np.searchsorted(log_ratios.avoided_buckets, buckets[is_avoided])
    ]
    return ratios


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.begins_window(REPEAT_WINDOW))
    window_keys = (
        window_hashes(hashes, REPEAT_WINDOW) + words.owners().view(np.uint64)
    )[starts]
    order = np.argsort(window_keys)
    duplicate_indices = np.flatnonzero(np.diff(window_keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(hashes), dtype=bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
