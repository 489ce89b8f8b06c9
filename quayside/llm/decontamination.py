"""Finding and removing passages of benchmarks in training documents, with built-in expressions only.

The benchmark's word windows are hashed and broadcast. Every window of every document is hashed and looked up where
the document is read, and a hit counts only if the words themselves are equal. Nothing but hits and one row for each
document is shuffled. A benchmark too large for one broadcast is cut into parts, each of which takes one scan.

A window may be in very many items, as their common instruction is. So windows and hits carry only a digest of their
list of items, and a list is looked up once for each document that it concerns.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm.frames import (
    select_keyed_texts,
    temp_column_name,
    row_key,
    stored,
    valid_utf8_text,
    join_results,
)

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 * 1024**2

_LOWERCASE_WORD_PATTERN = r"[a-z0-9\P{ASCII}]+"
_SEPARATORS_PATTERN = r"[\p{ASCII}&&\P{Alnum}]*"

# Allowances for a window's broadcast rows, and for each of its words beyond the word's text.
_BYTES_PER_ROW = 176
_BYTES_PER_WORD = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``(doc_id, text_hash, n_words, n_hit, spans, item_ids)`` for each distinct document.

    ``benchmark`` has ``item_id`` and ``text``. Each run of ``window_words`` words of an item is a window; a shorter
    item is one window, and one that is null or has no words is none. A word inside any occurrence of a window is hit.
    ``spans`` are the maximal runs of hit words, counted from 0 with the end excluded. ``item_ids`` are those of the
    items found, as sorted distinct strings; an item without an id causes hits but is not listed.
    """
    windows = stored(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    row_bytes = (
        _BYTES_PER_ROW
        + _BYTES_PER_WORD * F.size("window")
        + octet_length(array_join("window", ""))
    )
    size, shortest = windows.agg(F.sum(row_bytes), F.min(F.size("window"))).first()
    parts = math.ceil((size or 1) / broadcast_bytes)
    shares = [
        windows.drop("item_ids").filter(pmod("hash", lit(parts)) == part)
        for part in range(parts)
    ]
    scans = [
        stored(_scan(docs, share, shortest or window_words), "benchmark-hits")
        for share in shares
    ]
    hits = reduce(DataFrame.unionByName, scans)
    return _summarize_hits(
        hits.unionByName(_get_matched_item_ids(hits, windows), allowMissingColumns=True)
    )


def with_contamination(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Add what `find_contamination` ``found`` to every row, and ``contaminated``: whether any word is hit."""
    return join_results(docs, found, row_key()).withColumn(
        "contaminated", col("n_hit") > 0
    )


def drop_contaminated(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows in which `find_contamination` ``found`` nothing."""
    spans = temp_column_name()
    return _with_spans(docs, found, spans).filter(col(spans).isNull()).drop(spans)


def remove_contaminated_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Cut each hit word, with the separators after it, out of ``text``. Texts without hits stay as they are."""
    spans = temp_column_name()
    pieces = temp_column_name()
    hit = col(spans).isNotNull()
    split = when(
        hit,
        regexp_extract_all(
            "text", lit(f"(?i){_LOWERCASE_WORD_PATTERN}{_SEPARATORS_PATTERN}"), 0
        ),
    )
    starts = array_prepend(col(spans)["end"], 0)
    ends = array_append(col(spans)["start"], F.size(pieces))
    between = flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(pieces, start + 1, end - start)
        )
    )
    rest = concat(
        regexp_extract("text", f"^{_SEPARATORS_PATTERN}", 0), array_join(between, "")
    )
    marked = _with_spans(docs, found, spans).withColumn(pieces, split)
    return marked.withColumn("text", when(hit, rest).otherwise(col("text"))).drop(
        spans, pieces
    )


def _with_spans(docs: DataFrame, found: DataFrame, name: str) -> DataFrame:
    contaminated = found.filter("n_hit > 0").select(
        *row_key(), col("spans").alias(name)
    )
    return join_results(docs, stored(contaminated, "contaminated"), row_key())


def _extract_words() -> Column:
    lowered = translate(
        valid_utf8_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(_LOWERCASE_WORD_PATTERN), 0)


def _explode_window_starts(rows: DataFrame, length: int) -> DataFrame:
    """One row for each ``start`` of ``length`` words, and one in any case."""
    return rows.withColumn(
        "start", explode(sequence(lit(0), greatest(F.size("words") - length, lit(0))))
    )


def _slice_window(length: Column | int) -> Column:
    return F.slice("words", col("start") + 1, length)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _extract_words().alias("words")).filter(
        F.size("words") > 0
    )
    windows = _explode_window_starts(items, window_words).groupBy(
        _slice_window(window_words).alias("window")
    )
    listed = windows.agg(
        sort_array(collect_set(col("item_id").cast("string"))).alias("item_ids")
    )
    return listed.withColumns(
        {"hash": xxhash64("window"), "items_digest": unhex(md5(to_json("item_ids")))}
    )


def _scan(docs: DataFrame, windows: DataFrame, shortest: int) -> DataFrame:
    """Each document's verified hits, and its first place in any case, which carries its number of words.

    A place is first looked up by as many words as the shortest window has. That tells which lengths are worth trying
    there, so short items of many lengths do not multiply the work.
    """
    openings = windows.groupBy(
        xxhash64(F.slice("window", 1, shortest)).alias("opening")
    )
    lengths = broadcast(openings.agg(collect_set(F.size("window")).alias("lengths")))
    is_first = col("start") == 0
    verified = col("hash").isNotNull() & (_slice_window(col("length")) == col("window"))
    return (
        _explode_window_starts(
            select_keyed_texts(docs).select(
                *row_key(), _extract_words().alias("words")
            ),
            shortest,
        )
        .join(lengths, xxhash64(_slice_window(shortest)) == col("opening"), "left")
        .filter(col("opening").isNotNull() | is_first)
        .withColumn("length", explode_outer("lengths"))
        .join(
            broadcast(windows),
            xxhash64(_slice_window(col("length"))) == col("hash"),
            "left",
        )
        .filter(verified | is_first)
        .select(
            *row_key(),
            F.size("words").cast("long").alias("n_words"),
            when(verified, struct("start", F.size("window").alias("length"))).alias(
                "hit"
            ),
            when(verified, col("items_digest")).alias("items_digest"),
        )
    )


def _get_matched_item_ids(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """A row with ``item_ids`` for each document and each different list of items among its hits."""
    lists = windows.select("items_digest", "item_ids").distinct()
    return (
        hits.filter(isnotnull("items_digest"))
        .drop("hit")
        .distinct()
        .join(lists, "items_digest")
    )


def _summarize_hits(hits: DataFrame) -> DataFrame:
    covered = transform(
        collect_set("hit"),
        lambda hit: sequence(hit["start"], hit["start"] + hit["length"] - 1),
    )
    per_document = hits.groupBy(*row_key(), "n_words").agg(
        sort_array(array_distinct(flatten(covered))).alias("places"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    firsts = F.filter(
        "places", lambda place, at: ~get("places", at - 1).eqNullSafe(place - 1)
    )
    lasts = F.filter(
        "places", lambda place, at: ~get("places", at + 1).eqNullSafe(place + 1)
    )
    spans = zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    n_hit = F.size("places").cast("long").alias("n_hit")
    return per_document.select(
        *row_key(), "n_words", n_hit, spans.alias("spans"), "item_ids"
    )
