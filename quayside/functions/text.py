"""Search tokenization: lowercased runs of Unicode letters and digits, with no stemming or accent folding."""

from __future__ import annotations

import unicodedata
from functools import reduce
from itertools import groupby
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    trim,
    when,
)

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return trim(text) == ""


def tokens(text: Column) -> Column:
    """Tokenize the text, preserving token order."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def query_tokens(query: str) -> list[str]:
    """Tokenize a search query with the same rules that `tokens` applies to documents."""
    runs = groupby(
        query.lower(), key=lambda character: unicodedata.category(character)[0] in "LN"
    )
    return ["".join(characters) for is_token, characters in runs if is_token]


def matches_any_token(text: Column, query: str) -> Column:
    """Check whether the text contains any query token. A substring prefilter avoids tokenizing most rows."""
    terms = query_tokens(query)
    if not terms:
        return lit(False)
    may_match = reduce(or_, [lower(text).contains(term) for term in terms])
    return may_match & arrays_overlap(tokens(text), lit(terms))


def phrase_count(text: Column, phrase: str) -> Column:
    """Count occurrences of the phrase's token sequence in the text, including overlapping matches."""
    terms = query_tokens(phrase)
    if not terms:
        return lit(0)
    may_match = reduce(and_, [lower(text).contains(term) for term in terms])
    normalized_text = concat(lit(" "), array_join(tokens(text), " "), lit(" "))
    return when(
        may_match, regexp_count(normalized_text, lit(f" (?={' '.join(terms)} )"))
    ).otherwise(0)
