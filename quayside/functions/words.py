"""Tokenization that matches a search cluster's ``standard`` analyzer.

The analyzer splits text at the word boundaries of Unicode Standard Annex #29 and lowercases each word. Unlike
`quayside.functions.text.tokens`, it keeps ``don't``, ``read_timeout``, ``3.14`` and words with combining accents
as single terms, and emits each Han character as a separate term.

Java regexes have no Word_Break property, so the UAX #29 classes are built from their definitions. Which
characters count as letters therefore depends on the JVM's Unicode version.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    flatten,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    transform,
    when,
)

MAX_TERM_LENGTH = 255

# Character classes from table 3 of UAX #29.
_EXTEND_OR_FORMAT = r"[[\p{M}\p{Cf}\x{FF9E}\x{FF9F}\x{1F3FB}-\x{1F3FF}]&&[^\x{200B}]]"
_KATAKANA = r"[\p{IsKatakana}\x{3031}-\x{3035}\x{309B}\x{309C}\x{30A0}\x{30FC}\x{FF70}]"
_SOUTHEAST_ASIAN = (
    r"[[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}]"
    r"&&[\p{L}\p{M}]]"
)
_IDEOGRAPH = r"[\p{IsHan}\p{IsHiragana}]"
_HEBREW = r"[\x{05D0}-\x{05F2}\x{FB1D}\x{FB1F}-\x{FB28}\x{FB2A}-\x{FB4F}]"
_DIGIT = r"[\p{Nd}\x{066B}]"
_CONNECTOR = r"[\p{Pc}\x{202F}]"
_MID_LETTER = r"['.:\x{00B7}\x{0387}\x{05F4}\x{2018}\x{2019}\x{2024}\x{2027}\x{FE13}\x{FE52}\x{FE55}\x{FF07}\x{FF0E}\x{FF1A}]"
_MID_NUM = (
    r"[',.;\x{037E}\x{0589}\x{060C}\x{060D}\x{066C}\x{07F8}\x{2018}\x{2019}\x{2024}\x{2044}\x{FE50}\x{FE52}\x{FE54}"
    r"\x{FF07}\x{FF0C}\x{FF0E}\x{FF1B}]"
)
_ZERO_WIDTH_JOINER = r"\x{200D}"
_REGIONAL_INDICATOR = r"[\x{1F1E6}-\x{1F1FF}]"

# The Extended_Pictographic property of Unicode Technical Standard #51.
_PICTOGRAPH = (
    r"[\x{00A9}\x{00AE}\x{203C}\x{2049}\x{2122}\x{2139}\x{2194}-\x{2199}\x{21A9}\x{21AA}\x{231A}\x{231B}\x{2328}"
    r"\x{2388}\x{23CF}\x{23E9}-\x{23F3}\x{23F8}-\x{23FA}\x{24C2}\x{25AA}\x{25AB}\x{25B6}\x{25C0}\x{25FB}-\x{25FE}"
    r"\x{2600}-\x{2605}\x{2607}-\x{2612}\x{2614}-\x{2685}\x{2690}-\x{2705}\x{2708}-\x{2712}\x{2714}\x{2716}\x{271D}"
    r"\x{2721}\x{2728}\x{2733}\x{2734}\x{2744}\x{2747}\x{274C}\x{274E}\x{2753}-\x{2755}\x{2757}\x{2763}-\x{2767}"
    r"\x{2795}-\x{2797}\x{27A1}\x{27B0}\x{27BF}\x{2934}\x{2935}\x{2B05}-\x{2B07}\x{2B1B}\x{2B1C}\x{2B50}\x{2B55}"
    r"\x{3030}\x{303D}\x{3297}\x{3299}\x{1F000}-\x{1F0FF}\x{1F300}-\x{1F3FA}\x{1F400}-\x{1F53D}\x{1F546}-\x{1F64F}"
    r"\x{1F680}-\x{1F6FF}\x{1F7D5}-\x{1F7FF}\x{1F90C}-\x{1F93A}\x{1F93C}-\x{1F945}\x{1F947}-\x{1FAFF}]"
)

# Unicode script lookups are slow, so classes that need one are only tested on non-ASCII characters.
_NOT_ASCII = r"(?=[^\x00-\x7F])"
_MARKS = rf"(?:{_NOT_ASCII}{_EXTEND_OR_FORMAT})*+"
_OTHER_LETTER = (
    rf"{_NOT_ASCII}(?!{_EXTEND_OR_FORMAT}|{_KATAKANA}|{_SOUTHEAST_ASIAN}|\p{{IsIdeographic}}|\p{{IsHiragana}})"
    r"[\p{IsAlphabetic}\x{05F3}]"
)
_LETTER = rf"(?:[A-Za-z]|{_OTHER_LETTER})"

_HEBREW_QUOTE = rf"""{_HEBREW}{_MARKS}(?:"{_MARKS}(?={_HEBREW}))"""
_LETTERS = (
    rf"(?:[A-Za-z]++|{_OTHER_LETTER}){_MARKS}(?:{_MID_LETTER}{_MARKS}(?={_LETTER}))?"
)
_DIGITS = rf"{_DIGIT}++{_MARKS}(?:{_MID_NUM}{_MARKS}(?={_DIGIT}))?"
_ALPHANUMERIC_RUN = rf"(?:(?:{_HEBREW_QUOTE}|{_LETTERS}|{_DIGITS})++|(?:{_NOT_ASCII}{_KATAKANA}{_MARKS})++)"
_CONNECTORS = rf"(?:{_CONNECTOR}{_MARKS})++"
_WORD = rf"(?:{_CONNECTORS})?+{_ALPHANUMERIC_RUN}(?:{_CONNECTORS}{_ALPHANUMERIC_RUN}?+)*+(?:(?<={_HEBREW})'{_MARKS})?"
_EMOJI = rf"{_PICTOGRAPH}{_MARKS}(?:(?<={_ZERO_WIDTH_JOINER}){_PICTOGRAPH}{_MARKS})*+|(?:{_REGIONAL_INDICATOR}{_MARKS}){{2}}"
_KEYCAP = r"[#*]\x{FE0F}?\x{20E3}" + _MARKS
_NON_WORD_TERM = rf"{_KEYCAP}|{_NOT_ASCII}(?:{_IDEOGRAPH}{_MARKS}|(?:{_SOUTHEAST_ASIAN}{_MARKS})++|{_EMOJI})"

# The first alternative is only a fast path for plain ASCII words, the most common case.
TERM_PATTERN = rf"[a-z]++(?=[.,]? )|(?![ .,])(?:{_WORD}|{_NON_WORD_TERM})"


def standard_terms(text: Column) -> Column:
    """Return the text's terms in order. Words longer than `MAX_TERM_LENGTH` are split into multiple terms."""
    # The analyzer lowercases each character independently, which differs from Spark for these two uppercase letters.
    lowered = lower(replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ")))
    words = regexp_extract_all(lowered, lit(TERM_PATTERN), 0)
    return flatten(transform(words, _split_long_word))


def _split_long_word(word: Column) -> Column:
    chunks = regexp_extract_all(word, lit(rf"(?s).{{1,{MAX_TERM_LENGTH}}}"), 0)
    return when(octet_length(word) <= MAX_TERM_LENGTH, array(word)).otherwise(chunks)
