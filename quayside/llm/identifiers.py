"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) in a single text in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")


class Span(NamedTuple):
    """An identifier's kind and location, as zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, in `IDENTIFIER_KINDS` order.

    Matches of different kinds may overlap. A match that fails validation is discarded entirely: IP octets must be at
    most 255, card numbers must have 13 to 19 digits and pass the Luhn check, and phone numbers must have 9 to 15 digits.
    """
    spans = list(_find_emails(text)) if "@" in text else []
    if _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_valid_ip),
            ("card", _CARD_PATTERN, _is_valid_card),
            ("phone", _PHONE_PATTERN, _is_valid_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match.group())
            ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning left from each domain. Matching the local part first would be quadratic on long words."""
    prev_email_end = prev_domain_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        lower_bound = max(prev_email_end, prev_domain_start)
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        prev_domain_start = domain.start()
        if start < domain.start():
            prev_email_end = domain.end()
            yield Span("email", start, prev_email_end)


def _is_valid_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(candidate: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(candidate))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_valid_phone(candidate: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(candidate)) <= 15
