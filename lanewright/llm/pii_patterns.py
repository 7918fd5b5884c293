"""Regex-based PII detection with validation: email and IP addresses, card numbers and international phone numbers.

Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped, and its
substrings are not retried. Every search runs in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = (string.ascii_letters + string.digits + "._%+-").encode()
_EMAIL_DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(rb"[0-9](?<![0-9][0-9])[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_BYTES = bytes(byte for byte in range(256) if chr(byte) not in string.digits)
# Maps each digit to its contribution to the Luhn checksum when doubled.
_LUHN_DOUBLING_TABLE = bytes.maketrans(b"0123456789", b"0246813579")


class Span(NamedTuple):
    """A detected PII range ``[start, end)``. ``by_pattern`` is true if it was matched by a regex pattern."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True


def _find_emails(text: bytes) -> Iterator[Span]:
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(cursor, text.rfind(b"@", cursor, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor)


def _is_ip(match: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in match.split(b".")]
    return all(len(octet) <= 3 and int(octet or b"0") <= 255 for octet in octets)


def _is_card(match: bytes) -> bool:
    digits = match.translate(None, _NON_DIGIT_BYTES)
    luhn_digits = digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)
    return (
        14 <= len(digits) <= 19
        and (sum(luhn_digits) - ord("0") * len(luhn_digits)) % 10 == 0
    )


def _is_phone(match: bytes) -> bool:
    return 10 <= len(match.translate(None, _NON_DIGIT_BYTES)) <= 15


def find_pattern_spans(text: bytes) -> list[Span]:
    """Return the valid matches in a text as byte ranges, sorted by start and then by ``KINDS`` order."""
    spans = list(_find_emails(text))
    if text.translate(None, _NON_DIGIT_BYTES):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)
