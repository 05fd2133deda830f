"""Regex detection of PII in standard formats. Every search is linear in the text length."""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text range with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each kind and drop those that fail validation.

    Spans are sorted by start offset, with ties in `PATTERN_KINDS` order.
    """
    spans = list(_find_emails(text))
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip_address),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return sort_by_start(spans)


def sort_by_start(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, preserving input order for ties."""
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails, matching the domain first to avoid rescanning long words that lack one."""
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        has_mailbox = start < domain.start()
        if has_mailbox:
            yield Span("email", start, domain.end())
        cursor = domain.end() if has_mailbox else domain.start()


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_DIGIT.findall(match)) <= 15
