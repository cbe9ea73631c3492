"""Pattern-based PII detection for email addresses, IP addresses, and card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Every identifier contains an @ before a domain, or a digit followed by six digits or separators.
IDENTIFIER_PREFILTER_PATTERN = "[0-9@](?:(?<=@)[A-Za-z0-9-]|[ ().0-9-]{6})"
# Prefix lengths that identify a card's issuer and, roughly, a phone number's country and area.
_GROUP_DIGITS = {"card": 6, "phone": 4}

# The email and IP patterns also match a bare prefix, which is then discarded. This scans a long
# run of letters or digits once instead of retrying from every character.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_PREFILTER_REGEX = re.compile(IDENTIFIER_PREFILTER_PATTERN)


class Span(NamedTuple):
    """A text span with code point offsets and a replacement string."""

    kind: str
    start: int
    end: int
    replacement: str


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost matches that pass validation, ordered by kind and start offset."""
    if not _PREFILTER_REGEX.search(text):
        return
    for kind, pattern in _PATTERNS.items():
        if kind != "email" or "@" in text:
            for match in pattern.finditer(text):
                if (match.lastindex or not pattern.groups) and _is_valid(
                    kind, match[0]
                ):
                    yield Span(kind, *match.span(), f"[{kind.upper()}]")


def get_identifier_lineage(kind: str, raw_value: str) -> tuple[str, str, str]:
    """Return an identifier's kind, group (domain, subnet, issuer or area) and normalised value."""
    if kind == "email":
        normalised = raw_value.lower()
        group = "*@" + normalised.partition("@")[2]
    elif kind == "ip":
        normalised = ".".join(
            octet.lstrip("0") or "0" for octet in raw_value.split(".")
        )
        group = normalised.rpartition(".")[0] + ".*"
    else:
        normalised = _extract_digits(raw_value)
        group = normalised[: _GROUP_DIGITS[kind]] + "*"
    return f"{kind}:*", f"{kind}:{group}", f"{kind}:{normalised}"


def _is_valid(kind: str, raw_value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in raw_value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    if kind == "card":
        return 13 <= len(digits := _extract_digits(raw_value)) <= 19 and _passes_luhn(
            digits
        )
    if kind == "phone":
        return 9 <= len(_extract_digits(raw_value)) <= 15
    return True


def _extract_digits(raw_value: str) -> str:
    return "".join(filter(str.isdigit, raw_value))


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0
