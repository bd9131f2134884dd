"""Pattern-based PII detection. Every search runs in time linear in the text length."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "national_id", "birth_date", "device", "secret")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def span_order(span: Span) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def passes_luhn(number: str) -> bool:
    doubled = number[-2::-2].translate(str.maketrans(digits, "0246813579"))
    return sum(map(int, number[::-2] + doubled)) % 10 == 0


def is_ip_address(quad: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in quad.split(".")]
    return len(octets) == 4 and all(
        len(o) == 3 and o.isdigit() and o <= "255" for o in octets
    )


def is_card_number(run: str) -> bool:
    number = extract_digits(run)
    return 12 <= len(number) <= 19 and passes_luhn(number)


def _is_phone_number(run: str) -> bool:
    return 9 <= len(extract_digits(run)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from the `@`, as a left-to-right search is quadratic on long words."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def find_validated_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each base kind that pass its validation."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _DOTTED_QUAD, is_ip_address),
        ("card", _DIGIT_RUN, is_card_number),
        ("phone", _INTERNATIONAL_NUMBER, _is_phone_number),
    ):
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())
