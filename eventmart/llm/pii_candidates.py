"""Candidate span generation and feature extraction for the PII classifier.

The patterns are intentionally permissive: spans can overlap, and most are numbers that are not PII.
"""

import re
from collections.abc import Iterator

from eventmart.llm.pii_patterns import (
    KINDS,
    Span,
    extract_digits,
    is_card_number,
    is_ip_address,
)

# Prefilter: lines without a match contain no spans. Must be compatible with both RE2 and `re`.
TRIGGER = r"[0-9@=:]|[\[(](?:at|AT)[\])]| (?:dot|DOT) "

_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| @ )"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) )"
_MAILBOX = r"(?<![.-])[\w.+-]{1,64}+"
_LABEL = r"[\w-]{1,63}+"

# Each pattern is tried at the start of every word. Its single capture group is the candidate span.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(rf"(?<![\w+])(?={pattern}(?!\w))"))
    for kind, pattern in (
        ("email", rf"({_MAILBOX}(?:{_AT}|@){_LABEL}(?:(?:{_DOT}|\.){_LABEL}){{1,4}})"),
        ("email", rf"({_MAILBOX} (?:at|AT) {_LABEL}(?:{_DOT}{_LABEL}){{1,4}})"),
        ("ip", r"([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})"),
        ("ip", r"(?<!:)([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})"),
        (
            "card",
            r"([0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})",
        ),
        ("phone", r"(\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14})"),
        (
            "account",
            r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?|[0-9]{8,12})",
        ),
        (
            "national_id",
            r"([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[A-Z]{1,2}[0-9]{6,8}[A-Z]?)",
        ),
        ("birth_date", r"([0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4})"),
        ("device", r"([0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5})"),
        ("secret", r"(?<![/-])(?=[A-Za-z_+/-]*+[0-9])([A-Za-z0-9_+/-]{20,}+={0,2})"),
        ("secret", r"\w{2,40}+[\"']? ?[=:] ?[\"']?([^\s\"',;]{6,200}+)"),
    )
]

# Keyword stems that indicate the type of a nearby value, in English, German, French and Spanish.
_CUES = [
    re.compile(rf"(?<![a-z])(?:{stems})")
    for stems in (
        "e?mail|contact|write|schreib|courriel|correo",
        "ip|host|server|client|address|logged|mac |device",
        "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
        "phone|tel[ .:eé]|tél|call|mobil|cell|fax|handy|móvil",
        "account|iban|konto|compte|cuenta|wire",
        "ssn|social sec|passport|pasaporte|passeport|tax id|licen[cs]e no|ausweis",
        "born|birth|dob|gebo|geburt|naissance|nacimiento",
        "token|secret|passw|pwd|key|apikey|bearer|auth|mot de passe|contraseña",
        "order|invoice|isbn|sku|serial|tracking|ticket|part |item|total|price|population|rechnung",
        "version|release|build|section|chapter|commit|sha|md5|checksum|hash|uuid|published|updated",
    )
]
_CONTEXT_CHARS = 28
_DIGIT_GROUPS = re.compile(r"[0-9]+")
_DATE = re.compile(
    r"(19|20)\d\d[./-][01]?\d[./-][0-3]?\d|[0-3]?\d[./-][0-3]?\d[./-](19|20)?\d\d"
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{8,30}")
_KEY_PREFIX = re.compile(r"AKIA|gh[pos]_|[sp]k[_-]|xox[bp]-|eyJ")
_TOP_DOMAIN = re.compile(r"\b(com|org|net|edu|gov|info|io|de|fr|es|uk)$", re.IGNORECASE)
_NUMBER_BEFORE = re.compile(r"[0-9][ ()./:-]{0,2}$")
_NUMBER_AFTER = re.compile(r"[ ./:-]?[0-9]")


def find_candidate_spans(line: str) -> Iterator[Span]:
    for kind, pattern in _CANDIDATE_PATTERNS:
        for match in pattern.finditer(line):
            yield Span(kind, *match.span(1))


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    if not _IBAN.fullmatch(compact):
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _format_features(value: str) -> list[float]:
    group_lengths = [len(group) for group in _DIGIT_GROUPS.findall(value)] or [0]
    return [
        len(value),
        len(set(value)),
        len(extract_digits(value)),
        sum(map(str.islower, value)) / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        *map(value.count, " .-/:(["),
        value.startswith(("+", "0")),
        is_card_number(value),
        is_ip_address(value.replace("[.]", ".")),
        _is_iban(value),
        bool(_DATE.match(value)),
        bool(_KEY_PREFIX.match(value)),
        bool(_TOP_DOMAIN.search(value)),
    ]


def _context_features(before: str, after: str) -> list[float]:
    return [
        *(bool(cue.search(before)) for cue in _CUES),
        before.rstrip("\"' ").endswith(("=", ":")),
        before.endswith(("$", "€", "£", "#", "/")),
        bool(_NUMBER_BEFORE.search(before)),
        bool(_NUMBER_AFTER.match(after)),
    ]


def span_features(line: str, span: Span) -> list[float]:
    before = line[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    return [
        *(kind == span.kind for kind in KINDS),
        *_format_features(line[span.start : span.end]),
        *_context_features(before, line[span.end : span.end + _CONTEXT_CHARS]),
    ]
