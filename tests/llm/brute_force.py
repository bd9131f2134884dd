"""Simple reference implementations of the operators, processing one text at a time."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from eventmart.llm.tokens import vocabulary_path


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def compute_text_metrics(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = list(filter(spaced_words, (text or "").split("\n")))
    ngram_counts = Counter(word_ngrams(words, 5))
    starts = [
        start
        for start, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
    ]
    repeated_word_count = len(
        {start + offset for start in starts for offset in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 10 or 100 * repeated_word_count > 20 * len(words),
    )


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _passes_luhn(text: str) -> bool:
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(_extract_digits(text)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


_PII_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
)


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in _PII_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_license_phrases(text: str | None) -> list[tuple[int, str]]:
    phrases = {
        "mit": ("under", "the", "mit", "license"),
        "apache-2": ("apache", "license", "version", "2"),
        "cc-by-nc": ("cc", "by", "nc"),
    }
    words = split_words(text)
    return sorted(
        (start, label)
        for label, phrase in phrases.items()
        for start, ngram in enumerate(word_ngrams(words, len(phrase)))
        if ngram == phrase
    )


def index_benchmark_ngrams(
    items: list[tuple], n: int = 10
) -> dict[tuple[str, ...], set]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for ngram in word_ngrams(words, min(n, len(words))):
                ngram_index[ngram].add(item_id)
    return dict(ngram_index)


def measure_contamination(
    text: str | None, ngram_index: dict[tuple[str, ...], set]
) -> tuple[int, set, list]:
    """Return the word count, contaminated word positions and matching benchmark item IDs."""
    words, matched_positions, item_ids = split_words(text), set(), set()
    for n in set(map(len, ngram_index)):
        for start, ngram in enumerate(word_ngrams(words, n)):
            if ngram in ngram_index:
                matched_positions.update(range(start, start + n))
                item_ids |= ngram_index[ngram]
    return (
        len(words),
        matched_positions,
        sorted(str(item_id) for item_id in item_ids if item_id is not None),
    )


def cluster_near_duplicates(rows: list[tuple]) -> list[tuple]:
    """Cluster (doc_id, text) rows by Jaccard similarity and return (doc_id, class_id, n_links).

    Compares every pair of documents that share a shingle.
    """
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (doc_id, text) in enumerate(rows):
        words = spaced_words(ascii_lower(text))
        shingle_sets.append(
            set(word_ngrams(words, min(5, len(words))))
            if words
            else {(doc_id, text, None)}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(i)
    clusters = [{i} for i in range(len(rows))]
    degrees = Counter()
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for postings in posting_lists for pair in combinations(postings, 2)
    }:
        if 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            degrees.update((a, b))
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                for member in merged:
                    clusters[member] = merged
    member_ids = [
        {rows[member][0] for member in members} - {None} for members in clusters
    ]
    return [
        (row[0], min(member_ids[i], default=None), degrees[i])
        for i, row in enumerate(rows)
    ]


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_text(text: str | None, name: str, eos_token_id: int) -> list[int]:
    return [
        *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def serialize_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(serialize_token_ids(token_ids))
