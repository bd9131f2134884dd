"""Document quality filtering with heuristic rules and line-level boilerplate detection.

A conditional random field labels each line as content or boilerplate from its structure and its
neighbours, so a short line is boilerplate inside a menu but content inside prose.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from eventmart.llm.arrays import splitmix64, row_sums
from eventmart.llm.columns import filter_by_text
from eventmart.llm.crf import ChainCrf
from eventmart.llm.line_examples import generate_example_pages
from eventmart.llm.structure import count_structure, structure_features
from eventmart.llm.tasks import with_arrow_columns
from eventmart.llm.texts import NON_SPACE, TextBatch

_CONTENT, _BOILERPLATE = 0, 1
_VERDICT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>
"""


class _Lines:
    """The non-blank lines of a batch, grouped into one CRF input sequence per text."""

    def __init__(self, texts: pa.Array):
        batch = TextBatch(texts)
        lines = batch.lines()
        counts = count_structure(
            batch.words(NON_SPACE), np.r_[lines.starts, len(batch.raw)]
        )
        nonblank_idx = np.flatnonzero(counts["words"])
        text_idx = lines.owners[nonblank_idx]

        self.offsets = nonblank_idx.searchsorted(lines.offsets)
        self.numbers = nonblank_idx - lines.offsets[text_idx]
        self.counts = {name: count[nonblank_idx] for name, count in counts.items()}
        self.seen_before = np.ones(len(nonblank_idx), bool)
        self.seen_before[
            np.unique(
                lines.hashes[nonblank_idx] + splitmix64(text_idx), return_index=True
            )[1]
        ] = False

    def features(self) -> np.ndarray:
        bias = np.ones(len(self.numbers))
        return np.column_stack(
            [bias, self.seen_before, structure_features(self.counts)]
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        return row_sums(values, self.offsets)


def _fit_crf(pages: Sequence[tuple[str, Sequence[bool]]]) -> ChainCrf:
    if any(text.count("\n") + 1 != len(is_content) for text, is_content in pages):
        raise ValueError("every line of an example needs one label")
    lines = _Lines(pa.array([text for text, _ in pages], pa.string()))
    labels = [
        _CONTENT if is_content[line_number] else _BOILERPLATE
        for (_, is_content), line_numbers in zip(
            pages, np.split(lines.numbers, lines.offsets[1:])
        )
        for line_number in line_numbers
    ]
    return ChainCrf.fit(lines.features(), lines.offsets, np.array(labels, np.int64))


def fit_line_model(examples: DataFrame, max_examples: int = 2000) -> ChainCrf:
    """Train on at most `max_examples` rows of `text` and `is_content` (one flag per line)."""
    valid_examples = examples.select("text", "is_content").dropna()
    return _fit_crf(
        valid_examples.orderBy(xxhash64("text")).limit(max_examples).collect()
    )


@cache
def default_line_model() -> ChainCrf:
    """Return the default line model, trained on synthetic pages.

    It detects menus, all-caps text, decorative lines, keyword stuffing, markup and bare numbers.
    """
    return _fit_crf(generate_example_pages(600))


def apply_quality_rules(
    docs: DataFrame,
    model: ChainCrf | None = None,
    min_words: int = 10,
    max_repeated_percent: int = 20,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics and a `kept` flag for each `text`. Words are split on ASCII whitespace.

    Adds `n_words`, `word_chars`, `n_symbols` (count of `#*$%&|<>`), `n_dup_lines` (non-blank lines
    that duplicate an earlier line) and `n_repeat_words` (words in repeated 5-grams).
    `base_failed` flags too few words or too many repeated words. `boilerplate_lines` holds
    zero-based line numbers, and `content_share` is the fraction of word characters outside them.

    Null or empty text gets 0 for all counts and `content_share`, and is not kept. Lines with tied
    scores are labelled as content.
    """
    model = model or default_line_model()

    def evaluate_batch(texts: pa.Array) -> dict:
        lines = _Lines(texts)
        is_boilerplate = model.decode(lines.features(), lines.offsets) == _BOILERPLATE
        totals = {name: lines.total(count) for name, count in lines.counts.items()}
        n_words = totals["words"]
        n_chars = totals["characters"]
        n_repeated = totals["repeated"]
        failed = (n_words < min_words) | (
            100 * n_repeated > max_repeated_percent * n_words
        )
        share = lines.total(lines.counts["characters"] * ~is_boilerplate) / np.maximum(
            n_chars, 1
        )
        boilerplate_idx = np.flatnonzero(is_boilerplate)
        return {
            "n_words": n_words,
            "word_chars": n_chars,
            "n_symbols": totals["symbol"],
            "n_dup_lines": lines.total(lines.seen_before),
            "n_repeat_words": n_repeated,
            "base_failed": failed,
            "kept": ~failed & (share >= min_content_share),
            "content_share": share,
            "boilerplate_lines": pa.ListArray.from_arrays(
                boilerplate_idx.searchsorted(lines.offsets),
                lines.numbers[boilerplate_idx].astype(np.int32),
            ),
        }

    return with_arrow_columns(docs, evaluate_batch, _VERDICT_SCHEMA, "text")


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return rows that pass `apply_quality_rules` with `settings`, preserving the input schema."""
    return filter_by_text(
        docs, lambda df: apply_quality_rules(df, **settings).filter("kept")
    )
