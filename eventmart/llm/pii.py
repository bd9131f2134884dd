"""Detect and redact personally identifiable information (PII).

Well-formed email addresses, IP addresses, card numbers and international phone numbers are always
detected. For other PII, permissive patterns generate overlapping candidate spans, boosted trees
score each by its format and context, and calibrated thresholds select the ones to redact.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from eventmart.llm.boosting import BoostedTrees, Calibration, threshold_for_precision
from eventmart.llm.columns import temp_column_name
from eventmart.llm.pii_candidates import TRIGGER, find_candidate_spans, span_features
from eventmart.llm.pii_examples import generate_example_lines
from eventmart.llm.pii_patterns import KINDS, Span, find_validated_spans, span_order
from eventmart.llm.tasks import with_arrow_columns

_FINDINGS_SCHEMA = (
    "findings array<struct<kind: string, start: int, end: int, certain: boolean>>"
)
_CANDIDATE_BATCH_SIZE = 4096
_TRIGGER = re.compile(TRIGGER)


def _find_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield (start offset, line) for each line that may contain PII. Spans never cross lines."""
    end = 0
    while trigger := _TRIGGER.search(text, end):
        start = text.rfind("\n", 0, trigger.start()) + 1
        end = text.find("\n", trigger.start())
        end = len(text) if end < 0 else end
        yield start, text[start:end]


def _shift_span(span: Span, offset: int) -> Span:
    return Span(span.kind, span.start + offset, span.end + offset)


def _extract_candidates(text: str) -> Iterator[tuple[Span, list[float]]]:
    for start, line in _find_candidate_lines(text):
        for span in dict.fromkeys(find_candidate_spans(line)):
            yield _shift_span(span, start), span_features(line, span)


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], precision: float
    ) -> "SpanModel":
        """Train the trees on 75% of the examples and calibrate on the held-out 25%."""
        candidates = [
            (features, span in true_spans, span.kind, i % 4 == 3)
            for i, (text, true_spans) in enumerate(examples)
            for span, features in _extract_candidates(text)
        ]
        if len({held_out for *_, held_out in candidates}) < 2:
            raise ValueError(
                "the examples have too few candidates to both learn and calibrate"
            )
        rows, labels, kinds, held_out = map(np.array, zip(*candidates))
        trees = BoostedTrees.fit(rows[~held_out], labels[~held_out])
        margins, labels, kinds = (
            trees.margins(rows[held_out]),
            labels[held_out],
            kinds[held_out],
        )
        calibration = Calibration.fit(margins, labels)
        probs = calibration(margins)
        thresholds = {
            kind: threshold_for_precision(
                probs[kinds == kind], labels[kinds == kind], precision
            )
            for kind in KINDS
        }
        return cls(trees, calibration, thresholds)

    def _accepted(self, text: str) -> Iterator[tuple[Span, float]]:
        for batch in batched(_extract_candidates(text), _CANDIDATE_BATCH_SIZE):
            spans, rows = zip(*batch)
            probs = self.calibration(self.trees.margins(np.array(rows)))
            yield from (
                (s, p) for s, p in zip(spans, probs) if p >= self.thresholds[s.kind]
            )

    def find(self, text: str) -> list[tuple[Span, bool]]:
        """Return sorted (span, certain) pairs, where `certain` means validated by format alone.

        Candidates are processed by descending length, then descending probability. A candidate is
        skipped if previously selected spans fully cover it.
        """
        findings = {
            _shift_span(span, start): True
            for start, line in _find_candidate_lines(text)
            for span in find_validated_spans(line)
        }
        covered = np.zeros(len(text), bool)
        for span in findings:
            covered[span.start : span.end] = True
        for span, _ in sorted(
            self._accepted(text), key=lambda x: (x[0].start - x[0].end, -x[1])
        ):
            if not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                findings[span] = False
        return [(span, findings[span]) for span in sorted(findings, key=span_order)]


def fit_span_model(
    examples: DataFrame, precision: float = 0.98, max_examples: int = 20_000
) -> SpanModel:
    """Train on at most `max_examples` rows of `text` and labeled `spans` (kind, start, end).

    Each kind's threshold is the lowest that reaches `precision` on held-out examples.
    """
    valid_df = examples.select("text", "spans").dropna()
    sample = valid_df.orderBy(xxhash64("text")).limit(max_examples).collect()
    labeled = [
        (text, [Span(s.kind, s.start, s.end) for s in spans]) for text, spans in sample
    ]
    return SpanModel.fit(labeled, precision)


@cache
def default_span_model() -> SpanModel:
    """Return a model trained on common PII formats and context keywords in four languages."""
    return SpanModel.fit(generate_example_lines(5000), precision=0.98)


def _find_candidate_rows(texts: pa.Array) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, TRIGGER)).to_pylist()


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a `findings` array (`kind`, `start`, `end`, `certain`) of the PII in each `text`.

    Offsets are in code points, and `end` is exclusive. Findings are sorted by start, then by kind
    in `KINDS` order, and may overlap. A null or empty text has no findings.
    """
    model = model or default_span_model()

    def detect_batch(texts: pa.Array) -> dict:
        findings = [[] for _ in range(len(texts))]
        for row in _find_candidate_rows(texts):
            findings[row] = [
                (*span, certain) for span, certain in model.find(texts[row].as_py())
            ]
        return {"findings": findings}

    return with_arrow_columns(docs, detect_batch, _FINDINGS_SCHEMA, "text")


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each finding in `text` with a placeholder such as `[EMAIL]`.

    Overlapping findings share one placeholder. All other characters and null texts are unchanged.
    """
    model = model or default_span_model()
    redacted_col = temp_column_name()

    def redact_batch(texts: pa.Array) -> dict:
        """Redact texts, using null for those without findings to avoid serializing them back."""
        redacted = [None] * len(texts)
        for row in _find_candidate_rows(texts):
            text = texts[row].as_py()
            if findings := model.find(text):
                redacted[row] = _redact_spans(text, [span for span, _ in findings])
        return {redacted_col: redacted}

    docs = with_arrow_columns(docs, redact_batch, f"{redacted_col} string", "text")
    return docs.withColumn("text", coalesce(redacted_col, "text")).drop(redacted_col)
