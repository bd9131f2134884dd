"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and one binary classifier over byte n-grams predicts each bit.
Decoding picks the nearest codeword, so it tolerates a few bit errors. Distances are exponential
losses, weighted by each classifier's accuracy on each language (Escalera, Pujol and Radeva, 2010).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    char_length,
    col,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from eventmart.llm.arrays import sigmoid
from eventmart.llm.tasks import with_arrow_columns
from eventmart.llm.texts import TextBatch
from eventmart.operators.joins import join_on
from eventmart.sources.scratch import Scratch

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_BUCKET_BITS = 12
_NGRAM_SIZES = (2, 3, 4)
# Each batch of texts becomes a dense matrix with one column per hash bucket.
_BATCH_SIZE = 128
# Augment each example with an excerpt of this many characters so the model generalises to short texts.
_EXCERPT_LENGTH = 24


def _ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed n-gram frequencies."""
    batch = TextBatch(texts, lower=True, terminator=" " * (max(_NGRAM_SIZES) - 1))
    # Prepend a space to the first text; the others get theirs from the previous text's terminator.
    fourgrams = np.ndarray(
        len(batch.raw), "<u4", b" " + batch.raw + bytes(4), strides=(1,)
    ).copy()
    for from_end in (1, 2):
        fourgrams[batch.offsets[1:] - from_end] = 0
    row_starts = np.repeat(
        np.arange(len(batch)) << _BUCKET_BITS, np.diff(batch.offsets)
    )
    counts = np.zeros(len(batch) << _BUCKET_BITS, np.float32)
    for size in _NGRAM_SIZES:
        hashes = fourgrams & (1 << 8 * size) - 1
        hashes *= 0x9E3779B1
        hashes >>= 32 - _BUCKET_BITS
        counts += np.bincount(row_starts + hashes, minlength=len(counts))
    counts = counts.reshape(len(batch), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language, aiming to maximise the minimum Hamming distance.

    Up to six languages use an exhaustive code, with one bit per binary split. Larger sets use the
    best of 100 random codes of `10 log2 n` bits.
    """
    if n_languages <= 6:
        splits = np.arange(1, max(1 << n_languages >> 1, 2))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_splits = np.tile(
        2 * (np.arange(n_languages)[:, None] % 2) - 1, (100, 1, n_bits)
    )
    codes = np.random.default_rng(0).permuted(balanced_splits, axis=1)
    off_diagonal = ~np.eye(n_languages, dtype=bool)
    return min(
        codes, key=lambda code: np.einsum("ab,cb->ac", code, code)[off_diagonal].max()
    )


def _margins(profiles: np.ndarray, classifiers: np.ndarray) -> np.ndarray:
    return np.einsum("tg,bg->tb", profiles, classifiers)


def _fit_classifiers(profiles: np.ndarray, target_bits: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per codeword bit with mini-batch AdaGrad."""
    rng = np.random.default_rng(0)
    classifiers = np.zeros((target_bits.shape[1], profiles.shape[1]), np.float32)
    sum_squared_grads = np.full_like(classifiers, 1e-6)
    for _ in range(400):
        batch_idx = rng.integers(len(profiles), size=64)
        errors = sigmoid(_margins(profiles[batch_idx], classifiers)) - (
            target_bits[batch_idx] > 0
        )
        gradient = (
            np.einsum("tb,tg->bg", errors / len(batch_idx), profiles[batch_idx])
            + 1e-5 * classifiers
        )
        sum_squared_grads += gradient**2
        classifiers -= 0.3 * gradient / np.sqrt(sum_squared_grads)
    return classifiers


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier. `code` and `reliability` have one row per language, `classifiers` one per bit."""

    languages: list[str]
    code: np.ndarray
    classifiers: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language scores: the normalised inverse of its weighted loss per codeword."""
        losses = np.exp(-np.clip(margins, -30, 30)[:, None, :] * self.code)
        inverse_losses = 1 / (losses * self.reliability).sum(axis=2)
        return inverse_losses / inverse_losses.sum(axis=1, keepdims=True)

    def identify(self, docs: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Add the predicted language `lang_pred`, its `score` from 0 to 1, and an `ambiguous` flag.

        A prediction is ambiguous if the top two scores differ by less than `min_score_gap`. Ties
        are broken alphabetically. Text that is null or has no letters is labelled `und` with a
        score of 0, as is every text if the model has no languages.
        """

        def predict_batch(texts: pa.Array) -> dict:
            has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
            scores = np.zeros((len(texts), 2 + len(self.languages)))
            scores[:, 2:] = self.decode(
                _margins(_ngram_profiles(texts), self.classifiers)
            )
            scores *= has_letter.to_numpy(zero_copy_only=False)[:, None]
            second_best, best = np.sort(scores, axis=1)[:, -2:].T
            labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
            return {
                "lang_pred": labels.take(scores.argmax(axis=1)),
                "score": best,
                "ambiguous": best - second_best < min_score_gap,
            }

        schema = "lang_pred string, score double, ambiguous boolean"
        return with_arrow_columns(
            docs, predict_batch, schema, "text", max_rows=_BATCH_SIZE
        )


def _sample_training_data(
    labelled: DataFrame, per_language: int, max_examples: int, scratch: Scratch
) -> pa.Table:
    """Collect a sample stratified by `lang`, with n-gram `profiles` of each full text and its excerpt."""
    texts = labelled.select("lang", "text", xxhash64("text").alias("draw"))
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    text_hashes = scratch.store(texts.select("lang", "draw").distinct())
    # Downsample to about twice the quota first, so a dominant language cannot skew the window partitions.
    downsampled = join_on(text_hashes, text_hashes.groupBy("lang").count(), ["lang"])
    downsampled = downsampled.filter(pmod("draw", "count") < 2 * per_language)
    row_num = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    text_hashes = downsampled.select("lang", "draw", row_num.alias("turn"))
    sample_keys = (
        text_hashes.filter(col("turn") <= per_language)
        .orderBy("turn", "lang")
        .limit(max_examples)
    )
    sample = texts.join(broadcast(sample_keys), ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )

    def extract_profiles(full_texts: pa.Array, excerpts: pa.Array) -> dict:
        profiles = np.hstack(
            [_ngram_profiles(full_texts), _ngram_profiles(excerpts)]
        ).astype(np.float16)
        return {"profiles": [row.tobytes() for row in profiles]}

    excerpt_start = greatest(floor((char_length("text") - _EXCERPT_LENGTH) / 2), lit(1))
    inputs = ("text", substring("text", excerpt_start, _EXCERPT_LENGTH))
    with_profiles = with_arrow_columns(
        sample, extract_profiles, "profiles binary", *inputs, max_rows=_BATCH_SIZE
    )
    return with_profiles.select("lang", "draw", "profiles").toArrow()


def fit_language_model(
    labelled: DataFrame, per_language: int = 500, max_examples: int = 8000
) -> LanguageModel:
    """Train on (`text`, `lang`) rows, using at most `per_language` per language and `max_examples` in total.

    Rows with a null language or no letters are ignored, and texts are deduplicated per language.
    """
    with Scratch(labelled.sparkSession, "languages") as scratch:
        examples = _sample_training_data(labelled, per_language, max_examples, scratch)
    examples = examples.sort_by([("lang", "ascending"), ("draw", "ascending")])
    languages, lang_idx = np.unique(examples["lang"].to_pylist(), return_inverse=True)
    code = build_codewords(len(languages))
    lang_idx = np.repeat(lang_idx, 2)
    if not len(languages):
        return LanguageModel(
            [], code, np.zeros((1, 1 << _BUCKET_BITS), np.float32), code
        )

    profiles = np.frombuffer(b"".join(examples["profiles"].to_pylist()), np.float16)
    profiles = profiles.astype(np.float32).reshape(len(lang_idx), -1)
    classifiers = _fit_classifiers(profiles, code[lang_idx])
    correct_counts = np.ones(code.shape)
    np.add.at(
        correct_counts, lang_idx, _margins(profiles, classifiers) * code[lang_idx] > 0
    )
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages.tolist(), code, classifiers, reliability)
