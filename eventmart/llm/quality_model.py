"""Quality scoring with a factorisation machine over word, structure and metadata features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from eventmart.llm.arrays import lengths_to_offsets, sigmoid
from eventmart.llm.factorisation import FactorisationMachine, SparseRows
from eventmart.llm.structure import count_structure, structure_features
from eventmart.llm.tasks import with_arrow_columns
from eventmart.llm.texts import NON_SPACE, TextBatch

# Word features are numerous and sparse, so they need stronger regularisation.
_WORD_PENALTY, _STATISTIC_PENALTY = 3e-3, 1e-5


@dataclass(frozen=True)
class FeatureConfig:
    """Feature set of `2 ** word_bits` word hash buckets, structure stats and numeric `metadata`."""

    metadata: Sequence[str] = ()
    word_bits: int = 14

    def inputs(self) -> list[Column]:
        return [col("text"), *(col(name).cast("double") for name in self.metadata)]

    def of(self, texts: pa.Array, *metadata: pa.Array) -> SparseRows:
        batch = TextBatch(texts)
        words = batch.words(NON_SPACE)
        buckets = (words.hashes >> 64 - self.word_bits).view(np.int64)
        keys, counts = np.unique(
            words.owners << self.word_bits | buckets, return_counts=True
        )
        text_idx = keys >> self.word_bits
        n_distinct = np.bincount(text_idx, minlength=len(batch))
        n_words = np.diff(words.offsets)

        dense = [np.ones(len(batch)), n_distinct / np.maximum(n_words, 1)]
        for column in metadata:
            values = column.to_numpy(zero_copy_only=False)
            is_finite = np.isfinite(values)
            dense += [~is_finite, np.arcsinh(np.where(is_finite, values, 0)) / 10]
        dense = np.column_stack(
            [*dense, structure_features(count_structure(words, batch.offsets))]
        )
        dense_indices = np.tile(
            (1 << self.word_bits) + np.arange(dense.shape[1]), len(batch)
        )
        insert_positions = np.repeat(n_distinct.cumsum(), dense.shape[1])
        return SparseRows(
            lengths_to_offsets(n_distinct + dense.shape[1]),
            np.insert(
                keys - (text_idx << self.word_bits), insert_positions, dense_indices
            ),
            np.insert(
                np.sqrt(counts / n_words[text_idx]), insert_positions, dense.ravel()
            ),
        )


@dataclass(frozen=True)
class QualityModel:
    features: FeatureConfig
    machine: FactorisationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1.

        Null text is treated as empty, and metadata may be null.
        """

        def score_batch(*columns: pa.Array) -> dict:
            return {"score": sigmoid(self.machine.margins(self.features.of(*columns)))}

        return with_arrow_columns(
            docs, score_batch, "score double", *self.features.inputs()
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, features: FeatureConfig, max_examples: int
) -> pa.Table:
    """Collect `label`, `features` and `values` for a deterministic sample based on `doc_id`."""
    hash_order = (xxhash64("doc_id"), col("doc_id"))
    doc_labels = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    doc_labels = (
        doc_labels.agg(avg("label").alias("label"))
        .orderBy(*hash_order)
        .limit(max_examples)
    )
    sample = docs.select("doc_id", *features.inputs()).join(
        broadcast(doc_labels), "doc_id"
    )

    def extract_features(*columns: pa.Array) -> dict:
        rows = features.of(*columns)
        return {
            "features": pa.ListArray.from_arrays(
                rows.offsets, rows.features.astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                rows.offsets, rows.values.astype(np.float32)
            ),
        }

    schema = "features array<int>, values array<float>"
    examples = with_arrow_columns(
        sample.distinct(), extract_features, schema, *features.inputs()
    )
    examples = examples.select("doc_id", "label", "features", "values")
    return (
        examples.orderBy(*hash_order, xxhash64("values")).limit(max_examples).toArrow()
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    rank: int = 6,
    max_examples: int = 5000,
) -> QualityModel:
    """Train on at most `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Null ids and labels are ignored, multiple labels for an id are averaged, and identical rows are
    deduplicated. With no training examples, every score is 0.5.
    """
    examples = _sample_training_data(docs, labels, features, max_examples)
    indices, values = (
        examples[column].combine_chunks() for column in ("features", "values")
    )
    rows = SparseRows(
        lengths_to_offsets(indices.value_lengths().to_numpy()),
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    empty_doc = features.of(
        pa.array([""]), *(pa.array([0.0]) for _ in features.metadata)
    )
    feature_counts = [1 << features.word_bits, len(empty_doc.features)]
    penalties = np.repeat([_WORD_PENALTY, _STATISTIC_PENALTY], feature_counts)
    machine = FactorisationMachine.fit(
        rows, examples["label"].to_numpy(), penalties, rank
    )
    return QualityModel(features, machine)
