"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. All
stages except the last preserve their input columns, regardless of name. Every stage returns an
empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, crc32, when

from eventmart.llm import datasets
from eventmart.llm.columns import temp_column_name
from eventmart.llm.decontamination import drop_contaminated
from eventmart.llm.jaccard_join import drop_near_duplicates
from eventmart.llm.packing import tokenize_and_chunk, pack_pieces
from eventmart.llm.pii import redact_pii
from eventmart.llm.quality_rules import drop_low_quality
from eventmart.llm.queries import PACKING_END_ID, PACKING_VOCABULARY
from eventmart.llm.tokens import vocabulary_path
from eventmart.session import configure_local_scratch
from eventmart.sources.files import Location
from eventmart.sources.journal import Journal
from eventmart.sources.scratch import Scratch, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or mostly boilerplate."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since answers often appear near questions."""
    return drop_contaminated(docs, datasets.benchmark(spark, sf_dir))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII, keeping all rows and recomputing `n_chars` where the text changed."""
    original_col = temp_column_name()
    redacted_df = redact_pii(docs.withColumn(original_col, col("text")))
    n_chars = when(col("text") != col(original_col), char_length("text").cast("long"))
    return redacted_df.withColumn("n_chars", coalesce(n_chars, "n_chars")).drop(
        original_col
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, checksum and packed position."""
    chunks_df = tokenize_and_chunk(
        docs, vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids"))).pieces


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


@dataclass(frozen=True)
class StageResult:
    """The path and row count of a stage's Parquet output."""

    name: str
    path: str
    rows: int


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> list[StageResult]:
    """Run the stages on `documents`, writing each result under `output` for the next to read.

    A journal in `output` records completed stages, so an interrupted run resumes after the last
    one. Each attempt writes to a new directory, and existing files are never modified. An output is
    tied to one input: a different `sf_dir` is rejected, and changed datasets need a new `output`.
    """
    output_dir = Location(spark, output)
    source = Location(spark, sf_dir).qualified().path
    journal = Journal(output_dir / "journal")
    docs = datasets.documents(spark, sf_dir)
    results = []
    for name, stage in STAGES:
        if not (entry := journal.finished(name)):
            stage_dir = Scratch(spark, name, output_dir).folder
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(stage_dir.path)
            row_count = spark.read.parquet(stage_dir.path).count()
            entry = {"source": source, "saved_in": stage_dir.name, "rows": row_count}
            journal.record(name, entry)
        if entry["source"] != source:
            raise ValueError(f"{output} already holds results for {entry['source']}")
        results.append(
            StageResult(name, (output_dir / entry["saved_in"]).path, entry["rows"])
        )
        docs = spark.read.parquet(results[-1].path)
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed chunks of `documents`, writing stage outputs to shared scratch space."""
    results = run_pipeline(spark, sf_dir, Scratch(spark, "corpus").folder.path)
    return spark.read.parquet(results[-1].path)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="takes each stage's result; name it again to resume"
    )
    args = parser.parse_args(argv)
    configure_local_scratch()
    spark = SparkSession.builder.getOrCreate()
    for result in run_pipeline(spark, args.data_dir, args.output):
        print(result.name, result.rows, result.path, sep="\t")


if __name__ == "__main__":
    main()
