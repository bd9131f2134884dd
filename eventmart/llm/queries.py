"""Queries that run each operator with its production settings over a full dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    char_length,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
)

from eventmart.llm import datasets
from eventmart.llm.decontamination import find_contamination
from eventmart.llm.jaccard_join import similarity_classes
from eventmart.llm.language import fit_language_model
from eventmart.llm.licenses import scan_licenses
from eventmart.llm.packing import tokenize_and_chunk, pack_pieces
from eventmart.llm.pii import detect_pii
from eventmart.llm.pii_patterns import BASE_KINDS
from eventmart.llm.quality_model import FeatureConfig, fit_quality_model
from eventmart.llm.quality_rules import apply_quality_rules
from eventmart.llm.token_files import read_token_files, write_token_files
from eventmart.llm.tokens import vocabulary_path
from eventmart.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    example_sites,
    fit_url_model,
    classify_urls,
)
from eventmart.sources.scratch import Scratch

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
MIN_QUALITY_SCORE = 0.7
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 0
STREAM_VOCABULARY = "byte_bpe_50k.json"
STREAM_END_ID = 2


def _is_held_out() -> Column:
    """Flag a deterministic 25% holdout that must not be trained on. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _to_sorted_csv(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, segmenting names with a vocabulary from the page text."""
    pages = datasets.pages(spark, data_dir)
    texts = pages.select(regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    model = fit_url_model(example_sites(spark), texts)
    return classify_urls(pages.select("page_id", "url"), model, URL_RULES).drop("url")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the `certain` findings."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter(certain_findings, lambda f: f["kind"] == kind)).cast(
            "long"
        )

    certain_findings = F.filter("findings", lambda finding: finding["certain"])
    return detect_pii(datasets.documents(spark, data_dir)).select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(certain_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    docs = datasets.documents(spark, data_dir)
    chunks = tokenize_and_chunk(
        docs, vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")).pieces


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate line numbers and `kept` flag."""
    docs = datasets.documents(spark, data_dir).select("doc_id", "text")
    return apply_quality_rules(docs).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the held-out labels."""
    n_chars = coalesce("n_chars", char_length("text")).alias("n_chars")
    docs = datasets.documents(spark, data_dir).select("doc_id", "text", n_chars)
    labels = datasets.labels(spark, data_dir).filter(~_is_held_out())
    labels = labels.select("doc_id", col("quality").alias("label"))
    model = fit_quality_model(docs, labels, FeatureConfig(metadata=("n_chars",)))
    return model.score(docs).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, both for verbatim matches and for all matches."""
    verbatim = F.filter("notices", lambda notice: notice["verbatim"])
    return scan_licenses(datasets.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(verbatim).cast("long").alias("n_base"),
        array_min(verbatim["first_word"]).alias("first_word"),
        array_max(verbatim["first_word"]).alias("last_word"),
        _to_sorted_csv(verbatim["label"]).alias("base_labels"),
        _to_sorted_csv(col("notices.label")).alias("labels"),
        coalesce(array_max("notices.similarity"), lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    docs = datasets.documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(docs, datasets.benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_to_sorted_csv(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training without the held-out documents."""
    docs = datasets.documents(spark, data_dir)
    predictions = fit_language_model(docs.filter(~_is_held_out())).identify(docs)
    held_out = _is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return similarity_classes(datasets.documents(spark, data_dir))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's stream offset and checksum."""
    path = Scratch(spark, "token-files").folder.path
    docs = datasets.documents(spark, data_dir)
    write_token_files(docs, path, vocabulary_path(STREAM_VOCABULARY), STREAM_END_ID)
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
