"""Classify pages by URL, applying explicit rules first and falling back to a word-based model.

Site names often concatenate words, as in `bestonlinecasino`. A unigram model picks the segmentation
that maximizes the product of the word probabilities, so `essex` stays one word and `sexcams`
becomes two. Multinomial naive Bayes then scores the words in the host and path.

The vocabulary is joined as a DataFrame and is never collected or truncated. Each distinct name is
segmented once and each distinct host and path is scored once, however many pages share it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    least,
    lit,
    log,
    lower,
    md5,
    nvl,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from eventmart.llm.columns import ascii_lower, temp_column_name
from eventmart.llm.tasks import with_arrow_columns
from eventmart.llm.url_examples import BLOCKED_PHRASES, ALLOWED_PHRASES
from eventmart.operators.joins import join_on
from eventmart.sources.frames import create_local_dataframe
from eventmart.sources.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"

_MAX_WORD_LENGTH = 24
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def _extract_alpha_tokens(text: Column | str) -> Column:
    """Extract lowercase alphabetic tokens from a text column."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def viterbi_segment(
    name: str, edges: Sequence[tuple[int, int, float]], oov_log_prob: float
) -> list[str]:
    """Return the most likely segmentation, given (start, end, log-probability) for known words.

    An out-of-vocabulary (OOV) span scores `oov_log_prob` minus log(26) per letter. The penalty is
    additive, so the Viterbi search tracks the best OOV start incrementally and stays linear.
    """
    letter_penalty = math.log(26)
    edges_by_end = [[] for _ in range(len(name) + 1)]
    for start, end, log_prob in edges:
        edges_by_end[end].append((start, log_prob))
    best, best_oov = [(0.0, 0)], (-math.inf, 0)
    for end in range(1, len(name) + 1):
        score, start = max(best_oov, (best[-1][0] + oov_log_prob, end - 1))
        best_oov = (score - letter_penalty, start)
        best.append(
            max([best_oov, *((best[s][0] + p, s) for s, p in edges_by_end[end])])
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


@dataclass(frozen=True)
class Unigrams:
    """A unigram model holding the `count` of each `word` and the total word count."""

    counts: DataFrame
    total: int

    @classmethod
    def fit(cls, texts: DataFrame) -> "Unigrams":
        """Count word occurrences in the `text` column, ignoring nulls."""
        words = texts.select(explode(_extract_alpha_tokens("text")).alias("word"))
        counts, metrics = Scratch(texts.sparkSession, "unigrams").store_measured(
            words.groupBy("word").count(), total=F.sum("count")
        )
        return cls(counts, metrics["total"] or 1)

    def split(self, names: DataFrame) -> DataFrame:
        """Segment each distinct `name` into `words`, treating words over 24 letters as unknown."""
        start = col("start")
        end = col("end")
        length = char_length("name")
        ends = sequence(start + 1, least(length, start + _MAX_WORD_LENGTH))
        substrings = (
            names.select("name")
            .distinct()
            .withColumn("start", explode(sequence(lit(0), length - 1)))
            .withColumn("end", explode(ends))
            .select(
                unhex(md5("name")).alias("digest"),
                # Keep the name on one row to avoid shuffling a long name with every substring.
                when(end == 1, col("name")).alias("name"),
                start,
                end,
                substring("name", start + 1, end - start).alias("word"),
            )
        )
        in_vocabulary = col("count").isNotNull()
        word_edge = when(
            in_vocabulary, struct(start, end, log(col("count") / self.total))
        )
        lattices = (
            substrings.join(self.counts, "word", "left")
            .filter(in_vocabulary | col("name").isNotNull())
            .groupBy("digest")
            .agg(F.max("name").alias("name"), collect_list(word_edge).alias("known"))
        )
        oov_log_prob = -math.log(self.total)

        def segment_batch(names: pa.Array, lattices: pa.Array) -> dict:
            edges = (
                [tuple(edge.values()) for edge in lattice.as_py()]
                for lattice in lattices
            )
            return {
                "words": [
                    viterbi_segment(*args, oov_log_prob)
                    for args in zip(names.to_pylist(), edges)
                ]
            }

        names = with_arrow_columns(
            lattices, segment_batch, "words array<string>", "name", "known"
        )
        return names.select("name", "words")

    def tokens(self, df: DataFrame, text_col: str) -> DataFrame:
        """Segment `text_col` and explode the result into one row per `word`."""
        names = materialize(
            df.withColumn("name", explode(_extract_alpha_tokens(text_col))).drop(
                text_col
            )
        )
        segmented = join_on(names, self.split(names), ["name"])
        return segmented.withColumn("word", explode("words")).drop("name", "words")


@dataclass(frozen=True)
class UrlModel:
    """A naive Bayes model with per-`word` `evidence` and a `prior`, both log-odds of blocking."""

    unigrams: Unigrams
    evidence: DataFrame
    prior: float

    def weigh(self, url_parts: DataFrame) -> DataFrame:
        """Sum the `evidence` for each distinct URL `part`, keyed by its MD5 `digest`."""
        keyed = url_parts.distinct().withColumn("digest", unhex(md5("part")))
        weighted = self.unigrams.tokens(keyed, "part").join(self.evidence, "word")
        return materialize(
            weighted.groupBy("digest").agg(F.sum("evidence").alias("evidence"))
        )


def example_sites(spark: SparkSession) -> DataFrame:
    """Return the built-in training examples with `site` and `blocked` columns."""
    rows = [(site, True) for site in BLOCKED_PHRASES] + [
        (site, False) for site in ALLOWED_PHRASES
    ]
    return create_local_dataframe(
        spark, rows, StructType.fromDDL("site string, blocked boolean")
    )


def fit_url_model(
    sites: DataFrame, texts: DataFrame, block_prior: float = 0.2, smoothing: float = 0.2
) -> UrlModel:
    """Fit the vocabulary on `texts` (column `text`) and `sites`, and the word weights on `sites`.

    Each `site` is a host with an optional path, labeled by `blocked`; rows with nulls are dropped.
    Example lists rarely reflect a crawl's class balance, so `block_prior` sets the prior
    probability of blocking.
    """
    sites = sites.select("site", "blocked").dropna()
    unigrams = Unigrams.fit(texts.select("text").union(sites.select("site")))
    counts, metrics = Scratch(sites.sparkSession, "url-model").store_measured(
        unigrams.tokens(sites, "site")
        .groupBy("word")
        .agg(count_if("blocked").alias(BLOCK), count_if(~col("blocked")).alias(ALLOW)),
        words=count("*"),
        **{verdict: F.sum(verdict) for verdict in (BLOCK, ALLOW)},
    )

    def log_likelihood(verdict: str) -> Column:
        total = (metrics[verdict] or 0) + smoothing * max(metrics["words"], 1)
        return log((col(verdict) + smoothing) / total)

    # Cast to decimal so that sums are deterministic regardless of row order.
    evidence = (log_likelihood(BLOCK) - log_likelihood(ALLOW)).cast("decimal(12, 8)")
    prior_log_odds = math.log(block_prior / (1 - block_prior))
    return UrlModel(
        unigrams, counts.select("word", evidence.alias("evidence")), prior_log_odds
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add `host`, `path`, the matched `rule`, `verdict` and the model's `block_score` per `url`.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased. The path runs
    from there to `?` or `#`. If the URL is null or has no `://`, both are empty and only the prior
    applies. The longest matching rule wins, and blocking rules win ties. If no rule matches, a
    score above 0.5 blocks the URL. Keep `rules` small: each adds a branch to a single expression.
    """
    host, path = (
        regexp_extract(nvl("url", lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    weights = model.weigh(pages.select(explode(array("host", "path")).alias("part")))

    log_odds, temp_cols = lit(model.prior), []
    for part in ("host", "path"):
        digest_col = temp_column_name()
        evidence_col = temp_column_name()
        join_condition = unhex(md5(part)) == col(digest_col)
        pages = pages.join(
            weights.toDF(digest_col, evidence_col), join_condition, "left"
        )
        log_odds += coalesce(col(evidence_col).cast("double"), lit(0.0))
        temp_cols += [digest_col, evidence_col]

    rule = _match_rule(rules)
    output_cols = {
        "rule": rule["rule"],
        "verdict": coalesce(
            rule["verdict"], when(log_odds > 0, BLOCK).otherwise(ALLOW)
        ),
        "block_score": 1 / (1 + exp(-log_odds)),
    }
    return pages.withColumns(output_cols).drop(*temp_cols)
