"""License notice detection by diagonal voting, using only built-in Spark functions.

Each word trigram in a document is hashed and joined to its positions in the templates. Each match
votes for a *diagonal*: its document position minus its template position. An exact copy puts all
its votes on one diagonal, while an inserted or deleted word shifts later votes to an adjacent one.
Nearby diagonals are therefore merged into spans, which are then verified against the template.

The texts are scanned once, and only the context words around each match are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    broadcast,
    char_length,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    lag,
    least,
    levenshtein,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from eventmart.llm.columns import ascii_lower
from eventmart.llm.license_texts import NOTICES, PHRASES, Template
from eventmart.llm.texts import ALPHANUMERIC
from eventmart.operators.joins import join_on
from eventmart.sources.frames import create_local_dataframe
from eventmart.sources.scratch import materialize

_NGRAM_SIZE = 3
_WORD = f"{ALPHANUMERIC}+"
# Word separator characters, all of which are ASCII.
_SEPARATORS = re.sub(_WORD, "", "".join(map(chr, range(128))).lower())
# Maximum gap between merged diagonals, in inserted or deleted words. Short templates allow less.
_MAX_DRIFT = 8
# Context words stored per match, enough to include any edited words before the next match.
_CONTEXT_WORDS = _NGRAM_SIZE + 2 * _MAX_DRIFT
# Templates with fewer words than this require an exact match.
_MIN_WORDS_TO_EDIT = 10
_MAX_BROADCAST_WORDS = 1_000_000

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def _words(text: Column) -> Column:
    """Return the lowercased `_WORD` tokens. Splitting on spaces is much cheaper than the regex."""
    return array_remove(split(ascii_lower(text, to_spaces=_SEPARATORS), " "), "")


def _ngram_hash(words: Column, position: Column) -> Column:
    return xxhash64(*(get(words, position + shift) for shift in range(_NGRAM_SIZE)))


def _build_template_tables(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, DataFrame]:
    """Build the template table and an index of n-gram hashes (`gram`) by template and `offset`."""
    rows = []
    for template_id, template in enumerate(dict.fromkeys(templates)):
        words = re.findall(_WORD, template.text.encode().lower().decode())
        if len(words) < _NGRAM_SIZE:
            raise ValueError(
                f"a template needs at least {_NGRAM_SIZE} words: {template.text!r}"
            )
        rows.append((template_id, template.label, template.verbatim, words))
    schema = "template int, label string, verbatim boolean, wording array<string>"
    templates_df = create_local_dataframe(spark, rows, StructType.fromDDL(schema))
    offsets = explode(sequence(lit(0), size("wording") - _NGRAM_SIZE))
    ngrams_df = templates_df.withColumn("offset", offsets).select(
        "template", "offset", _ngram_hash(col("wording"), col("offset")).alias("gram")
    )
    if sum(len(words) for *_, words in rows) > _MAX_BROADCAST_WORDS:
        return templates_df, ngrams_df
    return broadcast(templates_df), broadcast(ngrams_df)


def _match_ngrams(docs: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Return n-gram matches, plus a sentinel row (position -1) with `n_words` per input row."""
    text = coalesce("text", lit(""))
    words = col("words")
    position = col("position")
    last_start = greatest(size(words) - _NGRAM_SIZE, lit(-1))
    lookback = least(position, lit(_MAX_DRIFT))
    return (
        docs.select(
            "doc_id", xxhash64(text).alias("text_hash"), _words(text).alias("words")
        )
        .withColumn("position", explode_outer(sequence(lit(-1), last_start)))
        .withColumn("gram", when(position >= 0, _ngram_hash(words, position)))
        .join(ngrams_df, "gram", "left")
        .filter((position < 0) | col("template").isNotNull())
        .select(
            *_DOCUMENT_KEY,
            size(words).cast("long").alias("n_words"),
            "template",
            "offset",
            position,
            when(position >= 0, F.slice(words, position + 1, _CONTEXT_WORDS)).alias(
                "context"
            ),
            when(
                position >= 0, F.slice(words, position + 1 - lookback, lookback)
            ).alias("before"),
        )
    )


def _merge_matches_into_spans(matches: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Collect `votes` per diagonal, then merge nearby diagonals and sort votes by position."""
    diagonal = col("diagonal")
    window = Window.partitionBy(*_DOCUMENT_KEY, "template").orderBy(diagonal)
    drift = when(col("strict"), 0).otherwise(
        least(size("wording") / 4, lit(_MAX_DRIFT))
    )
    is_new_span = coalesce(
        diagonal - lag(diagonal).over(window) > col("drift"), lit(True)
    )
    return (
        matches.withColumn("diagonal", col("position") - col("offset"))
        .groupBy(*_DOCUMENT_KEY, "template", diagonal)
        .agg(
            collect_set(struct("position", "offset", "context", "before")).alias(
                "votes"
            )
        )
        .join(templates_df.select("template", drift.alias("drift")), "template")
        .repartition(*_DOCUMENT_KEY)
        .withColumn("opens", is_new_span)
        .withColumn("span", count_if("opens").over(window))
        .groupBy(*_DOCUMENT_KEY, "template", "span")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _with_words(spans: DataFrame) -> DataFrame:
    """Add each span's `words` and `first_word`, reconstructed from the context in its votes.

    An edit near either end of a notice leaves too few words there for an n-gram match. In that
    case, the span is extended to the template's first or last word if it occurs nearby.
    """
    votes = col("votes")
    template_words = col("wording")
    first, last = votes[0], element_at(votes, -1)

    def slice_to_next_vote(vote: Column, index: Column) -> Column:
        step = get(votes, index + 1)["position"] - vote["position"]
        return F.slice(vote["context"], 1, coalesce(step, lit(_NGRAM_SIZE)))

    def slice_to_boundary(
        words: Column, boundary_word: Column, n_missing: Column
    ) -> Column:
        boundary_pos = array_position(
            F.slice(words, 1, _MAX_DRIFT), boundary_word
        ).cast("int")
        return F.slice(words, 1, when(n_missing > 0, boundary_pos).otherwise(0))

    after = F.slice(last["context"], _NGRAM_SIZE + 1, _CONTEXT_WORDS)
    head = reverse(
        slice_to_boundary(reverse(first["before"]), template_words[0], first["offset"])
    )
    tail = slice_to_boundary(
        after,
        element_at(template_words, -1),
        size(template_words) - _NGRAM_SIZE - last["offset"],
    )
    words = concat(head, flatten(transform(votes, slice_to_next_vote)), tail)
    first_word = (first["position"] - size(head)).cast("long")
    return spans.withColumns({"words": words, "first_word": first_word})


def _verify_spans(
    spans: DataFrame, templates_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Filter spans by normalized Levenshtein similarity to their template."""
    span_text = array_join("words", " ")
    template_text = array_join("wording", " ")
    max_length = greatest(char_length(span_text), char_length(template_text))
    return (
        _with_words(spans.join(templates_df, "template"))
        .withColumn(
            "similarity", 1 - levenshtein(span_text, template_text) / max_length
        )
        .filter(col("similarity") >= when(col("strict"), 1).otherwise(min_similarity))
        .withColumn("end_word", col("first_word") + size("words"))
        .select(
            *_DOCUMENT_KEY, "first_word", "end_word", "label", "verbatim", "similarity"
        )
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep the best matches in each group of overlapping spans. Verbatim spans are always kept."""
    window = Window.partitionBy(*_DOCUMENT_KEY).orderBy(
        "first_word", "end_word", "label"
    )
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_similarity = F.max("similarity").over(
        Window.partitionBy(*_DOCUMENT_KEY, "passage")
    )
    return (
        spans.withColumn("opens", col("first_word") >= prev_max_end)
        .withColumn("passage", count_if("opens").over(window))
        .withColumn("best", max_similarity)
        .filter(col("similarity") == col("best"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Scan (`doc_id`, `text`) rows for licenses, returning only `doc_id`, `n_words` and `notices`.

    Each notice has a zero-based `first_word`, an exclusive `end_word`, a `label`, its template's
    `verbatim` flag, and a `similarity` of at least `min_similarity`. Matching ignores ASCII case
    and punctuation. Overlapping matches that tie for the highest similarity are all kept.

    A null text has no words and no notices. Duplicate rows and rows with a null or duplicate ID
    each get the result for their own text.
    """
    templates_df, ngrams_df = _build_template_tables(docs.sparkSession, templates)
    templates_df = templates_df.withColumn(
        "strict", col("verbatim") | (size("wording") < _MIN_WORDS_TO_EDIT)
    )
    matches = materialize(_match_ngrams(docs, ngrams_df))
    spans = _verify_spans(
        _merge_matches_into_spans(matches.filter("position >= 0"), templates_df),
        templates_df,
        min_similarity,
    )

    notice = struct("first_word", "end_word", "label", "verbatim", "similarity")
    best_spans = _resolve_overlapping_spans(spans)
    notices = best_spans.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(notice).alias("notices")
    )
    word_counts = matches.filter("position < 0").select(*_DOCUMENT_KEY, "n_words")
    return join_on(word_counts, notices, _DOCUMENT_KEY, "left").select(
        "doc_id", "n_words", coalesce(sort_array("notices"), array()).alias("notices")
    )
