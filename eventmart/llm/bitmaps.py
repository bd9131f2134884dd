"""A bitmap filter on join keys that keeps most rows of a wide table out of an exact join's shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from eventmart.llm.columns import temp_column_name
from eventmart.sources.scratch import Scratch

# Maximum number of 64-bit rows in a bitmap, so it can be broadcast regardless of the key count.
BITMAP_WORDS = 1 << 20


def _bit_position(key: Column | str, n_words: int) -> tuple[Column, Column]:
    """Return the key's word index and its bit mask within that word."""
    key_hash = xxhash64(key)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), n_words), mask


@dataclass(frozen=True)
class KeyBitmap:
    """A single-hash Bloom filter: no false negatives, but more false positives as it fills up."""

    words: DataFrame
    n_words: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, scratch: Scratch, n_words: int = BITMAP_WORDS
    ) -> "KeyBitmap":
        word_idx, mask = _bit_position(key, n_words)
        words = df.groupBy(word_idx.alias("word")).agg(bit_or(mask).alias("bits"))
        return cls(scratch.store(words), n_words)

    def marked(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose key may be in the bitmap, including false positives."""
        return self._probe(df, key, "left_semi")

    def unmarked(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose key is definitely not in the bitmap (the complement of `marked`)."""
        return self._probe(df, key, "left_anti")

    def _probe(self, df: DataFrame, key: Column | str, how: str) -> DataFrame:
        (word_idx, mask), word_col, bits_col = (
            _bit_position(key, self.n_words),
            temp_column_name(),
            temp_column_name(),
        )
        is_set = (word_idx == col(word_col)) & (col(bits_col).bitwiseAND(mask) != 0)
        return df.join(broadcast(self.words.toDF(word_col, bits_col)), is_set, how)
