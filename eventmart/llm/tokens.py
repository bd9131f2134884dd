"""Encode texts to token ids using a vocabulary file from the `tokenizers` library.

A tokenizer spends nearly all its time on words it has already seen. Texts are therefore split at
boundaries that no token can span, and each process keeps the ids of recent words in a fixed-size
cache. The ids match the library's output exactly.
"""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from eventmart.llm.arrays import splitmix64, lengths_to_offsets, ranges
from eventmart.llm.texts import TextBatch, string_array

ID_TYPE = np.dtype("<u4")

_SLOTS = 1 << 20
_KEY_BYTES = 24
_IDS_PER_SLOT = 10
_WORDS_PER_CALL = 1000
_PLAIN_WORD = r"^ \p{L}+$"

# Byte-level BPE pipeline steps that never operate across a `_word_bounds` boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    *_SPLITTING_STEPS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file, which is a few megabytes regardless of corpus size."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _supports_per_word_encoding(definition: str) -> bool:
    config = json.loads(definition)
    steps = []
    for name, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if component := config.get(name):
            steps += component.get(steps_key, [component])

    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(settings.items() <= step.items() for settings in known_steps)

    return (
        all(token["special"] for token in config["added_tokens"])
        and all(matches_any(step, _LOCAL_STEPS) for step in steps)
        and any(matches_any(step, _SPLITTING_STEPS) for step in steps)
    )


def _word_bounds(texts: TextBatch) -> np.ndarray:
    """Find word boundaries: whitespace after a visible character, and `.` or `,` after a letter."""
    letter, punctuation, visible, whitespace, two_byte_lead = range(1, 6)
    byte_classes = texts.classes("[A-Za-z]", "[.,]", "[!-~]", "[ \n]", r"[\xC3-\xDF]")
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = (before >= letter) & (before <= visible) & (after == whitespace)
    is_boundary[1:-1] |= (before == letter) & (after == punctuation)
    is_boundary[2:-1] |= (byte_classes[:-2] == two_byte_lead) & (
        byte_classes[2:] == whitespace
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _keys(words: pa.Array) -> np.ndarray:
    """Pack each word's leading bytes into a cache key, with its length in the last byte."""
    packed = TextBatch(words, terminator="")
    starts = packed.offsets[:-1]
    ends = packed.offsets[1:]
    prefix_lengths = np.minimum(ends - starts, _KEY_BYTES - 1)
    lanes = [
        packed.load(np.minimum(starts + offset, ends), prefix_lengths - offset)
        for offset in range(0, _KEY_BYTES, 8)
    ]
    lanes[-1] |= np.minimum(ends - starts, _KEY_BYTES).astype(np.uint64) << 56
    return np.column_stack(lanes)


class Encoder:
    """A tokenizer with a per-word cache. Special tokens in the input are treated as plain text."""

    def __init__(self, definition: str):
        self._by_word = _supports_per_word_encoding(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        id_type = np.min_scalar_type(max(vocabulary.values()))
        # A vocabulary marks either a word's last token with a suffix or its first with a space.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            marked = (
                token.endswith(self._suffix) if self._suffix else token.startswith("Ġ")
            )
            self._is_marked[token_id] = marked
        self._keys = np.zeros((_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._counts = np.zeros(_SLOTS, np.uint8)
        self._ids = np.zeros(_SLOTS * _IDS_PER_SLOT, id_type)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending `eos_id` to each text."""
        if self._by_word:
            batch = TextBatch(texts, terminator="")
            bounds = _word_bounds(batch)
            words = pc.dictionary_encode(string_array(batch.raw, bounds))
            word_token_ids, starts, counts = self._look_up(words.dictionary)
            word_indices = words.indices.to_numpy()
            lengths = counts.take(word_indices)
            ids = word_token_ids.take(ranges(starts.take(word_indices), lengths))
            offsets = lengths_to_offsets(lengths)[bounds.searchsorted(batch.offsets)]
        else:
            ids, counts = self._tokenize(texts.fill_null("").to_pylist())
            offsets = lengths_to_offsets(counts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each text independently, returning the token ids and per-text token counts."""
        ids, counts = [], np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            text_indices = np.array(encoded.word_ids, np.int64)
            counts[start : start + len(batch)] = np.bincount(
                text_indices, minlength=len(batch)
            )
        return np.array(ids, ID_TYPE), counts

    def _tokenize_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize space-prefixed alphabetic words as one string, twice as fast as `_tokenize`."""
        (encoded,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoded.ids, ID_TYPE)
        bounds = np.flatnonzero(self._is_marked[ids])
        if len(bounds) != len(words):
            return self._tokenize(words)
        return ids, np.diff(
            np.r_[-1, bounds] if self._suffix else np.r_[bounds, len(ids)]
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, start offsets and token counts for distinct words, using the cache."""
        keys = _keys(words)
        slots = (
            splitmix64(keys[:, 0] + splitmix64(keys[:, 1] + splitmix64(keys[:, 2])))
            % _SLOTS
        ).astype(np.int64)
        is_cached = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)

        counts = self._counts[slots].astype(np.int64)
        starts = np.empty(len(words), np.int64)
        cached_ids = self._ids[ranges(slots[hits] * _IDS_PER_SLOT, counts[hits])]
        is_plain = np.array(pc.match_substring_regex(words.take(misses), _PLAIN_WORD))
        plain = misses[is_plain]
        non_plain = misses[~is_plain]
        plain_ids, counts[plain] = self._tokenize_plain(words.take(plain).to_pylist())
        non_plain_ids, counts[non_plain] = self._tokenize(
            words.take(non_plain).to_pylist()
        )
        order = np.r_[hits, plain, non_plain]
        starts[order] = lengths_to_offsets(counts[order])[:-1]
        ids = np.concatenate([cached_ids, plain_ids, non_plain_ids], dtype=ID_TYPE)

        to_cache = misses[
            (counts[misses] <= _IDS_PER_SLOT) & (keys[misses, -1] >> 56 < _KEY_BYTES)
        ]
        target_slots, first_indices = np.unique(slots[to_cache], return_index=True)
        to_cache = to_cache[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_cache],
            counts[to_cache],
        )
        positions = ranges(target_slots * _IDS_PER_SLOT, counts[to_cache])
        self._ids[positions] = ids[ranges(starts[to_cache], counts[to_cache])]
        return ids, starts, counts


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, reused across tasks to keep its word cache warm."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each row of token ids as a byte string of little-endian uint32 values."""
    offsets_buf = pa.py_buffer(offsets * ID_TYPE.itemsize)
    data_buf = pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE))
    rows = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buf, data_buf]
    )
    return rows.cast(pa.binary())
