"""Structural text statistics that are independent of language and topic."""

import numpy as np

from eventmart.llm.arrays import splitmix64, row_sums, window_hashes
from eventmart.llm.texts import Spans

REPEAT_WINDOW = 5

# Character classes for UTF-8 bytes. A non-ASCII character is counted once, by its leading byte.
_CHAR_CLASS_PATTERNS = {
    "lower": "[a-z]",
    "upper": "[A-Z]",
    "non_ascii": r"[\xC0-\xFF]",
    "digit": "[0-9]",
    "symbol": "[#*$%&|<>]",
    "emphasis": "[!?]",
    "punctuation": "[.,;:'\"()-]",
    "other": r"[^\x20\x09-\x0D\x80-\xBF]",
}
_CHAR_CLASS_IDS = {
    name: class_id for class_id, name in enumerate(_CHAR_CLASS_PATTERNS, 1)
}


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Flag hashes that occur more than once. A bitmap prefilter avoids most binary searches."""
    sorted_keys = np.sort(keys)
    dups = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    bitmap = np.zeros(1 << 20, bool)
    bitmap[(dups >> 44).view(np.int64)] = True
    mask = bitmap[(keys >> 44).view(np.int64)]
    candidates = keys[mask]
    mask[np.flatnonzero(mask)] = (
        dups.take(dups.searchsorted(candidates), mode="clip") == candidates
    )
    return mask


def repeated_word_mask(words: Spans) -> np.ndarray:
    """Flag words in any 5-gram that occurs more than once in the same text."""
    ngram_hashes = window_hashes(words.hashes, REPEAT_WINDOW)
    text_idx = words.owners[: len(ngram_hashes)]
    starts = np.flatnonzero(text_idx == words.owners[REPEAT_WINDOW - 1 :])
    starts = starts[
        _duplicate_mask(splitmix64(ngram_hashes + text_idx.view(np.uint64))[starts])
    ]
    is_repeated = np.zeros(len(words), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[starts + shift] = True
    return is_repeated


def count_structure(words: Spans, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Count character and word types between consecutive byte `bounds` covering the whole batch."""
    classes = words.texts.classes(*_CHAR_CLASS_PATTERNS.values())
    n_classes = len(_CHAR_CLASS_PATTERNS) + 1
    bin_idx = np.repeat(np.arange(len(bounds) - 1) * n_classes, np.diff(bounds))
    bin_idx += classes
    counts = np.bincount(bin_idx, minlength=(len(bounds) - 1) * n_classes).reshape(
        -1, n_classes
    )

    first_class = classes[words.starts]
    last_class = classes[words.ends - 1]
    repeats_recent = np.zeros(len(words), bool)
    repeats_recent[2:] = (words.hashes[2:] == words.hashes[1:-1]) | (
        words.hashes[2:] == words.hashes[:-2]
    )
    repeats_recent[2:] &= words.owners[2:] == words.owners[:-2]
    flags = {
        "capitalised": first_class == _CHAR_CLASS_IDS["upper"],
        "letterless": (first_class >= _CHAR_CLASS_IDS["digit"])
        & (last_class >= _CHAR_CLASS_IDS["digit"]),
        "decorated": (last_class == _CHAR_CLASS_IDS["symbol"])
        | (last_class == _CHAR_CLASS_IDS["other"]),
        "punctuated": last_class == _CHAR_CLASS_IDS["punctuation"],
        "echoing": repeats_recent,
        "repeated": repeated_word_mask(words),
    }
    offsets = words.starts.searchsorted(bounds)
    return (
        {"characters": counts[:, 1:].sum(axis=1), "words": np.diff(offsets)}
        | {name: counts[:, class_id] for name, class_id in _CHAR_CLASS_IDS.items()}
        | {name: row_sums(flag, offsets) for name, flag in flags.items()}
    )


def structure_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a feature matrix scaled to roughly [0, 1]: two length features followed by ratios."""
    n_chars = np.maximum(counts["characters"], 1)
    n_words = np.maximum(counts["words"], 1)
    ratios = [
        count / (n_chars if name in _CHAR_CLASS_PATTERNS else n_words)
        for name, count in counts.items()
        if name not in ("characters", "words")
    ]
    return np.column_stack([n_chars**-0.25, n_words**-0.5, *ratios])
