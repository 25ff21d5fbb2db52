"""Language-agnostic text quality signals for distinguishing prose from noise."""

import math
import operator
import unicodedata
from collections import Counter

import numpy as np

from custlens.llm.texts import code_points, decode_utf8

# Smoothing terms added to ratio denominators to avoid extreme values for very short texts.
PAD_CHARS, PAD_WORDS = 40, 6

_CHAR_CLASSES = (
    "other",
    "capitals",
    "digits",
    "stops",
    "signs",
    "spaces",
    "line_breaks",
)
_PUNCTUATION = ".,;:?'\"()-。、，"


def _classify_char(char: str) -> str:
    if char.isspace():
        return "line_breaks" if char == "\n" else "spaces"
    if char in _PUNCTUATION:
        return "stops"
    category = unicodedata.category(char)
    if category == "Lu":
        return "capitals"
    return {"L": "other", "M": "other", "N": "digits"}.get(category[0], "signs")


# Indexed by code point over the Basic Multilingual Plane. Higher code points map to "signs".
_CHAR_CLASS_LOOKUP = np.array(
    [
        _CHAR_CLASSES.index(_classify_char(chr(code_point)))
        for code_point in range(2**16)
    ],
    np.uint8,
)


def text_signals(data: bytes) -> dict[str, float]:
    """Compute quality signals over the full text, keyed by name. All are 0 for empty text."""
    text = decode_utf8(data)
    char_classes = _CHAR_CLASS_LOOKUP.take(code_points(text), mode="clip")
    char_ratios = np.bincount(char_classes, minlength=len(_CHAR_CLASSES)) / (
        len(text) + PAD_CHARS
    )

    words = text.lower().split()
    n_words_smoothed = len(words) + PAD_WORDS
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    return dict(zip(_CHAR_CLASSES[1:], char_ratios[1:].tolist(), strict=True)) | {
        "log_words": math.log1p(len(words)),
        "log_word_length": math.log1p(word_lengths.sum() / max(len(words), 1)),
        "short_words": np.count_nonzero(word_lengths <= 3) / n_words_smoothed,
        "long_words": np.count_nonzero(word_lengths > 20) / n_words_smoothed,
        "unusual_words": (len(words) - sum(map(str.isalpha, words))) / n_words_smoothed,
        "repeated_words": (len(words) - len(word_counts)) / n_words_smoothed,
        "top_word": (max(word_counts.values(), default=1) - 1) / n_words_smoothed,
        "stutters": sum(map(operator.eq, words, words[1:])) / n_words_smoothed,
        "repeated_pairs": (len(words[1:]) - len(set(zip(words, words[1:]))))
        / n_words_smoothed,
        "repeated_lines": (len(lines) - len(set(lines))) / (len(lines) + 1),
        "unfinished_lines": sum(line[-1] not in _PUNCTUATION for line in lines)
        / (len(lines) + 1),
    }
