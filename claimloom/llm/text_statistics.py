"""Text quality statistics that distinguish prose from menus, all-caps text, noise and repetition.

They apply to any script that separates words with spaces.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter

import numpy as np

# Byte classes. Each yields one statistic: the fraction of a text's bytes in that class.
_BYTE_KINDS = {
    "letters": string.ascii_letters.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_{|}~",
}
_KIND_MATRIX = np.array(
    [np.isin(range(256), list(byte_class)) for byte_class in _BYTE_KINDS.values()],
    float,
)
_SHORT_WORD_BYTES = 3

STATISTICS = (
    *_BYTE_KINDS,
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "short_words",
    "repeated_lines",
    "log_words",
)


def compute_text_statistics(text: bytes) -> np.ndarray:
    """Compute ``STATISTICS`` for the full text. All but the last are ratios; empty text gives zeros."""
    byte_class_counts = _KIND_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    words = text.lower().split()
    lines = list(filter(None, text.splitlines()))
    word_counts = Counter(words)
    num_bigrams = max(len(words) - 1, 0)
    word_stats = [
        len(word_counts),
        max(word_counts.values(), default=1) - 1,
        sum(map(operator.eq, words, words[1:])),
        num_bigrams - len(set(zip(words, words[1:]))),
        sum(map(_SHORT_WORD_BYTES.__ge__, map(len, words))),
    ]
    return np.concatenate(
        [
            byte_class_counts / max(len(text), 1),
            np.divide(word_stats, max(len(words), 1)),
            [
                (len(lines) - len(set(lines))) / max(len(lines), 1),
                math.log1p(len(words)),
            ],
        ]
    )
