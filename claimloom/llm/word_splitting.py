r"""Vectorized pre-tokenization of text batches for byte-level BPE.

Produces the same splits as this pattern by comparing the classes of adjacent characters::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import sys

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_RUN_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}
# English contraction suffixes, each of which forms one word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SURROGATES = range(0xD800, 0xE000)


def character_kinds() -> np.ndarray:
    """Map every code point to its character class, using the tokenizers library's Unicode tables."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    matchers = {
        char_class: Split(Regex(pattern), "removed", invert=True)
        for char_class, pattern in _RUN_PATTERNS.items()
    }
    for block_start in range(0, len(char_classes), len(_SURROGATES)):
        if block_start not in _SURROGATES:
            characters = "".join(
                map(chr, range(block_start, block_start + len(_SURROGATES)))
            )
            for char_class, matcher in matchers.items():
                for _, (start, stop) in matcher.pre_tokenize_str(characters):
                    char_classes[block_start + start : block_start + stop] = char_class
    return char_classes


def word_starts(
    data: np.ndarray, boundaries: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a word in valid UTF-8, plus a final True for the end.

    Args:
        boundaries: Offsets that no word may cross, including 0 and ``len(data)``.
        char_classes: Lookup table returned by ``character_kinds``.
    """
    byte_classes = _byte_kinds(data, char_classes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= (byte_classes[1:] != byte_classes[:-1]) & (data[:-1] != ord(" "))

    # Split before the last character of a whitespace run if more text follows it.
    is_space = byte_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_multibyte = data[:-1] >= 0x80
    is_start[:-2] |= is_last_space & ~is_multibyte
    multibyte_ends = np.flatnonzero(is_last_space & is_multibyte)
    is_start[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _byte_kinds(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(char_classes[:256].tobytes()), np.uint8
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        char_starts = lead_offsets[widths == width]
        code_points = data[char_starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | data[char_starts + offset] & 0x3F
        for offset in range(width):
            byte_classes[char_starts + offset] = char_classes[code_points]
    return byte_classes
