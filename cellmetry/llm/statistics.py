"""Character, word and line statistics of texts, the common ground of quality rules and classifiers."""

from __future__ import annotations

import numpy as np

from cellmetry.llm.textarrays import SPACE, Texts, mix
from cellmetry.llm.xxh64 import xxh64_spans

#: Characters that rarely belong to prose.
SYMBOLS = b"#*$%&|<>"

#: Character classes by a text's UTF-8 bytes; a character beyond ASCII counts by its first byte.
CLASSES = ("lower", "upper", "digit", "space", "stop", "quote", "symbol", "latin", "other")


def _byte_classes() -> np.ndarray:
    table = np.full(256, CLASSES.index("symbol"), np.uint8)
    for name, members in (("lower", range(97, 123)), ("upper", range(65, 91)), ("digit", range(48, 58)),
                          ("space", np.flatnonzero(SPACE)), ("stop", b".,;:?"), ("quote", b"'\"()-"),
                          ("latin", range(0xC2, 0xD0)), ("other", range(0xD0, 256))):
        table[list(members)] = CLASSES.index(name)
    table[0x80:0xC0] = len(CLASSES)  # the rest of a character
    return table


_CLASS = _byte_classes()
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def class_counts(texts: Texts) -> np.ndarray:
    """Characters of each class per text."""
    text = np.repeat(np.arange(texts.n), np.diff(texts.offsets))
    width = len(CLASSES) + 1
    counts = np.bincount(text * width + _CLASS[texts.data], minlength=texts.n * width)
    return counts.reshape(texts.n, width)[:, :-1]


def symbol_counts(texts: Texts) -> np.ndarray:
    return texts.sums(_IS_SYMBOL[texts.data])


def _of_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))


def seen_before(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether an equal hash of the same text stands earlier."""
    keys = _of_text(text, hashes)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    again = np.zeros(len(keys), bool)
    again[order[1:]] = ordered[1:] == ordered[:-1]
    return again


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of the same text."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    start = start[start < len(texts.data)]
    if not len(start):
        return np.zeros(texts.n, np.int64)
    end = np.append(start[1:], len(texts.data))
    end = np.where(texts.data[end - 1] == 10, end - 1, end)
    words = texts.spans[0]
    filled = np.searchsorted(words, end) > np.searchsorted(words, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(texts.offsets, start, "right") - 1
    again = seen_before(text, xxh64_spans(texts.data, start, end))
    return np.bincount(text[again], minlength=texts.n)


def repeated_words(texts: Texts, window: int = 8) -> np.ndarray:
    """Words that lie in a run of ``window`` words which occurs twice or more in their text."""
    hashes, inside = texts.windows(window)
    at = np.flatnonzero(inside)
    keys = _of_text(texts.word_text[at], hashes[at])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(at), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edge = np.zeros(len(texts.word_text) + 1, np.int64)
    edge[at[repeated]] += 1
    edge[at[repeated] + window] -= 1
    covered = np.cumsum(edge[:-1]) > 0
    return np.bincount(texts.word_text[covered], minlength=texts.n)


def word_characters(texts: Texts) -> np.ndarray:
    """Characters that are not white space."""
    return texts.sums(~SPACE[texts.data] & ((texts.data & 0xC0) != 0x80))
