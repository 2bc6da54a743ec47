"""Compute text statistics once, for use by the quality rules and the quality ranker.

Words are split on ASCII whitespace and lines on line feeds. Blank lines are not counted.
"""

import string
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from probelake.llm.batches import map_values
from probelake.llm.columns import text_or_empty

SYMBOLS = "#*$%&|<>"
SENTENCE_TERMINATORS = tuple(mark.encode() for mark in ".!?\"')”’»。！？")

# Byte values by character class. Each non-ASCII character has exactly one UTF-8 leading byte.
_SYMBOLS, _CAPITALS, _SMALL_LETTERS, _DIGITS, _SPACES = (
    np.frombuffer(characters.encode(), np.uint8)
    for characters in (
        SYMBOLS,
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.digits,
        string.whitespace,
    )
)
_ASCII = slice(0, 0x80)
_LEADING = slice(0xC0, 0x100)


class TextStats(NamedTuple):
    """Counts for one text. Characters are code points; non-ASCII characters count as letters."""

    n_words: int
    word_chars: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_symbols: int
    n_distinct_words: int
    n_top_word: int
    n_repeat_words: int
    n_lines: int
    n_dup_lines: int
    n_unfinished_lines: int


def _count_words_in_repeated_trigrams(words: Sequence[bytes]) -> int:
    """Count the words covered by trigrams that occur more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + int(np.minimum(np.diff(starts), 3).sum())


def measure(text: bytes) -> TextStats:
    """Compute statistics for a UTF-8 encoded text."""
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_non_ascii = byte_counts[_LEADING].sum()
    n_capitals = byte_counts[_CAPITALS].sum()
    return TextStats(
        n_words=len(words),
        word_chars=byte_counts[_ASCII].sum() - byte_counts[_SPACES].sum() + n_non_ascii,
        n_letters=byte_counts[_SMALL_LETTERS].sum() + n_capitals + n_non_ascii,
        n_capitals=n_capitals,
        n_digits=byte_counts[_DIGITS].sum(),
        n_symbols=byte_counts[_SYMBOLS].sum(),
        n_distinct_words=len(word_counts),
        n_top_word=max(word_counts.values(), default=0),
        n_repeat_words=_count_words_in_repeated_trigrams(words),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_unfinished_lines=sum(
            not line.rstrip().endswith(SENTENCE_TERMINATORS) for line in lines
        ),
    )


def compute_text_stats(text: Column | str = "text") -> Column:
    """Return a struct column of ``TextStats`` fields, all zero for null or empty text."""
    return_type = pa.struct(dict.fromkeys(TextStats._fields, pa.int64()))
    return map_values(measure, text_or_empty(text).cast("binary"), return_type)
