"""Exact word, symbol and repetition counts per document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.spans import (
    WHITESPACE,
    NOT_WHITESPACE,
    NOT_LINE_FEED,
    Spans,
    TextBuffer,
    byte_class,
)
from tillhouse.llm.workers import with_computed_columns

SYMBOLS = byte_class(b"#*$%&|<>")
REPEAT_WINDOW = 3

_CONTINUATION_BYTES = byte_class(bytes(range(0x80, 0xC0)))
_OUTPUT_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add statistics computed over each full text, splitting words on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any occurrence of a repeated word trigram.
    - ``base_failed``: whether the text has too few words or too much repetition.

    A null or empty text gets 0 for every count and fails the check.
    """
    with_stats = with_computed_columns(
        docs, _OUTPUT_SCHEMA, _compute_statistics, "text"
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return with_stats.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def count_duplicate_lines(words: Spans) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = words.texts.runs(NOT_LINE_FEED)
    first_word, next_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    lines = lines.where(first_word < next_word)
    _, line_ids = lines.distinct()
    _, first_occurrences = np.unique(
        line_ids * len(lines.texts) + lines.owner, return_index=True
    )
    return lines.counts - lines.count_per_text(first_occurrences)


def count_repeated_words(words: Spans) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    vocabulary, word_ids = words.distinct()
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_ids = words.owner[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_keys = pa.array(ngram_ids * len(vocabulary) + word_ids[starts + offset])
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.count_per_text(is_repeated)


def _compute_statistics(batch: pa.Array) -> list[np.ndarray]:
    texts = TextBuffer(batch)
    words = texts.runs(NOT_WHITESPACE)
    word_chars = (
        np.diff(texts.offsets)
        - texts.count(WHITESPACE)
        - texts.count(_CONTINUATION_BYTES)
    )
    n_symbols = texts.count(SYMBOLS)
    return [
        words.counts,
        word_chars,
        n_symbols,
        count_duplicate_lines(words),
        count_repeated_words(words),
    ]
