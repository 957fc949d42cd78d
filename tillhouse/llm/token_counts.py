"""Compute exact token counts, tokenizing each distinct pre-token about once per worker.

A pre-token is a word with its leading whitespace. Tokens never cross pre-token boundaries, so a
text's token count is the sum over its pre-tokens. The first lookup tier is a broadcast hash table
of frequent pre-tokens, probed a batch at a time. The second is a per-worker cache, and only cache
misses reach the tokenizer. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.spans import Spans, TextBuffer, to_object_array, sizes_to_offsets
from tillhouse.llm.vocabularies import Vocabulary, make_vocabulary_loader
from tillhouse.llm.workers import (
    BoundedCache,
    limit_arrow_batch_size,
    cache_per_worker,
    with_computed_columns,
)
from tillhouse.runtime.sizing import estimate_input_bytes

TABLE_ENTRIES = 1 << 17
CACHE_ENTRIES = 600_000
SAMPLE_BYTES = 16 << 20

_SAMPLE_TASKS = 4
_KEY_LIMBS = 3
# The last byte of a key holds its length.
_MAX_KEY_BYTES = 8 * _KEY_LIMBS - 1
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, table: TokenCountTable | None = None
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text for the given tokenizer.

    A ``.model`` file is loaded with SentencePiece, and any other file as ``tokenizers`` JSON.
    No special tokens are added, and nothing is truncated or padded. Special token strings within a
    text get the tokenizer's default handling. A null or empty text has 0 tokens.

    Args:
        table: the result of :func:`build_token_count_table` for this tokenizer on any corpus. Built
            from ``docs`` by default. It affects only performance, never the counts.

    Raises:
        ValueError: if the tokenizer's count for a text differs from the sum over its pre-tokens.
    """
    load_vocabulary = make_vocabulary_loader(tokenizer_file)
    table = table or _build_token_count_table(
        docs, load_vocabulary, TABLE_ENTRIES, SAMPLE_BYTES
    )
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: TokenCounter(load_vocabulary(), table)
    )
    return with_computed_columns(
        docs, "n_tokens long", lambda texts: [get_counter().count(texts)], "text"
    )


def build_token_count_table(
    docs: DataFrame,
    tokenizer_file: str,
    max_entries: int = TABLE_ENTRIES,
    sample_bytes: int = SAMPLE_BYTES,
) -> TokenCountTable:
    """Build a table of the most frequent pre-tokens in about ``sample_bytes`` of stored input."""
    return _build_token_count_table(
        docs, make_vocabulary_loader(tokenizer_file), max_entries, sample_bytes
    )


def _build_token_count_table(
    docs: DataFrame,
    load_vocabulary: Callable[[], Vocabulary],
    max_entries: int,
    sample_bytes: int,
) -> TokenCountTable:
    def find_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary()
        frequencies = Counter()
        for batch in batches:
            pre_tokens = vocabulary.pre_tokens(batch["text"])
            values, index = pre_tokens.where(_fits_key(pre_tokens)).distinct()
            frequencies.update(
                dict(zip(to_object_array(values), np.bincount(index).tolist()))
            )
        repeated = [
            (value, occurrences)
            for value, occurrences in frequencies.most_common(max_entries)
            if occurrences > 1
        ]
        if repeated:
            values, occurrences = zip(*repeated)
            token_counts = list(map(vocabulary.count_pre_token, values))
            yield pa.record_batch(
                {"value": values, "times": occurrences, "tokens": token_counts}
            )

    limit_arrow_batch_size(docs.sparkSession)
    fraction = min(1.0, sample_bytes / max(1, estimate_input_bytes(docs)))
    sample = docs.select("text").sample(fraction, seed=1).repartition(_SAMPLE_TASKS)
    partial_counts = sample.mapInArrow(
        find_frequent_pre_tokens, "value binary, times long, tokens long"
    ).toArrow()
    totals = partial_counts.group_by(["value", "tokens"], use_threads=False).aggregate(
        [("times", "sum")]
    )
    most_frequent = totals.sort_by([("times_sum", "descending")])[:max_entries]
    return TokenCountTable(
        most_frequent["value"].combine_chunks(), most_frequent["tokens"].to_numpy()
    )


class TokenCountTable:
    """An open-addressing hash table of token counts for short pre-tokens, at 26 bytes per slot.

    Each slot stores the full pre-token bytes, so lookups are exact.
    """

    MISSING = -1

    def __init__(self, pre_tokens: pa.Array, token_counts: np.ndarray):
        texts = TextBuffer(pre_tokens)
        keys = _pack_keys(Spans(texts, texts.offsets[:-1], texts.offsets[1:]))
        self.bits = max(1, (3 * len(texts)).bit_length())
        self.keys = np.zeros((_KEY_LIMBS, 1 << self.bits), np.uint64)
        self.lengths = np.full(1 << self.bits, self.MISSING, np.int16)
        pending = np.arange(len(texts))
        slots = self._home(keys)
        while len(pending):
            _, first_per_slot = np.unique(slots, return_index=True)
            inserted = first_per_slot[
                self.lengths[slots[first_per_slot]] == self.MISSING
            ]
            self.keys[:, slots[inserted]] = keys[:, pending[inserted]]
            self.lengths[slots[inserted]] = token_counts[pending[inserted]]
            pending = np.delete(pending, inserted)
            slots = self._next(np.delete(slots, inserted))

    def lookup(self, pre_tokens: Spans) -> np.ndarray:
        """Return the token count of each pre-token, or ``MISSING`` if it is not in the table."""
        keys = _pack_keys(pre_tokens)
        token_counts = np.full(len(pre_tokens), self.MISSING, np.int64)
        pending = np.flatnonzero(_fits_key(pre_tokens))
        slots = self._home(keys)[pending]
        while len(pending):
            slot_values = self.lengths[slots]
            is_match = (
                self.keys.take(slots, axis=1) == keys.take(pending, axis=1)
            ).all(axis=0)
            token_counts[pending[is_match]] = slot_values[is_match]
            is_collision = ~is_match & (slot_values != self.MISSING)
            pending = pending[is_collision]
            slots = self._next(slots[is_collision])
        return token_counts

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(keys.shape[1], np.uint64)
        for limb in keys:
            hashes = (hashes ^ (hashes >> np.uint64(32)) ^ limb) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self.lengths)


class TokenCounter:
    """A per-worker counter that tries the broadcast table, then a local cache, then the tokenizer."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        table: TokenCountTable,
        cache_entries: int = CACHE_ENTRIES,
    ):
        self.vocabulary, self.table = vocabulary, table
        self.cache = BoundedCache(vocabulary.count_pre_token, cache_entries)

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens = self.vocabulary.pre_tokens(texts)
        token_counts = self.table.lookup(pre_tokens)
        is_miss = token_counts == TokenCountTable.MISSING
        values, index = pre_tokens.where(is_miss).distinct()
        token_counts[is_miss] = np.fromiter(
            map(self.cache.__getitem__, to_object_array(values)), int
        )[index]
        return np.diff(sizes_to_offsets(token_counts)[pre_tokens.first])


def _fits_key(pre_tokens: Spans) -> np.ndarray:
    return pre_tokens.ends - pre_tokens.starts <= _MAX_KEY_BYTES


def _pack_keys(pre_tokens: Spans) -> np.ndarray:
    """Pack each pre-token's leading bytes and length into a column of 64-bit limbs."""
    padded = pre_tokens.texts.data + bytes(8 * _KEY_LIMBS)
    limb_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    sizes = pre_tokens.ends - pre_tokens.starts
    keys = np.array(
        [
            limb_view[pre_tokens.starts + offset]
            & _LOW_BYTE_MASKS[np.clip(sizes - offset, 0, 8)]
            for offset in range(0, 8 * _KEY_LIMBS, 8)
        ]
    )
    keys[-1] |= sizes.astype(np.uint64) << np.uint64(56)
    return keys
