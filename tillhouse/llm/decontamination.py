"""Detection and removal of benchmark contamination in training documents.

Only A-Z are lower-cased, and a word is a run of ASCII letters, digits and non-ASCII characters. A
window is an n-gram of ``window_words`` words from a benchmark item, or the whole item if shorter.
The window hashes are broadcast and each task looks up the windows of its own documents. Every hit
is verified word by word, so hash collisions cannot affect the result.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import RECORD, let, pack_record, unpack_record
from tillhouse.llm.spans import (
    WORD_LIKE,
    Spans,
    TextBuffer,
    expand_ranges,
    lists_per_text,
    window_hashes,
)
from tillhouse.llm.workers import cache_per_worker, with_computed_columns
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize

WINDOW_WORDS = 10
# A worker's index takes about eight times the size of the items in it.
MAX_BROADCAST_BYTES = 16 << 20

_SPANS_TYPE = (
    "array<struct<first_word: long, n_words: long, start_byte: long, end_byte: long>>"
)
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)
_BYTES_PER_ITEM = 64

Item = tuple[str, bytes]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing each full text's overlap with a benchmark (``item_id``, ``text``).

    - ``n_words``, ``n_hit``: the total word count and the number covered by a matching window.
    - ``item_ids``: the matched items as sorted, distinct strings; a null id is an empty string.
    - ``spans``: the maximal runs of matched words, as zero-based word and UTF-8 byte offsets.
    - ``contaminated``: whether any word matched.

    Null and empty texts in either table have no words. A benchmark that fits in one broadcast needs
    no shuffle. A larger one is split into blocks that fit, with one document scan per block.
    """
    blocks = _iter_benchmark_blocks(benchmark, max_broadcast_bytes)
    first_block = next(blocks)
    packed_df = pack_record(docs, spans=F.array().cast(_SPANS_TYPE))
    other_block_hits = [
        _materialize_hits(_scan_against_block(packed_df, block, window_words))
        for block in blocks
    ]
    item_ids = F.col("item_ids")
    if other_block_hits:
        packed_df = _join_hits(
            packed_df.drop("spans"), reduce(DataFrame.union, other_block_hits)
        )
        item_ids = F.array_union(item_ids, F.coalesce("other_item_ids", F.array()))
    return unpack_record(
        _scan_against_block(packed_df, first_block, window_words),
        n_words=F.col("n_words"),
        n_hit=F.col("n_hit"),
        item_ids=F.sort_array(item_ids),
        spans=F.col("spans"),
        contaminated=F.col("n_hit") > 0,
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", **options
) -> DataFrame:
    """Remove contaminated ``documents`` or only their ``spans``, keeping the columns of ``docs``.

    Each span is replaced with a newline. If the surrounding words then form a new matching window,
    the document is dropped, so the output never contains a match. Uncontaminated texts, including
    nulls, are unchanged. ``options`` are passed to :func:`find_contamination`.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned_df = find_contamination(
        pack_record(docs, text=F.col("text")), benchmark, **options
    )
    if remove == "documents":
        return unpack_record(scanned_df.where(~F.col("contaminated")))
    stripped_text = let(
        F.col("text").cast("binary"),
        lambda text_bytes: _remove_spans(text_bytes, F.col("spans")),
    )
    stripped_df = scanned_df.select(
        RECORD, F.when(F.col("contaminated"), stripped_text).alias("text")
    )
    clean_df = decontaminate(stripped_df, benchmark, **options)
    return unpack_record(clean_df, text=F.coalesce("text", F.col(RECORD)["text"]))


class BenchmarkIndex:
    """Index of the windows in a block of benchmark items, with one hash set per window length."""

    def __init__(self, items: list[Item], window_words: int):
        encoded_ids = pa.array(
            [item_id for item_id, _ in items], pa.string()
        ).dictionary_encode()
        self.item_ids = encoded_ids.dictionary
        words = _words(
            pa.array([text for _, text in items], pa.binary()).view(pa.string())
        )
        values, hashes = words.values(), words.hashes()
        item_indices = encoded_ids.indices.to_numpy()[words.owner]
        window_lengths = np.minimum(words.counts, window_words)[words.owner]
        self.sets = []
        for length in np.unique(window_lengths).tolist():
            starts = words.window_starts(length)
            starts = starts[window_lengths[starts] == length]
            self.sets.append(_WindowSet(length, values, hashes, starts, item_indices))

    def scan(self, texts: pa.Array, known_spans: pa.ListArray) -> list:
        """Compute the :func:`find_contamination` fields for a batch, merging in ``known_spans``."""
        words = _words(texts)
        values, hashes = words.values(), words.hashes()
        flat_spans = known_spans.flatten()
        span_text_indices = pc.list_parent_indices(known_spans).to_numpy()
        starts = [
            words.first[span_text_indices] + flat_spans.field("first_word").to_numpy()
        ]
        stops = [starts[0] + flat_spans.field("n_words").to_numpy()]
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for window_set in self.sets:
            match_starts, entries = window_set.find(words, values, hashes)
            starts.append(match_starts)
            stops.append(match_starts + window_set.length)
            text_item_pairs.append(
                window_set.items_of(words.owner[match_starts], entries)
            )
        text_indices, item_indices = np.unique(np.hstack(text_item_pairs), axis=1)
        hit_mask = _coverage_mask(
            len(words), np.concatenate(starts), np.concatenate(stops)
        )
        item_ids = lists_per_text(
            text_indices, len(texts), self.item_ids.take(item_indices)
        )
        return [
            words.counts,
            words.count_per_text(hit_mask),
            item_ids,
            _hits_to_spans(words, hit_mask),
        ]


class _WindowSet:
    """Distinct windows of one length, sorted by hash, with a hash-prefix table as a prefilter."""

    def __init__(
        self,
        length: int,
        words: pa.Array,
        hashes: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
    ):
        self.length, self.words = length, words
        hashes = window_hashes(hashes, length)
        starts = starts[np.argsort(hashes[starts])]
        distinct_indices = np.flatnonzero(
            np.append(True, ~self._equal(starts[:-1], words, starts[1:]))
        )
        self.starts = starts[distinct_indices]
        self.hashes = hashes[starts[distinct_indices]]
        self.items = item_indices[starts]
        self.item_offsets = np.append(distinct_indices, len(starts))
        prefix_bits = len(distinct_indices).bit_length() + 3
        self.shift = np.uint64(64 - prefix_bits)
        self.occupied = np.zeros(1 << prefix_bits, bool)
        self.occupied[self.hashes >> self.shift] = True

    def find(
        self, words: Spans, values: pa.Array, hashes: np.ndarray
    ) -> list[np.ndarray]:
        """Return the starting word index and the entry in this set for each verified match."""
        hashes = window_hashes(hashes, self.length)
        starts = words.window_starts(self.length)
        starts = starts[self.occupied[(hashes[starts] >> self.shift).view(np.int64)]]
        candidate_indices, entries = expand_ranges(
            np.searchsorted(self.hashes, hashes[starts], "left"),
            np.searchsorted(self.hashes, hashes[starts], "right"),
        )
        verified = self._equal(self.starts[entries], values, starts[candidate_indices])
        return [starts[candidate_indices][verified], entries[verified]]

    def items_of(self, text_indices: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Expand (text, entry) index pairs into (text, benchmark item) index pairs."""
        text_indices, entries = np.unique([text_indices, entries], axis=1)
        pair_indices, item_positions = expand_ranges(
            self.item_offsets[entries], self.item_offsets[entries + 1]
        )
        return np.array([text_indices[pair_indices], self.items[item_positions]])

    def _equal(
        self, starts: np.ndarray, other_words: pa.Array, other_starts: np.ndarray
    ) -> np.ndarray:
        windows_equal = np.ones(len(starts), bool)
        for offset in range(self.length):
            words_equal = pc.equal(
                self.words.take(starts + offset),
                other_words.take(other_starts + offset),
            )
            windows_equal &= words_equal.to_numpy(zero_copy_only=False)
        return windows_equal


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[Item]]:
    """Yield one or more blocks of at most ``max_bytes``. An oversized item gets its own block."""
    items_df = benchmark.where("text != ''").selectExpr(
        "coalesce(string(item_id), '')", "binary(text)"
    )
    block, block_size = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_size = len(item_id) + len(text) + _BYTES_PER_ITEM
        if block and block_size + item_size > max_bytes:
            yield block
            block, block_size = [], 0
        block.append((item_id, bytes(text)))
        block_size += item_size
    yield block


def _scan_against_block(
    packed_df: DataFrame, block: list[Item], window_words: int
) -> DataFrame:
    get_index = cache_per_worker(
        packed_df.sparkSession, partial(BenchmarkIndex, block, window_words)
    )
    text = F.col(RECORD)["text"]
    return with_computed_columns(
        packed_df,
        _RESULT_SCHEMA,
        lambda *batch: get_index().scan(*batch),
        text,
        "spans",
    )


def _materialize_hits(scanned_df: DataFrame) -> DataFrame:
    return materialize(
        scanned_df.where("n_hit > 0").select(_text_digest(), "item_ids", "spans")
    )


def _join_hits(packed_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    hits_by_digest = hits_df.groupBy("digest").agg(
        F.flatten(F.collect_set("item_ids")).alias("other_item_ids"),
        F.flatten(F.collect_set("spans")).alias("spans"),
    )
    return skew_join(
        packed_df.select("*", _text_digest()), materialize(hits_by_digest), ["digest"]
    )


def _text_digest() -> Column:
    return F.sha2(F.col(RECORD)["text"], 256).alias("digest")


def _words(texts: pa.Array) -> Spans:
    return TextBuffer(pc.ascii_lower(texts)).runs(WORD_LIKE)


def _coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _hits_to_spans(words: Spans, hit_mask: np.ndarray) -> pa.ListArray:
    hit_indices = np.flatnonzero(hit_mask)
    # Adding the text index leaves a gap between consecutive texts, so no span crosses a boundary.
    positions = hit_indices + words.owner[hit_indices]
    starts = hit_indices[np.diff(positions, prepend=-2) != 1]
    stops = hit_indices[np.diff(positions, append=-2) != 1] + 1
    text_indices = words.owner[starts]
    spans = pa.StructArray.from_arrays(
        [
            starts - words.first[text_indices],
            stops - starts,
            *words.byte_ranges(starts, stops),
        ],
        ["first_word", "n_words", "start_byte", "end_byte"],
    )
    return lists_per_text(text_indices, len(words.texts), spans)


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end_byte"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start_byte"], F.length(text_bytes).cast("long"))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text_bytes, start + 1, end - start)
    )
    return F.array_join(clean_segments.cast("array<string>"), "\n")
