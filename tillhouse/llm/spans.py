"""Vectorised splitting of UTF-8 text batches into words, lines and pre-tokens."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash


def byte_class(members: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(value in members for value in range(256))


def negated_byte_class(members: bytes) -> bytes:
    return bytes(value not in members for value in range(256))


_ASCII_WHITESPACE = string.whitespace.encode()
WHITESPACE = byte_class(_ASCII_WHITESPACE)
NOT_WHITESPACE = negated_byte_class(_ASCII_WHITESPACE)
NOT_LINE_FEED = negated_byte_class(b"\n")
# ASCII letters and digits, plus all non-ASCII characters.
WORD_LIKE = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)

_LETTER = byte_class(string.ascii_letters.encode())
_SENTENCE_PUNCTUATION = byte_class(b".,;:!?")
_UNICODE_WHITESPACE = [
    chr(codepoint).encode() for codepoint in range(0x3001) if chr(codepoint).isspace()
]
_SINGLE_BYTE_SPACES = [space[0] for space in _UNICODE_WHITESPACE if len(space) == 1]
_MULTIBYTE_SPACE_SUFFIXES = [
    space[-2] << 8 | space[-1] for space in _UNICODE_WHITESPACE if len(space) > 1
]

_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextBuffer:
    """A batch of texts stored as one byte buffer with offsets. Null text is treated as empty."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        self.data = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def marks(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a byte class."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a byte class."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.marks(class_table)), self.offsets)
        )

    def runs(self, class_table: bytes) -> Spans:
        """Return each text's maximal runs of bytes that belong to a byte class."""
        mask = self.marks(class_table)
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Spans(self, starts, np.flatnonzero(mask & ~continues_run[1:]) + 1)

    def pre_tokens(self) -> Spans:
        """Split each text into words with their leading whitespace, preserving every byte.

        Splits occur where ASCII whitespace follows a non-whitespace character, and where sentence
        punctuation follows an ASCII letter. Subword tokenizers never merge across these boundaries.
        """
        values = np.frombuffer(self.data, np.uint8)
        is_space = self.marks(WHITESPACE)
        before_space = np.flatnonzero(is_space[1:] & ~is_space[:-1])
        suffixes = values[before_space - 1].astype(np.int32) << 8 | values[before_space]
        is_unicode_space = np.isin(values[before_space], _SINGLE_BYTE_SPACES) | np.isin(
            suffixes, _MULTIBYTE_SPACE_SUFFIXES
        )
        before_punct = np.flatnonzero(
            self.marks(_LETTER)[:-1] & self.marks(_SENTENCE_PUNCTUATION)[1:]
        )
        return self.cut_at(np.append(before_space[~is_unicode_space], before_punct) + 1)

    def cut_at(self, split_offsets: np.ndarray) -> Spans:
        """Split the whole buffer at the given byte offsets and at every text boundary."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[split_offsets] = True
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(self, boundaries[:-1], boundaries[1:])


class Spans:
    """Sorted, non-empty, non-overlapping byte ranges in a :class:`TextBuffer`.

    Attributes:
        starts, ends: the byte offsets of each span in the buffer.
        first: the index of each text's first span, followed by the total number of spans.
        counts: the number of spans in each text.
        owner: the index of the text containing each span.
    """

    def __init__(self, texts: TextBuffer, starts: np.ndarray, ends: np.ndarray):
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.first = np.searchsorted(starts, texts.offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def where(self, selection: np.ndarray) -> Spans:
        return Spans(self.texts, self.starts[selection], self.ends[selection])

    def values(self) -> pa.LargeBinaryArray:
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.texts.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return spans_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the spans, returning the distinct values and each span's index."""
        encoded = self.values().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes that is stable across batches."""
        values, indices = self.distinct()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_object_array(values)), np.uint64
        )[indices]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of each window of ``length`` consecutive spans within one text."""
        window_end_rows = self.owner[length - 1 :]
        return np.flatnonzero(self.owner[: len(window_end_rows)] == window_end_rows)

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner[selection], minlength=len(self.texts))

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert span index ranges ``[starts, stops)`` to byte ranges relative to their text."""
        text_offsets = self.texts.offsets[self.owner[starts]]
        return self.starts[starts] - text_offsets, self.ends[stops - 1] - text_offsets


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``length`` hashes."""
    combined = hashes[: max(0, len(hashes) - length + 1)].copy()
    for offset in range(1, length):
        combined *= _WINDOW_MULTIPLIER
        combined += hashes[offset : offset + len(combined)]
    return combined


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[starts, stops)``, returning each element's range index and value."""
    sizes = stops - starts
    indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        indices,
        np.arange(len(indices)) + (starts - sizes_to_offsets(sizes)[:-1])[indices],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def lists_per_text(rows: np.ndarray, text_count: int, values) -> pa.ListArray:
    """Group ``values`` into one list per text.

    ``rows`` holds each value's text index and must be sorted in ascending order.
    """
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(text_count + 1)), values
    )


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert to an array of Python strings or bytes, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)
