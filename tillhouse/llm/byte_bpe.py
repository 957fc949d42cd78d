"""Linear-time byte-level BPE encoding and decoding.

Merging pairs by rank yields the unique token sequence that concatenates to the text and in which
every adjacent pair is compatible, meaning that encoding the pair's bytes alone returns the same two
tokens. The encoder therefore greedily takes the longest token at each position, falls back to
shorter ones until one is compatible with the previous token, and backtracks if none is. It
backtracks from each position at most once. See Berglund and van der Merwe, "Formalizing BPE
Tokenization" (2023), and van Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

import base64
import math
import sys
from array import array
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tillhouse.llm.spans import TextBuffer, to_object_array, sizes_to_offsets
from tillhouse.llm.workers import BoundedCache, cache_per_worker, with_computed_columns

# Pre-tokenization pattern the rank files were trained with. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

WORD_CACHE_ENTRIES = 600_000
PAIR_CACHE_ENTRIES = 300_000

Ranks = dict[bytes, int]


def encode_texts(docs: DataFrame, ranks_file: str, decode: bool = False) -> DataFrame:
    """Add ``token_ids`` by encoding each full text with a ``.tiktoken`` ranks file.

    No special tokens are used. Null and empty texts produce an empty list. If ``decode`` is set,
    the same task also decodes the ids back to bytes in a ``decoded`` column.
    """
    ranks = read_ranks(ranks_file)
    get_codec = cache_per_worker(
        docs.sparkSession, lambda: (Encoder(ranks), Decoder(ranks))
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = get_codec()
        token_ids = encoder.encode(texts)
        return [token_ids, decoder.decode(token_ids)] if decode else [token_ids]

    output_schema = "token_ids array<int>" + (", decoded binary" if decode else "")
    return with_computed_columns(docs, output_schema, encode_batch, "text")


def decode_tokens(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may contain partial characters.

    The result is null if the list is null, or contains a null or an id missing from the ranks file.
    """
    get_decoder = cache_per_worker(
        df.sparkSession, partial(Decoder, read_ranks(ranks_file))
    )
    return with_computed_columns(
        df, "decoded binary", lambda ids: [get_decoder().decode(ids)], "token_ids"
    )


def read_ranks(ranks_file: str) -> Ranks:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(ranks_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PreTokenizer:
    """Splits text into matches of ``SPLIT_PATTERN``.

    ``regex`` may use a newer Unicode version than tiktoken and Arrow, which treat newly added
    letters and digits as symbols. For consistency, these are masked with a symbol during matching.
    """

    def __init__(self):
        self.matches = regex.compile(SPLIT_PATTERN).findall
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.tobytes().decode("utf-32-le", "ignore")
        alphanumeric = pa.array(regex.findall(r"[\p{L}\p{N}]", characters))
        newer_characters = to_object_array(
            alphanumeric.filter(pc.invert(pc.utf8_is_alnum(alphanumeric)))
        )
        self.later = frozenset(newer_characters)

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self.later.isdisjoint(text):
            return self.matches(text)
        masked = "".join(
            "#" if character in self.later else character for character in text
        )
        offsets = accumulate(map(len, self.matches(masked)), initial=0)
        return [text[start:end] for start, end in pairwise(offsets)]


class Encoder:
    """Per-worker BPE encoder backed by an Aho-Corasick automaton, with word and pair caches.

    Bytes are represented internally as Latin-1 characters.

    Raises:
        ValueError: if a byte has no token, or a longer token is not the merge of two earlier ones.
    """

    def __init__(self, ranks: Ranks):
        vocab = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        if not all(chr(byte) in vocab for byte in range(256)):
            raise ValueError("the ranks lack a token for some byte")
        self.automaton = ahocorasick.Automaton()
        self.length = {}
        self.next_shorter = {}
        self.halves = {}
        self.merged = {}
        for token_text, token in sorted(vocab.items(), key=lambda entry: entry[1]):
            self.automaton.add_word(token_text, (len(token_text) - 1, token))
            self.length[token] = len(token_text)
            if len(token_text) > 1:
                self._learn_merge(token_text, vocab)
        self.automaton.make_automaton()
        self.pieces = PreTokenizer()
        self.compatible = BoundedCache(self._stay_apart, PAIR_CACHE_ENTRIES)
        self.words = BoundedCache(self._encode_word, WORD_CACHE_ENTRIES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, looking up each distinct word once per batch."""
        words = TextBuffer(texts).pre_tokens()
        distinct_words, word_indices = words.distinct()
        packed_ids = TextBuffer(
            pa.array(
                map(self.words.__getitem__, to_object_array(distinct_words)),
                pa.large_binary(),
            )
        )
        ids_per_distinct_word = pa.ListArray.from_arrays(
            packed_ids.offsets // 4, np.frombuffer(packed_ids.data, "i4")
        )
        ids_per_word = ids_per_distinct_word.take(word_indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.first), ids_per_word.values
        )

    def encode_piece(self, piece: str) -> list[int]:
        """Encode one match of the split pattern, with the same result as merging by rank."""
        length = self.length
        next_shorter = self.next_shorter
        compatible = self.compatible
        longest_match = [None] * (len(piece) + 1)
        for last_index, (last_offset, token) in self.automaton.iter(piece):
            longest_match[last_index - last_offset] = token
        tokens = []
        failed_positions = set()
        position = 0
        token = longest_match[0]
        while position < len(piece):
            if token is None:
                failed_positions.add(position)
                token = tokens.pop()
                position -= length[token]
            end = position + length[token]
            if end not in failed_positions and (
                not tokens or compatible[tokens[-1], token]
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = next_shorter.get(token)
        return tokens

    def _encode_word(self, word: bytes) -> bytes:
        tokens = array("i")
        for piece in self.pieces(word.decode(errors="surrogateescape")):
            latin1_piece = piece.encode(errors="surrogateescape").decode("latin-1")
            tokens.extend(self.encode_piece(latin1_piece))
        return tokens.tobytes()

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes the merges at their boundary in reverse order, looking for an earlier merge that
        crosses it. Ties in rank go to the leftmost merge.
        """
        left, right = pair
        rank_limit = math.inf
        while self.merged.get((left, right), math.inf) >= rank_limit:
            if left in self.halves and (right not in self.halves or left > right):
                rank_limit, left = left, self.halves[left][1]
            elif right in self.halves:
                rank_limit = right + 1
                right = self.halves[right][0]
            else:
                return True
        return False

    def _learn_merge(self, token_text: str, vocab: dict[str, int]) -> None:
        """Find and record the pair that merges into a new token, given the merges seen so far."""
        token = vocab[token_text]
        split_points = [
            split
            for split in range(len(token_text) - 1, 0, -1)
            if token_text[:split] in vocab
        ]
        self.next_shorter[token] = vocab[token_text[: split_points[0]]]
        for split in split_points:
            pair = vocab[token_text[:split]], vocab.get(token_text[split:])
            if (
                pair[0] in self.length
                and pair[1] in self.length
                and self._stay_apart(pair)
            ):
                self.halves[token], self.merged[pair] = pair, token
                return
        raise ValueError(f"token {token} is not the merge of two earlier tokens")


class Decoder:
    """Decodes token ids to bytes using a lookup table indexed by id."""

    def __init__(self, ranks: Ranks):
        bytes_by_id = {rank: token for token, rank in ranks.items()}
        self.spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary()
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return pc.if_else(token_ids.is_valid(), decoded, None)
