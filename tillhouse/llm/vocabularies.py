"""A common pre-tokenization and token counting interface for ``tokenizers`` and SentencePiece.

A pre-token is a word with its leading whitespace. Tokens never cross pre-token boundaries, so a
text's token count is the sum over its pre-tokens.
"""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.spans import Spans, TextBuffer, to_object_array

_PROBE_TEXT = "It's one  of the\tfirst 12 tests,\n\nand it ends in a café. \n"
# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\u2581"


class JsonVocabulary:
    """A ``tokenizers`` JSON tokenizer that adds no special tokens and never truncates or pads."""

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def pre_tokens(self, texts: pa.Array) -> Spans:
        return TextBuffer(texts).pre_tokens()

    def count_text(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def count_pre_token(self, pre_token: bytes) -> int:
        return self.count_text(pre_token.decode(errors="replace"))

    def goes_word_by_word(self) -> bool:
        return _has_additive_token_counts(self)


class SentencePieceVocabulary:
    """A SentencePiece model, which implicitly prepends a space (the dummy prefix) to each text."""

    def __init__(self, model_proto: bytes):
        self.model = SentencePieceProcessor(model_proto=model_proto)
        self.lead_count = self.count_text("a")

    def pre_tokens(self, texts: pa.Array) -> Spans:
        """Split only before runs of spaces, as pieces may contain punctuation or other whitespace."""
        texts = texts.cast(pa.large_binary())
        prefixed = pc.binary_replace_slice(texts, 0, 0, b" ")
        texts = TextBuffer(
            pc.if_else(pc.greater(pc.binary_length(texts), 0), prefixed, texts)
        )
        byte_values = np.frombuffer(texts.data, np.uint8)
        is_space = byte_values == ord(" ")
        may_end_space = is_space | (byte_values == _SPACE_MARK.encode()[-1])
        return texts.cut_at(np.flatnonzero(is_space[1:] & ~may_end_space[:-1]) + 1)

    def count_text(self, text: str) -> int:
        return len(self.model.encode(text))

    def count_pre_token(self, pre_token: bytes) -> int:
        """Count tokens after a placeholder word, so the pre-token gets no extra leading space."""
        return (
            self.count_text("a" + pre_token.decode(errors="replace")) - self.lead_count
        )

    def goes_word_by_word(self) -> bool:
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        crosses_word_boundary = any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )
        return not crosses_word_boundary and _has_additive_token_counts(self)


Vocabulary = JsonVocabulary | SentencePieceVocabulary


def make_vocabulary_loader(tokenizer_file: str) -> Callable[[], Vocabulary]:
    """Read a ``.json`` or ``.model`` file and return a vocabulary loader that needs no file access.

    Raises:
        ValueError: if the tokenizer's count for a text differs from the sum over its pre-tokens.
    """
    path = Path(tokenizer_file)
    vocabulary_cls = (
        SentencePieceVocabulary if path.suffix == ".model" else JsonVocabulary
    )
    load_vocabulary = partial(vocabulary_cls, path.read_bytes())
    if not load_vocabulary().goes_word_by_word():
        raise ValueError(f"{tokenizer_file} does not tokenize word by word")
    return load_vocabulary


def _has_additive_token_counts(vocabulary: "Vocabulary") -> bool:
    pre_tokens = to_object_array(
        vocabulary.pre_tokens(pa.array([_PROBE_TEXT])).values()
    )
    return sum(map(vocabulary.count_pre_token, pre_tokens)) == vocabulary.count_text(
        _PROBE_TEXT
    )
