import hashlib
import json
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import frame, get_executed_plan
from tillhouse.llm import jobs
from tillhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from tillhouse.llm.spans import NOT_WHITESPACE, TextBuffer
from tillhouse.llm.token_counts import TokenCountTable, TokenCounter, count_tokens
from tillhouse.llm.vocabularies import make_vocabulary_loader
from tillhouse.llm.workers import BoundedCache

EDGE_CASE_FRAGMENTS = [
    *"ab ' sSté1Σ.!\n\t\r\x00\x1c\x85\xa0\u0301\u2003\u3000🙂",
    "  ",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += ["\u2581", ";\r", "<s>"]
edge_case_texts = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


@pytest.fixture(
    scope="module",
    params=[jobs.COUNTING_TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
def tokenizer_file(request):
    return jobs.tokenizer_file(request.param)


@pytest.fixture(scope="module")
def ranks_file():
    return jobs.tokenizer_file(jobs.ENCODING_RANKS)


def load_reference_tokenizer(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    return partial(Tokenizer.from_file(path).encode, add_special_tokens=False)


def reference_token_counts(tokenizer, texts):
    return [len(tokenizer(text or "")) for text in texts]


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_counts_match_reference_without_shuffle(spark, tokenizer_file):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    counts_df = count_tokens(documents(spark, texts), tokenizer_file)
    assert "Exchange" not in get_executed_plan(counts_df)
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(
        load_reference_tokenizer(tokenizer_file), texts
    )


def test_lookup_table_and_cache_give_exact_token_counts(tokenizer_file):
    tokenizer = load_reference_tokenizer(tokenizer_file)
    vocabulary = make_vocabulary_loader(tokenizer_file)()
    frequent_words = [word.encode() for word in ("a", " a", " b", "a\x00", " é")]
    token_counts = np.array(list(map(vocabulary.count_pre_token, frequent_words)))
    counter = TokenCounter(
        vocabulary,
        TokenCountTable(pa.array(frequent_words), token_counts),
        cache_entries=20,
    )

    @settings(deadline=None, max_examples=300)
    @given(edge_case_texts)
    def assert_matches_reference(texts):
        actual = counter.count(pa.array(texts, pa.string()))
        assert actual.tolist() == reference_token_counts(tokenizer, texts)

    assert_matches_reference()


def test_token_count_table_matches_only_exact_keys():
    keys = [str(number) * (1 + number % 5) + "x" for number in range(5000)]
    keys = [*dict.fromkeys(keys), "y" * 23]
    table = TokenCountTable(pa.array(keys), np.arange(len(keys)))
    query_spans = TextBuffer(
        pa.array([*keys, "y" * 24, "y" * 22, "y" * 279, "0"])
    ).runs(NOT_WHITESPACE)
    assert table.lookup(query_spans).tolist() == [
        *range(len(keys)),
        *[TokenCountTable.MISSING] * 4,
    ]


def test_rejects_tokenizer_with_tokens_crossing_word_boundaries(spark, tmp_path):
    definition = json.loads(
        Path(jobs.tokenizer_file("byte_bpe_50k.json")).read_text("utf-8")
    )
    definition["normalizer"] = {"type": "Prepend", "prepend": "start:"}
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="word by word"):
        count_tokens(documents(spark, []), str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize("name", [jobs.ENCODING_RANKS, "byte_bpe_50k.tiktoken"])
def test_backtracking_encoder_matches_tiktoken(name):
    ranks = read_ranks(jobs.tokenizer_file(name))
    encoder = Encoder(ranks)
    reference_encoder = build_reference_encoder(ranks)

    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert encoded.to_pylist() == list(map(reference_encoder, texts))

    tokens = [token.decode(errors="ignore") for token in ranks]
    assert_matches_reference(
        [left + right.strip() for left, right in zip(tokens, reversed(tokens))]
    )
    assert_matches_reference(
        [
            unit * repeats
            for unit in ("a", "ab", " ", ".", "0", "-=")
            for repeats in range(70)
        ]
    )
    settings(deadline=None, max_examples=300)(
        given(edge_case_texts)(assert_matches_reference)
    )()


@pytest.mark.parametrize("lead", ["a", "1", "!"])
def test_pre_tokenization_matches_tiktoken_for_all_assigned_characters(lead):
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    # The leading character merges with the next byte if and only if both are in the same pre-token.
    ranks = single_bytes | {
        lead.encode() + bytes([byte]): 256 + byte for byte in range(256)
    }
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    text = "".join(f" {lead}{character}" for character in assigned_chars)
    assert Encoder(ranks).encode(pa.array([text])).to_pylist() == [
        build_reference_encoder(ranks)(text)
    ]


def test_rejects_invalid_bpe_ranks():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="two earlier"):
        Encoder(single_bytes | {b"abc": 256})
    with pytest.raises(ValueError, match="some byte"):
        Encoder({b"a": 0})


def test_encode_decode_round_trip(spark, ranks_file):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "ab" * 100_000]
    encoded_df = encode_texts(documents(spark, texts), ranks_file)
    reference_encoder = build_reference_encoder(read_ranks(ranks_file))
    assert collect_by_doc_id(
        decode_tokens(encoded_df, ranks_file), "token_ids", "decoded"
    ) == [(reference_encoder(text), (text or "").encode()) for text in texts]


def test_invalid_token_ids_decode_to_null(spark, ranks_file):
    token_id_lists = [None, [0, None], [-1], [0, 10**6], [], [0]]
    tokens_df = frame(
        spark, list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    assert collect_by_doc_id(decode_tokens(tokens_df, ranks_file), "decoded") == [
        None
    ] * 4 + [b"", b"!"]


def test_bounded_cache_respects_capacity_and_key_length_limits():
    cache = BoundedCache(len, capacity=3, longest_key=5)
    assert [cache["x" * size] for size in range(8)] == list(range(8))
    assert sorted(cache.values()) == [3, 4, 5]


def test_token_jobs_match_reference_tokenizers(spark, corpus_dir, ranks_file):
    texts = collect_by_doc_id(jobs.read_table(spark, corpus_dir, "documents"), "text")
    tokenizer = load_reference_tokenizer(jobs.tokenizer_file(jobs.COUNTING_TOKENIZER))
    counts_df = jobs.count_document_tokens(spark, corpus_dir)
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens", "over_limit") == [
        (len(text.encode()), count, count > 2048)
        for text, count in zip(texts, reference_token_counts(tokenizer, texts))
    ]

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded_df = jobs.encode_documents(spark, corpus_dir)
    assert collect_by_doc_id(
        encoded_df, "n_tokens", "ids_sha256", "decoded_sha256"
    ) == [
        (len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for text, ids in zip(
            texts, map(build_reference_encoder(read_ranks(ranks_file)), texts)
        )
    ]
