import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import assert_matches_sql, frame, get_executed_plan
from tillhouse.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    find_contamination,
)
from tillhouse.llm.jobs import report_contamination
from tillhouse.llm.spans import Spans

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, ngram_size):
    ngram_index = {}
    for item_id, item_text in items:
        words = split_words(item_text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_key
            )
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 700])
def test_contamination_matches_brute_force_with_single_or_multiple_blocks(
    spark, max_broadcast_bytes
):
    rng = random.Random(1)

    def make_random_text(n_words):
        return " ".join(rng.choices(["a", "B", "b,", "é", "É", "c-1"], k=n_words))

    items = [(n, make_random_text(rng.randint(2, 9))) for n in range(12)]
    items += [
        (2, "two words"),
        (None, "word"),
        (30, None),
        (31, "?!"),
        (32, LONG_TEXT[-60:]),
    ]
    items.append((33, items[0][1]))
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *(make_random_text(rng.randint(0, 40)) for _ in range(80)),
    ]
    docs = documents(spark, texts)
    benchmark = frame(spark, items, BENCHMARK_SCHEMA)

    result_df = find_contamination(docs, benchmark, 4, max_broadcast_bytes)

    expected = [brute_force_contamination(text, items, 4) for text in texts]
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == expected


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(Spans, "hashes", lambda spans: np.zeros(len(spans), np.uint64))
    index = BenchmarkIndex([("1", b"a b c"), ("2", b"d e f")], 3)
    span_type = pa.struct({"first_word": pa.int64(), "n_words": pa.int64()})
    texts = pa.array(["x y z", "x d e f", "a b", "c"])
    _, n_hit, item_ids, _ = index.scan(texts, pa.array([[]] * 4, pa.list_(span_type)))
    assert (n_hit.tolist(), item_ids.to_pylist()) == ([0, 3, 0, 0], [[], ["2"], [], []])


def test_removes_spans_or_documents_without_shuffle(spark):
    item = generate_text(5, 14, line_words=14).rstrip(".")
    nine_words = " ".join(item.split()[:9])
    docs = documents(spark, [f"é {item.upper()}, 🙂 {item}", item, nine_words, None])
    benchmark = frame(spark, [(1, item)], BENCHMARK_SCHEMA)

    cleaned_df = decontaminate(docs, benchmark, remove="spans")

    assert cleaned_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        cleaned_df
    )
    assert collect_by_doc_id(cleaned_df, "text") == [
        "é \n, 🙂 \n",
        "\n",
        nine_words,
        None,
    ]
    assert collect_by_doc_id(decontaminate(docs, benchmark), "text") == [
        nine_words,
        None,
    ]
    assert decontaminate(docs, frame(spark, [], BENCHMARK_SCHEMA)).count() == 4


def test_contamination_job_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        report_contamination(spark, corpus_dir), report_contamination, corpus_dir
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1, 1000])
def test_span_removal_does_not_introduce_new_contamination(spark, max_broadcast_bytes):
    benchmark = frame(spark, [(1, "a b c d"), (2, "x y z")], BENCHMARK_SCHEMA)
    docs = documents(spark, ["a b x y z c d", "a b x y z d", "a b d", None])
    cleaned_df = decontaminate(
        docs, benchmark, remove="spans", max_broadcast_bytes=max_broadcast_bytes
    )
    assert collect_by_doc_id(cleaned_df, "text") == ["a b \n d", "a b d", None]
