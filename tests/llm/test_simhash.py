import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, frame, get_executed_plan
from tillhouse.llm.jobs import group_near_duplicates, read_table
from tillhouse.llm.simhash import (
    _assign_grid_cells,
    _split_hot_cells,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
    with_fingerprints,
)


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[n : n + size]), 42) for n in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints):
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference_simhash(spark, size):
    texts = [*EDGE_CASE_TEXTS, "two shingles tie here", LONG_TEXT]
    actual = collect_by_doc_id(
        with_fingerprints(documents(spark, texts), size), "fingerprint"
    )
    assert actual == [signed(plain_fingerprint(text, size)) for text in texts]


@pytest.mark.parametrize(("distance", "segment_bits"), [(0, 2), (2, 2), (3, 4), (2, 8)])
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for centre in centres
        for _ in range(60)
    }
    # These have the same popcount in every segment but a large Hamming distance.
    values |= {0x5555555555555555, 0xAAAAAAAAAAAAAAAA}
    fingerprints_df = frame(
        spark, [(signed(value),) for value in values], "fingerprint long"
    )
    assert_rows_equal(
        find_near_duplicate_pairs(fingerprints_df, distance, segment_bits).distinct(),
        [
            sorted(map(signed, pair))
            for pair in combinations(values, 2)
            if (pair[0] ^ pair[1]).bit_count() <= distance
        ],
    )


def test_splitting_hot_cell_preserves_all_pairs(spark):
    pairs_df = find_near_duplicate_pairs(spark.range(1 << 12).toDF("fingerprint"))
    assert "stripes" in get_executed_plan(pairs_df)
    assert pairs_df.distinct().count() == (1 << 12) * (12 + 12 * 11 // 2) // 2


def test_equal_popcounts_do_not_cause_all_pairs_comparison(spark):
    # Every segment is 01 or 10, so each grid assigns all fingerprints to the same cell.
    flip_mask_sql = " + ".join(
        f"shiftleft(3L * getbit(id, {n}), {4 * n})" for n in range(12)
    )
    fingerprints_df = spark.range(1 << 12).selectExpr(
        f"{0x5555555555555555} ^ ({flip_mask_sql}) AS fingerprint"
    )
    cells_df = _split_hot_cells(_assign_grid_cells(fingerprints_df, 2, 2), 2)
    assert cells_df.groupBy("cell").count().where("count > 16").isEmpty()
    assert (
        find_near_duplicate_pairs(fingerprints_df).distinct().count()
        == (1 << 12) * 12 // 2
    )


def test_groups_near_duplicates_transitively(spark, as_if_large):
    words = generate_text(3, 700).split()
    sliding_windows = [" ".join(words[start : start + 600]) for start in range(80)]
    texts = [*sliding_windows, *[sliding_windows[5]] * 100, *EDGE_CASE_TEXTS]
    expected = reference_connected_components(list(map(plain_fingerprint, texts)))
    assert (
        collect_by_doc_id(
            near_duplicate_groups(documents(spark, texts)), "component_id"
        )
        == expected
    )
    assert len(set(expected[:80])) < 20


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_deduplication_keeps_one_document_per_group(spark, max_broadcast_ids):
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    expected = [
        (1, text, "a"),
        (3, other_text, None),
        (4, None, "a"),
        (None, generate_text(3, 60), "a"),
    ]
    rows = [
        *expected,
        (1, text, "a"),
        (2, text.upper(), "b"),
        (2, text, "b"),
        (5, "", "a"),
    ]
    rows.append((None, text, "a"))
    docs = frame(spark, rows, DOCUMENTS_SCHEMA).withColumnRenamed(
        "source", "fingerprint"
    )
    assert_rows_equal(
        drop_near_duplicates(docs, max_broadcast_ids=max_broadcast_ids), expected
    )


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_deduplicates_rows_with_duplicate_or_null_ids(
    spark, as_if_large, max_broadcast_ids
):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    rows = [(1, first, "a"), (1, first.upper(), "b"), (2, first, "a"), (2, second, "a")]
    rows += [(None, third, "a"), (None, third.upper(), "a"), (None, second, "a")]
    result_df, reordered_result_df = (
        drop_near_duplicates(
            frame(spark, input_rows, DOCUMENTS_SCHEMA),
            max_broadcast_ids=max_broadcast_ids,
        )
        for input_rows in (rows, rows[::-1] * 60)
    )
    expected = [(1, first.lower()), (2, second.lower()), (None, third.lower())]
    assert_rows_equal(result_df.selectExpr("doc_id", "lower(text)"), expected)
    assert_rows_equal(reordered_result_df, result_df.collect())


def test_near_duplicate_job_matches_brute_force(spark, corpus_dir):
    texts = collect_by_doc_id(read_table(spark, corpus_dir, "documents"), "text")
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        map("{:016x}".format, fingerprints),
        reference_connected_components(fingerprints),
    )
    groups_df = group_near_duplicates(spark, corpus_dir)
    assert collect_by_doc_id(groups_df, "fingerprint", "component_id") == list(expected)
