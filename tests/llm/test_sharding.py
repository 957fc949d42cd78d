import re
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
)
from tests.support import frame, get_executed_plan
from tillhouse.llm.jobs import read_table, shard_documents
from tillhouse.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def reference_fisher_yates(size, seed):
    def get_swap_index(step):
        hashed = xxhash.xxh64_intdigest(struct.pack("<q", seed), 42)
        hashed = xxhash.xxh64_intdigest(struct.pack("<q", step), hashed)
        return (hashed - (hashed >> 63 << 64)) % (step + 1)

    values = list(range(size))
    for step in reversed(range(size)):
        swap_index = get_swap_index(step)
        values[step], values[swap_index] = values[swap_index], values[step]
    return values


def assert_balanced_and_contiguous(assignments, shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(shards)) <= 1
    assert sorted(assignments) == [
        (n, slot) for n in range(shards) for slot in range(sizes[n])
    ]


def test_fisher_yates_matches_in_place_reference(spark):
    cases = [(size, seed) for size in range(1, 20) for seed in range(20)] + [
        (20_000, 1)
    ]
    permutations_df = frame(spark, cases, "size int, seed long").select(
        "*", fisher_yates(F.col("size"), F.col("seed"))
    )
    assert all(
        order == reference_fisher_yates(size, seed)
        for size, seed, order in permutations_df.collect()
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark, any_size):
    docs = documents(spark, ["a copy"] * 503)

    def get_assignments(df, seed):
        return collect_by_doc_id(
            shuffle_into_shards(df, 7, seed, bucket_bytes=5000), "shard", "slot"
        )

    assignments = get_assignments(docs, 1)
    assert_balanced_and_contiguous(assignments, 7)
    assert (
        get_assignments(docs.repartition(5), 1)
        == assignments
        != get_assignments(docs, 2)
    )
    n_ascents = sum(left < right for left, right in zip(assignments, assignments[1:]))
    assert 220 < n_ascents < 280


def test_duplicate_ids_do_not_cause_partition_skew(spark):
    rows = [(1, "the same", None)] * 3000 + [(None, str(n), None) for n in range(3000)]
    sharded_df = shuffle_into_shards(frame(spark, rows, DOCUMENTS_SCHEMA), 40)
    actual = sharded_df.select(
        "shard", "slot", "text", F.spark_partition_id().alias("task")
    ).collect()
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in actual], 40)
    assert Counter(row.text for row in actual) == Counter(row[1] for row in rows)
    assert max(Counter(row.task for row in actual).values()) < 1000


def test_shard_files_contain_complete_records_in_slot_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *map(str, range(100))]
    written_df = write_shards(
        documents(spark, texts), str(tmp_path / "shards"), 3, bucket_bytes=50_000
    )
    assert collect_by_doc_id(written_df, "text") == texts
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(37))
    assert write_shards(documents(spark, []), str(tmp_path / "none"), 3).collect() == []


def test_plan_has_no_python_udfs_or_joins(spark):
    plan = get_executed_plan(shuffle_into_shards(documents(spark, ["a", "b"]), 5))
    assert not re.search("Python|Arrow|Pandas|Join", plan)


def test_sharding_job_lists_every_document(spark, corpus_dir):
    texts = collect_by_doc_id(read_table(spark, corpus_dir, "documents"), "text")
    manifest_df = shard_documents(spark, corpus_dir)
    assert_balanced_and_contiguous(collect_by_doc_id(manifest_df, "shard", "slot"), 40)
    assert collect_by_doc_id(
        manifest_df, "size", "text_crc32", "law", "grown_shard"
    ) == [
        (len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for text in texts
    ]
