"""Deterministically shuffle a corpus and split it into shards with equal row counts.

Uses a two-pass external shuffle. A seeded hash distributes records uniformly across buckets that
fit in memory, then each bucket is permuted with Fisher-Yates. Concatenating the buckets gives a
uniformly random permutation. Records cross the network once and never leave the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import RECORD, let, pack_record, unpack_record
from tillhouse.operators.numbering import with_running_totals
from tillhouse.runtime.scratch import materialize

BUCKET_BYTES = 8 << 20

# Estimated memory overhead per record, excluding its text.
_RECORD_BYTES = 256
# A bucket exceeding twice the mean row count plus this margin indicates skew, not random variation.
_CROWDED_ROWS = 100
_COPIES_PER_RUN = 10_000


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row. The order depends on the rows, the seed and the requested
    sizes, not on input partitioning. Duplicate texts are distributed like any other documents. Rows
    with null text or a null or duplicate id each get their own slot. If a hot id skews a bucket, an
    extra shuffle first assigns every row a unique key.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    n_rows, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_buckets = max(
        shards, math.ceil(((text_bytes or 0) + n_rows * _RECORD_BYTES) / bucket_bytes)
    )
    bucketed, sizes = _assign_buckets(
        pack_record(docs, key=F.col("doc_id")), n_buckets, seed
    )
    if not sizes.where(
        F.col("count") > 2 * n_rows / n_buckets + _CROWDED_ROWS
    ).isEmpty():
        bucketed, sizes = _assign_buckets(_with_unique_keys(docs), n_buckets, seed)

    shuffled = _shuffle_buckets(
        _partition_buckets(bucketed, sizes, n_buckets, bucket_bytes), seed
    )
    shard = F.expr(f"position * {shards} DIV {max(1, n_rows)}")
    shard_offset = F.expr(f"(shard * {n_rows} + {shards - 1}) DIV {shards}")
    return unpack_record(
        shuffled.withColumn("shard", shard),
        shard=F.col("shard").cast("int"),
        slot=F.col("position") - shard_offset,
    )


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new Parquet ``path`` and read it back.

    Each non-empty shard is a ``shard=<n>`` partition directory. Reading its files in part-number
    order yields rows sorted by slot.
    """
    sharded = shuffle_into_shards(docs, shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return a seeded Fisher-Yates permutation of 0 .. size - 1.

    For each i in descending order, position i is swapped with ``pmod(xxhash64(seed, i), i + 1)``.
    Spark arrays are immutable, so copying one per swap would take quadratic time. Instead, the
    swaps are traced backwards. Position i ends up with the value at its swap target. That value was
    written by the most recent step with the same target, whose own position received it the same
    way. Sorting by position links these steps, and pointer doubling resolves each chain to the
    value's original position.
    """
    steps = F.sequence(F.lit(0).cast("long"), size.cast("long") - 1)
    # Each step visits its swap target and then its own position; the two coincide in a self-swap.
    visits = F.concat(
        F.transform(
            steps,
            lambda i: _visit_struct(F.pmod(F.xxhash64(seed, i), i + 1), i, size + i),
        ),
        F.transform(steps, lambda i: _visit_struct(i, i, i)),
    )
    origins = F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(size)) + 1),
        let(F.sort_array(visits), _link_visits),
        lambda links, _: F.transform(
            links, lambda link: F.coalesce(links[link["next"]], link)
        ),
    )
    return F.slice(origins["place"], size + 1, size)


def _visit_struct(position: Column, step: Column, visit_id: Column) -> Column:
    return F.struct(
        position.alias("place"), step.alias("step"), visit_id.alias("number")
    )


def _link_visits(visits: Column) -> Column:
    """Link each visit to the earlier visit that read the same value.

    Returns each visit's ``place`` and ``next`` pointer, sorted by ``number``. A step's visit to its
    own position is numbered with the step index. ``next`` is null if the position still held its
    initial value.
    """

    def build_link(visit: Column, index: Column) -> Column:
        is_self_swap = F.get(visits, index + 1)["step"].eqNullSafe(visit["step"])
        previous_visit = F.get(visits, index + 1 + is_self_swap.cast("int"))
        source_step = F.when(
            previous_visit["place"] == visit["place"], previous_visit["step"]
        )
        return F.struct(
            visit["number"].alias("number"),
            visit["place"].alias("place"),
            source_step.alias("next"),
        )

    return F.sort_array(F.transform(visits, build_link))


def _assign_buckets(
    keyed: DataFrame, n_buckets: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the records hashed into buckets, and the row ``count`` of each non-empty bucket."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(n_buckets))
    bucketed = keyed.select(bucket.alias("bucket"), RECORD)
    return bucketed, materialize(bucketed.groupBy("bucket").count())


def _with_unique_keys(docs: DataFrame) -> DataFrame:
    """Key each row by content hash and copy index, without sending all duplicates to one task."""
    counted = (
        pack_record(
            docs,
            content=F.sha2(
                F.to_json(F.struct("*"), _microsecond_timestamp_options()), 256
            ),
        )
        .groupBy("content")
        .agg(F.first(RECORD).alias(RECORD), F.count("*").alias("copies"))
    )
    chunks = counted.withColumn(
        "run", F.expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_RUN}))")
    )
    copies = chunks.repartition("content", "run").withColumn(
        "copy",
        F.expr(f"explode(sequence(run, least(run + {_COPIES_PER_RUN}, copies) - 1))"),
    )
    return copies.select(RECORD, F.struct("content", "copy").alias("key"))


def _microsecond_timestamp_options() -> dict[str, str]:
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return {
        "timestampFormat": f"{timestamp_format}XXX",
        "timestampNTZFormat": timestamp_format,
    }


def _partition_buckets(
    bucketed: DataFrame, sizes: DataFrame, n_buckets: int, bucket_bytes: int
) -> DataFrame:
    """Repartition into contiguous bucket ranges and add each bucket's ``start`` offset.

    Ranges are sized like file scan partitions.
    """
    spark = bucketed.sparkSession
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    buckets_per_core = n_buckets // spark.sparkContext.defaultParallelism
    buckets_per_task = max(
        1, min(max_partition_bytes // bucket_bytes, buckets_per_core)
    )
    # Union in each bucket's start offset as an extra row to avoid a join.
    end_offsets = with_running_totals(sizes, ["bucket"], {"end": F.col("count")})
    start_offsets = end_offsets.selectExpr("bucket", "`end` - `count` AS start")
    return (
        bucketed.unionByName(start_offsets, allowMissingColumns=True)
        .withColumn("task", F.expr(f"int(bucket DIV {buckets_per_task})"))
        .repartitionById(math.ceil(n_buckets / buckets_per_task), "task")
    )


def _shuffle_buckets(partitioned: DataFrame, seed: int) -> DataFrame:
    """Permute the records within each bucket and add their global ``position``."""
    # Arrival order is nondeterministic, so sort records by hash before permuting them.
    sort_key = F.xxhash64(F.col(RECORD)["doc_id"], F.col(RECORD)["text"])
    entry = F.when(F.col("start").isNull(), F.struct(sort_key.alias("rank"), RECORD))
    grouped = partitioned.groupBy("task", "bucket").agg(
        F.max("start").alias("start"), F.collect_list(entry).alias("entries")
    )
    permutation = fisher_yates(F.size("entries"), F.xxhash64(F.lit(seed), "bucket"))
    shuffled_records = let(
        F.expr(
            "array_sort(entries, (a, b) -> int(a.rank > b.rank) - int(a.rank < b.rank))"
        ),
        lambda entries: F.transform(permutation, lambda index: entries[index][RECORD]),
    )
    exploded = grouped.select(
        "start", F.posexplode_outer(shuffled_records).alias("place", RECORD)
    )
    return exploded.select(RECORD, (F.col("start") + F.col("place")).alias("position"))
