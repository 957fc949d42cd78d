"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

A fingerprint is cut into segments and embedded as the vector of their bit counts. Flipping a bit
moves that vector by one step, so the Manhattan distance of two vectors is a lower bound of the
Hamming distance. A grid range join finds the vectors that are close, and the fingerprints of
those are compared exactly.
"""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import RECORD, pack_record, unpack_record
from tillhouse.llm.spans import NOT_WHITESPACE, TextBuffer, expand_ranges
from tillhouse.llm.workers import with_computed_columns
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Two random fingerprints share a cell of such a grid with a chance of 6e-11. With segments of
# four bits it would be 2e-7, which is too much for billions of documents.
SEGMENT_BITS = 2
AXIS_BUNDLES = 8

# So many ids make a broadcast of some tens of megabytes, which spares the texts a shuffle.
MAX_BROADCAST_IDS = 1_000_000

# A bundle is a byte of the fingerprint, and a stripe is the same bit of every byte.
_BUNDLE_MASKS = [0xFF << 8 * byte for byte in range(AXIS_BUNDLES)]
_STRIPE_MASKS = [0x0101010101010101 << bit for bit in range(8)]
# From about two thousand fingerprints on, cutting a cell is cheaper than comparing them all.
_SAMPLING_INTERVAL = 256
_HOT_CELL_SAMPLE_THRESHOLD = 8
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64 bits of each whole text's ``fingerprint``, as a signed long.

    A-Z are lower-cased and ASCII white space separates words. Each run of ``shingle_words`` words,
    joined by spaces, is hashed with XXH64; a shorter text is one shingle. A bit is set if more than
    half of the hashes have it, so a tie gives 0, as does a text that is null or has no words.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(docs, "fingerprint long", compute, "text")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """For each row only ``doc_id``, ``fingerprint`` and ``component_id``.

    That is the smallest id reachable through fingerprints at most ``max_distance`` bits apart, or
    null if no reachable row has an id. Copies are reduced to one fingerprint before the join, so a
    group of any size adds no pairs. Texts are read once and never shuffled.
    """
    printed = _materialize_fingerprints(docs, shingle_words)
    grouped = skew_join(
        printed, _cluster_fingerprints(printed, max_distance), ["fingerprint"], "inner"
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """The columns of ``docs`` for exactly one row of each group: that with the smallest id.

    Null and empty texts form one group. A row without an id stays only if none of its group has
    one. Where rows of a group tie on the id, a hash of the whole row decides.
    """
    printed = _materialize_fingerprints(docs, shingle_words)
    groups = _cluster_fingerprints(printed, max_distance)
    leads = F.expr("doc_id <=> component_id")
    grouped = skew_join(printed, groups, ["fingerprint"], "inner")
    by_id = grouped.groupBy("doc_id").agg(
        F.bool_or(leads).alias("leads"), F.count("*").alias("n")
    )
    affected = materialize(by_id.where("NOT leads OR n > 1 OR doc_id IS NULL"))
    total, tied = affected.agg(F.count("*"), F.count_if("leads")).first()
    packed = pack_record(docs, doc_id=F.col("doc_id"))
    named = packed.where("doc_id IS NOT NULL")
    nameless = packed.where("doc_id IS NULL")

    def matched(ids: DataFrame, how: str) -> DataFrame:
        if total <= max_broadcast_ids:
            return named.join(F.broadcast(ids), "doc_id", how)
        return skew_join(named, ids, ["doc_id"], how)

    kept = unpack_record(matched(affected, "left_anti"))
    if not tied:
        return kept
    # An id cannot tell these rows apart, so their fingerprints must lead them to their groups.
    rivals = matched(affected.where("leads"), "left_semi").unionByName(nameless)
    rivals = with_fingerprints(
        rivals.withColumn("text", F.col(RECORD)["text"]), shingle_words
    )
    leading = skew_join(
        rivals.drop("text"), groups, ["fingerprint"], "inner", keys_like=printed
    )
    winner = F.min_by(RECORD, F.xxhash64(F.to_json(RECORD))).alias(RECORD)
    return kept.union(unpack_record(leading.where(leads).groupBy("root").agg(winner)))


def find_near_duplicate_pairs(
    distinct: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Each pair ``one`` < ``other`` of the distinct fingerprints within ``max_distance`` bits.

    One grid would need thousands of neighbouring cells probed per vector. Instead the axes are
    bundled, and there is a grid for each choice of ``max_distance`` bundles, whose cells span those
    axes and are one count wide on all others. Vectors within that Manhattan distance differ in no
    more bundles, so they share a cell of some grid. Crowded cells are cut finer, so a large group
    of near copies is not compared all against all. A pair comes once for each cell that it shares.
    """
    if not 0 <= max_distance < AXIS_BUNDLES:
        raise ValueError(f"max_distance must be from 0 to {AXIS_BUNDLES - 1}")
    if (64 // AXIS_BUNDLES) % segment_bits:
        raise ValueError(f"segment_bits must divide {64 // AXIS_BUNDLES}")
    cells = _split_hot_cells(
        _assign_grid_cells(distinct, max_distance, segment_bits), max_distance
    )
    cell_mates = cells.toDF("cell", "one", "one_counts").join(
        cells.toDF("cell", "other", "other_counts").hint("merge"), "cell"
    )
    in_range = F.expr("bit_count(one_counts ^ other_counts)") <= max_distance
    verified = F.expr("bit_count(one ^ other)") <= max_distance
    return cell_mates.where(F.expr("one < other") & in_range & verified).select(
        "one", "other"
    )


def segment_counts(fingerprint: Column, segment_bits: int = SEGMENT_BITS) -> Column:
    """The vector of bit counts, packed in a long: each segment holds its count in unary.

    The Manhattan distance of two vectors is then the number of bits in which they differ.
    """
    one = F.lit(1).cast("long")
    segment = (1 << segment_bits) - 1

    def count_in_unary(shift: int) -> Column:
        count = F.bit_count(
            F.shiftrightunsigned(fingerprint, shift).bitwiseAND(segment)
        )
        return F.shiftleft(F.call_function("shiftleft", one, count) - 1, shift)

    counts = map(count_in_unary, range(0, 64, segment_bits))
    return reduce(lambda packed, count: packed.bitwiseOR(count), counts)


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )


def _cluster_fingerprints(printed: DataFrame, max_distance: int) -> DataFrame:
    """Each distinct ``fingerprint`` with its group's least one, the ``root``, and least id."""
    distinct = materialize(
        printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    roots = connected_components(find_near_duplicate_pairs(distinct, max_distance))
    rooted = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    rooted = materialize(rooted.withColumn("root", F.coalesce("root", "fingerprint")))
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return skew_join(rooted, names, ["root"], "inner").drop("least_id")


def _assign_grid_cells(
    distinct: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    """Each fingerprint with its ``counts``, and the ``cell`` and narrow ``axes`` of each grid."""
    # Generated beside the grid, the counts are computed once and not copied into inferred filters.
    counts = F.explode(F.array(segment_counts(F.col("fingerprint"), segment_bits)))
    placed = distinct.select("fingerprint", counts.alias("counts")).select(
        "*",
        F.posexplode(_exclusion_masks(_BUNDLE_MASKS, max_distance)).alias(
            "grid", "axes"
        ),
    )
    cell = F.xxhash64("grid", F.col("counts").bitwiseAND(F.col("axes")))
    return placed.select(cell.alias("cell"), "fingerprint", "counts", "axes")


def _split_hot_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    """Cut the cells that a sample shows to be crowded into cells of a bounded size.

    Stripes run across the bundles, and two close fingerprints differ only where ``max_distance``
    stripes cross as many bundles. A fine cell spans those bits and fixes all others, so at a
    distance of 2 it holds at most 16 fingerprints. The sample decides speed and never a link.
    """
    sampled = cells.where(F.pmod(F.hash("fingerprint"), F.lit(_SAMPLING_INTERVAL)) == 0)
    sizes = sampled.groupBy("cell").agg(
        (F.count("*") >= _HOT_CELL_SAMPLE_THRESHOLD).alias("crowded")
    )
    crowded = materialize(sizes.where("crowded"))
    if crowded.isEmpty():
        return cells.drop("axes")
    stripes = F.explode_outer(
        F.when(F.col("crowded"), _exclusion_masks(_STRIPE_MASKS, max_distance))
    )
    refined = skew_join(cells, crowded, ["cell"]).withColumn("stripes", stripes)
    return refined.selectExpr(
        "xxhash64(cell, stripes, fingerprint & (axes | stripes)) AS cell",
        "fingerprint",
        "counts",
    )


def _exclusion_masks(parts: list[int], count: int) -> Column:
    """For each choice of ``count`` parts of a fingerprint, a mask of all the other bits."""
    spanned = np.array(
        [sum(chosen) for chosen in combinations(parts, count)], np.uint64
    )
    return F.lit(~spanned.view(np.int64))


def _compute_fingerprints(batch: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = TextBuffer(pc.ascii_lower(batch)).runs(NOT_WHITESPACE)
    nothing, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    spaced = TextBuffer(pc.binary_join_element_wise(words.values(), nothing, space))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    owner, first = expand_ranges(words.first[:-1], words.first[:-1] + counts)
    stop = np.minimum(first + shingle_words, words.first[owner + 1])
    places = map(
        slice, memoryview(spaced.offsets[first]), memoryview(spaced.offsets[stop] - 1)
    )
    shingles = map(spaced.data.__getitem__, places)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = [
        np.bincount(owner * 256 + byte, minlength=len(batch) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > counts[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]
