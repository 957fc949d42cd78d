"""Exact set-overlap join that finds member pairs without self-joining the largest groups.

For example, products can share baskets or buyers. A self-join of memberships on the group would
find every overlap, but its output is quadratic in group size. Prefix filtering (Chaudhuri, Ganti
and Kaushik, 2006) avoids that: if a pair needs k shared groups, one member can exclude its k - m
largest groups from the join and still co-occur with the other in m. These deferred groups are then
checked only for the few candidate pairs with that many co-occurrences.

Inputs have the columns ``member`` and ``group`` and must contain no duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import expanding_join, lookup_join, skew_join
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import fits_lookup_budget

# Larger groups are deferred if that leaves one co-occurrence for the join, and sharded otherwise.
LARGE_GROUP = 256

# Approximate shard size for a member's group lookups, so popular members do not become hot keys.
GROUPS_PER_SHARD = 1000

MinOverlapFn = Callable[[Column, Column], Column]

_PAIR_COLUMNS = ["a", "b", "size_a", "size_b", "deferred"]


@dataclass(frozen=True)
class OverlapSearch:
    """A search for overlapping pairs ``a``, ``b``, where ``a`` is the member with fewer groups.

    Attributes:
        memberships: input rows with the member's group count (``size``), its number of ``large``
            groups, its number of groups at least as large as this one (``position``), and the
            group's shard count (``shards``).
        needed: computes the minimum number of shared groups from the sizes of ``a`` and ``b``.
        min_meetings: how many of those the join must find, unless they are large groups. A lower
            value makes the join smaller but leaves more candidate pairs to verify.
    """

    memberships: DataFrame
    needed: MinOverlapFn
    min_meetings: int

    @classmethod
    def prepare(
        cls,
        memberships: DataFrame,
        min_overlap_fn: MinOverlapFn,
        min_size: int,
        min_meetings: int,
        large_group_size: int = LARGE_GROUP,
    ) -> OverlapSearch:
        """Compute member and group sizes. ``min_overlap_fn`` must be non-decreasing in ``size_b``."""
        group_sizes = memberships.groupBy("group").agg(F.count("*").alias("group_size"))
        with_sizes = materialize(
            skew_join(memberships, group_sizes, ["group"], "inner")
        )
        # Rank over a histogram so that each window has one row per distinct size, not per group.
        member_window = Window.partitionBy("member")
        large_count = F.when(
            F.col("group_size") > large_group_size, F.col("count")
        ).otherwise(0)
        histogram = with_sizes.groupBy("member", "group_size").count()
        positions = histogram.select(
            "member",
            "group_size",
            F.sum("count").over(member_window).alias("size"),
            F.sum(large_count).over(member_window).alias("large"),
            F.sum("count")
            .over(member_window.orderBy(F.desc("group_size")))
            .alias("position"),
            F.ceil(F.col("group_size") / large_group_size).cast("int").alias("shards"),
        ).where((F.col("size") >= min_size) & (F.col("group_size") > 1))
        ranked = skew_join(with_sizes, positions, ["member", "group_size"], "inner")
        return cls(materialize(ranked), min_overlap_fn, min_meetings)

    def pairs(self) -> DataFrame:
        """Return each qualifying pair once: ``a``, ``b``, their sizes and the ``shared`` count."""
        min_overlap = self.needed(F.col("size_a"), F.col("size_b"))
        prefix_counts = (
            self.meetings().groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("shared"))
        )
        candidates = materialize(
            prefix_counts.where(F.col("shared") + F.col("deferred") >= min_overlap)
        )
        deferred = self._deferred_meetings(candidates).select(
            *_PAIR_COLUMNS, F.lit(1).alias("shared")
        )
        totals = (
            candidates.unionByName(deferred)
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum("shared").alias("shared"))
        )
        return totals.where(F.col("shared") >= min_overlap)

    def shared_groups(self, pairs: DataFrame) -> DataFrame:
        """Return ``a``, ``b``, their sizes and each shared ``group`` for materialized ``pairs``."""
        members = materialize(
            pairs.selectExpr("explode(array(a, b)) AS member").distinct()
        )
        pair_memberships = lookup_join(
            self.memberships, members, ["member"], "left_semi"
        )
        matches = replace(self, memberships=pair_memberships).meetings()
        if fits_lookup_budget(pairs.select("a", "b")):
            matches = matches.join(
                F.broadcast(pairs.select("a", "b")), ["a", "b"], "left_semi"
            )
        else:
            matches = matches.withColumn("shard", _shard_of_group("size_a"))
            matches = matches.join(
                _explode_shards(pairs), ["a", "b", "shard"], "left_semi"
            )
        matches = matches.select(*_PAIR_COLUMNS, "group")
        return matches.union(self._deferred_meetings(pairs).select(*matches.columns))

    def meetings(self) -> DataFrame:
        """Return co-occurrences in non-deferred groups for pairs that pass the size filter."""
        member_size = F.col("size")
        size_a = F.col("size_a")
        size_b = F.col("size_b")
        probes = self.memberships.where(
            F.col("position") > self._deferred(member_size, member_size)
        )
        left = probes.selectExpr(
            *("group", "explode(sequence(0, shards - 1)) AS shard"),
            *("member AS a", "size AS size_a", "large", "position"),
        )
        right = self.memberships.selectExpr(
            "group",
            "pmod(hash(member), shards) AS shard",
            "member AS b",
            "size AS size_b",
        )
        return (
            expanding_join(left, right, ["group", "shard"])
            .where("size_a < size_b OR size_a = size_b AND a < b")
            .where(self.needed(size_a, size_b) <= size_a)
            .withColumn("deferred", self._deferred(size_a, size_b))
            .where("position > deferred")
            .select(*_PAIR_COLUMNS, "group")
        )

    def _deferred(self, size_a: Column, size_b: Column) -> Column:
        """Return how many of its largest groups ``a`` excludes from the join, given both sizes."""
        min_overlap = F.ceil(self.needed(size_a, size_b))
        return F.greatest(
            min_overlap - self.min_meetings, F.least(min_overlap - 1, F.col("large"))
        )

    def _deferred_meetings(self, pairs: DataFrame) -> DataFrame:
        """Return co-occurrences in deferred groups for materialized ``pairs``.

        Only groups that may have been deferred are joined, and often there are none.
        """
        max_deferred = pairs.agg(F.max("deferred")).first()[0] or 0
        largest_groups = self.memberships.where(F.col("position") <= max_deferred)
        min_group_size = largest_groups.agg(F.min("group_size")).first()[0]
        groups_a = largest_groups.select(
            F.col("member").alias("a"),
            _shard_of_group("size").alias("shard"),
            "group",
            "position",
        )
        candidate_groups = self.memberships.where(
            F.col("group_size") >= F.lit(min_group_size)
        )
        groups_b = candidate_groups.selectExpr("member AS b", "group")
        pair_groups = expanding_join(
            groups_a, _explode_shards(pairs.where("deferred > 0")), ["a", "shard"]
        )
        return pair_groups.where("position <= deferred").join(
            groups_b, ["b", "group"], "left_semi"
        )


def _shard_of_group(size: str) -> Column:
    return F.expr(f"pmod(hash(`group`), {size} DIV {GROUPS_PER_SHARD} + 1)")


def _explode_shards(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "shard", F.expr(f"explode(sequence(0, size_a DIV {GROUPS_PER_SHARD}))")
    )
