"""Full outer key resolution: keep unmatched rows and add one row per unused dimension member."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.retail import LOCATION_HIERARCHY, SALES
from tillhouse.operators.frames import conform, union_all
from tillhouse.operators.lookups import (
    attach_keys,
    attach_keys_with_padding,
    find_unused_keys,
)
from tillhouse.plans.bridge import derive_bridge
from tillhouse.runtime.threads import run_concurrently
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import build_source_lookups


def resolve_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each sale's store, product and customer keys, and pad with unused dimension members.

    A key is null if its id is null or unmatched. A padding row contains only the member's key.
    """
    source = SourceFolder(spark, source_dir)
    lookups = build_source_lookups(source, SALES.parents, reused=True)
    return attach_keys_with_padding(source.table(SALES), lookups)


def resolve_bridge_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each bridge row's four keys, and add padding rows for locations with no sales."""
    source = SourceFolder(spark, source_dir)
    bridge, lookups = run_concurrently(
        spark,
        lambda: conform(derive_bridge(source.table), LOCATION_HIERARCHY.schema),
        lambda: build_source_lookups(source, LOCATION_HIERARCHY.parents, reused=True),
    )
    # Sales never need padding: every loaded sale has a loaded store and therefore a bridge row.
    padding = [
        find_unused_keys(bridge, lkp) for lkp in lookups if lkp.parent.entity != SALES
    ]
    return union_all([attach_keys(bridge, lookups), *padding])
