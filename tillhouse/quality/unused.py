"""Find dimension members that no sale references, as candidates for retirement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.retail import SALES
from tillhouse.model.specs import Entity
from tillhouse.operators.frames import union_all
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import read_valid_rows


def unused_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find valid dimension members that no sale references, directly or via a valid descendant.

    ``child_count`` is the number of valid direct children, all of which are also unused.
    """
    source = SourceFolder(spark, source_dir)
    sales = source.table(SALES)
    levels = []
    for parent in SALES.parents:
        referenced_ids = sales.selectExpr(
            f"{parent.column} AS id", "true AS used", "0L AS child_count"
        )
        levels += _roll_up_usage(source, parent.entity, referenced_ids.distinct())
    return union_all(levels).where("NOT used").select("entity", "id", "child_count")


def _roll_up_usage(
    source: SourceFolder, entity: Entity, child_usage: DataFrame
) -> list[DataFrame]:
    """Compute ``used`` and ``child_count`` per member for a hierarchy level and its ancestors."""
    members = read_valid_rows(source, entity).join(child_usage, "id", "left")
    members = members.fillna({"used": False, "child_count": 0})
    levels = [
        members.select(F.lit(entity.name).alias("entity"), "id", "used", "child_count")
    ]
    for parent in entity.parents:
        usage_by_parent = members.groupBy(F.col(parent.column).alias("id")).agg(
            F.bool_or("used").alias("used"), F.count("*").alias("child_count")
        )
        levels += _roll_up_usage(source, parent.entity, usage_by_parent)
    return levels
