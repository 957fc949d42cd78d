"""The source system's data as a folder of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.model.retail import DELIVERED_ENTITIES
from tillhouse.model.specs import Entity

LINES_SCHEMA = "file_name string, line_no bigint, entity string, line_text string"
HIERARCHY_SCHEMA = """level string, country_id bigint, region_id bigint, store_id bigint,
    category_id bigint, subcategory_id bigint, member_desc string"""

# A stream that starts with a backlog processes it in micro-batches of about this size.
MAX_BYTES_PER_BATCH = 64 << 30

# By default Spark ignores files a week older than the newest, which can skip moved or restored files.
UNLIMITED_FILE_AGE = "36500d"


def table_name(entity: Entity) -> str:
    return f"retail_{entity.name}"


def delta_extract_name(entity: Entity) -> str:
    return f"{entity.name}_delta"


@dataclass(frozen=True)
class SourceFolder:
    """Reads source tables with their declared schemas. Each table is a file or a folder of files.

    - ``retail_<entity>.parquet`` is the full extract of an entity.
    - ``<entity>_delta.parquet`` holds its incremental extracts: full rows plus ``extracted_at``.
    - ``second_<entity>.parquet`` is a later full extract of products, customers or sales.
      ``second_hierarchy.parquet`` covers the other dimensions, identified by ``level``.
    - ``landed_lines.parquet`` holds delivered CSV files, one row per line.
    """

    spark: SparkSession
    path: str

    def table_path(self, entity: Entity) -> str:
        return f"{self.path}/{table_name(entity)}.parquet"

    def deliveries_path(self, entity: Entity) -> str:
        return f"{self.path}/{delta_extract_name(entity)}.parquet"

    def table(self, entity: Entity) -> DataFrame:
        return self.spark.read.schema(entity.schema).parquet(self.table_path(entity))

    def deliveries(self, entity: Entity) -> DataFrame:
        return self.spark.read.schema(entity.delivery_schema).parquet(
            self.deliveries_path(entity)
        )

    def later_table(self, entity: Entity) -> DataFrame:
        """Read the entity from the later full extract, with the same columns as :meth:`table`."""
        if entity in DELIVERED_ENTITIES:
            path = f"{self.path}/second_{entity.name}.parquet"
            return self.spark.read.schema(entity.schema).parquet(path)
        path = f"{self.path}/second_hierarchy.parquet"
        hierarchy_df = self.spark.read.schema(HIERARCHY_SCHEMA).parquet(path)
        id_cols = [f"{entity.name}_id", *(parent.column for parent in entity.parents)]
        df = hierarchy_df.where(F.col("level") == entity.name).select(
            *id_cols, "member_desc"
        )
        return df.toDF(*entity.columns)

    def delivered_lines(self, entity: Entity | None = None) -> DataFrame:
        """Read ``file_name``, ``line_no`` and ``line_text``, optionally filtered to one entity."""
        lines = self.spark.read.schema(LINES_SCHEMA).parquet(
            f"{self.path}/landed_lines.parquet"
        )
        if entity is not None:
            lines = lines.where(F.col("entity") == entity.name)
        return lines.drop("entity")

    def table_stream(self, entity: Entity) -> DataFrame:
        return self._stream(self.table_path(entity), entity.schema)

    def delivery_stream(self, entity: Entity) -> DataFrame:
        return self._stream(self.deliveries_path(entity), entity.delivery_schema)

    def _stream(self, path: str, schema: StructType) -> DataFrame:
        # The streaming file source rejects a single-file path, but accepts a glob that matches it.
        glob_pattern = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
            glob_pattern
        )
