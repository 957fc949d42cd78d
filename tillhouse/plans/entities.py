"""One load job per entity.

Each job exports the entity and its ancestors as gzip CSV extracts, loads them through the staging
and work layers into their targets, parents first, and returns the entity's target. Empty strings
become null, rows that fail id validation or lack a required parent are quarantined, and the rest
are assigned surrogate keys starting at 1 in ascending id order.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import retail
from tillhouse.model.specs import Entity
from tillhouse.operators.frames import project
from tillhouse.plans.build import Build
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.warehouse import Warehouse


def load_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the country dimension, the root of the location hierarchy."""
    return _load(spark, source_dir, retail.COUNTRY)


def load_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the region dimension, resolving each region's country key."""
    return _load(spark, source_dir, retail.REGION)


def load_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the store dimension, resolving each store's region key."""
    return _load(spark, source_dir, retail.STORE)


def load_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the category dimension, the root of the product hierarchy."""
    return _load(spark, source_dir, retail.CATEGORY)


def load_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the subcategory dimension, resolving each subcategory's category key."""
    return _load(spark, source_dir, retail.SUBCATEGORY)


def load_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product dimension, resolving each product's subcategory key."""
    return _load(spark, source_dir, retail.PRODUCT)


def load_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer dimension, preserving commas, quotes and line breaks in text fields."""
    return _load(spark, source_dir, retail.CUSTOMER)


def load_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales fact table. Store and product are required; customer is optional."""
    return _load(spark, source_dir, retail.SALES)


def load_location_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the location bridge. ``sales_key`` is null for sales rejected for a missing product."""
    return _load(spark, source_dir, retail.LOCATION_HIERARCHY)


def _load(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    Build.start(
        warehouse, SourceFolder(spark, source_dir), retail.FULL_EXTRACT_TIME
    ).load(entity)
    return project(warehouse.target_of(entity).read(), entity.target_schema)
