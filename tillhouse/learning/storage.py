"""Persist small models as single-row tables, readable from later sessions or plain SQL."""

from dataclasses import asdict
from typing import TypeVar

from pyspark.sql import functions as F

from tillhouse.sources.tables import Table

Model = TypeVar("Model")


def save_model(table: Table, model) -> None:
    """Store a dataclass of numbers and lists of numbers, one column per field."""
    fields = [F.lit(value).alias(name) for name, value in asdict(model).items()]
    table.replace(table.spark.range(1, numPartitions=1).select(*fields))


def load_model(table: Table, model_class: type[Model]) -> Model:
    return model_class(**table.read().first().asDict())
