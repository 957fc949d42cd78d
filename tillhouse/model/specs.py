"""Entity specifications that drive loads, merges and audits.

Each entity is declared once. Its staging, work and target schemas are derived from that spec.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
MONEY = DecimalType(20, 2)
TIME = TimestampNTZType()

# Delivery timestamp. Rows with the same value belong to the same batch.
EXTRACTED_AT = "extracted_at"

# Timestamp of the delivery that inserted a target row; null for rows from a full load. Unlike the
# audit timestamps it is never overwritten, so it records when a member was first seen.
ARRIVED_AT = "arrived_at"

# When a member was found missing from the source. Added to a dimension on its first soft delete.
CLOSED_AT = "closed_at"

AUDIT_FIELDS = (
    StructField("active_flag", BooleanType()),
    StructField("created_at", TIME),
    StructField("updated_at", TIME),
)


@dataclass(frozen=True)
class Field:
    """A source column with its declared constraints."""

    name: str
    type: DataType = INTEGER
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Parent:
    """A foreign key. A row is loaded only if all of its required parents are loaded."""

    entity: Entity
    required: bool = True

    @property
    def column(self) -> str:
        """The foreign key column that holds the parent's natural key."""
        return f"{self.entity.name}_id"


@dataclass(frozen=True)
class MergePolicy:
    """Upsert options for an entity. Matched rows are always set to active.

    Attributes:
        insert_active: whether new rows are inserted as active.
        restamp: whether a match resets both audit timestamps to the delivery timestamp.
        keys_only: whether a match updates only the parents' surrogate keys.
    """

    insert_active: bool
    restamp: bool = False
    keys_only: bool = False


STANDARD = MergePolicy(insert_active=False)
RESTAMP = MergePolicy(insert_active=True, restamp=True)
KEYS_ONLY = MergePolicy(insert_active=True, keys_only=True)


@dataclass(frozen=True)
class Entity:
    """A warehouse table. The first field is its natural key and ``key`` is its surrogate key."""

    name: str
    key: str
    fields: tuple[Field, ...]
    parents: tuple[Parent, ...] = ()
    policy: MergePolicy = STANDARD

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """All columns except the natural key."""
        return self.columns[1:]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def required_parents(self) -> list[Parent]:
        return [parent for parent in self.parents if parent.required]

    @property
    def parent_keys(self) -> list[str]:
        return [parent.entity.key for parent in self.parents]

    @property
    def schema(self) -> StructType:
        """The schema shared by the source table, its extract and its staging table."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def delivery_schema(self) -> StructType:
        """The schema of incremental deliveries: the source columns plus ``extracted_at``."""
        return self.schema.add(EXTRACTED_AT, TIME)

    @property
    def work_schema(self) -> StructType:
        """The source schema with each parent's surrogate key added after its foreign key column."""
        surrogate_keys = {parent.column: parent.entity.key for parent in self.parents}
        schema = StructType()
        for field in self.fields:
            schema.add(field.name, field.type)
            if field.name in surrogate_keys:
                schema.add(surrogate_keys[field.name], INTEGER)
        return schema

    @property
    def target_schema(self) -> StructType:
        """The target table schema: surrogate key, work columns and audit columns."""
        return StructType(
            [StructField(self.key, INTEGER), *self.work_schema, *AUDIT_FIELDS]
        )


def with_ancestors(*entities: Entity) -> list[Entity]:
    """Return the distinct entities and their ancestors in topological order, parents first."""
    ordered = []
    for entity in entities:
        ordered += [
            *with_ancestors(*(parent.entity for parent in entity.parents)),
            entity,
        ]
    return list(dict.fromkeys(ordered))
