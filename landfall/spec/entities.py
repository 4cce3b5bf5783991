"""Entity definitions: source record types with their fields, keys and business rules."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from landfall.functions.numbers import round_exact
from landfall.spec.checks import Check, Reference
from landfall.spec.conversions import Conversion, Text

# An ERROR blocks the cutover; a WARN is only reported.
ERROR = "ERROR"
WARN = "WARN"

# Lineage columns: a record's position in source order, and the position of its key's first occurrence.
POSITION = ("_source_file", "_source_row")
FIRST_POSITION = ("_first_file", "_first_row")
LOADED_AT = "_loaded_at"


@dataclass(frozen=True, eq=False)
class Field:
    """A source column that maps to a target column of the same name."""

    name: str
    conversion: Conversion = Text()

    @cached_property
    def converted(self) -> Column:
        """The target value expression. Expects a trimmed input column with this field's name."""
        return self.conversion.apply(F.col(self.name))


@dataclass(frozen=True, eq=False)
class Amount:
    """A monetary column derived by ``formula`` from the conformed ``inputs`` as a double, then rounded to cents."""

    name: str
    inputs: tuple[str, ...]
    formula: Callable[..., Column]

    @cached_property
    def unrounded(self) -> Column:
        return self.formula(*map(F.col, self.inputs))

    @cached_property
    def rounded(self) -> Column:
        """The amount rounded to cents. Expects the unrounded value in a column with this amount's name."""
        return round_exact(F.col(self.name))


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule for one target column. Rows that violate it are reported but still loaded."""

    rule_id: str
    severity: str
    field: str
    check: Check
    message: str


@dataclass(frozen=True, eq=False)
class Entity:
    """The fields, keys, rules and target table of one source record type.

    A record with a blank in any of ``key_fields`` is rejected under ``key_rule_id``.
    The first key field is the natural key, on which records are deduplicated.
    """

    name: str
    target_table: str
    surrogate_key: str
    key_fields: tuple[str, ...]
    key_rule_id: str
    fields: tuple[Field, ...]
    amounts: tuple[Amount, ...] = ()
    rules: tuple[Rule, ...] = ()

    def __post_init__(self) -> None:
        if not self.key_fields:
            raise ValueError(f"Entity {self.name} needs a key field")
        amount_inputs = {name for amount in self.amounts for name in amount.inputs}
        rule_fields = {rule.field for rule in self.rules} - {
            amount.name for amount in self.amounts
        }
        unknown_fields = {*self.key_fields, *amount_inputs, *rule_fields} - set(
            self.field_names
        )
        if unknown_fields:
            raise ValueError(
                f"Entity {self.name} has no field {', '.join(sorted(unknown_fields))}"
            )
        if not all(
            isinstance(field.conversion, Text)
            for field in self.fields
            if field.name in self.key_fields
        ):
            raise ValueError(
                f"The key fields of {self.name} are compared as trimmed text and take no conversion"
            )

    def __repr__(self) -> str:
        return f"Entity({self.name!r})"

    @property
    def natural_key(self) -> str:
        return self.key_fields[0]

    @property
    def identity(self) -> list[Column]:
        """The ``entity`` and ``natural_key`` columns that identify a row in cross-entity reports."""
        return [
            F.lit(self.name).alias("entity"),
            F.col(self.natural_key).alias("natural_key"),
        ]

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attribute_names(self) -> list[str]:
        """The names of all fields except the natural key."""
        return [name for name in self.field_names if name != self.natural_key]

    @property
    def columns(self) -> list[str]:
        """The target column names, excluding the surrogate key. Amounts follow the last of their input fields."""
        names = self.field_names
        index = max(
            (
                names.index(name) + 1
                for amount in self.amounts
                for name in amount.inputs
            ),
            default=len(names),
        )
        return [
            *names[:index],
            *(amount.name for amount in self.amounts),
            *names[index:],
        ]

    @property
    def parents(self) -> dict[str, str]:
        """A mapping from each foreign key field to the name of the entity it references."""
        return {
            rule.field: rule.check.parent
            for rule in self.rules
            if isinstance(rule.check, Reference)
        }

    @property
    def staging_schema(self) -> StructType:
        lineage_fields = zip(
            (*POSITION, LOADED_AT), (StringType(), LongType(), TimestampType())
        )
        source_fields = ((name, StringType()) for name in self.field_names)
        return StructType(
            [
                StructField(name, data_type)
                for name, data_type in (*source_fields, *lineage_fields)
            ]
        )

    def fields_behind(self, columns: Iterable[str]) -> list[str]:
        """Return the source fields required to compute the given target columns."""
        required = set(columns)
        required |= {
            name
            for amount in self.amounts
            if amount.name in required
            for name in amount.inputs
        }
        return [name for name in self.field_names if name in required]


# One table per entity, in load order: parents before their children.
Tables = Mapping[Entity, DataFrame]
