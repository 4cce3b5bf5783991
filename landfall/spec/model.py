"""The migration model: its entities and the reconciliation metrics used for sign-off."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.spec.entities import Entity


@dataclass(frozen=True)
class ControlTotal:
    """The sum of ``amount`` over the entity's rows whose ``field`` equals ``value``.

    Intended for load reconciliation, not revenue reporting: it includes invalid rows and does not convert currencies.
    """

    name: str
    entity: Entity
    amount: str
    field: str
    value: str

    @property
    def columns(self) -> list[str]:
        return [self.field, self.amount]

    @property
    def covers(self) -> Column:
        """The filter condition for conformed rows included in the total."""
        return F.col(self.field) == self.value

    @property
    def sum(self) -> Column:
        """The aggregate expression that computes the total."""
        return total(self.amount, where=self.covers)


@dataclass(frozen=True)
class Model:
    """The entities in load order, the control total, and the fact foreign key used for summary orphan reporting."""

    entities: tuple[Entity, ...]
    control_total: ControlTotal
    orphan_field: str

    def __post_init__(self) -> None:
        defined = {entity.name for entity in self.entities}
        referenced = {
            self.facts.name,
            *(parent for entity in self.entities for parent in entity.parents.values()),
        }
        if referenced - defined:
            raise ValueError(
                f"The model has no entity {', '.join(sorted(referenced - defined))}"
            )
        if self.orphan_field not in self.facts.parents:
            raise ValueError(
                f"{self.orphan_field} is no foreign key of {self.facts.name}"
            )

    def __getitem__(self, name: str) -> Entity:
        return {entity.name: entity for entity in self.entities}[name]

    @property
    def facts(self) -> Entity:
        return self.control_total.entity

    @property
    def orphan_parent(self) -> Entity:
        return self[self.facts.parents[self.orphan_field]]
