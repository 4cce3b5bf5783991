"""Declarative API for defining a migration: entities, field conversions, rules and runs."""

from landfall.spec.checks import (
    Check,
    CodeSet,
    NotFuture,
    Pattern,
    Predicate,
    Range,
    Reference,
    Required,
)
from landfall.spec.conversions import (
    Code,
    Conversion,
    Date,
    Flag,
    Integer,
    Lower,
    Number,
    Text,
    Upper,
)
from landfall.spec.entities import ERROR, WARN, Amount, Entity, Field, Rule, Tables
from landfall.spec.model import ControlTotal, Model
from landfall.spec.run import Run

__all__ = [
    "ERROR",
    "WARN",
    "Amount",
    "Check",
    "Code",
    "CodeSet",
    "ControlTotal",
    "Conversion",
    "Date",
    "Entity",
    "Field",
    "Flag",
    "Integer",
    "Lower",
    "Model",
    "NotFuture",
    "Number",
    "Pattern",
    "Predicate",
    "Range",
    "Reference",
    "Required",
    "Rule",
    "Run",
    "Tables",
    "Text",
    "Upper",
]
