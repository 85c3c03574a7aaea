"""Declarative row validation rules that report every failure, not just the first."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "; "


class Rule(NamedTuple):
    """A named SQL predicate that is true for an invalid row. A null result counts as a pass."""

    name: str
    broken_when: str


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the names of the rules a row fails, concatenated in rule order, or ``''`` for a valid row."""
    return F.concat_ws(
        SEPARATOR, *(F.when(F.expr(rule.broken_when), rule.name) for rule in rules)
    )
