"""Column expressions for code lookups and named validation rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def translate_code(
    code: Column, mapping: Mapping[object, str], default: Column | None = None
) -> Column:
    """Look up a code in a static mapping, returning `default` for unknown or null codes."""
    translated = F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), code
    )
    return translated if default is None else F.coalesce(translated, default)


def _build_violation_columns(rules: Mapping[str, str]) -> list[Column]:
    return [F.when(F.expr(predicate), name) for name, predicate in rules.items()]


def first_violated_rule(rules: Mapping[str, str]) -> Column:
    """Return the first violated rule's name, or null. `rules` maps names to SQL predicates that are true on violation."""
    return F.coalesce(*_build_violation_columns(rules), F.expr("cast(null as string)"))


def violated_rules(rules: Mapping[str, str]) -> Column:
    """Return the names of all rules a row violates, in the order given."""
    return F.array_compact(F.array(*_build_violation_columns(rules)))
