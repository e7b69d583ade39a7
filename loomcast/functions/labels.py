"""Column expressions that assign labels based on ordered rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `otherwise`. Null conditions are treated as false."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in rules.items()),
        F.lit(otherwise).cast("string"),
    )


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all matching rules, in rule order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in rules.items()))
    )
