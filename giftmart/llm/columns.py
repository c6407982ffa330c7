"""Columns that are computed once per row, and those that a table brings along."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, functions as F


def columns_of(df: DataFrame) -> list[Column]:
    """The columns of a table, whatever characters their names hold."""
    return [F.col(f"`{name}`") for name in df.columns]


def beside_own_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Leave names that begin with "_" to an operator: those of the table itself have other names meanwhile."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        aside = {name: f"own column {i}" for i, name in enumerate(docs.columns) if name.startswith("_")}
        return (operator(docs.withColumnsRenamed(aside), *args, **kwargs)
                .withColumnsRenamed({other: name for name, other in aside.items()}))

    return run


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace columns whose values later steps read instead of computing them again.

    The optimizer moves filters below plain columns and copies their expressions on the way,
    which multiplies long ones. Columns that a generator puts out stay where they are.
    """
    replaced = {name.lower() for name in columns}  # Spark doesn't tell names apart by case
    others = [F.col(f"`{name}`") for name in df.columns if name.lower() not in replaced]
    return df.select(*others, F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))
