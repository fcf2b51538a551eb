"""Helpers for referencing columns whose names may contain special characters."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def struct_from_columns(names: Iterable[str]) -> Column:
    """Build a struct from the named columns."""
    return expr(f"struct({', '.join(map(quoted, names))})")


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in a ``select`` or a struct."""
    return [column.alias(name) for name, column in columns.items()]
