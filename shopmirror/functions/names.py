"""Quoted column references that handle arbitrary database column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier so dots and hyphens are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return a reference to the top-level column with this literal name."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return references to the top-level columns with these literal names."""
    return [quoted_col(name) for name in names]
