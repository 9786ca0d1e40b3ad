"""Column expressions composed of Spark built-in functions, so they run entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier.

    Expressions repeated for every column of a wide table are written as SQL strings, which
    take one JVM call where the Column API takes dozens.
    """
    return "`" + name.replace("`", "``") + "`"
