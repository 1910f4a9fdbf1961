"""Column names that a table of documents does not use yet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``docs`` has such a column."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
