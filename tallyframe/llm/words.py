"""Words of a text as Spark columns: runs of characters other than ASCII white space."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def unused_name(name: str, columns: Iterable[str]) -> str:
    """``name``, longer by underscores until no column has it in any letter case."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name
