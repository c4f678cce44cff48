"""Cleaning of text values, as JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def single_spaced(text: Column) -> Column:
    """``text`` without spaces at its ends and with single spaces inside; NULL stays NULL."""
    return F.trim(F.regexp_replace(text, " +", " "))
