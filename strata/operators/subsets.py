"""CURATED subsets: STAGING rows that meet a list of SQL predicates.

Each predicate is parenthesised on its own before the list is ANDed, so
``["a OR b", "c"]`` means ``(a OR b) AND c``. A predicate that is NULL drops
the row; an empty list keeps every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def predicate(filters: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.expr(f"({f})") for f in filters], F.lit(True))


def predicate_sql(filters: Sequence[str]) -> str:
    return " AND ".join(f"({f})" for f in filters) or "TRUE"


def subset_filter(df: DataFrame, filters: Sequence[str]) -> DataFrame:
    return df.where(F.coalesce(predicate(filters), F.lit(False)))
