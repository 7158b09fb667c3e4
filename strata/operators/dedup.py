"""Keep one row per merge key: the first in sort-key order (top-1 per group).

Planned as ``row_number() = 1`` over a key window, which Spark turns into a
WindowGroupLimit on both sides of the shuffle: every map task keeps only its
local winner per key, so even a very hot key ships at most one row per task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ties on the configured sort key are broken by file, then by record in file.
TIEBREAK = ("__FILE_NAME", "__FILE_ROW_NUMBER")

_SORT_RE = re.compile(r"^\s*(?P<by>\S.*?)(?:\s+(?P<dir>ASC|DESC))?(?:\s+NULLS\s+(?P<nulls>FIRST|LAST))?\s*$",
                      re.IGNORECASE | re.DOTALL)
_NAME_RE = re.compile(r"[A-Za-z_][A-Za-z0-9_$]*")


def _parsed(text: str) -> re.Match:
    m = _SORT_RE.match(text)
    if not m:
        raise ValueError(f"sort key item must be 'COL [ASC|DESC] [NULLS FIRST|LAST]', got {text!r}")
    return m


def sort_value(text: str) -> Column:
    """What a sort-key item sorts by."""
    by = _parsed(text)["by"]
    return F.col(by.upper()) if _NAME_RE.fullmatch(by) else F.expr(by)


def _direction(text: str) -> tuple[bool, bool]:
    """(descending, nulls first) of a sort-key item."""
    m = _parsed(text)
    desc = (m["dir"] or "ASC").upper() == "DESC"
    return desc, (m["nulls"] or ("FIRST" if desc else "LAST")).upper() == "FIRST"


def sorts_before(sort_key: Sequence[str], these: Sequence[str], those: Sequence[str]) -> Column:
    """True if the sort values in columns ``these`` come before those in ``those``; false for a tie."""
    before = F.lit(False)
    for text, a, b in reversed(list(zip(sort_key, map(F.col, these), map(F.col, those)))):
        desc, nulls_first = _direction(text)
        ahead = F.when(a.isNull(), F.lit(nulls_first)).when(b.isNull(), F.lit(not nulls_first)).otherwise(a > b if desc else a < b)
        before = F.when(a.eqNullSafe(b), before).otherwise(ahead)
    return before


def sort_column(text: str, value: Column | None = None) -> Column:
    """Order for one sort-key item ``COL [ASC|DESC] [NULLS FIRST|LAST]``.

    ``COL`` is a column name or an SQL expression, such as ``COALESCE(UPDATED_AT, CREATED_AT)``.
    Without an explicit NULLS clause, NULLs sort last ascending and first
    descending, the usual SQL default for sort keys. ``value`` stands in for ``COL`` where it was computed before.
    """
    c = sort_value(text) if value is None else value
    desc, nulls_first = _direction(text)
    if desc:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def sort_columns(sort_key: Sequence[str], tiebreak: Sequence[str] = TIEBREAK) -> list[Column]:
    """Sort-key orders followed by the tie-breakers the key does not already name."""
    named = {m["by"].upper() for s in sort_key if (m := _SORT_RE.match(s))}
    return [sort_column(s) for s in sort_key] + [
        F.col(t).asc_nulls_last() for t in tiebreak if t.upper() not in named
    ]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (NULL equal to NULL): the first by ``order``."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
