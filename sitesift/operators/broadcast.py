"""Broadcast only what is proven small.

A broadcast hint is applied after counting the table below a row bound; a
larger table is left to a shuffled join. The count reads only the small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default bound: a few million narrow rows stay well inside executor memory.
DEFAULT_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
