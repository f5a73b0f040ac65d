"""Names for helper columns that a table doesn't use yet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(table: DataFrame, *wanted: str) -> list[str]:
    """``wanted``, each with as many underscores behind it as keep it apart from the columns of ``table``."""
    taken = {c.lower() for c in table.columns}

    def free(name: str) -> str:
        return free(name + "_") if name.lower() in taken else name
    return [free(name) for name in wanted]
