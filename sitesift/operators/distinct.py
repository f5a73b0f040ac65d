"""Identical rows count once, with memory that does not grow with the input.

Nearly all rows of a genotype or alignment table differ. Comparing them before
they are dealt out only fills each task's memory with the rows it read, and
shuffles them once more for the next step. Rows are therefore dealt out first,
by the key that the next step groups by, to as many tasks as they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task compares: some 300 MB of genotype records while they are compared and sorted.
ROWS_PER_TASK = 50_000


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks the rows of the largest of ``tables`` need."""
    return max(tables[0].sparkSession.sparkContext.defaultParallelism,
               *(-(-table.count() // ROWS_PER_TASK) for table in tables))


def distinct_rows(table: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """The distinct rows of ``table``, partitioned by ``keys``: steps that group by these shuffle nothing."""
    return table.repartition(tasks or tasks_for(table), *keys).dropDuplicates()
