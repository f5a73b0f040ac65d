"""Dense 1..n numbering of rows in a total order, without a single-task window.

``row_number()`` over a window with no partition (or partitioned by a key that
may hold a third of the rows) sorts everything in one task. Instead the rows are
range-partitioned on the full sort key, so a hot key is split across tasks,
sorted within partitions and given an in-partition index. A tiny table of row
counts per (partition, group) yields each partition's offset by a prefix sum.
The indexed rows are written to the shared checkpoint folder first, so the
numbering is computed from one stored layout even if tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesift.session import materialize

#: (partition, group) count rows beyond which the offset table is joined by
#: shuffle instead of broadcast.
OFFSETS_BROADCAST_MAX = 1_000_000


def global_rank(df: DataFrame, order: list[Column | str], group: list[str] = (),
                num_partitions: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` numbering rows 1..n per ``group`` in ``order``."""
    spark = df.sparkSession
    group = list(group)
    keys = [*[F.col(g) for g in group], *[F.col(o) if isinstance(o, str) else o for o in order]]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    indexed = (ordered.withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    indexed = materialize(indexed, "ranked")
    stats = indexed.groupBy("_pid", *group).agg(F.count("*").alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid") if group else Window.orderBy("_pid")
    stats = stats.withColumn("_before", F.coalesce(
        F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    small = stats.limit(OFFSETS_BROADCAST_MAX + 1).count() <= OFFSETS_BROADCAST_MAX
    stats = F.broadcast(stats) if small else stats
    return (indexed.join(stats, ["_pid", *group])
            .withColumn(rank_col, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_mid", "_cnt", "_first", "_before"))
