"""Tables that are stored once and never deleted or overwritten.

Every write goes to a new ``write=<id>`` folder under the table's path. Spark
marks a complete one with ``_SUCCESS``; what a stopped run left behind is
ignored. A table that has a complete write is read back instead of being
computed again, so a rerun goes on where the last one stopped and adds no rows.
For other inputs, choose another folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from sitesift.session import ensure_checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder in the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def complete_writes(spark: SparkSession, path: str) -> list[str]:
    """The folders of complete writes under ``path``."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/write=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(str(status.getPath().getParent()) for status in found or [])


def stored(spark: SparkSession, path: str, build: Callable[[], DataFrame], partition_by: tuple[str, ...] = (),
           sort_by: tuple[str | Column, ...] = (), schema: T.StructType | None = None) -> DataFrame:
    """The table at ``path``, computed and written first if no complete write exists.

    With ``sort_by``, its files follow each other in that order. ``schema`` keeps
    the types of partition columns, which are otherwise guessed from their values.
    """
    done = complete_writes(spark, path)
    if not done:
        table = build()
        if sort_by:
            table = table.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        done = [f"{path}/write={uuid.uuid4().hex}"]
        table.write.partitionBy(*partition_by).parquet(done[0])
    return (spark.read.schema(schema) if schema else spark.read).parquet(done[0])


def stored_by_key(spark: SparkSession, path: str, build: Callable[[list[str]], DataFrame], key: str, values: list[str],
                  schema: T.StructType, sort_by: tuple[str | Column, ...] = (), at_once: int = 50) -> DataFrame:
    """The rows of all ``values`` of ``key``, written some values at a time; finished values are not built again.

    ``build`` returns the rows of a list of values. ``<path>-done`` lists each
    value with the write that holds it.
    """
    done_path = f"{path}-done"
    done = {v: w for d in complete_writes(spark, done_path) for v, w in spark.read.parquet(d).collect()}
    missing = [v for v in values if v not in done]
    for k in range(0, len(missing), at_once):
        part, write = missing[k:k + at_once], uuid.uuid4().hex
        (build(part).repartitionByRange(key, *sort_by).sortWithinPartitions(key, *sort_by)
         .write.partitionBy(key).parquet(f"{path}/write={write}"))
        listed = spark.createDataFrame([(v, write) for v in part], "value string, write string")
        listed.coalesce(1).write.parquet(f"{done_path}/write={write}")
        done |= dict.fromkeys(part, write)
    folders = [f"{path}/write={w}" for w in sorted({done[v] for v in values})]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())
