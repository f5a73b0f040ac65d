"""Spark session helpers.

The library never creates a session on its own inside an operator; jobs receive
one. ``local_session`` exists for command-line use and tests on one machine.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution re-plans joins and
#: coalesces small shuffles at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g",
                  app_name: str = "sitesift") -> SparkSession:
    """A single-machine session with a scratch checkpoint folder of its own."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (builder
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", memory))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is left as it is.
    Only when it is unset (a local session) is a private scratch folder made.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="sitesift-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


_SHIPPED: set[str] = set()


def _workers_can_import(spark: SparkSession) -> bool:
    """True when a Python worker already imports this package (installed or shipped)."""
    def probe(_):
        import importlib.util
        return importlib.util.find_spec("sitesift") is not None
    return all(spark.sparkContext.parallelize([0], 1).map(probe).collect())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of ``spark`` (once per application).

    Jobs with pandas UDFs send their helper functions by reference, so the
    workers must import this package. On a cluster it is installed or passed
    with ``--py-files`` and nothing is done here. Only when the workers cannot
    import it (a development session) is a zip of the package added with
    ``addPyFile`` from the driver.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    if _workers_can_import(spark):
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="sitesift-pyfiles-"), "sitesift.zip")
    with zipfile.ZipFile(out, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)


def materialize(df, label: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Like ``checkpoint()`` this cuts the lineage, so a lost executor re-reads the
    stored table instead of recomputing its inputs; unlike it, the stored table
    is columnar, so later readers prune the columns they do not use.
    """
    import uuid

    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
