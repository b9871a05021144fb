"""Building a SparkSession suited to the jobs.

On a cluster, pass the session your platform gives you; the jobs read every
setting they depend on from it. ``local_session`` exists for tests and small
runs on one machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins at run
# time (broadcasting a side only when its measured size is small, splitting
# skewed partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # Streaming state (one row per order key in the matching stream) lives
    # in RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "orderflow",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A local session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``orderflow`` importable by Python workers, once per application.

    Jobs that run Python on executors (grouped pandas state functions) need
    the package there. When it is installed on the cluster this is a no-op
    in effect; otherwise the package is zipped and added with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    flag = "spark.orderflow.shipped"
    if spark.sparkContext.getConf().get(flag, None) == "true" or spark.conf.get(flag, None) == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="orderflow-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(flag, "true")
