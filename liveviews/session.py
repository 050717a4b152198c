"""Session helpers: where durable job state lives, and a local session for tools.

Jobs that cut lineage or keep stream state write to the folder the cluster
names in ``spark.checkpoint.dir``. Stored views and stream progress go to a
``liveviews`` folder below it. Only a session on one machine may leave it unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


# Settings for large clusters: adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes (broadcasting only what turned out
# small) and splits skewed join partitions; scan splits and shuffle targets
# keep each task's data within executor memory.
CLUSTER_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_cluster_conf(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Apply :data:`CLUSTER_CONF` (plus ``overrides``) to a running session.
    ``spark.checkpoint.dir`` must be set by the cluster to a shared folder."""
    for key, value in {**CLUSTER_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)


def state_root(spark: SparkSession) -> str:
    """Shared folder for stored views, quarantine tables, stream checkpoints and
    intermediate tables: below the cluster's ``spark.checkpoint.dir``. A session
    on one machine may go without the setting and uses its warehouse folder."""
    context = spark.sparkContext
    base = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/liveviews"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the shared folder and read from there.

    Later uses repeat none of its work, and a lost executor takes nothing with
    it. The table is deleted when the application ends."""
    spark = df.sparkSession
    path = f"{state_root(spark)}/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def local_session(
    app_name: str = "liveviews", cores: int = 8, shuffle_partitions: int = 8, warehouse_dir: str | None = None
) -> SparkSession:
    """A single-machine session for development and tests."""
    builder = SparkSession.builder
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
