"""Spark session setup."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, the fixed overhead of jobs and checkpoint files outweighs the actual processing.
LOCAL_STARTUP_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# These are applied to any session the library uses, unless the user has already set them.
SESSION_DEFAULTS = {
    # JSON allows duplicate keys. Without this, Spark treats such a document as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike Spark's default INT96 timestamp encoding, this lets predicate pushdown skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``; ``settings`` override the defaults."""
    options = {**STARTUP_SETTINGS, "spark.sql.session.timeZone": "UTC"}
    if master:
        options |= {
            "spark.master": master,
            **(LOCAL_STARTUP_SETTINGS if is_local_master(master) else {}),
        }
    spark = (
        SparkSession.builder.appName("stallflow")
        .config(map={**options, **(settings or {})})
        .getOrCreate()
    )
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply the defaults for any settings that are not already set on the session."""
    cores = spark.sparkContext.defaultParallelism
    # By default, Spark launches one task per file when listing a drop folder.
    defaults = {
        **SESSION_DEFAULTS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
    }
    if is_local_master(spark.sparkContext.master):
        defaults["spark.sql.shuffle.partitions"] = cores
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def is_local_master(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master.partition("[")[0] == "local"
