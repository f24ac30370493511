"""SparkSession builder and default configuration for Tidewell jobs."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams without a watermark retain one state row per key indefinitely, so keep state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge the events of high-volume conversations into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Recording the Python call site of every expression makes plan construction much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs use more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "tidewell", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` unless set in ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )
