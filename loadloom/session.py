"""Spark session setup for the CLI, and accessors for the library's settings on any session."""

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

MIN_SLICE_ROWS = "spark.loadloom.minSliceRows"
MAX_BROADCAST_BYTES = "spark.loadloom.maxBroadcastBytes"
MAX_POLL_ROWS = "spark.loadloom.maxPollRows"
MAX_TRIGGER_BYTES = "spark.loadloom.maxTriggerBytes"
MAX_FIT_ROWS = "spark.loadloom.maxFitRows"
MAX_UNBINNED_ROWS = "spark.loadloom.maxUnbinnedRows"
MAX_BARRIER_TASKS = "spark.loadloom.maxBarrierTasks"


def session_builder(app_name: str = "loadloom") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.files.openCostInBytes", "512k")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "512")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never split across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the size in bytes above which a table is shuffled instead of broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 << 20)))


def max_poll_rows(spark: SparkSession) -> int:
    """Return the maximum rows a stream processes between offset commits; callers may lower it."""
    return int(spark.conf.get(MAX_POLL_ROWS, "50000000"))


def max_trigger_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch for order-independent file streams."""
    return int(spark.conf.get(MAX_TRIGGER_BYTES, str(16 << 30)))


def max_fit_rows(spark: SparkSession) -> int:
    """Return the row count above which a state's trees are fitted across multiple tasks."""
    return int(spark.conf.get(MAX_FIT_ROWS, "500000"))


def max_unbinned_rows(spark: SparkSession) -> int:
    """Return the row count above which global model training uses binned blocks, not Spark ML."""
    return int(spark.conf.get(MAX_UNBINNED_ROWS, "100000"))


def max_barrier_tasks(spark: SparkSession) -> int:
    """Return the task limit for fitting trees in one barrier stage instead of one job per level."""
    return int(spark.conf.get(MAX_BARRIER_TASKS, "16"))


def register_data_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source for use from the current thread, and return its format name."""
    # Spark resolves the source in the thread's active session, not the DataFrame's session.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(source.name())
    ):
        spark.dataSource.register(source)
    return source.name()
