"""Spark session settings that the jobs rely on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Required for correctness: all timestamps are in UTC.
REQUIRED_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# These only affect performance, so values configured on the cluster take precedence.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark regenerates the plan description for every batch and stage, and a full one can take seconds.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can only be set before a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch compiles more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# By default Spark lists each directory in a separate task, whose startup overhead far exceeds its run time.
# On a cluster, use one task per core instead, with this minimum because executors may not have registered yet.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
FEWEST_LISTING_TASKS = 32

# In local mode, these task counts perform best when set to the number of cores.
TASK_COUNT_SETTINGS = ("spark.sql.shuffle.partitions", LISTING_TASKS)
# In local mode, listing thousands of local directories on the driver is faster than launching a listing job.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}


def build_session(
    app_name: str = "chatmere",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the default and required settings to an existing session. This is idempotent."""
    cores = spark.sparkContext.defaultParallelism
    defaults = DEFAULT_SETTINGS | {LISTING_TASKS: str(max(cores, FEWEST_LISTING_TASKS))}
    if is_local_mode(spark):
        defaults |= LOCAL_SETTINGS
        defaults |= dict.fromkeys(TASK_COUNT_SETTINGS, str(cores))
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same catalog and settings, isolated from other threads' config changes."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings within a block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse within a block. Lineage is kept, so a lost executor's partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but for data of any size: persist it only to executor disks, as with shuffle files."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
