"""Collect I/O and shuffle metrics from the Spark event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[SimpleNamespace]:
    """Yield metrics for the Spark jobs run inside the block, populated when the block exits.

    Reports rows `read` and `written`, plus `statements`, `tasks`, `shuffled_bytes` and
    `shuffled_rows`. Reads from the cache are counted per batch rather than per row.
    """
    sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    metrics = SimpleNamespace(
        read=0, written=0, statements=0, tasks=0, shuffled_bytes=0, shuffled_rows=0
    )
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        sc.applicationAttemptId(),
        spark._jvm.java.net.URI(folder.as_uri()),
        log_conf,
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_text().splitlines()):
        metrics.statements += event["Event"].endswith("SQLExecutionStart")
        if task_metrics := event.get("Task Metrics"):
            metrics.tasks += 1
            metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.read += task_metrics["Input Metrics"]["Records Read"]
            metrics.written += task_metrics["Output Metrics"]["Records Written"]
