"""Data distribution and output file sizing for writes."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame

MIB = 1024**2
DEFAULT_FILE_BYTES = 512 * MIB
# A partitioned write sorts each task's rows, which takes several times their size in memory.
TASK_BYTES = 64 * MIB


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions get one file each and large ones are split across tasks."""
    return df.hint("rebalance", *partition_by)


def get_write_settings(target_file_bytes: int = DEFAULT_FILE_BYTES) -> dict[str, str]:
    """Return settings for a single rebalanced write: one task and file per `target_file_bytes` of a partition.

    Spark measures compressed shuffle size, so files are smaller when Parquet compresses the data better.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes),
        # Opening a small file takes longer than writing it, so even small writes benefit from many tasks.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        # If the attempt ID were reused, Hadoop's committer would also commit the output of completed
        # tasks left behind by a crashed write.
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30)),
    }
