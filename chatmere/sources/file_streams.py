"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession

from chatmere import files
from chatmere.records import Columns, to_struct_type
from chatmere.session import configure

# Process a backlog in micro-batches of about this size, so a failure reprocesses at most one batch.
MAX_BATCH_BYTES = 256 * 1024**3


def stream_files(
    spark: SparkSession,
    path: str,
    columns: Columns,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file or a directory, oldest files first, picking up new files as they arrive."""
    reader = (
        configure(spark).readStream.format(file_format).schema(to_struct_type(columns))
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if files.is_file(spark, path):
        # The file source rejects a plain file path but accepts a glob that matches only that file.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return reader.load(path)
