"""Scratch directories on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chatmere import files
from chatmere.session import is_local_mode

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("chores", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chatmere-"))
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def tidying_up() -> Iterator[None]:
    """On exit, delete the scratch directories and temporary lakes created within the block.

    Results are read lazily from these, so outside such a block materialized rows are kept until Spark
    exits, and temporary lakes and archives are never deleted.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the enclosing `tidying_up` block exits, if there is one."""
    if stack := _cleanup_stack.get():
        stack.callback(callback)


class Scratch:
    """A uniquely named scratch directory, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        self._spark = spark
        self._folder = f"{parent or get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
        if parent is None:
            register_cleanup(self.remove)

    def path(self, *parts: str) -> str:
        """Return the directory's path, or a path inside it."""
        return "/".join([self._folder, *parts])

    def save(self, rows: DataFrame) -> DataFrame:
        """Write rows to Parquet and read them back, to materialize them and truncate their lineage."""
        path = self.path(uuid.uuid4().hex)
        rows.write.parquet(path)
        fs, scratch_dir = files.resolve_path(self._spark, self._folder)
        fs.deleteOnExit(scratch_dir)
        return self._spark.read.schema(rows.schema).parquet(path)

    def save_measuring(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize rows with `save` and compute aggregate metrics in the same pass."""
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        saved = self.save(rows.observe(observation, *metric_cols))
        return saved, observation.get

    def remove(self, *parts: str) -> None:
        """Delete the directory, or a path inside it. It only contains files written by this run."""
        fs, hadoop_path = files.resolve_path(self._spark, self.path(*parts))
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute rows once and store them in the shared directory, for results that are read lazily.

    Spark then knows their actual size when planning a join, so if they are small it broadcasts
    them without first shuffling the other side.
    """
    return Scratch(rows.sparkSession, label).save(rows)
