"""Apply vectorised functions to a text column in chunks of bounded byte size."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from chatmere.operators.projection import with_column_evaluated_once

CHUNK_BYTES = 2**20
# Spark's default allows 64 MiB batches of long texts, and each Python worker can use several times that.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "3m"


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts. Each slice fits in `chunk_bytes`, excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    yield from starmap(slice, pairwise([0, *split_indices.tolist(), len(texts)]))
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    text_column: Column | str,
    return_type: pa.DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to a text column in chunks using an Arrow UDF. Nulls are passed as empty strings."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[chunk].fill_null(""))
                for chunk in iter_chunk_slices(texts, chunk_bytes)
            ]
        )

    conf = SparkSession.active().conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return arrow_udf(
        process_batch,
        return_type if isinstance(return_type, str) else from_arrow_type(return_type),
    )(text_column)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same name."""
    temp_col = temp_column_name()
    with_struct_df = with_column_evaluated_once(df, temp_col, struct)
    fields = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Return a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
