"""Approximate heavy hitters (frequent items) per group, in a single pass with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, inline, lit

# A frequent-items sketch tracking m values has a count error of at most (this factor / m) * total rows.
SKETCH_ERROR_FACTOR = 3.5


def heavy_hitters(
    df: DataFrame, group_column: str, value_column: str, min_share: float, error: float
) -> DataFrame:
    """Return string values with roughly `min_share` or more of a group's rows, with `total` and `estimate`.

    No value at or above `min_share` is missed, none below `min_share - error` is reported, and estimates
    are accurate to within `error * total`. Null values count towards the total only. Tasks exchange
    sketches, so the long tail of rare values is never shuffled.
    """
    max_items_tracked = math.ceil(SKETCH_ERROR_FACTOR / (error / 2))
    k = math.ceil(1 / (min_share - error))
    top_k = call_function(
        "approx_top_k", col(value_column), lit(k), lit(max_items_tracked)
    )
    return (
        df.groupBy(group_column)
        .agg(count("*").alias("total"), top_k.alias("top"))
        .select(group_column, "total", inline("top"))
        .filter(
            col("item").isNotNull()
            & (col("count") >= col("total") * (min_share - error / 2))
        )
        .select(
            group_column,
            col("item").alias(value_column),
            "total",
            col("count").alias("estimate"),
        )
    )
