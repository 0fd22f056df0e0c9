"""Run small queries concurrently, since each spends most of its time waiting for Spark."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import SparkSession


def run_queries_concurrently(
    spark: SparkSession, queries: Iterable[Callable], data_dir: str
) -> dict[Callable, Future]:
    """Run each query in its own session and return futures holding (dtypes, rows) or an exception."""

    def run_query(query: Callable, session: SparkSession) -> tuple[list, list]:
        result_df = query(session, data_dir)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(run_query, query, spark.newSession())
            for query in queries
        }
