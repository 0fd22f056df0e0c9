"""Lookup that determines which channels to capture."""

from pyspark.sql import DataFrame, SparkSession

from chatmere.operators.channels import deduplicate_by_login, resolve_targets
from chatmere.sources.datasets import Datasets


def load_target_accounts(datasets: Datasets) -> DataFrame:
    """Read the three lookup tables from a dataset directory and apply `resolve_targets`."""
    return resolve_targets(
        *map(datasets.read, ("target_channels", "user_accounts", "live_streams"))
    )


def resolve_live_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target login with its account and its first live stream."""
    return deduplicate_by_login(load_target_accounts(Datasets(spark, data_dir)))


LIVE_CHANNELS_SQL = """
SELECT login, user_id, stream_id,
    CASE WHEN user_id IS NULL THEN 'not_found' WHEN stream_id IS NULL THEN 'offline' ELSE 'live' END
        AS status
FROM (SELECT DISTINCT lower(trim(login, ' ')) AS login FROM target_channels)
LEFT JOIN user_accounts USING (login)
LEFT JOIN (
    SELECT user_id, first(stream_id ORDER BY list_rank, stream_id) AS stream_id
    FROM live_streams WHERE stream_id <> '' GROUP BY user_id
) USING (user_id)
WHERE login <> ''
"""
