"""Shared fragments of the DuckDB reference queries used to verify job results independently.

The full queries are the `*_SQL` constants defined next to each job. The jobs never execute them.
"""

from chatmere.records import CHAT_FIELDS

CHAT_FIELD_LIST = ", ".join(CHAT_FIELDS)

EVENT_TIME = r"""CASE WHEN regexp_full_match(
        timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
    THEN try_cast(timestamp AS TIMESTAMP) END"""

EVENT_DATE_TEXT = f"strftime({EVENT_TIME}, '%Y-%m-%d')"

BADGES_TEXT = """coalesce(array_to_string(
    [concat_ws('/', badge.set_id, badge.id, badge.info) FOR badge IN badges], ','), '')"""

LABELS_TEXT = "coalesce(array_to_string(content_classification_labels, ','), '')"

ORDER_BY_ARRIVAL_ASC = "ORDER BY arrival_ts, partition_id, log_offset"
ORDER_BY_ARRIVAL_DESC = "ORDER BY arrival_ts DESC, partition_id DESC, log_offset DESC"
ORDER_BY_EVENT_TIME_DESC = (
    "ORDER BY event_time DESC, arrival_ts DESC, partition_id DESC, log_offset DESC"
)


def deduplicated_messages_sql(table: str) -> str:
    """Build a subquery that deduplicates messages, keeping the first delivery, and adds `event_time`."""
    return f"""(
        SELECT *, {EVENT_TIME} AS event_time FROM {table}
        WHERE broadcaster_user_id <> '' AND message_id <> ''
        QUALIFY row_number() OVER (PARTITION BY broadcaster_user_id, message_id {ORDER_BY_ARRIVAL_ASC}) = 1
    )"""


def timestamped_rows_sql(table: str) -> str:
    """Build a subquery that adds `event_time` and drops rows where it is null."""
    return f"(SELECT *, {EVENT_TIME} AS event_time FROM {table} WHERE event_time IS NOT NULL)"


MESSAGES = deduplicated_messages_sql("chat_records")
TIMESTAMPED_MESSAGES = f"(SELECT * FROM {MESSAGES} WHERE event_time IS NOT NULL)"
