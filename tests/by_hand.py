"""Pure-Python reference implementations shared across tests."""

import re
from datetime import datetime
from itertools import groupby

from chatmere.records import ARRIVAL_ORDER, RESUB_TYPE


def event_time(text: str) -> datetime | None:
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
    ):
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None
    return None


def event_date(text: str) -> str | None:
    return text[:10] if event_time(text) else None


def deduplicate_messages(records: list[dict]) -> list[dict]:
    """Return the first record to arrive for each message, with its parsed event time."""
    first_by_key = {}
    for row in sorted(records, key=lambda row: [row[name] for name in ARRIVAL_ORDER]):
        if row["broadcaster_user_id"] and row["message_id"]:
            first_by_key.setdefault(
                (row["broadcaster_user_id"], row["message_id"]), row
            )
    return [
        row | {"event_time": event_time(row["timestamp"])}
        for row in first_by_key.values()
    ]


def authored_messages(records: list[dict]) -> list[dict]:
    return [
        row
        for row in deduplicate_messages(records)
        if row["event_time"] and row["chatter_user_id"]
    ]


def flatten_record(record: dict) -> dict:
    """Flatten a decoded record and add every derived column a report may use."""
    row = record | {
        "source_timestamp": record["timestamp"],
        "event_date": event_date(record["timestamp"]),
    }
    if "badges" in record:
        badge_parts = [
            [part for part in badge.values() if part is not None]
            for badge in record["badges"]
        ]
        row["badges"] = ",".join(map("/".join, badge_parts))
    if "content_classification_labels" in record:
        row["content_classification_labels"] = ",".join(
            record["content_classification_labels"]
        )
    if "resub" in record:
        row |= {"has_resub": record["resub"] is not None} | (
            record["resub"] or dict.fromkeys(RESUB_TYPE.names)
        )
    return row


def hex_or_none(value: bytes | None) -> str | None:
    return None if value is None else value.hex().upper()


def roc_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as half."""
    ranks, offset = {}, 0
    for score, ties in groupby(sorted(score for score, _ in scores_and_labels)):
        count = len(list(ties))
        ranks[score], offset = offset + (count + 1) / 2, offset + count
    positive_ranks = [ranks[score] for score, label in scores_and_labels if label]
    u_statistic = (
        sum(positive_ranks) - len(positive_ranks) * (len(positive_ranks) + 1) / 2
    )
    return u_statistic / (
        len(positive_ranks) * (len(scores_and_labels) - len(positive_ranks))
    )
