"""Builders for test input. Every account, message and broken record here is made up for the tests."""

import json
import os
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chatmere.records import (
    CHAT_FIELDS,
    NOTICE_FIELDS,
    TOPIC_BY_SUBSCRIPTION_TYPE,
    UPDATE_FIELDS,
    to_struct_type,
)
from chatmere.sources.datasets import DATASET_COLUMNS
from tests.plain_avro import ReferenceRegistry

NOON = datetime(2025, 3, 6, 12)

# IDs that could break partition paths, numeric parsing or SQL quoting.
EDGE_CASE_IDS = ["7", "007", "", "~x", "a/b=c%2F'", "__HIVE_DEFAULT_PARTITION__"]
LONG_IDS = ["7" * 300, "漢" * 100]
INVALID_TIMESTAMPS = [
    "",
    "2025",
    "17:44:04",
    "2025-02-30T00:00:00",
    "2025-03-04T24:00:00",
    "2025-03-04T10:00:00Z",
]
TEXTS = [
    *[
        "hi",
        "hi",
        "hi",
        "Hi",
        "hi ",
        "",
        None,
        " \t\r\n",
        "GÜL gül\tGül\u00a0x 😂 😂",
        "é e\u0301",
    ],
    *["@u1 @U2, @nobody x@u3_", "@u1@u2", "@u4", "long " * 300 + "end"],
]
# Time deltas at, just below and just above the jobs' thresholds.
TIME_STEPS_SECONDS = [
    0,
    0,
    1e-6,
    5,
    5.000001,
    29.999999,
    30,
    30.000001,
    59.999999,
    60,
    90,
    1800,
    1890.000001,
    23_490,
]


def time_after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def _make_delivery(fields: dict, offset: int, second: float, values: dict) -> dict:
    defaults = {
        "broadcaster_user_id": "c",
        "stream_id": "s",
        "timestamp": time_after_noon(second).isoformat(),
    }
    metadata = {
        "partition_id": 0,
        "log_offset": offset,
        "arrival_ts": time_after_noon(second),
    }
    return dict.fromkeys(fields, "") | defaults | metadata | values


def chat(offset: int, second: float = 0, **values) -> dict:
    defaults = {
        "message_id": f"m{offset}",
        "chatter_user_id": "u",
        "message_text": "hi",
        "badges": [],
    }
    return _make_delivery(CHAT_FIELDS, offset, second, defaults | values)


def notice(offset: int, second: float = 0, **values) -> dict:
    defaults = {
        "message_id": f"n{offset}",
        "notice_type": "raid",
        "badges": [],
        "resub": None,
    }
    return _make_delivery(NOTICE_FIELDS, offset, second, defaults | values)


def update(offset: int, second: float = 0, **values) -> dict:
    return _make_delivery(
        UPDATE_FIELDS, offset, second, {"content_classification_labels": []} | values
    )


def make_badge(set_id: str, info: str | None = None) -> dict:
    return {"set_id": set_id, "id": "1", "info": info}


def make_envelope(kind: str = "channel.chat.message", **event) -> str:
    defaults = {"message_id": "m", "broadcaster_user_id": "7"}
    return json.dumps(
        {"subscription": {"id": "sub", "type": kind}, "event": defaults | event}
    )


def make_feed_rows(payloads) -> list[dict]:
    return [
        {"receipt_id": i, "received_at": NOON, "payload": payload}
        for i, payload in enumerate(payloads)
    ]


def make_topic_record(
    registry: ReferenceRegistry, topic: str, row: dict, version: int | None = None
) -> dict:
    key = f"{row['broadcaster_user_id']}_{row['stream_id']}".encode()
    return row | {
        "topic": topic,
        "record_key": key,
        "record_value": registry.frame(topic, row, version),
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(to_struct_type(DATASET_COLUMNS[name]))
    )


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_struct_type(DATASET_COLUMNS[name])
    )


def add_file(data_dir: Path | str, name: str, rows: list[dict]) -> str:
    """Append a Parquet file with the latest modification time and return the dataset path."""
    dataset_dir = Path(data_dir) / f"{name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(dataset_dir.iterdir()))
    path = dataset_dir / f"part-{file_index:03}.parquet"
    pq.write_table(make_arrow_table(name, rows), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)
    return str(dataset_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_empty_datasets(output_dir: Path, schema_dir: str) -> str:
    for name in DATASET_COLUMNS:
        add_file(
            output_dir,
            name,
            read_rows(schema_dir, name) if name == "schema_versions" else [],
        )
    return str(output_dir)


def write_edge_case_datasets(output_dir: Path, schema_dir: str, seed: int = 1) -> str:
    """Write small datasets with many ties, nulls, duplicates and boundary values."""
    for name in ("schema_versions", "schema_candidates"):
        shutil.copyfile(f"{schema_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    generator = _EdgeCaseGenerator(random.Random(seed), ReferenceRegistry(schema_dir))
    for name in DATASET_COLUMNS:
        if not name.startswith("schema_"):
            add_file(output_dir, name, getattr(generator, name)())
    return str(output_dir)


class _EdgeCaseGenerator:
    """Generates edge-case rows, with one method named after each dataset."""

    def __init__(self, rng: random.Random, registry: ReferenceRegistry):
        self.dice = rng
        self.pick = rng.choice
        self.plain = registry

    def chat_records(self, count: int = 900) -> list[dict]:
        badges = [
            [],
            [make_badge("subscriber", "3")],
            [make_badge("vip", ""), make_badge("vip")],
            [make_badge("vip"), make_badge("")],
        ]
        return self._with_repeats(
            chat(
                0,
                broadcaster_user_id=self.pick(["7"] * 6 + EDGE_CASE_IDS + [None]),
                stream_id=self.pick(["s"] * 5 + ["01", "", None]),
                message_id=self.pick([f"m{index}"] * 9 + [f"m{index // 2}", "", None]),
                chatter_user_id=self.pick(
                    ["1", "1", str(self.dice.randrange(30)), self._chatter(), None]
                ),
                chatter_user_login=self.pick(["old", "new", "", None]),
                chatter_user_name=self.pick(["Old", "New", None]),
                message_text=self.pick(
                    TEXTS + [f"see https://x.example/{index // 60}\thttp:/no"] * 2
                ),
                message_type=self.pick(["text", "mention", "emote", "Emote", None]),
                badges=self.pick(badges),
            )
            | self._placed(index)
            for index in range(count)
        )

    def notice_records(self, count: int = 200) -> list[dict]:
        def make_resub() -> dict:
            months = [None, 1, 2, 5, 2**31 - 1]
            return {
                **{
                    name: self.pick(months)
                    for name in ("cumulative_months", "duration_months")
                },
                **{
                    name: self.pick([None, True, False])
                    for name in ("is_prime", "is_gift")
                },
                "sub_tier": self.pick([None, "", "1000"]),
            }

        return self._with_repeats(
            notice(
                0,
                broadcaster_user_id=self.pick(["7"] * 4 + EDGE_CASE_IDS + ["silent"]),
                stream_id=self.pick(["s", "s", "only-notices", ""]),
                message_id=self.pick([f"n{index}"] * 5 + ["n0", ""]),
                chatter_user_id=self._chatter(),
                notice_type=self.pick(
                    ["sub", "resub", "resub", "raid", "announcement", "Sub", None]
                ),
                resub=self.pick(
                    [
                        None,
                        dict.fromkeys(make_resub()),
                        make_resub(),
                        make_resub(),
                        make_resub(),
                    ]
                ),
            )
            | self._placed(index)
            for index in range(count)
        )

    def update_records(self, count: int = 150) -> list[dict]:
        return self._with_repeats(
            update(
                0,
                broadcaster_user_id=self.pick(["7"] * 4 + EDGE_CASE_IDS[:4]),
                stream_id=self.pick(["s", "only-updates", ""]),
                title=self.pick(["a", "a", "a", "A", ""]),
                category_id=self.pick(["1", "1", "1", ""]),
                language=self.pick(["en", "en", "en", "de"]),
                content_classification_labels=self.pick(
                    [[], [""], ["a", "B"], ["B", "a", "a"]]
                ),
            )
            | self._placed(index)
            for index in range(count)
        )

    def topic_log(self) -> list[dict]:
        rows_by_topic = {
            "chat_messages": self.chat_records(300),
            "notifications": self.notice_records(60),
            "channel_updates": self.update_records(60),
        }
        corruptions = [
            lambda value: None,
            lambda value: value[:3],
            lambda value: b"\1" + value[1:],
            lambda value: b"\0\xff\xff\xff\xff" + value[5:],
            lambda value: value[:5],
            lambda value: value[:-1],
            lambda value: value + b"\0",
            lambda value: value[:-2] + b"\xc3\x28",
        ]
        records = {}
        for topic, rows in rows_by_topic.items():
            for row in rows:
                legacy_fields = {
                    "is_mature": self.pick([True, False]),
                    "color": self.pick(["#fff", None]),
                }
                record = make_topic_record(
                    self.plain,
                    topic,
                    row | legacy_fields,
                    self.pick([None, None, 1, 2]),
                )
                if self.dice.random() < 0.1:
                    record["record_value"] = self.pick(corruptions)(
                        record["record_value"]
                    )
                record["record_key"] = self.pick(
                    [record["record_key"]] * 20 + [None, b"\xff"]
                )
                record["topic"] = self.pick([topic] * 30 + ["stray"])
                records[record["topic"], row["partition_id"], row["log_offset"]] = (
                    record
                )
        return list(records.values())

    def group_offsets(self) -> list[dict]:
        return [
            {
                "group_id": self.pick(["stream_ingest", "archiver", "monitor"]),
                "topic": self.pick(
                    ["chat_messages", "chat_messages", "notifications", "gone"]
                ),
                "partition_id": self.dice.randrange(4),
                "next_offset": self.pick(
                    [-1, 0, 2**40, *[self._offset(self.dice.randrange(300))] * 5]
                ),
                "committed_at": time_after_noon(self.dice.randrange(2)),
            }
            for _ in range(50)
        ]

    def event_feed(self) -> list[dict]:
        event_overrides = [
            {"message_id": None},
            {"broadcaster_user_id": None},
            {"chatter_user_id": 5},
            {"color": True},
            {"message": "text"},
            {
                "message": {
                    "text": 'a "quoted" \\ é\n😂',
                    "fragments": [{"type": "emote"}, {}],
                }
            },
            {"message": {"text": " 5", "fragments": [{}]}},
            {"message": {"fragments": []}},
            {"badges": [make_badge("vip"), make_badge("subscriber", "")]},
            {"badges": [{"set_id": "vip"}]},
            {"badges": [None]},
            {"resub": {"cumulative_months": -3, "is_gift": False, "other": [None]}},
            {"resub": {"duration_months": 2**31}},
            {"content_classification_labels": ["b", "", "b"], "title": "t"},
            {"content_classification_labels": [None]},
        ]

        def make_payload() -> str | None:
            subscription_type = self.pick(
                [*TOPIC_BY_SUBSCRIPTION_TYPE] * 3 + ["channel.Update"]
            )
            envelope = make_envelope(
                subscription_type,
                **{"broadcaster_user_id": self.pick(EDGE_CASE_IDS)}
                | self.pick(event_overrides),
            )
            return self.pick(
                [envelope] * 20
                + [
                    None,
                    "",
                    "null",
                    "{}",
                    f"[{envelope}]",
                    envelope[:-1],
                    envelope + "}",
                ]
            )

        timestamps = [
            datetime(2025, 3, 17) + timedelta(microseconds=delta)
            for delta in (-1, 0, 500_000)
        ]
        return [
            {
                "receipt_id": 3 * index,
                "received_at": self.pick(timestamps),
                "payload": make_payload(),
            }
            for index in range(400)
        ]

    def user_accounts(self) -> list[dict]:
        user_ids = [str(index) for index in range(25)] + ["007", "~x", EDGE_CASE_IDS[4]]
        return [
            {"user_id": user_id, "login": f"u{index}"}
            for index, user_id in enumerate(user_ids)
        ]

    def live_streams(self) -> list[dict]:
        streams = [
            ("7", "9", 1),
            ("7", "10", 1),
            ("7", "10", 1),
            ("7", "", 0),
            ("7", "0", 2),
        ]
        streams += [("007", "07", 5), ("~x", "", 1), ("3", "untargeted", 1)]
        return [
            dict(zip(("user_id", "stream_id", "list_rank"), row)) for row in streams
        ]

    def target_channels(self) -> list[dict]:
        logins = ["u7", " U7  ", "U25", "u26", "\tu27", "nobody", "", "  ", None]
        return [{"login": login, "added_at": NOON} for login in logins]

    def chatter_labels(self) -> list[dict]:
        timestamps = [
            datetime(2025, 3, 20),
            datetime(2025, 3, 24, 23, 59, 59),
            datetime(2025, 3, 25),
        ]
        return [
            {
                "user_id": self._chatter(),
                "is_bot": self.pick([True, False, None]),
                "reviewed_at": reviewed_at,
            }
            for reviewed_at in self.dice.choices(timestamps, k=40)
        ]

    def _chatter(self) -> str:
        return self.pick([str(self.dice.randrange(30))] * 6 + [""])

    def _offset(self, index: int) -> int:
        """Map a row index to an offset, with gaps that cross block boundaries and the 32-bit limit."""
        return 2 * index + 16_380 * (index // 100) + 2**32 * (index // 250)

    def _placed(self, index: int) -> dict:
        day = 4 if index < 20 else self.pick([5, 8, 10, 12, 13, 15])
        seconds = self.pick(TIME_STEPS_SECONDS) - self.pick([0, 0, 30]) * (day > 5)
        event_time = datetime(2025, 3, day) + timedelta(seconds=seconds)
        valid_timestamps = [
            event_time.isoformat(),
            event_time.isoformat(" "),
            event_time.isoformat(timespec="microseconds"),
        ]
        return {
            "timestamp": self.pick(
                valid_timestamps * 5 + [self.pick(INVALID_TIMESTAMPS)]
            ),
            "arrival_ts": event_time
            + timedelta(seconds=self.pick([0, 0, 5, 35, 65, 86_400])),
            "partition_id": self.pick([0, 0, 1, 2]),
            "log_offset": self._offset(index),
        }

    def _with_repeats(self, source_rows) -> list[dict]:
        rows = []
        for row in source_rows:
            rows += [row] * self.pick([1] * 9 + [3])
            if self.dice.random() < 0.15:
                redelivery_ts = row["arrival_ts"] + timedelta(
                    seconds=self.pick([0, 1, 60, 200_000])
                )
                overrides = self.pick(
                    [{}, {}, {"timestamp": "2025-03-01T00:00:00"}, {"stream_id": "01"}]
                )
                rows.append(
                    row
                    | overrides
                    | {"log_offset": row["log_offset"] + 1, "arrival_ts": redelivery_ts}
                )
        self.dice.shuffle(rows)
        return rows
