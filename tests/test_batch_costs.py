"""Check that per-batch I/O stays roughly constant between one and ten days of synthetic history."""

import pytest

from chatmere.plans.history import CHANNEL_HISTORY_SPEC, merge_updates
from chatmere.plans.keyed import LATEST_MESSAGES_SPEC, upsert_chat
from chatmere.sources.datasets import Datasets
from chatmere.streaming.reactions import NOTICE_RESPONSES, start_notice_responses
from chatmere.streaming.runner import available_now_config
from tests.comparing import assert_same_rows
from tests.made_up import add_file, chat, frame, notice, update
from tests.measuring import rows_moved
from tests.test_stream_restarts import STREAMING_INPUTS, STREAMING_TABLES

DAY, ROWS_PER_DAY, BATCH_ROWS = 86_400, 400, 20
ROW_BUILDERS = {
    "chat_records": chat,
    "notice_records": notice,
    "update_records": update,
}
WORKLOADS = {
    "upsert": (upsert_chat, LATEST_MESSAGES_SPEC, "chat_records"),
    "history": (merge_updates, CHANNEL_HISTORY_SPEC, "update_records"),
}


def generate_traffic(dataset: str, days: range, row_indices: range) -> list[dict]:
    """Generate one row every five seconds from noon, across ten chatters and four channels."""
    return [
        ROW_BUILDERS[dataset](
            1000 * day + n,
            day * DAY + 5 * n,
            broadcaster_user_id=str(n % 4),
            chatter_user_id=str(n % 10),
            title=str(n),
        )
        for day in days
        for n in row_indices
    ]


@pytest.mark.parametrize(
    "job",
    ["minutes", "audience", "sessions", "windows", "state", "notices", *WORKLOADS],
)
def test_batch_io_does_not_grow_with_history(spark, lake, tmp_path, job):
    def run_batch(days: range, row_indices: range) -> None:
        if job in WORKLOADS:
            load, spec, dataset = WORKLOADS[job]
            load(
                frame(spark, dataset, generate_traffic(dataset, days, row_indices)),
                lake.table(spec),
            )
            return
        start_query, spec, _ = STREAMING_TABLES[job]
        datasets = STREAMING_INPUTS.get(job, ["chat_records"])
        for dataset in datasets:
            add_file(tmp_path, dataset, generate_traffic(dataset, days, row_indices))
        start_query(
            *map(Datasets(spark, str(tmp_path)).stream, datasets),
            lake.table(spec),
            available_now_config(lake),
        ).awaitTermination()

    batch_metrics = []
    for days in (range(1), range(1, 10)):
        run_batch(days, range(ROWS_PER_DAY))
        with rows_moved(spark, tmp_path) as metrics:
            run_batch(days[-1:], range(ROWS_PER_DAY - 2, ROWS_PER_DAY + BATCH_ROWS))
        batch_metrics.append(metrics)
    day_one, day_ten = batch_metrics
    assert (
        day_ten.read <= 1.2 * day_one.read
        and 0 < day_ten.written <= 1.2 * day_one.written
    )
    assert day_ten.written < ROWS_PER_DAY / 2


def test_notice_lookup_runs_at_most_once_per_batch(spark, lake, tmp_path):
    datasets = Datasets(spark, str(tmp_path))
    table = lake.table(NOTICE_RESPONSES)

    def measure_shuffle_ratio(
        day: int, notices: list[dict], responses: list[dict]
    ) -> float:
        unrelated_chat = [
            chat(1000 * day + n, day * DAY + 120 * n) for n in range(ROWS_PER_DAY)
        ]
        add_file(tmp_path, "notice_records", notices)
        add_file(tmp_path, "chat_records", responses + unrelated_chat)
        streams = map(datasets.stream, STREAMING_INPUTS["notices"])
        with rows_moved(spark, tmp_path) as metrics:
            start_notice_responses(
                *streams, table, available_now_config(lake)
            ).awaitTermination()
        return metrics.shuffled_rows / ROWS_PER_DAY

    notices = [
        notice(0),
        notice(0),
        notice(1, 600, message_id=None),
        notice(2, broadcaster_user_id=None),
    ]
    initial_ratio = measure_shuffle_ratio(
        1, notices, [chat(0), chat(0), chat(1, chatter_user_id=None)]
    )
    late_response_ratio = measure_shuffle_ratio(
        2, [], [chat(2, 59, message_id=None, chatter_user_id="v"), chat(3, 60)]
    )
    no_notice_ratio = measure_shuffle_ratio(3, [], [])
    assert_same_rows(
        table.read().select("message_id", "n_messages", "n_chatters"),
        [("n0", 2, 2), (None, 0, 0)],
    )
    # Each row is shuffled once for deduplication and once for the write. Every notice lookup
    # shuffles it twice more, once per time bucket.
    assert initial_ratio < 3 and late_response_ratio < 5 and no_notice_ratio < 5
