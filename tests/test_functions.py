"""Edge-case tests for column expressions. All messages and URLs are synthetic."""

from datetime import datetime

from pyspark.sql.functions import col, explode, lit

from chatmere.functions import fields, text, times
from tests.made_up import INVALID_TIMESTAMPS, make_badge, chat, frame


def evaluate(spark, expression, values: list) -> list:
    df = spark.range(1).select(
        explode(lit(values).cast("array<string>")).alias("value")
    )
    return [row[0] for row in df.select(expression).collect()]


def test_event_time_parses_only_strictly_valid_timestamps(spark):
    valid = {
        "2025-03-04T10:00:00": datetime(2025, 3, 4, 10),
        "2024-02-29 23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "2025-03-09T02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500_000),
    }
    base_ts = "2025-03-04T10:00:00"
    malformed = [
        f" {base_ts}",
        f"{base_ts}\n",
        f"{base_ts}.",
        f"{base_ts}.1234567",
        "2025-03-04T10:00:60",
    ]
    expected = valid | dict.fromkeys([*INVALID_TIMESTAMPS, *malformed, None])
    assert evaluate(spark, times.event_time("value"), list(expected)) == list(
        expected.values()
    )


def test_format_iso_timestamp_omits_fraction_only_when_zero(spark):
    timestamps = [
        "2025-03-04T10:00:00",
        "2025-03-04T10:00:00.500000",
        "2025-03-04T10:00:00.000001",
    ]
    assert (
        evaluate(
            spark, times.format_iso_timestamp(times.event_time("value")), timestamps
        )
        == timestamps
    )


def test_window_start_is_inclusive_and_handles_pre_epoch_times(spark):
    timestamps = [
        "2025-03-04T10:00:59.999999",
        "2025-03-04T10:01:00",
        "1969-12-31T23:59:59.5",
    ]
    starts = evaluate(
        spark, times.window_start(times.event_time("value"), 60), timestamps
    )
    assert starts == [
        datetime(2025, 3, 4, 10),
        datetime(2025, 3, 4, 10, 1),
        datetime(1969, 12, 31, 23, 59),
    ]


def test_floor_division_is_exact_beyond_double_precision(spark):
    numbers = [2**62 + 5, -1, -8, 0]
    quotients = evaluate(
        spark, times.floor_div(col("value").cast("long"), 4), [*map(str, numbers)]
    )
    assert quotients == [number // 4 for number in numbers]


def test_terms_split_on_space_tab_cr_lf_and_use_unicode_lowercasing(spark):
    message = " Hi,\tHI,\r\nİ\u00a0ΟΔΟΣ\x0bx "
    expected = [["hi,", "hi,", "İ\u00a0ΟΔΟΣ\x0bx".lower()], [], None]
    assert evaluate(spark, text.terms("value"), [message, " ", None]) == expected


def test_extract_urls_matches_at_token_start_and_preserves_case(spark):
    message = "http://a.example/X\txhttp://b.example HTTP://c.example https://"
    assert evaluate(spark, text.extract_urls("value"), [message]) == [
        ["http://a.example/X", "https://"]
    ]


def test_extract_mentions_matches_login_characters_greedily(spark):
    assert evaluate(
        spark, text.extract_mentions("value"), ["a@B_1é @@c @ @\u212a @c"]
    ) == [["b_1", "c", "c"]]


def test_message_key_renders_null_as_none_string(spark):
    assert evaluate(spark, fields.message_key("value", "value"), ["7", "", None]) == [
        "7_7",
        "_",
        "None_None",
    ]


def test_fingerprint_distinguishes_null_from_empty_and_respects_array_order(spark):
    variants = [
        {"message_text": None, "message_type": "x"},
        {"message_text": "x", "message_type": None},
        {"message_text": "x", "message_type": ""},
        {"badges": [make_badge("a"), make_badge("b")]},
        {"badges": [make_badge("b"), make_badge("a")]},
        {"badges": [make_badge("b"), make_badge("a", "")]},
    ]
    chat_df = frame(
        spark, "chat_records", [chat(0, **variant) for variant in variants * 2]
    )
    fingerprints_df = chat_df.select(
        fields.fingerprint(["message_text", "message_type", "badges"])
    )
    assert fingerprints_df.distinct().count() == len(variants)


def test_lower_login_handles_unicode(spark):
    logins = ["", " Mixed_Case9 ", "@[`{", "ÉCOLE", "ΣΑΣ", "İx", "漢A"]
    assert evaluate(spark, text.lower_login("value"), [*logins, None]) == [
        *map(str.lower, logins),
        None,
    ]
