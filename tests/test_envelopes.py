"""Tests for envelope validation and flattening. All payloads are synthetic."""

import json
import random

from chatmere.operators.channels import (
    classify_events,
    deduplicate_by_login,
    resolve_targets,
)
from chatmere.operators.envelopes import flatten, parse_envelopes
from chatmere.records import CHAT_TOPIC, NOTICE_TOPIC
from tests.comparing import assert_same_rows
from tests.made_up import make_envelope, make_feed_rows, frame

NOTICE = "channel.chat.notification"
UPDATE = "channel.update"
VALID_ENVELOPE = make_envelope()

PAYLOADS_BY_REJECTION_REASON = {
    None: [
        VALID_ENVELOPE,
        f" \n{VALID_ENVELOPE}\t",
        VALID_ENVELOPE.replace("message_id", "message\\u005fid"),
        VALID_ENVELOPE[:-1]
        + ', "other": {"a": 1, "a": [null, 2.5]}, "end": 3, "corrupt": "x"}',
        make_envelope(
            message=None, badges=None, color=None, resub={"cumulative_months": -(2**31)}
        ),
        make_envelope(broadcaster_user_id=None),
        make_envelope(NOTICE, message_id=None, message={"fragments": []}),
        make_envelope(UPDATE, broadcaster_user_id="", badges=[{}]),
    ],
    "malformed": [
        *[
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{VALID_ENVELOPE}]",
            VALID_ENVELOPE[:-1],
            VALID_ENVELOPE[:30],
        ],
        *[
            VALID_ENVELOPE + suffix
            for suffix in ("x", "}", "]}", ",", VALID_ENVELOPE, f",{VALID_ENVELOPE}")
        ],
        *[VALID_ENVELOPE + suffix for suffix in (',{"end":true}', ',{"end":true}]}')],
        *[
            VALID_ENVELOPE.replace('"', "'"),
            VALID_ENVELOPE[:-1] + ",}",
            VALID_ENVELOPE[:-1] + ', "other": NaN}',
            "/**/" + VALID_ENVELOPE,
        ],
        *[make_envelope(color=value) for value in (7, 1.5, True, [], {}, ["x"])],
        *[
            make_envelope(message=value)
            for value in ("", "text", 7, [], {"fragments": [None]}, {"fragments": {}})
        ],
        *[
            make_envelope(badges=value)
            for value in ("", {}, [None], ["vip"], [{"set_id": "a", "id": 1}])
        ],
        *[
            make_envelope(resub={"duration_months": value})
            for value in ("3", "", 2.5, 2**31, True)
        ],
        *[make_envelope(resub={"is_gift": value}) for value in ("true", "", 1)],
        *[
            make_envelope(content_classification_labels=value)
            for value in ("a", [None], [1], [["a"]])
        ],
        make_envelope(color=7, title="with an \\ escape"),
    ],
    "unknown_type": [
        "{}",
        '{"subscription": null}',
        make_envelope("Channel.Update"),
        make_envelope(f" {UPDATE}"),
    ],
    "no_subscription_id": [
        json.dumps({"subscription": {"type": event_type}})
        for event_type in (NOTICE, UPDATE)
    ],
    "no_broadcaster": [
        make_envelope(NOTICE, broadcaster_user_id=""),
        make_envelope(UPDATE, broadcaster_user_id=None),
    ],
    "no_message_id": [make_envelope(message_id=None, message={"fragments": []})],
    "empty_fragments": [make_envelope(message={"fragments": []}, badges=[{}])],
    "bad_badge": [
        make_envelope(badges=[{"id": "1"}]),
        make_envelope(NOTICE, badges=[{"set_id": "a", "id": None}]),
    ],
}


def parse_payloads(spark, payloads):
    return parse_envelopes(frame(spark, "event_feed", make_feed_rows(payloads)))


def test_assigns_first_matching_rejection_reason(spark):
    expected = {
        payload: reason
        for reason, payloads in PAYLOADS_BY_REJECTION_REASON.items()
        for payload in payloads
    }
    assert {
        row.payload: row.reason for row in parse_payloads(spark, expected).collect()
    } == expected


def test_preserves_quotes_escapes_and_whitespace_in_message_text(spark):
    rng = random.Random(0)
    tokens = ['"', "\\", " ", "u0022", "\n", "é", "😂", "$1", "}", "]", ",", "7"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(400)] + [
        '\\"' * 50_000
    ]
    payloads = [
        json.dumps(
            json.loads(make_envelope(message={"text": text})),
            ensure_ascii=index % 2 == 0,
        )
        for index, text in enumerate(texts)
    ]
    payloads.append(
        make_envelope(message={"text": "QUOTE x"}).replace("QUOTE", "\\u0022")
    )
    records = (
        flatten(parse_payloads(spark, payloads), CHAT_TOPIC, "receipt_id")
        .orderBy("receipt_id")
        .collect()
    )
    assert [record.message_text for record in records] == [*texts, '" x']


def test_missing_chat_fields_use_defaults(spark):
    event = {"message_id": "", "message_type": "never used"}
    payload = json.dumps(
        {"subscription": {"type": "channel.chat.message"}, "event": event}
    )
    record = flatten(parse_payloads(spark, [payload]), CHAT_TOPIC).first().asDict()
    assert {name: value for name, value in record.items() if value != ""} == {
        "subscription_id": None,
        "subscription_type": "channel.chat.message",
        "broadcaster_user_id": None,
        "badges": [],
        "timestamp": "2025-03-06T12:00:00",
    }


def test_missing_resub_becomes_struct_of_nulls(spark):
    record = flatten(
        parse_payloads(spark, [make_envelope(NOTICE)]), NOTICE_TOPIC
    ).first()
    assert (tuple(record.resub), record.notice_type) == ((None,) * 5, None)


def test_accounts_sharing_login_are_both_targets_but_deduplicate_to_one_row(spark):
    channels_df = resolve_targets(
        frame(spark, "target_channels", [{"login": "twin"}]),
        frame(
            spark,
            "user_accounts",
            [{"user_id": user_id, "login": "twin"} for user_id in "12"],
        ),
        frame(
            spark, "live_streams", [{"user_id": "2", "stream_id": "s", "list_rank": 0}]
        ),
    )
    assert_same_rows(deduplicate_by_login(channels_df), [("twin", "2", "s", "live")])
    classified_df = classify_events(
        parse_payloads(
            spark, [make_envelope(broadcaster_user_id=user_id) for user_id in "123"]
        ),
        channels_df,
    )
    assert_same_rows(
        classified_df.select("receipt_id", "outcome"),
        [(0, "offline"), (1, "admitted"), (2, "not_target")],
    )
