"""Tests for decoding individual log lines. The malformed JSON is synthetic and intentionally invalid."""

import json
from random import Random

import pytest

from stagescope.functions.json_faults import classify_json_error
from stagescope.operators.events import STAGE_SUBMITTED, decode_kinds, decode_lines
from stagescope.sources.tables import SCHEMAS, create_local_dataframe
from tests.support import (
    log_lines,
    collect_rows,
    stage_submitted_event,
    task_end_event,
    task_start_event,
    values,
)

LINES_BY_STATE = {
    "blank": ["", " \t", "\N{NO-BREAK SPACE}", "\N{LINE SEPARATOR}\x85"],
    "sound": [
        "{}",
        "{ \t}",
        ' {"a": 1}\t',
        '\N{EM SPACE}{"a": "}"}',
        '{"a": {"b": [1e999]}}',
        '{"line_seal": "x"}',
    ],
    "bad": [
        '{"a": 1',
        '{"a": {"b": 1}',
        '{"a": "}',
        '{"a":}',
        "{",
        "}",
        "{,}",
        '{"a": 1}{"b": 2}',
        '{"a": 1},{"b": 2}',
        '{"a": 1} junk',
        '{"a": 1}}',
        '{"a": 1}] {}',
        "{}{}",
        "null",
        "17",
        '"text"',
        "[]",
        '[{"a": 1}]',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\\q"}',
        '{"a": "\t"}',
        '{"Task Info": {"Index": 01}}',
        "\N{ZERO WIDTH NO-BREAK SPACE}{}",
        "\N{ZERO WIDTH SPACE}",
    ],
}


def create_log_lines_df(spark, events):
    return create_local_dataframe(spark, log_lines("app", events), SCHEMAS["log_lines"])


@pytest.mark.parametrize("state", LINES_BY_STATE)
def test_valid_line_requires_exactly_one_json_object(spark, state):
    decoded_df = decode_lines(create_log_lines_df(spark, LINES_BY_STATE[state]))
    assert dict(values(decoded_df, "line_text", "line_state")) == dict.fromkeys(
        LINES_BY_STATE[state], state
    )


def test_validation_matches_strict_json_parser_on_fuzzed_events(spark):
    rng = Random(3)
    event = json.dumps(task_end_event(1, reason='a "b" \\ é'), ensure_ascii=False)
    lines = [event[:end] for end in range(1, len(event))]
    for _ in range(5000):
        start = rng.randrange(len(event))
        inserted = "".join(rng.choices('{}[]",:\\ 01-.ex', k=rng.randrange(3)))
        lines.append(
            event[:start] + inserted + event[start + rng.choice([0, 1, 1, 9, 40]) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    line_states = values(
        decode_lines(create_log_lines_df(spark, lines)), "line_text", "line_state"
    )
    assert [
        text
        for text, state in line_states
        if (state == "sound") != is_json_object(text)
    ] == []


MALFORMED_LINES = {
    "not_object": ["null", '"{"', " [{}]", "x{}", "\N{ZERO WIDTH NO-BREAK SPACE}{}"],
    "glued": ["{}{}", '\N{EM SPACE}{"a": "}"}\N{EM SPACE} {broken'],
    "trailing_text": ['{"a": [1, {}]}}', "{},{}", '{} "', "{} 1"],
    "cut_off": [
        "{",
        '{"a": -',
        '{"a": 1.',
        '{"a": 1e+',
        '{"a": nul',
        '{"a\\u00',
        '{"a": 1, ',
        '{"a":' + "[" * 5000,
    ],
    "malformed": [
        "{,",
        '{"a": 01',
        '{"a": 1.e',
        '{"a": nul ',
        '{"a": "\\q',
        '{"a": [}',
        '{"a": 1,}',
        '{"a" 1',
        '{"\t',
    ],
}


def test_classifies_json_errors(spark):
    event = json.dumps(
        {
            "text": 'é "\\',
            "numbers": [-1.5e-7, 0, 10],
            "flags": [True, False, None, {}, []],
        }
    )
    expected = {
        line: error_type
        for error_type, lines in MALFORMED_LINES.items()
        for line in lines
    }
    expected |= {event[:end]: "cut_off" for end in range(1, len(event))} | {
        '{"a": "' + "x\\n" * 50_000: "cut_off"
    }
    assert (
        dict(
            values(
                create_log_lines_df(spark, expected).select(
                    "line_text", classify_json_error("line_text")
                )
            )
        )
        == expected
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    [line] = collect_rows(
        decode_lines(
            create_log_lines_df(
                spark,
                [
                    task_end_event(
                        5, info={"Attempt": "first"}, metrics={"Input Metrics": []}
                    )
                ],
            )
        )
    )
    assert (line["line_state"], line["attempt"], line["input_bytes"]) == (
        "sound",
        None,
        None,
    )
    assert (line["task_id"], line["executor_run_time_ms"]) == (5, 1000)


def test_invalid_lines_have_null_fields(spark):
    concatenated_json = json.dumps(task_end_event(1)) * 2
    assert values(
        decode_lines(create_log_lines_df(spark, [concatenated_json])),
        "event_kind",
        "task_id",
    ) == [(None, None)]


def test_task_starts_are_always_validated_but_decoded_only_on_request(spark):
    start_json = json.dumps(task_start_event(4), separators=(",", ":"))
    lines_df = create_log_lines_df(spark, [start_json, start_json[:-1], start_json * 2])
    columns = ["line_no", "line_state", "task_id"]
    assert values(decode_lines(lines_df), *columns) == [
        (1, "sound", None),
        (2, "bad", None),
        (3, "bad", None),
    ]
    assert values(decode_lines(lines_df, task_starts=True), *columns)[0] == (
        1,
        "sound",
        4,
    )


def test_decode_kinds_handles_unicode_escapes_and_ignores_nested_events(spark):
    escaped_json = json.dumps(stage_submitted_event(4)).replace(
        "StageSubmitted", "Stage\\u0053ubmitted"
    )
    nested_event = {"Event": "SparkListenerJobStart", "Inner": stage_submitted_event(5)}
    decoded_df = decode_kinds(
        create_log_lines_df(
            spark, [stage_submitted_event(3), escaped_json, nested_event]
        ),
        STAGE_SUBMITTED,
    )
    assert values(decoded_df, "stage_id") == [(3,), (4,)]


def test_each_line_is_decoded_once_inside_the_jvm(spark, small_sample):
    lines_df = spark.read.parquet(f"{small_sample}/log_lines.parquet")
    filtered_df = (
        decode_lines(lines_df)
        .filter("task_id > 3 and line_state = 'sound'")
        .select("stage_id", "input_bytes")
    )
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(Event,") == 1
    assert "Python" not in plan
