"""Test the line parsers and their loaders against pure-Python reference implementations."""

from __future__ import annotations

import json
import re
from datetime import date, datetime

import pytest

from shopgauge.jobs.quarantine import quarantine_table
from shopgauge.plans import upkeep
from shopgauge.sources.lines import parse_event_lines, parse_user_lines
from shopgauge.sources.tables import EVENT_LINES, EVENTS, USER_LINES, USERS
from tests.support import (
    add_file,
    assert_same_rows,
    data_folder,
    create_dataframe,
    table_rows,
)

NOW = datetime(2024, 10, 1)

# Synthetic lines, most deliberately malformed, mapped to their rejection reason (None if valid).
EVENT_CASES = {
    '{"event_id":1}': None,
    ' {"user_id":null, "event_id":-9223372036854775808} \n': None,
    '{"event_id":2,"event_type":" caf\\u00e9\\ud83d\\ude00","visitor_id":""}': None,
    '{"context":{"user_id":"a"},"event_id":4}': None,
    '{"event_id":2,"event_date":"2024-02-29","event_ts":"2024-03-10T02:30:00.001"}': None,
    '{"event_id":3,"extra":{"twice":1,"twice":2},"huge":1e999}': None,
    None: "empty line",
    "": "empty line",
    " ": "not one JSON object",
    "null": "not one JSON object",
    "5": "not one JSON object",
    '[{"event_id":1}]': "not one JSON object",
    '{"event_id":1': "not one JSON object",
    '{"event_id":1,"list":[1': "not one JSON object",
    '{"event_id":1} trailing': "not one JSON object",
    '{"event_id":1}]': "not one JSON object",
    '{"event_id":1},{"event_id":2}': "not one JSON object",
    '{"event_id":1},{"event_id":2}]': "not one JSON object",
    '{"event_id":1}{"event_id":2}': "not one JSON object",
    "{'event_id':1}": "not one JSON object",
    '{"event_id":01}': "not one JSON object",
    '{"event_id":1,"score":NaN}': "not one JSON object",
    "{}": "missing event_id",
    '{"event_id":null}': "missing event_id",
    '{"EVENT_ID":1}': "missing event_id",
    '{"event_id":"1"}': "invalid event_id",
    '{"event_id":1.0}': "invalid event_id",
    '{"event_id":1e2}': "invalid event_id",
    '{"event_id":true}': "invalid event_id",
    '{"event_id":1,"user_id":9223372036854775808}': "invalid user_id",
    '{"event_id":1,"user_id":""}': "invalid user_id",
    '{"event_id":1,"event_type":5}': "invalid event_type",
    '{"event_id":1,"visitor_id":{"a":"b"}}': "invalid visitor_id",
    '{"event_id":1,"event_date":"2023-02-29"}': "invalid event_date",
    '{"event_id":1,"event_date":"2024-1-05"}': "invalid event_date",
    '{"event_id":1,"event_date":"2024-01-05\\n"}': "invalid event_date",
    '{"event_id":1,"event_date":""}': "invalid event_date",
    '{"event_id":1,"event_ts":"2024-01-05T24:00:00.000"}': "invalid event_ts",
    '{"event_id":1,"event_ts":"2024-01-05T10:00:00"}': "invalid event_ts",
    '{"event_id":1,"event_ts":"2024-01-05T10:00:00.000Z"}': "invalid event_ts",
}
USER_CASES = {
    "1,2024-01-05,US,mobile": None,
    "002,,,": None,
    '"3","","Korea, South","tablet 10"""': None,
    '4,, US ,""""': None,
    '5,,"two\nlines",back\\slash': None,
    "9223372036854775807,,," + "x" * 50_000: None,
    '6,,,"' + 'a""' * 20_000 + '"': None,
    None: "empty line",
    "": "empty line",
    "user_id,signup_date,country,device": "invalid user_id",
    "1,2024-01-05,US": "not 4 fields",
    "1,2024-01-05,US,mobile,": "not 4 fields",
    '1,,U"S,mobile': "misplaced quote",
    '1,,"US"A,mobile': "misplaced quote",
    '1,, "US",mobile': "misplaced quote",
    '1,,"US,mobile': "misplaced quote",
    ",2024-01-05,US,mobile": "missing user_id",
    "-1,,,": "invalid user_id",
    " 1,,,": "invalid user_id",
    "١,,,": "invalid user_id",
    "9223372036854775808,,,": "invalid user_id",
    "1,2024-02-30,,": "invalid signup_date",
    "1,0000-01-01,,": "invalid signup_date",
    "1,2024-01-05 ,,": "invalid signup_date",
}


def build_raw_rows(cases) -> list[tuple]:
    return [(line_id, NOW, line) for line_id, line in enumerate(cases)]


@pytest.fixture(params=["corrupted", "sample"])
def folder(request, tmp_path):
    if request.param == "sample":
        return data_folder("sf0.01")
    add_file(tmp_path, EVENT_LINES, build_raw_rows(EVENT_CASES))
    add_file(tmp_path, EVENTS, [(1, None, None, None, None, None, NOW)] * 2)
    add_file(tmp_path, USER_LINES, build_raw_rows(USER_CASES))
    add_file(tmp_path, USERS, [(1, date(2024, 1, 5), "US"), (2,), (8, None, "DE")])
    return str(tmp_path)


def parse_iso_strict(target_type, template: str, text):
    if text is not None and not re.fullmatch(template.replace("0", "[0-9]"), text):
        raise ValueError(text)
    return None if text is None else target_type.fromisoformat(text)


def parse_event_line(line) -> tuple | None:
    try:
        record = json.loads(line, parse_constant=int)
        ids = [record["event_id"], record.get("user_id")]
        string_values = [
            record.get(name) for name in ("event_type", "traffic_source", "visitor_id")
        ]
        event_date = parse_iso_strict(date, "0000-00-00", record.get("event_date"))
        event_ts = parse_iso_strict(
            datetime, r"0000-00-00T00:00:00\.000", record.get("event_ts")
        )
    except (ValueError, TypeError, KeyError):
        return None
    if ids[0] is None:
        return None
    if any(
        n is not None and not (type(n) is int and -(2**63) <= n < 2**63) for n in ids
    ):
        return None
    if any(value is not None and not isinstance(value, str) for value in string_values):
        return None
    return (*ids, event_date, *string_values[:2], event_ts, string_values[2])


def parse_user_line(line) -> tuple | None:
    fields, in_quotes = [""], False
    for character in line or "":
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    values = []
    for field in fields:
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        if '"' in (field[1:-1].replace('""', "") if is_quoted else field):
            return None
        values.append((field[1:-1].replace('""', '"') if is_quoted else field) or None)
    if (
        len(values) != 4
        or not re.fullmatch("[0-9]+", values[0] or "")
        or int(values[0]) >= 2**63
    ):
        return None
    try:
        return (
            int(values[0]),
            parse_iso_strict(date, "0000-00-00", values[1]),
            *values[2:],
        )
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("parse", "feed", "cases"),
    [
        (parse_event_lines, EVENT_LINES, EVENT_CASES),
        (parse_user_lines, USER_LINES, USER_CASES),
    ],
    ids=["events", "users"],
)
def test_parsers_report_rejection_reasons(spark, parse, feed, cases):
    actual = parse(create_dataframe(spark, feed, build_raw_rows(cases))).select(
        "raw_line", "reason"
    )
    assert dict(actual.collect()) == cases


def test_event_load_matches_reference(spark, folder, tmp_path):
    expected_events = table_rows(folder, EVENTS)
    seen_ids = {row[0] for row in expected_events}
    expected_outcomes = []
    rejected = []
    for line_id, received_ts, line in sorted(
        table_rows(folder, EVENT_LINES), key=lambda r: r[1::-1]
    ):
        event = parse_event_line(line)
        if event is None:
            expected_outcomes.append((line_id, "rejected", *[None] * 7))
            rejected.append((line_id, received_ts, line))
        elif event[0] in seen_ids:
            expected_outcomes.append((line_id, "duplicate", *event))
        else:
            seen_ids.add(event[0])
            expected_outcomes.append((line_id, "loaded", *event))
            expected_events.append((*event[:6], received_ts, event[6]))

    output = str(tmp_path / "output")
    for _ in range(2):
        assert_same_rows(
            upkeep.load_event_lines(spark, folder, output=output), expected_outcomes
        )
    assert_same_rows(EVENTS.read(spark, f"stored:{output}"), expected_events)
    assert_same_rows(
        quarantine_table(spark, output, EVENT_LINES).read().drop("reason"), rejected
    )


def test_user_upsert_matches_reference(spark, folder, tmp_path):
    existing_users = {row[0]: row for row in table_rows(folder, USERS)}
    expected_users = dict(existing_users)
    rejected = []
    for row in sorted(table_rows(folder, USER_LINES), key=lambda r: r[1::-1]):
        if user := parse_user_line(row[2]):
            expected_users[user[0]] = user
        else:
            rejected.append(row)

    def get_upsert_outcome(user):
        if user[0] not in existing_users:
            return "inserted"
        return "unchanged" if user == existing_users[user[0]] else "updated"

    output = str(tmp_path / "output")
    for _ in range(2):
        actual = upkeep.upsert_user_export(spark, folder, output=output)
        assert_same_rows(
            actual,
            [(*user, get_upsert_outcome(user)) for user in expected_users.values()],
        )
    assert_same_rows(
        quarantine_table(spark, output, USER_LINES).read().drop("reason"), rejected
    )
