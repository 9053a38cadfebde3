"""Tests for strict decoding of JSON orders and CSV lines. All malformed input is synthetic."""

import csv
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordertide.functions.clock import utc
from ordertide.functions.csv_text import parse_csv_fields, csv_validation_error
from ordertide.functions.json_text import member_types
from ordertide.operators.decoding import decode_orders, decode_valid_orders
from ordertide.schemas import HEADER_COLUMNS
from tests.odd_rows import MALFORMED_JSON
from tests.support import create_df, payload, get_physical_plan, collect_records

few_large_examples = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)
numbers = st.floats(allow_nan=False, allow_infinity=False)


def decode(spark, payloads) -> list[dict]:
    return collect_records(
        decode_orders(create_df(spark, [(p,) for p in payloads], "payload binary"))
    )


@few_large_examples
@given(
    st.lists(
        st.tuples(st.text(), numbers, st.integers(-(2**31), 2**31 - 1)), min_size=40
    )
)
def test_values_round_trip_exactly(spark, values):
    lines = [[{"product_id": text, "volume": n, "price": x}] for text, x, n in values]
    payloads = [
        payload(text, text, x, order_lines=line)
        for (text, x, _), line in zip(values, lines)
    ]
    decoded = decode(spark, payloads)
    assert [(row["order_id"], row["amount"]) for row in decoded] == [
        v[:2] for v in values
    ]
    assert [row["order_lines"] for row in decoded] == lines


def test_timestamps_default_to_utc_without_offset(spark):
    cases = {
        "2024-05-31T23:30:00": "2024-05-31 23:30",
        "2024-05-31 23:30:00.5": "2024-05-31 23:30:00.5",
        "2024-05-31T23:30": "2024-05-31 23:30",
        "2024-05-31T23:30:00.000001Z": "2024-05-31 23:30:00.000001",
        "2024-05-31T23:30:00.123456789+00:00": "2024-05-31 23:30:00.123456",
        "2024-05-31T23:30-0100": "2024-06-01 00:30",
        "1969-12-31T23:59:59.999999": "1969-12-31 23:59:59.999999",
        "20240531T120000Z": "2024-05-31 12:00",
        "2024-05-31T12:00:00,5": "2024-05-31 12:00:00.5",
        "2024-05-31T12+02": "2024-05-31 10:00",
        "2024-05-31": "2024-05-31 00:00",
    }
    decoded = decode(spark, [payload(timestamp=text) for text in cases])
    expected = [(utc(text), utc(text).date()) for text in cases.values()]
    assert [(row["timestamp"], row["date"]) for row in decoded] == expected


def test_invalid_field_does_not_affect_other_fields(spark):
    invalid_timestamps = [
        "2024",
        "10:00:00",
        "today",
        "2024-05-31T25:00:00",
        "2024-05-31T10:00:00 CET",
        "",
    ]
    for row in decode(
        spark, [payload(amount="10", timestamp=text) for text in invalid_timestamps]
    ):
        assert (row["order_id"], row["amount"], row["timestamp"]) == ("o1", None, None)


def test_rejects_malformed_payloads(spark):
    texts = [
        *MALFORMED_JSON,
        payload(amount=float("nan")).decode(),
        payload().decode() + "]",
    ]
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        ',{"seal":"1"}]} junk',
        '],"body":[{},{}',
    ]
    texts += [payload().decode() + suffix for suffix in suffixes]
    texts += [
        '{}],"body":[{},' + payload().decode(),
        payload(timestamp=20240531).decode(),
    ]
    assert decode_valid_orders(
        create_df(spark, [(t.encode(),) for t in texts], "payload binary")
    ).isEmpty()


def test_duplicate_json_key_uses_last_value(spark):
    text = '{"amount": "x", "amount": 2, "order_lines": [{"volume": 1, "volume": 3}]}'
    [row] = decode(spark, [text.encode()])
    assert (row["amount"], row["order_lines"][0]["volume"]) == (2.0, 3)


def test_nested_duplicate_key_does_not_affect_other_fields(spark):
    duplicate_key_json = '{"deep": {"a": 1, "a": 2}, "amount": 3}'
    lines = '[{"product_id": "P1", "volume": "2", "price": 1.5, "x": 1, "x": 2}, {"volume": 4}]'
    texts = [
        f'{{"customer_id": {duplicate_key_json}, "order_id": "o1", "amount": 2, "timestamp": "2024-05-31"}}',
        f'{{"order_lines": {lines}}}',
    ]
    header, nested = decode(spark, [text.encode() for text in texts])
    assert [header[name] for name in HEADER_COLUMNS] == [
        "o1",
        None,
        2.0,
        utc("2024-05-31"),
    ]
    line_values = [tuple(line.values()) for line in nested["order_lines"]]
    assert line_values == [("P1", None, 1.5), (None, 4, None)]


def test_validation_parses_each_message_once(spark, tmp_path):
    """The plan also contains a fallback parser, which runs only when the primary one fails."""
    create_df(spark, [(payload(),)], "payload binary").write.parquet(
        str(tmp_path / "messages")
    )
    orders = decode_valid_orders(spark.read.parquet(str(tmp_path / "messages")))
    parsers = get_physical_plan(
        orders.filter("amount > 1").select("order_id", "date")
    ).split("from_json")[1:]
    assert ["StructField(sorder_id" in parser for parser in parsers] == [False, True]


def test_member_types(spark):
    members = {
        "n": "1",
        'q"\\': -1e3,
        "": None,
        "o": {"k": "}"},
        "l": [],
        "t": True,
        "s": "true",
    }
    text = '{"n": 0, "twice": {"k": 1, "k": 2}, ' + json.dumps(members)[1:]
    types = create_df(spark, [(text,)], "text string").select(
        F.inline(member_types(F.col("text")))
    )
    assert sorted(map(tuple, types.collect())) == [
        ("", "null"),
        ("l", "array"),
        ("n", "string"),
        ("o", "object"),
        ('q"\\', "number"),
        ("s", "string"),
        ("t", "boolean"),
        ("twice", "object"),
    ]


@few_large_examples
@given(
    st.lists(st.tuples(*[st.text('ab,"\\ ;#é\t', max_size=8)] * 3), min_size=80),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_lines_round_trip(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    lines = create_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    parsed = lines.select(
        parse_csv_fields(lines.line, "abc"), csv_validation_error(lines.line, 3)
    ).collect()
    assert [tuple(field or "" for field in fields) for fields, _ in parsed] == rows
    assert not any(error for _, error in parsed)
