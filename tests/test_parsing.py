"""Tests for parsing, quarantine and publishing. The corrupted payloads are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.ingest.parsing import parse_messages
from ordermill.ingest.publishing import encode_orders
from ordermill.ingest.quality import find_extra_fields
from ordermill.ingest.quarantine import (
    QUARANTINE,
    quarantine_backlog,
    get_rejected_messages,
)
from ordermill.ingest.repairs import replay_quarantine
from ordermill.schema import (
    FACT_ORDERS,
    MONEY_FIELDS,
    ORDER_FIELDS,
    ORDER_MESSAGES,
    TEXT_FIELDS,
    order_ddl,
)
from tests.support import failing_writes, make_df, make_messages, order, rows_of

ORDER_JSON = json.dumps(order())
NULL_ORDER = dict.fromkeys(ORDER_FIELDS)


def order_json_with(fields_json: str) -> str:
    return f"{ORDER_JSON[:-1]}, {fields_json}}}"


# Each case: (payload, rejection reason, hot table rejection reason, overrides to the default order).
CASES = {
    "plain": (ORDER_JSON, None, None, {}),
    "single quotes": (repr(order(city="L'Isle")), None, None, {"city": "L'Isle"}),
    "surrounding text": (f" \n{ORDER_JSON} #again }}", None, None, {}),
    "nested order field": (order(billing={"city": "Elsewhere"}), None, None, {}),
    "member named like the error column": (order(unparsed="x"), None, None, {}),
    "number as text": (order(city=7), None, None, {"city": "7"}),
    "decimal as text": (order_json_with('"city": 7.50'), None, None, {"city": "7.5"}),
    "bare NaN as text": (order(city=float("nan")), None, None, {"city": "NaN"}),
    "text in quotes": (order(city='"NaN"'), None, None, {"city": '"NaN"'}),
    "boolean as text": (order(city=True), None, None, {"city": "true"}),
    "empty text": (order(""), None, None, {"order_id": ""}),
    "escapes": (order(city=' é\n"😀\\ '), None, None, {"city": ' é\n"😀\\ '}),
    "integer money": (order(tax=3), None, None, {"tax": 3.0}),
    "money with exponent": (
        order_json_with('"tax": 1.5e2'),
        None,
        None,
        {"tax": 150.0},
    ),
    "least quantity": (order(quantity=-(2**31)), None, None, {"quantity": -(2**31)}),
    "repeat mends a field": (f'{{"quantity": "x", {ORDER_JSON[1:]}', None, None, {}),
    "repeat spoils a field": (
        order_json_with('"tax": "0.8"'),
        "type_mismatch",
        None,
        {"tax": None},
    ),
    "repeat nulls a field": (
        order_json_with('"city": null'),
        "incomplete",
        None,
        {"city": None},
    ),
    "quoted quantity": (order(quantity="2"), "type_mismatch", None, {"quantity": None}),
    "fractional quantity": (
        order(quantity=2.0),
        "type_mismatch",
        None,
        {"quantity": None},
    ),
    "long quantity": (order(quantity=2**31), "type_mismatch", None, {"quantity": None}),
    "boolean money": (order(tax=True), "type_mismatch", None, {"tax": None}),
    "list as money": (order(tax=[1]), "type_mismatch", None, {"tax": None}),
    "quoted NaN": (order(tax="NaN"), "type_mismatch", None, {"tax": None}),
    "only a mistyped field": (
        '{"quantity": "2"}',
        "type_mismatch",
        "missing_key",
        NULL_ORDER,
    ),
    "bare NaN": (order(tax=float("nan")), "incomplete", None, {"tax": None}),
    "null money": (order(tax=None), "incomplete", None, {"tax": None}),
    "other case": (
        ORDER_JSON.replace('"city"', '"City"'),
        "incomplete",
        None,
        {"city": None},
    ),
    "no id": (order(None), "incomplete", "missing_key", {"order_id": None}),
    "no members": ("{}", "incomplete", "missing_key", NULL_ORDER),
    "null and huge": (
        order(city=None, tax=1e20),
        "incomplete",
        None,
        {"city": None, "tax": None},
    ),
    "infinite": (order(tax=float("-inf")), "out_of_range", None, {"tax": None}),
    "at the limit": (order(tax=10**16), "out_of_range", None, {"tax": None}),
    "endless exponent": (
        order_json_with('"tax": 1e9999999999'),
        "out_of_range",
        None,
        {"tax": None},
    ),
    "many digits": (
        order_json_with(f'"tax": {"9" * 400}'),
        "out_of_range",
        None,
        {"tax": None},
    ),
    "nested twins": (
        order_json_with('"tax": {"a": 1, "a": 2}'),
        "type_mismatch",
        None,
        {"tax": None},
    ),
    "endless nesting": (
        order_json_with(f'"tax": {"[" * 50_000}'),
        "malformed",
        "malformed",
        NULL_ORDER,
    ),
    "nested None": (
        order_json_with('"tax": {"a": None}'),
        "malformed",
        "malformed",
        NULL_ORDER,
    ),
    "null payload": (None, "empty", "empty", NULL_ORDER),
    "blank": (" \t\r\n", "empty", "empty", NULL_ORDER),
    "cut off": (ORDER_JSON[:-1], "malformed", "malformed", NULL_ORDER),
    "array": (f"[{ORDER_JSON}]", "malformed", "malformed", NULL_ORDER),
    "JSON null": ("null", "malformed", "malformed", NULL_ORDER),
    "bare None": (repr(order(gift=None)), "malformed", "malformed", NULL_ORDER),
    "Latin-1": (
        ORDER_JSON.replace("Avon", "Éze").encode("latin-1"),
        "malformed",
        "malformed",
        NULL_ORDER,
    ),
}


@pytest.fixture(scope="module")
def parsed(spark):
    return parse_messages(
        make_df(spark, ORDER_MESSAGES.ddl, make_messages(c[0] for c in CASES.values()))
    )


@pytest.fixture(scope="module")
def outcomes(parsed):
    rejections = get_rejected_messages(parsed).select("msg_offset", "live_reason")
    rows = parsed.join(rejections, "msg_offset", "left").orderBy("msg_offset").collect()
    return dict(zip(CASES, rows, strict=True))


@pytest.mark.parametrize("case", CASES)
def test_payload_yields_expected_fields_and_rejection_reasons(outcomes, case):
    _, reason, live_reason, overrides = CASES[case]
    row = outcomes[case]
    assert (row.reason, row.live_reason) == (reason, live_reason)
    assert {name: row[name] for name in ORDER_FIELDS} == order() | overrides


def reference_parse(payload: bytes) -> tuple:
    try:
        document, _ = json.JSONDecoder().raw_decode(payload.decode().lstrip(" \t\r\n"))
    except ValueError:
        document = {}

    def parse_field(name):
        value = document.get(name) if isinstance(document, dict) else None
        if name in TEXT_FIELDS:
            return value if isinstance(value, str | None) else json.dumps(value)
        if name == "quantity":
            return value if type(value) is int else None
        return value if type(value) in (int, float) and abs(value) < 1e16 else None

    return tuple(map(parse_field, ORDER_FIELDS))


def test_corrupted_payload_parsing_matches_python_json_parser(spark):
    rng = random.Random(4)
    original = json.dumps(
        order(city="Éze\n", box={"tags": [1, "a"]}), ensure_ascii=False
    ).encode()
    payloads = [original[:end] for end in range(len(original))]
    for _ in range(20_000):
        start = rng.randrange(len(original))
        noise = bytes(rng.choices(b'{}[]",:\\ \n\x00-+.e019x\xc3', k=rng.randrange(3)))
        payloads.append(original[:start] + noise + original[start + rng.randrange(3) :])
    parsed = parse_messages(make_df(spark, ORDER_MESSAGES.ddl, make_messages(payloads)))
    rows = rows_of(parsed, "payload", *ORDER_FIELDS)
    assert [row for row in rows if row[1:] != reference_parse(row[0])] == []


def test_quarantine_stores_each_rejected_payload_once(warehouse, parsed):
    quarantine_backlog(warehouse, parsed.filter("msg_offset < 25"))
    quarantine_backlog(warehouse, parsed)
    expected = rows_of(
        parsed.filter("reason IS NOT NULL"), "msg_offset", "payload", "reason"
    )
    assert (
        rows_of(warehouse[QUARANTINE].read(), "msg_offset", "payload", "reason")
        == expected
    )


ORDERS = st.fixed_dictionaries(
    {name: st.none() | st.text() for name in TEXT_FIELDS}
    | {name: st.none() | st.floats(-9e15, 9e15) for name in MONEY_FIELDS}
    | {"quantity": st.none() | st.integers(-(2**31), 2**31 - 1)}
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(orders=st.lists(ORDERS, min_size=5, max_size=20))
def test_encode_parse_round_trip(spark, orders):
    orders_df = make_df(spark, order_ddl(), orders)
    assert rows_of(parse_messages(encode_orders(orders_df)), *ORDER_FIELDS) == rows_of(
        orders_df
    )


def test_extra_fields_are_top_level_and_use_last_value_of_duplicate_keys(spark):
    documents = [
        '{"city": "Avon", "code": "7", "code": 7, "Code": null}',
        "{'code': NaN, 'box': {'inner': 1}} trailing",
        '{"box": {"twice": 1, "twice": 2}, "code": "7"}',
        '{"code": 1',
        '[{"code": 1}]',
    ]
    actual = find_extra_fields(
        make_df(spark, "raw_json STRING", [(text,) for text in documents])
    )
    assert rows_of(actual) == [
        ("Code", "null", 1),
        ("box", "object", 2),
        ("code", "number", 2),
        ("code", "string", 1),
    ]


def test_replay_recovers_only_unambiguous_messages_and_is_idempotent(spark, warehouse):
    repairable = [
        f" [ {ORDER_JSON} ]",
        order(quantity="-3", tax="007.5"),
        order(quantity=4.0),
        json.dumps([order(quantity="5.00", tax="-1")]),
    ]
    unrepairable = [
        *(
            order(tax=text)
            for text in (" 1", "1 ", "1.", ".5", "1.234", "+1", "1e2", "١", "1\n")
        ),
        *(order(quantity=value) for value in (2.5, "2.5", 2.0**31, float("nan"))),
        *(
            f"[{inner}]"
            for inner in (
                f"{ORDER_JSON}, {ORDER_JSON}",
                f"[{ORDER_JSON}]",
                json.dumps(ORDER_JSON),
                "",
            )
        ),
        order(tax="1" + "0" * 16),
        order(quantity="2", city=None),
        f"[{ORDER_JSON}",
        None,
    ]
    backlog = make_df(
        spark,
        ORDER_MESSAGES.ddl,
        make_messages([*repairable, *unrepairable, ORDER_JSON]),
    )
    quarantine_backlog(warehouse, parse_messages(backlog))
    with failing_writes(QUARANTINE.name):
        replay_quarantine(warehouse)
    for _ in range(2):
        assert replay_quarantine(warehouse).count() == 0
    facts = rows_of(warehouse[FACT_ORDERS].read(), "msg_offset", "quantity", "tax")
    assert facts == [(0, 2, 0.8), (1, -3, 7.5), (2, 4, 0.8), (3, 5, -1.0)]
    assert (
        rows_of(warehouse[QUARANTINE].read(), *backlog.columns)
        == rows_of(backlog)[4:-1]
    )
