"""Shop test data with frequent edge cases. All orders and corrupt payloads are synthetic."""

import json
import random
from datetime import timedelta

from ordermill.schema import ORDER_FIELDS
from tests.support import NOON, timestamp_text, make_messages, order

INVALID_TIMESTAMPS = (
    "",
    "soon",
    "2025-02-30T10:00:00",
    "2025-05-30",
    "2025-05-30 12:00:00",
)
EDGE_CASE_TIMESTAMPS = (
    "2025-05-29T23:59:59.999999",
    "2025-05-30T02:00:00+05:30",
    "2025-04-30T20:00:00.5-04:00",
    "2025-03-09T02:30:00",
    "2001-01-01T00:00:00Z",
    "1969-12-31T23:59:59.5",
    "1582-10-10T00:00:00",
)
CITIES = (
    "Avon",
    "Avon",
    "Avon",
    "avon",
    "Avon ",
    "",
    " ",
    "Éze",
    "Éze",
    "～",
    "😀",
    "a\nb",
)
AMOUNTS = (24.8, 24.8, 0.0, -0.01, -7.35, 0.1, 0.2, 1234.55, 99999.99)
PRICES = (10.0, 10.0, 10.0, 10.0, 10.05, 9.95, 10.15, 4.99, 5.0, -0.25, 1000.0)
BAD_PAYLOADS = (
    None,
    b"",
    b" \t\n",
    b"\xff{}",
    b"[]",
    b"{}",
    b'{"quantity": "2"}',
    b'{"city": "',
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables. A hot customer, product and order id each get 1/3 of the rows."""
    generator = _ShopDataGenerator(random.Random(seed))
    live = {row["order_id"]: row for row in (generator.raw_order() for _ in range(300))}
    archived = {
        (row["order_id"], day): {
            **row,
            "archived_at": NOON - timedelta(days=day, microseconds=day),
        }
        for day in (1, 2, 3)
        for row in [
            *list(live.values())[:20],
            *(generator.raw_order() for _ in range(90)),
        ]
    }
    facts = [generator.order() for _ in range(700)]
    facts += [
        order(f"bulk{n}", customer_id="guest", product_id=f"P{n}") for n in range(70)
    ]
    facts += [
        order(f"huge{n}", city="Vault", customer_id="rich", total_amount=9e15)
        for n in "abc"
    ]
    matching_orders = [
        order(order_id) for order_id in ("agreed", "repeated", "repeated")
    ]
    live.update((row["order_id"], row) for row in matching_orders)
    return {
        "order_messages": make_messages(generator.payload() for _ in range(600)),
        "orders_live": [
            {**row, "raw_json": generator.document(row)} for row in live.values()
        ],
        "fact_orders": [
            generator.loaded(row) for row in facts + matching_orders + facts[-3:] * 4
        ],
        "dim_customers": [generator.loaded(generator.order()) for _ in range(120)],
        "dim_products": [generator.loaded(generator.order()) for _ in range(90)],
        "archived_orders": list(archived.values()),
        "archive_files": generator.files(),
    }


class _ShopDataGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.dice = rng

    def key(self, hot_key: str, prefix: str, cardinality: int) -> str:
        return (
            hot_key
            if self.dice.random() < 1 / 3
            else f"{prefix}{self.dice.randrange(cardinality)}"
        )

    def time(self) -> str:
        choice = self.dice.choice
        recent = timestamp_text(
            minutes=15 * self.dice.randrange(16), microseconds=choice((0, 0, 1))
        )
        earlier = timestamp_text(days=-self.dice.randrange(80))
        return choice(
            [recent] * 5
            + [earlier] * 3
            + [choice(EDGE_CASE_TIMESTAMPS), choice(INVALID_TIMESTAMPS)]
        )

    def order(self) -> dict:
        choice = self.dice.choice
        return order(
            self.key("resent", "o", 400),
            order_timestamp=self.time(),
            customer_id=self.key("guest", "CUST-", 60).replace("CUST-0", ""),
            product_id=self.key("P1", "P", 50),
            category=choice(("Home", "home", "Toys", "")),
            quantity=choice((1, 1, 2, 3, 0, -4, 2**31 - 1)),
            unit_price=choice(PRICES),
            shipping_cost=choice((5.0, 3.0, 2.99, -0.0, 0.0)),
            total_amount=choice(AMOUNTS),
            payment_type=choice(("wallet", "wallet", "cod", "COD")),
            payment_status=choice(("success", "success", "failed", "failed", "FAILED")),
            city=choice(CITIES),
            country=choice(("Borealia", "Borealia", "Austra")),
            loyalty_tier=choice(("gold", "silver", "Gold")),
            order_status=choice(("delivered", "delivered", "cancelled", "cancelled ")),
        )

    def raw_order(self) -> dict:
        null_fields = self.dice.sample(
            ORDER_FIELDS[1:], self.dice.choice((0, 0, 1, 3, 16))
        )
        return self.order() | dict.fromkeys(null_fields)

    def loaded(self, row: dict) -> dict:
        return {
            **row,
            "loaded_at": NOON + timedelta(seconds=25 * self.dice.randrange(20) ** 2),
        }

    def document(self, row: dict) -> str:
        extra = self.dice.choice(
            (7, 1.5, "7", None, True, [{"tag": 1}], {"city": "Elsewhere"})
        )
        document = json.dumps(
            {self.dice.choice(("note", "Note", "")): extra, **row}, indent=1
        )
        return self.dice.choice([document] * 8 + ["[1]", '{"note": 1, "note": "x"}'])

    def payload(self) -> dict | str | bytes | None:
        bad_payloads = (
            self.raw_order(),
            self.order() | {"order_id": None},
            self.order() | {"quantity": self.dice.choice(("2", 2.0, 2**31))},
            self.order()
            | {"tax": self.dice.choice(("1", 1e16, float("nan"), float("-inf")))},
            self.dice.choice(BAD_PAYLOADS),
            repr(self.raw_order()),
        )
        return (
            self.dice.choice(bad_payloads)
            if self.dice.random() < 0.25
            else self.order()
        )

    def files(self) -> list[dict]:
        records = [
            self.raw_order(),
            order(None, quantity="2", gift=True),
            order(tax=1e17),
        ]
        content = json.dumps(records)
        texts = (
            content,
            content,
            "",
            "[]",
            content[:-1],
            json.dumps(order()),
            "[{}, null]",
            "[{}, 7]",
        )
        names = ["notes.json", *(f"archive_2025041209300{n}.json" for n in range(7))]
        return [
            {"file_name": n, "file_text": text}
            for n, text in zip(names, texts, strict=True)
        ]
