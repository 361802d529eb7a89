"""Synthetic portfolio tables with a high rate of edge cases.

The data has nulls in every column, duplicate rows and keys, timestamps clustered on boundaries and
on each other, and amounts with rounding ties and extreme values. Keys are skewed: one customer,
account and operation each hold a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache

from cardscope.sources.schemas import OPERATION_COLUMNS

HOT_KEY = 7
_MICROSECOND = timedelta(microseconds=1)
_BOUNDARY_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2020, 1, 1),
    datetime(2023, 3, 1),
    datetime(2023, 4, 2),
    datetime(2023, 9, 3, 0, 30),
    datetime(2023, 12, 1),
    datetime(2024, 1, 1),
    datetime(2024, 1, 31),
    datetime(2024, 3, 1),
    datetime(2099, 12, 31),
]
_AMOUNTS = [
    "0",
    "0.005",
    "-0.005",
    "2.5",
    "-2.5",
    "1.005",
    "10",
    "10",
    "10",
    "99999999.9999",
]


class _RowGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def identifier(self, cardinality: int):
        if self.random() < 1 / 3:
            return HOT_KEY
        return (
            self.choice([-(2**63), 2**63 - 1, -1, 0])
            if self.random() < 0.02
            else self.randrange(cardinality)
        )

    def site(self):
        return self.maybe(
            self.choice(
                ["MLA", "MLM", "MLB", "MLB", "MLB", "MLB"] * 3
                + ["", " MLA", "mlb", "all"]
            )
        )

    def product(self):
        return self.maybe(self.choice([1, 1, 1, 2, 8, 9, 10, 104, 11, -1]))

    def time(self):
        if self.random() < 0.3:
            offset = self.choice([0, 0, 1, -1]) * _MICROSECOND + self.choice(
                [0, 0, 1, -1, 2]
            ) * timedelta(minutes=10)
            return (
                self.choice(_BOUNDARY_TIMESTAMPS)
                + offset
                + self.choice([0, 0, 0, 30, 31, 90]) * timedelta(days=1)
            )
        return datetime(2022, 12, 1) + timedelta(
            days=self.randrange(520), minutes=5 * self.randrange(288)
        )

    def loaded(self):
        return datetime(2023, 10, 1) + timedelta(
            days=self.randrange(210), hours=self.choice([0, 0, 1, 23])
        )

    def amount(self):
        text = (
            self.choice(_AMOUNTS)
            if self.random() < 0.4
            else f"{self.lognormvariate(3, 1):.4f}"
        )
        return self.maybe(Decimal(text))

    def offer(self, key_column: str, cardinality: int) -> dict:
        return {
            key_column: self.maybe(self.identifier(cardinality)),
            "site": self.site(),
            "product_id": self.product(),
            "created_at": self.maybe(self.time()),
            "loaded_at": self.maybe(self.loaded()),
        }

    def operation(self) -> dict:
        return {
            "account_id": self.maybe(self.identifier(170)),
            "site": self.site(),
            "card_type": self.maybe(
                self.choice(["virtual", "contactless"] * 3 + ["", "all", "Virtual"])
            ),
            "op_type": self.maybe(
                self.choice(["purchase"] * 8 + ["refund", "PURCHASE"])
            ),
            "status": self.maybe(
                self.choice(["approved"] * 6 + ["rejected", "approved "])
            ),
            "amount_usd": self.amount(),
            "op_at": self.maybe(self.time()),
        }

    def change(self, change_id: int) -> dict:
        change_kind = self.choice(["insert", "update", "update", "delete", "DELETE"])
        values = (
            self.operation() if change_kind != "delete" or self.random() < 0.3 else {}
        )
        keys = {
            "change_id": change_id,
            "op_id": self.identifier(150),
            "loaded_at": self.loaded(),
        }
        return {**keys, "change_kind": change_kind, **values}

    def damaged(self, text: str):
        return self.maybe(
            text[: self.randrange(len(text))] if self.random() < 0.15 else text
        )

    def line(self, line_id: int) -> dict:
        operation = self.operation()
        text = "|".join(
            "" if operation[c] is None else str(operation[c]) for c in OPERATION_COLUMNS
        )
        return {
            "line_id": line_id,
            "file_name": "export.txt",
            "raw_line": self.damaged(text),
        }

    def message(self, message_id: int) -> dict:
        utc_offset = self.choice(["", "Z", "-03:00", "+05:45", "+18:00", "+18:01"])
        payload = {
            "customer_id": self.maybe(self.choice([int, str])(self.identifier(50))),
            "site": self.site(),
            "product_id": self.choice([self.product()] * 8 + [2.5, True]),
            "created_at": self.maybe(
                self.time().isoformat(timespec="seconds") + utc_offset
            ),
        }
        return {
            "message_id": message_id,
            "sent_at": self.loaded(),
            "payload": self.damaged(json.dumps(payload)),
        }

    def holding(self) -> dict:
        return {
            "account_id": self.maybe(self.identifier(260)),
            "customer_id": self.maybe(self.identifier(400)),
            "holder_role": self.maybe(
                self.choice(["primary"] * 4 + ["additional", "PRIMARY"])
            ),
        }

    def saved_slice(self, slice_id: int) -> dict:
        months = [None, "", "2023", "2023-03", "2023-7", "2023-09", "2024-02", "zzz"]
        return {
            "slice_id": slice_id,
            "sites": self.maybe([self.site() for _ in range(self.randrange(6))]),
            "month_from": self.choice(months),
            "month_to": self.choice(months),
            "product_name": self.choice([None, "all", "All", "Full Brasil", "10"]),
            "card_type": self.choice([None, "all", "", "virtual"]),
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


@cache
def odd_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    return {
        "proposals": generator.repeated(
            [generator.offer("customer_id", 400) for _ in range(2400)]
        ),
        "accounts": generator.repeated(
            [generator.offer("account_id", 150) for _ in range(1200)]
        ),
        "purchases": generator.repeated(
            [
                {
                    **generator.operation(),
                    "loaded_at": generator.maybe(generator.loaded()),
                }
                for _ in range(5000)
            ]
        ),
        "account_holders": generator.repeated(
            [generator.holding() for _ in range(750)]
        ),
        "purchase_changes": generator.repeated(
            [generator.change(change_id) for change_id in range(600)]
        ),
        "purchase_export": [generator.line(line_id) for line_id in range(400)],
        "proposal_feed": generator.repeated(
            [generator.message(message_id) for message_id in range(400)]
        ),
        "report_slices": [generator.saved_slice(slice_id) for slice_id in range(120)],
    }
