"""Generate small random source tables with frequent edge cases and data quality issues.

All values, including malformed ones, are synthetic. Low-cardinality IDs, dates and amounts make
ties and duplicates common, and any column may be null. Keys are skewed: one member, one product
and one order ID each account for about a third of the rows.
"""

import datetime
import random
from collections.abc import Callable, Sequence

LAST_DAY = datetime.date(2024, 2, 29)
# Offsets in days before LAST_DAY that fall on the boundaries of the jobs' date windows.
EDGE_DAYS = (
    0,
    1,
    2,
    7,
    8,
    28,
    30,
    31,
    89,
    90,
    91,
    179,
    180,
    270,
    364,
    365,
    366,
    367,
    460,
)

SITES = ("0", "0", "0", "web", "web", "app", "0 ", "", "WEB")
SOURCES = (
    "s1",
    "s1",
    "s2",
    "ad",
    "",
    'it\'s "new", really',
    "a\nb",
    "～",
    "\U0001f6d2",
)
TIMES = (
    "00:00:00",
    "00:10:00",
    "09:00:00",
    "09:30:00",
    "10:00:01",
    "23:45:00",
    "23:59:59",
)
BAD_TIMES = ("24:00:00", "9:05", "", "12:00:00\n", " 12:00:00", "12:60:00")
BAD_DATES = (
    "2023-02-29",
    "2024-1-5",
    "n/a",
    "2024-01-05 ",
    "2024-01-05\n",
    "0000-01-01",
)
AMOUNTS = ("0", "1", "1.50", "2", "3", "-1", "-2", "-3", "10.01", "99.99")
OPS = ("upsert", "upsert", "upsert", "upsert", "delete", "UPSERT")


def generate_messy_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table except the list of item dimensions."""
    generator = _RowGenerator(seed)
    return {
        "order_record": generator.table(
            600, lambda _: {**generator.order(), "loaded_at": generator.instant()}
        ),
        "purchase_record": generator.table(900, lambda _: generator.line()),
        "member_info": generator.table(40, lambda _: generator.customer()),
        "product_info": generator.table(40, lambda _: generator.product()),
        "order_change": generator.table(120, generator.order_change),
        "member_change": generator.table(
            150, lambda n: {**generator.change(n), **generator.customer()}
        ),
        "delivery_record": generator.table(600, lambda _: generator.delivery_line()),
    }


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.basket: dict = {}

    def table(self, size: int, make_row: Callable[[int], dict]) -> list[dict]:
        rows = [make_row(index) for index in range(size)]
        rows += self.random.choices(rows, k=size // 8)
        self.random.shuffle(rows)
        return rows

    def one_of(self, values: Sequence):
        return None if self.random.random() < 0.06 else self.random.choice(values)

    def id(self, upper_bound: int) -> int | None:
        return (
            2
            if self.random.random() < 0.3
            else self.one_of([*range(-1, upper_bound), 2**40])
        )

    def known_day(self) -> datetime.date:
        is_boundary = self.random.random() < 0.7
        offset_days = (
            self.random.choice(EDGE_DAYS) if is_boundary else self.random.randrange(500)
        )
        return LAST_DAY - datetime.timedelta(offset_days)

    def day(self) -> datetime.date | None:
        return self.one_of([self.known_day()])

    def instant(self) -> datetime.datetime:
        time_of_day = self.random.choice(
            ["00:00:00", "00:00:00.000001", "00:20:00", "23:59:59.999999"]
        )
        return datetime.datetime.fromisoformat(f"{self.known_day()} {time_of_day}")

    def place(self) -> dict:
        return {
            "city": self.one_of(["A", "A", "A", "a"]),
            "region": self.one_of(["N", "N", "S"]),
        }

    def order(self) -> dict:
        return {
            "order_id": self.id(150),
            "date": self.day(),
            "time": self.one_of(TIMES * 4 + BAD_TIMES),
            "website_name": self.one_of(SITES),
            "source": self.one_of(SOURCES),
            "is_member": self.one_of([True, True, True, False]),
            "member_id": self.id(30),
            "revenue": self.one_of(AMOUNTS),
            **self.place(),
        }

    def line(self) -> dict:
        if not self.basket or self.random.random() < 0.3:
            self.basket = {**self.order(), "loaded_at": self.instant()}
        return {**self.basket, "product_id": self.id(30), "sales": self.one_of(AMOUNTS)}

    def delivery_line(self) -> dict:
        line = self.line()
        return {
            **line,
            "delivery_id": line["order_id"],
            "quantity": self.one_of([-1, 0, 1, 1, 2]),
        }

    def customer(self) -> dict:
        age = self.random.choice([-1, 0, 15, 16, 25, 40, 65, 66, 150, 151])
        return {
            "member_id": self.id(30),
            "is_member": self.one_of([True] * 6 + [False]),
            "register_date": self.day(),
            "gender": self.one_of(["F", "F", "F", "M", ""]),
            "birth_date": self.one_of([LAST_DAY - datetime.timedelta(365 * age + 183)]),
            "website_name": self.one_of(SITES),
            **self.place(),
        }

    def product(self) -> dict:
        return {
            "product_id": self.one_of(range(28)),
            "brand_id": self.one_of(range(8)),
            "category_id": self.one_of([1, 2, 3, 4, 10, 11]),
            "business_id": self.one_of(range(3)),
        }

    def change(self, change_id: int) -> dict:
        return {
            "change_id": change_id,
            "changed_at": self.instant(),
            "op": self.one_of(OPS),
        }

    def order_change(self, change_id: int) -> dict:
        date = self.one_of([str(self.known_day())] * 14 + list(BAD_DATES))
        return {**self.change(change_id), **self.order(), "date": date}
