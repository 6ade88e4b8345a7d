"""Edge-case test data for the bronze layer. All names and malformed values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta

from branchledger import tables
from branchledger.tables import TableSpec
from tests.builders import records

EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "31-02-23",
    "1-1-2023",
    "01-01-23 ",
    "01-01-69",
    "31-12-68",
]
EDGE_CASE_MONEY = [
    None,
    "NaN",
    "nan",
    "0",
    "-0.0",
    " 12.50 ",
    "+7",
    "125E-2",
    ".5",
    "3.",
]
INVALID_NUMBERS = ["", "1,200", "1.5d", "(35.00)", "0x10", "Infinity", "7\n", "１２"]
EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "Ørn",
    "～",
    "😀",
]

ROSTER_FILE_CONTENTS = {
    "b2.csv": "\ufeffBranch_ID,Branch_Name,City,Region,Division\r\n"
    "B_1,Listed later,X,X,X\r\nB_3,,  padded ,R,D\r\n",
    "b10.csv": "\ufeffBranch_ID,Branch_Name,City,Region,Division\r\n"
    'B_1,too,few\r\n\r\nB_1,"Tower, ""East""",Ørn,R,D\r\nB_1,Again,C,R,D\r\n,No id,C,R,D\r\n'
    "B_2,one,too,many,fields,\r\n",
    "e 1+%.csv": "\ufeffEmployee_ID,Branch_ID,Name\r\n"
    'E_1,B_1,"Lee, Jr."\r\nE_1,B_1,"Lee, Jr."\r\nE_2,,""\r\nE_3,b_1,back\\slash\r\n'
    '#4,B_3, x \r\n,,\r\nE_5,B_2\r\nE_6,B_2,a,b\r\nE_7,B_2,"ends in \\"',
    "headless.csv": "E_9,B_1,Nobody\r\n",
    "only_header.csv": "\ufeffEmployee_ID,Branch_ID,Name\r\n",
    "empty.csv": "",
}


class RandomDataGenerator(random.Random):
    def mostly(self, value: object, edge_cases: list) -> object:
        return self.choice(edge_cases) if self.random() < 0.12 else value

    def key(self, prefix: str, cardinality: int) -> str | None:
        number = 1 if self.random() < 0.38 else self.randint(2, cardinality)
        edge_cases = [
            None,
            None,
            "",
            f"{prefix.lower()}_1",
            f"{prefix}_1 ",
            *EDGE_CASE_TEXT[-6:],
        ]
        return self.mostly(f"{prefix}_{number}", edge_cases)

    def label(self, *labels: str) -> str | None:
        label = self.choice(labels)
        return self.mostly(label, [None, "", label.upper(), f" {label} "])

    def day(self) -> str | None:
        day = date(2021, 10, 1) + timedelta(self.choice([500, self.randrange(880)]))
        padded = f"{day:%d-%m-%y}"
        unpadded = f"{day.day}-{day.month}-{day:%y}"
        return self.mostly(self.choice([padded, unpadded]), EDGE_CASE_DATES)

    def money(self, min_value: int = 0) -> str | None:
        return self.mostly(f"{self.uniform(min_value, 5000):.2f}", EDGE_CASE_MONEY)

    def integer(self, min_value: int, max_value: int, *edge_cases: str) -> str:
        number = self.randint(min_value, max_value)
        return self.mostly(str(number), [f" {number} ", f"{number:+04d}", *edge_cases])

    def moment(self) -> datetime:
        days = self.randrange(-9, 3)
        microseconds = self.choice([0, 0, self.randrange(40)])
        return datetime(2024, 1, 1) + timedelta(days, microseconds=microseconds)

    def table(
        self, num_rows: int, make_row: Callable[[RandomDataGenerator], dict]
    ) -> list[dict]:
        """Generate rows, plus some duplicates, with unordered and non-contiguous row IDs."""
        rows = [make_row(self) for _ in range(num_rows)]
        rows += self.sample(rows, num_rows // 15)
        row_ids = self.sample(range(-100, 10 * num_rows), len(rows))
        return [row | {tables.ROW_ID: row_id} for row, row_id in zip(rows, row_ids)]


def _make_employee(dice: RandomDataGenerator) -> dict:
    return {
        "employee_id": dice.key("E", 40),
        "branch_id": dice.key("B", 10),
        "name": dice.choice(EDGE_CASE_TEXT),
        "branch_name": dice.label("Mill", "Quay", "Gate"),
        "city": dice.label("Aldo", "Brev"),
        "region": dice.label("North", "South"),
        "division": dice.label("Inner", "Outer"),
    }


def _make_account(dice: RandomDataGenerator) -> dict:
    return {
        "customer_id": dice.key("C", 250),
        "branch_id": dice.key("B", 11),
        "employee_id": dice.key("E", 45),
        "age": dice.integer(18, 90, "-3"),
        "age_level": dice.label("Young", "Mature"),
        "occupation": dice.label("Clerk", "Nurse"),
        "income": dice.integer(0, 90_000, "-1"),
        "income_level": dice.label("Low"),
        "account_id": dice.key("A", 200),
        "account_type": dice.label("Savings"),
        "balance": dice.choice(["100", "1e2", dice.money(-5000)]),
        "account_open_date": dice.day(),
        "account_end_date": dice.day(),
        "status": dice.label("Active", "Active", "Closed"),
        "record_created_datetime": dice.mostly(dice.moment(), [None]),
        "record_modifed_datetime": dice.choice([dice.moment(), None]),
    }


def _make_statement(dice: RandomDataGenerator) -> dict:
    amounts = {name: dice.money() for name in tables.STATEMENTS.money}
    amounts["net_profit"] = dice.money(-5000)
    amounts["asset"] = dice.mostly(amounts["asset"], [amounts["cash_balance"]])
    return dict(
        amounts, branch_id=dice.key("B", 14), date=dice.day(), loaded_at=dice.moment()
    )


def _make_investment(dice: RandomDataGenerator) -> dict:
    return {
        "investment_id": dice.key("I", 400),
        "branch_id": dice.key("B", 13),
        "investment_date": dice.day(),
        "investment_amount": dice.money(),
        "risk_weight_percent": dice.choice(["0", "29", "30", "49", "50", " 250 "]),
        "loaded_at": dice.moment(),
    }


def _make_transaction(dice: RandomDataGenerator) -> dict:
    return {
        "transaction_id": dice.key("T", 300),
        "account_id": dice.key("A", 220),
        "customer_id": dice.key("C", 270),
        "branch_id": dice.key("B", 12),
        "transaction_date": dice.day(),
        "transaction_type": dice.label("Deposit", "Refund"),
        "channel": dice.label("ATM", "Mobile"),
        "amount": dice.money(-5000),
        "charges": dice.money(),
        "age": dice.integer(18, 50, "-3"),
        "income": dice.integer(0, 90_000, "-1", "25000"),
        "loaded_at": dice.moment(),
    }


def _make_delivered_transaction(dice: RandomDataGenerator) -> dict:
    row = _make_transaction(dice)
    for name in tables.DELIVERY.money:
        row[name] = dice.mostly(row[name], INVALID_NUMBERS)
    for name in tables.DELIVERY.integers:
        row[name] = dice.mostly(
            row[name], [*INVALID_NUMBERS, None, "42.0", "NaN", "9" * 19]
        )
    return row


def _make_feedback(dice: RandomDataGenerator) -> dict:
    return {name: dice.integer(1, 5, "0", "9") for name in tables.RATING_TOPICS} | {
        "feedback_id": dice.key("F", 300),
        "customer_id": dice.key("C", 60),
        "branch_id": dice.key("B", 5),
        "response_date": dice.day(),
        "nps": dice.integer(0, 10, "-1", "99"),
        "remarks": dice.choice(EDGE_CASE_TEXT),
        "loaded_at": dice.moment(),
    }


def _make_complaint(dice: RandomDataGenerator) -> dict:
    return {
        "complaint_id": dice.key("K", 300),
        "customer_id": dice.key("C", 270),
        "branch_id": dice.key("B", 12),
        "complaint_date": dice.day(),
        "category": dice.label("Fees", "Fees", "Cards"),
        "resolution_time": dice.integer(0, 90, "-1", "0", "9999", str(2**63 - 1)),
        "description": dice.mostly(dice.choice(EDGE_CASE_TEXT), ["long " * 8000]),
        "loaded_at": dice.moment(),
    }


def generate_edge_case_rows(seed: int = 1) -> dict[TableSpec, list[dict]]:
    rng = RandomDataGenerator(seed)
    delivery_rows = rng.table(150, _make_delivered_transaction)
    # The calendar has missing dates and covers only part of the other tables' date range.
    days = [
        date(2022, 11, 1) + timedelta(offset) for offset in range(200) if offset % 17
    ]
    return {
        tables.STAFF: rng.table(80, _make_employee),
        tables.ACCOUNTS: rng.table(400, _make_account),
        tables.STATEMENTS: rng.table(400, _make_statement),
        tables.INVESTMENTS: rng.table(200, _make_investment),
        tables.TRANSACTIONS: rng.table(400, _make_transaction),
        tables.DELIVERY: delivery_rows + rng.choices(delivery_rows, k=40),
        tables.FEEDBACK: rng.table(200, _make_feedback),
        tables.COMPLAINTS: rng.table(200, _make_complaint),
        tables.CALENDAR: [
            {"date": day, "is_weekend": day.weekday() > 4} for day in days
        ],
        tables.ROSTER_FILES: records(
            "file_name content", *ROSTER_FILE_CONTENTS.items()
        ),
    }
