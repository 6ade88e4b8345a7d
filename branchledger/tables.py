"""Names and column types of the bank's source tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# Position of a row in its source table. "First" always means the lowest row id.
ROW_ID = "src_row_id"
# Time at which a row was ingested into the bronze layer.
LOADED_AT = "loaded_at"
# Audit column holding the timestamp of the run that wrote the row.
AUDIT_TIMESTAMP = "record_created_date_time"
# Default run timestamp for jobs, fixed so that results are reproducible.
DEFAULT_RUN_TIME = datetime(2024, 2, 1)

# Feedback table columns for the ten topics that customers rate from 1 to 5.
RATING_TOPICS = (
    "customer_service",
    "banking_products",
    "transaction_process",
    "digital_banking",
    "atm_services",
    "complaints_and_resolution",
    "financial_advice",
    "security_and_privacy",
    "account_management",
    "fees_and_pricing",
)


@dataclass(frozen=True)
class TableSpec:
    """Bronze-to-silver conversion rules for a table. Unlisted columns pass through unchanged."""

    name: str
    dates: tuple[str, ...] = ()
    money: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    stamped: bool = True

    @property
    def numbers(self) -> tuple[str, ...]:
        return self.money + self.integers


# Column names match the source system, including the typos "liabilites" and
# "record_modifed_datetime".
STAFF = TableSpec("tb_branch_employee")
ACCOUNTS = TableSpec(
    "tb_customer_account",
    dates=("account_open_date", "account_end_date"),
    money=("balance",),
    integers=("age", "income"),
    dropped=("record_created_datetime", "record_modifed_datetime"),
)
STATEMENTS = TableSpec(
    "tb_branch_financial_statement",
    dates=("date",),
    money=(
        "cash_balance",
        "deposits",
        "loans",
        "interest_income",
        "interest_expense",
        "net_profit",
        "asset",
        "liabilites",
    ),
)
INVESTMENTS = TableSpec(
    "tb_risk_weighted_asset",
    dates=("investment_date",),
    money=("investment_amount",),
    integers=("risk_weight_percent",),
)
TRANSACTIONS = TableSpec(
    "tb_customer_transaction",
    dates=("transaction_date",),
    money=("amount", "charges"),
    integers=("age", "income"),
)
FEEDBACK = TableSpec(
    "tb_feedback", dates=("response_date",), integers=(*RATING_TOPICS, "nps")
)
COMPLAINTS = TableSpec(
    "tb_complaint", dates=("complaint_date",), integers=("resolution_time",)
)
CALENDAR = TableSpec("tb_dim_date", stamped=False)

# Inputs stored alongside the bronze layer but excluded from the daily refresh.
DELIVERY = TableSpec(
    "tb_transaction_delivery",
    TRANSACTIONS.dates,
    TRANSACTIONS.money,
    TRANSACTIONS.integers,
)
ROSTER_FILES = TableSpec("roster_files", stamped=False)

# Each fact table has exactly one date column, the event date.
FACT_TABLES = (STATEMENTS, INVESTMENTS, TRANSACTIONS, FEEDBACK, COMPLAINTS)
DAILY_TABLES = (STAFF, ACCOUNTS, *FACT_TABLES, CALENDAR)
