"""Business metric definitions shared by batch and streaming jobs.

Ratios return null when the denominator is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lower,
    trim,
    try_divide,
    when,
)

from branchledger.functions.amounts import coalesce_zero, round_half_even, total

# Minimum risk weight, in percent, for the high and medium risk classes.
HIGH_RISK_THRESHOLD = 50
MEDIUM_RISK_THRESHOLD = 30

# Valid feedback answers. Skipped questions arrive as values outside these ranges.
RATING_RANGE = (1, 5)
NPS_RANGE = (0, 10)
SATISFIED_RANGE = (4, 5)
PROMOTER_RANGE = (9, 10)
DETRACTOR_RANGE = (0, 6)


def net_interest_income() -> Column:
    return expr("interest_income - interest_expense")


def net_interest_margin() -> Column:
    """Return net interest income divided by interest-earning assets, rounded to two decimals."""
    return round_half_even(
        try_divide(net_interest_income(), expr("asset - cash_balance")), 2
    )


def risk_class() -> Column:
    """The class of an investment by its own `risk_weight_percent`."""
    weight = col("risk_weight_percent")
    return (
        when(weight >= HIGH_RISK_THRESHOLD, "High Risk")
        .when(weight >= MEDIUM_RISK_THRESHOLD, "Medium Risk")
        .otherwise("Low Risk")
    )


def risk_weighted_asset(amount_total: Column, weight_total: Column) -> Column:
    """Return the published monthly risk-weighted assets: total amount times total percent weight.

    This is a product of sums, so it grows quadratically with the number of investments.
    `weighted_exposure` weights each investment individually.
    """
    return amount_total * weight_total / 100


def weighted_exposure() -> Column:
    """Sum the investment amounts, each multiplied by its own risk weight."""
    return total(expr("investment_amount * risk_weight_percent / 100"))


def capital() -> Column:
    """Return a statement's contribution to the capital held against risk: net profit plus cash."""
    return coalesce_zero("net_profit") + coalesce_zero("cash_balance")


def cash_flow_aggregates() -> dict[str, Column]:
    """Return the cash flow aggregates for transactions. Outflows are reported as positive."""
    return {
        "transaction_count": count("*"),
        "money_in": total(expr("if(amount > 0, amount, 0)")),
        "money_out": total(expr("if(amount < 0, -amount, 0)")),
        "charges": total("charges"),
    }


def has_valid_nps() -> Column:
    return col("nps").between(*NPS_RANGE)


def nps_counts() -> dict[str, Column]:
    """Return the feedback aggregates used to compute `net_promoter_score`."""
    return {
        "response_count": count_if(has_valid_nps()),
        "promoters": count_if(col("nps").between(*PROMOTER_RANGE)),
        "detractors": count_if(col("nps").between(*DETRACTOR_RANGE)),
    }


def net_promoter_score(
    response_count: Column, promoters: Column, detractors: Column
) -> Column:
    """Return the Net Promoter Score, from -100 (all detractors) to 100 (all promoters)."""
    return try_divide((promoters - detractors) * 100, response_count)


def normalize_label(column_name: str) -> Column:
    """Trim and lowercase a label column to remove data entry inconsistencies."""
    return lower(trim(column_name))


def has_status(status: str) -> Column:
    return normalize_label("status") == status.lower()
