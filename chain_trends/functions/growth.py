"""Percentage growth of a measure between two windows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DENOMINATORS = ("txns_previous", "own_previous")


def percentage_growth(current: Column, previous: Column, base: Column) -> Column:
    """``100 * (current - previous) / base``; NULL when any input is NULL or base is 0."""
    return F.try_divide(F.lit(100) * (current - previous), base)


def trend_growth(denominator: str = "txns_previous") -> dict[str, Column]:
    """The three growth columns of a trend row.

    With ``txns_previous`` every measure is divided by the previous window's
    transaction count, which is how the service ranks contracts.  With
    ``own_previous`` each measure is divided by its own previous value.
    """
    if denominator not in DENOMINATORS:
        raise ValueError(f"denominator must be one of {DENOMINATORS}, not {denominator!r}")
    txns, txns_prev = F.col("txns"), F.col("txns_previous")
    accounts, accounts_prev = F.col("active_accounts"), F.col("active_accounts_previous")
    gas, gas_prev = F.col("gas_spend"), F.col("gas_spend_previous")
    if denominator == "txns_previous":
        accounts_base, gas_base = txns_prev, txns_prev
    else:
        accounts_base, gas_base = accounts_prev, gas_prev
    return {
        "accounts_percentage_growth": percentage_growth(accounts, accounts_prev, accounts_base),
        "txns_percentage_growth": percentage_growth(txns, txns_prev, txns_prev),
        "gas_spend_percentage_growth": percentage_growth(gas, gas_prev, gas_base),
    }
