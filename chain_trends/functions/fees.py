"""Transaction fees in native coin, computed exactly.

``gas_used`` is ``decimal(12,0)`` and ``gas_price`` ``decimal(24,0)``, so
their product is below 10^36 wei and fits ``decimal(38,0)``.  Dividing by
10^18 with Spark's decimal division would drop digits, so the fee is
assembled from the quotient and remainder of that division, which keeps
all 18 decimals: 30,000,000 gas at 10^13 wei is exactly 300.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_COIN = 10**18


def fee_wei(gas_used: str = "gas_used", gas_price: str = "gas_price") -> Column:
    """Exact fee in wei as ``decimal(38,0)``; NULL if either input is NULL."""
    return F.expr(f"cast(`{gas_used}` * `{gas_price}` as decimal(38,0))")


def _coin(wei: str) -> str:
    return (
        f"cast(cast({wei} div {WEI_PER_COIN} as decimal(18,0))"
        f" + cast({wei} % {WEI_PER_COIN} as decimal(18,0))"
        " * cast(0.000000000000000001 as decimal(18,18)) as decimal(38,18))"
    )


def coin(wei: str) -> Column:
    """An exact amount of wei, a ``decimal(38,0)`` column, in native coin as ``decimal(38,18)``."""
    return F.expr(_coin(f"`{wei}`"))


def fee(gas_used: str = "gas_used", gas_price: str = "gas_price") -> Column:
    """Exact fee in native coin as ``decimal(38,18)``; NULL if either input is NULL."""
    return F.expr(_coin(f"cast(`{gas_used}` * `{gas_price}` as decimal(38,0))"))


def coin_to_double(total: Column) -> Column:
    """Convert an exact decimal sum to double once, at the end."""
    return total.cast("double")
