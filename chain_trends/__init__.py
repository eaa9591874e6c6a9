"""Chain trends: find the smart contracts whose usage is growing, on Spark.

The library reads blockchain transaction feeds and address registries as
Spark DataFrames, measures each contract's activity over a recent window,
compares it with the window before, and ranks the contracts that gained
active accounts.  Every job is a lazy DataFrame plan; nothing is collected
to the driver except single scalars such as the default ``as_of``.
"""

CHAINS = ("ethereum", "polygon", "arbitrum", "optimism", "base")
"""Every chain the feeds carry."""

TREND_CHAINS = ("ethereum", "polygon", "arbitrum")
"""Chains that the minute-trend service routes answer for."""
