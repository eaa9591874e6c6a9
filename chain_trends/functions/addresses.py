"""Address spelling rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chain_trends.functions.text import strip_space

# Feed format rules: a 32-byte lower-case transaction hash and a 20-byte address.
HASH_PATTERN = "^0x[0-9a-f]{64}\\z"
ADDRESS_PATTERN = "^0x[0-9a-fA-F]{40}\\z"


def canonical(address: Column) -> Column:
    """Surrounding white space removed, lower case."""
    return F.lower(strip_space(address))


def has_upper_hex(address: Column) -> Column:
    """True when the address holds an upper-case hex digit after its ``0x``."""
    return F.substr(address, F.lit(3)).rlike("[A-F]")
