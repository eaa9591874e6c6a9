"""Text normalization that Spark has no built-in for."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# White space as Python's str.strip() removes it: tab, line feed, vertical tab, form feed,
# carriage return, the separators U+001C to U+001F, the space, and Unicode's other space
# characters (U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WHITE_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
EDGE_SPACE = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def strip_space(value: Column) -> Column:
    """``value`` without surrounding white space (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(value, EDGE_SPACE, "")


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (NULL stays NULL), vectorized over Arrow batches."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))
