"""JSON records: one object per result row, nulls kept.

This is the format the trend service answers in.  Doubles are rounded to
10 decimal places and timestamps written as UTC text
``YYYY-MM-DDTHH:MM:SS.mmmZ``.  Records are written as JSON lines, so a
large result is written in parallel by every task instead of being
gathered into one array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}
DOUBLE_DECIMALS = 10


def record_column(df: DataFrame) -> F.Column:
    """A JSON object text of every column of ``df``, in column order."""
    fields = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.round(c, DOUBLE_DECIMALS)
        fields.append(c.alias(field.name))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def to_records(df: DataFrame, keys: Sequence[str] = ("chain", "contract")) -> DataFrame:
    """``keys`` plus ``record``: the JSON line of each row."""
    return df.select(*keys, record_column(df).alias("record"))


def write_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each row of ``df`` as one JSON line under ``path``."""
    df.select(record_column(df).alias("value")).write.mode(mode).text(path)


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines written by :func:`write_records` back into typed rows."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)
