"""Jobs over saved responses of the remote SQL service that fed the trend.

Each saved response holds a JSON body ``{"results": [...]}``.  Bodies are
split into their entries with a declared schema and every entry is parsed on
its own, so the size of a body does not matter.  Each field keeps its JSON
type, so a number written as text stays NULL instead of being silently
converted; of a name repeated within an object the last value counts.
Unusable responses are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chain_trends.functions.growth import trend_growth
from chain_trends.session import new_work_dir
from chain_trends.sources.tables import read_table

NUMERIC = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
MIN_ACCOUNTS = 5
ANY_SIZE = str(2**31 - 1)
STRICT_JSON = {
    "allowNonNumericNumbers": "false", "allowSingleQuotes": "false",
    "maxStringLen": ANY_SIZE, "maxNumLen": ANY_SIZE, "maxNestingDepth": ANY_SIZE,
}
MEASURES = ("txns", "active_accounts", "gas_spend")
ENTRY_FIELDS = ("contract", "created_at", *MEASURES, *[f"{name}_previous" for name in MEASURES])


def _json_valid(body: Column) -> Column:
    """True when ``body`` is exactly one JSON value.

    The parser ignores what follows the first complete value and skips
    fields that are not asked for.  So the body is put before its own digest
    in an object, once as it is and once in brackets.  Only one whole value
    leaves the digest in its place both times: several values need the
    brackets, a further field must not have them.
    """
    digest = F.md5(body)

    def leaves_digest(before: str, after: str) -> Column:
        wrapped = F.concat(F.lit(f'{{"body":{before}'), body, F.lit(f'{after},"digest":"'), digest, F.lit('"}'))
        return F.from_json(wrapped, "digest string", STRICT_JSON)["digest"] == digest

    return F.coalesce(leaves_digest("", "") & leaves_digest("[", "]"), F.lit(False))


def _entry_texts(body: Column) -> Column:
    """The text of every entry of ``results``; only objects begin with a brace.

    Entries come without the quotes of a text, so a text that itself begins
    with a brace gets a letter before it first.  Objects nested too deep for
    Spark to copy (over 1,000 levels) are NULL.
    """
    marked = F.regexp_replace(body, r'([\[,]\s*")(\s*\{)', "$1x$2")
    read = lambda text, entry: F.from_json(text, f"results array<{entry}>", STRICT_JSON)["results"]
    return F.coalesce(read(marked, "string"), F.transform(read(body, "struct<` `: string>"), lambda _: F.lit(None).cast("string")))


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``reason`` (NULL when usable) and ``results``, the text of every entry."""
    reason = (
        F.when(~F.coalesce(F.col("status_code") == 200, F.lit(False)), "status")
        .when(~_json_valid(F.col("body")), "not_json")
        .when(F.col("results").isNull(), "no_results")
    )
    return responses.withColumn("results", _entry_texts(F.col("body"))).withColumn("reason", reason)


def payload_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Saved responses that cannot be used, with the first failing check: status, not_json or no_results.

    The list is written to ``output`` and answered from there.
    """
    output = output or new_work_dir(spark, "payload_quarantine")
    bad = parsed_responses(read_table(spark, folder, "api_responses")).where(F.col("reason").isNotNull())
    bad.select("response_id", "fetch_id", "side", "reason").write.parquet(output)
    return spark.read.parquet(output)


def _text(field: str) -> Column:
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(F.col(field), "$", "string"))


def _number(field: str, kind: str = "double") -> Column:
    return F.when(F.schema_of_variant(field).rlike(NUMERIC), F.try_variant_get(F.col(field), "$", kind))


def _whole(field: str) -> Column:
    exact = _number(field, "decimal(38,18)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def _utc_time(text: Column) -> Column:
    """ISO-8601 date or time as a timestamp, in UTC unless it names a zone; NULL for any other text."""
    rest = (
        F.when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), "T00:00:00Z")
        .when(text.rlike(r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d\z"), ":00Z")
        .when(text.rlike(r"^\d{4}-\d\d-\d\d[T ][\d:.]+\z"), "Z")
        .otherwise("")
    )
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d"), F.concat(text, rest).try_cast("timestamp"))


def usable_entries(responses: DataFrame) -> DataFrame:
    """One typed row per result entry of every usable response; ``position`` is 0-based.

    A response without entries has one row with a NULL ``position``.
    """
    usable = parsed_responses(responses).where(F.col("reason").isNull())
    keys = ["response_id", "fetch_id", "chain", "window_minutes", "side"]
    fields = ", ".join(f"{name} variant" for name in ENTRY_FIELDS)
    entry = F.from_json(F.when(F.startswith("entry", F.lit("{")), F.col("entry")), fields, STRICT_JSON)
    entries = usable.select(*keys, F.posexplode_outer("results").alias("position", "entry")).withColumn("e", entry)

    def measure(name: str, read) -> Column:
        return F.when(F.col("side") == "previous", read(f"e.{name}_previous")).otherwise(read(f"e.{name}"))

    return entries.select(
        *keys,
        F.col("position").cast("int").alias("position"),
        _text("e.contract").alias("contract"),
        measure("txns", _whole).alias("txns"),
        measure("active_accounts", _whole).alias("active_accounts"),
        measure("gas_spend", _number).alias("gas_spend"),
        _utc_time(_text("e.created_at")).alias("created_at"),
    )


def payload_results(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows, one per result entry, of every saved response that can be used."""
    return usable_entries(read_table(spark, folder, "api_responses")).where(F.col("position").isNotNull())


def payload_trend(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The service's trend answer rebuilt from each saved pair of current and previous responses.

    Entries need more than 5 active accounts.  A fetch in which a contract
    is kept twice on either side yields no rows; such fetches are written,
    with the side, to ``<output>/failed_fetches``.
    """
    output = output or new_work_dir(spark, "payload_trend")
    # Stored first: conditions on parsed values would otherwise parse every entry again for each of them.
    entries = payload_results(spark, folder)
    entries.write.parquet(f"{output}/entries")
    kept = spark.read.schema(entries.schema).parquet(f"{output}/entries").where((F.col("active_accounts") > MIN_ACCOUNTS) & F.col("contract").isNotNull())
    values = F.struct("chain", "window_minutes", *MEASURES, "created_at")
    sides = ("current", "previous")
    both = kept.groupBy("fetch_id", "contract").agg(
        *[F.max(F.when(F.col("side") == side, values)).alias(side) for side in sides],
        *[F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in sides],
    )
    both.write.parquet(f"{output}/contracts")
    both = spark.read.parquet(f"{output}/contracts")
    repeated = F.filter(F.array(*[F.when(F.col(f"{side}_rows") > 1, side) for side in sides]), lambda side: side.isNotNull())
    both.select("fetch_id", F.explode(repeated).alias("side")).distinct().write.parquet(f"{output}/failed_fetches")
    failed = spark.read.parquet(f"{output}/failed_fetches").select("fetch_id").distinct()
    matched = both.where(F.col("current").isNotNull() & F.col("previous").isNotNull()).join(failed, "fetch_id", "left_anti")
    pairs = matched.select(
        "fetch_id", "contract", "current.chain", "current.window_minutes", *[f"current.{name}" for name in MEASURES],
        F.col("current.created_at").alias("created_at_x"),
        *[F.col(f"previous.{name}").alias(f"{name}_previous") for name in MEASURES],
        F.col("previous.created_at").alias("created_at_y"),
    ).withColumns(trend_growth())
    growing = pairs.where(F.col("accounts_percentage_growth") > 0)
    order = Window.partitionBy("fetch_id").orderBy(F.col("accounts_percentage_growth").desc(), F.col("contract").asc())
    return growing.withColumn("rank", F.row_number().over(order)).select(
        "fetch_id",
        "chain",
        "window_minutes",
        "contract",
        "txns",
        "active_accounts",
        "gas_spend",
        "created_at_x",
        "txns_previous",
        "active_accounts_previous",
        "gas_spend_previous",
        "created_at_y",
        "accounts_percentage_growth",
        "txns_percentage_growth",
        "gas_spend_percentage_growth",
        "rank",
    )


def payload_entry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable response: entries that would break or skew the rebuilt trend."""
    keys = ["response_id", "fetch_id", "side"]
    no_measure = F.col("txns").isNull() | F.col("active_accounts").isNull() | F.col("gas_spend").isNull()
    listed = F.col("position").isNotNull()
    per_contract = usable_entries(read_table(spark, folder, "api_responses")).groupBy(*keys, "contract").agg(
        F.count("position").alias("entries"),
        F.count_if(listed & no_measure).alias("null_measure"),
        F.count_if(listed & F.col("created_at").isNull()).alias("no_created_at"),
    )
    upper = F.substr("contract", F.lit(3)).rlike("[A-Z]")
    return per_contract.groupBy(*keys).agg(
        F.sum("entries").alias("entries"),
        F.sum("null_measure").alias("null_measure"),
        F.sum("no_created_at").alias("no_created_at"),
        F.count_if(F.col("contract").isNotNull() & (F.col("entries") > 1)).alias("repeated_contracts"),
        F.coalesce(F.sum(F.when(upper, F.col("entries"))), F.lit(0)).alias("non_lower"),
    )


def fetch_window_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved fetch, how far apart its two answers arrived and how much the windows overlap."""
    responses = read_table(spark, folder, "api_responses")

    def pick(side: str, value: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(value)))

    fetches = responses.groupBy("fetch_id").agg(
        pick("current", "chain").alias("chain"),
        pick("current", "window_minutes").alias("window_minutes"),
        pick("current", "received_at").alias("current_at"),
        pick("previous", "received_at").alias("previous_at"),
    ).where(F.col("current_at").isNotNull() & F.col("previous_at").isNotNull())
    skew = F.floor((F.unix_micros("previous_at") - F.unix_micros("current_at")) / 1_000_000).cast("bigint")
    return fetches.select(
        "fetch_id",
        "chain",
        "window_minutes",
        skew.alias("skew_seconds"),
        F.when(skew >= 0, skew / (F.lit(60) * F.col("window_minutes"))).alias("overlap_share"),
    )
