"""Trend jobs: the minute trend, its per-chain routes and the period reports.

Every job fixes one ``as_of`` (by default the latest block time of the
chosen chains), derives both windows from it on the driver, and returns a
lazy DataFrame.  Argument checks run before any table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chain_trends import CHAINS
from chain_trends.functions.windows import Span, period
from chain_trends.operators.trend import trend
from chain_trends.plans.common import DEFAULT_MINUTES, chain_list, load, windows_for
from chain_trends.session import new_work_dir, shared_root
from chain_trends.sources.records import write_records


def trending(spark: SparkSession, folder: str, chains, span: Span, as_of=None, denominator: str = "txns_previous") -> DataFrame:
    tables = load(spark, folder, chains)
    return trend(tables, windows_for(tables, span, as_of), denominator)


def trending_contracts(
    spark: SparkSession,
    folder: str,
    chains=CHAINS,
    minutes: int = DEFAULT_MINUTES,
    as_of=None,
) -> DataFrame:
    """Contracts whose active accounts grew in the last ``minutes`` against the ``minutes`` before.

    ``minutes`` must be a whole number from 1 to 119.  Groups need more than
    5 distinct senders in each window; a contract with two groups left in a
    window (two creation times) fails the job when the result is computed.
    All three growth columns divide by the previous transaction count.
    """
    return trending(spark, folder, chains, Span.minutes(minutes), as_of)


def trending_own_previous(
    spark: SparkSession,
    folder: str,
    chains=CHAINS,
    minutes: int = DEFAULT_MINUTES,
    as_of=None,
) -> DataFrame:
    """The minute trend with each growth measure divided by its own previous value."""
    return trending(spark, folder, chains, Span.minutes(minutes), as_of, denominator="own_previous")


def answer_as_records(spark: SparkSession, result: DataFrame, output: str | None, purpose: str) -> DataFrame:
    """Write ``result`` as JSON records and answer with its exact rows; it is computed once.

    JSON rounds doubles and cuts times to milliseconds, so the rows are not
    read back from the records.
    """
    output = output or new_work_dir(spark, purpose)
    shared_root(spark)
    rows = result.checkpoint()
    write_records(rows, output)
    return rows


def chain_route(spark: SparkSession, folder: str, chain: str, minutes: int, as_of=None, output: str | None = None) -> DataFrame:
    span = Span.minutes(minutes)
    return answer_as_records(spark, trending(spark, folder, [chain], span, as_of), output, f"routes/{chain}")


def trending_ethereum(spark: SparkSession, folder: str, minutes: int = DEFAULT_MINUTES, as_of=None, output: str | None = None) -> DataFrame:
    """The ethereum minute route: its trend, written and answered as JSON records."""
    return chain_route(spark, folder, "ethereum", minutes, as_of, output)


def trending_polygon(spark: SparkSession, folder: str, minutes: int = DEFAULT_MINUTES, as_of=None, output: str | None = None) -> DataFrame:
    """The polygon minute route: its trend, written and answered as JSON records."""
    return chain_route(spark, folder, "polygon", minutes, as_of, output)


def trending_arbitrum(spark: SparkSession, folder: str, minutes: int = DEFAULT_MINUTES, as_of=None, output: str | None = None) -> DataFrame:
    """The arbitrum minute route: its trend, written and answered as JSON records."""
    return chain_route(spark, folder, "arbitrum", minutes, as_of, output)


def period_report(
    spark: SparkSession,
    folder: str,
    period_name: str,
    chains=CHAINS,
    as_of=None,
    output: str | None = None,
) -> DataFrame:
    """Trending contracts over a day, a week or a calendar month against the period before.

    The hosted reports this replaces do not publish their logic; this
    definition is the minute trend's, over the report period and with no
    length limit.  The month steps back one calendar month twice, keeping
    the time of day and clipping the day to the month's end.
    """
    span = period(period_name)
    result = trending(spark, folder, chains, span, as_of)
    return answer_as_records(spark, result, output, f"reports/{period_name}")


def report_day(spark: SparkSession, folder: str, as_of=None, output: str | None = None) -> DataFrame:
    """The last 24 hours against the 24 before, over all five chains."""
    return period_report(spark, folder, "day", CHAINS, as_of, output)


def report_week(spark: SparkSession, folder: str, as_of=None, output: str | None = None) -> DataFrame:
    """The last 7 days against the 7 before, over all five chains."""
    return period_report(spark, folder, "week", CHAINS, as_of, output)


def report_month(spark: SparkSession, folder: str, as_of=None, output: str | None = None) -> DataFrame:
    """The last calendar month against the one before, over all five chains."""
    return period_report(spark, folder, "month", CHAINS, as_of, output)


TREND_QUERIES = {
    "trending_contracts": {"chains": CHAINS, "span": "minutes"},
    "trending_own_previous": {"chains": CHAINS, "span": "minutes", "denominator": "own_previous"},
    "trending_ethereum": {"chains": ("ethereum",), "span": "minutes"},
    "trending_polygon": {"chains": ("polygon",), "span": "minutes"},
    "trending_arbitrum": {"chains": ("arbitrum",), "span": "minutes"},
    "report_day": {"chains": CHAINS, "span": "day"},
    "report_week": {"chains": CHAINS, "span": "week"},
    "report_month": {"chains": CHAINS, "span": "month"},
}
"""The trend queries by name; ``chains`` and ``minutes`` may be overridden where the span is minutes."""


def trend_parameters(query: str, chains=None, minutes: int = DEFAULT_MINUTES) -> dict:
    """The full parameter set of a named trend query, checked before any table is read."""
    if query not in TREND_QUERIES:
        raise ValueError(f"unknown trend query {query!r}; one of {sorted(TREND_QUERIES)}")
    spec = TREND_QUERIES[query]
    if spec["span"] == "minutes":
        Span.minutes(minutes)
        free = tuple(spec["chains"]) == tuple(CHAINS) and chains is not None
        chosen = sorted(set(chain_list(chains if free else spec["chains"])))
        return {"query": query, "chains": chosen, "minutes": minutes}
    return {"query": query, "chains": list(spec["chains"]), "period": spec["span"]}


def trend_result(spark: SparkSession, folder: str, params: dict, as_of=None) -> DataFrame:
    """The lazy trend DataFrame of a parameter set from :func:`trend_parameters`."""
    spec = TREND_QUERIES[params["query"]]
    span = Span.minutes(params["minutes"]) if "minutes" in params else period(params["period"])
    return trending(spark, folder, params["chains"], span, as_of, spec.get("denominator", "txns_previous"))
