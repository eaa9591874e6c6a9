"""The trend at every instant of a fine grid, from the changes between instants instead of whole windows.

With one snapshot a minute, a transaction lies in the windows of some 120
instants.  Tagging it with each of them would multiply the feed; here it only
says from which instant on a window holds it, and from which on no longer.
A hash or sender that stays in a window through several rows enters it once
and leaves it once.  Summed up per contract and instant, these changes give
the measures of both windows, which then hold until the next change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chain_trends.functions.fees import coin, coin_to_double, fee_wei
from chain_trends.operators.eligibility import confirmed, contract_registrations, drop_excluded
from chain_trends.operators.trend import MIN_ACCOUNTS, growing
from chain_trends.sources.tables import ChainTables

KEYS = ("chain", "contract")
SIDES = ("current", "previous")


def next_instant(t: Column, step_us: int) -> Column:
    """The first multiple of the step at or after ``t``."""
    return t + F.pmod(-t, F.lit(step_us))


def comparable_contracts(tables: ChainTables, calls: DataFrame, minutes: int) -> DataFrame:
    """Eligible contracts that can pass the activity threshold, with their registrations counted.

    A window touches at most two whole stretches of its own length, so a
    contract above the threshold has over half as many rows in one of them.
    """
    stretch = F.floor(F.col("t") / (minutes * 60_000_000))
    busy = calls.groupBy(*KEYS, stretch.alias("stretch")).count().where(F.col("count") > MIN_ACCOUNTS // 2).select(*KEYS).distinct()
    groups = contract_registrations(tables.accounts).join(busy, [*KEYS], "left_semi").groupBy(*KEYS, "created_at").count()
    counted = groups.groupBy(*KEYS).agg(F.count("*").alias("groups"), F.sum("count").alias("registrations"))
    return drop_excluded(counted, tables)


def window_stays(rows: DataFrame, minutes: int, step_us: int) -> DataFrame:
    """``rows`` twice, once for each window ``side``, with the instants ``[first, end)`` at which it holds them.

    Where an earlier row of the same kind (at ``before``) still covers the first instants, the stay starts after those.
    """
    n_us = minutes * 60_000_000
    enter = {"current": 0, "previous": n_us + 1}
    leave = {"current": n_us, "previous": 2 * n_us}
    at = lambda t, after: next_instant(F.col(t) + after, step_us)
    stays = F.array(
        *[
            F.struct(
                F.lit(side).alias("side"),
                F.greatest(at("t", enter[side]), at("before", leave[side])).alias("first"),  # skips a missing ``before``
                at("t", leave[side]).alias("end"),
            )
            for side in SIDES
        ]
    )
    return rows.select(*KEYS, "kind", "wei", F.inline(stays)).where(F.col("first") < F.col("end"))


def window_changes(calls: DataFrame, minutes: int, step_us: int) -> DataFrame:
    """Per contract and instant ``at``, by how much each measure of each window changes there."""
    item = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value"))
    items = calls.select(*KEYS, "t", F.inline(F.array(item("txns", "transaction_hash"), item("active_accounts", "from_address"))))
    same = Window.partitionBy(*KEYS, "kind", "value").orderBy("t")
    items = items.withColumns({"before": F.lag("t").over(same), "wei": F.lit(None).cast("decimal(38,0)")})
    fees = calls.where(F.col("wei").isNotNull()).withColumns({"kind": F.lit("fees"), "before": F.lit(None).cast("bigint")})
    columns = [*KEYS, "t", "before", "kind", "wei"]
    stays = window_stays(items.select(*columns).unionByName(fees.select(*columns)), minutes, step_us)
    change = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("n"), (F.col("wei") * sign).cast("decimal(38,0)").alias("wei"))
    changes = stays.select(*KEYS, "kind", "side", F.inline(F.array(change("first", 1), change("end", -1))))
    sums = []
    for side in SIDES:
        here = F.col("side") == side
        sums += [F.sum(F.when(here & (F.col("kind") == kind), F.col("n"))).alias(f"{kind}_{side}") for kind in ("txns", "active_accounts", "fees")]
        sums.append(F.sum(F.when(here, F.col("wei"))).alias(f"wei_{side}"))
    return changes.groupBy(*KEYS, "at").agg(*sums)


def sliding_trend(tables: ChainTables, minutes: int, step_us: int) -> DataFrame:
    """Contracts in the trend, with the instants ``[at, until)`` over which their measures hold; fails on a repeated key."""
    calls = confirmed(tables.transactions).where(F.col("to_address").isNotNull()).select(
        "chain", F.col("to_address").alias("contract"), F.unix_micros("timestamp").alias("t"), "transaction_hash", "from_address", fee_wei().alias("wei")
    )
    contracts = comparable_contracts(tables, calls, minutes).cache()
    contracts.count()  # its size is known from here on, so that a short list is sent to the rows and not they to it
    changes = window_changes(calls.join(contracts, [*KEYS], "left_semi"), minutes, step_us)
    in_time = Window.partitionBy(*KEYS).orderBy("at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    totals = [c for c in changes.columns if c not in (*KEYS, "at")]
    held = changes.select(*KEYS, "at", F.lead("at").over(in_time).alias("until"), *[F.sum(c).over(so_far).alias(c) for c in totals])
    measures = {}
    for side, suffix in zip(SIDES, ("", "_previous")):
        measures |= {f"{m}{suffix}": F.coalesce(F.col(f"{m}_{side}"), F.lit(0)) for m in ("txns", "active_accounts")}
        measures[f"gas_spend{suffix}"] = F.when(F.col(f"fees_{side}") > 0, coin_to_double(coin(f"wei_{side}")))
        measures[f"{side}_groups"] = F.when(F.col(f"active_accounts_{side}") > MIN_ACCOUNTS, F.col("groups")).otherwise(0)
    # A registration repeated k times repeats the calls it matches, and with them their fees.
    repeat = F.col("registrations").cast("decimal(10,0)")
    counted = held.join(contracts, [*KEYS]).withColumns({f"wei_{side}": (F.col(f"wei_{side}") * repeat).cast("decimal(38,0)") for side in SIDES})
    compared = counted.select(*KEYS, "at", "until", *[c.alias(name) for name, c in measures.items()])
    return growing(compared)
