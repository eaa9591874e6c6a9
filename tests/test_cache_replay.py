"""The cache replay against a brute-force simulation on generated request logs."""

import re
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chain_trends import schemas
from chain_trends.plans import service

TTL = timedelta(seconds=82_800)
START = datetime(2024, 1, 1, 20, 0)
# made-up request log entries: paths and argument strings of the service's routes
PATHS = ["/ethereum/60", "/polygon/30", "/base_tc/week", "/ethereum/120", "/ethereum/abc", "/nope"]
ARGS = ["", "a=1&b=2", "b=2&a=1", "a=1&a=3&b=2", "a=2"]


def simulate(rows):
    """Walk requests in (time, id) order per key, as the service's cache would."""
    entries, out = {}, {}
    keyed = []
    for rid, at, path, qs in rows:
        outcome = service_outcome(path)
        if outcome not in ("trend", "too_long", "report"):
            out[rid] = (False, None)
            continue
        pairs, seen = [], set()
        for part in (p for p in qs.split("&") if p):
            name, _, value = part.partition("=")
            if name not in seen:
                seen.add(name)
                pairs.append((name, value))
        keyed.append((at, rid, path + "?" + repr(sorted(pairs))))
    for at, rid, key in sorted(keyed):
        computed = entries.get(key)
        if computed is not None and computed <= at < computed + TTL:
            out[rid] = (True, computed)
        else:
            entries[key] = at
            out[rid] = (False, at)
    return out


def service_outcome(path):
    chain, _, arg = path[1:].partition("/")
    if chain in ("ethereum", "polygon", "arbitrum"):
        if re.fullmatch(r"[+-]?[0-9]+", arg):
            return "too_long" if int(arg) >= 120 else "trend"
        return "error"
    if chain.endswith("_tc"):
        return "report" if arg in ("day", "week", "month") else "error"
    return "not_found"


logs = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=5 * 24 * 3600).map(lambda s: START + timedelta(seconds=s)),
        st.sampled_from(PATHS),
        st.sampled_from(ARGS),
        st.booleans(),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(logs)
def test_replay_matches_simulation(spark, log):
    rows, rid = [], 0
    for at, path, qs, boundary in log:
        rid += 1
        rows.append((rid, at, path, qs))
        if boundary:
            # a second request exactly one lifetime later, and one at the same instant
            rows.append((rid + 1000, at + TTL, path, qs))
            rows.append((rid + 2000, at, path, qs))
    df = spark.createDataFrame([(r, t, p, q, "client") for r, t, p, q in rows], schemas.REQUESTS)
    got = {r["request_id"]: (r["hit"], r["computed_at"]) for r in service.cache_replay(df).collect()}
    assert got == simulate(rows)
