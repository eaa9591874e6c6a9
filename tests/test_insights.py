"""Gas growth leaders and trend entries."""

from datetime import datetime, timedelta, timezone

from chain_trends.plans import insights, trending
from chain_trends.session import new_work_dir
from tests.conftest import rows_of

UTC = timezone.utc


def test_entries_are_new_at_their_hour(spark, sf):
    start, end = datetime(2024, 2, 29, 16, tzinfo=UTC), datetime(2024, 3, 1, 0, tzinfo=UTC)
    got = rows_of(insights.trend_entry_alerts(spark, sf, start=start, end=end, target=new_work_dir(spark, "test-entries")))
    by_hour = {}
    for h in [start + timedelta(hours=i) for i in range(8)]:
        by_hour[h.replace(tzinfo=None)] = {(r.chain, r.contract) for r in trending.trending_contracts(spark, sf, as_of=h).collect()}
    want = sorted(
        (h, c, k) for h, keys in by_hour.items() if h > start.replace(tzinfo=None)
        for (c, k) in keys if (c, k) not in by_hour[h - timedelta(hours=1)]
    )
    assert sorted((r[0], r[1], r[2]) for r in got) == want
