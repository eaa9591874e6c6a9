"""Feed and registry jobs against their expected-result SQL, and the upsert laws."""

import pytest
from pyspark.sql import functions as F

from chain_trends.plans import feed, feed_sql, registry, registry_sql
from chain_trends.session import new_work_dir
from chain_trends.sources.tables import read_table
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (feed.transactions_validate, feed_sql.TRANSACTIONS_VALIDATE_SQL),
    (feed.transactions_latest, feed_sql.TRANSACTIONS_LATEST_SQL),
    (feed.late_transactions, feed_sql.LATE_TRANSACTIONS_SQL),
    (feed.duplicate_transactions, feed_sql.DUPLICATE_TRANSACTIONS_SQL),
    (feed.status_changes, feed_sql.STATUS_CHANGES_SQL),
    (registry.accounts_latest, registry_sql.ACCOUNTS_LATEST_SQL),
    (registry.accounts_type_audit, registry_sql.ACCOUNTS_TYPE_AUDIT_SQL),
    (registry.accounts_duplicate_creation, registry_sql.ACCOUNTS_DUPLICATE_CREATION_SQL),
    (registry.exclusion_lists_clean, registry_sql.EXCLUSION_LISTS_CLEAN_SQL),
    (registry.exclusion_overlap, registry_sql.EXCLUSION_OVERLAP_SQL),
    (registry.token_metadata_clean, registry_sql.TOKEN_METADATA_CLEAN_SQL),
    (registry.address_case_variants, registry_sql.ADDRESS_CASE_VARIANTS_SQL),
    (registry.unknown_recipients, registry_sql.UNKNOWN_RECIPIENTS_SQL),
    (registry.contract_first_seen, registry_sql.CONTRACT_FIRST_SEEN_SQL),
    (registry.multi_chain_contracts, registry_sql.MULTI_CHAIN_CONTRACTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job, sql", CASES, ids=IDS)
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sf, sql, nonempty=job is not registry.exclusion_overlap)


@pytest.mark.parametrize("job, sql", CASES, ids=IDS)
def test_odd_rows_match_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql, nonempty=False)


def test_latest_is_idempotent_and_order_free(spark, odd):
    rows = read_table(spark, odd, "chain_transactions")
    whole = rows_of(feed.transactions_latest(spark, odd))
    target = new_work_dir(spark, "test-latest")
    late = rows.where(F.col("ingested_at") >= "2024-02-15")
    early = rows.where(F.col("ingested_at") < "2024-02-15")
    feed.upsert_transactions(late, target, "b2")
    feed.upsert_transactions(early, target, "b1")
    feed.upsert_transactions(early, target, "b1")
    assert sorted(rows_of(feed.read_latest(spark, target)), key=str) == sorted(whole, key=str)


def test_registry_upsert_in_batches(spark, odd):
    rows = read_table(spark, odd, "chain_accounts")
    whole = rows_of(registry.accounts_latest(spark, odd))
    target = new_work_dir(spark, "test-registry")
    registry.upsert_accounts(rows.where(F.col("chain") == "ethereum"), target, "eth")
    registry.upsert_accounts(rows.where(F.col("chain") != "ethereum"), target, "rest")
    registry.upsert_accounts(rows.where(F.col("chain") == "ethereum"), target, "eth")
    assert sorted(rows_of(registry.read_registry(spark, target)), key=str) == sorted(whole, key=str)


@pytest.mark.parametrize("job, table, cut", [
    (feed.transactions_latest, "chain_transactions", "ingested_at < '2024-02-15'"),
    (registry.accounts_latest, "chain_accounts", "chain = 'ethereum'"),
], ids=["transactions_latest", "accounts_latest"])
def test_two_inputs_merge_by_default(spark, odd, job, table, cut):
    rows, folders, target = read_table(spark, odd, table), [], new_work_dir(spark, "test-two-inputs")
    for part in (f"({cut})", f"NOT coalesce({cut}, false)"):
        folders.append(new_work_dir(spark, "test-input"))
        rows.where(part).write.parquet(f"{folders[-1]}/{table}.parquet")
        job(spark, folders[-1], target=target)
    again = job(spark, folders[0], target=target)
    assert sorted(rows_of(again), key=str) == sorted(rows_of(job(spark, odd)), key=str)
    stored = spark.read.parquet(sorted(again.inputFiles())[0].rsplit("/", 1)[0])
    assert stored.count() == again.count() == stored.select(*stored.columns[:2]).distinct().count()


@pytest.mark.parametrize(
    "job, sql",
    [
        (registry.token_metadata_clean, registry_sql.TOKEN_METADATA_CLEAN_SQL),
        (registry.exclusion_lists_clean, registry_sql.EXCLUSION_LISTS_CLEAN_SQL),
        (registry.accounts_type_audit, registry_sql.ACCOUNTS_TYPE_AUDIT_SQL),
        (registry.address_case_variants, registry_sql.ADDRESS_CASE_VARIANTS_SQL),
    ],
    ids=["token_metadata_clean", "exclusion_lists_clean", "accounts_type_audit", "address_case_variants"],
)
def test_white_space_normalization_at_larger_scale(spark, data_root, job, sql):
    folder = f"{data_root}/sf0.1"
    assert_matches_sql(job(spark, folder), folder, sql)


def test_strip_space_matches_python(spark):
    from chain_trends.functions.text import strip_space

    # made-up values with tabs, newlines and Unicode spaces around them
    values = ["\tabc \n", " 　x y ", "plain", " \x1c\x85z​ ", "​q", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_space(F.col("v"))).collect()]
    assert got == [None if v is None else v.strip() for v in values]
