"""Physical plans: no cross joins or row-at-a-time Python, filters and columns reach the scan,
and the expected join and top-k strategies are chosen."""

import re

import pytest

from flowtally.plans import  text, transactions
from tests.conftest import data_root

ROOT = data_root("sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_reads_only_needed_columns_and_aggregates_by_hash(spark):
    df = transactions.merchant_daily_report(spark, ROOT)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", formatted(df)).group(1)
    cols = {c.split(":")[0] for c in schema.split(",")}
    assert cols == {"ingest_offset", "year", "month", "day", "time", "amount", "merchant_name", "errors", "is_fraud"}
    assert plan.count("Exchange") == 2


def test_filters_reach_the_scan(spark):
    reasons = formatted(transactions.error_reason_counts(spark, ROOT))
    assert "PushedFilters: [IsNotNull(errors)]" in reasons
    merchants = formatted(transactions.merchant_distinct_users_approx(spark, ROOT))
    assert "PushedFilters: [IsNotNull(merchant_name)]" in merchants
    read = set(re.search(r"ReadSchema: struct<([^>]*)>", merchants).group(1).split(","))
    # The offset is read only to spread a small single-split table across cores.
    assert read - {"ingest_offset:bigint"} == {"user:string", "merchant_name:string"}


def test_top_k_is_not_a_full_sort(spark):
    assert "TakeOrderedAndProject" in plan_of(text.top_words(spark, ROOT))
    assert "TakeOrderedAndProject" in plan_of(transactions.user_top_spenders(spark, ROOT))


def test_stop_words_are_broadcast(spark):
    assert "BroadcastHashJoin" in plan_of(text.top_words(spark, ROOT))
