"""Jobs whose result is not fixed by a statement: checked against brute-force answers,
stated error bounds, round trips and held-out accuracy."""

import json
import math

import pytest
from pyspark.sql import functions as F
from flowtally.operators import text
from flowtally.operators import transactions as tx
from flowtally.plans import  monitors, transactions
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def any_root(request):
    return data_root(request.param)


def test_partition_routing_fixed_and_stable(spark, any_root):
    first = monitors.partition_routing(spark, any_root).collect()
    again = {r.event_offset: r.target_partition for r in monitors.partition_routing(spark, any_root).collect()}
    fixed = {"click": 0, "view": 1, "purchase": 2}
    for r in first:
        assert 0 <= r.target_partition < 3
        if r.event_type in fixed:
            assert r.target_partition == fixed[r.event_type]
        assert again[r.event_offset] == r.target_partition


def test_daily_active_users_within_five_percent(spark, any_root, duck_by_root):
    got = {r.day: (r.events, r.approx_users) for r in monitors.daily_active_users_approx(spark, any_root).collect()}
    exact = monitors.user_actions(spark, any_root).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    truth = {r.day: (r.events, r.users) for r in exact.groupBy(F.to_date("event_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")).collect()}
    assert got.keys() == truth.keys()
    for day, (events, users) in truth.items():
        assert got[day][0] == events
        assert abs(got[day][1] - users) <= 0.05 * users


def test_merchant_distinct_users_within_bounds(spark, any_root):
    got = transactions.merchant_distinct_users_approx(spark, any_root)
    raw = transactions.raw_transactions(spark, any_root).where(F.col("merchant_name").isNotNull())
    truth = raw.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("t"), F.count_distinct("user").alias("u"))
    rows = got.join(truth, "merchant_name").collect()
    assert len(rows) == truth.count() == got.count()
    within5 = 0
    for r in rows:
        assert r.exact_txns == r.t
        err = abs(r.approx_users - r.u)
        assert err <= 0.15 * r.u
        if r.u <= 100:
            assert err <= 0.05 * r.u
        within5 += err <= 0.05 * r.u
    assert within5 >= 0.99 * len(rows)


def test_amount_percentiles_rank_error(spark, any_root):
    got = {r.mcc: r for r in transactions.amount_percentiles_approx(spark, any_root).collect()}
    rows = (transactions.enriched_transactions(spark, any_root)
            .where(F.col("mcc").isNotNull() & F.col("amount_usd").isNotNull()))
    groups = {}
    for r in rows.select("mcc", "amount_usd").collect():
        groups.setdefault(r.mcc, []).append(r.amount_usd)
    assert got.keys() == groups.keys()
    for mcc, values in groups.items():
        values.sort()
        n = len(values)
        assert got[mcc].n == n
        for q, v in [(0.5, got[mcc].p50), (0.9, got[mcc].p90), (0.99, got[mcc].p99)]:
            assert v in values
            at_most = sum(1 for x in values if x <= v)
            assert math.floor((q - 0.01) * n) <= at_most <= math.ceil((q + 0.01) * n)


def test_heavy_hitters_bounds(spark, any_root):
    from flowtally.plans import text
    got = {r.word: r.approx_count for r in text.heavy_hitter_words_approx(spark, any_root).collect()}
    words = text.tx.content_words(text.documents(spark, any_root), text.stop_words(spark, any_root))
    counts = {r.word: r["count"] for r in words.groupBy(F.lower("token").alias("word")).count().collect()}
    n = sum(counts.values())
    for w, c in counts.items():
        if c > 0.005 * n:
            assert w in got
        if c < 0.001 * n:
            assert w not in got
    for w, c in got.items():
        assert counts[w] <= c <= counts[w] + 0.001 * n


def test_frequent_words_of_a_large_vocabulary(spark):
    # Made up: 100,000 words that occur once or twice hide some frequent ones.
    rare = spark.range(0, 150_000, 1, 8).select(F.concat(F.lit("rare"), (F.col("id") % 100_000).cast("string")).alias("text"))
    often = spark.range(0, 4000, 1, 8).select(F.when(F.col("id") < 1500, "Often the 12").when(F.col("id") < 2100, "SOME")
                                              .when(F.col("id") < 2200, "few").otherwise("the").alias("text"))
    docs = rare.union(often).withColumn("doc_id", F.lit(1))
    found = text.frequent_words(docs, spark.createDataFrame([("the",)], "word string"), 0.003).collect()
    total, counts = 152_200, {"often": 1500, "some": 600}
    assert {r.word for r in found} == set(counts)
    assert all(counts[r.word] <= r.approx_count <= counts[r.word] + 3.5 / 16384 * total for r in found)
    assert text.frequent_words(docs.limit(0), spark.createDataFrame([], "word string")).count() == 0


def test_quarantine_and_valid_rows_cover_every_message(spark, any_root):
    from flowtally.session import work_dir
    rows = tx.quarantine_reasons(tx.enrich(transactions.raw_transactions(spark, any_root)))
    rows = tx.distinct_by_offset(rows, ["swipe_ts", "amount_usd", "reasons"])
    path = work_dir(spark, "split-test")
    tx.write_split(rows, path)
    valid = tx.read_outcome(spark, path, rows.schema, "valid")
    bad = tx.read_outcome(spark, path, rows.schema, "quarantine")
    distinct = transactions.raw_transactions(spark, any_root).select("ingest_offset").distinct().count()
    assert valid.count() + bad.count() == distinct
    assert valid.where(F.col("swipe_ts").isNull() | F.col("amount_usd").isNull()).count() == 0
    assert valid.select("ingest_offset").intersect(bad.select("ingest_offset")).count() == 0
