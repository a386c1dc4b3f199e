"""Merchant jobs against plain Python on rows made up for the test."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from flowtally.operators import merchants
from flowtally.plans import merchants as jobs
from flowtally.plans import transactions
from tests.conftest import data_root

SWIPES = "merchant_name string, user string, card string, swipe_ts timestamp, is_fraud string"


def swipes(seed, n=3000):
    """A third of all swipes at one merchant, a third by one card; some fields missing."""
    pick, start = random.Random(seed), datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    for _ in range(n):
        merchant = "hot" if pick.random() < 0.33 else pick.choice([None, "", "a", "b", "c", "d"])
        user = "busy" if pick.random() < 0.33 else pick.choice([None, *map(str, range(40))])
        at = None if pick.random() < 0.02 else start + timedelta(minutes=pick.randrange(200 * 24 * 60))
        rows.append((merchant, user, pick.choice(["0", "1", None]), at, " Yes" if pick.random() < 0.02 else "No"))
    return rows + rows[:50]


@pytest.mark.parametrize("days", [1, 30])
def test_common_fraud_points_equal_brute_force(spark, days):
    rows = [r for r in swipes(days) if None not in r[1:4]]
    first = {}
    for _, user, card, at, fraud in rows:
        if fraud.strip().lower() == "yes":
            first[user, card] = min(at, first.get((user, card), at))
    want = {}
    for merchant, user, card, at, _ in rows:
        cards, hit, exposed = want.setdefault(merchant, (set(), set(), set()))
        cards.add((user, card))
        if (user, card) in first:
            hit.add((user, card))
            if first[user, card] - timedelta(days=days) <= at < first[user, card]:
                exposed.add((user, card))
    found = merchants.common_fraud_points(spark.createDataFrame(swipes(days), SWIPES), days).collect()
    assert {r.merchant_name: (r.cards, r.fraud_cards, r.exposed_cards) for r in found} == {
        m: tuple(map(len, sets)) for m, sets in want.items()}
    assert all(r.exposed_share == r.exposed_cards / r.cards for r in found)
    assert len(found) == len(want) and sum(r.exposed_cards for r in found) > 0


def test_common_fraud_points_need_a_day(spark):
    with pytest.raises(ValueError):
        merchants.common_fraud_points(spark.createDataFrame([], SWIPES), 0)


def test_most_frequent_spelling_stands_for_a_merchant(spark):
    names = ["Shop", "Shop", "SHOP ", "shop", "  b", "B", "É", "é", "sh op", None, ""]
    rows = merchants.resolve_names(spark.createDataFrame([(n,) for n in names], "merchant_name string")).collect()
    assert {r.merchant_name: (r.merchant, r.txns, r.spellings) for r in rows} == {
        "Shop": ("Shop", 2, 3), "SHOP ": ("Shop", 1, 3), "shop": ("Shop", 1, 3), "  b": ("  b", 1, 2), "B": ("  b", 1, 2),
        "É": ("É", 1, 2), "é": ("É", 1, 2), "sh op": ("sh op", 1, 1), "": ("", 1, 1)}


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_period_users_within_bounds(spark, which):
    root = data_root(which)
    clean = transactions.clean_rows(spark, root).where("swipe_date IS NOT NULL").withColumn("d", F.to_date("swipe_date"))
    exact = None
    for grain, start in [("day", F.col("d")), ("month", F.trunc("d", "month")), ("year", F.trunc("d", "year"))]:
        part = clean.groupBy(F.lit(grain).alias("grain"), "merchant_name", start.alias("period_start")).agg(
            F.count("*").alias("n"), F.count_distinct("user").alias("users"))
        exact = exact.union(part) if exact else part
    want = {r[:3]: r[3:] for r in exact.collect()}
    found = jobs.merchant_period_users_approx(spark, root).collect()
    assert len(found) == len(want)
    errors = []
    for grain, merchant, start, n, users in found:
        count, truth = want[grain, merchant, start]
        errors.append(abs(users - truth) / max(1, truth))
        assert n == count and errors[-1] <= (0.05 if truth <= 100 else 0.15)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_a_user_of_several_days_counts_once_in_the_month(spark):
    rows = [("m", f"2024-03-{day:02d}", user) for day in range(1, 29) for user in ("1", "2", None)] + [("n", "2024-03-01", None)]
    summaries = merchants.daily_user_summaries(spark.createDataFrame(rows, "merchant_name string, swipe_date string, user string"))
    months = {r.merchant_name: (r.txn_count, r.approx_users) for r in merchants.period_users(summaries).where("grain = 'month'").collect()}
    assert months == {"m": (84, 2), "n": (1, 0)}
