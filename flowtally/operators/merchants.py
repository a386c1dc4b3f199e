"""Merchants across many cards: spellings of a name, card holders per period and common points
of fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.operators.transactions import is_fraud

# ``2 ** LOG_BUCKETS`` bytes hold a full sketch of distinct users, with an error of about 0.8%.
LOG_BUCKETS = 14

DAY_SECONDS = 86_400


def spelling_key(name: Column | str) -> Column:
    """Names are spellings of one merchant when they agree in this: no outer spaces, lower case."""
    return F.lower(F.trim(name))


def resolve_names(rows: DataFrame) -> DataFrame:
    """One row per ``merchant_name``, with the spelling that stands for its merchant.

    ``merchant`` is the spelling with the most rows (ties: the first in code point order),
    ``txns`` the rows with this name and ``spellings`` how many names the merchant has.  Rows
    without a name are left out.  Rows are counted per name before spellings are compared, so a
    task holds the spellings of a merchant but never its transactions.
    """
    names = rows.where(F.col("merchant_name").isNotNull()).groupBy("merchant_name").agg(F.count(F.lit(1)).alias("txns"))
    merchant = Window.partitionBy(spelling_key("merchant_name"))
    ranked = merchant.orderBy(F.desc("txns"), F.asc("merchant_name"))
    return names.select("merchant_name", F.first("merchant_name").over(ranked).alias("merchant"), "txns",
                        F.count(F.lit(1)).over(merchant).alias("spellings"))


def common_fraud_points(rows: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant: its cards, those with a fraud anywhere, and those that came here in the
    ``days`` times 24 hours before their first fraud.

    ``rows`` has ``merchant_name``, ``user``, ``card``, ``swipe_ts`` and ``is_fraud``; a card is a
    user and a card index, and rows without one of these or a time are left out.  Repeated rows
    change nothing.

    Swipes are first reduced to the earliest and latest one per merchant, card and period of
    ``days``.  This loses nothing: the time before a fraud is as long as a period, so it meets at
    most two of them, one in its end and one in its start.  A card or merchant with a large share
    of the rows is thereby reduced before the join.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1: {days}")
    seconds = days * DAY_SECONDS
    used = rows.where(F.col("user").isNotNull() & F.col("card").isNotNull() & F.col("swipe_ts").isNotNull())
    first_frauds = (used.where(is_fraud()).groupBy("user", "card")
                    .agg(F.unix_seconds(F.min("swipe_ts")).alias("first_fraud")))
    at = F.unix_seconds("swipe_ts")
    visits = (used.groupBy("merchant_name", "user", "card", F.floor(at / seconds).alias("period"))
              .agg(F.min(at).alias("earliest"), F.max(at).alias("latest")))
    exposed = (F.col("earliest") < F.col("first_fraud")) & (F.col("latest") >= F.col("first_fraud") - seconds)
    cards = (visits.join(first_frauds, ["user", "card"], "left")
             .groupBy("merchant_name", "user", "card")
             .agg(F.max(F.col("first_fraud").isNotNull()).alias("fraud"),
                  F.max(F.coalesce(exposed, F.lit(False))).alias("exposed")))
    return (cards.groupBy("merchant_name")
            .agg(F.count(F.lit(1)).alias("cards"), F.count_if("fraud").alias("fraud_cards"),
                 F.count_if("exposed").alias("exposed_cards"))
            .withColumn("exposed_share", F.col("exposed_cards") / F.col("cards")))


def daily_user_summaries(clean_rows: DataFrame, log_buckets: int = LOG_BUCKETS) -> DataFrame:
    """Per merchant and swipe day: transactions, and a mergeable sketch of their distinct users.

    Days are numbers that can't be added up for users, since one who comes twice would count
    twice; the sketches can be merged.  The sketch of a few users takes some bytes each.
    """
    return (clean_rows.where(F.col("swipe_date").isNotNull())
            .groupBy("merchant_name", F.to_date("swipe_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("txn_count"), F.hll_sketch_agg("user", log_buckets).alias("users")))


def period_users(summaries: DataFrame) -> DataFrame:
    """Transactions and estimated distinct users per merchant and day, month and year."""
    grains = F.array(*(F.struct(F.lit(grain).alias("grain"), F.to_date(F.trunc("day", grain) if grain != "day" else F.col("day"))
                                .alias("period_start")) for grain in ("day", "month", "year")))
    return (summaries.select("merchant_name", "txn_count", "users", F.inline(grains))
            .groupBy("grain", "merchant_name", "period_start")
            .agg(F.sum("txn_count").alias("txn_count"),
                 F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users")))
