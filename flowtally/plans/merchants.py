"""Jobs about merchants: spellings of their names, card holders per period and fraud that starts there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.functions import timefields
from flowtally.operators import merchants
from flowtally.operators import transactions as tx
from flowtally.plans.transactions import _DISTINCT_SRC, _ENRICH, clean_rows, distinct_transactions, raw_transactions
from flowtally.session import work_dir


def merchant_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every merchant name with the spelling that stands for its merchant, so that reports don't split it."""
    return merchants.resolve_names(distinct_transactions(spark, root, ["merchant_name"]))


MERCHANT_NAME_RESOLUTION_SQL = f"""WITH {_DISTINCT_SRC},
n AS (SELECT merchant_name, lower(trim(merchant_name, ' ')) AS k, count(*)::BIGINT AS txns FROM src
      WHERE merchant_name IS NOT NULL GROUP BY ALL),
m AS (SELECT k, count(*)::BIGINT AS spellings, max(txns) AS most FROM n GROUP BY k),
b AS (SELECT k, min(merchant_name) AS merchant FROM n JOIN m USING (k) WHERE txns = most GROUP BY k)
SELECT merchant_name, merchant, txns, spellings FROM n JOIN m USING (k) JOIN b USING (k)"""


def fraud_common_merchants(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Merchants by how many cards were used there shortly before their first fraud, a sign of stolen card data."""
    rows = raw_transactions(spark, root).withColumn("swipe_ts", timefields.swipe_timestamp())
    return merchants.common_fraud_points(rows.select("merchant_name", "user", "card", "swipe_ts", "is_fraud"), days)


FRAUD_COMMON_MERCHANTS_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH},
u AS (SELECT * FROM enriched WHERE "user" IS NOT NULL AND card IS NOT NULL AND swipe_ts IS NOT NULL),
f AS (SELECT "user", card, min(swipe_ts) AS first_fraud FROM u WHERE lower(trim(is_fraud)) = 'yes' GROUP BY ALL),
c AS (SELECT merchant_name, "user", card, any_value(first_fraud) AS first_fraud,
        coalesce(bool_or(swipe_ts < first_fraud AND swipe_ts >= first_fraud - INTERVAL 30 DAY), false) AS exposed
      FROM u LEFT JOIN f USING ("user", card) GROUP BY ALL)
SELECT merchant_name, count(*)::BIGINT AS cards, count(first_fraud)::BIGINT AS fraud_cards,
  count(*) FILTER (WHERE exposed)::BIGINT AS exposed_cards,
  (count(*) FILTER (WHERE exposed))::DOUBLE / count(*) AS exposed_share
FROM c GROUP BY merchant_name"""


def merchant_period_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct card holders per merchant and day, month or year, from stored daily summaries."""
    path = work_dir(spark, "daily-users") + "/summaries"
    rows = clean_rows(spark, root, columns=["merchant_name", "swipe_date", "user"])
    merchants.daily_user_summaries(rows).write.parquet(path)
    return merchants.period_users(spark.read.parquet(path))


# Jobs without an exact statement: their results are estimates checked against error bounds.
EXTRA_JOBS = ["merchant_period_users_approx"]
