"""Card-transaction jobs: enrichment, cleaning and merchant, user and fraud reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions import money, timefields
from flowtally.operators import tables
from flowtally.operators import transactions as tx
from flowtally.session import read_table, use_utc, work_dir

DEFAULT_RATE = money.FALLBACK_RATE


def raw_transactions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "card_txns")


def distinct_transactions(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """One raw row per message, with ``columns`` (all columns by default)."""
    raw = raw_transactions(spark, root)
    return tx.distinct_by_offset(raw, columns or raw.columns)


def enriched_transactions(spark: SparkSession, root: str, rate=DEFAULT_RATE,
                          columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One enriched row per distinct message, with ``columns`` (all enriched columns by default)."""
    rows = tx.enrich(raw_transactions(spark, root), rate, keep)
    return tx.distinct_by_offset(rows, columns or tx.ENRICHED_COLUMNS + (keep or []))


def clean_rows(spark: SparkSession, root: str, rate=DEFAULT_RATE, columns: list[str] | None = None) -> DataFrame:
    """Distinct clean messages (no error reason, not fraud), with ``columns``."""
    rows = tx.clean(tx.enrich(raw_transactions(spark, root), rate))
    return tx.distinct_by_offset(rows, columns or tx.ENRICHED_COLUMNS)


_REPORT_COLUMNS = ["merchant_name", "swipe_date", "transaction_type", "amount_usd", "amount_vnd"]


# DuckDB fragments: the enrichment rules written once.
_PADDED = """
  year || '-' || (CASE WHEN length(month) < 2 THEN lpad(month, 2, '0') ELSE month END)
       || '-' || (CASE WHEN length(day) < 2 THEN lpad(day, 2, '0') ELSE day END) || ' ' || time"""
_STRIPPED = "replace(replace(amount, '$', ''), ',', '')"
_ENRICH = f"""
t0 AS (SELECT *, {_PADDED} AS _swipe_text, {_STRIPPED} AS _stripped FROM src),
t1 AS (SELECT *,
  CASE WHEN regexp_full_match(_swipe_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(_swipe_text, '%Y-%m-%d %H:%M') END AS swipe_ts,
  CASE WHEN regexp_full_match(split_part(time, ':', 1), '[+-]?[0-9]+')
       THEN TRY_CAST(split_part(time, ':', 1) AS INTEGER) END AS hour,
  CASE WHEN regexp_full_match(_stripped, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN TRY_CAST(_stripped AS DECIMAL(18,2)) END AS amount_usd
  FROM t0),
enriched AS (SELECT *, strftime(swipe_ts, '%Y-%m-%d') AS swipe_date,
  CAST(amount_usd * 26000 AS DECIMAL(38,2)) AS amount_vnd,
  CASE WHEN amount_usd > 0 THEN 'Credit' WHEN amount_usd < 0 THEN 'Debit' ELSE 'Unknown' END
    AS transaction_type
  FROM t1)"""
_DISTINCT_SRC = "src AS (SELECT DISTINCT ON (ingest_offset) * FROM card_txns)"
_ALL_SRC = "src AS (SELECT * FROM card_txns)"
_CLEAN = """clean AS (SELECT * FROM enriched
  WHERE (errors IS NULL OR regexp_full_match(errors, '\\s*'))
    AND (is_fraud IS NULL OR lower(trim(is_fraud)) <> 'yes'))"""


def transaction_enrich(spark: SparkSession, root: str, rate=DEFAULT_RATE) -> DataFrame:
    """Every stored message, repeats included, as one typed and enriched row."""
    out = tx.enrich(raw_transactions(spark, root), rate)
    return out.select("ingest_offset", "swipe_ts", "swipe_date", "hour", "amount_usd", "amount_vnd",
                      "transaction_type", "user", "card", "merchant_name", "errors", "is_fraud")


TRANSACTION_ENRICH_SQL = f"""WITH {_ALL_SRC}, {_ENRICH}
SELECT ingest_offset, swipe_ts, swipe_date, hour, amount_usd, amount_vnd, transaction_type,
       "user", card, merchant_name, errors, is_fraud FROM enriched"""


def assemble_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Swipe instant and date text built from the year, month, day and time texts of each message."""
    raw = raw_transactions(spark, root)
    ts = timefields.swipe_timestamp()
    return raw.select("ingest_offset", "year", "month", "day", "time", ts.alias("swipe_ts"),
                      timefields.date_text(ts).alias("swipe_date"))


ASSEMBLE_TIMESTAMP_SQL = f"""WITH {_ALL_SRC}, {_ENRICH}
SELECT ingest_offset, year, month, day, time, swipe_ts, swipe_date FROM enriched"""


def extract_hour(spark: SparkSession, root: str) -> DataFrame:
    """Messages per hour, the hour read from the time text alone."""
    raw = raw_transactions(spark, root)
    return (raw.groupBy(timefields.hour_of_time("time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("txn_count")))


EXTRACT_HOUR_SQL = f"""WITH {_ALL_SRC}, {_ENRICH}
SELECT hour, count(*)::BIGINT AS txn_count FROM enriched GROUP BY hour"""


def parse_money(spark: SparkSession, root: str) -> DataFrame:
    """Signed USD amount read from each amount text."""
    raw = raw_transactions(spark, root)
    return raw.select("ingest_offset", "amount", money.parse_usd("amount").alias("amount_usd"))


PARSE_MONEY_SQL = f"""WITH {_ALL_SRC}, {_ENRICH}
SELECT ingest_offset, amount, amount_usd FROM enriched"""


def classify_sign(spark: SparkSession, root: str) -> DataFrame:
    """Credit, Debit or Unknown for each message from the sign of its USD amount."""
    raw = raw_transactions(spark, root)
    usd = money.parse_usd("amount")
    return raw.select("ingest_offset", usd.alias("amount_usd"),
                      money.classify_sign(usd).alias("transaction_type"))


CLASSIFY_SIGN_SQL = f"""WITH {_ALL_SRC}, {_ENRICH}
SELECT ingest_offset, amount_usd, transaction_type FROM enriched"""


def convert_currency(spark: SparkSession, root: str, rate=DEFAULT_RATE) -> DataFrame:
    """Totals of the exact USD -> VND conversion at one rate over every stored row."""
    raw = raw_transactions(spark, root)
    r = money.rate_literal(rate)
    usd = money.parse_usd("amount")
    return raw.agg(F.count(F.lit(1)).alias("rows"),
                   F.count(usd).alias("priced_rows"),
                   F.sum(usd).cast("decimal(38,2)").alias("total_usd"),
                   F.sum(usd * r).cast("decimal(38,6)").alias("total_vnd")
                   ).select(r.alias("rate"), "rows", "priced_rows", "total_usd", "total_vnd")


CONVERT_CURRENCY_SQL = f"""WITH {_ALL_SRC}, {_ENRICH}
SELECT CAST(26000 AS DECIMAL(12,4)) AS rate, count(*)::BIGINT AS rows,
       count(amount_usd)::BIGINT AS priced_rows,
       CAST(sum(amount_usd) AS DECIMAL(38,2)) AS total_usd,
       CAST(sum(amount_usd * CAST(26000 AS DECIMAL(12,4))) AS DECIMAL(38,6)) AS total_vnd
FROM enriched"""


def transaction_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction message, replayed copies removed."""
    return distinct_transactions(spark, root).select(*tx.RAW_COLUMNS)


TRANSACTION_DEDUP_SQL = "SELECT DISTINCT ON (ingest_offset) * FROM card_txns"


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct enriched transactions without error reasons and not marked as fraud."""
    return clean_rows(spark, root, columns=[
        "swipe_ts", "swipe_date", "hour", "amount_usd", "amount_vnd",
        "transaction_type", "user", "card", "merchant_name", "mcc"])


CLEAN_TRANSACTIONS_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH}, {_CLEAN}
SELECT ingest_offset, swipe_ts, swipe_date, hour, amount_usd, amount_vnd, transaction_type,
       "user", card, merchant_name, mcc FROM clean"""


def merchant_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and swipe day: clean transaction counts and USD/VND totals."""
    return tx.merchant_daily(clean_rows(spark, root, columns=_REPORT_COLUMNS))


MERCHANT_DAILY_REPORT_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH}, {_CLEAN}
SELECT merchant_name, CAST(swipe_date AS DATE) AS swipe_date, count(*)::BIGINT AS txn_count,
  count(*) FILTER (WHERE transaction_type = 'Credit')::BIGINT AS credit_count,
  count(*) FILTER (WHERE transaction_type = 'Debit')::BIGINT AS debit_count,
  CAST(sum(amount_usd) AS DECIMAL(38,2)) AS amount_usd,
  CAST(sum(amount_vnd) AS DECIMAL(38,2)) AS amount_vnd
FROM clean WHERE swipe_date IS NOT NULL GROUP BY ALL"""


def merchant_period_report(spark: SparkSession, root: str) -> DataFrame:
    """The merchant report at day, month and year grain in one table."""
    daily = tx.merchant_daily(clean_rows(spark, root, columns=_REPORT_COLUMNS))
    return tx.merchant_periods(daily)


MERCHANT_PERIOD_REPORT_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH}, {_CLEAN},
d AS (SELECT merchant_name, CAST(swipe_date AS DATE) AS sd, amount_usd, amount_vnd FROM clean
      WHERE swipe_date IS NOT NULL),
g AS (SELECT 'day' AS grain, merchant_name, sd AS period_start, amount_usd, amount_vnd FROM d
      UNION ALL SELECT 'month', merchant_name, CAST(date_trunc('month', sd) AS DATE), amount_usd, amount_vnd FROM d
      UNION ALL SELECT 'year', merchant_name, CAST(date_trunc('year', sd) AS DATE), amount_usd, amount_vnd FROM d)
SELECT grain, merchant_name, period_start, count(*)::BIGINT AS txn_count,
  CAST(sum(amount_usd) AS DECIMAL(38,2)) AS amount_usd, CAST(sum(amount_vnd) AS DECIMAL(38,2)) AS amount_vnd
FROM g GROUP BY ALL"""


def transaction_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct transactions, null amounts and USD total per type: Credit, Debit, Unknown."""
    return tx.type_summary(enriched_transactions(spark, root, columns=["transaction_type", "amount_usd"]))


TRANSACTION_TYPE_SUMMARY_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH}
SELECT transaction_type, count(*)::BIGINT AS txn_count,
  count(*) FILTER (WHERE amount_usd IS NULL)::BIGINT AS null_amounts,
  CAST(sum(amount_usd) AS DECIMAL(38,2)) AS amount_usd FROM enriched GROUP BY ALL"""


def transaction_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages whose swipe time or amount cannot be read, with the reasons.

    Valid and quarantined rows are written in one pass to separate folders
    (``outcome=valid`` and ``outcome=quarantine``); the quarantine is read back.
    """
    rows = tx.quarantine_reasons(tx.enrich(raw_transactions(spark, root), DEFAULT_RATE, keep=["amount"]))
    rows = tx.distinct_by_offset(rows.withColumnsRenamed({"time": "raw_time", "amount": "raw_amount"}),
                                 [c if c != "time" else "raw_time" for c in tx.ENRICHED_COLUMNS]
                                 + ["raw_amount", "reasons"])
    path = work_dir(spark, "quarantine") + "/split"
    tx.write_split(rows, path)
    bad = tx.read_outcome(spark, path, rows.schema, "quarantine")
    return bad.select("ingest_offset", "reasons", "raw_time", "raw_amount")


TRANSACTION_QUARANTINE_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH},
r AS (SELECT ingest_offset, time AS raw_time, amount AS raw_amount,
  list_filter([CASE WHEN amount_usd IS NULL THEN 'bad_amount' END,
               CASE WHEN swipe_ts IS NULL THEN 'bad_time' END], lambda x: x IS NOT NULL) AS reasons
  FROM enriched)
SELECT ingest_offset, reasons, raw_time, raw_amount FROM r WHERE len(reasons) > 0"""


def error_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and USD total per error reason, a row with several reasons counting for each."""
    rows = tx.enrich(raw_transactions(spark, root)).where(F.col("errors").isNotNull())
    return tx.error_reasons(tx.distinct_by_offset(rows, ["errors", "amount_usd"]))


ERROR_REASON_COUNTS_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH},
p AS (SELECT ingest_offset, amount_usd, trim(unnest(string_split(errors, ','))) AS reason FROM enriched
      WHERE errors IS NOT NULL),
q AS (SELECT DISTINCT ingest_offset, amount_usd, reason FROM p WHERE reason <> '')
SELECT reason, count(*)::BIGINT AS txns, CAST(sum(amount_usd) AS DECIMAL(38,2)) AS amount_usd
FROM q GROUP BY reason"""


def fraud_rate_by_mcc(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, labelled transactions, frauds and fraud rate per merchant category code."""
    return tx.fraud_by_mcc(distinct_transactions(spark, root, ["mcc", "is_fraud"]))


FRAUD_RATE_BY_MCC_SQL = """WITH src AS (SELECT DISTINCT ON (ingest_offset) * FROM card_txns)
SELECT mcc, count(*)::BIGINT AS txns, count(is_fraud)::BIGINT AS labelled,
  count(*) FILTER (WHERE lower(trim(is_fraud)) = 'yes')::BIGINT AS frauds,
  CASE WHEN count(is_fraud) > 0 THEN
    (count(*) FILTER (WHERE lower(trim(is_fraud)) = 'yes'))::DOUBLE / count(is_fraud) END AS fraud_rate
FROM src GROUP BY mcc"""


def hourly_spend_profile(spark: SparkSession, root: str) -> DataFrame:
    """Clean transactions, USD total and mean per hour of day and channel."""
    return tx.hourly_profile(clean_rows(spark, root, columns=["hour", "use_chip", "amount_usd"]))


HOURLY_SPEND_PROFILE_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH}, {_CLEAN}
SELECT hour, use_chip, count(*)::BIGINT AS txns, CAST(sum(amount_usd) AS DECIMAL(38,2)) AS amount_usd,
  avg(CAST(amount_usd AS DOUBLE)) AS avg_usd
FROM clean WHERE hour IS NOT NULL GROUP BY ALL"""


def user_top_spenders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The users with the largest clean USD spend."""
    top = tx.top_spenders(clean_rows(spark, root, columns=["user", "amount_usd"]), k)
    return top.select("rank", "user", "spend", "txns")


USER_TOP_SPENDERS_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH}, {_CLEAN},
s AS (SELECT "user", CAST(sum(amount_usd) AS DECIMAL(38,2)) AS spend, count(*)::BIGINT AS txns
      FROM clean WHERE "user" IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, "user") AS INTEGER) AS rank, "user", spend, txns
FROM s ORDER BY spend DESC NULLS LAST, "user" LIMIT 10"""


def merchant_state_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean transactions, merchants and USD total per state (online as its own region) and month."""
    return tx.state_monthly(clean_rows(spark, root, columns=[
        "merchant_city", "merchant_state", "merchant_name", "swipe_date", "amount_usd"]))


MERCHANT_STATE_REPORT_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH}, {_CLEAN}
SELECT CASE WHEN merchant_city = 'ONLINE' THEN 'ONLINE' ELSE merchant_state END AS region,
  CAST(date_trunc('month', CAST(swipe_date AS DATE)) AS DATE) AS month_start,
  count(*)::BIGINT AS txns, count(DISTINCT merchant_name)::BIGINT AS merchants,
  CAST(sum(amount_usd) AS DECIMAL(38,2)) AS amount_usd
FROM clean WHERE swipe_date IS NOT NULL GROUP BY ALL"""


def late_arrival_report(spark: SparkSession, root: str, threshold_seconds: int = 3600) -> DataFrame:
    """Per arrival day: messages, messages without a swipe time, late messages and the largest delay."""
    rows = raw_transactions(spark, root).withColumn("swipe_ts", timefields.swipe_timestamp())
    return tx.late_arrivals(tx.distinct_by_offset(rows, ["ingest_ts", "swipe_ts"]), threshold_seconds)


LATE_ARRIVAL_REPORT_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH}
SELECT CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_date, count(*)::BIGINT AS messages,
  count(*) FILTER (WHERE swipe_ts IS NULL)::BIGINT AS no_swipe_time,
  count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(swipe_ts) > 3600000000)::BIGINT AS late,
  CAST(max(floor((epoch_us(ingest_ts) - epoch_us(swipe_ts)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM enriched GROUP BY ALL"""


def distinct_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct merchant with its city, state and zip, compared exactly."""
    raw = raw_transactions(spark, root)
    return raw.select("merchant_name", "merchant_city", "merchant_state", "zip").distinct()


DISTINCT_MERCHANTS_SQL = """SELECT DISTINCT merchant_name, merchant_city, merchant_state, zip FROM card_txns"""


def user_cards_collect(spark: SparkSession, root: str) -> DataFrame:
    """Per card holder: sorted distinct cards and category codes, and distinct messages."""
    return tx.user_cards(raw_transactions(spark, root))


USER_CARDS_COLLECT_SQL = """SELECT "user",
  coalesce(list_sort(list_distinct(list(card) FILTER (WHERE card IS NOT NULL))), []::VARCHAR[]) AS cards,
  coalesce(list_sort(list_distinct(list(mcc) FILTER (WHERE mcc IS NOT NULL))), []::VARCHAR[]) AS mccs,
  count(DISTINCT ingest_offset)::BIGINT AS txns
FROM card_txns WHERE "user" IS NOT NULL GROUP BY "user\""""


def spend_anomaly_flags(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Transactions more than three standard deviations from their user's mean amount."""
    return tx.spend_anomalies(enriched_transactions(spark, root, columns=["user", "amount_usd"]), threshold)


SPEND_ANOMALY_FLAGS_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH},
p AS (SELECT * FROM enriched WHERE amount_usd IS NOT NULL AND "user" IS NOT NULL),
s AS (SELECT "user", avg(CAST(amount_usd AS DOUBLE)) AS user_mean,
             stddev_pop(CAST(amount_usd AS DOUBLE)) AS user_std FROM p GROUP BY "user"),
z AS (SELECT p.ingest_offset, p."user", p.amount_usd, s.user_mean, s.user_std,
        CASE WHEN s.user_std <> 0 THEN (CAST(p.amount_usd AS DOUBLE) - s.user_mean) / s.user_std END AS z
      FROM p JOIN s USING ("user"))
SELECT * FROM z WHERE abs(z) > 3"""


def card_spend_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Running USD total and position of every transaction within its user's card, in swipe order."""
    rows = tx.enrich(raw_transactions(spark, root)).where(
        F.col("swipe_ts").isNotNull() & F.col("amount_usd").isNotNull())
    return tx.card_running_totals(tx.distinct_by_offset(rows, ["user", "card", "swipe_ts", "amount_usd"]))


CARD_SPEND_RUNNING_TOTAL_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH}
SELECT ingest_offset, "user", card, swipe_ts, amount_usd,
  CAST(row_number() OVER w AS BIGINT) AS seq,
  CAST(sum(amount_usd) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_usd
FROM enriched WHERE swipe_ts IS NOT NULL AND amount_usd IS NOT NULL
WINDOW w AS (PARTITION BY "user", card ORDER BY swipe_ts, ingest_offset)"""


def merchant_distinct_users_approx(spark: SparkSession, root: str, log_buckets: int = 14) -> DataFrame:
    """Per merchant: rows (repeats included) and an estimate of distinct card holders.

    The sketch of a merchant with few users stays small; a full one has ``2 ** log_buckets`` bytes.
    """
    raw = raw_transactions(spark, root).where(F.col("merchant_name").isNotNull())
    return raw.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("exact_txns"),
                                            F.hll_sketch_estimate(F.hll_sketch_agg("user", log_buckets))
                                            .alias("approx_users"))


def amount_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per category code: approximate median, 90th and 99th percentile of the USD amount.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges partial
    summaries, so a hot code costs no more memory than a small one; each returned value is
    one of the group's amounts with rank error at most n / accuracy.
    """
    rows = tx.distinct_by_offset(tx.enrich(raw_transactions(spark, root))
                                 .where(F.col("mcc").isNotNull() & F.col("amount_usd").isNotNull()),
                                 ["mcc", "amount_usd"])
    q = F.percentile_approx("amount_usd", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("mcc").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("mcc", "n", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                                  for i, name in enumerate(["p50", "p90", "p99"])]))


def partition_sizes(spark: SparkSession, root: str, parts: int = 8) -> DataFrame:
    """Rows per part when the transaction messages are dealt over some parts for parallel work."""
    return tables.partition_sizes(raw_transactions(spark, root), parts)


# Jobs without an exact statement: their results are estimates checked against error bounds, or
# leave open which rows go where.
EXTRA_JOBS = ["partition_sizes", "merchant_distinct_users_approx", "amount_percentiles_approx"]


def merchant_key_skew(spark: SparkSession, root: str, hot_share: float = 0.01) -> DataFrame:
    """Rows per merchant, their share of all rows, and whether the merchant is a hot key.

    Run before heavy per-merchant jobs to see which keys need salting or slicing; the total
    is a scalar subquery over the per-merchant counts.
    """
    raw = raw_transactions(spark, root)
    counts = raw.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("rows"))
    total = raw.select(F.count(F.lit(1))).scalar()
    share = F.col("rows") / total
    return counts.select("merchant_name", "rows", share.alias("share"), (share > hot_share).alias("hot"))


MERCHANT_KEY_SKEW_SQL = """WITH c AS (SELECT merchant_name, count(*)::BIGINT AS rows FROM card_txns GROUP BY 1)
SELECT merchant_name, rows, rows / (SELECT sum(rows) FROM c)::DOUBLE AS share,
  rows / (SELECT sum(rows) FROM c)::DOUBLE > 0.01 AS hot FROM c"""


def merchant_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's clean USD total per month with its change from the month before."""
    daily = tx.merchant_daily(clean_rows(spark, root, columns=_REPORT_COLUMNS))
    return tx.monthly_trend(tx.merchant_periods(daily))


MERCHANT_MONTHLY_TREND_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH}, {_CLEAN},
m AS (SELECT merchant_name, CAST(date_trunc('month', CAST(swipe_date AS DATE)) AS DATE) AS month_start,
        count(*)::BIGINT AS txn_count, CAST(sum(amount_usd) AS DECIMAL(38,2)) AS amount_usd
      FROM clean WHERE swipe_date IS NOT NULL GROUP BY ALL),
l AS (SELECT *, CASE WHEN lag(month_start) OVER w = month_start - INTERVAL 1 MONTH THEN lag(amount_usd) OVER w END
        AS prev_amount_usd FROM m WINDOW w AS (PARTITION BY merchant_name ORDER BY month_start))
SELECT merchant_name, month_start, txn_count, amount_usd, prev_amount_usd,
  CAST(amount_usd - prev_amount_usd AS DECIMAL(38,2)) AS change_usd,
  CASE WHEN prev_amount_usd <> 0 THEN CAST(amount_usd - prev_amount_usd AS DOUBLE) / abs(CAST(prev_amount_usd AS DOUBLE)) END
    AS change_ratio
FROM l"""


def card_velocity_flags(spark: SparkSession, root: str, swipes: int = 3, window_seconds: int = 600) -> DataFrame:
    """Distinct transactions that are at least the third swipe of their card within ten minutes."""
    rows = tx.enrich(raw_transactions(spark, root)).where(F.col("swipe_ts").isNotNull())
    return tx.velocity_flags(tx.distinct_by_offset(rows, ["user", "card", "swipe_ts", "amount_usd"]),
                             swipes, window_seconds)


CARD_VELOCITY_FLAGS_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH},
l AS (SELECT ingest_offset, "user", card, swipe_ts, amount_usd,
        lag(swipe_ts, 2) OVER (PARTITION BY "user", card ORDER BY swipe_ts, ingest_offset) AS burst_start
      FROM enriched WHERE swipe_ts IS NOT NULL)
SELECT * FROM l WHERE epoch_us(swipe_ts) - epoch_us(burst_start) <= 600000000"""
