"""Card transactions: de-duplication, enrichment, cleaning and merchant reports.

The raw table holds one row per broker message with the producer's fifteen text fields.
Every step here is a DataFrame -> DataFrame function that works on a batch table and on a
streaming DataFrame alike (except where noted).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.functions import money, timefields
from flowtally.functions.messages import json_ok, parse_json
from flowtally.operators import sequences

# The producer's fifteen CSV fields, in its order, with our column names.
WIRE_FIELDS = [
    ("User", "user"), ("Card", "card"), ("Year", "year"), ("Month", "month"), ("Day", "day"),
    ("Time", "time"), ("Amount", "amount"), ("Use Chip", "use_chip"),
    ("Merchant Name", "merchant_name"), ("Merchant City", "merchant_city"),
    ("Merchant State", "merchant_state"), ("Zip", "zip"), ("MCC", "mcc"),
    ("Errors?", "errors"), ("Is Fraud?", "is_fraud"),
]
TEXT_COLUMNS = [name for _, name in WIRE_FIELDS]
WIRE_SCHEMA = T.StructType([T.StructField(wire, T.StringType()) for wire, _ in WIRE_FIELDS])

RAW_COLUMNS = ["ingest_offset", "ingest_partition", "ingest_ts", *TEXT_COLUMNS]

ENRICHED_COLUMNS = [
    "ingest_offset", "swipe_ts", "user", "card", "swipe_date", "year", "month", "day", "hour",
    "time", "amount_usd", "amount_vnd", "use_chip", "merchant_name", "merchant_city",
    "merchant_state", "zip", "mcc", "errors", "is_fraud", "transaction_type",
]

ENRICHED_SCHEMA = T.StructType([
    T.StructField("ingest_offset", T.LongType()),
    T.StructField("swipe_ts", T.TimestampType()),
    T.StructField("user", T.StringType()),
    T.StructField("card", T.StringType()),
    T.StructField("swipe_date", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("amount_usd", T.DecimalType(18, 2)),
    T.StructField("amount_vnd", T.DecimalType(38, 2)),
    T.StructField("use_chip", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("mcc", T.StringType()),
    T.StructField("errors", T.StringType()),
    T.StructField("is_fraud", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
])


# ---------------------------------------------------------------- messages in and out

def dedup_messages(raw: DataFrame, lateness: str | None = None) -> DataFrame:
    """Keep one row per message, known by its partition and offset; replays are exact copies.

    On a stream, ``lateness`` is the longest time between the processing of a message and of
    its replay: a copy that comes later is kept again.  The watermark that bounds the state is
    on the processing time, so no message is dropped for arriving late or out of order.
    """
    if raw.isStreaming:
        return (raw.withColumn("_processed_at", F.current_timestamp())
                .withWatermark("_processed_at", lateness or "1 hour")
                .dropDuplicatesWithinWatermark(["ingest_partition", "ingest_offset"]).drop("_processed_at"))
    return raw.distinct()


def distinct_by_offset(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``ingest_offset`` of a batch table, keeping ``columns``.

    Replayed copies are equal in every field, and every derived column is a function of the
    row, so a whole-row ``distinct`` over the offset and the needed columns leaves exactly one
    row per message.  Applied after a job's filters and projections, it shuffles only those
    columns of the surviving rows, as a hash aggregation combined map-side.
    """
    return rows.select("ingest_offset", *[c for c in columns if c != "ingest_offset"]).distinct()


def encode_messages(raw: DataFrame) -> DataFrame:
    """One keyless UTF-8 JSON message per row with the producer's fifteen field names.

    Null fields are written as JSON ``null`` so that decoding gives every field back.
    """
    fields = [F.col(name).alias(wire) for wire, name in WIRE_FIELDS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return raw.select(F.col("ingest_offset").alias("source_offset"),
                      F.lit(None).cast("binary").alias("key"),
                      F.encode(value, "UTF-8").alias("value"))


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Decode JSON message values with the fifteen-field text schema into our column names.

    A value that is not exactly one JSON object has null fields and its text in
    ``corrupt_record``, which is null for all other messages.
    """
    keep = [c for c in messages.columns if c != value and c != "key"]
    text = F.col(value).cast("string")
    parsed = messages.select(*keep, text.alias("_text"), parse_json(text, WIRE_SCHEMA).alias("_parsed"))
    valid = json_ok(F.col("_parsed"), "_text")
    return parsed.select(*keep, *[F.when(valid, F.col("_parsed")[wire]).alias(name) for wire, name in WIRE_FIELDS],
                         F.when(~valid, F.col("_text")).alias("corrupt_record"))


# ---------------------------------------------------------------- enrichment

def enrich(raw: DataFrame, rate=money.FALLBACK_RATE, keep: list[str] | None = None) -> DataFrame:
    """Typed columns from the text fields; one row out per row in, nothing dropped.

    swipe_ts/swipe_date come from the padded date and ``HH:mm`` time, hour from the time text
    alone, amount_usd from the amount text, amount_vnd = amount_usd * rate, and
    transaction_type from the sign.  Needs a UTC session.
    """
    out = raw.withColumns({
        "swipe_ts": timefields.swipe_timestamp(),
        "hour": timefields.hour_of_time("time"),
        "amount_usd": money.parse_usd("amount"),
    }).withColumns({
        "swipe_date": timefields.date_text("swipe_ts"),
        "amount_vnd": money.to_vnd("amount_usd", rate),
        "transaction_type": money.classify_sign("amount_usd"),
    })
    return out.select(*ENRICHED_COLUMNS, *(keep or []))


def is_clean(errors: Column | str = "errors", is_fraud: Column | str = "is_fraud",
             fraud_marker: str = "yes") -> Column:
    """No error reason (null or blank) and not marked as fraud (trimmed, any case)."""
    e = F.col(errors) if isinstance(errors, str) else errors
    f = F.col(is_fraud) if isinstance(is_fraud, str) else is_fraud
    no_error = e.isNull() | e.rlike(r"^\s*$")
    not_fraud = f.isNull() | (F.lower(F.trim(f)) != F.lit(fraud_marker.lower()))
    return no_error & not_fraud


def is_fraud(is_fraud_col: Column | str = "is_fraud") -> Column:
    f = F.col(is_fraud_col) if isinstance(is_fraud_col, str) else is_fraud_col
    return F.lower(F.trim(f)) == F.lit("yes")


def clean(enriched: DataFrame) -> DataFrame:
    """Drop errored and fraudulent transactions."""
    return enriched.where(is_clean())


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: sorted ``bad_amount`` / ``bad_time`` labels (empty when valid)."""
    reasons = F.array_compact(F.array(
        F.when(F.col("amount_usd").isNull(), F.lit("bad_amount")),
        F.when(F.col("swipe_ts").isNull(), F.lit("bad_time")),
    ))
    return df.withColumn("reasons", reasons)


def write_split(rows: DataFrame, path: str) -> None:
    """Write rows with ``reasons`` to ``outcome=valid`` and ``outcome=quarantine`` in one pass."""
    outcome = F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("valid"))
    rows.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_outcome(spark, path: str, schema: T.StructType, outcome: str) -> DataFrame:
    """Rows of one outcome (``valid`` or ``quarantine``); only that folder is read."""
    full = T.StructType(list(schema.fields) + [T.StructField("outcome", T.StringType())])
    return spark.read.schema(full).parquet(path).where(F.col("outcome") == outcome).drop("outcome")


# ---------------------------------------------------------------- reports

def _sum38(c: str) -> Column:
    return F.sum(c).cast("decimal(38,2)")


def merchant_daily(clean_rows: DataFrame) -> DataFrame:
    """Per merchant (as given) and swipe day: counts by type and USD/VND totals."""
    return (clean_rows.where(F.col("swipe_date").isNotNull())
            .groupBy("merchant_name", F.to_date("swipe_date").alias("swipe_date"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count_if(F.col("transaction_type") == "Credit").alias("credit_count"),
                 F.count_if(F.col("transaction_type") == "Debit").alias("debit_count"),
                 _sum38("amount_usd").alias("amount_usd"),
                 _sum38("amount_vnd").alias("amount_vnd")))


def merchant_periods(daily: DataFrame) -> DataFrame:
    """Roll the daily report up to day, month and year rows in one aggregation.

    Each daily row is fanned out to its three periods and summed again, so the raw rows are
    aggregated once and only the (much smaller) daily table is shuffled a second time.
    """
    d = F.col("swipe_date")
    grains = F.array(
        F.struct(F.lit("day").alias("grain"), d.alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc(d, "month").alias("period_start")),
        F.struct(F.lit("year").alias("grain"), F.trunc(d, "year").alias("period_start")),
    )
    fanned = daily.select("merchant_name", "txn_count", "amount_usd", "amount_vnd",
                          F.inline(grains))
    return (fanned.groupBy("grain", "merchant_name", "period_start")
            .agg(F.sum("txn_count").cast("bigint").alias("txn_count"),
                 _sum38("amount_usd").alias("amount_usd"),
                 _sum38("amount_vnd").alias("amount_vnd")))


def type_summary(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("transaction_type")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count_if(F.col("amount_usd").isNull()).alias("null_amounts"),
                 _sum38("amount_usd").alias("amount_usd")))


def error_reasons(rows: DataFrame) -> DataFrame:
    """One row per error reason; a row with several comma-separated reasons counts for each."""
    pieces = F.filter(F.transform(F.split(F.col("errors"), ","), lambda p: F.trim(p)), lambda p: p != "")
    exploded = rows.select("amount_usd", F.explode(F.array_distinct(pieces)).alias("reason"))
    return (exploded.groupBy("reason")
            .agg(F.count(F.lit(1)).alias("txns"), _sum38("amount_usd").alias("amount_usd")))


def fraud_by_mcc(rows: DataFrame) -> DataFrame:
    labelled = F.count_if(F.col("is_fraud").isNotNull())
    frauds = F.count_if(is_fraud())
    return (rows.groupBy("mcc")
            .agg(F.count(F.lit(1)).alias("txns"), labelled.alias("labelled"), frauds.alias("frauds"))
            .withColumn("fraud_rate", F.when(F.col("labelled") > 0,
                                             F.col("frauds") / F.col("labelled"))))


def hourly_profile(clean_rows: DataFrame) -> DataFrame:
    return (clean_rows.where(F.col("hour").isNotNull())
            .groupBy("hour", "use_chip")
            .agg(F.count(F.lit(1)).alias("txns"), _sum38("amount_usd").alias("amount_usd"),
                 F.avg(F.col("amount_usd").cast("double")).alias("avg_usd")))


def state_monthly(clean_rows: DataFrame) -> DataFrame:
    """Per region (state, or ONLINE for online sales) and swipe month."""
    region = F.when(F.col("merchant_city") == "ONLINE", F.lit("ONLINE")).otherwise(F.col("merchant_state"))
    return (clean_rows.where(F.col("swipe_date").isNotNull())
            .groupBy(region.alias("region"), F.trunc(F.to_date("swipe_date"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.count_distinct("merchant_name").alias("merchants"),
                 _sum38("amount_usd").alias("amount_usd")))


def top_spenders(clean_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the highest total amount (refunds negative); ties by user text."""
    spend = (clean_rows.where(F.col("user").isNotNull())
             .groupBy("user")
             .agg(_sum38("amount_usd").alias("spend"),
                  F.count(F.lit(1)).alias("txns")))
    top = spend.orderBy(F.desc("spend"), F.asc("user")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("spend"), F.asc("user"))).cast("int"))


def late_arrivals(rows: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    delay = timefields.whole_seconds_between("ingest_ts", "swipe_ts")
    late = F.col("ingest_ts") > F.col("swipe_ts") + F.make_dt_interval(secs=F.lit(threshold_seconds))
    return (rows.groupBy(F.to_date("ingest_ts").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("swipe_ts").isNull()).alias("no_swipe_time"),
                 F.count_if(late).alias("late"),
                 F.max(delay).alias("max_delay_seconds")))


def user_cards(raw: DataFrame) -> DataFrame:
    """Per user: sorted distinct cards and category codes, and distinct messages.

    Copies of a message are removed first (one row per offset), then one aggregation
    collects the sets; each set is bounded by its domain (card indexes, four-digit codes),
    and partial sets are merged map-side, so a very active user costs no more memory.
    """
    messages = distinct_by_offset(raw.where(F.col("user").isNotNull()), ["user", "card", "mcc"])
    return (messages.groupBy("user")
            .agg(F.sort_array(F.collect_set("card")).alias("cards"),
                 F.sort_array(F.collect_set("mcc")).alias("mccs"),
                 F.count(F.lit(1)).alias("txns")))


def spend_anomalies(rows: DataFrame, threshold: float = 3.0, salts: int = 16) -> DataFrame:
    """Rows whose amount is more than ``threshold`` population deviations from the user's mean.

    Per-user statistics come from a partial aggregation.  To join them back, each user's rows
    are dealt over ``salts`` groups by their offset and the statistics repeated for each
    group, so a very active user is spread over as many tasks.
    """
    priced = rows.where(F.col("amount_usd").isNotNull() & F.col("user").isNotNull())
    amount = F.col("amount_usd").cast("double")
    stats = priced.groupBy("user").agg(F.avg(amount).alias("user_mean"),
                                       F.stddev_pop(amount).alias("user_std"))
    z = F.when(F.col("user_std") != 0, (amount - F.col("user_mean")) / F.col("user_std"))
    salted = priced.withColumn("_salt", F.pmod(F.hash("ingest_offset"), F.lit(salts)))
    per_salt = stats.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (salted.join(per_salt, ["user", "_salt"]).withColumn("z", z)
            .where(F.abs(F.col("z")) > threshold)
            .select("ingest_offset", "user", "amount_usd", "user_mean", "user_std", "z"))


def card_running_totals(rows: DataFrame) -> DataFrame:
    """Running USD total and position per (user, card) in swipe order, skew-safe."""
    keys = ["user", "card"]
    order = [F.col("swipe_ts"), F.col("ingest_offset")]
    sliced = sequences.slice_by_range(rows, keys, order)
    out = sequences.running_total(sliced, keys, order, "amount_usd", "running_usd", "seq",
                                  total_type="decimal(38,2)")
    return out.select("ingest_offset", "user", "card", "swipe_ts", "amount_usd", "seq", "running_usd")


def monthly_trend(periods: DataFrame) -> DataFrame:
    """Month-over-month change of each merchant's clean USD total.

    Works on the month rows of the period report, so the per-merchant window holds one row
    per month however many transactions a merchant has.  The change is null when the
    merchant has no row for the calendar month before.
    """
    months = periods.where(F.col("grain") == "month").select(
        "merchant_name", F.col("period_start").alias("month_start"), "txn_count", "amount_usd")
    w = Window.partitionBy("merchant_name").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_amount = F.when(prev_month == F.add_months("month_start", -1), F.lag("amount_usd").over(w))
    change = (F.col("amount_usd") - F.col("prev_amount_usd")).cast("decimal(38,2)")
    return (months.withColumn("prev_amount_usd", prev_amount)
            .withColumn("change_usd", change)
            .withColumn("change_ratio", F.when(F.col("prev_amount_usd") != 0,
                                               F.col("change_usd").cast("double") /
                                               F.abs(F.col("prev_amount_usd")).cast("double"))))


def velocity_flags(rows: DataFrame, swipes: int = 3, window_seconds: int = 600) -> DataFrame:
    """Transactions that are at least the ``swipes``-th swipe of their card (user and card)
    within ``window_seconds`` ending at them, a common sign of a stolen card being tested.

    The swipe ``swipes - 1`` rows earlier comes from a skew-safe ordered scan, so a card with
    a very large share of the rows is still spread over many tasks.
    """
    keys = ["user", "card"]
    order = [F.col("swipe_ts"), F.col("ingest_offset")]
    sliced = sequences.slice_by_range(rows, keys, order)
    earlier = sequences.previous_values(sliced, keys, order, {"swipe_ts": "burst_start"}, back=swipes - 1)
    within = F.unix_micros("swipe_ts") - F.unix_micros("burst_start") <= F.lit(window_seconds * 1_000_000)
    return earlier.where(within).select("ingest_offset", "user", "card", "swipe_ts", "amount_usd", "burst_start")
