"""The merchant daily report maintained from the transaction stream.

Rows are de-duplicated, enriched and cleaned as in the batch report, then aggregated per
merchant, UTC swipe day and marked day in update mode.  The mark is the earlier of swipe time
and arrival: a swipe dated ahead can't push the watermark past the rows still to come.  Rows
up to the lateness limit behind still update their day; reading adds up the marked days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions import money
from flowtally.operators import transactions as tx
from flowtally.sinks.upsert import UpsertTable, fold_versions
from flowtally.streaming.runner import start

REPORT_KEYS = ["merchant_name", "swipe_date", "marked_day"]
TOTALS = ["txn_count", "credit_count", "debit_count", "amount_usd", "amount_vnd"]
LATENESS = "11 days"
# Micro-batches between snapshots of the stored report.
COMPACT_EVERY = 50


def merchant_daily_stream(messages: DataFrame, rate=money.FALLBACK_RATE, lateness: str = LATENESS) -> DataFrame:
    """One watermark, on the earlier of swipe time and arrival: it expires both the de-duplication state (replayed
    copies are identical, so they share the mark) and the per-day aggregation state."""
    rows = tx.clean(tx.enrich(messages, rate, keep=["ingest_partition", "ingest_ts"]))
    rows = rows.where(F.col("swipe_ts").isNotNull()).withColumn("mark", F.least("swipe_ts", "ingest_ts"))
    return (rows.withWatermark("mark", lateness)
            .dropDuplicatesWithinWatermark(["ingest_partition", "ingest_offset"])
            .groupBy("merchant_name", F.to_date("swipe_ts").alias("swipe_date"), F.window("mark", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count_if(F.col("transaction_type") == "Credit").alias("credit_count"),
                 F.count_if(F.col("transaction_type") == "Debit").alias("debit_count"),
                 F.sum("amount_usd").cast("decimal(38,2)").alias("amount_usd"),
                 F.sum("amount_vnd").cast("decimal(38,2)").alias("amount_vnd"))
            .select("merchant_name", "swipe_date", F.to_date(F.col("w.start")).alias("marked_day"), *TOTALS))


def merchant_daily_totals(stored: DataFrame) -> DataFrame:
    """The report as read from its table: one row per merchant and swipe day."""
    kinds = dict(stored.dtypes)
    return stored.groupBy("merchant_name", "swipe_date").agg(
        *(F.sum(name).cast(kinds[name]).alias(name) for name in TOTALS))


def start_merchant_daily(messages: DataFrame, report: UpsertTable, checkpoint: str,
                         rate=money.FALLBACK_RATE, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    writer = merchant_daily_stream(messages, rate).writeStream.outputMode("update").foreachBatch(report.write_batch)
    return start(writer, checkpoint, available_now, processing_time)


class ReportMismatch(RuntimeError):
    """A stored report that isn't what the transactions give."""


def check_same_rows(found: DataFrame, expected: DataFrame, shown: int = 5) -> None:
    """Raise ``ReportMismatch`` unless both tables hold the same rows, equally often."""
    columns = expected.columns
    sides = found.select(*columns, F.lit(1).alias("_side")).union(expected.select(*columns, F.lit(-1).alias("_side")))
    wrong = sides.groupBy(*columns).agg(F.sum("_side").alias("_side")).where("_side != 0").limit(shown).collect()
    if wrong:
        lines = [f"{'unexpected' if row['_side'] > 0 else 'missing'}: {row.asDict()}" for row in wrong]
        raise ReportMismatch("the stored report differs from the batch report\n" + "\n".join(lines))


def compact_versions(versions: DataFrame, expected: DataFrame, path: str, version: str = "version") -> DataFrame:
    """Fold all versions of the merchant report into one snapshot at ``path`` and check it.

    ``versions`` has the report's columns and the number of the version; a key is in every
    version in which it changed.  The snapshot also says in how many versions a key occurs and
    which is the latest.  It is compared with ``expected``, the report made from the transactions, after it was written.
    """
    snapshot = fold_versions(versions, ["merchant_name", "swipe_date"], version)
    snapshot.write.parquet(path)
    stored = versions.sparkSession.read.parquet(path)
    check_same_rows(stored, expected)
    return stored
