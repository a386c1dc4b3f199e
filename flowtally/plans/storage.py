"""Storage jobs: Parquet layout by swipe date and typed reads of the ingested CSV folder."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.operators import transactions as tx
from flowtally.plans.streams import _stream
from flowtally.plans.transactions import _ALL_SRC, _DISTINCT_SRC, _ENRICH, raw_transactions
from flowtally.session import work_dir
from flowtally.sinks.files import read_csv_folder
from flowtally.streaming import ingest
from flowtally.streaming.runner import run_available

ROUNDTRIP_COLUMNS = ["ingest_offset", "swipe_ts", "swipe_date", "amount_usd", "transaction_type",
                     "merchant_name", "zip"]


def write_by_date(df, path: str) -> None:
    """Parquet laid out in one folder per swipe_date (null dates in the default partition).

    Rows are gathered by date, and a date with many rows is split over several tasks and files.
    """
    df.hint("rebalance", "swipe_date").write.mode("overwrite").partitionBy("swipe_date").parquet(path)


def read_by_date(spark, path: str, schema: T.StructType, date: str | None = None):
    """Read the layout back with its declared schema; a date reads only that folder."""
    df = spark.read.schema(schema).parquet(path)
    return df.where(F.col("swipe_date") == date) if date else df


def parquet_roundtrip(spark, root):
    """Enriched rows written as Parquet in one folder per swipe date and read back unchanged."""
    rows = tx.enrich(raw_transactions(spark, root)).select(*ROUNDTRIP_COLUMNS)
    path = work_dir(spark, "by-date") + "/table"
    write_by_date(rows, path)
    schema = T.StructType([f for f in rows.schema.fields if f.name != "swipe_date"] +
                          [rows.schema["swipe_date"]])
    return read_by_date(spark, path, schema).select(*ROUNDTRIP_COLUMNS)


PARQUET_ROUNDTRIP_SQL = f"""WITH {_ALL_SRC}, {_ENRICH}
SELECT ingest_offset, swipe_ts, swipe_date, amount_usd, transaction_type, merchant_name, zip FROM enriched"""


def csv_directory_scan(spark, root):
    """Ingest the transaction stream into a CSV folder, then read every committed file typed."""
    work = work_dir(spark, "ingest")
    run_available(ingest.start_ingest(_stream(spark, root, "card_txns"), f"{work}/rows", f"{work}/checkpoint"))
    scanned = read_csv_folder(spark, f"{work}/rows", tx.ENRICHED_SCHEMA)
    return scanned.select("ingest_offset", "swipe_ts", "hour", "amount_usd", "amount_vnd", "zip", "user")


CSV_DIRECTORY_SCAN_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH}
SELECT ingest_offset, swipe_ts, hour, amount_usd, amount_vnd, zip, "user" FROM enriched"""
