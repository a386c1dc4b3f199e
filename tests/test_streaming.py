"""Streams fed in several pieces: restarts, late rows, rejects, retries and failed sends."""

import json
import os
import uuid
from datetime import datetime, timezone

import pytest

from flowtally.functions import messages as m
from flowtally.operators import transactions as tx
from flowtally.session import work_dir
from flowtally.sinks.upsert import UpsertTable

UTC = timezone.utc
RAW_SCHEMA = ("ingest_offset bigint, ingest_partition int, ingest_ts timestamp, user string, card string, "
              "year string, month string, day string, time string, amount string, use_chip string, "
              "merchant_name string, merchant_city string, merchant_state string, zip string, mcc string, "
              "errors string, is_fraud string")


def txn(offset, ts, amount="$10.00", day="1", time="10:00", merchant="m1", errors=None, fraud="No", zip_="00042"):
    """A card transaction message made up for the test."""
    return (offset, 0, ts, "7", "0", "2024", "3", day, time, amount, "Chip Transaction", merchant, "City",
            "CA", zip_, "5411", errors, fraud)


@pytest.fixture()
def work(spark):
    return work_dir(spark, "stream-test")


def _logs(spark, rows):
    # Log messages made up for the test.
    data = [(i, 0, "svc", [("log_level", lvl.encode())],
             json.dumps({"service_name": "svc", "message": "m", "timestamp": ts}), datetime.now(UTC))
            for i, (lvl, ts) in rows]
    return spark.createDataFrame(data, f"log_offset bigint, log_partition int, service string, "
                                       f"headers {m.HEADERS.simpleString()}, payload string, broker_ts timestamp")


def test_upsert_batch_retry_is_idempotent(spark, work):
    table = UpsertTable(f"{work}/t", ["k"])
    df = spark.createDataFrame([("x", 1)], "k string, v int")
    table.write_batch(df, 0)
    table.write_batch(spark.createDataFrame([("x", 2)], "k string, v int"), 1)
    table.write_batch(spark.createDataFrame([("x", 2)], "k string, v int"), 1)
    assert [tuple(r) for r in table.read(spark).collect()] == [("x", 2)]


def test_upsert_compaction_keeps_content(spark, work):
    table = UpsertTable(f"{work}/c", ["k"])
    table.write_batch(spark.createDataFrame([("x", 1), ("y", 1)], "k string, v int"), 0)
    table.write_batch(spark.createDataFrame([("x", 2)], "k string, v int"), 1)
    assert table.compact(spark) == 1
    table.write_batch(spark.createDataFrame([("y", 3), ("z", 1)], "k string, v int"), 2)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("x", 2), ("y", 3), ("z", 1)]
    auto = UpsertTable(f"{work}/auto", ["k"], compact_every=2)
    for i in range(5):
        auto.write_batch(spark.createDataFrame([("x", i)], "k string, v int"), i)
    assert [tuple(r) for r in auto.read(spark).collect()] == [("x", 4)]
    assert os.path.isdir(f"{work}/auto/snapshots/upto=4")
