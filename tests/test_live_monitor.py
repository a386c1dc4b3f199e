"""The log monitor while its stream goes on.  All messages are made up."""

import json
from datetime import datetime, timezone

import pytest

from flowtally.functions import messages as m
from flowtally.session import work_dir
from flowtally.streaming.live import LevelReport

START, END = (datetime(2024, 12, 1, hour, tzinfo=timezone.utc) for hour in (10, 16))


def logs(spark, rows):
    data = [(i, 0, "svc", [("log_level", level.encode())],
             json.dumps({"service_name": "svc", "message": "m", "timestamp": f"2024-12-01T{at}"}), START) for i, level, at in rows]
    return spark.createDataFrame(data, f"log_offset bigint, log_partition int, service string, "
                                       f"headers {m.HEADERS.simpleString()}, payload string, broker_ts timestamp")


def seen(report, spark):
    rows = report.read(spark).selectExpr("date_format(window_start, 'HH:mm:ss')", "info", "error", "debug", "other").collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r[1:]) for r in rows}


def test_a_repeated_batch_is_counted_once(spark):
    report = LevelReport(work_dir(spark, "live-test"), START, END)
    report.table.compact_every = 1
    batch = logs(spark, [(1, "INFO", "10:00:05"), (2, "INFO", "13:00:20")]).selectExpr(
        "to_timestamp(get_json_object(payload, '$.timestamp')) AS event_ts", "'INFO' AS log_level")
    for number in (0, 1, 1, 1):
        report.write_batch(batch, number)
    assert seen(report, spark) == {"10:00:00": (2, 0, 0, 0), "10:00:10": (0,) * 4, "13:00:20": (2, 0, 0, 0)}


def test_a_stream_without_messages_reports_idle_windows(spark):
    report = LevelReport(work_dir(spark, "live-test"), START, END)
    report.close(spark)
    assert len(seen(report, spark)) == 6 * 360
