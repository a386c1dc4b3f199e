"""Declared schemas of the stored message tables, used for every stream read.

Streams never infer: a file with different columns or types fails instead of silently
changing the query.
"""

from __future__ import annotations

from pyspark.sql import types as T

from flowtally.functions.messages import HEADERS
from flowtally.operators.transactions import TEXT_COLUMNS

CARD_TXNS = T.StructType(
    [T.StructField("ingest_offset", T.LongType()), T.StructField("ingest_partition", T.IntegerType()),
     T.StructField("ingest_ts", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS])

APP_LOGS = T.StructType([
    T.StructField("log_offset", T.LongType()), T.StructField("log_partition", T.IntegerType()),
    T.StructField("service", T.StringType()), T.StructField("headers", HEADERS),
    T.StructField("payload", T.StringType()), T.StructField("broker_ts", T.TimestampType())])

USER_ACTIONS = T.StructType([
    T.StructField("event_offset", T.LongType()), T.StructField("event_partition", T.IntegerType()),
    T.StructField("event_key", T.StringType()), T.StructField("payload", T.StringType()),
    T.StructField("broker_ts", T.TimestampType())])

DEVICE_STATUS = T.StructType([
    T.StructField("status_offset", T.LongType()), T.StructField("status_partition", T.IntegerType()),
    T.StructField("device", T.StringType()), T.StructField("payload", T.StringType()),
    T.StructField("broker_ts", T.TimestampType())])

NUMBER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType())])

BY_TABLE = {"card_txns": CARD_TXNS, "app_logs": APP_LOGS, "user_actions": USER_ACTIONS,
            "device_status": DEVICE_STATUS, "number_lines": NUMBER_LINES}
