"""Decoding and shaping of the monitored message topics.

* ``app-logs``: key = service, a ``log_level`` header, JSON payload {service_name, message, timestamp}
* ``event``: key = event type, JSON payload {user_id, item_id, event_type, timestamp}
* ``network-status``: key = device, text payload ``device:status``

All functions work on batch tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions import messages as m
from flowtally.functions import timefields

LEVELS = ["INFO", "ERROR", "DEBUG"]
EVENT_TYPES = ["click", "view", "purchase"]


def decode_logs(logs: DataFrame) -> DataFrame:
    """Add service_name, message, timestamp, corrupt, log_level and event_ts."""
    parsed = m.parse_json("payload", m.LOG_PAYLOAD)
    ok = m.json_ok(parsed, "payload")
    out = logs.withColumn("_p", parsed).withColumns({
        "service_name": F.when(ok, F.col("_p.service_name")),
        "message": F.when(ok, F.col("_p.message")),
        "timestamp": F.when(ok, F.col("_p.timestamp")),
        "corrupt": F.when(~ok, F.col("payload")),
        "log_level": m.header_value("headers", "log_level"),
    }).drop("_p")
    return out.withColumn("event_ts", timefields.parse_iso_seconds("timestamp"))


def level_counts(logs: DataFrame) -> list:
    """info, error, debug and other counters for a grouped aggregation."""
    level = F.col("log_level")
    counts = [F.count_if(level == lv).alias(lv.lower()) for lv in LEVELS]
    known = F.coalesce(level.isin(*LEVELS), F.lit(False))
    return counts + [F.count_if(~known).alias("other")]


def error_patterns(logs: DataFrame) -> DataFrame:
    """Decoded ERROR-level messages grouped by what they say apart from numbers.

    Per ``pattern``: messages, distinct services, and the earliest and latest readable time.
    """
    errors = logs.where((F.col("log_level") == "ERROR") & F.col("message").isNotNull())
    return (errors.groupBy(m.message_pattern("message").alias("pattern"))
            .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("service_name").alias("services"),
                 F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen")))


def decode_events(events: DataFrame) -> DataFrame:
    """Add event_type, user_id, item_id (64-bit, quoted numbers allowed) and event_ts."""
    parsed = m.parse_json("payload", m.EVENT_PAYLOAD)
    ok = m.json_ok(parsed, "payload")
    out = events.withColumn("_p", parsed).withColumns({
        "event_type": F.when(ok, F.col("_p.event_type")),
        "user_id": m.lenient_bigint(F.when(ok, F.col("_p.user_id"))),
        "item_id": m.lenient_bigint(F.when(ok, F.col("_p.item_id"))),
        "event_ts": timefields.parse_iso_seconds(F.when(ok, F.col("_p.timestamp"))),
    }).drop("_p")
    return out


def event_type_counts() -> list:
    t = F.col("event_type")
    counts = [F.count_if(t == e).alias(e) for e in EVENT_TYPES]
    known = F.coalesce(t.isin(*EVENT_TYPES), F.lit(False))
    return counts + [F.count_if(~known).alias("other")]


def decode_status(status: DataFrame) -> DataFrame:
    """Add device_name, status and valid from the ``device:status`` payload."""
    device, st, valid = m.split_status("payload")
    return status.withColumns({"device_name": device, "status": st, "valid": valid})


def route_partition(event_type, key, partitions: int = 3):
    """click -> 0, view -> 1, purchase -> 2; any other type -> a stable hash of ``key``."""
    fixed = F.when(event_type == "click", 0).when(event_type == "view", 1).when(event_type == "purchase", 2)
    spread = F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
    return F.coalesce(fixed, spread).cast("int")


def envelope(df: DataFrame, topic: str, offset: str, partition: str, key: str,
             headers: str | None = None) -> DataFrame:
    """The common message envelope of the three topics."""
    return df.select(
        F.lit(topic).alias("topic"), F.col(offset).alias("msg_offset"),
        F.col(partition).cast("int").alias("msg_partition"), F.col(key).alias("msg_key"),
        F.col("payload").alias("value"),
        (F.col(headers) if headers else F.lit(None).cast(m.HEADERS)).alias("headers"),
        F.col("broker_ts"))


def publish_logs(decoded: DataFrame) -> DataFrame:
    """Keyed log messages: key = service, JSON body without the level, level in a header."""
    kept = decoded.where(F.col("service_name").isNotNull() & F.col("log_level").isNotNull())
    body = F.to_json(F.struct("service_name", "message", "timestamp"), {"ignoreNullFields": "false"})
    header = F.array(F.struct(F.lit("log_level").alias("key"), F.encode("log_level", "UTF-8").alias("value")))
    return kept.select(F.col("log_offset").alias("source_offset"),
                       F.encode("service_name", "UTF-8").alias("key"),
                       F.encode(body, "UTF-8").alias("value"),
                       header.alias("headers"))
