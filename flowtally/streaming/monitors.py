"""Stream monitors: windowed counts, latest device status, running sums and error routing.

Windows are epoch-aligned and half-open on the payload's event time.  Aggregations run in
update mode and land in an ``UpsertTable``: every micro-batch stores the windows or keys it
changed, so the stored table always holds complete counts, including windows that the
watermark has not closed yet.  The watermark bounds the state: events more than the
lateness limit behind the newest event seen are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions import tokens as tk
from flowtally.operators import messages as msg
from flowtally.sinks.upsert import UpsertTable
from flowtally.streaming.runner import start

LATENESS = "3 hours"


def log_level_counts(logs: DataFrame, window: str = "10 seconds", lateness: str = LATENESS) -> DataFrame:
    decoded = msg.decode_logs(logs).where(F.col("event_ts").isNotNull())
    return (decoded.withWatermark("event_ts", lateness)
            .groupBy(F.window("event_ts", window).alias("w"))
            .agg(*msg.level_counts(decoded))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "info", "error", "debug", "other"))


def event_type_counts(events: DataFrame, window: str = "60 seconds", lateness: str = LATENESS) -> DataFrame:
    decoded = msg.decode_events(events).where(F.col("event_ts").isNotNull())
    return (decoded.withWatermark("event_ts", lateness)
            .groupBy(F.window("event_ts", window).alias("w"))
            .agg(*msg.event_type_counts())
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "click", "view", "purchase", "other"))


def sliding_user_counts(events: DataFrame, window: str = "5 minutes", slide: str = "1 minute",
                        lateness: str = LATENESS) -> DataFrame:
    """Events and purchases per sliding window and user; ``sliding_totals`` sums them up.

    Streaming aggregation has no exact distinct count.  A row for each user keeps the state of
    a busy window in many small values, where a set of users would be a single large one.
    """
    decoded = msg.decode_events(events).where(F.col("event_ts").isNotNull())
    return (decoded.withWatermark("event_ts", lateness)
            .groupBy(F.window("event_ts", window, slide).alias("w"), "user_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchases"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "user_id", "events", "purchases"))


def sliding_totals(user_counts: DataFrame) -> DataFrame:
    """Events, purchases and distinct users per window from its users' counts."""
    return (user_counts.groupBy("window_start", "window_end")
            .agg(F.sum("events").alias("events"), F.sum("purchases").alias("purchases"),
                 F.count("user_id").alias("users")))


def latest_status(status: DataFrame) -> DataFrame:
    """Per device: status of its valid message with the largest offset, that offset, and count."""
    valid = msg.decode_status(status).where("valid")
    return (valid.groupBy(F.col("device_name").alias("device"))
            .agg(F.max_by("status", "status_offset").alias("status"),
                 F.max("status_offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("updates")))


def rejected_status(status: DataFrame) -> DataFrame:
    return msg.decode_status(status).where(~F.col("valid")).select(
        "status_offset", "status_partition", "device", "payload", "broker_ts")


def running_sum(lines: DataFrame) -> DataFrame:
    """Total and count of all integer tokens seen so far (one row)."""
    toks = lines.select(F.explode(tk.whitespace_tokens("line")).alias("token"))
    values = toks.select(tk.lenient_int("token").alias("value")).where(F.col("value").isNotNull())
    return values.agg(F.sum(F.col("value").cast("bigint")).alias("total_sum"),
                      F.count(F.lit(1)).alias("tokens"))


def start_upsert(aggregated: DataFrame, table: UpsertTable, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = aggregated.writeStream.outputMode("update").foreachBatch(table.write_batch)
    return start(writer, checkpoint, available_now, processing_time)


def start_append(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 available_now: bool = True, processing_time: str | None = None,
                 options: dict | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).options(**(options or {})).option("path", path).outputMode("append")
    return start(writer, checkpoint, available_now, processing_time)


def start_complete_snapshot(aggregated: DataFrame, table: UpsertTable, checkpoint: str,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Complete mode: each batch stores the whole (small) result as a new version.

    Readers keep the version before until the new one is written.
    """
    writer = aggregated.writeStream.outputMode("complete").foreachBatch(table.write_batch)
    return start(writer, checkpoint, available_now, processing_time)


class ErrorLog:
    """Raw payloads of ERROR-level log messages, one per line, in a text folder.

    Each micro-batch writes its lines under ``batch=<n>`` (overwritten if the batch is
    retried), and an index of ``(log_offset, payload)`` beside them, so lines are written
    once each, also across restarts from the checkpoint.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        errors = batch.select("log_offset", "payload").persist()
        errors.select("payload").write.mode("overwrite").text(f"{self.path}/lines/batch={int(batch_id)}")
        errors.write.mode("overwrite").parquet(f"{self.path}/index/batch={int(batch_id)}")
        errors.unpersist()

    def lines(self, spark):
        return spark.read.text(f"{self.path}/lines")

    def index(self, spark):
        return spark.read.parquet(f"{self.path}/index").drop("batch")


def error_messages(logs: DataFrame) -> DataFrame:
    decoded = msg.decode_logs(logs)
    return decoded.where((F.col("log_level") == "ERROR") & F.col("payload").isNotNull())


def start_error_log(logs: DataFrame, log: ErrorLog, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    writer = error_messages(logs).writeStream.foreachBatch(log.write_batch)
    return start(writer, checkpoint, available_now, processing_time)


def report_lines(counts: DataFrame) -> DataFrame:
    """A title line and one ``name: count`` line per event type for each window."""
    title = F.format_string("Events from %s to %s",
                            F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"),
                            F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"))
    lines = F.array(
        F.struct(F.lit(0).alias("line_no"), title.alias("line")),
        *[F.struct(F.lit(i + 1).alias("line_no"),
                   F.concat(F.lit(f"{name}: "), F.col(name).cast("string")).alias("line"))
          for i, name in enumerate(["click", "view", "purchase", "other"])])
    return counts.select("window_start", F.inline(lines))
