"""The log monitor that runs without a break: every ten-second window is reported, idle ones too.

The report is a stored table to which each micro-batch adds its counts, so a message that
comes late, however late, corrects its window.  A window is due once a message has been read
that is later than its end by the lateness limit; each batch also adds zeros for the windows
that became due with it, which makes idle ones appear while the stream goes on.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowtally.operators import messages as msg
from flowtally.sinks.upsert import TotalsTable, UpsertTable
from flowtally.streaming.runner import start

LATENESS_SECONDS = 3 * 3600
COUNTS = ["info", "error", "debug", "other"]
# Micro-batches between snapshots of the stored report.
COMPACT_EVERY = 50


class LevelReport:
    """Log level counts for every window that starts in [``start``, ``end``), kept at ``path``."""

    def __init__(self, path: str, start: datetime, end: datetime, window_seconds: int = 10,
                 lateness_seconds: int = LATENESS_SECONDS):
        self.seconds, self.lateness = window_seconds, lateness_seconds
        self.first = -(-int(start.timestamp()) // window_seconds)
        self.stop = -(-int(end.timestamp()) // window_seconds)
        self.table = TotalsTable(f"{path}/report", ["window"], COMPACT_EVERY)
        self.due = UpsertTable(f"{path}/due", [])

    def idle(self, spark: SparkSession, first: int, stop: int) -> DataFrame:
        """Zeros for the windows numbered from ``first`` to before ``stop``."""
        zeros = [F.lit(0).cast("bigint").alias(name) for name in COUNTS]
        return spark.range(first, max(first, stop)).select(F.col("id").alias("window"), *zeros)

    def write_batch(self, logs: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: add the counts of decoded logs, and the windows now due.

        A batch that is repeated after a failure writes the same rows in the same place.
        """
        spark, at = logs.sparkSession, F.unix_seconds("event_ts")
        window = F.floor(at / self.seconds)
        inside = logs.where((window >= self.first) & (window < self.stop))
        counts = inside.groupBy(window.alias("window")).agg(*msg.level_counts(logs), F.max(at).alias("latest")).persist()
        try:
            latest = counts.agg(F.max("latest")).first()[0]
            before = self.due_before(spark, batch_id)
            due = before if latest is None else max(before, (latest - self.lateness) // self.seconds)
            idle = self.idle(spark, before, due)
            self.table.write_batch(counts.drop("latest").unionByName(idle), batch_id)
            self.due.write_batch(spark.range(due, due + 1).select(F.col("id").alias("due")), batch_id)
        finally:
            counts.unpersist()

    def due_before(self, spark: SparkSession, batch_id: int) -> int:
        """The first window that wasn't due yet before this batch."""
        earlier = self.due.version(spark, below=batch_id)
        return self.first if earlier is None else earlier.first()["due"]

    def close(self, spark: SparkSession) -> None:
        """Report the rest of the range, after the last message.  More messages may still follow."""
        self.table.compact(spark, extra=self.idle(spark, self.first, self.stop))

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored report: one row per reported window."""
        return self.table.read(spark, self.idle(spark, 0, 0).schema).select(
            F.timestamp_seconds(F.col("window") * self.seconds).alias("window_start"), *COUNTS)


def start_level_report(logs: DataFrame, report: LevelReport, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Keep ``report`` up to date with a stream of log messages; progress lives in ``checkpoint``."""
    decoded = msg.decode_logs(logs).where(F.col("event_ts").isNotNull()).select("event_ts", "log_level")
    return start(decoded.writeStream.foreachBatch(report.write_batch), checkpoint, available_now, processing_time)
