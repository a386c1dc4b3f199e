"""Broker topics through Spark's Kafka source and sink.

The connector jar must be on the cluster's classpath.  Messages arrive in Spark's envelope
``key, value, topic, partition, offset, timestamp, timestampType[, headers]``; every job in
this library takes such envelope DataFrames (or the stored tables with the same fields), so
the transport stays a thin edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators import transactions as tx


def kafka_stream_options(servers: str, topic: str, starting_offsets: str = "earliest",
                         include_headers: bool = True, max_offsets_per_trigger: int | None = None) -> dict:
    """Options to subscribe to one topic from its earliest offset, headers included."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "includeHeaders": str(include_headers).lower(),
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """Subscribe to a topic as a stream of envelopes."""
    return spark.readStream.format("kafka").options(**kafka_stream_options(servers, topic, **kwargs)).load()


def kafka_sink_options(servers: str, topic: str) -> dict:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def transactions_from_envelopes(envelopes: DataFrame, keep_corrupt: bool = False) -> DataFrame:
    """Transaction messages (keyless UTF-8 JSON with the producer's fifteen fields) in the
    stored table's shape: offset, partition and broker time, then the fifteen text fields.

    With ``keep_corrupt``, the text of a malformed message follows in ``corrupt_record``."""
    shaped = envelopes.select(F.col("offset").alias("ingest_offset"), F.col("partition").alias("ingest_partition"),
                              F.col("timestamp").alias("ingest_ts"), "value")
    return tx.decode_messages(shaped).select(*tx.RAW_COLUMNS, *["corrupt_record"] * keep_corrupt)


def logs_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """Log messages in the stored table's shape: the key is the service, headers are kept."""
    return envelopes.select(F.col("offset").alias("log_offset"), F.col("partition").alias("log_partition"),
                            F.col("key").cast("string").alias("service"), "headers",
                            F.col("value").cast("string").alias("payload"), F.col("timestamp").alias("broker_ts"))


def events_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """User events in the stored table's shape: the key is the event type as sent."""
    return envelopes.select(F.col("offset").alias("event_offset"), F.col("partition").alias("event_partition"),
                            F.col("key").cast("string").alias("event_key"),
                            F.col("value").cast("string").alias("payload"), F.col("timestamp").alias("broker_ts"))


def status_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """Device status messages in the stored table's shape: the key is the device."""
    return envelopes.select(F.col("offset").alias("status_offset"), F.col("partition").alias("status_partition"),
                            F.col("key").cast("string").alias("device"),
                            F.col("value").cast("string").alias("payload"), F.col("timestamp").alias("broker_ts"))
