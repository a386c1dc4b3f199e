"""Broker envelopes are turned into the stored tables' shapes (no broker is started)."""

from datetime import datetime

from pyspark.sql import functions as F
from flowtally.operators import transactions as tx
from flowtally.plans import transactions
from flowtally.sources import kafka
from tests.conftest import data_root


def test_transaction_envelopes_round_trip(spark):
    raw = transactions.raw_transactions(spark, data_root("odd"))
    encoded = tx.encode_messages(raw)
    envelopes = (encoded.join(raw.select("ingest_offset", "ingest_partition", "ingest_ts").distinct(),
                              encoded.source_offset == F.col("ingest_offset"))
                 .select("key", "value", F.lit("credit_card_transactions").alias("topic"),
                         F.col("ingest_partition").alias("partition"), F.col("ingest_offset").alias("offset"),
                         F.col("ingest_ts").alias("timestamp")))
    back = kafka.transactions_from_envelopes(envelopes)
    assert back.columns == tx.RAW_COLUMNS
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_log_envelopes_keep_headers(spark):
    logs = spark.read.parquet(f"{data_root('sf0.001')}/app_logs.parquet")
    envelopes = logs.select(F.encode("service", "UTF-8").alias("key"), F.encode("payload", "UTF-8").alias("value"),
                            F.lit("app-logs").alias("topic"), F.col("log_partition").alias("partition"),
                            F.col("log_offset").alias("offset"), F.col("broker_ts").alias("timestamp"), "headers")
    back = kafka.logs_from_envelopes(envelopes)
    assert back.columns == logs.columns
    assert back.exceptAll(logs).count() == 0


def test_subscription_options():
    opts = kafka.kafka_stream_options("broker:9092", "app-logs", max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "app-logs" and opts["startingOffsets"] == "earliest"
    assert opts["includeHeaders"] == "true" and opts["maxOffsetsPerTrigger"] == "1000"


def test_declared_schemas_match_the_tables(spark):
    from flowtally.sources import schemas
    for name, schema in schemas.BY_TABLE.items():
        stored = spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").schema
        assert [(f.name, f.dataType) for f in stored.fields] == [(f.name, f.dataType) for f in schema.fields], name


def test_publish_respects_the_rate_limit(spark, tmp_path):
    import time

    from flowtally.sinks import topics
    messages = spark.range(0, 60, 1, 6).select(F.col("id").alias("source_offset"),
                                                F.lit(None).cast("binary").alias("key"),
                                                F.encode(F.col("id").cast("string"), "UTF-8").alias("value"))
    start = time.monotonic()
    topics.publish(messages, "paced", folder=str(tmp_path), max_per_second=20, tasks=2)
    elapsed = time.monotonic() - start
    assert topics.read_topic_folder(spark, str(tmp_path), "paced").count() == 60
    # 60 messages at no more than 20 per second need at least two full one-second waits.
    assert elapsed >= 2.0


def test_many_messages_are_published_in_turns(spark, tmp_path, monkeypatch):
    from flowtally.sinks import topics
    monkeypatch.setattr(topics, "TASK_MESSAGES", 5)
    messages = spark.range(0, 60, 1, 6).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("value"))
    topics.publish(messages, "turns", folder=str(tmp_path), max_per_second=1000, tasks=2)
    published = topics.read_topic_folder(spark, str(tmp_path), "turns")
    assert sorted(int(r.value) for r in published.collect()) == list(range(60))
    # Each task writes a file of its own.
    assert published.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 10


def test_no_second_exceeds_the_limit():
    import time

    import pandas as pd

    from flowtally.sinks.topics import pace

    def slow_start():
        yield pd.DataFrame({"n": range(700)})
        time.sleep(0.9)
        yield pd.DataFrame({"n": range(4000)})

    sent = [(time.monotonic(), len(chunk)) for chunk in pace(slow_start(), 2500)]
    assert sum(n for _, n in sent) == 4700
    for start, _ in sent:
        # The clock is read a moment after the release, hence the small allowance.
        assert sum(n for at, n in sent if start <= at < start + 0.99) <= 2500


def test_a_limit_below_the_task_count_holds(spark):
    from flowtally.sinks.topics import paced
    assert paced(spark.range(4), max_per_second=2, tasks=4).rdd.getNumPartitions() == 2
