"""Publishing messages to a named topic.

With broker servers the rows go through Spark's Kafka sink; without them the topic is a
folder of Parquet envelopes (``<folder>/<topic>``), the form the jobs here read back.
Publishing can be paced: each task passes at most its share of the allowed messages per
second, so the whole job never exceeds the limit.
"""

from __future__ import annotations

import time
from typing import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame

from flowtally.session import work_dir
from flowtally.sources.kafka import kafka_sink_options

CHUNK_ROWS = 1000
TASK_MESSAGES = 1_000_000  # about as many are published by one task


def pace(parts: Iterator[pd.DataFrame], per_second: int) -> Iterator[pd.DataFrame]:
    """Release rows in equal chunks with equal gaps between them.

    No span of one second, wherever it starts, sees more than ``per_second`` rows: time lost
    to a slow source is not made up for.
    """
    chunks = -(-per_second // CHUNK_ROWS)
    size, gap = per_second // chunks, 1.0 / chunks
    released = float("-inf")
    for part in parts:
        for i in range(0, len(part), size):
            wait = released + gap - time.monotonic()
            if wait > 0:
                time.sleep(wait)
            released = time.monotonic()
            yield part.iloc[i:i + size]


def paced(messages: DataFrame, max_per_second: int, tasks: int) -> DataFrame:
    """Deal the rows to at most ``tasks`` partitions, each with an equal share of the limit.

    The rows are shuffled to these partitions, so that the work before stays as wide as it was.
    """
    tasks = min(tasks, max_per_second)
    dealt = messages.repartition(tasks)
    return dealt.mapInPandas(lambda parts: pace(parts, max_per_second // tasks), dealt.schema)


def in_turns(messages: DataFrame, tasks: int) -> Iterator[DataFrame]:
    """Divide the messages, so that the share of each of ``tasks`` tasks doesn't grow with them.

    If there are too many for one turn, they are stored once and each turn reads its own files.
    """
    turns = -(-messages.count() // (tasks * TASK_MESSAGES))
    if turns <= 1:
        yield messages
        return
    spark, path = messages.sparkSession, work_dir(messages.sparkSession, "publish") + "/messages"
    messages.write.option("maxRecordsPerFile", TASK_MESSAGES).parquet(path)
    files = sorted(map(unquote, spark.read.schema(messages.schema).parquet(path).inputFiles()))
    for turn in range(turns):
        yield spark.read.schema(messages.schema).parquet(*files[turn::turns])


def publish(messages: DataFrame, topic: str, servers: str | None = None, folder: str | None = None,
            max_per_second: int | None = None, tasks: int = 4) -> None:
    """Write ``key``, ``value`` (and ``headers``) rows to ``topic``.

    With a limit, at most ``tasks`` tasks publish at once, and many messages go out in turns.
    """
    if not servers and not folder:
        raise ValueError("give broker servers or a topic folder")
    if not max_per_second:
        return _write(messages, topic, servers, folder)
    for turn, part in enumerate(in_turns(messages, min(tasks, max_per_second))):
        if turn:
            time.sleep(1)  # what the turn before sent last counts for a second
        _write(paced(part, max_per_second, tasks), topic, servers, folder)


def _write(out: DataFrame, topic: str, servers: str | None, folder: str | None) -> None:
    if servers:
        cols = [c for c in ("key", "value", "headers", "partition") if c in out.columns]
        out.select(*cols).write.format("kafka").options(**kafka_sink_options(servers, topic)).save()
    else:
        out.write.mode("append").parquet(f"{folder.rstrip('/')}/{topic}")


def read_topic_folder(spark, folder: str, topic: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{topic}")
