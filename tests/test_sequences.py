"""Skew-safe ordered scans agree with plain windows when a hot key spans many slices."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from flowtally.operators import sequences
from flowtally.operators.ordering import global_rank


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randint(0, 60)}")
        out.append((key, rnd.randint(0, 500), i, None if i % 41 == 0 else rnd.randint(-50, 50),
                    rnd.choice(["on", "off"])))
    return out


def test_running_total_and_previous_match_windows(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, id int, v int, s string")
    order = [F.col("t"), F.col("id")]
    sliced = sequences.slice_by_range(df, ["k"], order, slices=9)
    assert sliced.where(F.col("k") == "hot").select(sequences.SLICE).distinct().count() > 3
    got = sequences.running_total(sliced, ["k"], order, "v", "total", "seq")
    got = sequences.previous_value(got, ["k"], order, "s", "prev")
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("id", F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
                     .alias("total"), F.row_number().over(w).alias("seq"), F.lag("s").over(w).alias("prev"))
    a = {r.id: (r.total, r.seq, r.prev) for r in got.select("id", "total", "seq", "prev").collect()}
    b = {r.id: (r.total, r.seq, r.prev) for r in want.collect()}
    assert a == b


def test_global_rank_is_a_permutation_in_order(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(2000)], "id int, price int")
    ranked = global_rank(df, [F.desc("price"), F.asc("id")])
    want = df.select("id", F.row_number().over(Window.orderBy(F.desc("price"), F.asc("id"))).alias("rank"))
    assert {r.id: r.rank for r in ranked.collect()} == {r.id: r.rank for r in want.collect()}


def test_session_starts_match_windows(spark):
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 40)}"
        rows.append((key, rnd.randint(0, 200_000), i))
    df = spark.createDataFrame(rows, "k string, s long, id int").withColumn("ts", F.timestamp_seconds("s"))
    order = [F.col("ts"), F.col("id")]
    sliced = sequences.slice_by_range(df, ["k"], order, slices=11)
    assert sliced.where(F.col("k") == "hot").select(sequences.SLICE).distinct().count() > 3
    got = {r.id: r.session_start for r in sequences.session_starts(sliced, ["k"], order, "ts", 1800).collect()}
    w = Window.partitionBy("k").orderBy("ts", "id")
    flagged = df.withColumn("new", F.when(F.lag("ts").over(w).isNull() |
                                          (F.col("s") - F.lag("s").over(w) > 1800), 1).otherwise(0))
    numbered = flagged.withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want_rows = numbered.withColumn("start", F.min("ts").over(Window.partitionBy("k", "sid"))).collect()
    assert got == {r.id: r.start for r in want_rows}


def test_values_two_rows_back_match_windows(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, id int, v int, s string")
    order = [F.col("t"), F.col("id")]
    sliced = sequences.slice_by_range(df, ["k"], order, slices=13)
    got = sequences.previous_values(sliced, ["k"], order, {"t": "t2", "s": "s2"}, back=2)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("id", F.lag("t", 2).over(w).alias("t2"), F.lag("s", 2).over(w).alias("s2"))
    assert {r.id: (r.t2, r.s2) for r in got.select("id", "t2", "s2").collect()} == \
        {r.id: (r.t2, r.s2) for r in want.collect()}


def test_values_back_when_earlier_slices_hold_fewer_rows(spark):
    # One key with a single row before each later slice boundary: few rows per slice.
    rows = [("a", t, t, None, "x") for t in range(12)] + [("b", t, 100 + t, None, "y") for t in range(3)]
    df = spark.createDataFrame(rows, "k string, t int, id int, v int, s string")
    order = [F.col("t"), F.col("id")]
    sliced = sequences.slice_by_range(df, ["k"], order, slices=12)
    got = sequences.previous_values(sliced, ["k"], order, {"t": "t3"}, back=3)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("id", F.lag("t", 3).over(w).alias("t3"))
    assert {r.id: r.t3 for r in got.select("id", "t3").collect()} == {r.id: r.t3 for r in want.collect()}


def test_values_some_rows_back_reach_over_slices(spark):
    df = spark.createDataFrame(_rows(600), "k string, t int, id int, v int, s string")
    order = [F.col("t"), F.col("id")]
    sliced = sequences.slice_by_range(df, ["k"], order, slices=150)
    got = sequences.previous_values(sliced, ["k"], order, {"id": "before"}, back=5)
    want = df.select("id", F.lag("id", 5).over(Window.partitionBy("k").orderBy(*order)).alias("before"))
    assert {tuple(r) for r in got.select("id", "before").collect()} == {tuple(r) for r in want.collect()}
