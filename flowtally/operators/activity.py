"""User and device activity: sessions, funnels, popularity and status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.operators import sequences
from flowtally.operators.ordering import top_k
from flowtally.session import reliable_checkpoint


def sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per-user activity sessions that end after ``gap_seconds`` without an event.

    Rows are range-sliced per user so that a very active user is spread over many tasks;
    each row learns its session's start time, carried across slices when a session spans
    them, and sessions are then aggregated on (user, start).
    """
    keys = ["user_id"]
    order = [F.col("event_ts"), F.col("event_offset")]
    sliced = sequences.slice_by_range(events, keys, order)
    started = sequences.session_starts(sliced, keys, order, "event_ts", gap_seconds, "session_start")
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    return (started.groupBy("user_id", "session_start")
            .agg((F.max("event_ts") + gap).alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchases")))


def funnel(events: DataFrame) -> DataFrame:
    """Per user: views, clicks, purchases, distinct viewed items and items bought after a view."""
    t = F.col("event_type")
    per_item = (events.groupBy("user_id", "item_id")
                .agg(F.count_if(t == "view").alias("_views"),
                     F.count_if(t == "click").alias("_clicks"),
                     F.count_if(t == "purchase").alias("_purchases"),
                     F.min(F.when(t == "view", F.col("event_ts"))).alias("_first_view"),
                     F.max(F.when(t == "purchase", F.col("event_ts"))).alias("_last_purchase")))
    bought = F.col("_last_purchase") >= F.col("_first_view")
    return (per_item.groupBy("user_id")
            .agg(F.sum("_views").alias("views"), F.sum("_clicks").alias("clicks"),
                 F.sum("_purchases").alias("purchases"),
                 F.count_if(F.col("_views") > 0).alias("viewed_items"),
                 F.count_if(F.coalesce(bought, F.lit(False))).alias("bought_after_view"))
            .withColumn("conversion", F.when(F.col("viewed_items") > 0,
                                             F.col("bought_after_view") / F.col("viewed_items"))))


def popular_items(events: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k most purchased items with distinct buyers and catalogue name and category."""
    purchases = events.where((F.col("event_type") == "purchase") & F.col("item_id").isNotNull())
    counts = purchases.groupBy("item_id").agg(F.count(F.lit(1)).alias("purchases"),
                                              F.count_distinct("user_id").alias("buyers"))
    top = reliable_checkpoint(top_k(counts, k, [F.desc("purchases"), F.asc("item_id")]))
    # The k items are broadcast to the catalogue, which is filtered where it is read.
    names = (products.select(F.col("product_id").alias("item_id"), "name", "category")
             .join(F.broadcast(top.select("item_id")), "item_id"))
    return (top.join(names, "item_id", "left")
            .select("rank", "item_id", "purchases", "buyers", "name", "category"))


def status_flaps(decoded: DataFrame) -> DataFrame:
    """Per device: valid messages, status changes, Offline messages, latest status and since when."""
    keys = ["device"]
    order = [F.col("status_offset")]
    valid = decoded.where("valid").select(F.col("device_name").alias("device"), "status",
                                          "status_offset", "broker_ts")
    sliced = sequences.slice_by_range(valid, keys, order)
    with_prev = sequences.previous_value(sliced, keys, order, "status", "_prev")
    change = F.col("_prev").isNotNull() & (F.col("_prev") != F.col("status"))
    run_start = F.col("_prev").isNull() | (F.col("_prev") != F.col("status"))
    return (with_prev.groupBy("device")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(change).alias("changes"),
                 F.count_if(F.col("status") == "Offline").alias("offline_messages"),
                 F.max_by("status", "status_offset").alias("latest_status"),
                 F.max_by(F.when(run_start, F.col("broker_ts")),
                          F.when(run_start, F.col("status_offset"))).alias("since")))


def uptime_share(decoded: DataFrame) -> DataFrame:
    """Per device: observed time between its first and last valid message and the share of it
    spent Online, each interval between consecutive messages counting for the earlier status."""
    keys = ["device"]
    order = [F.col("status_offset")]
    valid = decoded.where("valid").select(F.col("device_name").alias("device"), "status",
                                          "status_offset", "broker_ts")
    sliced = sequences.slice_by_range(valid, keys, order)
    with_prev = sequences.previous_values(sliced, keys, order, {"status": "_prev_status", "broker_ts": "_prev_ts"})
    interval = (F.unix_micros("broker_ts") - F.unix_micros("_prev_ts")) / F.lit(1_000_000.0)
    return (with_prev.groupBy("device")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum(interval), F.lit(0.0)).alias("observed_seconds"),
                 F.coalesce(F.sum(F.when(F.col("_prev_status") == "Online", interval)), F.lit(0.0))
                 .alias("online_seconds"))
            .withColumn("online_share", F.when(F.col("observed_seconds") > 0,
                                               F.col("online_seconds") / F.col("observed_seconds"))))


def category_sales(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category and UTC day: sales, sales without a known price, and revenue.

    Each purchase event sells one piece at the listed price.  Sales are counted per product and
    day before the catalogue is joined, so a product with many sales costs no more than others.
    """
    sold = events.where((F.col("event_type") == "purchase") & F.col("item_id").isNotNull() & F.col("event_ts").isNotNull())
    sold = sold.groupBy("item_id", F.to_date("event_ts").alias("sale_date")).agg(F.count(F.lit(1)).alias("n"))
    listed = products.select(F.col("product_id").alias("item_id"), "category", "price")
    revenue = F.col("price").cast("decimal(20,0)") * F.col("n").cast("decimal(17,0)")
    return (sold.join(listed, "item_id", "left").groupBy("category", "sale_date")
            .agg(F.sum("n").alias("sales"), F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("n"))), F.lit(0)).alias("unpriced"),
                 F.sum(revenue).cast("decimal(38,0)").alias("revenue_vnd")))
