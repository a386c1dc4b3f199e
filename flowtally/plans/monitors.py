"""Batch jobs over the monitored topics: logs, user events and device status."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions import timefields
from flowtally.operators import activity
from flowtally.operators import messages as msg
from flowtally.session import read_table, use_utc


def app_logs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return msg.decode_logs(read_table(spark, root, "app_logs"))


def user_actions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return msg.decode_events(read_table(spark, root, "user_actions"))


def device_status(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return msg.decode_status(read_table(spark, root, "device_status"))


# DuckDB forms of the decoders.
_LOGS = """dl AS (SELECT *, coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS ok FROM app_logs),
logs AS (SELECT log_offset, log_partition, service, headers, payload, broker_ts,
  (CASE WHEN ok THEN payload END)->>'$.service_name' AS service_name,
  (CASE WHEN ok THEN payload END)->>'$.message' AS message,
  (CASE WHEN ok THEN payload END)->>'$.timestamp' AS "timestamp",
  CASE WHEN NOT ok THEN payload END AS corrupt,
  decode(list_filter(headers, lambda h: h.key = 'log_level')[-1].value) AS log_level
  FROM dl),
logs_t AS (SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') END AS event_ts FROM logs)"""

_EVENTS = """de AS (SELECT *, coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS ok FROM user_actions),
ev0 AS (SELECT event_offset, event_partition, event_key, payload, broker_ts,
  (CASE WHEN ok THEN payload END)->>'$.event_type' AS event_type,
  (CASE WHEN ok THEN payload END)->>'$.user_id' AS _uid,
  (CASE WHEN ok THEN payload END)->>'$.item_id' AS _iid,
  (CASE WHEN ok THEN payload END)->>'$.timestamp' AS _ts FROM de),
events AS (SELECT event_offset, event_partition, event_key, payload, broker_ts, event_type,
  CASE WHEN regexp_full_match(_uid, '[+-]?[0-9]+') THEN TRY_CAST(_uid AS BIGINT) END AS user_id,
  CASE WHEN regexp_full_match(_iid, '[+-]?[0-9]+') THEN TRY_CAST(_iid AS BIGINT) END AS item_id,
  CASE WHEN regexp_full_match(_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(_ts, '%Y-%m-%dT%H:%M:%S') END AS event_ts FROM ev0)"""

_STATUS = """ds AS (SELECT *, coalesce(len(string_split(payload, ':')) = 2, false) AS valid FROM device_status),
status AS (SELECT *, CASE WHEN valid THEN split_part(payload, ':', 1) END AS device_name,
  CASE WHEN valid THEN split_part(payload, ':', 2) END AS status FROM ds)"""


def json_decode(spark, root):
    """Log payloads decoded with their declared schema; malformed payloads kept as a corrupt-record column."""
    return app_logs(spark, root).select("log_offset", "service_name", "message", "timestamp", "corrupt")


JSON_DECODE_SQL = f"""WITH {_LOGS} SELECT log_offset, service_name, message, "timestamp", corrupt FROM logs"""


def header_lookup(spark, root):
    """Messages per log level, the level being the last ``log_level`` header."""
    return app_logs(spark, root).groupBy("log_level").agg(F.count(F.lit(1)).alias("messages"))


HEADER_LOOKUP_SQL = f"""WITH {_LOGS} SELECT log_level, count(*)::BIGINT AS messages FROM logs GROUP BY 1"""


def filter_error_logs(spark, root):
    """Log messages whose last level header is exactly ERROR."""
    logs = app_logs(spark, root)
    return logs.where(F.col("log_level") == "ERROR").select("log_offset", "service", "payload")


FILTER_ERROR_LOGS_SQL = f"""WITH {_LOGS} SELECT log_offset, service, payload FROM logs WHERE log_level = 'ERROR'"""


def error_message_patterns(spark, root):
    """Error messages that differ only in their numbers: how many, from how many services, and since when."""
    return msg.error_patterns(app_logs(spark, root))


ERROR_MESSAGE_PATTERNS_SQL = f"""WITH {_LOGS}
SELECT regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern, count(*)::BIGINT AS errors,
  count(DISTINCT service_name)::BIGINT AS services, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM logs_t WHERE log_level = 'ERROR' AND message IS NOT NULL GROUP BY 1"""


def service_error_rate_hourly(spark, root):
    """Messages, ERROR messages and error rate per service and hour."""
    logs = app_logs(spark, root).where(F.col("service_name").isNotNull() & F.col("event_ts").isNotNull())
    return (logs.groupBy("service_name", F.date_trunc("hour", "event_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("log_level") == "ERROR").alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("messages")))


SERVICE_ERROR_RATE_HOURLY_SQL = f"""WITH {_LOGS}
SELECT service_name, date_trunc('hour', event_ts) AS hour_start, count(*)::BIGINT AS messages,
  count(*) FILTER (WHERE log_level = 'ERROR')::BIGINT AS errors,
  (count(*) FILTER (WHERE log_level = 'ERROR'))::DOUBLE / count(*) AS error_rate
FROM logs_t WHERE service_name IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL"""


# Range of the dense report: the monitored month, in ten-second windows.
DENSE_FROM = datetime(2024, 12, 1, tzinfo=timezone.utc)
DENSE_TO = datetime(2024, 12, 31, tzinfo=timezone.utc)


def dense_window_counts(spark, root, start: datetime = DENSE_FROM, end: datetime = DENSE_TO,
                        window_seconds: int = 10):
    """Level counts for every window in [start, end), idle windows as zeros.

    The window grid comes from ``spark.range`` (one row per window, generated in parallel)
    and is joined to the counts on the window number.
    """
    logs = app_logs(spark, root).where(F.col("event_ts").isNotNull())
    first = int(start.timestamp()) // window_seconds + (1 if int(start.timestamp()) % window_seconds else 0)
    last = (int(end.timestamp()) - 1) // window_seconds
    idx = F.floor(F.unix_seconds("event_ts") / window_seconds)
    counts = (logs.where((idx >= first) & (idx <= last))
              .groupBy(idx.alias("_w")).agg(*msg.level_counts(logs)))
    grid = spark.range(first, last + 1).withColumnRenamed("id", "_w")
    joined = grid.join(counts, "_w", "left")
    return joined.select(F.timestamp_seconds(F.col("_w") * window_seconds).alias("window_start"),
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in ["info", "error", "debug", "other"]])


DENSE_WINDOW_COUNTS_SQL = f"""WITH {_LOGS},
w AS (SELECT CAST(floor(epoch(event_ts) / 10) AS BIGINT) AS wi, log_level FROM logs_t WHERE event_ts IS NOT NULL),
c AS (SELECT wi, count(*) FILTER (WHERE log_level = 'INFO') AS info, count(*) FILTER (WHERE log_level = 'ERROR') AS error,
        count(*) FILTER (WHERE log_level = 'DEBUG') AS debug,
        count(*) FILTER (WHERE log_level IS NULL OR log_level NOT IN ('INFO', 'ERROR', 'DEBUG')) AS other
      FROM w GROUP BY wi),
g AS (SELECT range AS wi FROM range(173301120, 173560320))
SELECT make_timestamp(g.wi * 10 * 1000000) AS window_start, coalesce(info, 0)::BIGINT AS info,
  coalesce(error, 0)::BIGINT AS error, coalesce(debug, 0)::BIGINT AS debug, coalesce(other, 0)::BIGINT AS other
FROM g LEFT JOIN c USING (wi)"""


def json_field(spark, root):
    """Messages and distinct users per event type read from the user-event payloads."""
    events = user_actions(spark, root)
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"),
                                            F.count_distinct("user_id").alias("users"))


JSON_FIELD_SQL = f"""WITH {_EVENTS}
SELECT event_type, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users FROM events GROUP BY 1"""


def timestamp_text(spark, root):
    """Payload time of each user event, its day-first cursor text and its broker lag in seconds."""
    events = user_actions(spark, root)
    return events.select("event_offset", "event_ts",
                         timefields.cursor_text("event_ts").alias("cursor_text"),
                         timefields.whole_seconds_between("broker_ts", "event_ts").alias("lag_seconds"))


TIMESTAMP_TEXT_SQL = f"""WITH {_EVENTS}
SELECT event_offset, event_ts, strftime(event_ts, '%d-%m-%Y %H:%M') AS cursor_text,
  CAST(floor((epoch_us(broker_ts) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lag_seconds FROM events"""


def partition_routing(spark, root, partitions: int = 3):
    """Target partition of each user event: fixed for click, view and purchase, a stable hash otherwise."""
    events = user_actions(spark, root)
    return events.select("event_offset", "event_type",
                         msg.route_partition(F.col("event_type"), F.col("event_offset"), partitions)
                         .alias("target_partition"))


def user_session_windows(spark, root, gap_seconds: int = 1800):
    """Per-user activity sessions that end after thirty minutes without an event."""
    events = user_actions(spark, root).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    return activity.sessions(events, gap_seconds).select(
        "user_id", "session_start", "session_end", "events", "purchases")


USER_SESSION_WINDOWS_SQL = f"""WITH {_EVENTS},
e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS nw FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_offset)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY event_ts, event_offset ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
  count(*)::BIGINT AS events, count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
FROM s GROUP BY user_id, sid"""


def user_event_funnel(spark, root):
    """Per user: views, clicks, purchases, viewed items and items bought after a view."""
    events = user_actions(spark, root).where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("event_ts").isNotNull())
    return activity.funnel(events)


USER_EVENT_FUNNEL_SQL = f"""WITH {_EVENTS},
e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_ts IS NOT NULL),
fv AS (SELECT user_id, item_id, min(event_ts) AS first_view FROM e WHERE event_type = 'view' GROUP BY ALL),
bp AS (SELECT DISTINCT e.user_id, e.item_id FROM e JOIN fv USING (user_id, item_id)
       WHERE e.event_type = 'purchase' AND e.event_ts >= fv.first_view),
u AS (SELECT user_id, count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
        count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
        count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
        count(DISTINCT item_id) FILTER (WHERE event_type = 'view')::BIGINT AS viewed_items FROM e GROUP BY user_id),
b AS (SELECT user_id, count(*) AS n FROM bp GROUP BY user_id)
SELECT u.user_id, views, clicks, purchases, viewed_items, coalesce(b.n, 0)::BIGINT AS bought_after_view,
  CASE WHEN viewed_items > 0 THEN coalesce(b.n, 0)::DOUBLE / viewed_items END AS conversion
FROM u LEFT JOIN b USING (user_id)"""


def item_popularity_top(spark, root, k: int = 10):
    """The most purchased items of the user-event stream with distinct buyers and catalogue names."""
    events = user_actions(spark, root)
    products = read_table(spark, root, "products")
    return activity.popular_items(events, products, k)


ITEM_POPULARITY_TOP_SQL = f"""WITH {_EVENTS},
p AS (SELECT item_id, count(*)::BIGINT AS purchases, count(DISTINCT user_id)::BIGINT AS buyers
      FROM events WHERE event_type = 'purchase' AND item_id IS NOT NULL GROUP BY item_id),
t AS (SELECT CAST(row_number() OVER (ORDER BY purchases DESC, item_id) AS INTEGER) AS rank, * FROM p
      ORDER BY purchases DESC, item_id LIMIT 10)
SELECT rank, item_id, purchases, buyers, pr.name, pr.category FROM t LEFT JOIN products pr ON pr.product_id = t.item_id"""


def category_daily_revenue(spark, root):
    """Sales and revenue per product category and day, from purchase events and catalogue prices."""
    return activity.category_sales(user_actions(spark, root), read_table(spark, root, "products"))


CATEGORY_DAILY_REVENUE_SQL = f"""WITH {_EVENTS}
SELECT p.category, CAST(event_ts AS DATE) AS sale_date, count(*)::BIGINT AS sales,
  count(*) FILTER (WHERE p.price IS NULL)::BIGINT AS unpriced, CAST(sum(p.price) AS DECIMAL(38,0)) AS revenue_vnd
FROM events LEFT JOIN products p ON p.product_id = item_id
WHERE event_type = 'purchase' AND item_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL"""


def daily_active_users_approx(spark, root, rsd: float = 0.01):
    """Events and an estimate of distinct active users per UTC day of the user-event stream."""
    events = user_actions(spark, root).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    return (events.groupBy(F.to_date("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def device_payload_decode(spark, root):
    """Device name and status split out of each ``device:status`` payload, malformed ones flagged."""
    return device_status(spark, root).select("status_offset", "device_name", "status", "valid")


DEVICE_PAYLOAD_DECODE_SQL = f"""WITH {_STATUS} SELECT status_offset, device_name, status, valid FROM status"""


def device_status_flaps(spark, root):
    """Per device: valid messages, status changes, Offline messages, latest status and since when it holds."""
    return activity.status_flaps(device_status(spark, root))


DEVICE_STATUS_FLAPS_SQL = f"""WITH {_STATUS},
v AS (SELECT device_name AS device, status, status_offset, broker_ts,
        lag(status) OVER (PARTITION BY device_name ORDER BY status_offset) AS prev FROM status WHERE valid),
r AS (SELECT *, prev IS NULL OR prev <> status AS run_start FROM v)
SELECT device, count(*)::BIGINT AS messages, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> status)::BIGINT AS changes,
  count(*) FILTER (WHERE status = 'Offline')::BIGINT AS offline_messages,
  arg_max(status, status_offset) AS latest_status,
  arg_max(broker_ts, status_offset) FILTER (WHERE run_start) AS since
FROM r GROUP BY device"""


def monitor_message_union(spark, root):
    """The three monitored topics in one message table with a common envelope."""
    use_utc(spark)
    logs = msg.envelope(read_table(spark, root, "app_logs"), "app-logs", "log_offset", "log_partition",
                        "service", "headers")
    events = msg.envelope(read_table(spark, root, "user_actions"), "event", "event_offset",
                          "event_partition", "event_key")
    status = msg.envelope(read_table(spark, root, "device_status"), "network-status", "status_offset",
                          "status_partition", "device")
    return logs.unionByName(events).unionByName(status)


MONITOR_MESSAGE_UNION_SQL = """
SELECT 'app-logs' AS topic, log_offset AS msg_offset, log_partition AS msg_partition, service AS msg_key,
  payload AS value, headers, broker_ts FROM app_logs
UNION ALL SELECT 'event', event_offset, event_partition, event_key, payload, NULL, broker_ts FROM user_actions
UNION ALL SELECT 'network-status', status_offset, status_partition, device, payload, NULL, broker_ts FROM device_status"""

JOBS = ["json_decode", "header_lookup", "filter_error_logs", "service_error_rate_hourly",
        "dense_window_counts", "json_field", "timestamp_text", "partition_routing",
        "user_session_windows", "user_event_funnel", "item_popularity_top",
        "daily_active_users_approx", "device_payload_decode", "device_status_flaps",
        "monitor_message_union", "device_uptime_share"]


def device_uptime_share(spark, root):
    """Per device: messages, observed seconds and the share of them spent Online."""
    return activity.uptime_share(device_status(spark, root))


DEVICE_UPTIME_SHARE_SQL = f"""WITH {_STATUS},
v AS (SELECT device_name AS device, status, broker_ts,
        lag(status) OVER w AS prev_status, lag(broker_ts) OVER w AS prev_ts
      FROM status WHERE valid WINDOW w AS (PARTITION BY device_name ORDER BY status_offset)),
i AS (SELECT *, (epoch_us(broker_ts) - epoch_us(prev_ts)) / 1000000.0 AS secs FROM v)
SELECT device, count(*)::BIGINT AS messages, coalesce(sum(secs), 0.0)::DOUBLE AS observed_seconds,
  coalesce(sum(secs) FILTER (WHERE prev_status = 'Online'), 0.0)::DOUBLE AS online_seconds,
  CASE WHEN coalesce(sum(secs), 0) > 0
       THEN coalesce(sum(secs) FILTER (WHERE prev_status = 'Online'), 0.0) / sum(secs) END AS online_share
FROM i GROUP BY device"""
