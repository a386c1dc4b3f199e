"""Streaming jobs run over the stored topics.

Each job replays a stored table as a stream, runs its query with a checkpoint until it has
caught up, and returns what the sink holds.  Locations are new folders under the session's
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import transactions as tx
from flowtally.plans.monitors import _EVENTS, _LOGS, _STATUS
from flowtally.plans.transactions import _DISTINCT_SRC, _ENRICH, MERCHANT_DAILY_REPORT_SQL
from flowtally.plans.numbers import _TOKENS
from flowtally.session import use_utc, work_dir
from flowtally.sinks.files import read_csv_folder
from flowtally.sinks.upsert import UpsertTable
from flowtally.sources import schemas
from flowtally.sources.streams import table_stream
from flowtally.streaming import ingest, monitors, reports
from flowtally.streaming.runner import run_available


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return table_stream(spark, root, name, schema=schemas.BY_TABLE[name])


def transaction_stream_ingest(spark, root):
    """Stored transaction messages -> enriched CSV folder; returns the folder's rows."""
    work = work_dir(spark, "ingest")
    run_available(ingest.start_ingest(_stream(spark, root, "card_txns"), f"{work}/rows", f"{work}/checkpoint"))
    return read_csv_folder(spark, f"{work}/rows", tx.ENRICHED_SCHEMA)


TRANSACTION_STREAM_INGEST_SQL = f"""WITH {_DISTINCT_SRC}, {_ENRICH}
SELECT ingest_offset, swipe_ts, "user", card, swipe_date, year, month, day, hour, time, amount_usd, amount_vnd,
  use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, errors, is_fraud, transaction_type FROM enriched"""


def _upsert_job(spark, aggregated, keys, purpose):
    work = work_dir(spark, purpose)
    table = UpsertTable(f"{work}/table", keys, compact_every=reports.COMPACT_EVERY)
    run_available(monitors.start_upsert(aggregated, table, f"{work}/checkpoint"))
    return table.read(spark)


def log_level_window_counts(spark, root, window: str = "10 seconds"):
    """Log messages per ten-second event-time window by level, maintained by a stream monitor."""
    counts = monitors.log_level_counts(_stream(spark, root, "app_logs"), window)
    return _upsert_job(spark, counts, ["window_start"], "log-levels").select(
        "window_start", "window_end", "info", "error", "debug", "other")


LOG_LEVEL_WINDOW_COUNTS_SQL = f"""WITH {_LOGS},
w AS (SELECT to_timestamp(floor(epoch(event_ts) / 10) * 10) AT TIME ZONE 'UTC' AS window_start, log_level
      FROM logs_t WHERE event_ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end,
  count(*) FILTER (WHERE log_level = 'INFO')::BIGINT AS info, count(*) FILTER (WHERE log_level = 'ERROR')::BIGINT AS error,
  count(*) FILTER (WHERE log_level = 'DEBUG')::BIGINT AS debug,
  count(*) FILTER (WHERE log_level IS NULL OR log_level NOT IN ('INFO', 'ERROR', 'DEBUG'))::BIGINT AS other
FROM w GROUP BY window_start"""


def user_event_window_counts(spark, root, window: str = "60 seconds"):
    """Click, view, purchase and other events per sixty-second window, maintained by a stream monitor."""
    counts = monitors.event_type_counts(_stream(spark, root, "user_actions"), window)
    return _upsert_job(spark, counts, ["window_start"], "event-types").select(
        "window_start", "window_end", "click", "view", "purchase", "other")


_EVENT_WINDOWS = f"""{_EVENTS},
w AS (SELECT to_timestamp(floor(epoch(event_ts) / 60) * 60) AT TIME ZONE 'UTC' AS window_start, event_type
      FROM events WHERE event_ts IS NOT NULL),
counts AS (SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
  count(*) FILTER (WHERE event_type = 'click')::BIGINT AS click, count(*) FILTER (WHERE event_type = 'view')::BIGINT AS view,
  count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase,
  count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('click', 'view', 'purchase'))::BIGINT AS other
FROM w GROUP BY window_start)"""

USER_EVENT_WINDOW_COUNTS_SQL = f"WITH {_EVENT_WINDOWS} SELECT * FROM counts"


def window_report_lines(spark, root):
    """Window counts of the user-event monitor written as text reports, one line per row."""
    counts = user_event_window_counts(spark, root)
    lines = monitors.report_lines(counts)
    out = work_dir(spark, "window-report")
    lines.select("line").write.mode("append").text(f"{out}/lines")
    return lines


WINDOW_REPORT_LINES_SQL = f"""WITH {_EVENT_WINDOWS}
SELECT window_start, 0 AS line_no, 'Events from ' || strftime(window_start, '%Y-%m-%d %H:%M:%S') || ' to '
  || strftime(window_end, '%Y-%m-%d %H:%M:%S') AS line FROM counts
UNION ALL SELECT window_start, 1, 'click: ' || click FROM counts
UNION ALL SELECT window_start, 2, 'view: ' || view FROM counts
UNION ALL SELECT window_start, 3, 'purchase: ' || purchase FROM counts
UNION ALL SELECT window_start, 4, 'other: ' || other FROM counts"""


def event_sliding_counts(spark, root):
    """Events, purchases and distinct users in five-minute windows sliding by one minute, to spot bursts."""
    counts = monitors.sliding_user_counts(_stream(spark, root, "user_actions"))
    return monitors.sliding_totals(_upsert_job(spark, counts, ["window_start", "user_id"], "sliding"))


EVENT_SLIDING_COUNTS_SQL = f"""WITH {_EVENTS},
e AS (SELECT *, CAST(floor(epoch(event_ts) / 60) AS BIGINT) AS m FROM events WHERE event_ts IS NOT NULL),
x AS (SELECT e.*, m - k AS ws FROM e, range(0, 5) AS r(k))
SELECT make_timestamp(ws * 60000000) AS window_start, make_timestamp((ws + 5) * 60000000) AS window_end,
  count(*)::BIGINT AS events, count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
  count(DISTINCT user_id)::BIGINT AS users
FROM x GROUP BY ws"""


def latest_device_status(spark, root):
    """Latest status per device kept by upsert; malformed messages go to a reject folder."""
    stream = _stream(spark, root, "device_status")
    work = work_dir(spark, "device-status")
    rejects = monitors.start_append(monitors.rejected_status(stream), f"{work}/rejects", f"{work}/reject-checkpoint")
    table = UpsertTable(f"{work}/table", ["device"], compact_every=reports.COMPACT_EVERY)
    latest = monitors.start_upsert(monitors.latest_status(stream), table, f"{work}/checkpoint")
    run_available(rejects)
    run_available(latest)
    return table.read(spark).select("device", "status", "last_offset", "updates")


LATEST_DEVICE_STATUS_SQL = f"""WITH {_STATUS}
SELECT device_name AS device, arg_max(status, status_offset) AS status, max(status_offset) AS last_offset,
  count(*)::BIGINT AS updates FROM status WHERE valid GROUP BY device_name"""


def number_stream_running_sum(spark, root):
    """Running total of all integer tokens of a stream of text lines, emitted whole after each batch."""
    work = work_dir(spark, "running-sum")
    agg = monitors.running_sum(_stream(spark, root, "number_lines"))
    total = UpsertTable(f"{work}/total", [], compact_every=reports.COMPACT_EVERY)
    run_available(monitors.start_complete_snapshot(agg, total, f"{work}/checkpoint"))
    return total.read(spark).select("total_sum", "tokens")


NUMBER_STREAM_RUNNING_SUM_SQL = f"""WITH {_TOKENS}
SELECT CAST(sum(value::BIGINT) AS BIGINT) AS total_sum, count(*)::BIGINT AS tokens FROM tokens"""


def error_log_routing(spark, root):
    """Raw payloads of ERROR-level log messages appended once each to an error log folder."""
    work = work_dir(spark, "error-log")
    log = monitors.ErrorLog(f"{work}/log")
    run_available(monitors.start_error_log(_stream(spark, root, "app_logs"), log, f"{work}/checkpoint"))
    return log.index(spark).select("log_offset", "payload")


ERROR_LOG_ROUTING_SQL = f"""WITH {_LOGS} SELECT log_offset, payload FROM logs
WHERE log_level = 'ERROR' AND payload IS NOT NULL"""


def merchant_daily_report_stream(spark, root):
    """The merchant daily report maintained from the transaction stream by upserts as late rows arrive."""
    work = work_dir(spark, "merchant-daily")
    report = UpsertTable(f"{work}/report", reports.REPORT_KEYS, compact_every=reports.COMPACT_EVERY)
    run_available(reports.start_merchant_daily(_stream(spark, root, "card_txns"), report, f"{work}/checkpoint"))
    return reports.merchant_daily_totals(report.read(spark))


MERCHANT_DAILY_REPORT_STREAM_SQL = MERCHANT_DAILY_REPORT_SQL
