"""Batch pipeline jobs: parsing raw logs, landing, ingest, refreshes, merges and exports.

Jobs that write put their tables in a fresh warehouse folder below the
session's checkpoint directory (shared storage on a cluster) unless a
``warehouse`` folder is given, and return a DataFrame read back from what
they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import usable_time, utc_day
from tidemark.operators import refresh as RF
from tidemark.operators.retention import user_retention
from tidemark.operators import traffic as T
from tidemark.sources import logs as L
from tidemark.sources import logstore as LS
from tidemark.sources import payloads as P
from tidemark.sources import store, versions
from tidemark.sources.tables import EVENT_FIELDS, ensure_checkpoint_dir, new_warehouse, read_table, read_web_events


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _warehouse(spark: SparkSession, job: str, warehouse: str | None) -> str:
    ensure_checkpoint_dir(spark)
    return warehouse or new_warehouse(spark, job)


# ---------------------------------------------------------------- raw logs


def parse_logs(spark: SparkSession, lines: DataFrame, warehouse: str) -> DataFrame:
    """Parse every line once into a stored table, and derive the quarantine and the line counts from it.

    Returns the stored lines. ``<warehouse>/quarantine`` has the lines that failed, with
    path, line number, text and reason; ``<warehouse>/line_counts`` has one row.
    """
    store.write_table(L.decode_log_lines(lines), f"{warehouse}/decoded_lines", ["kind"])
    decoded = spark.read.parquet(f"{warehouse}/decoded_lines")
    store.write_table(L.quarantined_lines(decoded), f"{warehouse}/quarantine", [])
    store.write_table(decoded.agg(*L.line_counts()), f"{warehouse}/line_counts", [])
    return decoded


def log_parse_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed events of raw log lines; blank lines are counted and bad lines quarantined."""
    decoded = parse_logs(spark, read_table(spark, tables_dir, "log_lines"), _warehouse(spark, "log-parse", warehouse))
    return L.decoded_events(decoded).select("path", "line_no", *EVENT_FIELDS)


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job counters of the batch run: lines, blanks, errors and rows per metric."""
    return L.quality_report(L.decode_log_lines(read_table(spark, tables_dir, "log_lines")))


def log_day_read_job(spark: SparkSession, tables_dir: str, start: str = "2025-03-10", end: str = "2025-03-12") -> DataFrame:
    """Decoded lines of the chosen folder days only; a day without files is an error."""
    return L.read_log_day_lines(read_table(spark, tables_dir, "log_lines"), _date(start), _date(end))


def analytics_full_run(spark: SparkSession, lines: DataFrame, warehouse: str, horizon: int = 7) -> DataFrame:
    """The whole batch over raw log lines.

    Lines are parsed once into a stored table; the quarantine, the job
    counters, the five result tables and the sorted text copies are all
    derived from it. Any failed write raises. Returns the daily table.
    """
    decoded = parse_logs(spark, lines, warehouse)
    L.quality_report(decoded).write.mode("errorifexists").parquet(f"{warehouse}/quality_report")
    events = L.decoded_events(decoded).select(*EVENT_FIELDS)
    RF.build_tables(events, warehouse, horizon)
    lines_out = RF.tsv_lines(
        RF.read_result(spark, warehouse, "daily_stats"),
        RF.read_result(spark, warehouse, "hourly_stats"),
        RF.read_result(spark, warehouse, "page_stats"),
    )
    RF.export_tsv(lines_out, f"{warehouse}/export")
    return RF.read_result(spark, warehouse, "daily_stats")


def analytics_full_run_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Full batch over ``log_lines``: five tables, text copies and counters; returns daily stats."""
    wh = _warehouse(spark, "full-run", warehouse)
    return analytics_full_run(spark, read_table(spark, tables_dir, "log_lines"), wh)


def log_relayout(spark: SparkSession, lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Decode raw lines and file every event under its own UTC event day.

    Undecodable lines and events without a usable time go to ``quarantine``
    with path, line_no, text and reason. Events keep every field (nulls stay null), their source path and
    line number and their folder day. Returns per written day the events and
    how many of them moved away from their folder day.
    """
    decoded = L.decode_log_lines(lines)
    # Both writes read the decoded lines; keeping them spares a second JSON
    # parse of every line (lost blocks are recomputed from the input).
    staged = decoded.withColumn("folder_day", L.folder_day("path")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        events = L.decoded_events(staged)
        filed = events.where(usable_time("ts_ms")).select(
            "path", "line_no", *EVENT_FIELDS, "folder_day", utc_day("ts_ms").alias("day")
        )
        filed.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(target)
        untimed = events.where(~usable_time("ts_ms")).select(
            "path", "line_no", F.col("line").alias("text"), F.lit("no usable time").alias("reason")
        )
        L.quarantined_lines(staged.drop("folder_day")).unionByName(untimed).write.mode("errorifexists").parquet(quarantine)
    finally:
        staged.unpersist()
    written = spark.read.parquet(target)
    return written.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.col("folder_day").eqNullSafe(F.col("day"))).alias("moved"),
    )


def log_relayout_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Raw log lines re-filed into a table partitioned by each event's own day."""
    wh = _warehouse(spark, "relayout", warehouse)
    return log_relayout(spark, read_table(spark, tables_dir, "log_lines"), f"{wh}/events_by_day", f"{wh}/quarantine")


# ---------------------------------------------------------------- landing and compaction


def log_landing_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Events appended to the log under their own event day; returns rows per day written."""
    wh = _warehouse(spark, "landing", warehouse)
    LS.land_events(read_web_events(spark, tables_dir), f"{wh}/log", f"{wh}/quarantine")
    return LS.read_log(spark, f"{wh}/log").groupBy("day").agg(F.count(F.lit(1)).alias("events"))


def log_compaction_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land the events, then rewrite every day of the log into fewer, larger files."""
    wh = _warehouse(spark, "compaction", warehouse)
    LS.land_events(read_web_events(spark, tables_dir), f"{wh}/log", f"{wh}/quarantine")
    LS.compact_log(spark, f"{wh}/log")
    return LS.read_log(spark, f"{wh}/log").groupBy("day").agg(F.count(F.lit(1)).alias("events"))


# ---------------------------------------------------------------- ingest


def _accepted_to_log(rows: DataFrame, log_path: str) -> None:
    cols = [*EVENT_FIELDS, "received_ms"]
    LS.land_events(rows.select(*cols), log_path, log_path + "_quarantine")


def event_ingest_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Strictly validate single posted events and append the accepted ones to the log."""
    wh = _warehouse(spark, "event-ingest", warehouse)
    payloads = read_table(spark, tables_dir, "ingest_payloads").where(F.col("endpoint") == F.lit(P.SINGLE))
    decoded = P.decode_payloads(payloads).checkpoint(eager=True)
    flat = P.flatten_payload_events(decoded)
    _accepted_to_log(flat.where(F.col("status") == F.lit(P.OK)), f"{wh}/log")
    return P.single_event_outcomes(decoded)


def batch_ingest_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Unpack posted batches, leniently validate elements, append the good ones, report counts."""
    wh = _warehouse(spark, "batch-ingest", warehouse)
    payloads = read_table(spark, tables_dir, "ingest_payloads").where(F.col("endpoint") == F.lit(P.BATCH))
    decoded = P.decode_payloads(payloads).checkpoint(eager=True)
    flat = P.flatten_payload_events(decoded)
    _accepted_to_log(flat.where(F.col("status") == F.lit(P.OK)), f"{wh}/log")
    return P.batch_outcomes(decoded)


def ingest_event_flatten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per posted event element with its validation outcome."""
    flat = P.flatten_payload_events(P.decode_payloads(read_table(spark, tables_dir, "ingest_payloads")))
    return flat.select("request_id", "position", "user_id", "ts_ms", "page_url", "status")


# ---------------------------------------------------------------- refreshes and merges


def day_refresh_job(
    spark: SparkSession,
    tables_dir: str,
    days: Sequence[str] = ("2025-03-10", "2025-03-11"),
    warehouse: str | None = None,
) -> DataFrame:
    """Recompute chosen days and replace exactly those days in the result tables.

    Builds the tables first when the warehouse has none. Returns the daily
    rows of the requested days as stored after the refresh.
    """
    wh = _warehouse(spark, "day-refresh", warehouse)
    ev = read_web_events(spark, tables_dir)
    if not versions.exists(spark, f"{wh}/daily_stats"):
        RF.build_tables(ev, wh)
    wanted = [_date(d) for d in days]
    RF.refresh_days(spark, ev, wh, wanted)
    return RF.read_result(spark, wh, "daily_stats").where(F.col("day").isin(*[F.lit(d) for d in wanted]))


def retention_refresh_job(
    spark: SparkSession,
    tables_dir: str,
    days: Sequence[str] = ("2025-04-10",),
    horizon: int = 7,
    warehouse: str | None = None,
) -> DataFrame:
    """Replace the retention base days that new data on ``days`` can change; returns their rows."""
    wh = _warehouse(spark, "retention-refresh", warehouse)
    ev = read_web_events(spark, tables_dir)
    path = f"{wh}/user_retention"
    if not versions.exists(spark, path):
        versions.replace(user_retention(ev, horizon), path, "base_day")
    base = RF.refresh_retention(spark, ev, wh, [_date(d) for d in days], horizon)
    return RF.read_result(spark, wh, "user_retention").where(F.col("base_day").isin(*[F.lit(d) for d in base]))


def daily_stats_upsert_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge fresh daily stats into the stored daily table by day, in place."""
    wh = _warehouse(spark, "daily-upsert", warehouse)
    path = f"{wh}/daily_stats"
    if not versions.exists(spark, path):
        versions.replace(read_table(spark, tables_dir, "stored_daily_stats"), path, "day")
    versions.merge(T.daily_stats(read_web_events(spark, tables_dir)), path, ["day"], "day")
    return RF.read_result(spark, wh, "daily_stats")


def page_stats_merge_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge fresh per-page stats into the stored page table by (day, url), in place."""
    wh = _warehouse(spark, "page-merge", warehouse)
    path = f"{wh}/page_stats"
    if not versions.exists(spark, path):
        versions.replace(read_table(spark, tables_dir, "stored_page_stats").dropDuplicates(), path, "day")
    versions.merge(T.page_stats(read_web_events(spark, tables_dir)), path, ["day", "page_url"], "day")
    return RF.read_result(spark, wh, "page_stats")


def stats_tsv_export_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Sorted tab-separated copies of the daily, hourly and page tables; returns the lines."""
    wh = _warehouse(spark, "tsv-export", warehouse)
    ev = read_web_events(spark, tables_dir)
    lines = RF.tsv_lines(T.daily_stats(ev), T.hourly_stats(ev), T.page_stats(ev)).checkpoint(eager=True)
    RF.export_tsv(lines, f"{wh}/export")
    return lines


_EV = """
WITH ev AS (
  SELECT *, CAST(epoch_ms(ts_ms) AS DATE) AS day FROM web_events
  WHERE ts_ms >= -62135596800000 AND ts_ms < 253402300800000
),
uev AS (SELECT * FROM ev WHERE user_id IS NOT NULL),
pev AS (SELECT * FROM ev WHERE page_url IS NOT NULL),
daily AS (
  SELECT day, count(*)::BIGINT AS pv, count(DISTINCT user_id)::BIGINT AS uv,
    (sum(duration_ms) FILTER (WHERE duration_ms >= 0) // count(duration_ms) FILTER (WHERE duration_ms >= 0))::BIGINT AS avg_duration,
    count(*)::BIGINT AS total_events
  FROM uev GROUP BY day
),
pages AS (
  SELECT day, page_url, count(*)::BIGINT AS pv,
    (sum(duration_ms) FILTER (WHERE duration_ms >= 0) // count(duration_ms) FILTER (WHERE duration_ms >= 0))::BIGINT AS avg_duration,
    count(DISTINCT user_id)::BIGINT AS unique_users
  FROM pev GROUP BY day, page_url
),
hourly AS (
  SELECT day, CAST(hour(epoch_ms(ts_ms)) AS INTEGER) AS hour, count(*)::BIGINT AS pv, count(DISTINCT user_id)::BIGINT AS uv
  FROM uev GROUP BY 1, 2
)
"""

LOG_LANDING_SQL = _EV + "SELECT day, count(*)::BIGINT AS events FROM ev GROUP BY day"

LOG_COMPACTION_SQL = LOG_LANDING_SQL

DAY_REFRESH_SQL = _EV + "SELECT * FROM daily WHERE day IN (DATE '2025-03-10', DATE '2025-03-11')"

RETENTION_REFRESH_SQL = (
    _EV
    + """, ud AS (SELECT DISTINCT user_id, day FROM uev)
SELECT a.day AS base_day, b.day AS active_day, count(*)::BIGINT AS users
FROM ud a JOIN ud b ON a.user_id = b.user_id AND b.day BETWEEN a.day AND a.day + 7
WHERE a.day BETWEEN DATE '2025-04-03' AND DATE '2025-04-10' GROUP BY 1, 2"""
)

DAILY_STATS_UPSERT_SQL = (
    _EV
    + """SELECT * FROM daily
UNION ALL
SELECT day, pv, uv, avg_duration, total_events FROM stored_daily_stats WHERE day NOT IN (SELECT day FROM daily)"""
)

PAGE_STATS_MERGE_SQL = (
    _EV
    + """SELECT * FROM pages
UNION ALL
SELECT DISTINCT s.day, s.page_url, s.pv, s.avg_duration, s.unique_users FROM stored_page_stats s
WHERE NOT EXISTS (SELECT 1 FROM pages p WHERE p.day = s.day AND p.page_url = s.page_url)"""
)

STATS_TSV_EXPORT_SQL = (
    _EV
    + """SELECT 'daily' AS kind, strftime(day, '%Y%m%d') AS key, key || chr(9) || pv || chr(9) || uv AS line FROM daily
UNION ALL
SELECT 'hourly', strftime(day, '%Y%m%d') || lpad(CAST(hour AS VARCHAR), 2, '0') AS key, key || chr(9) || pv || chr(9) || uv FROM hourly
UNION ALL
SELECT 'page', strftime(day, '%Y%m%d') || '|' || page_url AS key, key || chr(9) || pv FROM pages"""
)
