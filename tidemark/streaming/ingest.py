"""Continuous ingest of posted requests and of landed events.

``PayloadLander`` is the ``foreachBatch`` sink of the request stream: it
decodes each micro-batch once, appends the accepted events to the log under
their event day and records every rejection with its reason. Writes are
keyed by the batch id, so a batch replayed after a restart replaces its own
output: nothing is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import utc_day
from tidemark.operators.events import lenient_reason, strict_reason
from tidemark.sources import payloads as P
from tidemark.sources import store, versions
from tidemark.sources.tables import EVENT_FIELDS, WEB_EVENT_FIELDS, ensure_checkpoint_dir
from tidemark.streaming.sinks import BATCH_COL, KEPT_VERSIONS, write_batch

HOUR_MS = 3_600_000

LOG_COLUMNS = ["request_id", "position", *EVENT_FIELDS, "received_ms", "day"]


def accepted_events(decoded: DataFrame) -> DataFrame:
    """Accepted event elements with request id, position, the eight fields, arrival and UTC day."""
    flat = P.flatten_payload_events(decoded)
    return flat.where(F.col("status") == F.lit(P.OK)).select(
        "request_id", "position", *EVENT_FIELDS, "received_ms", utc_day("ts_ms").alias("day")
    )


def rejections(decoded: DataFrame) -> DataFrame:
    """Rejected requests and elements: request_id, endpoint, received_ms, position, reason.

    A request that fails to decode, an empty batch or a request to another
    endpoint has a null position; a rejected element has its position.
    """
    whole = decoded.where(F.col("status") != F.lit(P.OK)).select(
        "request_id", "endpoint", "received_ms", F.lit(None).cast("int").alias("position"), F.col("status").alias("reason")
    )
    flat = P.flatten_payload_events(decoded)
    elements = flat.where(F.col("status") != F.lit(P.OK)).select(
        "request_id", "endpoint", "received_ms", "position", F.col("status").alias("reason")
    )
    return whole.unionByName(elements)


class PayloadLander:
    """``foreachBatch`` sink: accepted events to the day-partitioned log, rejections beside it.

    ``also`` is a further sink, which gets the accepted events of each batch.
    """

    def __init__(self, log_path: str, rejects_path: str, also: Callable[[DataFrame, int], None] | None = None):
        self.log_path = log_path
        self.rejects_path = rejects_path
        self.also = also

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = P.decode_payloads(batch).persist()
        try:
            write_batch(accepted_events(decoded).hint("rebalance", "day"), self.log_path, batch_id, ["day"])
            write_batch(rejections(decoded), self.rejects_path, batch_id)
            if self.also is not None:
                self.also(accepted_events(decoded), batch_id)
        finally:
            decoded.unpersist()


def start_payload_ingest(
    payloads: DataFrame,
    log_path: str,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    also: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start landing a stream of posted requests; returns the running query."""
    ensure_checkpoint_dir(payloads.sparkSession)
    writer = payloads.writeStream.foreachBatch(PayloadLander(log_path, rejects_path, also)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).queryName("payload_ingest").start()


def read_ingested(spark, log_path: str) -> DataFrame:
    """The accepted events landed so far."""
    return spark.read.parquet(log_path).select(*LOG_COLUMNS)


def request_quality(decoded: DataFrame) -> DataFrame:
    """Per request: arrival hour start, status flags and accepted and rejected element counts."""
    ok = F.col("status") == F.lit(P.OK)
    single = F.col("endpoint") == F.lit(P.SINGLE)

    def good(e):
        return F.when(single, strict_reason(e["user_id"], e["ts_ms"])).otherwise(lenient_reason(e["user_id"], e["ts_ms"])).isNull()

    n = F.when(ok, F.size("events")).otherwise(F.lit(0))
    accepted = F.when(ok, F.size(F.filter("events", good))).otherwise(F.lit(0))
    return decoded.select(
        (F.floor(F.col("received_ms") / F.lit(HOUR_MS)) * F.lit(HOUR_MS)).cast("long").alias("hour_start_ms"),
        (F.col("status") == F.lit(P.BAD_JSON)).cast("long").alias("_bad"),
        (F.col("status") == F.lit(P.EMPTY_BATCH)).cast("long").alias("_empty"),
        accepted.cast("long").alias("_acc"),
        (n - accepted).cast("long").alias("_rej"),
    )


def quality_by_hour(payloads: DataFrame) -> DataFrame:
    """Requests, bad bodies, empty batches, accepted and rejected events per arrival hour.

    A plain aggregate, so it runs on a batch DataFrame or, with one row of
    state per hour, on a stream.
    """
    return (
        request_quality(P.decode_payloads(payloads))
        .groupBy("hour_start_ms")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("_bad").alias("bad_json"),
            F.sum("_empty").alias("empty_batches"),
            F.sum("_acc").alias("accepted_events"),
            F.sum("_rej").alias("rejected_events"),
        )
    )


QUALITY_COLUMNS = ["hour_start_ms", "requests", "bad_json", "empty_batches", "accepted_events", "rejected_events"]


class HourUpserter:
    """``foreachBatch`` sink of the updated hour rows: replace them in a table partitioned by day."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.col("hour_start_ms") / F.lit(24 * HOUR_MS)).cast("int"))
        rows = batch.select(*QUALITY_COLUMNS, day.alias("day"))
        if versions.exists(batch.sparkSession, self.path):
            versions.merge(rows, self.path, ["hour_start_ms"], "day")
            versions.remove_replaced(batch.sparkSession, self.path, KEPT_VERSIONS)
        else:
            versions.replace(rows, self.path, "day")


def start_quality_monitor(payloads: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the per-arrival-hour quality table current; state is one row per hour.

    Bodies are long and slow to decode, and a landed file may hold all of a batch in one
    row group. So requests are spread over all tasks before they are decoded.
    """
    ensure_checkpoint_dir(payloads.sparkSession)
    writer = (
        quality_by_hour(payloads.repartition("request_id"))
        .writeStream.outputMode("update")
        .foreachBatch(HourUpserter(path))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).queryName("quality_monitor").start()


class DedupLander:
    """``foreachBatch`` sink: rows that equal no earlier row, to a log partitioned by event day.

    Equal rows have the same arrival time. So a batch is compared only with the part of
    the log whose arrival times lie in its own range, which the Parquet reader finds
    without reading the rest.
    """

    def __init__(self, log_path: str):
        self.log_path = log_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrival = F.col("received_ms")
        first, last, unknown = batch.agg(F.min(arrival), F.max(arrival), F.count_if(arrival.isNull())).first()
        rows = batch.select(*WEB_EVENT_FIELDS, F.lit(False).alias("landed"))
        if store.path_exists(spark, self.log_path):
            same_arrival = arrival.between(first, last) | arrival.isNull() if unknown else arrival.between(first, last)
            log = spark.read.schema(rows.drop("landed").schema.add(BATCH_COL, "long")).parquet(self.log_path)
            earlier = log.where(same_arrival & (F.col(BATCH_COL) != batch_id))
            rows = rows.union(earlier.select(*WEB_EVENT_FIELDS, F.lit(True)))
        new = rows.groupBy(*WEB_EVENT_FIELDS).agg(F.bool_or("landed").alias("landed")).where("NOT landed").drop("landed")
        write_batch(new.withColumn("day", utc_day("ts_ms")).hint("rebalance", "day"), self.log_path, batch_id, ["day"])


def start_dedup_landing(events: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land the event stream by event day, dropping rows equal to any earlier row.

    A batch that is run again after a restart replaces its own rows, so none is written
    twice. Rows without a usable time land under a null day.
    """
    writer = events.writeStream.foreachBatch(DedupLander(log_path)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).queryName("dedup_landing").start()
