"""Continuous jobs: traffic rollups, scan detection and alert ingestion.

Each stream hands every micro-batch to the same per-batch function the batch
jobs use (``foreachBatch``), after taking only messages no earlier batch has
taken.  Outputs are written per batch id and committed together, so a batch
that Spark retries after a failure, or replays after a restart from its
checkpoint, replaces its own rows instead of adding to them.  Late records
are never dropped: traffic deltas add to old minutes, and scan buckets grow
whenever they receive records.  Each batch commits the job's new offsets with
its results, so a batch run or a stream with a new checkpoint can go on there.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netsentry.operators.monitor import TOPIC_JOBS, latest_commits, partition_ranges
from netsentry.plans import jobs
from netsentry.sinks.store import BatchStore


@dataclass(frozen=True)
class StreamSettings:
    """Trigger interval (seconds) and intake rate (messages per second)."""

    trigger_seconds: int
    rate: int
    per_partition: bool = False

    def max_offsets(self, partitions: int = 1) -> int:
        """Messages one trigger may read (per partition rates multiply by partitions)."""
        return self.rate * self.trigger_seconds * (partitions if self.per_partition else 1)


# Default cadence and intake of each job.
RATES = {
    "traffic": StreamSettings(trigger_seconds=30, rate=800),
    "portscan": StreamSettings(trigger_seconds=10, rate=1000),
    "ids": StreamSettings(trigger_seconds=5, rate=100, per_partition=True),
    "vds": StreamSettings(trigger_seconds=5, rate=100, per_partition=True),
    "waf": StreamSettings(trigger_seconds=5, rate=100, per_partition=True),
}


def job_source(job: str, partitions: int = 1, **settings) -> dict:
    """Topics and settings with which :func:`~netsentry.sources.kafka_stream` reads a job's messages.

    The job's default rate applies unless ``max_offsets_per_trigger`` is given.
    ``partitions`` is the number of partitions of an alert topic, whose rate is
    per partition.
    """
    return {"topics": jobs.job_topics(job), "max_offsets_per_trigger": RATES[job].max_offsets(partitions)} | settings


def starting_offsets_json(offsets: DataFrame, feed_ids: DataFrame, consumer: str, topics: list[str]) -> str:
    """Kafka ``startingOffsets`` from a consumer's committed offsets.

    A committed offset inside the partition's retained range is the start; one
    outside it (lost or past the newest) starts at the newest offset (-1).
    The result has one entry per partition, so it is small.
    """
    commits = latest_commits(offsets.filter((F.col("consumer") == consumer) & F.col("topic").isin(topics)))
    ranges = partition_ranges(feed_ids.filter(F.col("topic").isin(topics)))
    rows = (commits.join(ranges, ["topic", "kafka_partition"], "left")
            .select("topic", "kafka_partition",
                    F.when((F.col("committed_offset") >= F.col("oldest_offset"))
                           & (F.col("committed_offset") <= F.col("newest_offset")),
                           F.col("committed_offset")).otherwise(F.lit(-1)).alias("start"))
            .collect())
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["topic"], {})[str(r["kafka_partition"])] = int(r["start"])
    return json.dumps(out)


def _start(messages: DataFrame, store: BatchStore, checkpoint: str, job: str, available_now: bool,
           counters: str | None = None, compact_every: int | None = None) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        store.begin(batch_id)
        batch.persist()
        try:
            fresh = jobs.fresh_messages(store, batch_id, batch)
            jobs.save_offsets(store, batch_id, job, fresh)
            jobs.job_batch(store, batch_id, fresh, job)
        finally:
            batch.unpersist()
        if counters and compact_every and (batch_id + 1) % compact_every == 0:
            jobs.compact_counters(store, counters)

    # A unique name per start: a stopped or failed run never blocks the next one.
    writer = (messages.writeStream.queryName(f"{job}_{uuid.uuid4().hex[:8]}").foreachBatch(run)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{RATES[job].trigger_seconds} seconds")
    return writer.start()


def traffic_stream(spark: SparkSession, messages: DataFrame, store_root: str, checkpoint: str,
                   available_now: bool = False, compact_every: int | None = None) -> StreamingQuery:
    """Traffic rollups, current after every batch; late records add to their old minutes.

    With ``compact_every``, the counter tables are folded into snapshots after
    every that many batches, so reading the totals stays cheap.
    """
    store = BatchStore(spark, store_root)
    return _start(messages, store, checkpoint, "traffic", available_now, "traffic", compact_every)


def port_scan_stream(spark: SparkSession, messages: DataFrame, store_root: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Scan detection that decides each bucket over all of its records, whenever they arrive."""
    store = BatchStore(spark, store_root)
    return _start(messages, store, checkpoint, "portscan", available_now)


def alert_stream(spark: SparkSession, messages: DataFrame, store_root: str, checkpoint: str, topic: str,
                 available_now: bool = False, compact_every: int | None = None) -> StreamingQuery:
    """Alert ingestion for one alert topic into alert, evidence and daily count tables."""
    store = BatchStore(spark, store_root)
    return _start(messages, store, checkpoint, TOPIC_JOBS[topic][0], available_now, "alerts", compact_every)
