"""Pipeline health: sink progress, stalls, silences, consumer positions.

These read the message feeds, the committed consumer offsets and the log of
batches written by the jobs.  Aggregations come first, so the windows and
joins run on per-minute or per-partition rows, never on raw messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsentry.functions import day_start, epoch_seconds, hour_label, minute_label, minute_start
from netsentry.operators.common import dedup_records
from netsentry.schema import ALERT_TOPICS, RECORD_ID, SCAN_TOPIC, XDR_TOPICS
from netsentry.session import saved
from netsentry.sources.feed_sql import epoch_seconds_sql, jlong, jstr, record_ctes
from netsentry.sources.records import WHITE_SPACE

JOBS = ["traffic", "portscan", "ids", "vds", "waf"]

# Which job consumes each topic.
TOPIC_JOBS = {
    "xdr": ["traffic", "portscan"],
    "xdrHttp": ["traffic"],
    "xdrFile": ["traffic"],
    "ids-alert": ["ids"],
    "vds-alert": ["vds"],
    "waf-alert": ["waf"],
}

SENSOR_FIELDS = ["Vendor", "Time", "ConnSt.FlowUp", "ConnSt.FlowDown", "ConnTime.Start", "ConnTime.End"]
# A record that arrives more than this many seconds after its connection ended is late.
LATE = 600


def _epoch(ts):
    return F.unix_seconds(ts)


def sink_progress(write_log: DataFrame) -> DataFrame:
    """Per job and minute: batches written (retries once), rows written, newest row id."""
    batches = write_log.groupBy("job", "target", "batch_time").agg(
        F.max("rows_written").alias("rows_written"), F.max("max_row_id").alias("max_row_id"))
    return (batches.withColumn("minute", minute_start(_epoch(F.col("batch_time"))))
            .groupBy("job", "minute")
            .agg(F.count(F.lit(1)).alias("batches"), F.sum("rows_written").alias("rows_written"),
                 F.coalesce(F.max("max_row_id"), F.lit(0)).alias("high_water")))


def _write_minutes(write_log: DataFrame) -> DataFrame:
    return (write_log.filter(F.col("rows_written") > 0)
            .select("job", minute_start(_epoch(F.col("batch_time"))).alias("minute")).distinct())


def job_messages(msgs: DataFrame) -> DataFrame:
    """Distinct messages per job and arrival minute."""
    jobs = F.create_map(*[x for topic, jobs in TOPIC_JOBS.items() for x in (F.lit(topic), F.array(*map(F.lit, jobs)))])
    return (msgs.select(F.explode(F.try_element_at(jobs, F.col("topic"))).alias("job"),
                        minute_start(_epoch(F.col("arrival"))).alias("minute"))
            .groupBy("job", "minute").agg(F.count(F.lit(1)).alias("messages")))


def stalled_jobs(msgs: DataFrame, write_log: DataFrame) -> DataFrame:
    """Minutes in which a job received messages but wrote nothing then or in the next minute.

    ``msgs`` are distinct messages of both feeds.
    """
    writes = _write_minutes(write_log)
    covered = writes.select("job", F.explode(F.array(F.col("minute"), F.col("minute") - 60)).alias("minute"))
    return job_messages(msgs).join(covered, ["job", "minute"], "left_anti").select("job", "minute", "messages")


def silent_periods(write_log: DataFrame, as_of: int = 1778025600, gap: int = 3600,
                   jobs: list[str] = JOBS) -> DataFrame:
    """Stretches of at least ``gap`` seconds with no rows written, up to ``as_of``."""
    spark = write_log.sparkSession
    writes = _write_minutes(write_log.filter(_epoch(F.col("batch_time")) < F.lit(as_of)))
    w = Window.partitionBy("job").orderBy("minute")
    nxt = writes.withColumn("next", F.coalesce(F.lead("minute").over(w), F.lit(as_of)))
    gaps = nxt.filter(F.col("next") - F.col("minute") >= F.lit(gap)).select(
        "job", F.col("minute").alias("from_minute"), F.col("next").alias("to_minute"))
    job_list = spark.createDataFrame([(j,) for j in jobs], "job string")
    idle = (job_list.join(writes.select("job").distinct(), "job", "left_anti")
            .select("job", F.lit(None).cast("bigint").alias("from_minute"),
                    F.lit(as_of).cast("bigint").alias("to_minute")))
    return gaps.join(F.broadcast(job_list), "job", "left_semi").unionByName(idle)


def latest_commits(offsets: DataFrame) -> DataFrame:
    """The committed offset with the latest time per consumer, topic and partition (ties: larger)."""
    return offsets.groupBy("consumer", "topic", "kafka_partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed_offset"))


def partition_ranges(msgs: DataFrame) -> DataFrame:
    """Oldest and newest retained offset per topic and partition."""
    return msgs.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("oldest_offset"), F.max("kafka_offset").alias("newest_offset"))


def consumer_lag(offsets: DataFrame, msgs: DataFrame) -> DataFrame:
    """Per consumer and partition: saved position, retained range and unread messages.

    ``msgs`` are the messages of both feeds (copies allowed).  The commits are
    stored first, so Spark knows their size and sends them to the messages, which
    would otherwise be shuffled by partition: a whole Kafka partition in one task.
    """
    commits = saved(latest_commits(offsets), "commits")
    ids = msgs.select("topic", "kafka_partition", "kafka_offset")
    ranges = partition_ranges(ids)
    pending = (ids.join(commits, ["topic", "kafka_partition"], "inner")
               .filter(F.col("kafka_offset") >= F.col("committed_offset"))
               .groupBy("consumer", "topic", "kafka_partition")
               .agg(F.count_distinct("kafka_offset").alias("pending")))
    return (commits.join(ranges, ["topic", "kafka_partition"], "left")
            .join(pending, ["consumer", "topic", "kafka_partition"], "left")
            .select("consumer", "topic", "kafka_partition", "committed_offset", "oldest_offset", "newest_offset",
                    ((F.col("oldest_offset") <= F.col("committed_offset"))
                     & (F.col("committed_offset") <= F.col("newest_offset") + 1)).alias("in_range"),
                    F.coalesce(F.col("pending"), F.lit(0)).alias("pending")))


def resume_from_offsets(offsets: DataFrame, msgs: DataFrame) -> DataFrame:
    """Messages each consumer reads on restart.

    A saved offset inside the retained range is the start; outside it the
    consumer starts after the newest offset and reads nothing old.  The starts
    are stored first, for the same reason as the commits in :func:`consumer_lag`.
    """
    commits = latest_commits(offsets)
    ids = msgs.select("topic", "kafka_partition", "kafka_offset")
    starts = (commits.join(partition_ranges(ids), ["topic", "kafka_partition"], "inner")
              .filter((F.col("committed_offset") >= F.col("oldest_offset"))
                      & (F.col("committed_offset") <= F.col("newest_offset")))
              .select("consumer", "topic", "kafka_partition", F.col("committed_offset").alias("start")))
    return (ids.join(saved(starts, "starts"), ["topic", "kafka_partition"], "inner")
            .filter(F.col("kafka_offset") >= F.col("start"))
            .select("consumer", "topic", "kafka_partition", "kafka_offset").distinct())


def time_parts(write_log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Batch time as epoch seconds, ``yyyyMMddHH`` and ``mm`` labels in ``tz``."""
    ts = F.col("batch_time")
    return write_log.select("log_id", _epoch(ts).alias("epoch"), hour_label(ts, tz).alias("hour_label"),
                            minute_label(ts, tz).alias("minute_label"))


__all__ = ["sink_progress", "stalled_jobs", "silent_periods", "consumer_lag", "resume_from_offsets",
           "time_parts", "latest_commits", "job_messages", "XDR_TOPICS", "ALERT_TOPICS", "SCAN_TOPIC"]


def sensor_health(records: DataFrame) -> DataFrame:
    """Per sensor and day of arrival: records, incomplete ones, times after arrival and delays.

    A delay runs from the end of the connection to the arrival of its message.
    Its 95th percentile is approximate, within a thousandth of the ranks.
    """
    rec = F.col("rec")
    needed = [rec["ConnSt"]["FlowUp"], rec["ConnSt"]["FlowDown"], rec["ConnTime"]["Start"], rec["ConnTime"]["End"], rec["Time"]]
    lacking = needed[0].isNull()
    for field in needed[1:]:
        lacking = lacking | field.isNull()
    arrived, end = _epoch(F.col("arrival")), epoch_seconds(rec["ConnTime"]["End"])
    rows = dedup_records(records.filter("rec is not null").select(
        *RECORD_ID, F.nullif(F.lower(F.btrim(rec["Vendor"], F.lit(WHITE_SPACE))), F.lit("")).alias("sensor"),
        day_start(arrived).alias("day"), lacking.alias("lacking"), (epoch_seconds(rec["Time"]) > arrived).alias("wrong"),
        F.when((end != 0) & (end <= arrived), arrived - end).alias("delay")))
    return rows.groupBy("sensor", "day").agg(
        F.count("*").alias("records"), F.count_if("lacking").alias("incomplete"), F.count_if("wrong").alias("wrong_time"),
        F.count_if(F.col("delay") > LATE).alias("late"), F.percentile_approx("delay", 0.95, 1000).alias("delay_p95"))


# --- reference SQL (DuckDB) ----------------------------------------------------

def _epoch_sql(ts: str) -> str:
    return f"CAST(floor(epoch({ts})) AS BIGINT)"


SINK_PROGRESS_SQL = f"""WITH b AS (
  SELECT job, target, batch_time, MAX(rows_written) AS rows_written, MAX(max_row_id) AS max_row_id
  FROM write_log GROUP BY 1, 2, 3),
m AS (SELECT *, {_epoch_sql('batch_time')} - {_epoch_sql('batch_time')} % 60 AS minute FROM b)
SELECT job, minute, COUNT(*) AS batches, CAST(SUM(rows_written) AS BIGINT) AS rows_written,
       coalesce(MAX(max_row_id), 0) AS high_water
FROM m GROUP BY 1, 2"""

TOPIC_JOBS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS topic, '{j}' AS job" for t, js in TOPIC_JOBS.items() for j in js)

STALLED_JOBS_SQL = f"""WITH msgs AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival FROM xdr_feed
  UNION SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival FROM alert_feed),
tj AS ({TOPIC_JOBS_SQL}),
jm AS (SELECT tj.job, {_epoch_sql('arrival')} - {_epoch_sql('arrival')} % 60 AS minute, COUNT(*) AS messages
       FROM msgs JOIN tj USING (topic) GROUP BY 1, 2),
w AS (SELECT DISTINCT job, {_epoch_sql('batch_time')} - {_epoch_sql('batch_time')} % 60 AS minute
      FROM write_log WHERE rows_written > 0)
SELECT job, minute, messages FROM jm
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.job = jm.job AND (w.minute = jm.minute OR w.minute = jm.minute + 60))"""

SILENT_PERIODS_SQL = f"""WITH w AS (
  SELECT DISTINCT job, {_epoch_sql('batch_time')} - {_epoch_sql('batch_time')} % 60 AS minute FROM write_log
  WHERE rows_written > 0 AND {_epoch_sql('batch_time')} < 1778025600),
n AS (SELECT job, minute, coalesce(lead(minute) OVER (PARTITION BY job ORDER BY minute), 1778025600) AS nxt FROM w),
jobs AS (SELECT * FROM (VALUES {', '.join(f"('{j}')" for j in JOBS)}) v(job))
SELECT job, minute AS from_minute, nxt AS to_minute FROM n WHERE nxt - minute >= 3600 AND job IN (SELECT job FROM jobs)
UNION ALL
SELECT job, CAST(NULL AS BIGINT), CAST(1778025600 AS BIGINT) FROM jobs WHERE job NOT IN (SELECT job FROM w)"""

LATEST_COMMITS_SQL = """commits AS (
  SELECT consumer, topic, kafka_partition,
         arg_max(committed_offset, committed_at::VARCHAR || lpad(committed_offset::VARCHAR, 20, '0')) AS committed_offset
  FROM (SELECT DISTINCT * FROM topic_offsets) GROUP BY 1, 2, 3),
ids AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM xdr_feed
        UNION SELECT DISTINCT topic, kafka_partition, kafka_offset FROM alert_feed),
ranges AS (SELECT topic, kafka_partition, MIN(kafka_offset) AS oldest_offset, MAX(kafka_offset) AS newest_offset
           FROM ids GROUP BY 1, 2)"""

CONSUMER_LAG_SQL = f"""WITH {LATEST_COMMITS_SQL}
SELECT c.consumer, c.topic, c.kafka_partition, c.committed_offset, r.oldest_offset, r.newest_offset,
       (r.oldest_offset <= c.committed_offset AND c.committed_offset <= r.newest_offset + 1) AS in_range,
       (SELECT COUNT(*) FROM ids i WHERE i.topic = c.topic AND i.kafka_partition = c.kafka_partition
          AND i.kafka_offset >= c.committed_offset) AS pending
FROM commits c LEFT JOIN ranges r USING (topic, kafka_partition)"""

RESUME_FROM_OFFSETS_SQL = f"""WITH {LATEST_COMMITS_SQL},
starts AS (SELECT c.consumer, c.topic, c.kafka_partition, c.committed_offset AS start
           FROM commits c JOIN ranges r USING (topic, kafka_partition)
           WHERE c.committed_offset BETWEEN r.oldest_offset AND r.newest_offset)
SELECT s.consumer, s.topic, s.kafka_partition, i.kafka_offset
FROM starts s JOIN ids i ON i.topic = s.topic AND i.kafka_partition = s.kafka_partition AND i.kafka_offset >= s.start"""

TIME_PARTS_SQL = f"""SELECT log_id, {_epoch_sql('batch_time')} AS epoch, strftime(batch_time, '%Y%m%d%H') AS hour_label,
       strftime(batch_time, '%M') AS minute_label FROM write_log"""

_SENSOR_TIMES = [jlong(path) for path in SENSOR_FIELDS[1:]]
SENSOR_HEALTH_SQL = f"""WITH {record_ctes('xdr_feed', XDR_TOPICS)},
r AS (SELECT nullif(lower(regexp_replace({jstr('Vendor')}, '^\\s+|\\s+$', '', 'g')), '') AS sensor,
             CAST(floor(epoch(arrival)) AS BIGINT) AS arrived, {epoch_seconds_sql(jlong('Time'))} AS t,
             {' OR '.join(f'{field} IS NULL' for field in _SENSOR_TIMES)} AS lacking,
             {epoch_seconds_sql(jlong('ConnTime.End'))} AS done FROM recs),
d AS (SELECT *, arrived - arrived % 86400 AS day, CASE WHEN done <> 0 AND done <= arrived THEN arrived - done END AS delay FROM r)
SELECT sensor, day, count(*) AS records, count_if(lacking) AS incomplete, count_if(t > arrived) AS wrong_time,
       count_if(delay > {LATE}) AS late, quantile_disc(delay, 0.95) AS delay_p95 FROM d GROUP BY 1, 2"""
