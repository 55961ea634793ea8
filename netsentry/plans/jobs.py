"""The five processing jobs, one batch at a time.

Each ``*_batch`` function turns one batch of messages into the job's output
tables and writes them to a :class:`~netsentry.sinks.store.BatchStore` under
the batch id, committing them together.  The caller starts the attempt with
``store.begin(batch_id)``.  A batch run takes all messages after the job's
saved offsets as one batch; the streaming jobs call the same functions from
``foreachBatch``, so a stream and a batch run produce the same stored rows.

Intermediate results that several outputs read are written once to the store
and read back, which cuts the lineage and avoids re-parsing JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsentry.functions import is_private_ipv4
from netsentry.operators import alerts as al
from netsentry.operators import hunting as hu
from netsentry.operators import incidents as ic
from netsentry.operators import rejects as rj
from netsentry.operators import scans as sc
from netsentry.operators import traffic as tr
from netsentry.operators.flatten import flat_xdr_columns, flatten_xdr
from netsentry.operators.monitor import LATEST_COMMITS_SQL, TOPIC_JOBS, TOPIC_JOBS_SQL, latest_commits, partition_ranges
from netsentry.schema import (
    IDS_TOPIC, MESSAGE_COLUMNS, SCAN_TOPIC, VDS_TOPIC, WAF_TOPIC, XDR_TOPICS, ids_schema, xdr_fields, xdr_schema,
)
from netsentry.session import saved
from netsentry.sinks.store import SEED, BatchStore
from netsentry.sources import parse_records, split_lines
from netsentry.sources.feed_sql import line_ctes
from netsentry.sources.records import is_blank

DETAIL_KEYS = ["minute", "sip", "proto", "direction"]
DETAIL_MEASURES = ["bytes", "records"]
QUARANTINE = "quarantine"

# Counter tables each job stores as per-batch deltas: (table, keys, measures).
COUNTER_TABLES = {
    "traffic": [
        ("traffic_detail", DETAIL_KEYS, DETAIL_MEASURES),
        ("traffic_by_direction", ["minute", "direction"], ["bytes"]),
        ("traffic_by_proto", ["minute", "proto"], ["bytes"]),
        ("traffic_by_direction_proto", ["minute", "direction", "proto"], ["bytes"]),
        ("traffic_by_ip", ["minute", "sip"], ["bytes"]),
        ("traffic_by_ip_direction", ["minute", "sip", "direction"], ["bytes"]),
        ("traffic_by_ip_proto", ["minute", "sip", "proto"], ["bytes"]),
    ],
    "alerts": [("count_deltas", ["day", "job", "category"], ["alerts"])],
}


def compact_counters(store: BatchStore, job: str, base: dict | None = None) -> None:
    """Fold the committed deltas of a job's counter tables into snapshots."""
    base = base or {}
    store.compact_all([(name, keys, measures, base.get(name)) for name, keys, measures in COUNTER_TABLES[job]])


def _quarantine(msgs: DataFrame, job: str) -> DataFrame:
    # Copies of a message are removed from its few rejected lines, not from whole messages.
    return rj.reject_bad_lines(split_lines(msgs.select(*MESSAGE_COLUMNS)), [job]).distinct()


# --- traffic -------------------------------------------------------------------

def traffic_batch(store: BatchStore, batch_id: int, msgs: DataFrame) -> None:
    """Finest-grain traffic deltas and the seven rollups of one batch of messages."""
    msgs = msgs.filter(F.col("topic").isin(XDR_TOPICS))
    records = parse_records(msgs, xdr_schema(fields=tr.TRAFFIC_FIELDS))
    detail = tr.traffic_detail(tr.finished_flows(tr.project_flows(records)))
    store.write_table(QUARANTINE, batch_id, _quarantine(msgs, "traffic"), ["job"])
    store.write_table("traffic_detail", batch_id, detail)
    written = store.read_current("traffic_detail")
    coarse = {name: df for name, df in tr.rollups_from_detail(written).items() if name != "traffic_detail"}
    store.write_tables(batch_id, coarse)
    store.commit(batch_id)


def traffic_totals(store: BatchStore, base: DataFrame | None = None) -> DataFrame:
    """Stored finest-grain totals: the base table plus every committed batch."""
    return store.totals("traffic_detail", DETAIL_KEYS, DETAIL_MEASURES, base)


# --- port scans ------------------------------------------------------------------

SCAN_ALERTS = ("alert_id bigint, bucket bigint, conntype string, host string, scantype string, port_class string, "
               "hits bigint, crossed boolean, day bigint")
DAY = 86400
YEAR_2100 = 4102444800


def _day(bucket):
    """The day under which a bucket's hits and alerts are stored.

    Buckets that are no plausible date, as of a sensor that sends milliseconds,
    share one, so that they don't each get a folder.
    """
    return F.when(bucket.between(0, YEAR_2100), bucket - bucket % DAY).otherwise(F.lit(-DAY))


def scan_batch(store: BatchStore, batch_id: int, msgs: DataFrame, internal_threshold: int = sc.INTERNAL_THRESHOLD,
               external_threshold: int = sc.EXTERNAL_THRESHOLD) -> None:
    """Add the batch's records to the running hits of their groups, and store what that adds to alerts.

    A group that already was over its threshold gets the new hits and their
    records.  One that has just crossed it gets all of its hits, and the records
    of earlier batches as evidence too.  So a burst split over batches alerts,
    late records join their bucket, and no evidence is written twice.

    Each line is parsed once: flat records that feed a detector and rejected
    lines are stored as they are read, copies included, and ``row`` tells which
    copy counts.  Earlier hits are read by day, earlier records only from the
    batches that hold some of a group that has just crossed its threshold.  An
    alert keeps the id under which its key is stored.
    """
    rec = F.col("rec")
    names = [name for _, _, name, _ in xdr_fields()]
    parsed = parse_records(msgs.filter(F.col("topic") == SCAN_TOPIC), xdr_schema())
    reason = F.when(rec.isNull(), F.lit(rj.NO_RECORD)).otherwise(sc.scan_reject_reason(rec))
    fields = sc.candidate_fields(parsed.filter(rec.isNotNull() | ~is_blank(F.col("line"))), extra=[
        reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("raw"),
        *[c.alias("flat_" + n) for c, n in zip(flat_xdr_columns(rec), names)]])
    kept = fields.filter(F.col("reason").isNotNull() | (is_private_ipv4(F.col("dip")) & sc.is_keyed()))
    store.write_table("scan_records", batch_id, kept.withColumn("row", F.monotonically_increasing_id()))
    stored = store.read_current("scan_records")
    store.write_table(QUARANTINE, batch_id, stored.filter("reason is not null").select(
        F.lit("portscan").alias("job"), "topic", *sc.RECORD_POS, "raw", "reason").distinct(), ["job"])

    narrow = [c for c in stored.columns if not c.startswith("flat_") and c not in ("reason", "raw", "row")]
    cands = stored.filter("reason is null").groupBy(*narrow).agg(F.min("row").alias("row"))
    store.write_table("scan_key_rows", batch_id, sc.scan_key_rows(cands, extra=["row"]).select("row", *sc.SCAN_KEY))
    mine = store.read_current("scan_key_rows")
    store.write_table("scan_hits", batch_id, mine.groupBy(*sc.SCAN_KEY).agg(F.count("*").alias("hits"))
                      .withColumn("day", _day(F.col("bucket"))), ["day"])
    new = store.read_current("scan_hits")
    days = [r["day"] for r in new.select("day").distinct().collect()]

    def earlier(name: str, schema: str | None = None) -> DataFrame:
        return store.read(name, schema).filter(F.col("day").isin(days) & (F.col("batch_id") != batch_id))

    before = earlier("scan_hits").groupBy(*sc.SCAN_KEY).agg(F.sum("hits").alias("before"))
    known = earlier("scan_alerts", SCAN_ALERTS).groupBy(*sc.SCAN_KEY).agg(F.min("alert_id").alias("stored_id"))
    groups = (new.join(before, sc.SCAN_KEY, "left").join(known, sc.SCAN_KEY, "left")
              .withColumn("before", F.coalesce("before", F.lit(0))))
    limit = sc.alert_limit(internal_threshold, external_threshold)
    crossed = F.col("before") <= limit
    alerts = groups.filter(F.col("before") + F.col("hits") > limit).select(
        F.coalesce("stored_id", sc.scan_alert_id(*[F.col(c) for c in sc.SCAN_KEY])).alias("alert_id"), *sc.SCAN_KEY,
        F.when(crossed, F.col("before") + F.col("hits")).otherwise(F.col("hits")).alias("hits"),
        (crossed & (F.col("before") > 0)).alias("crossed"), "day")
    store.write_table("scan_alerts", batch_id, alerts, ["day"])
    decided = store.read_current("scan_alerts")

    def evidence(links: DataFrame, records: DataFrame, at: list[str]) -> DataFrame:
        flat = records.select(*at, *sc.RECORD_POS, *[F.col("flat_" + n).alias(n) for n in names])
        return flat.join(links, at).select(*sc.RECORD_POS, "alert_id", "alert_type", F.col("alert_bucket").alias("bucket"), *names)

    def links(rows: DataFrame, alerts: DataFrame, at: list[str]) -> DataFrame:
        return sc.alerted_rows(rows, alerts).select(
            *at, "alert_id", F.col("conntype").alias("alert_type"), F.col("bucket").alias("alert_bucket"))

    # The links are narrow, so they are hashed, and the flat records needn't be sorted.
    found = evidence(links(mine, decided, ["row"]).hint("shuffle_hash"), stored, ["row"])
    late = decided.filter("crossed")
    held = [r["batch_id"] for r in earlier("scan_hits").join(late, sc.SCAN_KEY, "left_semi")
            .select("batch_id").distinct().collect()]
    if held:
        at = ["batch_id", "row"]
        old = saved(links(store.read("scan_key_rows").filter(F.col("batch_id").isin(held)), late, at), "scan-links")
        found = found.unionByName(evidence(old, store.read("scan_records").filter(F.col("batch_id").isin(held)), at))
    store.write_table("portscan_xdr", batch_id, found)
    store.commit(batch_id)


def _alert_rows(alerts: DataFrame) -> DataFrame:
    return alerts.select("alert_id", *sc.SCAN_KEY, "hits", F.lit(False).alias("crossed"), _day(F.col("bucket")).alias("day"))


def seed_scan_alerts(store: BatchStore, state: DataFrame) -> None:
    """Take over stored scan alerts, so that their ids are kept and their hits grow."""
    store.seed({"scan_alerts": _alert_rows(state)}, {"scan_alerts": ["day"]})


def add_scan_alerts(store: BatchStore, batch_id: int, alerts: DataFrame) -> None:
    """Store finished alerts as one batch."""
    store.write_batch(batch_id, {"scan_alerts": _alert_rows(alerts)}, {"scan_alerts": ["day"]})


def _seeded():
    return F.col("batch_id") == F.lit(SEED)


def current_scan_alerts(store: BatchStore) -> DataFrame:
    """Alerts over all records the store has taken, without the hits it took over."""
    return (store.read("scan_alerts").filter(~_seeded()).groupBy(*sc.SCAN_KEY)
            .agg(F.min("alert_id").alias("alert_id"), F.sum("hits").alias("hits")).select("alert_id", *sc.SCAN_KEY, "hits"))


def stored_scan_alerts(store: BatchStore) -> DataFrame:
    """All stored alerts: those taken over, extended with the hits found since, and new ones."""
    rows = store.read("scan_alerts")
    return sc.merge_scan_alerts(rows.filter(_seeded()), rows.filter(~_seeded()))


def current_scan_evidence(store: BatchStore) -> DataFrame:
    """Flat evidence records of the alerts: one for each hit and detector."""
    return store.read("portscan_xdr")


# --- alerts ------------------------------------------------------------------------

def ids_batch(store: BatchStore, batch_id: int, msgs: DataFrame) -> None:
    """IDS alert rows and their daily count deltas, committed together."""
    msgs = msgs.filter(F.col("topic") == IDS_TOPIC)
    alerts = al.ids_alerts(parse_records(msgs, ids_schema()))
    store.write_table(QUARANTINE, batch_id, _quarantine(msgs, "ids"), ["job"])
    store.write_table("alert_ids", batch_id, alerts)
    written = store.read_current("alert_ids")
    store.write_table("count_deltas", batch_id,
                      al.day_count_rows(al.ids_daily_counts(written), "ids"), ["job"])
    store.commit(batch_id)


def alert_table_name(topic: str) -> str:
    """Store table holding the alerts of one topic (partitioned by target alert table)."""
    return "alerts_" + al.ALERT_TYPE[topic].lower()


def routed_alert_batch(store: BatchStore, batch_id: int, msgs: DataFrame, topic: str) -> None:
    """VDS or WAF alerts routed by run tag, their evidence and daily count deltas, committed together.

    Alerts are one table partitioned by target alert table, evidence one table
    partitioned by target evidence table, so each routing is a single write.
    """
    kind = al.ALERT_TYPE[topic]
    msgs = msgs.filter(F.col("topic") == topic)
    narrow = parse_records(msgs, xdr_schema(with_alert=True, fields=al.ALERT_CONTEXT_FIELDS))
    rows = al.vds_alert_rows(narrow) if topic == VDS_TOPIC else al.waf_alert_rows(narrow)
    table = None
    for (k, route), target in al.ROUTES.items():
        if k == kind:
            cond = F.col("route") == F.lit(route)
            table = F.when(cond, F.lit(target[0])) if table is None else table.when(cond, F.lit(target[0]))
    store.write_table(QUARANTINE, batch_id, _quarantine(msgs, kind.lower()), ["job"])
    store.write_table(alert_table_name(topic), batch_id, rows.withColumn("alert_table", table), ["alert_table"])
    full = parse_records(msgs, xdr_schema(with_alert=True))
    store.write_table("evidence", batch_id, al.alert_evidence(full), ["evidence_table"])
    written = store.read_current(alert_table_name(topic))
    counts = al.vds_daily_counts(written) if topic == VDS_TOPIC else al.waf_daily_counts(written)
    store.write_table("count_deltas", batch_id, al.day_count_rows(counts, kind.lower()), ["job"])
    store.commit(batch_id)


def day_counts(store: BatchStore, base: DataFrame | None = None) -> DataFrame:
    """Stored daily counters: the base table plus every committed batch's deltas."""
    return store.totals("count_deltas", ["day", "job", "category"], ["alerts"], base)


def audit_alerts(store: BatchStore) -> DataFrame:
    """Whether the alerts, evidence and daily counts in a store agree, per job and day."""
    keep = ["job", "alert_type", "alert_id", "time", "counts"]
    none = F.lit(None)
    alerts = store.read("alert_ids").select(F.lit("ids").alias("job"), F.lit("IDS").alias("alert_type"),
                                            none.cast("bigint").alias("alert_id"), "time", F.lit(True).alias("counts"))
    for topic in (VDS_TOPIC, WAF_TOPIC):
        kind = al.ALERT_TYPE[topic]
        counted = [route for (name, route), (_, _, counts) in al.ROUTES.items() if name == kind and counts]
        alerts = alerts.unionByName(store.read(alert_table_name(topic)).withColumns(
            {"job": F.lit(kind.lower()), "counts": F.col("route").isin(counted)}).select(keep))
    return ic.alert_store_audit(alerts, store.read("evidence"), day_counts(store))


LINKS = "alert_links"
LINK = ("kafka_partition int, kafka_offset bigint, line_no int, xdr_topic string, xdr_partition int, xdr_offset bigint, "
        "xdr_line int, xdr_start bigint, equal_ports int")


def add_ids_evidence(store: BatchStore, feed: DataFrame, window: int = hu.WINDOW) -> None:
    """Find the connection behind each stored intrusion alert that has none yet, and store it as its evidence.

    ``feed`` has the connection messages.  Only messages with a found record are
    parsed in full.  An alert without a connection is tried again in the next run.
    """
    links = [name.split()[0] for name in LINK.split(", ")]
    alerts = store.read("alert_ids").join(store.read(LINKS, LINK), al.POSITION, "left_anti")
    batch_id = store.next_batch()
    store.begin(batch_id)
    msgs = feed.filter(F.col("topic").isin(XDR_TOPICS))
    found = hu.alert_connections(parse_records(msgs, xdr_schema(fields=hu.LINK_FIELDS)), alerts, window)
    store.write_table(LINKS, batch_id, found.filter("xdr_topic is not null").select(*links))
    new = store.read_current(LINKS)
    at = {"xdr_topic": "topic", "xdr_partition": "kafka_partition", "xdr_offset": "kafka_offset", "xdr_line": "line_no"}
    message = [F.col(c).alias(at[c]) for c in ("xdr_topic", "xdr_partition", "xdr_offset")]
    named = msgs.join(new.select(*message).distinct(), ["topic", "kafka_partition", "kafka_offset"], "left_semi")
    flat = flatten_xdr(parse_records(named, xdr_schema()), al.RECORD_ID).drop("offline_tag", "task_id").distinct()
    store.write_table("evidence", batch_id, al.ids_evidence(
        new, flat.withColumnsRenamed({column: link for link, column in at.items()})), ["evidence_table"])
    store.commit(batch_id)


def linked_ids_alerts(store: BatchStore) -> DataFrame:
    """Every stored intrusion alert with the position of its evidence, or nulls."""
    alerts = store.read("alert_ids").select(*al.POSITION, "time", "src_ip", "dest_ip")
    return alerts.join(store.read(LINKS, LINK).drop("batch_id"), al.POSITION, "left")


# --- runs from saved offsets ---------------------------------------------------------

OFFSETS = "offsets"
INTAKE = "intake"
COMMIT = "consumer string, topic string, kafka_partition int, committed_offset bigint, committed_at timestamp"
POSITION = "consumer string, topic string, kafka_partition int, start_offset bigint, next_offset bigint"


def job_topics(job: str) -> list[str]:
    """The topics that a job consumes."""
    return [topic for topic, jobs in TOPIC_JOBS.items() if job in jobs]


def job_batch(store: BatchStore, batch_id: int, msgs: DataFrame, job: str) -> None:
    """One batch of a job, by its name."""
    if job == "traffic":
        traffic_batch(store, batch_id, msgs)
    elif job == "portscan":
        scan_batch(store, batch_id, msgs)
    elif job == "ids":
        ids_batch(store, batch_id, msgs)
    else:
        routed_alert_batch(store, batch_id, msgs, job_topics(job)[0])


def positions(store: BatchStore, job: str, msgs: DataFrame, commits: DataFrame | None = None) -> DataFrame:
    """Where a job goes on in each partition of ``msgs``, and where it will stand afterwards.

    With ``commits``, the consumer offsets kept so far, only partitions that have
    one are read.  An offset outside the retained range is lost, and reading goes
    on after the newest message.  Without them, reading starts at the oldest
    message that the store has not taken.

    There is one row per partition, so the rows pass through the driver.
    """
    saved = store.read(OFFSETS, COMMIT).drop("batch_id")
    if commits is not None:
        saved = saved.unionByName(commits.select(*saved.columns))
    latest = latest_commits(saved.filter(F.col("consumer") == job)).drop("consumer")
    after = F.col("newest_offset") + 1
    if commits is not None:
        how, start = "inner", F.when(F.col("committed_offset").between(F.col("oldest_offset"), F.col("newest_offset")),
                                     F.col("committed_offset")).otherwise(after)
    else:
        how, start = "left", F.least(F.greatest("committed_offset", "oldest_offset"), after)
    rows = partition_ranges(msgs).join(latest, ["topic", "kafka_partition"], how).select(
        F.lit(job).alias("consumer"), "topic", "kafka_partition", start.alias("start_offset"), after.alias("next_offset"))
    return store.spark.createDataFrame(rows.collect(), POSITION)


def new_messages(msgs: DataFrame, found: DataFrame) -> DataFrame:
    """The messages from the start offsets on.  Tasks get all positions, so no message moves."""
    starts = F.broadcast(found.select("topic", "kafka_partition", "start_offset"))
    return (msgs.join(starts, ["topic", "kafka_partition"])
            .filter(F.col("kafka_offset") >= F.col("start_offset")).select(*msgs.columns))


def run_job(store: BatchStore, job: str, feed: DataFrame, commits: DataFrame | None = None) -> DataFrame:
    """Run a job once over the messages it has not taken, and commit its results and new offsets together.

    A second run over the same messages writes nothing, and a run after a
    failure starts where the last complete one ended.  Copies of a message have
    one offset, so they are read together and count once.  Returns the positions.
    """
    msgs = feed.filter(F.col("topic").isin(job_topics(job)))
    found = positions(store, job, msgs, commits)
    if found.filter("start_offset < next_offset").isEmpty():
        return found
    batch_id = store.next_batch()
    store.begin(batch_id)
    new = new_messages(msgs, found)
    store.write_table(INTAKE, batch_id, _intake(new, job))
    store.write_table(OFFSETS, batch_id, found.select(
        "consumer", "topic", "kafka_partition", F.col("next_offset").alias("committed_offset"),
        F.current_timestamp().alias("committed_at")))
    job_batch(store, batch_id, new, job)
    return found


def save_offsets(store: BatchStore, batch_id: int, job: str, msgs: DataFrame) -> None:
    """Note with a batch where its job goes on afterwards."""
    after = msgs.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset"))
    store.write_table(OFFSETS, batch_id, after.select(
        F.lit(job).alias("consumer"), "topic", "kafka_partition", "committed_offset", F.current_timestamp().alias("committed_at")))


def _intake(msgs: DataFrame, job: str) -> DataFrame:
    """Messages and non-blank lines per partition, copies once."""
    lines = F.size(F.filter(F.split("value", "\n", -1), lambda line: line.rlike(r"\S")))
    return (msgs.select("topic", "kafka_partition", "kafka_offset", lines.alias("lines")).distinct()
            .groupBy("topic", "kafka_partition").agg(F.count("*").alias("messages"), F.sum("lines").alias("lines"))
            .withColumn("consumer", F.lit(job)))


def seed_state(store: BatchStore, traffic: DataFrame, scans: DataFrame, days: DataFrame) -> None:
    """Take over the totals, scan alerts and daily counters stored so far, so that later runs add to them."""
    detail = traffic.select(*DETAIL_KEYS, *DETAIL_MEASURES)
    store.seed(tr.rollups_from_detail(detail) | {"traffic_detail": detail, "scan_alerts": _alert_rows(scans),
                                                 "count_deltas": days.select("day", "category", "alerts", "job")},
               {"scan_alerts": ["day"], "count_deltas": ["job"]})


def catch_up(store: BatchStore, feeds: dict[str, DataFrame], commits: DataFrame) -> DataFrame:
    """Run all jobs once from their saved offsets; one row per consumer and partition with what it read.

    ``feeds`` has the messages of each job.  ``accepted`` counts the lines that
    became records of the job, ``rejected`` those now in quarantine.
    """
    first = store.next_batch()
    found = None
    for job, feed in feeds.items():
        rows = run_job(store, job, feed, commits)
        found = rows if found is None else found.unionByName(rows)
    keys = ["consumer", "topic", "kafka_partition"]
    taken = store.read(INTAKE, "topic string, kafka_partition int, messages bigint, lines bigint, consumer string")
    rejects = store.read(QUARANTINE, "topic string, kafka_partition int, job string")
    rejected = (rejects.filter(F.col("batch_id") >= first).groupBy(F.col("job").alias("consumer"), "topic", "kafka_partition")
                .agg(F.count("*").alias("rejected")))
    report = found.join(taken.filter(F.col("batch_id") >= first), keys, "left").join(rejected, keys, "left")
    return report.na.fill(0, ["messages", "lines", "rejected"]).select(
        *keys, "start_offset", "next_offset", "messages", (F.col("lines") - F.col("rejected")).alias("accepted"), "rejected")


def run_traffic_job(spark: SparkSession, feed: DataFrame, store_root: str) -> BatchStore:
    """The traffic job over the messages of a feed that the store has not taken."""
    store = BatchStore(spark, store_root)
    run_job(store, "traffic", feed)
    return store


def run_scan_job(spark: SparkSession, feed: DataFrame, store_root: str) -> BatchStore:
    """The scan job over the messages of a feed that the store has not taken."""
    store = BatchStore(spark, store_root)
    run_job(store, "portscan", feed)
    return store


def run_alert_job(spark: SparkSession, feed: DataFrame, store_root: str, topic: str) -> BatchStore:
    """The ingestion job of one alert topic over the messages of a feed that the store has not taken."""
    store = BatchStore(spark, store_root)
    run_job(store, TOPIC_JOBS[topic][0], feed)
    return store


# --- exactly-once intake for streams ----------------------------------------------

SEEN = "seen_messages"


def fresh_messages(store: BatchStore, batch_id: int, msgs: DataFrame) -> DataFrame:
    """The batch's messages that no other committed batch has already taken.

    Message ids are recorded per arrival hour.  A redelivered copy carries the
    same arrival time, so only the hours present in the batch are read back,
    and nothing is ever dropped for arriving late.  The batch's own ids are
    excluded from the check, so a retried batch sees the same input again.
    Copies that arrive in one batch stay, as the jobs count them once.

    Only ids are compared.  The few taken before are stored, so that Spark knows
    their size and needn't move the texts to leave them out.
    """
    ids = ["topic", "kafka_partition", "kafka_offset"]
    second = F.unix_seconds(F.col("arrival"))
    store.write_table(SEEN, batch_id, msgs.select(*ids, (second - second % 3600).alias("hour")), ["hour"])
    mine = store.read_current(SEEN)
    hours = [r["hour"] for r in mine.select("hour").distinct().collect()]
    seen = store.read(SEEN).filter(F.col("hour").isin(hours) & (F.col("batch_id") != batch_id))
    taken = saved(mine.join(seen, [*ids, "hour"], "left_semi").select(*ids).distinct(), "taken-messages")
    return msgs.select(*MESSAGE_COLUMNS).join(taken, ids, "left_anti")


# --- reference SQL (DuckDB) ----------------------------------------------------

CATCH_UP_SQL = f"""WITH {LATEST_COMMITS_SQL},
tj AS ({TOPIC_JOBS_SQL}),
{line_ctes('xdr_feed', None, 'x_')}, {line_ctes('alert_feed', None, 'a_')},
lines AS (SELECT topic, kafka_partition, kafka_offset, line FROM x_lines
          UNION ALL SELECT topic, kafka_partition, kafka_offset, line FROM a_lines),
pos AS (SELECT c.consumer, topic, kafka_partition, newest_offset + 1 AS next_offset,
               CASE WHEN committed_offset BETWEEN oldest_offset AND newest_offset THEN committed_offset
                    ELSE newest_offset + 1 END AS start_offset
        FROM commits c JOIN ranges USING (topic, kafka_partition) JOIN tj USING (topic) WHERE tj.job = c.consumer),
rej AS ({rj.REJECT_BAD_LINES_SQL})
SELECT consumer, topic, kafka_partition, start_offset, next_offset,
  (SELECT COUNT(*) FROM ids i WHERE i.topic = pos.topic AND i.kafka_partition = pos.kafka_partition
     AND i.kafka_offset >= start_offset) AS messages,
  (SELECT COUNT(*) FROM lines l WHERE l.topic = pos.topic AND l.kafka_partition = pos.kafka_partition
     AND l.kafka_offset >= start_offset AND regexp_matches(line, '\\S')) - rejected AS accepted, rejected
FROM (SELECT pos.*, (SELECT COUNT(*) FROM rej r WHERE r.job = pos.consumer AND r.topic = pos.topic
        AND r.kafka_partition = pos.kafka_partition AND r.kafka_offset >= start_offset) AS rejected FROM pos) pos"""
