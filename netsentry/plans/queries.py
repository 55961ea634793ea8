"""Queries over a folder of input tables: each takes ``(spark, folder)``.

These are the entry points a scheduler or notebook calls; each loads the
tables it needs from ``folder`` and returns a DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsentry import sources as src
from netsentry.operators import alerts as al
from netsentry.operators import exposure as ex
from netsentry.operators import flatten as fl
from netsentry.operators import hunting as hu
from netsentry.operators import inventory as iv
from netsentry.operators import monitor as mo
from netsentry.operators import rejects as rj
from netsentry.operators import reports as rp
from netsentry.operators import scans as sc
from netsentry.operators import traffic as tr
from netsentry.operators.common import dedup_records
from netsentry.plans import backfill as bf
from netsentry.plans import jobs as jb
from netsentry.plans.inputs import alert_feed, alert_records, flows, scan_records, table, xdr_feed, xdr_records
from netsentry.schema import (
    IDS_TOPIC, MESSAGE_COLUMNS, RECORD_ID, VDS_TOPIC, WAF_TOPIC, XDR_TOPICS, xdr_schema,
)
from netsentry.session import checkpoint_root, scratch_path
from netsentry.sinks.store import BatchStore

# --- traffic -----------------------------------------------------------------


def project_flows(spark: SparkSession, folder: str) -> DataFrame:
    """The six traffic fields of every accepted connection record."""
    return tr.project_flows(xdr_records(spark, folder, fields=tr.TRAFFIC_FIELDS)).select(*tr.FLOW_COLUMNS)


def finished_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted connection records whose end time is not 0."""
    return flows(spark, folder).select(*tr.FLOW_COLUMNS)


def traffic_by_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per minute and direction over finished flows; both directions always present."""
    return tr.traffic_by_direction(flows(spark, folder))


def traffic_by_proto(spark: SparkSession, folder: str) -> DataFrame:
    """Up plus down bytes per minute and protocol."""
    return tr.traffic_by_proto(flows(spark, folder))


def traffic_by_direction_proto(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per minute, direction and protocol."""
    return tr.traffic_by_direction_proto(flows(spark, folder))


def traffic_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Up plus down bytes per minute and source address; a missing address is its own group."""
    return tr.traffic_by_ip(flows(spark, folder))


def traffic_by_ip_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per minute, source address and direction."""
    return tr.traffic_by_ip_direction(flows(spark, folder))


def traffic_by_ip_proto(spark: SparkSession, folder: str) -> DataFrame:
    """Up plus down bytes per minute, source address and protocol."""
    return tr.traffic_by_ip_proto(flows(spark, folder))


def traffic_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Finest traffic grain: bytes and flow count per minute, source, protocol and direction."""
    return tr.traffic_detail(flows(spark, folder))


def traffic_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The four traffic groupings in one result, labelled, before the split by direction."""
    return tr.traffic_grouping_sets(flows(spark, folder))


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic rolled up to hours per source address and direction, for long dashboards."""
    return tr.hourly_traffic(flows(spark, folder))


def top_sources_by_bytes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k source addresses that moved the most bytes in each hour."""
    return tr.top_sources_by_bytes(tr.hourly_traffic(flows(spark, folder)), k)


def late_traffic_corrections(spark: SparkSession, folder: str, lateness: int = 60) -> DataFrame:
    """The partial rows that late-arriving flows add to minutes already reported."""
    return tr.late_traffic_corrections(flows(spark, folder, keep_arrival=True), lateness)


def rollup_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every rollup accounts for the same bytes as the finished flows."""
    return tr.rollup_reconciliation(flows(spark, folder))


def merge_traffic_totals(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Add the feed's traffic to the stored finest-grain totals; return the totals now stored.

    Merging the same feed into a store again replaces what it added before.
    """
    store = BatchStore(spark, store_root or scratch_path(spark, "traffic-totals"))
    store.seed({"traffic_detail": table(spark, folder, "traffic_state").select(*jb.DETAIL_KEYS, *jb.DETAIL_MEASURES)})
    store.write_batch(0, {"traffic_detail": traffic_detail(spark, folder)})
    return jb.traffic_totals(store).select(*jb.DETAIL_KEYS, *jb.DETAIL_MEASURES)


# --- scans -------------------------------------------------------------------


def _scan_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sc.scan_key_rows(sc.scan_candidates(scan_records(spark, folder, sc.SCAN_FIELDS)))


def _materialized_scan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed scan rows written once to the checkpoint folder, for plans that read them twice."""
    checkpoint_root(spark)
    return _scan_rows(spark, folder).checkpoint(eager=True)


def internal_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted scan-topic records whose destination is a private IPv4 address."""
    return sc.internal_targets(sc.scan_candidates(scan_records(spark, folder, sc.SCAN_FIELDS)))


def half_open_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates that completed the first handshake step but not the second."""
    return sc.half_open_connections(sc.scan_candidates(scan_records(spark, folder, sc.SCAN_FIELDS)))


def probe_like_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates that are very short or very small, as scanners produce."""
    return sc.probe_like_connections(sc.scan_candidates(scan_records(spark, folder, sc.SCAN_FIELDS)))


def scan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Scan keys of each candidate record, one row per detector it feeds."""
    return sc.scan_keys(_scan_rows(spark, folder))


def scan_half_open(spark: SparkSession, folder: str) -> DataFrame:
    """Half-open scan alerts per source, bucket and port class."""
    return sc.scan_half_open(_scan_rows(spark, folder))


def scan_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on sources whose probe-like connections in a bucket exceed the threshold."""
    return sc.scan_by_source(_scan_rows(spark, folder))


def scan_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on internal hosts that received more probe-like connections than allowed."""
    return sc.scan_by_target(_scan_rows(spark, folder))


def scan_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All scan alerts of the three detectors, each with a stable id."""
    return sc.scan_alerts(_scan_rows(spark, folder))


def scan_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each alerting scan group with the positions of its records."""
    rows = _materialized_scan_rows(spark, folder)
    return sc.scan_groups(rows, sc.scan_alerts(rows))


def scan_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Every counted record behind each scan alert."""
    rows = _materialized_scan_rows(spark, folder)
    return sc.scan_evidence(rows, sc.scan_alerts(rows))


def scan_campaigns(spark: SparkSession, folder: str, gap: int = 60) -> DataFrame:
    """Back-to-back scan alerts of one host and detector joined into campaigns."""
    return sc.scan_campaigns(sc.scan_alerts(_scan_rows(spark, folder)), gap)


def scan_fanout_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per scanning source and hour, estimated distinct targets and ports."""
    return sc.scan_fanout_approx(_scan_rows(spark, folder))


def merge_scan_alerts(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Extend the stored scan alerts with the feed's alerts; return the alerts now stored.

    Stored ids are kept, and merging the same feed again changes nothing.
    """
    store = BatchStore(spark, store_root or scratch_path(spark, "scan-alerts"))
    jb.seed_scan_alerts(store, table(spark, folder, "scan_alert_state"))
    jb.add_scan_alerts(store, 0, scan_alerts(spark, folder))
    return jb.stored_scan_alerts(store)


# --- alerts ------------------------------------------------------------------


def _vds_records(spark, folder, fields=al.ALERT_FACT_FIELDS):
    return alert_records(spark, folder, VDS_TOPIC, fields)


def _waf_records(spark, folder, fields=al.ALERT_FACT_FIELDS):
    return alert_records(spark, folder, WAF_TOPIC, fields)


def _ids_alerts(spark, folder):
    return al.ids_alerts(alert_records(spark, folder, IDS_TOPIC))


def ids_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised intrusion alert rows."""
    return _ids_alerts(spark, folder).select(*al.IDS_COLUMNS)


def vds_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Virus alert rows with connection, geo, file and URL context."""
    return al.vds_alerts(_vds_records(spark, folder, al.ALERT_CONTEXT_FIELDS))


def waf_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Web-firewall alert rows with category, tags, rule and HTTP context."""
    return al.waf_alerts(_waf_records(spark, folder, al.ALERT_CONTEXT_FIELDS))


def _tagged_records(spark, folder):
    return alert_records(spark, folder, [VDS_TOPIC, WAF_TOPIC], ["Offline_Tag", "Task_Id"])


def run_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Run tag, route and task id of each VDS and WAF record."""
    return al.run_tag(_tagged_records(spark, folder))


def route_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert table, evidence table and counting decision of each VDS and WAF alert."""
    return al.route_alerts(al.run_tag(_tagged_records(spark, folder)))


def ids_daily_counts(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Intrusion alerts per day in nine category counters."""
    return al.ids_daily_counts(_ids_alerts(spark, folder), tz)


def vds_daily_counts(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Virus alerts of counted runs per day in twelve type counters."""
    return al.vds_daily_counts(_vds_rows(spark, folder), tz)


def waf_daily_counts(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Web-firewall alerts of online runs per day in fourteen attack counters."""
    return al.waf_daily_counts(_waf_rows(spark, folder), tz)


def alert_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The flat connection record kept as evidence for each VDS and WAF alert."""
    records = alert_records(spark, folder, [VDS_TOPIC, WAF_TOPIC], None)
    return al.alert_evidence(records)


def alerts_with_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Each VDS and WAF alert paired with its evidence record."""
    alerts = (al.vds_alert_rows(_vds_records(spark, folder), http=False)
              .unionByName(al.waf_alert_rows(_waf_records(spark, folder), http=False), allowMissingColumns=True))
    evidence_records = alert_records(spark, folder, [VDS_TOPIC, WAF_TOPIC], ["Time", "Offline_Tag", "Task_Id"])
    evidence = al.alert_evidence(evidence_records, columns=["time"])
    return al.alerts_with_evidence(alerts, evidence)


def _new_day_counts(spark, folder):
    return (al.day_count_rows(ids_daily_counts(spark, folder), "ids")
            .unionByName(al.day_count_rows(vds_daily_counts(spark, folder), "vds"))
            .unionByName(al.day_count_rows(waf_daily_counts(spark, folder), "waf")))


def merge_day_counts(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Add the feed's alerts to the stored daily counters; return the counters now stored.

    Merging the same feed into a store again replaces what it added before.
    """
    store = BatchStore(spark, store_root or scratch_path(spark, "day-counts"))
    columns, by_job = ["day", "category", "alerts", "job"], {"count_deltas": ["job"]}
    store.seed({"count_deltas": table(spark, folder, "day_count_state").select(columns)}, by_job)
    store.write_batch(0, {"count_deltas": _new_day_counts(spark, folder).select(columns)}, by_job)
    return jb.day_counts(store).select("day", "job", "category", "alerts")


# --- sources -----------------------------------------------------------------


def read_xdr_topics(spark: SparkSession, folder: str, topics=None) -> DataFrame:
    """The connection topics as one stream of distinct messages."""
    return src.read_xdr_topics(xdr_feed(spark, folder), topics, src.distinct_stored_messages).select(*MESSAGE_COLUMNS)


def read_alert_topic(spark: SparkSession, folder: str, topic: str = IDS_TOPIC, start_offsets=None) -> DataFrame:
    """One alert topic from per-partition start offsets (all of it by default)."""
    msgs = src.read_alert_topic(alert_feed(spark, folder), topic, start_offsets, src.distinct_stored_messages)
    return msgs.select(*MESSAGE_COLUMNS)


def _all_lines(spark, folder):
    feeds = [src.distinct_stored_messages(feed(spark, folder)) for feed in (xdr_feed, alert_feed)]
    return src.split_lines(feeds[0].unionByName(feeds[1]))


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every distinct message, numbered from 1."""
    return _all_lines(spark, folder).select(*RECORD_ID, "line")


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that are JSON records, trimmed."""
    return src.decode_json(_all_lines(spark, folder)).select(*RECORD_ID, "record")


def reject_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and records a job cannot use, with the job, raw text and reason."""
    return rj.reject_bad_lines(_all_lines(spark, folder))


def flatten_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Connection records in the Section_Field layout, '' for missing fields."""
    records = src.parse_records(src.messages(xdr_feed(spark, folder), XDR_TOPICS), xdr_schema())
    return dedup_records(fl.flatten_paths(records.filter("rec is not null"), RECORD_ID))


def flatten_any(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every decoded record of both feeds, one column per leaf path.

    The schema is inferred from the records themselves, so fields outside the
    catalogue are covered too.
    """
    records = src.decode_json(_all_lines(spark, folder)).select(*RECORD_ID, "record")
    schema = src.infer_record_schema(records, scratch_path(spark, "record-text"))
    parsed = records.select(*RECORD_ID, F.from_json(F.col("record"), schema).alias("rec"))
    return fl.flatten_any(parsed, "rec", keep=RECORD_ID)


def flatten_xdr(spark: SparkSession, folder: str) -> DataFrame:
    """The 227 flat columns of every decoded connection record."""
    records = src.parse_records(src.messages(xdr_feed(spark, folder), XDR_TOPICS), xdr_schema())
    return dedup_records(fl.flatten_xdr(records.filter("rec is not null"), RECORD_ID))


# --- monitoring --------------------------------------------------------------


def _both_feeds(spark, folder):
    return src.messages(xdr_feed(spark, folder)).unionByName(src.messages(alert_feed(spark, folder)))


def sink_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Batches, rows and newest row id written per job and minute."""
    return mo.sink_progress(table(spark, folder, "write_log"))


def stalled_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes in which a job received messages but wrote nothing then or in the next minute."""
    msgs = src.distinct_messages(_both_feeds(spark, folder))
    return mo.stalled_jobs(msgs, table(spark, folder, "write_log"))


def silent_periods(spark: SparkSession, folder: str, as_of: int = 1778025600, gap: int = 3600) -> DataFrame:
    """Stretches of an hour or more without writes, per job, up to the check time."""
    return mo.silent_periods(table(spark, folder, "write_log"), as_of, gap)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Saved position, retained range and unread messages per consumer and partition."""
    return mo.consumer_lag(table(spark, folder, "topic_offsets"), _both_feeds(spark, folder))


def resume_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The messages each consumer reads when it restarts from its saved offsets."""
    return mo.resume_from_offsets(table(spark, folder, "topic_offsets"), _both_feeds(spark, folder))


def time_parts(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Batch times as epoch seconds and hour and minute labels."""
    return mo.time_parts(table(spark, folder, "write_log"), tz)


def sensor_health(spark: SparkSession, folder: str) -> DataFrame:
    """How complete, well-timed and prompt each sensor's connection records are, per day."""
    return mo.sensor_health(xdr_records(spark, folder, fields=mo.SENSOR_FIELDS))


# --- reports -----------------------------------------------------------------


def _vds_rows(spark, folder):
    return al.vds_alerts(_vds_records(spark, folder), http=False)


def _waf_rows(spark, folder):
    return al.waf_alerts(_waf_records(spark, folder), http=False)


def daily_security_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One dashboard row per day: alerts of each kind, scan alerts and traffic bytes."""
    return rp.daily_security_summary(_ids_alerts(spark, folder), _vds_rows(spark, folder), _waf_rows(spark, folder),
                                     scan_alerts(spark, folder), traffic_detail(spark, folder))


def ip_threat_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per address: traffic sent and received, scans as source and target, alerts raised."""
    return rp.ip_threat_profile(traffic_detail(spark, folder), scan_alerts(spark, folder),
                                _ids_alerts(spark, folder), _vds_rows(spark, folder), _waf_rows(spark, folder))


def alert_geo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and distinct sources per day, alert kind and source country."""
    return rp.alert_geo_counts(_ids_alerts(spark, folder), _vds_rows(spark, folder), _waf_rows(spark, folder))


def waf_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, firewall rule and attack: alerts, clients, first and last time."""
    return rp.waf_rule_hits(_waf_rows(spark, folder))


def vds_threat_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per threat name: alerts, internal hosts, files, first and last time."""
    return rp.vds_threat_summary(_vds_rows(spark, folder))


def alert_scan_correlation(spark: SparkSession, folder: str, window: int = 3600) -> DataFrame:
    """Intrusion alerts paired with source scan alerts of the same address within a window."""
    return rp.alert_scan_correlation(_ids_alerts(spark, folder), scan_alerts(spark, folder), window)


# --- investigations ------------------------------------------------------------


def exposure_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that an infection can have reached from the internal hosts with a virus alert, and when first."""
    contacts = ex.internal_contacts(xdr_records(spark, folder, fields=ex.CONTACT_FIELDS))
    return ex.exposure_spread(contacts, ex.first_alerts(alert_records(spark, folder, VDS_TOPIC, ex.ALERT_FIELDS)))


def service_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Services that internal hosts were seen to offer: who used them, how much and when."""
    return iv.service_inventory(xdr_records(spark, folder, fields=iv.SERVICE_FIELDS))


def beaconing_hosts(spark: SparkSession, folder: str, min_contacts: int = hu.MIN_CONTACTS) -> DataFrame:
    """Internal hosts that contact an outside service again and again, and how steady the intervals are."""
    return hu.beaconing_hosts(xdr_records(spark, folder, fields=hu.BEACON_FIELDS), min_contacts)


def indicator_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Clients that looked up or visited a web host known to have delivered a virus."""
    return hu.indicator_sweep(xdr_records(spark, folder, fields=hu.SWEEP_FIELDS),
                              alert_records(spark, folder, VDS_TOPIC, hu.BAD_HOST_FIELDS))


# --- jobs (write their tables, then return what they stored) ---------------------


def traffic_rollup_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Run the traffic job over the whole feed; return the finest-grain totals it stored."""
    store = jb.run_traffic_job(spark, xdr_feed(spark, folder), store_root or scratch_path(spark, "traffic"))
    return jb.traffic_totals(store).select(*jb.DETAIL_KEYS, *jb.DETAIL_MEASURES)


def port_scan_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Run scan detection over the whole feed; return its alerts with their stored ids.

    A key already in the stored alerts keeps that alert's id.
    """
    store = BatchStore(spark, store_root or scratch_path(spark, "portscan"))
    jb.seed_scan_alerts(store, table(spark, folder, "scan_alert_state"))
    jb.run_job(store, "portscan", xdr_feed(spark, folder))
    return jb.current_scan_alerts(store).select(*sc.SCAN_KEY, "hits", "alert_id")


def catch_up_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Run all five jobs once from their saved offsets and add the results to what is stored.

    One row per consumer and partition: where it started, where it will go on,
    and how many messages, accepted and rejected lines it read.
    """
    store = BatchStore(spark, store_root or scratch_path(spark, "catch-up"))
    jb.seed_state(store, table(spark, folder, "traffic_state"), table(spark, folder, "scan_alert_state"),
                  table(spark, folder, "day_count_state"))
    xdr, alerts = xdr_feed(spark, folder), alert_feed(spark, folder)
    feeds = {"traffic": xdr, "portscan": xdr, "ids": alerts, "vds": alerts, "waf": alerts}
    return jb.catch_up(store, feeds, table(spark, folder, "topic_offsets"))


def ids_alert_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Run IDS ingestion over the whole feed; return the alert rows it stored."""
    store = jb.run_alert_job(spark, alert_feed(spark, folder), store_root or scratch_path(spark, "ids"), IDS_TOPIC)
    return store.read("alert_ids").select(*al.IDS_COLUMNS)


def ids_evidence_job(spark: SparkSession, folder: str, window: int = hu.WINDOW, store_root: str | None = None) -> DataFrame:
    """Store intrusion alerts, find the connection behind each and store it as evidence; return what was found."""
    store = jb.run_alert_job(spark, alert_feed(spark, folder), store_root or scratch_path(spark, "ids-evidence"), IDS_TOPIC)
    jb.add_ids_evidence(store, xdr_feed(spark, folder), window)
    return jb.linked_ids_alerts(store)


def vds_alert_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Run VDS ingestion over the whole feed; return the alert rows it stored."""
    store = jb.run_alert_job(spark, alert_feed(spark, folder), store_root or scratch_path(spark, "vds"), VDS_TOPIC)
    return store.read(jb.alert_table_name(VDS_TOPIC)).select(*al.VDS_COLUMNS)


def waf_alert_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Run WAF ingestion over the whole feed; return the alert rows it stored."""
    store = jb.run_alert_job(spark, alert_feed(spark, folder), store_root or scratch_path(spark, "waf"), WAF_TOPIC)
    return store.read(jb.alert_table_name(WAF_TOPIC)).select(*al.WAF_COLUMNS)


def write_alert_bundle(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Write VDS, WAF and IDS alerts with evidence and counts; report what became visible.

    One row per alert type and target table: stored alerts, evidence rows
    linked to them, and how many entered the daily counters.  VDS and WAF alerts
    and their evidence must match one to one; IDS alerts have no evidence.
    """
    root = store_root or scratch_path(spark, "alerts")
    feed = alert_feed(spark, folder)
    store = jb.run_alert_job(spark, feed, root, VDS_TOPIC)
    jb.run_alert_job(spark, feed, root, WAF_TOPIC)
    jb.run_alert_job(spark, feed, root, IDS_TOPIC)
    keep = ["alert_type", "alert_id", "alert_table", "route", "time"]
    alerts = (store.read(jb.alert_table_name(VDS_TOPIC)).select(*keep)
              .unionByName(store.read(jb.alert_table_name(WAF_TOPIC)).select(*keep)))
    evidence = store.read("evidence").select("alert_type", "alert_id", "evidence_table")
    linked = alerts.join(evidence, ["alert_type", "alert_id"], "left")
    counted = F.col("route").isin("online", "rule") & (F.col("alert_type") == "VDS") | (
        (F.col("route") == "online") & (F.col("alert_type") == "WAF"))
    routed = linked.groupBy("alert_type", "alert_table", "evidence_table").agg(
        F.count(F.lit(1)).alias("alerts"), F.count("evidence_table").alias("evidence"),
        F.count_if(counted & F.col("time").isNotNull()).alias("counted"))
    ids_counted = jb.day_counts(store).filter(F.col("job") == "ids").agg(F.coalesce(F.sum("alerts"), F.lit(0)).alias("counted"))
    ids = (store.read("alert_ids").select(F.lit("IDS").alias("alert_type"), F.lit("alert_ids").alias("alert_table"))
           .groupBy("alert_type", "alert_table").agg(F.count(F.lit(1)).alias("alerts"))
           .withColumn("evidence_table", F.lit(None).cast("string")).withColumn("evidence", F.lit(0).cast("bigint"))
           .crossJoin(ids_counted))
    return routed.unionByName(ids)


def alert_store_audit(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Write all alerts with their evidence and counts, then check per job and day that the stored tables agree."""
    root = store_root or scratch_path(spark, "alert-audit")
    for topic in (IDS_TOPIC, VDS_TOPIC, WAF_TOPIC):
        store = jb.run_alert_job(spark, alert_feed(spark, folder), root, topic)
    return jb.audit_alerts(store)


def backfill_job(spark: SparkSession, folder: str, from_day: int = bf.FROM, to_day: int = bf.TO,
                 store_root: str | None = None) -> DataFrame:
    """Recompute a period's traffic totals, scan alerts and daily counters, and replace the stored ones.

    One row per table and time with the rows and amounts before and after.
    """
    store = BatchStore(spark, store_root or scratch_path(spark, "backfill"))
    bf.seed_totals(store, {name: table(spark, folder, name) for name in bf.STORED})
    new = {"traffic_state": traffic_detail(spark, folder), "scan_alert_state": scan_alerts(spark, folder),
           "day_count_state": _new_day_counts(spark, folder)}
    return bf.backfill(store, new, from_day, to_day)
