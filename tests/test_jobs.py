import datetime as dt
import json
import os

from pyspark.sql import functions as F

from netsentry import streaming as st
from netsentry.plans import jobs, queries
from netsentry.schema import VDS_TOPIC, WAF_TOPIC
from netsentry.session import scratch_path
from netsentry.sinks.store import BatchStore
from netsentry.sources import message_stream_from_files
from tests.build import BASE, messages, xdr


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _probes(n, sip="198.51.100.7", t=BASE + 35):
    # Made-up probe connections to many internal hosts on an external-class port.
    return [xdr(time=t, sip=sip, dip=f"10.1.{i // 200}.{i % 200}", dport=22, start=t, end=t + 5,
                serv=(500, 500, 1), hs=(True, True)) for i in range(n)]


def test_scan_job_keeps_every_counted_record_as_flat_evidence(spark):
    feed = messages(spark, [_probes(151)])
    store = jobs.run_scan_job(spark, feed, scratch_path(spark, "scan-job-test"))
    alerts = jobs.current_scan_alerts(store).collect()
    assert [(a.conntype, a.scantype, a.host, a.hits) for a in alerts] == [("allconn", "source", "198.51.100.7", 151)]
    evidence = jobs.current_scan_evidence(store)
    assert evidence.count() == 151
    assert evidence.filter(F.col("conn_sip") != "198.51.100.7").count() == 0
    assert {"alert_id", "alert_type", "time", "tcp_hndshk12", "http_url"} <= set(evidence.columns)


def test_times_in_another_unit_share_one_folder(spark):
    # Made-up half-open connections of a sensor that sends its times a thousand times too large.
    recs = [xdr(time=(BASE + 60 * i) * 1000, dip="10.1.0.1", hs=(True, False)) for i in range(20)]
    store = jobs.run_scan_job(spark, messages(spark, [recs, "{bad"]), scratch_path(spark, "scan-folders-test"))
    assert jobs.current_scan_alerts(store).filter("conntype = 'semiconn'").count() == 20
    assert [r.reason for r in store.read(jobs.QUARANTINE).collect()] == ["not a JSON object with keys"]
    for name in ("scan_records", "scan_key_rows", "scan_hits", "scan_alerts", "portscan_xdr"):
        files = store._load(name).select(F.regexp_replace("_metadata.file_path", "/[^/]*$", "")).distinct()
        assert files.count() == 1, name


def test_scan_stream_decides_a_bucket_over_all_its_batches(spark):
    root = _local(scratch_path(spark, "scan-stream-test"))
    probes = _probes(151)
    first = messages(spark, [probes[:100]], arrival=BASE + 40)
    second = messages(spark, [probes[100:]], first_offset=1, arrival=BASE + 50)
    for i, df in enumerate([first, second]):
        df.coalesce(1).write.parquet(os.path.join(root, "source", f"f{i}"))
    msgs = message_stream_from_files(spark, os.path.join(root, "source", "*"), max_files_per_trigger=1)
    query = st.port_scan_stream(spark, msgs, os.path.join(root, "store"), os.path.join(root, "ckpt"),
                                available_now=True)
    query.awaitTermination()
    store = BatchStore(spark, os.path.join(root, "store"))
    assert store.committed_batches().count() == 2
    alerts = jobs.current_scan_alerts(store).collect()
    assert [(a.scantype, a.hits) for a in alerts] == [("source", 151)]
    assert jobs.current_scan_evidence(store).count() == 151


def test_alert_job_routes_tables_and_counts_only_counted_routes(spark):
    recs = [xdr(Alert={"Local_vtype": "worm"}, Offline_Tag=t, Task_Id="t1") for t in ("online", "offline", "rule")]
    feed = messages(spark, [recs], topic=VDS_TOPIC)
    store = jobs.run_alert_job(spark, feed, scratch_path(spark, "vds-job-test"), VDS_TOPIC)
    alerts = {r.route: r for r in store.read(jobs.alert_table_name(VDS_TOPIC)).collect()}
    assert (alerts["online"].alert_table, alerts["offline"].alert_table, alerts["rule"].alert_table) == (
        "alert_vds", "alert_vds_offline", "alert_vds")
    assert (alerts["offline"].task_id, alerts["rule"].task_id) == ("t1", None)
    evidence = {r.alert_id: r.evidence_table for r in store.read("evidence").collect()}
    assert sorted(evidence.values()) == ["xdr", "xdr_offline", "xdr_offline_rule"]
    counts = jobs.day_counts(store).collect()
    assert [(c.job, c.category, c.alerts) for c in counts] == [("vds", "worm", 2)]


def test_waf_rule_route_is_not_counted(spark):
    recs = [xdr(Alert={"Attack": "attack-rce"}, Offline_Tag=t) for t in ("online", "rule")]
    store = jobs.run_alert_job(spark, messages(spark, [recs], topic=WAF_TOPIC), scratch_path(spark, "waf-job-test"),
                               WAF_TOPIC)
    assert [(c.category, c.alerts) for c in jobs.day_counts(store).collect()] == [("rce", 1)]


def test_alert_bundle_holds_all_three_kinds(spark, sf):
    rows = queries.write_alert_bundle(spark, sf).collect()
    assert {r.alert_type for r in rows} == {"IDS", "VDS", "WAF"}
    ids, = [r for r in rows if r.alert_type == "IDS"]
    counted = sum(sum(day) - day.day for day in queries.ids_daily_counts(spark, sf).collect())
    assert (ids.alert_table, ids.evidence_table, ids.evidence) == ("alert_ids", None, 0)
    assert (ids.alerts, ids.counted) == (queries.ids_alerts(spark, sf).count(), counted)
    assert all(r.evidence == r.alerts for r in rows if r.alert_type != "IDS")


def test_starting_offsets_from_commits(spark):
    at = dt.datetime(2024, 1, 1)
    offsets = spark.createDataFrame(
        [("ids", "ids-alert", 0, 5, at), ("ids", "ids-alert", 0, 7, at + dt.timedelta(seconds=1)),
         ("ids", "ids-alert", 1, 2, at), ("ids", "ids-alert", 2, 99, at)],
        "consumer string, topic string, kafka_partition int, committed_offset bigint, committed_at timestamp")
    ids = spark.createDataFrame([("ids-alert", p, o) for p in (0, 1, 2) for o in range(3, 10)],
                                "topic string, kafka_partition int, kafka_offset bigint")
    got = st.starting_offsets_json(offsets, ids, "ids", ["ids-alert"])
    assert json.loads(got) == {"ids-alert": {"0": 7, "1": -1, "2": -1}}


def test_ids_stream_counters_equal_batch_counters(spark):
    from netsentry.operators import alerts as al
    from netsentry.schema import IDS_TOPIC, ids_schema
    from netsentry.sources import parse_records

    # Made-up intrusion records over two days, with a copy delivered again in the second file.
    def rec(i, label):
        return {"Time": (BASE + i * 40000) * 1_000_000, "Proto": 6, "Threat_class": label, "Src_ip": "198.51.100.1"}

    first = messages(spark, [[rec(0, "DDos"), rec(1, "Malware")], [rec(2, "odd")]], topic=IDS_TOPIC)
    second = messages(spark, [[rec(3, "CandC")]], topic=IDS_TOPIC, first_offset=2, arrival=BASE + 500)
    copy = messages(spark, [[rec(2, "odd")]], topic=IDS_TOPIC, first_offset=1, arrival=BASE + 61)
    root = _local(scratch_path(spark, "ids-stream-test"))
    for i, df in enumerate([first, second.unionByName(copy)]):
        df.coalesce(1).write.parquet(os.path.join(root, "source", f"f{i}"))
    msgs = message_stream_from_files(spark, os.path.join(root, "source", "*"), max_files_per_trigger=1)
    st.alert_stream(spark, msgs, os.path.join(root, "store"), os.path.join(root, "ckpt"), IDS_TOPIC,
                    available_now=True).awaitTermination()
    store = BatchStore(spark, os.path.join(root, "store"))
    stored = sorted((r.day, r.category, r.alerts) for r in jobs.day_counts(store).collect())
    feed = first.unionByName(second)
    batch = al.day_count_rows(al.ids_daily_counts(al.ids_alerts(parse_records(feed, ids_schema()))), "ids")
    assert stored == sorted((r.day, r.category, r.alerts) for r in batch.collect())
    assert store.read("alert_ids").count() == 4
