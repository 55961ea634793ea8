import datetime as dt

import pytest
from pyspark.sql import functions as F

from netsentry.plans import jobs
from netsentry.schema import IDS_TOPIC
from netsentry.session import scratch_path
from netsentry.sinks.store import BatchStore
from tests.build import BASE, messages, xdr

AT = dt.datetime(2024, 1, 1)
BUCKET = BASE + 30


def probes(first, n):
    # Made-up probes of one source against many internal hosts, two to a message.
    recs = [xdr(time=BASE + 35, sip="198.51.100.7", dip=f"10.1.{i // 200}.{i % 200}", start=BASE + 35, end=BASE + 40,
                serv=(500, 500, 1), hs=(True, True)) for i in range(first, first + n)]
    return [recs[i:i + 2] for i in range(0, n, 2)]


def totals(store):
    names = jobs.DETAIL_KEYS + jobs.DETAIL_MEASURES
    return (sorted(map(tuple, jobs.traffic_totals(store).select(names).collect())),
            sorted(map(tuple, jobs.stored_scan_alerts(store).collect())),
            sorted(map(tuple, jobs.day_counts(store).select("day", "job", "category", "alerts").collect())),
            jobs.current_scan_evidence(store).count())


@pytest.fixture
def state(spark):
    """Made-up stored totals; the scan alert has the key that the probes will reach."""
    traffic = spark.createDataFrame([(BASE, "203.0.113.7", "tcp", "up", 5, 1)],
                                    "minute bigint, sip string, proto string, direction string, bytes bigint, records bigint")
    scans = spark.createDataFrame([(77, BUCKET, "allconn", "198.51.100.7", "source", "external", 10),
                                   (78, BUCKET, "allconn", "198.51.100.7", "source", None, 3)],
                                  "alert_id bigint, bucket bigint, conntype string, host string, scantype string, "
                                  "port_class string, hits bigint")
    days = spark.createDataFrame([(BASE, "ids", "malware", 4)], "day bigint, job string, category string, alerts bigint")
    return traffic, scans, days


def test_catching_up_adds_to_what_is_stored_and_a_second_run_changes_nothing(spark, state):
    commits = spark.createDataFrame([(c, t, 0, 1, AT) for c, t in (("traffic", "xdr"), ("portscan", "xdr"), ("ids", IDS_TOPIC))]
                                    + [("ids", IDS_TOPIC, 1, 99, AT)], jobs.COMMIT)
    feed = messages(spark, probes(0, 320) + ["{bad\n\n"])
    feed = feed.unionByName(feed.filter("kafka_offset > 150"))  # delivered twice
    alert = {"Time": (BASE + 5) * 1_000_000, "Proto": 6, "Threat_class": "Malware"}  # made up
    alerts = messages(spark, [[alert]] * 3, topic=IDS_TOPIC).unionByName(messages(spark, [[alert]], topic=IDS_TOPIC, partition=1))
    store = BatchStore(spark, scratch_path(spark, "catch-up-test"))
    jobs.seed_state(store, *state)
    feeds = {"traffic": feed, "portscan": feed, "ids": alerts}

    report = {(r.consumer, r.kafka_partition): tuple(r)[3:] for r in jobs.catch_up(store, feeds, commits).collect()}
    assert report == {("traffic", 0): (1, 161, 160, 318, 1), ("portscan", 0): (1, 161, 160, 318, 1),
                      ("ids", 0): (1, 3, 2, 2, 0), ("ids", 1): (1, 1, 0, 0, 0)}
    after = totals(store)
    assert (BASE, "203.0.113.7", "tcp", "up", 5, 1) in after[0]
    assert (BASE, "198.51.100.7", "tcp", "up", 318 * 120, 318) in after[0]
    assert after[1] == [(77, BUCKET, "allconn", "198.51.100.7", "source", "external", 328),
                        (78, BUCKET, "allconn", "198.51.100.7", "source", None, 3)]
    assert after[2] == [(BASE, "ids", "malware", 6)]
    assert {r.alert_id for r in jobs.current_scan_evidence(store).select("alert_id").distinct().collect()} == {77}

    again = jobs.catch_up(store, feeds, commits)
    assert again.agg(F.sum("messages"), F.sum("accepted"), F.sum("rejected")).first()[:] == (0, 0, 0)
    assert totals(store) == after


def test_a_failed_run_is_repeated_without_counting_twice(spark, state, monkeypatch):
    feed = messages(spark, probes(0, 20))
    store = BatchStore(spark, scratch_path(spark, "retry-test"))
    jobs.seed_state(store, *state)
    before = totals_of_traffic(store)
    with monkeypatch.context() as broken:
        # The run breaks off after its tables are written and before they are committed.
        broken.setattr(BatchStore, "commit", lambda self, batch_id: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            jobs.run_job(store, "traffic", feed)
    assert totals_of_traffic(store) == before
    jobs.run_job(store, "traffic", feed)
    jobs.run_job(store, "traffic", feed)
    assert totals_of_traffic(store) == before + 20 * 180


def test_reading_on_from_saved_offsets_moves_no_texts(spark):
    feed = messages(spark, probes(0, 20))
    found = spark.createDataFrame([("traffic", "xdr", 0, 4, 10)], jobs.POSITION)
    new = jobs.new_messages(feed, found)
    assert "hashpartitioning" not in new._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.kafka_offset for r in new.collect()) == list(range(4, 10))


def totals_of_traffic(store):
    return jobs.traffic_totals(store).agg(F.sum("bytes")).first()[0]


def test_overlapping_feeds_equal_their_union_and_evidence_equals_hits(spark):
    # Made-up burst that crosses the threshold in its second batch and grows in a third one, which comes late.
    values = probes(0, 400)
    parts = [messages(spark, values[a:b], first_offset=a) for a, b in ((0, 60), (30, 120), (110, 200))]
    store = BatchStore(spark, scratch_path(spark, "overlap-test"))
    evidence = []
    for part in parts:
        jobs.run_job(store, "portscan", part)
        evidence.append(0 if not evidence and jobs.current_scan_alerts(store).isEmpty() else jobs.current_scan_evidence(store).count())
    alert, = jobs.current_scan_alerts(store).collect()
    assert (alert.hits, evidence) == (400, [0, 240, 400])
    rows = jobs.current_scan_evidence(store)
    assert rows.select("kafka_offset", "line_no").distinct().count() == 400
