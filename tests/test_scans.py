import itertools

from netsentry.operators import scans as sc
from netsentry.schema import xdr_schema
from netsentry.sources import parse_records
from tests.build import BASE, messages, xdr


def _rows(spark, recs):
    return sc.scan_key_rows(sc.scan_candidates(parse_records(messages(spark, [recs]), xdr_schema(fields=sc.SCAN_FIELDS))))


def _probe(i, sip="198.51.100.7", dip="10.0.0.5", dport=22, t=BASE + 1):
    # Made-up probe: long enough and large enough, but fewer than five packets up.
    return xdr(time=t, sip=sip, dip=f"10.0.{i // 250}.{i % 250}" if dip is None else dip, dport=dport,
               start=t, end=t + 5, serv=(500, 500, 1), hs=(True, True))


def test_fixture_record_raises_one_half_open_alert(spark):
    alerts = sc.scan_alerts(_rows(spark, [xdr()])).collect()
    assert [(a.bucket, a.conntype, a.scantype, a.port_class, a.hits) for a in alerts] == [
        (BASE, "semiconn", "source", "external", 1)]


def test_half_open_flags(spark):
    cases = [(True, False), (True, None), (True, True), (False, False), (1, 0), ("x", 0)]
    recs = []
    for i, (a, b) in enumerate(cases):
        rec = xdr(sip=f"203.0.113.{i}", serv=(500, 500, 9), start=BASE, end=BASE + 9)
        rec["Tcp"] = {"Handshake12": a} if b is None else {"Handshake12": a, "Handshake23": b}
        recs.append(rec)
    got = sorted(r.sip for r in sc.half_open_connections(
        sc.scan_candidates(parse_records(messages(spark, [recs]), xdr_schema(fields=sc.SCAN_FIELDS)))).collect())
    assert got == ["203.0.113.0", "203.0.113.1", "203.0.113.4"]


def test_probe_like_cases(spark):
    def rec(i, dur, up, down, pk):
        return xdr(sip=f"203.0.113.{i}", start=BASE, end=BASE + dur, serv=(up, down, pk), hs=(True, True))

    recs = [rec(0, 1, 200, 0, 5), rec(1, 0, 200, 200, 5), rec(2, 1, 199, 199, 5), rec(3, 1, 200, 200, 4)]
    no_serv = rec(4, 3, 0, 0, 0)
    no_serv.pop("ServSt")
    recs.append(no_serv)
    cands = sc.scan_candidates(parse_records(messages(spark, [recs]), xdr_schema(fields=sc.SCAN_FIELDS)))
    assert sorted(r.line_no for r in sc.probe_like_connections(cands).collect()) == [2, 3, 4, 5]


def test_thresholds_fire_just_above_the_limit(spark):
    recs = ([_probe(i, dport=22, dip=None) for i in range(151)]
            + [_probe(i, sip="198.51.100.8", dport=443, dip=None) for i in range(600)]
            + [_probe(i, sip="198.51.100.9", dport=443, dip=None) for i in range(601)]
            + [_probe(i, sip="198.51.100.10", dport=22, dip=None) for i in range(150)])
    by_source = {(r.host, r.port_class): r.hits for r in sc.scan_by_source(_rows(spark, recs)).collect()}
    assert by_source == {("198.51.100.7", "external"): 151, ("198.51.100.9", "internal"): 601}


def test_port_classes_count_separately(spark):
    recs = [_probe(i, dport=22, dip=None) for i in range(100)] + [_probe(i, dport=443, dip=None) for i in range(100)]
    assert sc.scan_by_source(_rows(spark, recs)).count() == 0


def test_target_detector_and_evidence_sizes(spark):
    recs = [_probe(i, sip=f"198.51.{i // 250}.{i % 250}", dip="10.0.0.9", dport=8080) for i in range(160)]
    rows = _rows(spark, recs)
    alerts = sc.scan_alerts(rows)
    target = alerts.filter("scantype = 'direct'").collect()
    assert [(a.host, a.hits) for a in target] == [("10.0.0.9", 160)]
    evidence = sc.scan_evidence(rows, alerts)
    counts = {r.alert_id: r["count"] for r in evidence.groupBy("alert_id").count().collect()}
    assert all(counts[a.alert_id] == a.hits for a in alerts.collect())
    groups = sc.scan_groups(rows, alerts).collect()
    assert sorted(len(g.records) for g in groups) == sorted(a.hits for a in alerts.collect())


def test_alert_id_is_a_stable_function_of_the_key(spark):
    rows = _rows(spark, [xdr(), xdr(sip="203.0.113.8")])
    first = {tuple(r[c] for c in sc.SCAN_KEY): r.alert_id for r in sc.scan_alerts(rows).collect()}
    again = {tuple(r[c] for c in sc.SCAN_KEY): r.alert_id for r in sc.scan_alerts(rows).collect()}
    assert first == again and len(set(first.values())) == len(first)


def test_campaigns_against_brute_force(spark):
    buckets = [0, 30, 60, 150, 180, 600]
    rows = [(1, BASE + b, "semiconn", "203.0.113.7", "source", "external", 2) for b in buckets]
    alerts = spark.createDataFrame(rows, "alert_id bigint, bucket bigint, conntype string, host string, "
                                         "scantype string, port_class string, hits bigint")
    got = sorted((r.first_bucket - BASE, r.last_bucket - BASE, r.buckets, r.hits)
                 for r in sc.scan_campaigns(alerts, gap=60).collect())
    runs, current = [], [buckets[0]]
    for prev, b in itertools.pairwise(buckets):
        if b - prev <= 60:
            current.append(b)
        else:
            runs.append(current)
            current = [b]
    runs.append(current)
    assert got == sorted((r[0], r[-1], len(r), 2 * len(r)) for r in runs)


def test_merge_scan_alerts_keeps_stored_ids(spark):
    schema = "alert_id bigint, bucket bigint, conntype string, host string, scantype string, port_class string, hits bigint"
    state = spark.createDataFrame([(7, BASE, "semiconn", "h", "source", "external", 3),
                                   (9, BASE, "semiconn", "h", "source", None, 4)], schema)
    new = spark.createDataFrame([(100, BASE, "semiconn", "h", "source", "external", 2),
                                 (101, BASE + 30, "semiconn", "h", "source", "external", 1)], schema)
    got = sorted((r.alert_id, r.bucket - BASE, r.port_class or "", r.hits)
                 for r in sc.merge_scan_alerts(state, new).collect())
    assert got == [(7, 0, "external", 5), (9, 0, "", 4), (101, 30, "external", 1)]


def test_fanout_estimates_are_close(spark):
    recs = [_probe(i, dport=1000 + i % 300, dip=None) for i in range(2000)]
    row = sc.scan_fanout_approx(_rows(spark, recs)).first()
    assert row.records == 2000
    assert abs(row.hosts - 2000) <= 0.1 * 2000 and abs(row.ports - 300) <= 0.1 * 300
