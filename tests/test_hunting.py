import random

from netsentry.operators.hunting import alert_connections, beaconing_hosts
from netsentry.operators.monitor import sensor_health
from netsentry.plans import backfill as bf
from netsentry.plans import jobs
from netsentry.schema import IDS_TOPIC, xdr_schema
from netsentry.session import scratch_path
from netsentry.sinks.store import BatchStore
from netsentry.sources import parse_records
from tests.build import BASE, messages, xdr


def records(spark, values, **settings):
    return parse_records(messages(spark, values, **settings), xdr_schema())


def steadiness(starts):
    """Contacts, first, last, the lower middle gap and the share of gaps within a tenth of it."""
    starts = sorted(set(starts))
    gaps = sorted(b - a for a, b in zip(starts, starts[1:]))
    middle = gaps[(len(gaps) - 1) // 2]
    return len(starts), starts[0], starts[-1], middle, sum(10 * abs(g - middle) <= middle for g in gaps) / len(gaps)


def test_beacons_are_the_same_for_any_slices(spark):
    rng = random.Random(8)
    starts = {port: [BASE + 60 * i + rng.randrange(spread) for i in range(40)] for port, spread in ((443, 3), (80, 50), (25, 1))}
    contacts = [xdr(sip="10.0.0.9", dip="203.0.113.7", dport=port, start=t) for port, times in starts.items() for t in times]
    others = [xdr(sip="10.0.0.9", dip=dip, start=BASE + i) for i in range(20) for dip in ("10.0.0.8", "", None)]
    rows = records(spark, [contacts, others, contacts[:30]])
    for seconds in (45, 600, 1_000_000):
        got = {r.port: tuple(r)[3:] for r in beaconing_hosts(rows, slice_seconds=seconds).collect()}
        assert got == {port: steadiness(times) for port, times in starts.items()}
    alone = records(spark, [[xdr(sip="10.0.0.9", dip="203.0.113.7")]])
    assert [tuple(r)[3:] for r in beaconing_hosts(alone, min_contacts=1).collect()] == [(1, BASE + 30, BASE + 30, None, None)]


def test_alerts_find_the_nearest_connection_with_most_equal_ports(spark):
    rng = random.Random(3)
    hosts, ports = ["a", "b", "", None], [1, 2, None]
    conns = [(rng.choice(hosts), rng.choice(hosts), rng.choice(ports), rng.choice(ports), rng.choice([0, None, *range(900, 1100)]))
             for _ in range(300)]
    lines = [[xdr(Conn={"Sip": s, "Dip": d, "Sport": sp, "Dport": dp}, ConnTime={"Start": t})] for s, d, sp, dp, t in conns]
    alerts = [(0, i, 1, rng.randrange(880, 1120), rng.choice(["a", "b", None]), rng.choice("ab"), rng.choice(ports), rng.choice(ports))
              for i in range(80)]
    table = spark.createDataFrame(alerts, "kafka_partition int, kafka_offset bigint, line_no int, time bigint, src_ip string, "
                                          "dest_ip string, src_port bigint, dest_port bigint")
    rows = records(spark, lines)
    for window in (0, 7, 50):
        want = {}
        for _, i, _, time, src, dst, sport, dport in alerts:
            fits = [(-((sp == sport and sp is not None) + (dp == dport and dp is not None)), abs(t - time), t, n)
                    for n, (s, d, sp, dp, t) in enumerate(conns) if s and d and t and (s, d) == (src, dst) and abs(t - time) <= window]
            want[i] = (min(fits)[3], min(fits)[2], -min(fits)[0]) if fits else (None, None, None)
        got = {r.kafka_offset: (r.xdr_offset, r.xdr_start, r.equal_ports) for r in alert_connections(rows, table, window).collect()}
        assert got == want


def test_each_found_connection_becomes_evidence_once(spark):
    # Made-up alerts: one has a connection, one gets it only with a later message, one has none.
    root = scratch_path(spark, "ids-evidence-test")
    ids = [{"Time": BASE * 1_000_000, "Proto": 6, "Threat_class": "DDos", "Src_ip": s, "Dest_ip": "10.0.0.5"} for s in ("a", "b", "c")]
    store = jobs.run_alert_job(spark, messages(spark, [ids], topic=IDS_TOPIC), root, IDS_TOPIC)
    first = messages(spark, [[xdr(sip="x"), xdr(sip="a", up=7)]])
    both = first.union(first).union(messages(spark, [[xdr(sip="b", up=8)]], first_offset=5))
    for feed, found in ((first, {1: 7}), (both, {1: 7, 2: 8}), (both, {1: 7, 2: 8})):
        jobs.add_ids_evidence(store, feed)
        evidence = store.read("evidence").where("alert_type = 'IDS'").collect()
        assert sorted((r.line_no, r.cst_flup) for r in evidence) == sorted(found.items())
        linked = {r.line_no: r.xdr_offset is not None for r in jobs.linked_ids_alerts(store).collect()}
        assert linked == {n: n in found for n in (1, 2, 3)}


def test_delay_percentile_lies_in_its_bounds(spark):
    rng = random.Random(5)
    delays = [rng.randrange(2000) for _ in range(3000)]
    lines = [[xdr(end=BASE + 60 - d, Vendor=" Acme ") for d in delays], [xdr(Vendor=" ", Time=None)]]
    got = {r.sensor: r for r in sensor_health(records(spark, lines)).collect()}
    row = got["acme"]
    assert (row.day, row.records, row.incomplete, row.late) == (BASE, 3000, 0, sum(d > 600 for d in delays))
    assert row.delay_p95 in delays
    assert sum(d <= row.delay_p95 for d in delays) >= 0.94 * 3000 and sum(d >= row.delay_p95 for d in delays) >= 0.04 * 3000
    assert (got[None].records, got[None].incomplete) == (1, 1)


def test_backfill_replaces_a_period_and_nothing_else(spark, monkeypatch):
    day = 86400
    traffic = "minute bigint, sip string, proto string, direction string, bytes bigint, records bigint"
    scans = "alert_id bigint, bucket bigint, conntype string, host string, scantype string, port_class string, hits bigint"
    days = "day bigint, job string, category string, alerts bigint"

    def tables(amount, first_id):
        times = [0, day, day + 60, 2 * day]
        return {"traffic_state": spark.createDataFrame([(t, "s", "tcp", "up", amount, 1) for t in times], traffic),
                "scan_alert_state": spark.createDataFrame(
                    [(first_id + i, t, "allconn", "h", "source", "internal", amount) for i, t in enumerate(times)], scans),
                "day_count_state": spark.createDataFrame([(t, "ids", "DDos", amount) for t in times if t % day == 0], days)}

    store = BatchStore(spark, scratch_path(spark, "backfill-test"))
    bf.seed_totals(store, tables(5, 100))
    write = BatchStore.write_table

    def stop(self, name, *args):
        if name == "day_count_state":
            raise OSError("stopped")
        write(self, name, *args)

    with monkeypatch.context() as broken:
        broken.setattr(BatchStore, "write_table", stop)
        try:
            bf.backfill(store, tables(9, 200), day, 2 * day)
        except OSError:
            pass
    assert {r.bytes for r in bf.in_force(store, "traffic_state").collect()} == {5}
    for before in (5, 9):
        report = {(r.store, r.time): tuple(r)[2:] for r in bf.backfill(store, tables(9, 200), day, 2 * day).collect()}
        assert report == {(name, t): (1, before, 1, 9) for name, t in [
            ("traffic_state", day), ("traffic_state", day + 60), ("scan_alert_state", day), ("scan_alert_state", day + 60),
            ("day_count_state", day)]}
    stored = sorted((r.bucket, r.alert_id, r.hits) for r in bf.in_force(store, "scan_alert_state").collect())
    assert stored == [(0, 100, 5), (day, 101, 9), (day + 60, 102, 9), (2 * day, 103, 5)]
